"""Connected components of an edge list, by alternating large and small stars.

Every edge always points from a vertex to a smaller one. A *large star* step
links each vertex's larger neighbours to the smallest vertex it knows; a
*small star* step does the same with its smaller neighbours. Both keep the
graph's components and never add edges. When nothing changes any more, every
vertex points at the smallest vertex of its component. A chain of n vertices
takes about log n rounds, where passing labels along it would take n.

Each step is an aggregate and a join. ``min`` combines on the map side, so a
vertex with very many edges is never gathered in one task. The edges of each
round are written to the shared work folder, so the plan stays short and a
lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchup.session import materialize


def star_edges(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Edges (src, dst) linking every member of a group to the group's smallest member.

    Members of one group end up connected without listing all pairs within
    the group, so the edge count is at most the membership count.
    """
    smallest = memberships.groupBy(group).agg(F.min(member).alias("_hub"))
    return (memberships.join(smallest, group, "inner")
            .select(F.col(member).alias("src"), F.col("_hub").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _downward(edges: DataFrame) -> DataFrame:
    return (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
            .where(F.col("src") != F.col("dst")).distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a vertex to the smallest of the vertex and its neighbours."""
    lowest = edges.groupBy(F.col("src").alias("_at")).agg(F.min("dst").alias("_low"))
    return _downward(edges.join(lowest, edges["dst"] == lowest["_at"], "left")
                     .select("src", F.coalesce("_low", "dst").alias("dst")))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a vertex and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy(F.col("src").alias("_at")).agg(F.min("dst").alias("_low"))
    joined = edges.join(lowest, edges["src"] == lowest["_at"], "inner")
    return _downward(joined.select(
        F.explode(F.array(F.struct(F.col("dst").alias("src"), F.col("_low").alias("dst")),
                          F.struct("src", F.col("_low").alias("dst")))).alias("_edge")).select("_edge.*"))


def connected_components(vertices: DataFrame | None, edges: DataFrame, vertex: str = "id",
                         label: str = "component") -> DataFrame:
    """(vertex, label): the smallest vertex id of each vertex's component.

    ``vertices`` has one column ``vertex``, or is None if the edges name them all; ``edges`` has columns ``src`` and
    ``dst`` of the same type and is taken as undirected. Vertices that appear
    only in ``edges`` are included; edges with a null end are ignored.
    """
    def state(stars: DataFrame):
        return stars.agg(F.count("*"), F.sum(F.hash("src", "dst").cast("long"))).first()

    stars = materialize(_downward(edges), "components")
    before, now = None, state(stars)
    while now != before and now[0]:
        stars = materialize(_small_star(_large_star(stars)), "components")
        before, now = now, state(stars)
    ids = stars.select("src").unionByName(stars.select(F.col("dst").alias("src")))
    if vertices is not None:
        ids = ids.unionByName(vertices.select(F.col(vertex).alias("src")))
    ids = ids.distinct()
    return (ids.join(stars, "src", "left")
            .select(F.col("src").alias(vertex), F.coalesce("dst", "src").alias(label)))
