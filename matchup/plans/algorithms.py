"""Iterative jobs: the support fixpoint and referee pools."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchup.operators.graph import connected_components, star_edges
from matchup.plans.league import GAME_COLUMNS, ROSTER_MIN_GAMES, League, roster_game_counts, supported_game_ids
from matchup.session import ensure_checkpoint_dir, materialize

def support_fixpoint(games: DataFrame, more_than: int = ROSTER_MIN_GAMES) -> DataFrame:
    """Remove games of rosters with ``more_than`` or fewer games until nothing changes.

    The result is the largest subset of ``games`` in which every roster has
    more than ``more_than`` games; it does not depend on removal order.
    Each round's games are checkpointed, so the plan stays one round long.
    """
    ensure_checkpoint_dir(games.sparkSession)
    current = games.transform(materialize)
    size = current.count()
    while True:
        ids = supported_game_ids(current, roster_game_counts(current), more_than)
        kept = current.join(ids, "game_id", "left_semi").select(*games.columns).transform(materialize)
        kept_size = kept.count()
        current = kept
        if kept_size == size:
            return current
        size = kept_size


def roster_support_fixpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest set of enriched games in which every roster plays more than 19 games."""
    return support_fixpoint(League(spark, data_dir).enriched.select(*GAME_COLUMNS))


def official_pools(crews: DataFrame) -> DataFrame:
    """(official_id, pool, pool_size): referees connected by working games together."""
    members = crews.select("game_id", "official_id").distinct()
    edges = star_edges(members, "game_id", "official_id")
    pools = connected_components(members.select("official_id").distinct(), edges,
                                 vertex="official_id", label="pool")
    sizes = pools.groupBy("pool").agg(F.count(F.lit(1)).alias("pool_size"))
    return pools.join(sizes, "pool", "inner").select("official_id", "pool", "pool_size")


def official_connected_pools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pools of referees connected, directly or through others, by shared games."""
    return official_pools(League(spark, data_dir).crews)
