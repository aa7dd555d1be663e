"""Iterative and sequential jobs against brute-force versions in plain Python."""

from __future__ import annotations

import numpy as np
import pytest

from matchup.operators.graph import connected_components
from matchup.plans import algorithms
from matchup.plans.league import League


def test_connected_components_tiny_graph(spark):
    vertices = spark.createDataFrame([(i,) for i in range(1, 9)], "id bigint")
    edges = spark.createDataFrame([(1, 2), (2, 3), (5, 4), (7, 7), (3, 6)], "src bigint, dst bigint")
    got = {r["id"]: r["component"] for r in connected_components(vertices, edges).collect()}
    assert got == {1: 1, 2: 1, 3: 1, 6: 1, 4: 4, 5: 4, 7: 7, 8: 8}


@pytest.mark.parametrize("which", ["small", "odd"])
def test_support_fixpoint_matches_loop(spark, small_dir, odd_dir, which):
    folder = small_dir if which == "small" else odd_dir
    league = League(spark, folder)
    games = league.enriched.select("game_id", "rosterhome", "rosteraway").toPandas()
    while True:
        counts = {}
        for h, a in zip(games.rosterhome, games.rosteraway):
            for r in {h, a}:
                counts[r] = counts.get(r, 0) + 1
        keep = [counts[h] > 19 and counts[a] > 19 for h, a in zip(games.rosterhome, games.rosteraway)]
        if all(keep):
            break
        games = games[keep]
    got = algorithms.roster_support_fixpoint(spark, folder)
    assert sorted(r[0] for r in got.select("game_id").collect()) == sorted(games.game_id)
    supported = {r[0] for r in league.supported.select("game_id").collect()}
    assert set(games.game_id) <= supported


def _union_find_pools(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_game = {}
    for g, o in pairs:
        find(o)
        by_game.setdefault(g, []).append(o)
    for crew in by_game.values():
        for o in crew[1:]:
            a, b = find(crew[0]), find(o)
            if a != b:
                parent[max(a, b)] = min(a, b)
    roots = {o: find(o) for o in parent}
    members = {}
    for o, r in roots.items():
        members.setdefault(r, []).append(o)
    return {o: (min(members[r]), len(members[r])) for o, r in roots.items()}


def test_official_pools_match_union_find(spark, small_dir):
    crews = League(spark, small_dir).crews.select("game_id", "official_id").collect()
    expected = _union_find_pools([(r[0], r[1]) for r in crews])
    got = {r["official_id"]: (r["pool"], r["pool_size"])
           for r in algorithms.official_connected_pools(spark, small_dir).collect()}
    assert got == expected


def test_official_pools_split_groups(spark):
    # Made-up crews: two separate groups of referees and one who always works alone.
    crews = spark.createDataFrame([(1, 10), (1, 11), (2, 11), (2, 12), (3, 20), (3, 21), (4, 30)],
                                  "game_id bigint, official_id bigint")
    got = {r["official_id"]: (r["pool"], r["pool_size"])
           for r in algorithms.official_pools(crews).collect()}
    assert got == {10: (10, 3), 11: (10, 3), 12: (10, 3), 20: (20, 2), 21: (20, 2), 30: (30, 1)}


def test_components_of_a_long_chain(spark):
    n = 3000
    # Neighbours in the chain are far apart in id, so that labels can't run along it in id order.
    ids = [(i * 1009) % n for i in range(n)]
    edges = spark.createDataFrame([(a, b) for a, b in zip(ids, ids[1:])], "src bigint, dst bigint")
    found = connected_components(None, edges)
    assert found.count() == n
    assert {r["component"] for r in found.select("component").distinct().collect()} == {0}


def _dense_effects(games, crew, kind):
    feats, rows, ys = {}, [], []

    def fi(name):
        return feats.setdefault(name, len(feats))

    for r in games.itertuples():
        f = {}
        if kind == "margin":
            f[fi("mu")] = 1.0
            f[fi("s:" + r.rosterhome)] = f.get(fi("s:" + r.rosterhome), 0) + 1
            f[fi("s:" + r.rosteraway)] = f.get(fi("s:" + r.rosteraway), 0) - 1
            y = r.pts_home - r.pts_away
        else:
            f[fi(f"m:{r.season}")] = 1.0
            y = r.pf_home + r.pf_away
        for o in crew.get(r.game_id, []):
            f[fi(f"b:{o}")] = f.get(fi(f"b:{o}"), 0) + 1
        rows.append(f)
        ys.append(y)
    x = np.zeros((len(rows), len(feats)))
    for k, f in enumerate(rows):
        for j, v in f.items():
            x[k, j] += v
    pen = np.array([0.0 if n == "mu" or n.startswith("m:") else 10.0 for n in feats])
    beta = np.linalg.solve(x.T @ x + np.diag(pen), x.T @ np.array(ys))
    return {n: beta[j] for n, j in feats.items()}
