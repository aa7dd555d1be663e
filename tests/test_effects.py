"""Intervals, adjusted effects and season effects against dense solutions of the same models."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from matchup.operators.significance import false_discovery
from matchup.plans.league import League


def dense(games, crew, columns, penalty=10.0):
    """(names, solution, inverse, residuals, smallest penalised sum); ``columns`` gives a game's own features."""
    names, rows = {}, []
    for game in games.itertuples():
        row = {}
        for name, x in [*columns(game), *((f"b:{o}", 1.0) for o in crew.get(game.game_id, ()))]:
            at = names.setdefault(name, len(names))
            row[at] = row.get(at, 0) + x
        rows.append(row)
    x = np.zeros((len(rows), len(names)))
    for i, row in enumerate(rows):
        x[i, list(row)] = list(row.values())
    penalties = np.array([0.0 if name[:1] == "m" else penalty for name in names])
    inverse = np.linalg.inv(x.T @ x + np.diag(penalties))
    y = games["y"].to_numpy()
    solution = inverse @ x.T @ y
    left = y - x @ solution
    return names, solution, inverse, left, left @ left + penalties @ solution ** 2


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def league(request, spark, small_dir):
    found = League(spark, f"{small_dir}/../{request.param}")
    games = found.supported.toPandas()
    crew = found.crews.select("game_id", "official_id").distinct().toPandas()
    return found, games, crew.groupby("game_id")["official_id"].apply(list).to_dict(), crew


def margin_features(game):
    return [("mu", 1.0), (f"s:{game.rosterhome}", 1.0), (f"s:{game.rosteraway}", -1.0)]


def test_false_discovery_of_ties_and_none(spark):
    # Made-up p-values, some equal, some missing.
    rows = spark.createDataFrame([(1, 0.5), (2, 0.01), (3, 0.01), (4, None), (5, 0.04), (6, 0.9)], "id long, p_value double")
    found = {r.id: r.q_value for r in false_discovery(rows).collect()}
    assert found == {1: pytest.approx(0.625), 2: pytest.approx(0.025), 3: pytest.approx(0.025), 4: None, 5: pytest.approx(0.2 / 3), 6: pytest.approx(0.9)}
    assert [r.q_value for r in false_discovery(rows.where("id = 4")).collect()] == [None]
