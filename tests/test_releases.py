"""Releases of small made-up tables: whole or not there, kept apart by number, and shared by parts."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from matchup.sources.releases import ReleaseStore


def test_releases(spark, scratch_dir):
    store = ReleaseStore(spark, f"{scratch_dir}/store")
    assert store.numbers() == [] and store.published("first") is None
    with pytest.raises(LookupError):
        store.read("games")
    games = spark.createDataFrame([(1, 2000), (2, 2000), (3, 2001)], "id long, season int")
    first = {"games": store.write("games", games, F.col("season")), "none": store.write("none", games.limit(0))}
    # Nothing is readable before all is.
    assert store.numbers() == []
    assert store.publish(first, "first") == 1 and store.published("first") == 1
    assert store.read("none").count() == 0 and store.read("none").columns == ["id", "season"]

    later = store.write("games", spark.createDataFrame([(4, 2001)], "id long, season int"), F.col("season"))
    store.write("games", games, F.col("season"))
    joined = store.tables()["games"].without("2001").joined(later)
    assert joined.parts["2000"] == first["games"].parts["2000"]
    assert store.publish({"games": joined}, "second") == 2
    assert sorted(r.id for r in store.read("games").collect()) == [1, 2, 4]
    assert sorted(r.id for r in store.read("games", 1).collect()) == [1, 2, 3]


def test_two_runs_cannot_publish_one_number(spark, scratch_dir, monkeypatch):
    store = ReleaseStore(spark, scratch_dir)
    tables = {"games": store.write("games", spark.range(2))}
    store.publish(tables, "first")
    # Both runs looked before either published.
    monkeypatch.setattr(ReleaseStore, "numbers", lambda self: [])
    with pytest.raises(Exception, match="exist"):
        store.publish({}, "second")
    monkeypatch.undo()
    assert store.published("second") is None and store.read("games").count() == 2
