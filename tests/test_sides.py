"""Copying group summaries to the groups' members."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchup.operators.sides import attribute, numbered
from matchup.plans.league import MEASURES, official_roster_summary


def test_members_are_copied_after_the_shuffle(spark):
    summary = spark.createDataFrame([(1, "a", 2), (1, "b", 3), (2, "a", 5), (2, "c", 7)], "official bigint, roster string, games bigint")
    bridge = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), ("b", "x"), ("b", None), ("d", "z")], "roster string, player string")
    rolled = [attribute(summary, bridge, "roster", near=near).groupBy("official", "player").agg(F.sum("games").alias("games"))
              for near in (None, "official")]
    expected = {(1, "x", 5), (1, "y", 4), (1, None, 3), (2, "x", 5), (2, "y", 10)}
    assert [set(map(tuple, df.collect())) for df in rolled] == [expected] * 2
    plans = [df._jdf.queryExecution().sparkPlan().toString() + df._jdf.queryExecution().executedPlan().toString() for df in rolled]
    by_player = [any("Exchange" in line and "player" in line for line in plan.splitlines()) for plan in plans]
    assert by_player == [True, False]


def test_members_are_moved_as_numbers(spark):
    """Numbers take the place of names until the sums are made, with repeated and missing members kept."""
    summary = spark.createDataFrame([(1, "a", 2), (1, "b", 3), (2, "a", 5), (2, "c", 7)], "official bigint, roster string, games bigint")
    bridge = spark.createDataFrame([("a", "x"), ("a", "y"), ("a", "y"), ("b", "x"), ("b", None), ("d", "z")], "roster string, player string")
    members, names = numbered(bridge, "player")
    copies = attribute(summary, members, "roster", near="official")
    assert dict(members.dtypes) == {"roster": "string", "member": "int"} and copies.columns == ["official", "roster", "games", "member"]
    rolled = copies.groupBy("official", "member").agg(F.sum("games").alias("games")).join(names, "member").select("official", "player", "games")
    assert sorted(map(tuple, rolled.collect()), key=str) == sorted([(1, "x", 5), (1, "y", 4), (1, None, 3), (2, "x", 5), (2, "y", 10)], key=str)
    assert sorted(r.member for r in names.collect())[-1] < 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_referee_summaries_are_made_where_a_referee_s_games_are(spark):
    """Each referee's rows stay together, and the summaries are those of rows combined before they move."""
    sides = spark.range(120).select(
        F.col("id").alias("game_id"), F.concat(F.lit("AAA"), F.col("id") % 7).alias("roster"), F.when(F.col("id") % 2 == 0, "home").otherwise("away").alias("side"),
        F.when(F.col("id") % 5 > 0, F.col("id") % 2).alias("result"), *(F.when(F.col("id") % 3 > 0, F.col("id").cast("double")).alias(m) for m in MEASURES))
    crews = spark.range(240).select((F.col("id") % 120).alias("game_id"), (F.col("id") % 11).alias("official_id"), F.lit("Made Up").alias("official_name"))
    near = official_roster_summary(sides, crews, near="official_id").withColumn("part", F.spark_partition_id())
    assert [r.parts for r in near.groupBy("official_id").agg(F.count_distinct("part").alias("parts")).collect()] == [1] * 11
    assert sorted(near.drop("part").collect(), key=str) == sorted(official_roster_summary(sides, crews).collect(), key=str)
