"""Franchises, persons, resampled differences and season summaries against pandas versions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from matchup.plans import careers, core, maintenance
from matchup.plans.league import PLAYER_DROPPED, League


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, small_dir):
    return f"{small_dir}/../{request.param}"


@pytest.fixture(scope="module")
def sides(spark, folder):
    """One row per game and side, with the crew's ids in a table of its own."""
    league = League(spark, folder)
    games = league.supported.toPandas()
    crews = league.crews.select("game_id", "official_id").distinct().toPandas()
    rows = [pd.DataFrame({"game_id": games["game_id"], "team_id": games[f"team_id_{a}"], "code": games[f"team_abbreviation_{a}"], "roster": games[f"roster{a}"],
                          "pts": games[f"pts_{a}"], "pts_other": games[f"pts_{b}"]}) for a, b in (("home", "away"), ("away", "home"))]
    rows = pd.concat(rows)
    return rows.assign(won=rows["pts"] > rows["pts_other"], org=rows["roster"].str[:3]), crews


def check(rows, sides, crews, subject, least, least_under):
    usual = sides.groupby(subject).agg(n=("won", "size"), share=("won", "mean"), pts=("pts", "mean"))
    under = sides.merge(crews, on="game_id").groupby(["official_id", subject]).agg(n=("won", "size"), share=("won", "mean"), pts=("pts", "mean"))
    expected = {key: (r.n, r.share - usual.share[key[1]], r.pts - usual.pts[key[1]]) for key, r in zip(under.index, under.itertuples(), strict=True)
                if r.n > least_under and usual.n[key[1]] > least}
    assert rows.keys() == expected.keys() and expected
    for key, row in rows.items():
        assert (row.career_team_gp, row.WLpct, row.career_team_avg_pts) == (expected[key][0], pytest.approx(expected[key][1], abs=1e-9), pytest.approx(expected[key][2], abs=1e-9))


def test_franchises(spark, folder, sides):
    found = careers.official_franchise_diff(spark, folder).collect()
    check({(r.official_id, r.team_id): r for r in found}, *sides, "team_id", 10, 10)
    codes = sides[0].groupby("team_id")["code"].nunique()
    names = pd.read_parquet(f"{folder}/team.parquet").set_index("id")["full_name"]
    assert all(r.codes == codes[r.team_id] and r.team_name == names.get(r.team_id) for r in found)
    assert len({(r.official_id, r.team_id) for r in found}) == len(found)


def test_persons(spark, folder, sides):
    rows = pd.read_parquet(f"{folder}/all_seasons.parquet")
    kept = [c for c in rows.columns if c not in PLAYER_DROPPED]
    rows = rows.dropna(subset=kept)
    rows = rows.assign(roster=rows["team_abbreviation"] + rows["season"].str[:4], person=[
        (name.strip(" ").lower(), *(None if pd.isna(v) else v for v in draft))
        for name, *draft in rows[["player_name", "draft_year", "draft_round", "draft_number"]].itertuples(index=False)])
    counts = League(spark, folder).roster_counts.toPandas()
    rows = rows[rows["roster"].isin(counts.loc[counts["games"] > 19, "roster"])]
    names = rows.groupby("person")["player_name"].min()
    rows = rows.drop_duplicates(["person", *(c for c in kept if c != "player_name")])
    games = rows.groupby("person")["gp"].sum()
    members = rows[rows["person"].isin(games.index[games > 60])][["person", "roster"]].drop_duplicates()
    found = {(r.official_id, (r.player_name.strip(" ").lower(), r.draft_year, r.draft_round, r.draft_number)): r for r in careers.official_person_diff(spark, folder).collect()}
    assert all(r.player_name == names[key[1]] for key, r in found.items())
    check(found, sides[0].merge(members, on="roster"), sides[1], "person", 0, 5)


def test_resampled_differences(spark, folder, sides):
    rows, crews = sides
    found = {(r.official_id, r.org): r for r in careers.official_org_diff_intervals(spark, folder).collect()}
    diff = {(r.official_id, r.org): (r.career_team_gp, r.WLpct) for r in core.official_org_diff(spark, folder).collect()}
    assert {key: (r.games, r.difference) for key, r in found.items()} == diff
    ids = rows["game_id"].unique()
    dice = np.random.default_rng(3)
    for key in sorted(found)[::max(1, len(found) // 12)]:
        own = rows[rows["org"] == key[1]]
        worked = own["game_id"].isin(crews.loc[crews["official_id"] == key[0], "game_id"]).to_numpy()
        place = pd.Index(ids).get_indexer(own["game_id"])
        differences = []
        for _ in range(2000):
            weight = np.bincount(dice.integers(0, len(ids), len(ids)), minlength=len(ids))[place]
            if weight[worked].sum():
                differences.append(weight[worked & own["won"]].sum() / weight[worked].sum() - weight[own["won"]].sum() / weight.sum())
        differences = np.round(differences, 12)
        assert (differences < found[key].lower).mean() <= 0.045 and (differences <= found[key].lower).mean() >= 0.008
        assert (differences > found[key].upper).mean() <= 0.045 and (differences >= found[key].upper).mean() >= 0.008


def test_season_summaries(spark, folder, scratch_dir):
    games = core.supported_games(spark, folder)
    plain, doubles = games.toPandas(), {name for name, kind in games.dtypes if kind == "double"}
    table, seasons = f"{scratch_dir}/summaries", sorted(plain["season"].unique().tolist())
    for season in (*seasons, seasons[0]):
        maintenance.store_season_summaries(games.where(games["season"] == season), table)
    found = maintenance.profile_seasons(spark, table, [(s, seasons[-1]) for s in seasons] + [(seasons[0], seasons[0])]).collect()
    assert len(found) == (len(seasons) + (len(seasons) > 1)) * len(games.columns)
    for r in found:
        values = plain.loc[plain["season"].between(r.first_season, r.last_season), r.column].dropna()
        assert r.non_null == len(values)
        assert abs(r.distinct_values - values.nunique()) <= max(1, 0.1 * values.nunique())
        if r.column in doubles and len(values):
            middle, slack = math.ceil(len(values) / 2), math.ceil(0.001 * len(values))
            assert (values < r["median"]).sum() + 1 <= middle + slack and (values <= r["median"]).sum() >= middle - slack
        else:
            assert r["median"] is None
    once = maintenance.season_range_profile(spark, folder)
    again = [r for r in found if r.last_season == seasons[-1]]
    assert {(r.first_season, r.column, r.non_null) for r in once.collect()} == {(r.first_season, r.column, r.non_null) for r in again}
