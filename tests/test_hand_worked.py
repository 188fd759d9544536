"""Player and game statistics worked out by hand on invented games."""

from __future__ import annotations

import pytest

from matchlens.plans import games, objectives, players
from tests.builders import match, matches_df, participant, team


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Player ``me`` on Ace in TOP: a won game of 20 minutes and a lost one of 32; on Bel in JUNGLE: a won one of 32."""
    folder = str(tmp_path_factory.mktemp("tables"))
    played = [
        ("Ace", 1, 1200, "euw1", dict(double_kills=2, spell1_casts=10)),
        ("Ace", 6, 1920, "KR ", dict(double_kills=1, spell1_casts=5)),
        ("Bel", 2, 1920, None, dict(penta_kills=1, spell1_casts=1, summoner1_casts=7)),
    ]
    rows = []
    for i, (champion, slot, seconds, platform, fields) in enumerate(played):
        parts = [participant(s, puuid=f"other-{i}-{s}") for s in range(1, 11)]
        parts[slot - 1] = participant(slot, puuid="me", champion_name=champion, **fields)
        teams = [team(100, True, towers=8 + i, first_tower=True), team(200, False, towers=i, dragons=2)]
        rows.append(match(i, duration=seconds, participants=parts, teams=teams))
        rows[-1]["info"]["platform_id"] = platform
    matches_df(spark, rows * 2).write.parquet(f"{folder}/matches.parquet")  # every game is stored twice
    entry = "array<struct<puuid:string,league_points:int,wins:int,losses:int>>"
    pages = [(1, "MASTER", "I", 2, [("a", 5, 1, 1), ("b", 6, 1, 1)]), (2, "MASTER", "I", 1, [("c", 9, 1, 1), ("a", 7, 2, 2)]), (3, "DIAMOND", "I", 1, [])]
    spark.createDataFrame(pages, f"page_id long, tier string, division string, page int, entries {entry}").write.parquet(f"{folder}/ladder_pages.parquet")
    return folder


def mine(job, spark, tables, *columns):
    return sorted(tuple(r[c] for c in columns) for r in job(spark, tables).where("puuid = 'me'").collect())


def test_win_rates(spark, tables):
    columns = ("champion_name", "individual_position", "win_rate", "total_games")
    assert mine(players.win_rates, spark, tables, *columns) == [("Ace", "TOP", 50.0, 2), ("Bel", "JUNGLE", 100.0, 1)]


def test_durations_in_minutes(spark, tables):
    columns = ("position", "win", "AVG", "Q1", "Q2", "Q3")
    assert mine(players.player_durations, spark, tables, *columns) == [
        ("JUNGLE", True, *[32.0] * 4), ("TOP", False, *[32.0] * 4), ("TOP", True, *[20.0] * 4),
    ]


def test_multi_kill_means_and_spell_totals(spark, tables):
    columns = ("champion", "win", "double_kills", "penta_kills")
    assert mine(players.player_multi_kills, spark, tables, *columns) == [("Ace", False, 1.0, 0.0), ("Ace", True, 2.0, 0.0), ("Bel", True, 0.0, 1.0)]
    assert mine(players.spell_totals, spark, tables, "spell1Casts", "summoner1Casts") == [(16, 7)]
    assert mine(players.spell_totals_by_champion, spark, tables, "champion_name", "spell1Casts") == [("Ace", 15), ("Bel", 1)]


def test_objectives_by_game_length(spark, tables):
    rows = {(r.bucket_start, r.won): r for r in objectives.objectives_by_duration(spark, tables).collect()}
    assert set(rows) == {(20, True), (20, False), (30, True), (30, False)}
    won, lost = rows[30, True], rows[30, False]
    assert (won.teams, won.first_tower_pct, won.towers_avg, won.towers_q1) == (2, 100.0, 9.5, 9.25)
    assert (lost.teams, lost.first_tower_pct, lost.towers_avg, lost.dragons_q2) == (2, 0.0, 1.5, 2.0)


def test_games_and_routing(spark, tables):
    regions = {r.game_id: r.region for r in games.route_platforms(spark, tables).collect()}
    assert regions == {0: "europe", 1: "asia", 2: "europe"}
    corpora = games.merged_corpora(spark, tables).collect()
    assert sorted(tuple(r) for r in corpora) == [(i, True, False) for i in range(3)]
    assert games.distinct_matches(spark, tables).count() == games.season_matches(spark, tables).count() == 3
    assert {r.game_id: (r.game_duration, r.team1_win) for r in games.collapse_to_games(spark, tables).collect()} == {0: (1200, True), 1: (1920, True), 2: (1920, True)}
