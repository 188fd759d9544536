"""Boundary cases worked out by hand from the job definitions (all inputs invented)."""

from __future__ import annotations

import json

from matchlens.functions import derived as D
from matchlens.functions.profile import profile
from matchlens.operators import baselines as B
from matchlens.operators import cohorts as K
from matchlens.operators import matches as M
from matchlens.operators import objectives as O
from matchlens.operators import players as PL
from tests.builders import match, matches_df, participant, team


def test_profile_kernel_hand_worked(spark):
    df = spark.createDataFrame([(1,), (2,), (4,), (10,)], "v long")
    row = profile(df, [], keep_empty=True).collect()[0]
    assert (row.AVG, row.Q1, row.Q2, row.Q3) == (4.25, 1.75, 3.0, 5.5)


def test_profile_rounds_half_up_exactly(spark):
    # 0.0625 and 0.0635 per minute at scale 1000 -> 62.5 and 63.5: mean 63 -> 0.063
    df = spark.createDataFrame([(62,), (63,), (64,), (65,)], "v long")
    row = profile(df, [], scale=1000, keep_empty=True).collect()[0]
    assert row.AVG == 0.0635  # 63.5 / 1000 exactly, no binary drift
    assert row.Q1 == 0.0628  # 62.75 -> 0.06275 -> half up at 4 places


def test_kda(spark):
    df = spark.createDataFrame([(3, 2, 4), (3, 0, 4), (None, 1, 1)], "k int, d int, a int")
    got = [r[0] for r in df.select(D.kda("k", "d", "a")).collect()]
    assert got == [3.5, 7.0, None]


def test_per_minute_rounding_and_zero_duration(spark):
    df = spark.createDataFrame([(1, 960), (5, 0), (None, 600)], "c int, d int")
    got = [r[0] for r in df.select(D.per_minute("c", "d")).collect()]
    assert got == [0.063, None, None]


def test_surrender_timing_and_buckets(spark):
    df = spark.createDataFrame([(1199,), (1200,)], "game_duration int")
    rows = df.select(
        D.surrender_minute().alias("m"), D.is_early().alias("e"), D.bucket_label(D.bucket_start()).alias("b")
    ).collect()
    assert [tuple(r) for r in rows] == [(19, True, "[15 - 20]"), (20, False, "[20 - 25]")]


def test_valid_participants_filter(spark):
    rows = [
        match(1, duration=899),
        match(2, duration=900),
        match(3, participants=[participant(s, individual_position="Invalid") for s in range(1, 11)]),
        match(4, participants=[participant(s, individual_position=None) for s in range(1, 11)]),
        match(5, version=None),
    ]
    got = M.valid_participants(matches_df(spark, rows)).select("game_id").distinct().collect()
    assert [r.game_id for r in got] == [2]


def test_parse_bool(spark):
    df = spark.createDataFrame([(" True ",), ("FALSE",), ("yes",), ("",), (None,)], "t string")
    assert [r[0] for r in df.select(D.parse_bool("t")).collect()] == [True, False, None, None, None]


def _player_games(player: str, champions: list[str], queues: list[int] | None = None, start: int = 0):
    """One game per champion entry; the player sits in slot 1, others are filler."""
    out = []
    for i, champ in enumerate(champions):
        parts = [participant(1, puuid=player, champion_name=champ)] + [
            participant(s, puuid=f"{player}-mate-{i}-{s}") for s in range(2, 11)
        ]
        q = queues[i] if queues else 420
        out.append(match(start + i, queue=q, participants=parts))
    return out


def test_frequent_champion_threshold_is_inclusive(spark):
    champs = ["A"] * 7 + ["B"] * 6 + ["C"] * 87
    rows = PL.player_rows(matches_df(spark, _player_games("p", champs)))
    kept = {r.champion_name for r in PL.frequent_champion_rows(rows).where("puuid = 'p'").collect()}
    assert kept == {"A", "C"}


def test_main_position_threshold_is_strict(spark):
    def games(champ, n_top, n_total, start):
        out = []
        for i in range(n_total):
            pos = "TOP" if i < n_top else ["JUNGLE", "MIDDLE", "BOTTOM"][i % 3]
            parts = [participant(1, champion_name=champ, individual_position=pos)] + [
                participant(s, champion_name=f"filler{s}") for s in range(2, 11)
            ]
            out.append(match(start + i, participants=parts))
        return out

    df = matches_df(spark, games("X", 35, 100, 0) + games("Y", 36, 100, 1000))
    pairs = K.main_positions(M.valid_participants(df)).collect()
    top = {(r.champion_name, r.individual_position) for r in pairs if r.champion_name in ("X", "Y") and r.individual_position == "TOP"}
    assert top == {("Y", "TOP")}


def test_ranked_or_draft(spark):
    games = _player_games("a", ["A"] * 10, [420] + [400] * 9) + _player_games("b", ["B"] * 3, [400] * 3, start=100)
    rows = K.ranked_or_draft(K.supported_queue_rows(matches_df(spark, games)))
    counts = {r.puuid: r["count"] for r in rows.where("puuid in ('a', 'b')").groupBy("puuid").count().collect()}
    assert counts == {"a": 1, "b": 3}


def test_highlights_direction_and_drops(spark):
    cols = "puuid string, champion string, position string, win boolean, metric string, " + ", ".join(
        f"{p}{s} double" for p in ("", "ref_", "global_") for s in ("AVG", "Q1", "Q2", "Q3")
    )
    base = (5.0, 3.0, 5.0, 7.0)
    glob = (1.0, 1.0, 1.0, 1.0)
    data = [
        ("p", "c", "TOP", True, "above", 6.0, 4.0, 6.0, 8.0, *base, *glob),
        ("p", "c", "TOP", True, "below", 4.0, 2.0, 4.0, 6.0, *base, *glob),
        ("p", "c", "TOP", True, "tie", 6.0, 3.0, 6.0, 8.0, *base, *glob),
        ("p", "c", "TOP", True, "noglobal", 6.0, 4.0, 6.0, 8.0, *base, None, None, None, None),
    ]
    got = {r.metric: r.direction for r in PL.player_highlights(spark.createDataFrame(data, cols)).collect()}
    assert got == {"above": "above", "below": "below"}


def test_player_and_baseline_surrenders(spark):
    durations = [600, 900, 1199, 1200, 1800]
    games = []
    for i, d in enumerate(durations):
        surr = d != 1800
        parts = [participant(s, puuid="p" if s == 1 else f"m{i}{s}", game_ended_in_surrender=surr) for s in range(1, 11)]
        games.append(match(i, duration=d, participants=parts))
    df = matches_df(spark, games)
    rows = PL.player_rows(df, ["game_ended_in_surrender"])
    s = PL.player_surrender_summary(rows).where("puuid = 'p'").collect()[0]
    assert (s.total_games, s.surrendered, s.pct_surrendered, s.pct_early, s.pct_late) == (5, 3, 60.0, 66.67, 33.33)
    curve = {r.minute: r.percent for r in PL.player_surrender_curve(rows).where("puuid = 'p'").collect()}
    assert curve == {15: 33.33, 19: 33.33, 20: 33.33}
    rates = B.surrender_baseline(B.baseline_facts(df)).collect()[0]
    assert rates.percentageGamesSurrendered == 75.0


def test_no_surrenders_gives_null_shares(spark):
    df = matches_df(spark, [match(1), match(2)])
    rates = B.surrender_baseline(B.baseline_facts(df)).collect()[0]
    assert tuple(rates) == (0.0, None, None)


def test_objectives_by_surrender_shares(spark):
    games = []
    for i in range(4):
        surr = i == 0
        parts = [participant(s, game_ended_in_surrender=surr) for s in range(1, 11)]
        teams = [team(100, True, first_tower=True), team(200, False, first_tower=False)]
        games.append(match(i, duration=1500, participants=parts, teams=teams))
    out = O.objectives_by_surrender(M.team_objective_rows(matches_df(spark, games)))
    r = out.where("won and surrendered").collect()[0]
    assert (r.game_share_pct, r.first_tower_pct, r.first_tower_pct_in_group) == (25.0, 25.0, 100.0)


def test_constant_measure_has_null_correlation_ranked_last(spark):
    games = [
        match(i, duration=1500, teams=[team(100, True, towers=5 + i % 2), team(200, False, towers=i % 2)])
        for i in range(4)
    ]
    corr = O.objective_win_correlation(M.team_objective_rows(matches_df(spark, games)))
    ranked = {r.measure: (r.correlation, r.rank) for r in O.rank_objectives(corr).collect()}
    assert ranked["atakhan"][0] is None
    assert ranked["towers"][1] == 1
    assert ranked["atakhan"][1] > ranked["towers"][1]


def test_ordered_results_profiles_order(spark):
    from matchlens.operators.ordering import ordered_results

    df = spark.createDataFrame(
        [("TOP", False, "b"), ("JUNGLE", True, "a"), ("TOP", True, "z"), ("TOP", True, "a")],
        "position string, win boolean, metric string",
    )
    got = [tuple(r) for r in ordered_results(df, "profiles", 3).collect()]
    assert got == [("JUNGLE", True, "a"), ("TOP", True, "a"), ("TOP", True, "z")]


def test_game_level_baselines_read_two_participant_fields(spark, sf001):
    import re

    from matchlens.plans import baselines

    spark.conf.set("spark.sql.maxMetadataStringLength", 10_000)
    facts = baselines._facts(spark, sf001, ())
    read = re.findall(r"participants:array<struct<([^>]*)>>", facts._jdf.queryExecution().executedPlan().toString())
    assert read and all(len(fields.split(",")) <= 4 for fields in read)


def test_games_are_deduplicated_as_one_array_per_field(spark):
    games = matches_df(spark, [match(1, participants=[participant(1), participant(2)])])
    for rows in (M.participants(games, ["puuid", "kills"]), M.participant_facts(games, ["puuid", "kills"])):
        above, below = rows._jdf.queryExecution().optimizedPlan().toString().split("Aggregate ", 1)
        assert "arrays_zip" in above and "arrays_zip" not in below
        assert sorted((r.slot, r.puuid) for r in rows.collect()) == [(1, "player-1"), (2, "player-2")]
