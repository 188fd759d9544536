"""Sittings, standings and off-role highlights against plain Python; small games are invented."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from matchlens.operators import baselines as B
from matchlens.operators import sittings
from matchlens.operators.metrics import metric_rows
from matchlens.plans import games, players
from matchlens.plans._common import matches
from tests.conftest import data_dir


def plain_sittings(rows, pause=60):
    """(game_number, losses_before) of each row (puuid, creation, id, slot, duration, win)."""
    found, last = {}, {}
    for puuid, creation, game, slot, duration, win in sorted(rows):
        ended, number, losses = last.get(puuid, (None, 0, 0))
        if ended is None or creation > ended + pause * 60_000:
            number = losses = 0
        found[puuid, game, slot] = (number + 1, losses)
        last[puuid] = (creation + duration * 1000, number + 1, 0 if win else losses + 1)
    return found


def test_sittings_that_last_for_days(spark):
    draw, rows = random.Random(3), []
    for player in ("a", "b", "c"):
        at = 1_740_000_000_000
        for game in range(400):
            duration = draw.randrange(900, 3000)
            rows.append((player, at, game, 1, duration, draw.random() < {"a": 0.5, "b": 0.02, "c": 0.9}[player]))
            pause = draw.choice([0, 3_600_000, 3_599_999, 1000]) if draw.random() < 0.97 else draw.choice([3_600_001, 10**9])
            at += duration * 1000 + pause
    table = spark.createDataFrame(rows, "puuid string, game_creation long, game_id long, slot int, game_duration int, win boolean")
    found = {(r.puuid, r.game_id, r.slot): (r.game_number, r.losses_before) for r in sittings.placed(table).collect()}
    assert found == plain_sittings(rows)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_sitting_results(spark, folder):
    tables = data_dir(folder)
    rows = players.ranked_or_draft(players.PL.player_rows(matches(spark, tables), game_columns=["game_creation"])).dropna(subset=["game_creation", "game_duration", "win"])
    rows = [tuple(r) for r in rows.select("puuid", "game_creation", "game_id", "slot", "game_duration", "win").collect()]
    wins = {(r[0], r[2], r[3]): r[5] for r in rows}
    expected = defaultdict(Counter)
    for key, place in plain_sittings(rows).items():
        expected[place][wins[key]] += 1
    found = {(r.game_number, r.losses_before): (r.games, r.wins, r.win_pct) for r in players.sitting_results(spark, tables).collect()}
    assert found == {p: (c.total(), c[True], pytest.approx(100 * c[True] / c.total())) for p, c in expected.items()}


def test_percentile_standings(spark, sf001):
    facts = B.baseline_facts(matches(spark, sf001))
    values = defaultdict(list)
    keys = ["champion_name", "individual_position", "win"]
    for r in metric_rows(facts, keys).select(*keys, "metric", (F.floor(F.col("v") * 10000 / F.col("scale") + 0.50001) / 10000).alias("x")).collect():
        values[r.champion_name, r.individual_position, r.win, r.metric].append(r.x)
    found = {tuple(r)[:5]: r for r in players.percentile_standings(spark, sf001).collect()}
    profiles = [r for r in players.player_profiles(spark, sf001).collect() if r.win is not None]
    expected = [r for r in profiles if values.get(tuple(r)[1:5])]
    assert len(found) == len(expected) > 1000
    for r in expected:
        own, group = found[tuple(r)[:5]], values[tuple(r)[1:5]]
        below = sum(x < r.AVG for x in group) + sum(x == r.AVG for x in group) / 2
        assert (own.AVG, own.reference_values) == (r.AVG, len(group)) and own.standing == pytest.approx(100 * below / len(group))


def test_off_role_highlights_have_no_main_position(spark):
    tables = data_dir("sf0.01")
    rows = players.off_role_highlights(spark, tables).collect()
    shares = {(r.champion_name, r.individual_position): r.percentage for r in games.position_share_by_champion(spark, tables).collect()}
    assert rows and all(shares.get((r.champion, r.position), 0) <= 35 for r in rows)
    assert {r.metric for r in rows} <= {"kda", "kills", "deaths", "assists"}
    facts = B.baseline_facts(matches(spark, tables))
    r = max(rows, key=lambda r: (r.metric == "kills", r.puuid, r.champion))
    own = facts.where((F.col("champion_name") == r.champion) & (F.col("individual_position") == r.position) & (F.col("win") == r.win))
    mean, q1 = own.agg(F.avg(r.metric), F.percentile(r.metric, 0.25)).first()
    assert (r.ref_AVG, r.ref_Q1) == (pytest.approx(mean, abs=6e-5), pytest.approx(q1, abs=6e-5))
    higher = [r[s] > r[f"ref_{s}"] for s in ("AVG", "Q1", "Q2", "Q3")]
    assert all(higher) if r.direction == "above" else not any(higher)
