"""Players' profiles don't depend on how their rows are gathered, and no task has to hold many of them."""

from __future__ import annotations

import pytest

from matchlens.operators import matches as M
from matchlens.operators import players as PL
from matchlens.plans._common import matches
from tests.conftest import data_dir
from tests.helpers import assert_same_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_busy_players_have_the_same_profiles(spark, monkeypatch, folder):
    rows = PL.player_rows(matches(spark, data_dir(folder)), PL.FACT_FIELDS).persist()
    ordinary = PL.player_profiles(rows).collect()
    for games in (0, 3):
        monkeypatch.setattr(PL, "BUSY_GAMES", games)
        assert_same_rows(PL.player_profiles(rows).collect(), ordinary, tol=0)


def test_many_rows_are_dealt_to_more_tasks(spark, monkeypatch):
    rows = PL.player_rows(matches(spark, data_dir("sf0.001")), PL.FACT_FIELDS).persist()
    ordinary = PL.player_profiles(rows).collect()
    monkeypatch.setattr(PL, "GATHERED_ROWS", 50)
    dealt = PL.player_profiles(rows)
    tasks = -(-rows.count() // 50)
    assert tasks > spark.sparkContext.defaultParallelism
    assert f", {tasks}), REPARTITION_BY_NUM" in dealt._jdf.queryExecution().executedPlan().toString()
    assert_same_rows(dealt.collect(), ordinary, tol=0)


def test_joins_do_not_merge_the_tasks_that_gather_rows(spark, monkeypatch):
    rows = PL.player_rows(matches(spark, data_dir("sf0.001")), PL.FACT_FIELDS).persist()
    monkeypatch.setattr(PL, "GATHERED_ROWS", -(-rows.count() // 10))
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions, tasks in ((64, 10), (10, 11)):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            profiles = PL.player_profiles(rows)
            profiles.collect()
            assert f", {tasks}), REPARTITION_BY_NUM" in profiles._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0]
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


@pytest.mark.parametrize("participants", [M.participants, M.participant_facts])
def test_reading_tasks_do_not_sort_games(spark, participants):
    rows = participants(matches(spark, data_dir("sf0.001")), ["puuid", "kills"])
    above, reading = rows._jdf.queryExecution().executedPlan().toString().split("Exchange", 1)
    assert "Sort" in above
    assert "Sort" not in reading
