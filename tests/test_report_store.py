"""Report documents: one store for all jobs that write them, and reports on request; games are invented."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from matchlens.plans import reports
from tests.builders import write_games_of_ace


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    write_games_of_ace(spark, folder)
    return folder


@pytest.fixture(scope="module")
def published(spark, tables, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("published"))
    rows = reports.player_reports(spark, tables, root).collect()
    return root, {r.puuid: json.loads(r.report) for r in rows}


def test_requests_by_name(spark, tables, published, scratch):
    now = dt.datetime(2025, 6, 1)
    accounts = [("high", " High Player ", "EUW"), ("low", "Low", "EUW"), ("idle", "low", "euw"), ("a", "Other", "EUW")]
    spark.createDataFrame([(*a, now) for a in accounts], "puuid string, game_name string, tag_line string, looked_up_at timestamp").write.mode(
        "overwrite"
    ).parquet(f"{tables}/accounts.parquet")
    requests = spark.createDataFrame([("high player", "euw"), ("high player", "euw"), ("LOW", "EUW"), ("Nobody", "EUW")], "game_name string, tag_line string")
    found = reports.answer_report_requests(spark, tables, requests, published[0], scratch).collect()
    assert sorted((r.game_name, r.puuid or "", r.outcome, r.history_lines) for r in found) == [
        ("LOW", "idle", "no_games", 0), ("LOW", "low", "reported", 1), ("Nobody", "", "not_found", None), ("high player", "high", "reported", 2),
    ]
    assert {r.puuid: json.loads(r.report) for r in found if r.report} == {p: published[1][p] for p in ("high", "low")}
    prompts = spark.read.parquet(f"{scratch}/reports/advice_prompts").collect()
    assert {r.puuid for r in prompts} == {"high", "low"}
    written = spark.read.text(f"{scratch}/histories").select("puuid").distinct().collect()
    assert {r.puuid for r in written} == {"high", "low"}
