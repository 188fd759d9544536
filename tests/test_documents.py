"""Properties of the approximate baselines and of the assembled report documents."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from matchlens.operators import baselines as B
from matchlens.operators.metrics import metric_rows
from matchlens.plans import baselines, reports
from matchlens.plans._common import matches
from tests.conftest import data_dir


def test_approx_role_baseline_ranks_within_one_percent(spark):
    tables = data_dir("sf0.01")
    facts = B.baseline_facts(matches(spark, tables))
    values = metric_rows(B.ladder_facts(facts), ["individual_position", "win"]).select(
        F.col("individual_position").alias("position"), "win", "metric", F.round(F.col("v") / F.col("scale"), 4).alias("x")
    )
    approx = baselines.approx_role_baseline(spark, tables)
    exact = {(r.position, r.win, r.metric): r for r in baselines.build_role_baseline(spark, tables).collect()}
    joined = values.join(approx, ["position", "win", "metric"])
    checks = []
    for i, (q, p) in enumerate((("Q1", 0.25), ("Q2", 0.5), ("Q3", 0.75))):
        checks += [
            F.count_if(F.col("x") < F.col(q) - 1e-9).alias(f"below{i}"),
            F.count_if(F.col("x") <= F.col(q) + 1e-9).alias(f"upto{i}"),
        ]
    stats = joined.groupBy("position", "win", "metric", "Q1", "Q2", "Q3", "AVG").agg(F.count(F.lit(1)).alias("n"), *checks)
    for r in stats.collect():
        assert r.Q1 <= r.Q2 <= r.Q3
        assert r.AVG == exact[(r.position, r.win, r.metric)].AVG
        for i, p in enumerate((0.25, 0.5, 0.75)):
            target = p * r.n
            # some rank of the returned value lies within 1% of n of the exact rank
            assert r[f"below{i}"] <= target + 0.01 * r.n + 1 and r[f"upto{i}"] >= target - 0.01 * r.n - 1


def _outcomes(row, names, ref_names):
    out = {}
    for prefix in ("win", "loose"):
        if row[f"{prefix}_{names[0][1]}"] is None:
            continue
        out[prefix] = {
            "playerStats": {k: row[f"{prefix}_{c}"] for k, c in names},
            "challengerStats": {k: row[f"{prefix}_ref_{c}"] for k, c in ref_names},
        }
    return out


def test_report_documents_equal_their_sections(spark):
    tables = data_dir("sf0.001")
    docs = {r.puuid: json.loads(r.report) for r in reports.player_reports(spark, tables).collect()}
    assert docs
    stat = [("average", "average"), ("q1", "q1"), ("median", "median"), ("q3", "q3")]
    for section, job in (("pings", reports.report_pings), ("kda", reports.report_kda), ("damage", reports.report_damage)):
        expected: dict = {}
        for r in job(spark, tables).orderBy("puuid", "metric", "champion", "position").collect():
            entry = {"champion": r.champion, "lane": r.lane, **_outcomes(r, stat, stat)}
            expected.setdefault(r.puuid, {}).setdefault(r.metric, []).append(entry)
        for puuid, doc in docs.items():
            assert doc[section] == expected.get(puuid, {}), (section, puuid)
    mk = [(f"{n}Kills", f"{n}_kills") for n in ("double", "triple", "quadra", "penta")]
    expected_mk: dict = {}
    for r in reports.report_multi_kills(spark, tables).orderBy("puuid", "champion", "position").collect():
        expected_mk.setdefault(r.puuid, []).append({"champion": r.champion, "lane": r.lane, **_outcomes(r, mk, mk)})
    tops = {r.puuid: [e.asDict() for e in r.top_champions] for r in reports.report_top_champions(spark, tables).collect()}
    tips = {r.puuid: r.tips for r in reports.split_tips(spark, tables).collect()}
    for puuid, doc in docs.items():
        assert doc["multiKills"] == expected_mk.get(puuid, [])
        assert doc["keyHighlights"] == {"keyHighlights": {"topChampions": tops.get(puuid, [])}}
        assert doc["tips"] == (tips.get(puuid) or {})
        assert set(doc) == {"username", "tag", "keyHighlights", "pings", "kda", "damage", "multiKills",
                            "gameDuration", "surrenders", "spells_pressed", "tips"}
        assert doc["surrenders"]["challengerStats"]["SurrenderCurve"] is not None
        assert doc["gameDuration"]["chall_duration"]["average"] is not None
