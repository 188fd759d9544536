"""Highlights and reports worked out by hand on invented games with clear main positions."""

from __future__ import annotations

import json

import pytest

from matchlens.plans import players, reports, tiers
from tests.builders import write_games_of_ace


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    write_games_of_ace(spark, folder)
    return folder


WON = (4.4, 4.0, 4.0, 4.0)
LOST = (2.0, 1.5, 2.0, 2.5)


def test_highlights_are_wholly_above_or_below(spark, tables):
    got = {
        (r.puuid, r.win, r.metric): (r.AVG, (r.ref_AVG, r.ref_Q1, r.ref_Q2, r.ref_Q3), r.direction)
        for r in players.player_highlights(spark, tables).collect()
    }
    expected = {}
    for metric in ("kda", "kills"):  # nobody died or assisted, so kda equals kills
        expected |= {
            ("high", True, metric): (10.0, WON, "above"),
            ("low", True, metric): (0.0, WON, "below"),
            ("high", False, metric): (1.0, LOST, "below"),
            ("d", False, metric): (3.0, LOST, "above"),
        }
    assert got == expected


def test_combat_section_pairs_outcomes(spark, tables):
    rows = {(r.puuid, r.metric): r for r in reports.report_kda(spark, tables).collect()}
    assert set(rows) == {(p, m) for p in ("high", "low", "d") for m in ("kda", "kills")}
    r = rows["high", "kills"]
    assert (r.champion, r.position, r.lane) == ("Ace", "TOP", "top")
    assert (r.win_average, r.win_ref_average, r.win_ref_q1, r.loose_average, r.loose_ref_q1) == (10.0, 4.4, 4.0, 1.0, 1.5)
    assert rows["low", "kills"].loose_average is None
    assert reports.report_pings(spark, tables).count() == 0


def _line(metric: str, win: bool, player: str, top: str) -> str:
    return (
        f"[{metric}: championName{{Ace}}, individualPosition{{TOP}}, win{{{win}}}, "
        f"player{{{player}, {player}, {player}, {player}}}, challenger{{{top}}}]"
    )


def test_prompt_text(spark, tables):
    prompts = {r.puuid: r.prompt for r in reports.advice_prompts(spark, tables).collect()}
    lost, won = "2.0, 1.5, 2.0, 2.5", "4.4, 4.0, 4.0, 4.0"
    lines = [_line(m, w, p, t) for w, p, t in ((False, "1.0", lost), (True, "10.0", won)) for m in ("kda", "kills")]
    assert prompts["high"] == "The playere division is GOLD.\n" + ", ".join(lines)
    assert prompts["low"].startswith("The playere division is UNRANKED.\n")


def test_report_document(spark, tables):
    docs = {r.puuid: json.loads(r.report) for r in reports.player_reports(spark, tables).collect()}
    top = dict(zip(("average", "q1", "median", "q3"), WON))
    kills = docs["high"]["kda"]["kills"]
    assert [(e["champion"], e["lane"]) for e in kills] == [("Ace", "top")]
    assert kills[0]["win"] == {"playerStats": dict.fromkeys(top, 10.0), "challengerStats": top}
    assert kills[0]["loose"]["playerStats"] == dict.fromkeys(top, 1.0)
    assert "loose" not in docs["low"]["kda"]["kills"][0]
    assert docs["a"]["kda"] == {}  # ties with the quartiles
    assert docs["high"]["tips"] == {"tips1": " Ward more"}


def test_knowledge_documents_restate_the_baselines(spark, sf001):
    areas = tiers.tier_improvement_areas(spark, sf001).collect()
    docs = {(r.kind, r.subject, r.position): r for r in tiers.knowledge_base_documents(spark, sf001).collect()}
    assert {(s, p) for k, s, p in docs if k == "division"} == {(r.tier, r.position) for r in areas}
    for (kind, subject, position), doc in docs.items():
        lines = doc.text.split("\n")
        assert len(lines) == doc.facts
        name = "championName" if kind == "champion" else "division"
        assert all(f": {name}{{{subject}}}, individualPosition{{{position}}}, win{{" in line for line in lines)
        assert lines == sorted(lines, key=lambda line: (line[1:].split(":")[0], "win{True}" in line))
