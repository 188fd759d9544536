"""Sources and sinks: validation, extraction, layouts, round trips and restart safety.

Payload bodies, pages and lines here are invented for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import re

import pytest
from pyspark.sql import types as T

from matchlens import catalog as C
from matchlens.functions.derived import parse_bool
from matchlens.plans import files
from matchlens.sources import flat_files as FF
from matchlens.sources import wide_lines as W
from matchlens.sources.roster_files import read_roster, write_roster
from tests.builders import match, matches_df, participant


def _camel(obj):
    if isinstance(obj, dict):
        return {C.camel(k): _camel(v) for k, v in obj.items()}
    if isinstance(obj, list):
        return [_camel(x) for x in obj]
    return obj


def payload_body(game_id: int, **info_overrides) -> dict:
    """A made-up service response for one game, in the service's camelCase."""
    m = match(game_id)
    doc = {"metadata": {"matchId": m["match_id"], "participants": m["participant_ids"]}, "info": _camel(m["info"])}
    doc["info"]["platformId"] = "EUW1"
    doc["info"].update(info_overrides)
    return doc


def _payloads(spark, rows):
    schema = "match_id string, seed_puuid string, landed_at timestamp, http_status int, body string"
    return spark.createDataFrame(rows, schema)


def _wide_line(m: dict, with_queue: bool) -> str:
    df_fields = []
    df_fields += m["participant_ids"]
    info = m["info"]
    header = [info["game_creation"], info["game_duration"], info["game_id"], info["game_version"], info["platform_id"]]
    if with_queue:
        header.append(info["queue_id"])
    df_fields += header
    for t in info["teams"]:
        o = t["objectives"]
        df_fields += [t["team_id"], t["win"], o["tower"]["kills"], o["tower"]["first"], o["atakhan"]["first"],
                      o["baron"]["kills"], o["dragon"]["kills"], o["horde"]["kills"], o["rift_herald"]["kills"]]
    for p in info["participants"]:
        df_fields += [p[n] for n, _ in C.PARTICIPANT_FIELDS]
    return ";".join("" if v is None else str(v) for v in df_fields)


def test_wide_lines_layouts_and_rejects(spark):
    m = match(11)
    v1 = _wide_line(m, with_queue=False)
    v2 = _wide_line(m, with_queue=True)
    lines = spark.createDataFrame(
        [("v1/ladder_1.csv", 0, v1), ("v2/ladder_1.csv", 0, v2), ("v1/ladder_2.csv", 0, v2)],
        "shard string, line_no int, line string",
    )
    split = W.split_lines(lines)
    accepted = {(r.shard, r.accepted) for r in split.collect()}
    assert accepted == {("v1/ladder_1.csv", True), ("v2/ladder_1.csv", True), ("v1/ladder_2.csv", False)}
    docs = {r.shard: r.asDict(recursive=True) for r in W.to_stored_matches(split).collect()}
    assert docs["v2/ladder_1.csv"]["info"]["participants"] == m["info"]["participants"]
    assert docs["v2/ladder_1.csv"]["info"]["queue_id"] == 420
    assert docs["v1/ladder_1.csv"]["info"]["queue_id"] is None


def test_every_accepted_line_is_kept(spark, scratch):
    nameless = match(12)
    nameless["info"]["game_id"] = None
    lines = [("v2/ladder_1.csv", 3, _wide_line(match(11), True)), ("v2/ladder_1.csv", 2, _wide_line(match(11), True))]
    lines += [("v2/ladder_1.csv", 5, _wide_line(nameless, True)), ("v1/ladder_1.csv", 1, "too;short")]
    spark.createDataFrame(lines * 2, "shard string, line_no int, line string").write.parquet(f"{scratch}/wide_match_lines.parquet")
    found = files.import_wide_match_lines(spark, scratch, f"{scratch}/out").collect()
    assert [(r.game_id, r.line_no) for r in found] == [(11, 2)]
    kept = {name: sorted(r.line_no for r in spark.read.parquet(f"{scratch}/out/{name}").collect()) for name in ("accepted", "rejects", "matches")}
    assert kept == {"accepted": [2, 3, 5], "rejects": [1], "matches": [2]}


def test_quoted_shards_are_read_back(spark, scratch):
    names = ["semi;colon", 'quo"te', "two\nlines", "plain", ""]
    games = [match(20 + i, corpus=c, participants=[participant(s, riot_id_game_name=names[(s + i) % 5] or None) for s in range(1, 11)])
             for i, c in enumerate(("ladder", "specialist", "ladder"))]
    FF.write_match_shards(FF.wide_lines(matches_df(spark, games)), f"{scratch}/shards")
    back = W.to_stored_matches(W.read_match_shards(spark, f"{scratch}/shards")).collect()
    found = {r.info.game_id: r.asDict(recursive=True) for r in back}
    for game in games:
        own = found[game["info"]["game_id"]]
        assert (own["corpus"], own["participant_ids"], own["info"]) == (game["corpus"], game["participant_ids"], game["info"])


def test_wide_export_then_import_round_trip(spark):
    games = [match(20, participants=[participant(s, riot_id_game_name="semi;colon" if s == 1 else f"n{s}") for s in range(1, 11)]), match(21)]
    lines = FF.wide_lines(matches_df(spark, games)).collect()
    plain = [r for r in lines if r.game_id == 21]
    back = W.to_stored_matches(
        W.split_lines(spark.createDataFrame([("v2/ladder_9.csv", 0, plain[0].line)], "shard string, line_no int, line string"))
    ).collect()[0].asDict(recursive=True)
    assert back["info"]["participants"] == games[1]["info"]["participants"]
    quoted = [r for r in lines if r.game_id == 20][0].line
    assert '"semi;colon"' in quoted


def test_utf16_roster_round_trip(spark, scratch):
    schema = T.StructType([T.StructField(n, T.StringType()) for n in ("champion", "game_name", "tag_line")])
    df = spark.createDataFrame([("Élowen", "Zoë Ærin", "ÉU1"), ("Kel'Thassa", "plain", "T")], schema)
    write_roster(df, f"{scratch}/r", "UTF-16")
    back = read_roster(spark, f"{scratch}/r", schema, "UTF-16")
    assert sorted(back.collect()) == sorted(df.collect())


def test_boolean_text_is_trimmed_of_any_white_space(spark):
    rows = spark.createDataFrame([("\tTrue",), ("false\r\n",), ("yes",)], "t string")
    assert [r[0] for r in rows.select(parse_bool("t")).collect()] == [True, False, None]


def test_history_files_keep_lines_without_a_player_id(spark, scratch):
    parts = [participant(s, puuid=None if s < 3 else f"p{s}") for s in range(1, 11)]
    lines = FF.player_lines(matches_df(spark, [match(1, participants=parts)]))
    FF.write_player_histories(lines, f"{scratch}/h")
    ids = [r.puuid for r in FF.read_player_lines(spark, f"{scratch}/h").collect()]
    assert sorted(ids, key=str) == [None, None, "p10", *[f"p{s}" for s in range(3, 10)]]
