"""The Bloom filter keeps every member and few others."""

from __future__ import annotations

from pyspark.sql import functions as F

from matchlens.operators import filters


def test_members_pass_and_few_others(spark):
    ids = spark.range(200_000).select(F.concat(F.lit("EUW1_"), F.col("id")).alias("match_id"), "id")
    wanted = ids.where("id % 20 = 0").select("match_id").unionByName(spark.createDataFrame([(None,)], "match_id string"))
    rows = ids.unionByName(ids.where("id < 10")).unionByName(spark.createDataFrame([(None, -1)], "match_id string, id long"))
    found = filters.possibly_in(rows, wanted, "match_id")
    assert found.columns == ["match_id", "id"]
    assert found.where("id % 20 = 0").count() == 10_001
    assert found.where("id % 20 <> 0").count() < 20


def test_a_full_filter_loses_no_member(spark, monkeypatch):
    monkeypatch.setattr(filters, "WORDS", 4)
    ids = spark.range(5000)
    assert filters.possibly_in(ids, ids.where("id % 2 = 0"), "id").where("id % 2 = 0").count() == 2500
    assert filters.possibly_in(ids, ids.where("id < 0"), "id").count() == 0
