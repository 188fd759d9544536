"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchlens.sources.tables import read_table, shared_root


def matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "matches")


def output_folder(spark: SparkSession, name: str) -> str:
    """Fixed output folder of a published result under the shared root; each run replaces it."""
    return f"{shared_root(spark)}/matchlens/published/{name}"
