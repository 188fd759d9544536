"""Crawl roster files: ';'-separated text, UTF-16 for specialist rosters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def write_roster(df: DataFrame, path: str, encoding: str = "UTF-8", partition_by: str | None = None) -> None:
    """Write a roster as headerless ';' text, replacing earlier output."""
    w = df.write.mode("overwrite").option("sep", ";").option("header", False).option("encoding", encoding)
    w = w.option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
    if partition_by:
        w = w.partitionBy(partition_by)
    w.csv(path)


def read_roster(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8") -> DataFrame:
    """Read a ';' roster with an explicit schema.

    Multi-byte encodings such as UTF-16 are read with ``multiLine`` so each
    file is decoded whole; line splitting on raw bytes would corrupt them.
    """
    return (
        spark.read.schema(schema)
        .option("sep", ";")
        .option("header", False)
        .option("encoding", encoding)
        .option("multiLine", encoding.upper() != "UTF-8")
        .csv(path)
    )
