"""Published row orders of the result tables.

Order matters only where a table is published; every other operator leaves it
to the consumer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Sort keys per result kind: (column, descending).
ORDERS: dict[str, list[tuple[str, bool]]] = {
    "profiles": [("position", False), ("win", True), ("metric", False)],
    "duration": [("position", True), ("win", True)],
    "multi_kill": [("champion", True), ("position", True), ("win", True)],
    "surrender_curve": [("minute", False)],
}


def _keys(kind: str) -> list[Column]:
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in ORDERS[kind]]


def ordered_results(df: DataFrame, kind: str, limit: int | None = None) -> DataFrame:
    """``df`` sorted in the published order of ``kind``; the first ``limit`` rows when given."""
    out = df.orderBy(*_keys(kind))
    return out.limit(limit) if limit is not None else out


def with_ordinal(df: DataFrame, kind: str, per: Sequence[str] = ()) -> DataFrame:
    """``df`` with ``ordinal``, each row's place (from 1) in the published order of ``kind``.

    Places are counted within each group of ``per``.  A group is ranked by one
    task, so it must be bounded: a baseline, or one player's results.
    """
    return df.select(F.row_number().over(Window.partitionBy(*per).orderBy(*_keys(kind))).alias("ordinal"), *df.columns)
