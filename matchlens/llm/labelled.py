"""Labelled documents for training: a bounded sample that leaves the held-out fifth alone."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for measuring: the checksum of its id, as text, divides by five."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def training_texts(documents: DataFrame, labels: DataFrame, label: str, max_rows: int) -> DataFrame:
    """``text`` and ``label`` of about ``max_rows`` labelled documents that aren't held out.

    Rows are taken by a hash of the id, at the rate that gives ``max_rows``;
    with fewer labels than that all are taken.  Null labels are left out.
    """
    usable = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id")))
    rate = min(1.0, max_rows / max(1, usable.count()))
    drawn = F.shiftrightunsigned(F.xxhash64("doc_id", F.lit("sample")), 11) <= int(rate * 2**53)
    chosen = usable.where(drawn).select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    # The sample's size is bounded by max_rows, so its ids and labels fit every task.
    joined = documents.join(F.broadcast(chosen), documents["doc_id"] == chosen["labelled_id"])
    return joined.select(documents["text"], chosen["label"], chosen["labelled_id"])
