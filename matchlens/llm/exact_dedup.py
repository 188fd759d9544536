"""Exact deduplication with an extendible-hash index kept on shared files.

Texts are keyed by a 64-bit hash of their bytes.  A directory of key prefixes is
doubled until no bucket holds more than ``bucket_rows`` distinct keys.  Documents are
then routed to their bucket, and copies are found there: rows with one key form a
chain, in which texts are compared byte by byte.  Copies are combined inside the
reading tasks first, so a text that makes up a third of the corpus is one row per
task, not a hot key.  Later lookups go through the directory to the same buckets.

Null text counts as empty; empty texts are copies of each other.  A row without
an id cannot be told apart from another such row and always stays.  Different
texts under one id are judged each by its own copies.  An empty table gives an
empty result.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.tables import read_table, run_folder, stored

KEY_BITS = 64
#: Bits of a key that the directory can tell apart: it never has more than 65,536 slots and is broadcast.
MAX_DEPTH = 16
#: Name of the working column that holds a text's place in the index beside a table's own columns.
PLACE = "place_in_the_index_of_texts"


class TextIndex(NamedTuple):
    """``entries``: ``bucket``, ``key``, ``digest`` (SHA-256), ``keep_id`` (largest id with that text) and ``group_size``.

    ``directory``: the ``bucket`` of every ``slot``, which is the first ``MAX_DEPTH`` bits of a key.
    """

    entries: DataFrame
    directory: DataFrame


def bucket_directory(keys: DataFrame, bucket_rows: int) -> DataFrame:
    """``slot`` to ``bucket``, for the slots that have keys.

    A bucket is named by its depth and bits; it is the shortest prefix of a slot that
    at most ``bucket_rows`` of the distinct ``keys`` share.  Where so many keys would
    need more slots than there are, buckets hold up to four times a slot's mean instead.
    """
    slots = keys.distinct().groupBy(slot_of("key").alias("slot")).agg(F.count("*").alias("n"))
    room = slots.agg(F.greatest(F.lit(bucket_rows), F.sum("n") * 4 / 2**MAX_DEPTH)).scalar()
    depths = slots.withColumn("depth", F.explode(F.sequence(F.lit(0), F.lit(MAX_DEPTH))))
    depths = depths.withColumn("prefix", F.expr(f"shiftrightunsigned(slot, {MAX_DEPTH} - depth)"))
    full = depths.groupBy("depth", "prefix").agg(F.sum("n").alias("n"))
    fits = full.where((F.col("n") <= room) | (F.col("depth") == MAX_DEPTH)).drop("n")
    # There are at most twice as many prefixes as slots.
    return depths.drop("n").join(F.broadcast(fits), ["depth", "prefix"]).groupBy("slot").agg(F.min(F.struct("depth", "prefix")).alias("bucket"))


def slot_of(key: str) -> Column:
    return F.expr(f"shiftrightunsigned({key}, {KEY_BITS - MAX_DEPTH})")


def routed(rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Add each row's ``bucket`` by its ``key``."""
    return rows.withColumn("slot", slot_of("key")).join(F.broadcast(directory), "slot").drop("slot")


def keyed_texts(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return documents.select(F.col(id_col).alias("id"), text.alias("text"), F.xxhash64(text).alias("key"))


def digest_of(text: Column | str) -> Column:
    return F.unhex(F.sha2(text, 256))


def index_texts(
    documents: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text", bucket_rows: int = 4096
) -> TextIndex:
    """Write the index of all distinct texts under ``folder``; each bucket lies in one file, ordered by key."""
    keyed = keyed_texts(documents, id_col, text_col)
    directory = stored(bucket_directory(keyed.select("key"), bucket_rows), f"{folder}/directory")
    # Within a bucket, rows of one key are a chain, and equal texts of a chain are copies.
    copies = routed(keyed, directory).groupBy("bucket", "key", "text").agg(F.max("id").alias("keep_id"), F.count("*").alias("group_size"))
    entries = copies.select("bucket", "key", digest_of("text").alias("digest"), "keep_id", "group_size")
    owned = entries.repartition("bucket").sortWithinPartitions("bucket", "key")
    return TextIndex(stored(owned, f"{folder}/buckets"), directory)


def find_copies(documents: DataFrame, index: TextIndex, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Look every document up in its bucket: one row per document, dropped ones too."""
    keyed = keyed_texts(documents, id_col, text_col)
    probes = routed(keyed.select(F.col("id").alias("doc_id"), "key", digest_of("text").alias("digest")), index.directory)
    return probes.join(index.entries, ["bucket", "key", "digest"]).select(
        "doc_id", "keep_id", "group_size",
        (F.col("doc_id").isNull() | (F.col("doc_id") == F.col("keep_id"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_copies(documents: DataFrame, folder: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents, each distinct text once: of equal texts the row with the largest id stays.

    If that row is repeated, one of its repeats stays.
    """
    index = index_texts(documents, folder, id_col, text_col)
    kept = index.entries.select(F.col("keep_id").alias(id_col), F.struct("key", "digest").alias(PLACE))
    text = F.coalesce(F.col(text_col), F.lit(""))
    place = F.struct(F.xxhash64(text).alias("key"), digest_of(text).alias("digest"))
    named = documents.where(F.col(id_col).isNotNull()).withColumn(PLACE, place)
    # The join has gathered rows by id and place, so repeats are found without another shuffle.
    distinct = named.join(kept, [id_col, PLACE], "left_semi").dropDuplicates([id_col, PLACE])
    return distinct.select(*documents.columns).union(documents.where(F.col(id_col).isNull()))


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document the copy that stays, the size of its group and whether it is kept."""
    documents = read_table(spark, tables_dir, "documents")
    return find_copies(documents, index_texts(documents, run_folder(spark, "exact-copies")))
