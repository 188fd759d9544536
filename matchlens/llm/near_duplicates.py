"""Near-duplicate documents: a chosen-path join on the Jaccard similarity of word 5-grams.

Each text is the set of its runs of five words.  In every run of the join, sets
are split by the set's sampled tokens: those smallest under the run's hash
functions, which two sets share with the probability of their similarity.  A
bucket that is still large is split by the next sampled token.  Small buckets
are compared by brute force; the join repeats until a pair at the threshold is
missed with less than ``1 - recall``.

Buckets that hold the same sets in several runs are compared once.  A bucket
that no token splits (thousands of near copies) is cut into blocks and its
block pairs are spread over tasks.  Comparisons count links and give each set
the smallest id it is linked with; pairs are never written out.  Texts with
equal sets are one entry with a count, however many there are.

Null text counts as empty.  A text of fewer than five words is one run; a text
without words has no links and is a class of its own.  Repeated rows (equal ids)
count as copies of each other and stay or go together; rows that share an id must
share their text.  Rows without an id count as copies of equal texts alone.  An
empty table gives no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.components import connected_components
from matchlens.llm.words import mixed, ngrams, word_hashes
from matchlens.sources.tables import read_table, run_folder

WORDS = 5
SIMILARITY = 0.8
#: Sampled tokens that a set follows in one run, at least and at most.
DEPTHS = (2, 3, 4)
#: Sets that are compared by brute force at once; a larger bucket is split further.
BLOCK = 256


def runs_for(recall: float, similarity: float) -> int:
    """Runs after which a pair of ``similarity`` has met with probability ``recall``, also where buckets are split to the last."""
    return math.ceil(math.log(1 - recall) / math.log(1 - similarity ** DEPTHS[-1]))


def shingles(text: str | None) -> np.ndarray:
    """The sorted distinct hashes of the text's word 5-grams, 32 bits each."""
    return np.unique((ngrams(word_hashes(text), WORDS) >> np.uint64(32)).astype(np.uint32))


def paths(tokens: np.ndarray, runs: int) -> np.ndarray:
    """For each run, the buckets of the set at each of ``DEPTHS``: a hash of its first sampled tokens."""
    seeds = np.random.default_rng(5).integers(1, 2**63, (runs * DEPTHS[-1], 1), np.uint64) | np.uint64(1)
    spread = tokens.astype(np.uint64) + np.uint64(1)
    lowest = np.concatenate([mixed(seeds[i : i + 8] * spread).min(axis=1) for i in range(0, len(seeds), 8)])
    at = np.arange(1, runs + 1, dtype=np.uint64)
    found = []
    for depth in range(DEPTHS[-1]):
        at = mixed(at * np.uint64(0x9E3779B97F4A7C15) + lowest[depth::DEPTHS[-1]])
        if depth + 1 in DEPTHS:
            found.append(at.astype(np.int64))
    return np.stack(found, axis=1)


def described_sets(documents: DataFrame, runs: int) -> DataFrame:
    """``doc_id``, ``set_key`` (equal for equal sets, null without words) and ``paths`` of every document."""
    schema = pa.schema([("doc_id", pa.int64()), ("set_key", pa.int64()), ("paths", pa.list_(pa.list_(pa.int64())))])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ways = [], []
            for text in batch["text"]:
                tokens = shingles(text.as_py())
                if len(tokens):
                    place = np.arange(1, len(tokens) + 1, dtype=np.uint64)
                    keys.append(int(mixed(mixed(tokens.astype(np.uint64)) * place).sum().astype(np.int64)))
                    ways.append(paths(tokens, runs).tolist())
                else:
                    keys.append(None)
                    ways.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(keys, pa.int64()), pa.array(ways, schema.field("paths").type)], schema=schema
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(describe, "doc_id long, set_key long, paths array<array<long>>")


def bucket_members(sets: DataFrame) -> DataFrame:
    """The buckets in which a set meets others: ``set_id``, ``copies``, ``buckets`` (per run, null if alone).

    A bucket is named by the sets in it, so runs that gather the same sets name the same bucket.
    """
    ways = sets.select("set_id", "copies", F.posexplode("paths").alias("run", "way"))
    settled = []
    for level in range(len(DEPTHS)):
        ways = ways.withColumn("path", F.col("way")[level])
        sizes = ways.groupBy("path").agg(
            F.count("*").alias("size"), F.bit_xor(F.xxhash64("set_id")).alias("bucket")
        )
        ways = ways.join(sizes.where("size > 1"), "path")
        last = level == len(DEPTHS) - 1
        settled.append(ways if last else ways.where(F.col("size") <= BLOCK))
        ways = ways.where(F.col("size") > BLOCK).drop("path", "size", "bucket")
    rows = settled[0]
    for more in settled[1:]:
        rows = rows.unionByName(more)
    met = F.map_from_entries(F.collect_list(F.struct("run", F.struct("bucket", "size"))))
    return rows.groupBy("set_id", "copies").agg(met.alias("met"))


def similar(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which of the sets are similar, as a square of booleans, by exact intersections."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, token, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = seen[token] > 1
    owner, token = owner[shared], np.cumsum(seen > 1)[token[shared]] - 1
    common = np.zeros((len(sets), len(sets)), np.float32)
    width = 8192
    order = np.argsort(token, kind="stable")
    owner, token = owner[order], token[order]
    for start in range(0, int(token[-1]) + 1 if len(token) else 0, width):
        lo, hi = np.searchsorted(token, (start, start + width))
        held = np.zeros((len(sets), width), np.float32)
        held[owner[lo:hi], token[lo:hi] - start] = 1
        common += held @ held.T
    # The small margin keeps pairs of exactly the threshold.
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-3


def compare_bucket(bucket: int, rows: list[dict], similarity: float) -> list[tuple[int, int, int]]:
    """(set_id, linked documents, smallest linked id) for the rows of one bucket or block pair.

    A pair that also met in an earlier run is left to the bucket of that run.
    """
    ids = np.array([r["set_id"] for r in rows])
    blocks = np.array([r["block"] for r in rows])
    buckets = np.array([r["buckets"] for r in rows], np.int64)
    alone = np.array([r["alone"] for r in rows], bool)
    first = np.zeros((len(ids), len(ids)), np.int64)
    unmet = np.ones_like(first, bool)
    for run in range(buckets.shape[1]):
        meet = unmet & (buckets[:, run, None] == buckets[None, :, run]) & ~alone[:, run, None] & ~alone[None, :, run]
        first[meet] = buckets[np.nonzero(meet)[0], run]
        unmet &= ~meet
    due = ~unmet & (first == bucket) & (ids[:, None] != ids)
    if len(np.unique(blocks)) > 1:
        due &= blocks[:, None] != blocks
    if not due.any():
        return []
    linked = due & similar([np.frombuffer(r["tokens"], np.uint32) for r in rows], similarity)
    copies = np.array([r["copies"] for r in rows])
    links, root, before = linked @ copies, ids.copy(), None
    reach = linked | np.eye(len(ids), dtype=bool)
    while before is None or (root != before).any():
        before, root = root, np.where(reach, root, np.iinfo(np.int64).max).min(axis=1)
    return [(int(i), int(n), int(r)) for i, n, r in zip(ids, links, root, strict=True) if n]


def find_links(documents: DataFrame, members: DataFrame, runs: int, similarity: float) -> DataFrame:
    """``set_id``, ``links`` and ``root`` of sets found similar, one row per set and bucket."""
    texts = documents.select(F.col("doc_id").cast("long").alias("set_id"), "text").join(members, "set_id")
    by_run = [F.col("met")[run] for run in range(runs)]
    texts = texts.select(
        "set_id", "text", "copies",
        F.array(*[F.coalesce(b["bucket"], F.lit(0)) for b in by_run]).alias("buckets"),
        F.array(*[b.isNull() for b in by_run]).alias("alone"),
        F.array_distinct(F.map_values("met")).alias("met"),
    )
    described = pa.schema([
        ("set_id", pa.int64()), ("copies", pa.int64()), ("buckets", pa.list_(pa.int64())), ("alone", pa.list_(pa.bool_())),
        ("met", pa.list_(pa.struct([("bucket", pa.int64()), ("size", pa.int64())]))), ("tokens", pa.binary()),
    ])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = pa.array([shingles(t.as_py()).tobytes() for t in batch["text"]], pa.binary())
            yield pa.RecordBatch.from_arrays([*(batch[f.name].cast(f.type) for f in list(described)[:-1]), tokens], schema=described)

    sets = texts.mapInArrow(read, (
        "set_id long, copies long, buckets array<long>, alone array<boolean>, "
        "met array<struct<bucket:long,size:long>>, tokens binary"
    ))
    placed = sets.withColumn("met", F.explode("met")).select("*", "met.*").drop("met")
    # A large bucket is compared as pairs of blocks; a set goes to each pair that its block is in.
    blocks = F.ceil(F.col("size") / BLOCK).cast("int")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("set_id"), blocks).cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    placed = placed.withColumn("cell", F.array(F.least("block", "other"), F.greatest("block", "other"))).drop("other", "size")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, rows = None, []

        def closed(found):
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in zip(*found, strict=True)], names=["set_id", "links", "root"]
            )

        for batch in batches:
            found = []
            for row in batch.to_pylist():
                key = (row["bucket"], row["cell"])
                if key != at:
                    found += compare_bucket(at[0], rows, similarity) if len(rows) > 1 else []
                    at, rows = key, []
                if not rows or rows[-1]["set_id"] != row["set_id"]:  # a repeated row is the same set
                    rows.append(row)
            if found:
                yield closed(found)
        found = compare_bucket(at[0], rows, similarity) if len(rows) > 1 else []
        if found:
            yield closed(found)

    gathered = placed.repartition("bucket", "cell").sortWithinPartitions("bucket", "cell", "set_id")
    return gathered.mapInArrow(compare, "set_id long, links long, root long")


def near_duplicates(documents: DataFrame, folder: str, similarity: float = SIMILARITY, recall: float = 0.999) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``links``.

    ``class_id`` is the smallest id among the documents it is linked with,
    directly or through others; ``links`` counts the other documents of at least
    ``similarity``, copies included.  Intermediate tables go under ``folder``.
    """
    spark, runs = documents.sparkSession, runs_for(recall, similarity)

    def kept(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    described = kept(described_sets(documents, runs), "documents")
    sets = described.where("set_key IS NOT NULL").groupBy("set_key").agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("copies"), F.first("paths").alias("paths")
    )
    sets = kept(sets, "sets")
    found = kept(find_links(documents, bucket_members(sets), runs, similarity), "links")
    links = found.groupBy("set_id").agg(F.sum("links").alias("others"))
    classes = connected_components(found.select(F.col("set_id").alias("a"), F.col("root").alias("b")))
    named = sets.select("set_key", "set_id", "copies").join(links, "set_id", "left").join(
        classes.select(F.col("node").alias("set_id"), "component"), "set_id", "left"
    )
    own = described.select("doc_id", F.col("set_key").alias("own_key")).join(named, F.col("own_key") == F.col("set_key"), "left")
    return own.select(
        "doc_id", F.coalesce("component", "set_id", "doc_id").alias("class_id"),
        (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).alias("links"),
    )


def drop_near_duplicates(documents: DataFrame, folder: str) -> DataFrame:
    """The documents with one of each class of near duplicates, the smallest id; rows without an id stay."""
    classes = near_duplicates(documents, folder)
    extra = classes.where(F.col("class_id") != F.col("doc_id")).select(F.col("doc_id").alias("extra_id"))
    return documents.join(extra, documents["doc_id"] == extra["extra_id"], "left_anti")


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates and the number of links of every document."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), run_folder(spark, "near-duplicates"))
