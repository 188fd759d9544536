"""Nearest neighbours by cosine with randomly rotated one-bit codes.

Vectors are scaled to length one, rotated at random and kept as the signs of
their components: one bit each, plus one correction scalar, the inner product of
the vector with its own code.  The inner product of a query with a code, divided
by that scalar, estimates the cosine, with an error that is bounded with high
probability.  The vectors of the best estimates are compared exactly, in double
precision, and then all those whose upper bound reaches the ``k``-th best of them.

Every query meets every vector: cells of neighbouring vectors would save little
where vectors point in all directions.  A task holds a shelf of vector blocks and
reads a lane of query blocks one by one, so that neither side is sent again for
each block of the other, and passes on the ``k`` best of its shelf alone.  Vectors that are null,
zero, or hold null or non-finite components take no part, nor do those without
an id; vectors of another length than a query's are no candidates for it.  Equal
scores rank by the smaller id.  Repeated rows count once; different vectors under
one id are candidates each, but never for their own id.  An empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchlens.sources.tables import read_table, run_folder

#: Vectors and queries in a block, about.
VECTOR_BLOCK, QUERY_BLOCK = 2048, 512
#: Vector blocks on a shelf and query blocks in a lane, about, at most.
SHELF, LANE = 32, 256
#: Width of the error bound, in standard errors of the estimate.
BOUND = 3.5
#: Vectors compared exactly, for each neighbour wanted, to find the bar that the others must reach.
LIKELY = 40
#: Estimates that a task holds at once.
HELD_ESTIMATES = 1 << 21


def rotation(size: int) -> np.ndarray:
    """A random rotation, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(size).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated vectors, and each vector's inner product with its own code."""
    turned = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)) @ rotation(vectors.shape[1]).T
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])


class Shelf:
    """Vectors with their codes, in the order of their ids, that queries are compared with."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray, scalars: np.ndarray):
        order, size = np.argsort(ids, kind="stable"), vectors.shape[1]
        self.ids, self.vectors, scalars = ids[order], vectors[order], scalars[order]
        self.norms = np.sqrt((self.vectors * self.vectors).sum(axis=1))
        signs = np.unpackbits(codes[order], axis=1, count=size).astype(np.float32) * 2 - 1
        self.signs = signs / (np.sqrt(size) * scalars[:, None]).astype(np.float32)
        self.width = (BOUND * np.sqrt(np.maximum(0, 1 - scalars**2)) / scalars / np.sqrt(max(1, size - 1))).astype(np.float32)

    def estimates(self, queries: np.ndarray) -> np.ndarray:
        """Estimated cosine of each query (rows) with each vector; ``width`` is half the error bound."""
        turned = (queries / np.linalg.norm(queries, axis=1, keepdims=True)) @ rotation(queries.shape[1]).T
        return turned.astype(np.float32) @ self.signs.T

    def cosines(self, at: np.ndarray, query: np.ndarray) -> np.ndarray:
        return (self.vectors[at] * query).sum(axis=1) / (self.norms[at] * np.sqrt((query * query).sum()))

    def nearest(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, int, float]]:
        """(query_id, vec_id, score) of the ``k`` nearest for each query, exactly compared after the bounds."""
        own = np.searchsorted(self.ids, query_ids), np.searchsorted(self.ids, query_ids, "right")
        step = max(1, HELD_ESTIMATES // len(self.ids))
        for start in range(0, len(queries), step):
            for i, estimate in enumerate(self.estimates(queries[start : start + step]), start):
                estimate[own[0][i] : own[1][i]] = -np.inf
                near = np.flatnonzero(estimate > -np.inf)
                if len(near) > LIKELY * k:
                    likely = np.argpartition(estimate, -LIKELY * k)[-LIKELY * k :]
                    bar = np.partition(self.cosines(likely, queries[i]), -k)[-k]
                    reach = estimate + self.width >= bar
                    reach[likely] = True
                    near = np.flatnonzero(reach)
                exact = self.cosines(near, queries[i])
                if len(near) > k:
                    best = exact >= np.partition(exact, -k)[-k]
                    near, exact = near[best], exact[best]
                for j in np.lexsort((self.ids[near], -exact))[:k]:
                    yield int(query_ids[i]), int(self.ids[near[j]]), float(exact[j])


def blocks_of(vectors: DataFrame, count: int) -> DataFrame:
    """Vectors of equal size gathered into ``count`` blocks: ``size``, ``block`` (its number) and ``rows``."""
    placed = vectors.withColumn("block", F.pmod(F.xxhash64("id"), F.lit(count)))
    return placed.groupBy("size", "block").agg(F.collect_set(F.struct("id", "vector")).alias("rows"))


def search(embeddings: DataFrame, is_query: Column, folder: str, k: int = 5) -> DataFrame:
    """``query_id``, ``rank``, ``vec_id`` and ``score`` of the ``k`` nearest other vectors of each query."""
    spark = embeddings.sparkSession
    vector = F.col("embedding").cast("array<double>")
    fit = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    usable = embeddings.where(F.col("vec_id").isNotNull() & fit)
    vectors = usable.select(F.col("vec_id").cast("long").alias("id"), vector.alias("vector"), F.size("embedding").alias("size"), is_query.alias("asks"))

    def index(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for size, number, rows in zip(batch["size"], batch["block"], batch["rows"], strict=True):
                values = np.array([r["vector"] for r in rows])
                codes, scalars = encode(values)
                ids = np.array([r["id"] for r in rows], np.int64)
                yield pd.DataFrame([{"size": size, "block": number, "ids": ids.tobytes(), "vectors": values.tobytes(), "codes": codes.tobytes(), "scalars": scalars.tobytes()}])

    indexed = "size int, block long, ids binary, vectors binary, codes binary, scalars binary"
    asked = vectors.where("asks")
    blocks, parts = (max(1, -(-rows.count() // most)) for rows, most in ((vectors, VECTOR_BLOCK), (asked, QUERY_BLOCK)))
    # Small tables are spread over more shelves than they fill, so that all cores have work.
    shelves = max(-(-blocks // SHELF), min(blocks, 2 * spark.sparkContext.defaultParallelism))
    lanes = -(-parts // LANE)
    blocks_of(vectors, blocks).mapInPandas(index, indexed).write.parquet(f"{folder}/index")
    stored = spark.read.schema(indexed).parquet(f"{folder}/index")

    held = stored.withColumn("shelf", (F.col("block") % shelves).cast("int")).withColumn("lane", F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))))
    sent = blocks_of(asked, parts).mapInPandas(index, indexed).withColumn("lane", (F.col("block") % lanes).cast("int"))
    sent = sent.withColumn("shelf", F.explode(F.sequence(F.lit(0), F.lit(shelves - 1))))
    met = held.withColumn("asks", F.lit(False)).unionByName(sent.withColumn("asks", F.lit(True)))
    met = met.repartition("size", "shelf", "lane").sortWithinPartitions("size", "shelf", "lane", "asks")

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        at, waiting, shelf = None, [], None
        for batch in batches:
            for row in batch.itertuples():
                if (row.size, row.shelf, row.lane) != at:
                    at, waiting, shelf = (row.size, row.shelf, row.lane), [], None
                ids = np.frombuffer(row.ids, np.int64)
                values = np.frombuffer(row.vectors).reshape(len(ids), -1)
                if not row.asks:
                    waiting.append((ids, values, np.frombuffer(row.codes, np.uint8).reshape(len(ids), -1), np.frombuffer(row.scalars)))
                    continue
                if waiting:
                    shelf, waiting = Shelf(*(np.concatenate(c) for c in zip(*waiting, strict=True))), []
                if shelf:
                    yield pd.DataFrame(list(shelf.nearest(ids, values, k)), columns=["query_id", "vec_id", "score"])

    found = met.mapInPandas(compare, "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    return search(embeddings, F.col("vec_id") % 50 == 0, run_folder(spark, "nearest"))
