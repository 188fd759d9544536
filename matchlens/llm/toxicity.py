"""Toxicity scores: FTRL-proximal logistic regression over hashed word n-grams and skip-grams.

A text's features are its words, their first letters, pairs of those and pairs
with one word between them, hashed into ``2 ** BITS`` slots; slot 0 is the bias.  Each slot has its own
learning rate, and the L1 penalty keeps the weight of any slot that doesn't
help at exactly zero, so the model that tasks receive is a short list.

Null text counts as empty; a text without words gets the score of the bias.
Texts are read whole.  Repeated rows are scored once each.  With no labelled
rows the model is empty and every score is 0.5; an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.labelled import held_out, training_texts
from matchlens.llm.words import ODD, mixed, words_of
from matchlens.sources.tables import read_table

BITS = 20
STEM = 4


def features(text: str | None) -> np.ndarray:
    """Slots of the text's words, stems, stem pairs and one-word skip pairs, with repeats.

    A stem is a word's first ``STEM`` bytes, so that inflected forms share what is learned.
    """
    words = words_of(text)
    whole = np.fromiter(map(crc32, words), np.uint64, len(words))
    stems = np.fromiter((crc32(word[:STEM]) for word in words), np.uint64, len(words))
    pairs = stems[:-1] * ODD + stems[1:]
    skips = stems[:-2] * ODD - stems[2:]
    kinds = np.concatenate([whole, stems + np.uint64(1 << 33), pairs, skips])
    return (mixed(kinds) >> np.uint64(64 - BITS)).astype(np.int64)


def fit(rows: list[np.ndarray], labels: np.ndarray, epochs: int = 4, alpha: float = 0.5, beta: float = 1.0,
        l1: float = 4.0, l2: float = 0.1) -> np.ndarray:
    """Weights of all slots after ``epochs`` passes of FTRL-proximal updates, one text at a time."""
    z, n = np.zeros(1 << BITS), np.zeros(1 << BITS)

    def weights(at):
        shrunk = np.sign(z[at]) * np.maximum(np.abs(z[at]) - l1, 0)
        return -shrunk / ((beta + np.sqrt(n[at])) / alpha + l2)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for i in order.permutation(len(rows)):
            at = rows[i]
            w = weights(at)
            slope = 1 / (1 + np.exp(-np.clip(w.sum(), -30, 30))) - labels[i]
            z[at] += slope - (np.sqrt(n[at] + slope**2) - np.sqrt(n[at])) / alpha * w
            n[at] += slope**2
    return weights(slice(None))


def train(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Slots and weights of the model learned from ``examples`` (text, label, labelled_id), a bounded sample."""

    def learn(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, labels = [], []
        for batch in batches:
            rows += [np.unique(np.append(features(text), 0)) for text in batch["text"]]
            labels += batch["label"].tolist()
        weights = fit(rows, np.array(labels))
        slots = np.flatnonzero(weights)
        yield pd.DataFrame({"slot": slots, "weight": weights[slots]})

    ordered = examples.repartition(1).sortWithinPartitions("labelled_id")
    model = ordered.mapInPandas(learn, "slot long, weight double").toPandas()  # at most 2 ** BITS rows
    return model["slot"].to_numpy(np.int64), model["weight"].to_numpy(np.float64)


def score(documents: DataFrame, model: tuple[np.ndarray, np.ndarray]) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document."""
    sent = documents.sparkSession.sparkContext.broadcast(model)

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        slots, values = sent.value
        weights = np.zeros(1 << BITS)
        weights[slots] = values
        for batch in batches:
            sums = []
            for text in batch["text"]:
                held = features(text)
                sums.append(weights[0] + weights[np.unique(held[(weights[held] != 0) & (held != 0)])].sum())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.clip(np.array(sums, float), -30, 30)))})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(apply, "doc_id long, score double")


def toxicity_scores(spark: SparkSession, tables_dir: str, max_training_rows: int = 12_000) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that aren't held out."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    model = train(training_texts(documents, labels, "toxic", max_training_rows))
    return score(documents, model).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
