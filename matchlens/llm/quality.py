"""Quality scores: Bradley-Terry ranking learned from preference pairs.

A text is described by some twenty measures of its form: case, symbols, digits,
repeated words, phrases and lines, word and line lengths.  From labelled texts,
pairs of a good and a bad one are drawn; the model is the linear score under
which the good text of a pair wins, fitted by logistic loss on the difference
of their measures.  The threshold is the quantile of the labelled texts' scores
that matches their share of bad ones; scores are shifted so that it lies at
``THRESHOLD``.

Null text counts as empty.  Texts are read whole.  Repeated rows are scored
once each.  If the labelled rows lack good or bad texts there is nothing to
rank and every score is 0.5, so nothing is rejected; an empty table gives no
rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.labelled import held_out, training_texts
from matchlens.llm.words import ODD, word_hashes
from matchlens.sources.tables import read_table

THRESHOLD = 0.3
#: Byte classes counted by ``measures``: other, digit, letter, space, plain punctuation, marks of lists and tables.
CLASSES = np.zeros(256, np.uint8)
for _class, _bytes in enumerate((b"0123456789", bytes(b for b in range(256) if b > 127 or chr(b).isalpha()), b" \t\r\n", b".,;:'\"()-?", b"|=_/\\<>{}[]"), 1):
    CLASSES[list(_bytes)] = _class


def measures(text: str | None) -> np.ndarray:
    """The measures of one text, each of about unit size."""
    text = text or ""
    lower = text.lower()
    raw, low = (np.frombuffer(t.encode("utf-8", "replace"), np.uint8) for t in (text, lower))
    n = max(1, len(raw))
    other, digit, letter, space, plain, marks = np.bincount(CLASSES[raw], minlength=6) / n
    upper = (raw != low).mean() if 0 < len(raw) == len(low) else 0.0
    words = word_hashes(lower)
    m = max(1, len(words))
    pairs = words[:-1] * ODD + words[1:]
    lines = [line for line in text.split("\n") if line.strip()]
    chunks = max(1, text.count(" ") + len(lines))
    same = (words[1:] == words[:-1]).mean() if m > 1 else 0.0
    new_words = len(np.unique(words)) / m
    new_pairs = len(np.unique(pairs)) / max(1, len(pairs))
    ends = sum(text.count(c) for c in ".?:;") / m
    return np.array([
        other * 5, digit * 5, letter, space * 3, plain * 5, marks * 5, upper * 2, same, new_words,
        new_words * np.log1p(m) / 5, new_pairs, len(set(lines)) / max(1, len(lines)), np.log1p(m) / 5,
        letter * n / m / 10, min(3.0, len(text) / chunks / 10), min(2.0, ends * 5), min(2.0, len(lines) / m * 10),
        float(other > 0.05), float(same > 0.1), float(upper > 0.3), float(marks > 0.01),
    ])


def fit(x: np.ndarray, labels: np.ndarray, pairs: int = 100_000, penalty: float = 1e-3, steps: int = 30) -> tuple[np.ndarray, float]:
    """Weights and threshold learned from measures ``x`` and labels (1 good, 0 bad)."""
    good, bad = x[labels == 1], x[labels == 0]
    if not len(good) or not len(bad):
        return np.zeros(x.shape[1]), float(np.log(THRESHOLD / (1 - THRESHOLD)))
    draw = np.random.default_rng(0)
    differences = good[draw.integers(len(good), size=pairs)] - bad[draw.integers(len(bad), size=pairs)]
    w = np.zeros(x.shape[1])
    for _ in range(steps):  # Newton's method on the mean logistic loss
        lost = 1 / (1 + np.exp(np.clip(differences @ w, -30, 30)))
        slope = penalty * w - differences.T @ lost / pairs
        curve = (differences * (lost * (1 - lost))[:, None]).T @ differences / pairs + penalty * np.eye(len(w))
        w -= np.linalg.solve(curve, slope)
    return w, float(np.quantile(x @ w, len(bad) / len(x), method="midpoint"))


def train(examples: DataFrame) -> tuple[np.ndarray, float]:
    """The model learned from ``examples`` (text, label, labelled_id), a bounded sample."""

    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["labelled_id"], "label": batch["label"], "x": [measures(t) for t in batch["text"]]})

    # One short vector per sampled text comes to the driver.
    found = examples.mapInPandas(describe, "id long, label int, x array<double>").toPandas().sort_values("id")
    x = np.array(found["x"].tolist()).reshape(len(found), len(measures("")))
    return fit(x, found["label"].to_numpy())


def text_scores(texts: pd.Series, model: tuple[np.ndarray, float]) -> np.ndarray:
    """The score (0 to 1) of each text; good ones reach ``THRESHOLD``."""
    weights, threshold = model
    shift = np.log(THRESHOLD / (1 - THRESHOLD)) - threshold if weights.any() else 0.0
    ranks = np.array([measures(t) @ weights for t in texts], float) + shift
    return 1 / (1 + np.exp(-np.clip(ranks, -30, 30)))


def score(documents: DataFrame, model: tuple[np.ndarray, float]) -> DataFrame:
    """``doc_id`` and ``score`` of every document."""

    def apply(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": text_scores(batch["text"], model)})

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInPandas(apply, "doc_id long, score double")


def learned(documents: DataFrame, labels: DataFrame, max_training_rows: int = 12_000) -> tuple[np.ndarray, float]:
    """The model learned from the labelled documents that aren't held out."""
    return train(training_texts(documents, labels, "quality", max_training_rows))


def drop_low_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that reach the threshold, with their own columns, in one pass and without a shuffle."""
    model = learned(documents, labels)

    @F.pandas_udf("double")
    def scored(texts: pd.Series) -> pd.Series:
        return pd.Series(text_scores(texts, model))

    return documents.where(scored("text") >= THRESHOLD)


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learned from the labelled documents that aren't held out."""
    documents, labels = (read_table(spark, tables_dir, name) for name in ("documents", "labels"))
    return score(documents, learned(documents, labels)).select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"),
    )
