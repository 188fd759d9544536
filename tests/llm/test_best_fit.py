"""Hierarchical best-fit packing: exact round trip, gapless sequences and few of them, on rows made up here."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from matchlens.llm import best_fit, packing


@pytest.fixture(scope="module")
def tokenizer():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_longest_items_go_to_the_fullest_bin_that_holds_them():
    bins, offsets = best_fit.best_fit(np.array([3, 6, 4, 7, 1, 10]), 10)
    groups = {}
    for item, (number, offset) in enumerate(zip(bins.tolist(), offsets.tolist(), strict=True)):
        groups.setdefault(number, []).append((offset, item))
    assert sorted(tuple(item for _, item in sorted(g)) for g in groups.values()) == [(1, 2), (3, 0), (4,), (5,)]


def test_documents_are_cut_only_if_they_have_to_be():
    assert best_fit.cut(5, 8) == [(0, 5)]
    assert best_fit.cut(8, 8) == [(0, 8)]
    assert best_fit.cut(19, 8) == [(0, 3), (3, 8), (11, 8)]


@pytest.mark.parametrize("held", [300, 1_000_000])
def test_pieces_hold_all_tokens_in_few_sequences(spark, scratch, tokenizer, held):
    draw = random.Random(5)
    texts = {i: " ".join(["word"] * draw.randrange(0, 90)) for i in range(600)} | {600: None, 601: "", 602: "river " * 500}
    rows = [(i, t, "x") for i, t in texts.items()] + [(None, "no id", None), (7, texts[7], "x")]
    documents = spark.createDataFrame(rows, "doc_id long, text string, sequence_id string").repartition(40)
    pieces = best_fit.pack_best_fit(documents, tokenizer, scratch, longest=64, held_tokens=held).collect()

    encode = packing.load_encoder(tokenizer)
    whole = {i: [*encode(t or ""), 2] for i, t in texts.items()}
    found, sequences = {}, {}
    for p in sorted(pieces, key=lambda p: (p.doc_id or -1, p.piece)):
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        sequences.setdefault(p.sequence_id, []).append((p.offset, p.length))
        if p.doc_id is not None and p.doc_id != 7:
            assert (p.start, p.piece) == (len(found.get(p.doc_id, [])), 0 if p.start == 0 else p.piece)
            found.setdefault(p.doc_id, []).extend(ids)
    assert found == {i: ids for i, ids in whole.items() if i != 7}
    assert sum(p.doc_id == 7 and p.start == 0 for p in pieces) == 2 and sum(p.doc_id is None for p in pieces) == 1
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 64
    assert len(sequences) <= 1.05 * sum(p.length for p in pieces) / 64


def test_more_than_half_full_sequences_stay_apart(spark, scratch, tokenizer):
    documents = spark.range(500).select(F.col("id").alias("doc_id"), F.repeat(F.lit(" word"), 39).alias("text"))
    pieces = best_fit.pack_best_fit(documents, tokenizer, scratch, longest=64)
    assert pieces.select("sequence_id").distinct().count() == pieces.count() == 500


def test_no_documents(spark, scratch, tokenizer):
    assert best_fit.pack_best_fit(spark.createDataFrame([], "doc_id long, text string"), tokenizer, scratch).count() == 0


def test_long_runs_of_white_space_are_encoded(tokenizer):
    encode = packing.load_encoder(tokenizer)
    assert len(encode(" " * 1_000_000)) == 1_000_000
    assert encode("\n" * 1_000_000 + "x")[-2:] == [encode("\n")[0], encode("x")[0]]
