"""The corpus pipeline from end to end, over documents made up for the test."""

from __future__ import annotations

import os
import random

import numpy as np

import corpus_pipeline
from matchlens.llm import packing

GOOD = "The river runs past the old mill and the people of the town walk along it every evening when the light is low.".split()
BAD = "click here buy now $$$ free free win cash !!! xxx best price click".split()


def prose(words, seed, n=120):
    draw = random.Random(seed)
    return " ".join(draw.choice(words) + (str(draw.randrange(50)) if draw.random() < 0.3 else "") for _ in range(n))


def test_clean_documents_reach_the_sequences_once(spark, scratch):
    texts = {i: prose(GOOD, i) for i in range(300)} | {1000 + i: prose(BAD, i) for i in range(300)}
    texts |= {2000: texts[5], 2001: texts[6] + " end", 2002: None, 2003: " \n" * 600_000}
    documents = [(i, t, "en", "web", 0 if t is None else len(t)) for i, t in texts.items()]
    labels = [(i, int(i < 1000), 0) for i in texts if i < 2000 and i % 3]
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{scratch}/labels.parquet")
    found = {}
    for r in corpus_pipeline.run(spark, scratch).orderBy("doc_id", "start").collect():
        found.setdefault(r.doc_id, []).extend(np.frombuffer(r.ids, "<u4").tolist())
    kept = set(found) - {2002, 2003}  # documents without a word have no quality to go by
    assert kept <= {*range(300), 2000, 2001} and len(kept) >= 290
    assert len(kept & {5, 2000}) == len(kept & {6, 2001}) == 1
    encode = packing.load_encoder(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert all(found[i] == [*encode(texts[i]), 0] for i in kept)
