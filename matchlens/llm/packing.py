"""Packing documents into training sequences by power-of-two decomposition.

A document's tokens (with an end token) are cut into full sequences and then
into pieces whose lengths are the binary digits of the rest, longest first.
Each piece is a sequence of its own, so no sequence crosses documents and none
needs padding.  Sequences are written in buckets of equal length, each a folder of its
own, from which batches are drawn.

Null text counts as empty and gives one piece, the end token.  Repeated rows
are packed once each.  Texts are read whole, however long.  An empty table
gives no pieces.
"""

from __future__ import annotations

import functools
import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.sources.tables import read_table, run_folder

END_ID = 0
PIECES = "doc_id long, start long, length long, doc_tokens long, ids binary"


@functools.cache
def load_encoder(path: str):
    """The byte-level BPE stored at ``path``, run by the faster of the two libraries that read its ranks."""
    import tiktoken

    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {t["content"]: t["id"] for t in stored["added_tokens"]}
    # Printable bytes stand for themselves in the stored vocabulary, the others for code points from 256 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    moved = [b for b in range(256) if b not in set(plain)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(moved)}
    ranks = {bytes(byte_of[c] for c in w): i for w, i in stored["model"]["vocab"].items() if w not in special}
    split = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    encoding = tiktoken.Encoding(os.path.basename(path), pat_str=split, mergeable_ranks=ranks, special_tokens=special)

    def encode(text: str) -> list[int]:
        try:
            return encoding.encode(text, allowed_special="all", disallowed_special=())
        except ValueError:  # about a million characters of white space in a row
            return slower_encoder(path).encode(text, add_special_tokens=False).ids

    return encode


@functools.cache
def slower_encoder(path: str):
    """The same encoding by the library that takes texts of any kind."""
    from tokenizers import Tokenizer

    return Tokenizer.from_file(path)


def piece_lengths(n: int, longest: int) -> list[int]:
    """``n`` as full sequences of ``longest`` (a power of two), then its binary digits: 11 over 4 is 4, 4, 2, 1."""
    rest = n % longest
    return [longest] * (n // longest) + [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]


def pack(documents: DataFrame, tokenizer: str, longest: int = 1024, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per sequence: ``doc_id``, ``start``, ``length``, ``doc_tokens``, ``ids``, ``sequence_id``.

    ``ids`` holds little-endian unsigned 32-bit token ids.
    """
    if longest & (longest - 1):
        raise ValueError("the longest sequence must be a power of two")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = load_encoder(tokenizer)
        schema = pa.schema([("doc_id", pa.int64()), *((c, pa.int64()) for c in ("start", "length", "doc_tokens")), ("ids", pa.binary())])
        for batch in batches:
            rows, held = [], 0
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                ids = np.array([*encode(text.as_py() or ""), END_ID], "<u4")
                start = 0
                for length in piece_lengths(len(ids), longest):
                    rows.append((doc, start, length, len(ids), ids[start : start + length].tobytes()))
                    start += length
                held += len(ids)
                if held > 2_000_000:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                    rows, held = [], 0
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return texts.mapInArrow(cut, PIECES).withColumn("sequence_id", F.monotonically_increasing_id())


def write_buckets(sequences: DataFrame, folder: str) -> DataFrame:
    """Write the sequences under ``folder`` in one bucket per length, as ``length=<n>``, and read them back.

    Every task adds a file to each of the few buckets, so the bucket of full sequences,
    which holds most tokens, is spread over as many files and nothing is shuffled.
    """
    sequences.write.partitionBy("length").parquet(folder)
    return sequences.sparkSession.read.schema(sequences.schema).parquet(folder).select(*sequences.columns)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = write_buckets(pack(read_table(spark, tables_dir, "documents"), tokenizer), run_folder(spark, "sequences"))
    return pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
        F.lit(0).cast("long").alias("offset"),
    )
