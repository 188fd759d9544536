"""Packing documents into few sequences by hierarchical best-fit.

Documents of at most one sequence stay whole; only longer ones are cut, into full
sequences after a first piece that holds the rest.  Packing goes up a tree:

* Leaves: every task packs the pieces of its own partition, longest first, each into
  the fullest sequence that still holds it.  Nearly full sequences are done.
* Branches: the emptiest sequences that are left of ``FAN`` partitions are packed
  again, as items that stay together, then those of ``FAN`` branches, up to the root.

Best-fit leaves at most one sequence of a task half empty or more, so a branch has at
most ``FAN`` items that need a place beside another.  The ``FAN + 1`` emptiest
sequences of a task therefore are all that can save a sequence further up; the others
are done too, whatever their number.  Token ids never move: higher rounds see lengths
only, and tell the few sequences they join where they now lie.

Null text counts as empty and is one piece, the end token.  Repeated rows and rows
without an id are packed once each.  Texts are read whole, however long.  An empty
table gives no pieces.
"""

from __future__ import annotations

import os
from bisect import bisect_left, insort
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.packing import load_encoder
from matchlens.sources.tables import read_table, run_folder, stored

END_ID = 2
#: Partitions, or branches, whose underfull sequences are packed together.
FAN = 32
#: A sequence with at most this share of its length free is nearly full.
SLACK = 1 / 64
#: Tokens that a task holds before it packs them.
HELD_TOKENS = 4_000_000
#: Bits of a sequence's number that count within its partition.
WITHIN = 33
PIECES = pa.schema([
    ("doc_id", pa.int64()), ("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary()),
    ("sequence_id", pa.int64()), ("offset", pa.int64()), ("underfull", pa.bool_()),
])


def best_fit(lengths: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of every item: longest items first, each into the fullest bin that holds it."""
    bins, offsets = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64)
    gaps: list[int] = []  # free lengths that some bin has, ascending
    having: dict[int, list[int]] = {}
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        at = bisect_left(gaps, length)
        if at == len(gaps):
            gap, chosen, opened = longest, opened, opened + 1
        else:
            gap = gaps[at]
            chosen = having[gap].pop()
            if not having[gap]:
                del gaps[at]
        bins[item], offsets[item] = chosen, longest - gap
        gap -= length
        if gap:
            if not having.setdefault(gap, []):
                insort(gaps, gap)
            having[gap].append(chosen)
    return bins, offsets


def unsettled(fills: np.ndarray, longest: int) -> np.ndarray:
    """Which bins go on to the next round: of those not nearly full, the ``FAN + 1`` emptiest."""
    found = np.zeros(len(fills), bool)
    emptiest = np.argsort(fills, kind="stable")[: FAN + 1]
    found[emptiest] = fills[emptiest] < longest * (1 - SLACK)
    return found


def cut(tokens: int, longest: int) -> list[tuple[int, int]]:
    """Start and length of a document's pieces: the rest first, then full sequences."""
    rest = tokens % longest
    starts = [*([0] if rest else []), *range(rest, tokens, longest)]
    return [(start, end - start) for start, end in zip(starts, [*starts[1:], tokens], strict=True)]


class Packer:
    """Packs the pieces of one partition; those of underfull sequences wait for the pieces that follow."""

    def __init__(self, partition: int, longest: int):
        self.next, self.longest = partition << WITHIN, longest
        self.waiting: list[tuple] = []
        self.tokens = 0

    def add(self, doc: int | None, ids: np.ndarray) -> None:
        for number, (start, length) in enumerate(cut(len(ids), self.longest)):
            self.waiting.append((doc, number, start, length, ids[start : start + length].tobytes()))
        self.tokens += len(ids)

    def pack(self, last: bool) -> pa.RecordBatch:
        """The pieces of all sequences that are done; of all sequences if no more pieces follow."""
        lengths = np.array([p[3] for p in self.waiting], np.int64)
        bins, offsets = best_fit(lengths, self.longest)
        open_bins = unsettled(np.bincount(bins, weights=lengths), self.longest)[bins] if len(bins) else np.zeros(0, bool)
        told = np.flatnonzero(open_bins <= last)
        rows = [(*self.waiting[i], self.next + int(bins[i]), int(offsets[i]), bool(open_bins[i])) for i in told.tolist()]
        self.waiting = [] if last else [self.waiting[i] for i in np.flatnonzero(open_bins).tolist()]
        self.tokens = sum(p[3] for p in self.waiting)
        self.next += int(bins.max(initial=-1)) + 1
        columns = zip(*rows, strict=True) if rows else [()] * len(PIECES)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PIECES, strict=True)], schema=PIECES)


def joined(bins: pd.DataFrame, longest: int) -> pd.DataFrame:
    """One round over the underfull sequences of a branch, each an item with the sequences it is made of."""
    place, offsets = best_fit(bins["length"].to_numpy(), longest)
    fills = np.bincount(place, weights=bins["length"]).astype(np.int64)
    members: list[list[int]] = [[] for _ in fills]
    shifts: list[list[int]] = [[] for _ in fills]
    for number, offset, own, moved in zip(place, offsets, bins["members"], bins["shifts"], strict=True):
        members[number].extend(own)
        shifts[number].extend(int(offset + s) for s in moved)
    branch = bins["home"].iloc[0] // FAN
    return pd.DataFrame({"home": branch, "length": fills, "members": members, "shifts": shifts, "underfull": unsettled(fills, longest)})


def join_underfull(bins: DataFrame, folder: str, longest: int) -> DataFrame:
    """Where the underfull sequences go: ``member``, ``sequence_id`` and ``shift`` of each.

    ``bins`` has ``sequence_id`` and ``length``.  Every round is a small table of its own.
    """
    home = F.shiftrightunsigned("sequence_id", WITHIN).alias("home")
    left = bins.select(home, "length", F.array("sequence_id").alias("members"), F.array(F.lit(0).cast("long")).alias("shifts"))
    homes = (left.agg(F.max("home")).first()[0] or 0) + 1
    done, level = [], 0
    while homes > 1:
        packed = left.groupBy(F.expr(f"home div {FAN}")).applyInPandas(
            lambda rows: joined(rows, longest), "home long, length long, members array<long>, shifts array<long>, underfull boolean"
        )
        packed, level, homes = stored(packed, f"{folder}/{level}"), level + 1, -(-homes // FAN)
        done.append(packed.where("NOT underfull").drop("underfull"))
        left = packed.where("underfull").drop("underfull")
    for others in done:
        left = left.unionByName(others)
    moves = F.explode(F.arrays_zip("members", "shifts")).alias("move")
    return left.select(F.array_min("members").alias("sequence_id"), moves).select(
        F.col("move.members").alias("member"), "sequence_id", F.col("move.shifts").alias("shift")
    )


def pack_best_fit(
    documents: DataFrame, tokenizer: str, folder: str, longest: int = 1024, id_col: str = "doc_id", text_col: str = "text",
    held_tokens: int = HELD_TOKENS,
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids``, ``sequence_id``, ``offset``.

    ``ids`` holds little-endian unsigned 32-bit token ids; ``offset`` is the piece's
    place in its sequence.  Working tables are written under ``folder``.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, packer = load_encoder(tokenizer), Packer(TaskContext.get().partitionId(), longest)
        for batch in batches:
            for doc, text in zip(batch["id"].to_pylist(), batch["text"], strict=True):
                packer.add(doc, np.array([*encode(text.as_py() or ""), END_ID], "<u4"))
                if packer.tokens > held_tokens:
                    yield packer.pack(last=False)
        yield packer.pack(last=True)

    texts = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    kinds = "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long, underfull boolean"
    pieces = stored(texts.mapInArrow(pack, kinds), f"{folder}/pieces")
    underfull = pieces.where("underfull").drop("underfull")
    moves = join_underfull(underfull.groupBy("sequence_id").agg(F.sum("length").alias("length")), f"{folder}/rounds", longest)
    moved = underfull.withColumnRenamed("sequence_id", "member").join(moves, "member")
    moved = moved.withColumn("offset", F.col("offset") + F.col("shift"))
    settled = pieces.where("NOT underfull").drop("underfull")
    return settled.unionByName(moved.select(*settled.columns))


def best_fit_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies, with a checksum of its token ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    pieces = pack_best_fit(read_table(spark, tables_dir, "documents"), tokenizer, run_folder(spark, "best-fit"))
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
