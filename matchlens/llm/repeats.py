"""Repeated passages: which bytes of a text lie in a string that an earlier document also holds.

Suffixes are ordered only through the ``LENGTH`` bytes that count, digit by digit,
most significant first; equal groups are exactly the repeated windows.

* First digit: a window's smallest ``GRAM``-byte string.  Neighbouring windows
  mostly share it, so a text falls into runs of windows, about one per 16 bytes,
  and only runs are sent.  Strings found once are done with.
* If all runs of a string hold the same windows, the earliest document keeps
  its run and the others' runs are repeated as a whole.
* Otherwise (a passage begins or ends there) the windows of those runs are sent
  one by one and ordered by all their bytes.

Whole copies of an earlier document are found by a digest and take no part.
Texts lie in homes of a few megabytes.  A home settles its own repeats first and
sends each string once, so a passage that is in every third document is one
entry per home.  Runs are compared by 80 bits of hashes and windows by 64.  Texts
move compressed, and entries in planes of equal bytes, which compress well.

Null text counts as empty.  Texts shorter than a window, repeated rows (equal
ids) and rows without an id remove nothing from each other.  Rows that share an
id must share their text.  An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchlens.llm.words import ODD, mixed
from matchlens.sources.tables import read_table

LENGTH = 50
GRAM = 20
#: Bytes of text in a home, about.
HOME_BYTES = 4_000_000
CODEC = "zstd"
SENT = "part long, home long, first binary, rest binary, doc binary, place binary"
TOLD = "home long, part long, whole boolean, doc binary, place binary"


def rolled(data: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every run of ``length`` bytes, from hashes of runs of half the length."""
    powers, found, done = data.astype(np.uint64) + np.uint64(1), None, 0
    step, base, left = 1, ODD, length
    while left:
        if left & 1:
            if found is None:
                found = powers
            else:
                n = len(data) - done - step + 1
                found = found[:n] * base + powers[done : done + n]
            done += step
        left >>= 1
        if left:
            n = max(0, len(powers) - step)
            powers = powers[:n] * base + powers[step : step + n]
            base = np.multiply(base, base)
            step *= 2
    return mixed(found)


def lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` neighbouring values."""
    step = 1
    while step * 2 <= width:
        values = np.minimum(values[:-step], values[step:])
        step *= 2
    return np.minimum(values[: len(values) - (width - step)], values[width - step :])


class Home:
    """The texts of one home, joined, with the runs of windows that share their smallest string."""

    def __init__(self, table: pa.Table):
        table = table.sort_by("doc_id")
        # Repeated rows are one text here; ``rows`` says how many there are of each.
        self.docs, at, self.rows = np.unique(table["doc_id"].to_numpy(), return_index=True, return_counts=True)
        table = table.take(pa.array(at))
        sizes = table["size"].to_pylist()
        texts = [pa.decompress(t.as_buffer(), size, CODEC, asbytes=True) if size else b"" for t, size in zip(table["text"], sizes, strict=True)]
        self.sizes = np.array([len(t) for t in texts], np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(texts), np.uint8)
        if len(self.data) < LENGTH:
            self.first = self.begin = self.end = self.owner = np.zeros(0, np.int64)
            return
        smallest = lowest(rolled(self.data, GRAM), LENGTH - GRAM + 1)
        # Windows that start in the last bytes of a text would reach into the next one.
        inside = np.zeros(len(smallest), bool)
        for start, size in zip(self.starts, self.sizes, strict=True):
            inside[start : start + max(0, size - LENGTH + 1)] = True
        breaks = np.ones(len(smallest), bool)
        breaks[1:] = (smallest[1:] != smallest[:-1]) | ~inside[:-1]
        breaks[self.starts[self.starts < len(breaks)]] = True
        begin = np.flatnonzero(breaks & inside)
        stops = np.flatnonzero(np.append(breaks | ~inside, True))
        self.begin, self.end = begin, stops[np.searchsorted(stops, begin, side="right")]
        self.first = smallest[begin]
        self.owner = np.searchsorted(self.starts, begin, side="right") - 1

    def windows(self) -> np.ndarray:
        return rolled(self.data, LENGTH)

    def run_entries(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(windows)])
        rest = mixed(sums[self.end] - sums[self.begin]) >> np.uint64(32)
        # The last 16 bits of the strings' hashes are dropped: strings that are taken for equal are looked into.
        return {"first": self.first & ~np.uint64(0xFFFF), "rest": rest, "doc": self.docs[self.owner], "place": self.begin - self.starts[self.owner]}

    def runs_at(self, docs: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Numbers of the runs that begin at these places of these documents."""
        return np.searchsorted(self.begin, self.starts[np.searchsorted(self.docs, docs)] + places)


def settle(e: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For entries (first, rest, doc): which repeat an earlier document, which are of a mixed group, and the order.

    A group has equal ``first``; it is mixed if it holds different ``rest``.
    All three are in sorted order.
    """
    order = np.lexsort((e["doc"], e["rest"], e["first"]))
    first, rest, doc = (e[c][order] for c in ("first", "rest", "doc"))
    new_first = np.append(True, first[1:] != first[:-1])[: len(first)]
    new_rest = new_first | np.append(True, rest[1:] != rest[:-1])[: len(first)]
    group = np.cumsum(new_rest) - 1
    later = doc != doc[new_rest][group] if len(doc) else np.zeros(0, bool)
    kinds = np.cumsum(new_first) - 1
    mixed_group = np.bincount(kinds, weights=new_rest)[kinds] > 1 if len(doc) else np.zeros(0, bool)
    return later, mixed_group, order


def planes(values: np.ndarray) -> bytes:
    """All first bytes of the values, then all second bytes, and so on."""
    return values.view(np.uint8).reshape(len(values), values.itemsize).T.tobytes()


def from_planes(data: bytes, kind: str) -> np.ndarray:
    size = np.dtype(kind).itemsize
    return np.frombuffer(data, np.uint8).reshape(size, -1).T.copy().view(kind)[:, 0]


def packed(rows: dict[str, np.ndarray], by: np.ndarray, names: dict[str, str]) -> list[tuple[int, dict[str, bytes]]]:
    """Rows gathered by the value of ``by``, each column as bytes of the given type."""
    if not len(by):
        return []
    order = np.argsort(by, kind="stable")
    cuts = np.flatnonzero(np.append(True, by[order][1:] != by[order][:-1]))
    columns = {name: rows[name][order].astype(kind) for name, kind in names.items()}
    return [
        (int(by[order[lo]]), {name: planes(column[lo:hi]) for name, column in columns.items()})
        for lo, hi in zip(cuts, np.append(cuts[1:], len(by)), strict=True)
    ]


TYPES = {"first": "<u8", "rest": "<u4", "doc": "<i8", "place": "<i4"}


def ranks(smallest: np.ndarray, draws: int) -> np.ndarray:
    """Rank from 0 up to 1 of the smallest of ``draws`` even hashes, which is mostly a small number.

    Only products are used, which are the same on every machine.
    """
    above, left = np.ones(len(smallest)), draws
    power = 1 - (smallest >> np.uint64(11)) / 2.0**53
    while left:
        if left & 1:
            above = above * power
        power, left = power * power, left >> 1
    return 1 - above


def sent(home: int, parts: int, entries: dict[str, np.ndarray], draws: int = 1) -> pa.Table:
    """Entries as rows for the tasks that order them, by their leading digit.

    Each part is a range of ``first``, so its entries compress well; ranges are chosen to be
    equally full if ``first`` is the smallest of ``draws`` hashes.
    """
    part = np.minimum(ranks(entries["first"].astype(np.uint64), draws) * parts, parts - 1).astype(np.int64)
    rows = [{"part": p, "home": home} | cells for p, cells in packed(entries, part, TYPES)]
    kinds = [("part", pa.int64()), ("home", pa.int64()), *((name, pa.binary()) for name in TYPES)]
    return pa.Table.from_pylist(rows, schema=pa.schema(kinds))


def unpacked(table: pa.Table, names: tuple[str, ...]) -> dict[str, np.ndarray]:
    return {
        name: np.concatenate([np.zeros(0, TYPES[name]), *(from_planes(cell, TYPES[name]) for cell in table[name].to_pylist())])
        for name in names
    }


def order_part(table: pa.Table) -> pa.Table:
    """Settle all entries with one leading digit: tell homes which runs repeat and which to look into."""
    entries = unpacked(table, tuple(TYPES))
    homes = np.repeat(table["home"].to_numpy(), [len(b) // 4 for b in table["place"].to_pylist()])
    later, looked_into, order = settle(entries)
    rows, part = [], table["part"][0].as_py()
    for whole, which in ((True, later & ~looked_into), (False, looked_into)):
        which = order[which]
        which = which[entries["place"][which] >= 0]
        told = {name: entries[name][which] for name in ("doc", "place")}
        rows += [{"home": h, "part": part, "whole": whole} | c for h, c in packed(told, homes[which], {n: TYPES[n] for n in told})]
    kinds = [("home", pa.int64()), ("part", pa.int64()), ("whole", pa.bool_()), ("doc", pa.binary()), ("place", pa.binary())]
    return pa.Table.from_pylist(rows, schema=pa.schema(kinds))


def own_runs(home: Home, windows: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """The runs of a home; which repeat within it; which are to be looked into; which stand for their group outside."""
    entries = home.run_entries(windows)
    later, looked_into, order = settle(entries)
    repeated, inner = np.zeros(len(order), bool), np.zeros(len(order), bool)
    repeated[order], inner[order] = later, looked_into & ~later
    return entries, repeated, inner, ~repeated & ~inner


def originals(table: pa.Table, copies: pa.Table) -> pa.Table:
    """The home's texts that aren't whole copies of an earlier document."""
    return table.filter(pc.invert(pc.is_in(table["doc_id"], copies["copy"].combine_chunks())))


def send_runs(table: pa.Table, copies: pa.Table, parts: int) -> pa.Table:
    """One entry per string of a home; a string with different runs is sent as a mark without a place."""
    home = Home(originals(table, copies))
    if not len(home.begin):
        return sent(0, parts, {name: np.zeros(0, "<u8") for name in TYPES})
    entries, _, inner, outer = own_runs(home, home.windows())
    marks = np.unique(entries["first"][inner])
    one, none = np.ones(len(marks), np.uint64), np.full(len(marks), -1)
    # Two marks with different rest make the group mixed wherever else the string occurs.
    extra = {"first": np.tile(marks, 2), "rest": np.append(one, one * np.uint64(2)), "doc": np.tile(none, 2), "place": np.tile(none, 2)}
    found = {n: np.concatenate([entries[n][outer], extra[n]]) for n in TYPES}
    return sent(table["home"][0].as_py(), parts, found, draws=LENGTH - GRAM + 1)


def window_entries(home: Home, windows: np.ndarray, runs: np.ndarray) -> dict[str, np.ndarray]:
    """All windows of the given runs."""
    sizes = home.end[runs] - home.begin[runs]
    at = np.repeat(home.begin[runs] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    owner = np.repeat(home.owner[runs], sizes)
    return {"first": windows[at], "rest": np.zeros(len(at), np.uint64), "doc": home.docs[owner], "place": at - home.starts[owner]}


def told_runs(home: Home, told: pa.Table) -> np.ndarray:
    places = unpacked(told.filter(pc.is_null(told["copy"])), ("doc", "place"))
    return home.runs_at(places["doc"], places["place"])


def send_windows(table: pa.Table, told: pa.Table, parts: int) -> pa.Table:
    """The windows of the runs to be looked into, each distinct one once per home."""
    home = Home(originals(table, told))
    if not len(home.begin):
        return sent(0, parts, {name: np.zeros(0, "<u8") for name in TYPES})
    windows = home.windows()
    _, _, inner, _ = own_runs(home, windows)
    inner[told_runs(home, told)] = True
    entries = window_entries(home, windows, np.flatnonzero(inner))
    later, _, order = settle(entries)
    return sent(table["home"][0].as_py(), parts, {name: entries[name][order[~later]] for name in TYPES})


def removed(table: pa.Table, told: pa.Table) -> tuple[Home, np.ndarray]:
    """The home's original texts and which of their bytes are repeated."""
    home = Home(originals(table, told))
    told = told.filter(pc.is_null(told["copy"]))
    change = np.zeros(len(home.data) + 1, np.int64)
    if len(home.begin):
        windows = home.windows()
        _, repeated, inner, _ = own_runs(home, windows)
        kind, stage = told["whole"].to_numpy(zero_copy_only=False), told["windows"].to_numpy(zero_copy_only=False)
        repeated[told_runs(home, told.filter(pa.array(kind & ~stage)))] = True
        inner[told_runs(home, told.filter(pa.array(~kind & ~stage)))] = True
        np.add.at(change, home.begin[repeated], 1)
        np.add.at(change, home.end[repeated] + LENGTH - 1, -1)
        entries = window_entries(home, windows, np.flatnonzero(inner))
        later, _, order = settle(entries)
        found = unpacked(told.filter(pa.array(stage)), ("doc", "place"))
        for docs, places in ((entries["doc"][order[later]], entries["place"][order[later]]), (found["doc"], found["place"])):
            at = home.starts[np.searchsorted(home.docs, docs)] + places
            np.add.at(change, at, 1)
            np.add.at(change, at + LENGTH, -1)
    return home, np.cumsum(change[:-1]) > 0


def describe(table: pa.Table, told: pa.Table) -> pa.Table:
    """One row per document of a home: its size, what is removed and a digest of the rest."""
    rows = []
    if len(table):
        home, gone = removed(table, told)
        for doc, start, size, repeats in zip(home.docs.tolist(), home.starts, home.sizes.tolist(), home.rows.tolist(), strict=True):
            cut = gone[start : start + size]
            spans = int(cut[:1].sum() + (cut[1:] & ~cut[:-1]).sum())
            rest = home.data[start : start + size][~cut].tobytes()
            rows += [{"doc_id": doc, "n_bytes": size, "n_removed": int(cut.sum()), "n_spans": spans, "kept": rest}] * repeats
        copied = table.filter(pc.is_in(table["doc_id"], told["copy"].combine_chunks().drop_null()))
        for doc, size in zip(copied["doc_id"].to_pylist(), copied["size"].to_pylist(), strict=True):
            rows.append({"doc_id": doc, "n_bytes": size, "n_removed": size, "n_spans": 1, "kept": b""})
    kinds = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept", pa.binary())]
    return pa.Table.from_pylist(rows, schema=pa.schema(kinds))


def remove_repeats(documents: DataFrame, home_bytes: int = HOME_BYTES) -> DataFrame:
    """Per document ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs) and ``kept``, the remaining bytes."""
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // home_bytes) + 1

    def squeeze(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            raw = [(t.as_py() or "").encode("utf-8", "replace") for t in batch["text"]]
            texts = pa.array([pa.compress(t, CODEC, asbytes=True) for t in raw], pa.binary())
            sizes = pa.array([len(t) for t in raw], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["home"], batch["doc_id"], texts, sizes], names=["home", "doc_id", "text", "size"])

    home = F.pmod(F.xxhash64("doc_id"), F.lit(parts)).alias("home")
    placed = texts.where("doc_id IS NOT NULL").select(home, "doc_id", "text").mapInArrow(
        squeeze, "home long, doc_id long, text binary, size long"
    )
    homes = placed.groupBy("home")

    def runs(table: pa.Table, copies: pa.Table) -> pa.Table:
        return send_runs(table, copies, parts)

    def windows(table: pa.Table, told: pa.Table) -> pa.Table:
        return send_windows(table, told, parts)

    digests = texts.where(F.octet_length("text") >= LENGTH).where("doc_id IS NOT NULL").select(home, "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"))
    earliest = digests.groupBy("digest").agg(F.min("doc_id").alias("earliest"))
    copies = digests.join(earliest, "digest").where("doc_id > earliest").select("home", F.col("doc_id").alias("copy"))

    by_run = homes.cogroup(copies.groupBy("home")).applyInArrow(runs, SENT).groupBy("part").applyInArrow(order_part, TOLD)
    inner = by_run.where("NOT whole").unionByName(copies, allowMissingColumns=True).groupBy("home")
    by_window = homes.cogroup(inner).applyInArrow(windows, SENT).groupBy("part").applyInArrow(order_part, TOLD)
    told = by_run.withColumn("windows", F.lit(False)).unionByName(by_window.withColumn("windows", F.lit(True)))
    told = told.unionByName(copies, allowMissingColumns=True)
    found = homes.cogroup(told.groupBy("home")).applyInArrow(describe, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
    unnamed = texts.where("doc_id IS NULL").select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), F.lit(0).cast("long").alias("n_removed"),
        F.lit(0).cast("long").alias("n_spans"), F.coalesce(F.col("text"), F.lit("")).cast("binary").alias("kept"),
    )
    return found.unionByName(unnamed)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What remains of every document without the passages that earlier documents hold."""
    found = remove_repeats(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
