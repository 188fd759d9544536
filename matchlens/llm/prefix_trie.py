"""Trie of conversation beginnings: how many conversations share each prefix, and what sharing saves.

A node is a distinct sequence of first turns.  Turns are hashed first, so texts are
never moved, and a prefix is the exclusive-or of its turns' hashes, each mixed with its
place, in 128 bits.

* Counts: rows of one prefix are combined by digest, in the reading tasks first, so an
  opening that every third conversation has is one row per task.
* Subtrees: conversations are dealt to shards.  A shard lists its distinct prefixes,
  gives each a slot of its own by a minimal perfect hash, checks every slot against
  the digest stored there, scatters the nodes' counts into flat arrays and adds each
  slot to its parent's, deepest first.  Each node's own counts enter one shard only,
  that of its smallest member, so sums over shards are the sums over whole subtrees.

A conversation's turns are numbered and hashed in blocks of ``TURNS``, and longer ones
lie in several shards; what a later part adds to all prefixes above it is handed to the
last prefix of the part before.  So no conversation, however long, has to fit one task.

Rows are taken by turn, those without one first; rows of one turn by role, then text.
Null role or text counts as empty.  Repeated rows are turns of their own.  Rows without
``conv_id`` are left out.  Without any conversation there are no nodes, not even a root.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.llm.words import mixed
from matchlens.sources.tables import stored

#: Turns in a block, and prefixes of one conversation in a shard.
TURNS = 1024
#: Prefix rows in a shard, about.
SHARD_ROWS = 10_000
#: Conversation ids that are joined to one text before digests are taken.
IDS = 4096
#: Block of the rows that have no turn; it comes first.
NO_TURN = -(1 << 60)
NODE = "a long, b long"


def running(rows: DataFrame, total: Column, name: str) -> DataFrame:
    """Add ``before_<name>``: ``total`` over the earlier blocks of the row's conversation, combined per block first."""
    earlier = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("conv_id", "block").agg(total.alias("own"))
    combine = F.sum if name == "turns" else F.bit_xor
    blocks = blocks.select("conv_id", "block", F.coalesce(combine("own").over(earlier), F.lit(0)).alias(f"before_{name}"))
    return rows.join(blocks, ["conv_id", "block"])


def prefixes(turns: DataFrame, folder: str, block_turns: int = TURNS) -> DataFrame:
    """One row per conversation and prefix: ``conv_id``, ``depth``, digest (``a``, ``b``), ``size`` of the last text and whether it is whole."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    said = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), role.alias("role"),
        F.substring(text, 1, 40).alias("opening"), said.alias("said"), F.octet_length(text).cast("long").alias("size"),
        F.coalesce(F.expr(f"turn div {block_turns}"), F.lit(NO_TURN)).alias("block"),
    )
    in_block = Window.partitionBy("conv_id", "block").orderBy("turn", "role", "opening", "said")
    rows = rows.withColumn("place", F.row_number().over(in_block)).drop("role", "opening", "turn")
    numbered = running(rows, F.count("*"), "turns").withColumn("depth", (F.col("place") + F.col("before_turns")).cast("long"))
    for name, seed in (("a", 1), ("b", 2)):
        numbered = numbered.withColumn(name, F.xxhash64("said", "depth", F.lit(seed)))
    numbered = stored(numbered.select("conv_id", "block", "depth", "a", "b", "size"), f"{folder}/turns")
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    found = numbered
    for name in ("a", "b"):
        found = running(found, F.bit_xor(name), name)
    digests = [F.bit_xor(name).over(so_far).bitwiseXOR(F.col(f"before_{name}")).alias(f"prefix_{name}") for name in ("a", "b")]
    found = found.select("conv_id", "depth", "a", "b", "size", *digests)
    # The prefix without its last turn is the parent.
    parents = [F.col(f"prefix_{name}").bitwiseXOR(F.col(name)).alias(f"parent_{name}") for name in ("a", "b")]
    return found.select("conv_id", "depth", F.col("prefix_a").alias("a"), F.col("prefix_b").alias("b"), *parents, "size")


class Slots:
    """A minimal perfect hash of distinct 128-bit digests: each has one of ``len(digests)`` slots to itself.

    Digests are hashed into a row of cells.  Who is alone in a cell gets a slot, numbered
    from the left; the others try again in the next, shorter row.
    """

    def __init__(self, digests: np.ndarray):
        self.rows, self.n, left = [], 0, digests
        while len(left):
            cells = self.cells(left, len(self.rows), 2 * len(left))
            alone = np.bincount(cells, minlength=2 * len(left)) == 1
            self.rows.append(np.where(alone, self.n - 1 + np.cumsum(alone), -1))
            self.n += int(alone.sum())
            left = left[~alone[cells]]
        self.stored = np.zeros_like(digests)
        self.stored[self.slots(digests)] = digests

    def cells(self, digests: np.ndarray, row: int, size: int) -> np.ndarray:
        seed = mixed(np.full(1, row + 1, np.uint64))
        return (mixed(mixed(digests[:, 0] ^ seed) ^ digests[:, 1]) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """The slot of every digest that has one; any slot or -1 for others."""
        found, left = np.full(len(digests), -1), np.arange(len(digests))
        for number, row in enumerate(self.rows):
            found[left] = row[self.cells(digests[left], number, len(row))]
            left = left[found[left] < 0]
        return found

    def find(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest, or -1 for those that have none: the slot they are sent to holds another digest."""
        slots = self.slots(digests)
        held = slots >= 0
        held[held] = (self.stored[slots[held]] == digests[held]).all(axis=1)
        return np.where(held, slots, -1)


def subtree_sums(paths: pa.Table, own: pa.Table, turns: int) -> pa.Table:
    """Sums of the ``own`` values of a shard over all prefixes that its conversations pass, in parts of ``turns`` prefixes."""

    def digests(table: pa.Table, a: str = "a", b: str = "b") -> np.ndarray:
        return np.stack([table[a].to_numpy(), table[b].to_numpy()], axis=1).astype(np.int64).view(np.uint64)

    distinct, first = np.unique(digests(paths), axis=0, return_index=True)
    slots = Slots(distinct)
    at = slots.find(distinct)
    parents, depths = np.full(len(at), -1), np.zeros(len(at), np.int64)
    parents[at] = slots.find(digests(paths, "parent_a", "parent_b")[first])
    depths[at] = paths["depth"].to_numpy()[first]
    parents[depths % turns == 1 % turns] = -1  # sums are handed to the part before, not added to it here
    sums = {name: np.zeros(len(at), np.int64) for name in ("leaves", "saved")}
    entered = slots.find(digests(own))
    for name, values in sums.items():
        np.add.at(values, entered, own[name].to_numpy())
    by_depth = np.argsort(-depths, kind="stable")
    for level in np.split(by_depth, np.flatnonzero(np.diff(depths[by_depth])) + 1):
        level = level[parents[level] >= 0]
        for values in sums.values():
            np.add.at(values, parents[level], values[level])
    found = slots.stored.view(np.int64)
    return pa.table({"a": found[:, 0], "b": found[:, 1]} | sums)


def member_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ids of the conversations that end at each node, read as a stream."""
    texts = ends.groupBy("a", "b", F.expr(f"conv_id div {IDS} - if(conv_id % {IDS} < 0, 1, 0)").alias("part")).agg(
        F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")
    )

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for node, ids in zip(zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True), batch["ids"].to_pylist(), strict=True):
                if node != current:
                    if state is not None:
                        done.append((*current, state.hexdigest()))
                    current, state = node, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield told(done)
        yield told([] if state is None else [(*current, state.hexdigest())])

    def told(done: list[tuple[int, int, str]]) -> pa.RecordBatch:
        kinds = (pa.int64(), pa.int64(), pa.string())
        return pa.RecordBatch.from_arrays([pa.array([d[i] for d in done], k) for i, k in enumerate(kinds)], names=["a", "b", "ends_sha256"])

    ordered = texts.repartition("a", "b").sortWithinPartitions("a", "b", "part")
    return ordered.mapInArrow(digest, f"{NODE}, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame, folder: str, shard_rows: int = SHARD_ROWS, block_turns: int = TURNS) -> DataFrame:
    """One row per node of the trie over ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` lists every ``conv_id``, those without turns too.  Nodes have
    ``conv_id`` (smallest member), ``depth``, ``parent_conv_id``, ``n_convs``,
    ``n_children``, ``n_leaves``, ``saved_tokens`` (bytes of text that sharing saves in the
    subtree) and ``ends_sha256`` (of the ids of the conversations that end here).
    Working tables are written under ``folder``.
    """
    paths = stored(prefixes(turns, folder, block_turns), f"{folder}/prefixes")
    names = conversations.where("conv_id IS NOT NULL").select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
    zeros = [F.lit(0).cast("long").alias(c) for c in ("a", "b")]  # the digest of the empty prefix
    root = names.agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).where("n_convs > 0")
    root = root.select(*zeros, "*", F.lit(0).cast("long").alias("depth"), F.lit(0).cast("long").alias("size"))
    counted = paths.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.min("depth").alias("depth"), F.min("size").alias("size"),
        F.min("parent_a").alias("parent_a"), F.min("parent_b").alias("parent_b"),
    )
    children = counted.groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = counted.unionByName(root, allowMissingColumns=True).join(children, ["a", "b"], "left")
    nodes = stored(nodes.withColumn("n_children", F.coalesce("n_children", F.lit(0))), f"{folder}/nodes")

    shards = paths.count() // shard_rows + 1
    part = F.expr(f"(depth - 1) div {block_turns}")
    shard = F.pmod(F.xxhash64("conv_id", "part"), F.lit(shards))
    own = nodes.where("depth > 0").select(
        "conv_id", part.alias("part"), "a", "b", (F.col("n_children") == 0).cast("long").alias("leaves"),
        ((F.col("n_convs") - 1) * F.col("size")).alias("saved"),
    )
    later = Window.partitionBy("conv_id").orderBy(F.desc("part")).rowsBetween(Window.unboundedPreceding, 0)
    handed = own.groupBy("conv_id", "part").agg(F.sum("leaves").alias("leaves"), F.sum("saved").alias("saved")).select(
        "conv_id", (F.col("part") - 1).alias("part"), *(F.sum(c).over(later).alias(c) for c in ("leaves", "saved"))
    )
    # A part in which the conversation has no node of its own hands on what the parts after it did.
    ends_of_parts = paths.where(f"depth % {block_turns} = 0").select("conv_id", part.alias("part"), "a", "b")
    following = handed.groupBy("conv_id").agg(F.min("part").alias("first"), F.max_by("leaves", -F.col("part")).alias("all_leaves"), F.max_by("saved", -F.col("part")).alias("all_saved"))
    carried = ends_of_parts.join(handed, ["conv_id", "part"], "left").join(following, "conv_id").select(
        "conv_id", "part", "a", "b",
        *(F.when(F.col("part") < F.col("first"), F.col(f"all_{c}")).otherwise(F.coalesce(c, F.lit(0))).alias(c) for c in ("leaves", "saved")),
    )
    entered = own.unionByName(carried).select(shard.alias("shard"), "a", "b", "leaves", "saved")
    passed = paths.withColumn("part", part).select(shard.alias("shard"), "depth", "a", "b", "parent_a", "parent_b")
    sums = passed.groupBy("shard").cogroup(entered.groupBy("shard")).applyInArrow(
        lambda paths, own: subtree_sums(paths, own, block_turns), f"{NODE}, leaves long, saved long"
    )
    sums = sums.groupBy("a", "b").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"))
    whole = own.agg(F.coalesce(F.sum("leaves"), F.lit(0)).alias("n_leaves"), F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_tokens"))
    # Without any turn the root is a leaf itself.
    sums = sums.unionByName(whole.select(*zeros, F.greatest("n_leaves", F.lit(1)).alias("n_leaves"), "saved_tokens"))

    last = paths.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last"))
    ends = names.join(last, "conv_id", "left").select("conv_id", *(F.coalesce(f"last.{c}", F.lit(0)).alias(c) for c in ("a", "b")))
    # All first turns have the same parent, so it is looked up once.
    smallest = nodes.where("depth = 0").select("conv_id").first()
    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    deep = nodes.where("depth > 1").join(parents, ["parent_a", "parent_b"])
    above = F.when(F.col("depth") == 1, F.lit(smallest["conv_id"] if smallest else None)).cast("long").alias("parent_conv_id")
    found = deep.unionByName(nodes.where("depth <= 1").select("*", above))
    found = found.join(sums, ["a", "b"]).join(member_digests(ends), ["a", "b"], "left")
    return found.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
