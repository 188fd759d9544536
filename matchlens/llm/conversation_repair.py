"""Structure repair of conversations: the cheapest edits after which roles alternate and no message is faulty.

A sound conversation may open with a system message and then alternates user and
assistant, ending with the assistant.  Every message is one symbol: its role and its
worst fault (blank or duplicate: has to go; truncated: may stay at a price; none).

* Equal neighbouring symbols are one run.  What a message does to the cost of each
  state (start, after system, user, assistant) is a small min-plus matrix, so a run of
  ``n`` messages is a product of cached binary powers of its symbol's matrix.
* Costs to finish are taken from the last run to the first.  Edits are then unrolled
  from the first, taking the alphabetically least of equally cheap ones; equal parts of
  runs are unrolled once.

Conversations are read as blocks of ``TURNS`` turns, in which repeated rows are
counted, not listed, so one very long conversation or one row in countless copies is
spread over many tasks; only symbols are gathered by conversation, never texts.

Rows are taken by turn, those without one first; rows of one turn by role, then text.
Null role or text counts as one space.  A role other than system, user and assistant
(by first letter) can't stay.  Rows without ``conv_id`` are left out.  An empty table
gives no rows.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchlens.sources.tables import stored

#: Turns in a block.
TURNS = 1024
#: Block of the rows that have no turn; it comes first.
NO_TURN = -(1 << 60)
#: White space that does not make a message: space, tab and the line breaks of ASCII.
SPACE = " \t\n\x0b\x0c\r"
KEEP, REROLE, DELETE, INSERT, STAYS_TRUNCATED = 0, 1, 2, 5, 5

#: States: nothing kept yet, or the role of the last message.
START, SYSTEM, USER, ASSISTANT = range(4)
#: The role that may follow in each state, but for a system message at the start.
NEXT = (USER, USER, ASSISTANT, USER)
#: Faults of a symbol, which is ``3 * role + fault`` with roles system, user, assistant, other.
SOUND, TRUNCATED, UNFIT = range(3)
END = (0, 2 * INSERT, INSERT, 0)
Costs = tuple[float, ...]


def row_edits(symbol: int, state: int) -> list[tuple[str, int, int]]:
    """Edits possible before or on a message, alphabetically: initial, cost and next state."""
    role, fault = divmod(symbol, 3)
    edits = [("D", DELETE, state), ("I", INSERT, NEXT[state])]
    if fault != UNFIT:
        extra = STAYS_TRUNCATED if fault == TRUNCATED else 0
        if role + 1 == NEXT[state] or (role + 1 == SYSTEM and state == START):
            edits.append(("K", KEEP + extra, role + 1))
        edits.append(("R", REROLE + extra, NEXT[state]))
    return edits


def times(matrix: tuple[Costs, ...], costs: Costs) -> Costs:
    return tuple(min(a + b for a, b in zip(row, costs, strict=True)) for row in matrix)


@functools.cache
def power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """Least cost from state to state over ``2 ** exponent`` messages of one symbol, insertions before them included."""
    if exponent:
        half = power(symbol, exponent - 1)
        columns = [times(half, column) for column in zip(*half, strict=True)]
        return tuple(zip(*columns, strict=True))
    matrix = []
    for state in range(4):
        costs, at, spent = [float("inf")] * 4, state, 0
        for _ in range(3):  # two insertions lead to every state that insertions can reach
            for edit, cost, then in row_edits(symbol, at):
                if edit != "I":
                    costs[then] = min(costs[then], spent + cost)
            at, spent = NEXT[at], spent + INSERT
        matrix.append(tuple(costs))
    return tuple(matrix)


@functools.lru_cache(maxsize=1 << 14)
def unrolled(symbol: int, exponent: int, state: int, after: Costs) -> tuple[str, int]:
    """Edits for ``2 ** exponent`` messages, and the state they lead to; ``after`` has the costs to finish, less the least."""
    before = times(power(symbol, max(0, exponent - 1)), after)
    if exponent:
        first, state = unrolled(symbol, exponent - 1, state, levelled(before))
        second, state = unrolled(symbol, exponent - 1, state, after)
        return first + second, state
    edits = ""
    while True:
        for edit, cost, then in row_edits(symbol, state):
            if cost + (before if edit == "I" else after)[then] == before[state]:
                break
        edits, state = edits + edit, then
        if edit != "I":
            return edits, state


def levelled(costs: Costs) -> Costs:
    return tuple(c - min(costs) for c in costs)


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """Cost and initials of the cheapest edits of a conversation given as runs (symbol, length)."""
    costs, parts = END, []
    for symbol, length in reversed(runs):
        for exponent in range(length.bit_length()):
            if length >> exponent & 1:
                parts.append((symbol, exponent, levelled(costs)))
                costs = times(power(symbol, exponent), costs)
    state, audit = START, []
    for part in reversed(parts):
        edits, state = unrolled(part[0], part[1], state, part[2])
        audit.append(edits)
    audit.append("I" * (END[state] // INSERT))
    return int(costs[START]), "".join(audit)


def runs_of(messages: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Runs of equal symbols, from (symbol, copies): copies after the first are unfit."""
    runs: list[list[int]] = []
    for symbol, copies in messages:
        for part, n in ((symbol, 1), (symbol // 3 * 3 + UNFIT, copies - 1)):
            if n and runs and runs[-1][0] == part:
                runs[-1][1] += n
            elif n:
                runs.append([part, n])
    return [(symbol, n) for symbol, n in runs]


def illegal_pairs(runs: list[tuple[int, int]]) -> int:
    """Neighbours, before any edit, that are not system and user, user and assistant, or assistant and user."""
    roles = [symbol // 3 + 1 for symbol, _ in runs]
    legal = {(SYSTEM, USER), (USER, ASSISTANT), (ASSISTANT, USER)}
    return sum(n for _, n in runs) - 1 - sum(pair in legal for pair in zip(roles, roles[1:], strict=False)) if runs else 0


def repaired(messages: list[tuple[int, int]], audit: str) -> Iterator[tuple[int | None, str | None]]:
    """The sound conversation: number of each message in ``messages`` and its new role; None if inserted or unchanged."""
    starts, at = {}, 0
    for number, (_, copies) in enumerate(messages):
        starts[at] = number
        at += copies
    row, state = 0, START
    for edit in audit:
        if edit in "KR":
            kept = messages[starts[row]][0] // 3 + 1
            state = kept if edit == "K" else NEXT[state]
            yield starts[row], None if edit == "K" else ("user", "assistant")[state - USER]
        elif edit == "I":
            state = NEXT[state]
            yield None, ("user", "assistant")[state - USER]
        row += edit != "I"


def text_key(role: Column, text: Column) -> list[Column]:
    return [role.alias("role"), F.unhex(F.sha2(text, 256)).alias("digest")]


def message_blocks(conversations: DataFrame) -> DataFrame:
    """Per conversation and block of turns: its distinct messages in order, each with symbol and copies, and its counts."""
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    body = F.rtrim(text, F.lit(SPACE))
    rows = conversations.where("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), *text_key(role, text),
        F.substring(text, 1, 40).alias("opening"), (body == "").alias("blank"), (~F.substring(body, -1, 1).isin(*".!?")).alias("truncated"),
    )
    counted = rows.groupBy(*rows.columns).agg(F.count("*").alias("copies"))
    equal = Window.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    seen = F.row_number().over(equal) > 1
    kind = F.when(F.col("blank") | seen, UNFIT).when(F.col("truncated"), TRUNCATED).otherwise(SOUND)
    initial = F.substring("role", 1, 1)
    place = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    marked = counted.select("*", (place * 3 + kind).alias("symbol"), seen.alias("seen"))
    message = F.struct("turn", "role", "opening", "digest", "symbol", "copies")
    blank, seen = F.col("blank"), F.col("seen")
    return marked.groupBy("conv_id", F.coalesce(F.expr(f"turn div {TURNS}"), F.lit(NO_TURN)).alias("block")).agg(
        F.sort_array(F.collect_list(message)).alias("messages"),
        F.min("turn").alias("first_turn"), F.max("turn").alias("last_turn"), F.size(F.collect_set("turn")).alias("turns"),
        F.sum(F.when(blank, F.col("copies")).otherwise(0)).alias("blank"),
        F.sum(F.when(~blank, F.col("copies") - F.when(seen, 0).otherwise(1)).otherwise(0)).alias("duplicate"),
        F.count_if(~blank & ~seen & F.col("truncated")).alias("truncated"),
    )


def repair(conversations: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """A report per conversation, and the messages of the repaired conversations.

    The report has ``conv_id``, ``gaps`` (missing turn numbers), ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (role pairs), ``cost`` and ``audit``, the initials of
    the edits Keep, Rerole, Delete and Insert.  Messages have ``conv_id``, ``place`` (from
    0), ``role`` and ``text``.  Working tables are written under ``folder``.
    """
    blocks = stored(message_blocks(conversations), f"{folder}/blocks")
    symbols = F.transform("messages", lambda m: F.struct(m["symbol"].alias("symbol"), m["copies"].alias("copies")))
    gathered = blocks.groupBy("conv_id").agg(
        F.sort_array(F.collect_list(F.struct("block", symbols.alias("messages")))).alias("blocks"),
        (F.coalesce(F.max("last_turn") - F.min("first_turn") + 1, F.lit(0)) - F.sum("turns")).alias("gaps"),
        *(F.sum(c).alias(c) for c in ("blank", "duplicate", "truncated")),
    )
    kept = "array<struct<block: long, number: int, role: string>>"
    kinds = f"conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, kept {kept}"

    def edit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for blocks in batch["blocks"]:
                messages = [(m["symbol"], m["copies"]) for block in blocks for m in block["messages"]]
                places = [(block["block"], number) for block in blocks for number in range(len(block["messages"]))]
                runs = runs_of(messages)
                cost, audit = cheapest_edits(runs)
                kept = [
                    {"block": None, "number": None, "role": role} if number is None
                    else {"block": places[number][0], "number": places[number][1], "role": role}
                    for number, role in repaired(messages, audit)
                ]
                found.append((illegal_pairs(runs), cost, audit, kept))
            edits = pd.DataFrame(found, columns=["illegal", "cost", "audit", "kept"])
            yield pd.concat([batch.drop(columns="blocks"), edits], axis=1)

    edited = stored(gathered.mapInPandas(edit, kinds), f"{folder}/edits")
    places = edited.select("conv_id", F.posexplode("kept").alias("place", "kept")).select(
        "conv_id", "place", "kept.block", "kept.number", F.col("kept.role").alias("new_role")
    )
    known = blocks.select("conv_id", "block", F.posexplode("messages").alias("number", "message")).select(
        "conv_id", "block", "number", "message.role", "message.digest"
    )
    role, text = F.coalesce("role", F.lit(" ")), F.coalesce("text", F.lit(" "))
    texts = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), *text_key(role, text), text.alias("text"))
    texts = texts.groupBy("conv_id", "role", "digest").agg(F.first("text").alias("text"))
    staying = places.where("number IS NOT NULL").join(known, ["conv_id", "block", "number"]).join(texts, ["conv_id", "role", "digest"])
    inserted = places.where("number IS NULL").select("conv_id", "place", F.col("new_role").alias("role"), F.lit("").alias("text"))
    messages = staying.select("conv_id", "place", F.coalesce("new_role", "role").alias("role"), "text").unionByName(inserted)
    return edited.drop("kept"), messages


def transcript_digests(messages: DataFrame) -> DataFrame:
    """SHA-256 of every conversation's ``role:text`` lines, read as a stream, so of any length in little memory."""

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done: list[tuple[int, str]] = []
            for conversation, line in zip(batch["conv_id"].to_pylist(), batch["line"], strict=True):
                if conversation != current:
                    if state is not None:
                        done.append((current, state.hexdigest()))
                    current, state = conversation, hashlib.sha256()
                else:
                    state.update(b"\n")
                state.update(line.as_buffer())
            yield told(done)
        yield told([] if state is None else [(current, state.hexdigest())])

    def told(done: list[tuple[int, str]]) -> pa.RecordBatch:
        columns = [pa.array([d[0] for d in done], pa.int64()), pa.array([d[1] for d in done], pa.string())]
        return pa.RecordBatch.from_arrays(columns, names=["conv_id", "sha256"])

    lines = messages.select("conv_id", "place", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("conv_id").sortWithinPartitions("conv_id", "place")
    return ordered.mapInArrow(digest, "conv_id long, sha256 string")
