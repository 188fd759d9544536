"""The trie of conversation beginnings against one built in plain Python; all turns are made up for the test."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from matchlens.llm import prefix_trie as PT

ROW = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Nodes as the operator returns them, from {conv_id: [(role, text), ...]}."""
    members, ends = {}, {}
    for c, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(c)
        ends.setdefault(tuple(turns), []).append(c)
    nodes = []
    for node, own in members.items():
        below = [n for n in members if n[: len(node)] == node]
        inner = {n[:-1] for n in members if n}
        nodes.append((
            min(own), len(node), min(members[node[:-1]]) if node else None, len(own), sum(len(n) == len(node) + 1 for n in below),
            sum(n not in inner for n in below), sum((len(members[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest(),
        ))
    return sorted(nodes, key=str)


def trie_of(spark, conversations, folder, **sizes):
    rows = [(c, t, role, text, "x") for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    names = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    return sorted(map(tuple, PT.prefix_trie(spark.createDataFrame(rows, ROW), names, folder, **sizes).collect()), key=str)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 40, "block_turns": 3}])
def test_nodes_equal_those_of_a_plain_trie(spark, scratch, sizes):
    draw = random.Random(4)
    conversations = {c: [("user", draw.choice(["a", "é", ""])) for _ in range(draw.randrange(9))] for c in range(-3, 60)}
    conversations |= {100 + c: [("system", "same")] * 7 + [("user", str(c % 4))] * (c % 6) for c in range(12)}
    assert trie_of(spark, conversations, scratch, **sizes) == plain_trie(conversations)


def test_every_digest_has_a_slot_of_its_own():
    digests = np.random.default_rng(6).integers(0, 2**63, (5000, 2)).astype(np.uint64)
    digests[1::2, 0] = digests[::2, 0]  # half of a digest is not enough
    slots = PT.Slots(digests[:4000])
    assert sorted(slots.find(digests[:4000]).tolist()) == list(range(4000))
    assert (slots.find(digests[4000:]) == -1).all()
    assert PT.Slots(digests[:0]).find(digests[:3]).tolist() == [-1] * 3


def test_nulls_and_repeated_rows_are_turns(spark, scratch):
    rows = [(1, None, None, None, "x"), (1, 2, "user", "hi", "x"), (1, 2, "user", "hi", "x"), (2, 0, "", "", "x"), (None, 1, "user", "lost", "x")]
    table = spark.createDataFrame(rows, ROW)
    found = sorted(map(tuple, PT.prefix_trie(table, table, scratch).collect()), key=str)
    assert found == plain_trie({1: [("", ""), ("user", "hi"), ("user", "hi")], 2: [("", "")]})


def test_conversations_without_turns_and_no_conversations(spark, scratch):
    assert trie_of(spark, {5: [], 3: []}, f"{scratch}/1") == plain_trie({5: [], 3: []})
    assert trie_of(spark, {}, f"{scratch}/2") == []
