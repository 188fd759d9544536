"""Conversation repair against all possible edits of short conversations; all messages are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from matchlens.llm import conversation_repair as CR

ROW = "conv_id long, turn long, role string, text string, place string"


def all_edits(symbols):
    """Cheapest edits by trying every one, with up to two insertions before each message and at the end."""
    inserts = [""] + ["".join(p) for n in (1, 2) for p in itertools.product("ua", repeat=n)]
    options = []
    for symbol in symbols:
        role, fault = "suax"[symbol // 3], symbol % 3
        own = [("D", "", 2)]
        if fault != CR.UNFIT:
            own += [("K", role, 5 * fault), ("R", "u", 1 + 5 * fault), ("R", "a", 1 + 5 * fault)]
        options.append([("I" * len(i) + e, i + r, 5 * len(i) + c) for i in inserts for e, r, c in own])
    options.append([("I" * len(i), i, 5 * len(i)) for i in inserts])
    found = []
    for choice in itertools.product(*options):
        if re.fullmatch("(s?(ua)+)?", "".join(c[1] for c in choice)):
            found.append((sum(c[2] for c in choice), "".join(c[0] for c in choice)))
    return min(found)


def test_edits_are_the_cheapest_and_alphabetically_first():
    draw = random.Random(1)
    cases = [[s] for s in range(12)] + [[a, b] for a in range(12) for b in range(12)]
    cases += [[draw.randrange(12) for _ in range(3)] for _ in range(60)]
    for symbols in cases:
        assert CR.cheapest_edits(CR.runs_of([(s, 1) for s in symbols])) == all_edits(symbols), symbols


def test_long_runs_equal_single_steps():
    draw = random.Random(2)
    for _ in range(200):
        runs = [(draw.randrange(12), draw.choice([1, 2, 3, 7, 30])) for _ in range(6)]
        singles = [(symbol, 1) for symbol, n in runs for _ in range(n)]
        assert CR.cheapest_edits(runs) == CR.cheapest_edits(singles)
    cost, audit = CR.cheapest_edits([(3 * 1, 1_000_001)])  # a million user messages in a row
    assert len(audit.replace("I", "")) == 1_000_001 and cost == 500_000 + 2


def test_reports_and_messages(spark, scratch, monkeypatch):
    monkeypatch.setattr(CR, "TURNS", 2)  # several blocks per conversation
    rows = [
        (1, 0, "system", "Be brief."), (1, 1, "user", "Why?"), (1, 2, "assistant", "So."), (1, 5, "user", "Why?"), (1, 6, "assistant", "Well"),
        (2, 3, "user", "\t \n"), (2, None, "user", "First!"), (2, 4, "assistant", "Yes. "), (2, 4, "assistant", "Yes. "),
        (3, None, None, None), (4, 7, "tool", "42."), (4, 8, "assistant", "Done."), (None, 1, "user", "Lost."),
    ]
    table = spark.createDataFrame([(*r, "x") for r in rows], ROW)
    report, messages = CR.repair(table, scratch)
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    assert found == {
        # gaps, blank, duplicate, truncated, illegal, cost, audit
        1: (2, 0, 1, 1, 0, 4, "KKKDD"),
        2: (0, 1, 1, 0, 2, 4, "KDKD"),
        3: (0, 1, 0, 0, 0, 2, "D"),
        4: (0, 0, 0, 0, 1, 1, "RK"),
    }
    kept = {}
    for m in sorted(messages.collect(), key=lambda m: (m.conv_id, m.place)):
        kept.setdefault(m.conv_id, []).append(f"{m.role}:{m.text}")
    assert kept == {
        1: ["system:Be brief.", "user:Why?", "assistant:So."], 2: ["user:First!", "assistant:Yes. "], 4: ["user:42.", "assistant:Done."],
    }
    digests = {r.conv_id: r.sha256 for r in CR.transcript_digests(messages).collect()}
    assert digests == {i: hashlib.sha256("\n".join(lines).encode()).hexdigest() for i, lines in kept.items()}


def test_inserted_messages_have_no_text(spark, scratch):
    rows = [(1, t, "user" if t % 2 == 0 else "assistant", f"{t}.", "x") for t in range(6) if t != 3]
    report, messages = CR.repair(spark.createDataFrame(rows, ROW), scratch)
    assert [(r.gaps, r.illegal, r.cost, r.audit) for r in report.collect()] == [(1, 1, 2, "KKDKK")]
    rows = [(1, 0, "assistant", "Hello.", "x")]
    report, messages = CR.repair(spark.createDataFrame(rows, ROW), f"{scratch}/2")
    assert [(r.cost, r.audit) for r in report.collect()] == [(2, "D")] and messages.count() == 0


def test_no_conversations(spark, scratch):
    report, messages = CR.repair(spark.createDataFrame([], ROW), scratch)
    assert report.count() == messages.count() == CR.transcript_digests(messages).count() == 0
