"""Repair of conversations, against all edits tried one by one. All turns are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import itertools
import random
import re

import pytest

from sparsegraph.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, place string"


def searched(turns):
    """Cheapest edits and roles by trying edits in the order of their cost. ``turns`` has role initial, must go, cut short."""
    queue = [(0, "", 0, "")]
    while True:
        cost, edits, at, roles = heapq.heappop(queue)
        if at == len(turns) and re.fullmatch("(s?(ua)+)?", roles):
            return cost, edits, roles
        if len(roles) > 2 * len(turns) + 2 or roles and not re.fullmatch("s?(ua)*u?", roles):
            continue
        for r in "ua":
            heapq.heappush(queue, (cost + 2, edits + "I", at, roles + r))
        if at < len(turns):
            initial, must_go, short = turns[at]
            heapq.heappush(queue, (cost + 3, edits + "D", at + 1, roles))
            if not must_go:
                heapq.heappush(queue, (cost + short, edits + "K", at + 1, roles + (initial if initial in "sua" else "x")))
                for r in "ua":
                    heapq.heappush(queue, (cost + 2 + short, edits + "R", at + 1, roles + r))


def plain_report(rows):
    """What the report says, turn by turn."""
    groups = {}
    for conv_id, turn, role, text, _ in rows:
        groups.setdefault(conv_id, []).append((turn, " " if role is None else role, " " if text is None else text))
    for conv_id, turns in groups.items():
        turns.sort(key=lambda t: (t[0] is not None, t[0] or 0, t[1], t[2]))
        seen, faults = set(), []
        for _, role, text in turns:
            shown = text.strip(" \t\n\x0b\f\r")
            faults.append("blank" if not shown else "duplicate" if (role, text) in seen else None if shown[-1] in ".!?" else "truncated")
            seen.add((role, text))
        known = [t for t, _, _ in turns if t is not None]
        initials = [role[:1] for _, role, _ in turns]
        cost, edits, roles = searched([(i or "x", f in ("blank", "duplicate"), f == "truncated") for i, f in zip(initials, faults)])
        left, out, lines = iter(turns), iter(roles), []
        for e in edits:
            turn = next(left) if e != "I" else (None, "", "")
            if e != "D":
                r = next(out)
                lines.append(f"{turn[1] if e == 'K' else {'u': 'user', 'a': 'assistant'}[r]}:{turn[2]}")
        yield (
            conv_id, max(known) - min(known) + 1 - len(set(known)) if known else 0, *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])), cost, edits, hashlib.sha256("\n".join(lines).encode()).hexdigest(),
        )


def test_cheapest_edits_are_those_of_a_search():
    for n in range(4):
        for marks in itertools.product("suaxUA-", repeat=n):
            plain = searched([(m.lower(), m == "-", m.isupper()) for m in marks])
            assert conversations.cheapest(iter(marks)) == plain[:2], marks


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(3)
    texts = ["Good day.", "Why?", "cut off", "", " \n", None, "One. \n", " ", "x" * 100_000 + "!"]
    found = []
    for conv_id in [None, *range(60)]:
        for turn in range(rng.randrange(1, 6)):
            role = rng.choice(["user", "assistant", "user", "assistant", "system", "tool", None, ""])
            found.append((conv_id, rng.choice([turn, turn, 2 * turn, None]), role, rng.choice(texts), "p"))
    return found + found[5:9]


def test_report_matches_plain_python(spark, rows):
    got = sorted(map(tuple, conversations.repair_report(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()), key=str)
    assert got == sorted(plain_report(rows), key=str)


def test_repaired_turns_alternate(spark, rows):
    turns = {}
    for r in sorted(conversations.repaired(spark.createDataFrame(rows, SCHEMA)).collect(), key=lambda r: r["step"]):
        turns.setdefault(r["conv_id"], []).append(r["role"][0])
    assert turns and all(re.fullmatch("s?(ua)+", "".join(t)) for t in turns.values())


def test_long_conversation(spark):
    found = conversations.repair_report(spark.range(20_000).selectExpr("1L conv_id", "id turn", "'user' role", "concat(id, '.') text")).collect()
    assert [(r["cost"], r["audit"]) for r in found] == [(20_000, "KR" * 10_000)]


def test_no_conversations(spark):
    assert conversations.repair_report(spark.createDataFrame([], SCHEMA)).collect() == []
    assert conversations.repaired(spark.createDataFrame([], SCHEMA)).collect() == []
