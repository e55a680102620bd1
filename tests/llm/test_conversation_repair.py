"""Conversation repair against all possible edits.  The chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import random
import re
from hashlib import sha256

import pytest

from glimmer.llm import conversation_repair
from glimmer.llm.conversation_repair import apply_repairs, plan_repairs

SCHEMA = "conv_id long, turn long, role string, text string, audit string"


def cheapest(rows):
    """(cost, audit, repaired text) by trying every edit of every row, with up to two inserted turns between."""
    seen, faults = set(), []
    for _, role, text in rows:
        body = text.strip(" \t\n\v\f\r")
        broken = not body or (role, text) in seen
        faults.append((broken, not broken and body[-1] not in ".!?"))
        seen.add((role, text))
    found = []
    for edits in itertools.product("DKR", repeat=len(rows)):
        if any(f[0] and e != "D" for f, e in zip(faults, edits)):
            continue
        base = sum({"D": 3, "K": 0, "R": 2}[e] + (e != "D" and f[1]) for f, e in zip(faults, edits))
        for inserts in itertools.product(range(3), repeat=len(rows) + 1):
            audit = "".join("I" * n + e for n, e in zip(inserts, [*edits, ""]))
            cost = base + 2 * sum(inserts)
            if found and (cost, audit) >= found[0][:2]:
                continue
            places, turns = iter(rows), []
            for letter in audit:
                row = next(places) if letter != "I" else (None, "", "")
                if letter != "D":
                    turns.append((row[1] if letter == "K" else None, row[2]))
            system = bool(turns) and (turns[0][0] or "").startswith("s")
            turns = [(role if role is not None else ("user", "assistant")[(i - system) % 2], text) for i, (role, text) in enumerate(turns)]
            if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in turns)):
                found = [(cost, audit, "\n".join(f"{role}:{text}" for role, text in turns))]
    return found[0]


def ordered(rows):
    spaced = [(turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows]
    return sorted(spaced, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


@pytest.mark.parametrize("block", [64, 2])
def test_repairs_are_the_cheapest(spark, monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK", block)  # short blocks settle within these conversations
    rng = random.Random(5)
    texts = ["Good day.", "And then?", "no end", "", " \n", "Fine!", None, "é. "]
    convs = {k: [(rng.choice([None, *range(9)]), rng.choice(["user", "assistant", "system", "user", "assistant", "tool", None, ""]), rng.choice(texts)) for _ in range(rng.randrange(1, 5))] for k in range(60)}
    convs[None] = [(0, "user", "Hi."), (0, "user", "Hi."), (3, "assistant", "Yes.")]
    convs[100] = [(i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(4)]
    rows = spark.createDataFrame([(k, *r, "x") for k, conv in convs.items() for r in conv], SCHEMA).repartition(3)
    plans = plan_repairs(rows)
    assert plans.count() == len(convs)
    texts_after = {}
    for r in sorted(apply_repairs(rows, plans).collect(), key=lambda r: r.turn):
        texts_after.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    for r in plans.collect():
        cost, audit, text = cheapest(ordered(convs[r.conv_id]))
        assert (r.cost, r.audit, r.repaired_sha256) == (cost, audit, sha256(text.encode()).hexdigest()), convs[r.conv_id]
        assert "\n".join(texts_after.get(r.conv_id, [])) == text
        turns = sorted(t for t, *_ in convs[r.conv_id] if t is not None)
        assert r.gaps == (turns[-1] - turns[0] + 1 - len(set(turns)) if turns else 0)


def test_counts_and_long_conversations(spark):
    good = [(1, i, ("user", "assistant")[i % 2], f"Turn {i}.", None) for i in range(1000)]
    good[500] = (1, 500, "user", "cut off", None)
    good[701] = (1, 701, "assistant", "Turn 699.", None)
    rows = spark.createDataFrame([*good, (2, 0, "assistant", " ", None), (2, 5, "assistant", "b", None)], SCHEMA)
    found = {r.conv_id: r for r in plan_repairs(rows).collect()}
    one = found[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost) == (0, 0, 1, 1, 0, 6)
    assert one.audit == "K" * 701 + "DI" + "K" * 298
    two = found[2]
    assert (two.gaps, two.blank, two.duplicate, two.truncated, two.illegal, two.cost, two.audit) == (4, 1, 0, 1, 1, 6, "DD")


def test_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert plan_repairs(empty).collect() == [] == apply_repairs(empty, plan_repairs(empty)).collect()
