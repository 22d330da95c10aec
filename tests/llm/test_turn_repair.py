"""Conversation repair against every possible sequence of edits, on made-up turns."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from paystream.llm.turn_repair import TurnRepairer, repair_edits, repair_report

TURNS = "conv_id bigint, turn bigint, role string, text string, audit string"


def cheapest(turns: list[tuple]) -> tuple:
    """Cost, initials and repaired turns of the best of all edit sequences with at most two insertions in a place."""
    added = [[("I", 3, role, "") for role in roles] for roles in
             ((), ("user",), ("assistant",), ("user", "assistant"), ("assistant", "user"))]
    options, seen = [added], set()
    for role, text in turns:
        content = text.strip(" \t\n\x0b\x0c\r")
        choices = [[("D", 4, None, None)]]
        if content and (role, text) not in seen:
            more = 0 if content[-1] in ".!?" else 3
            choices += [[("K", more, role, text)]] + [[("R", 3 + more, new, text)] for new in ("user", "assistant")]
        seen.add((role, text))
        options += [choices, added]
    best = None
    for parts in product(*options):
        edits = [edit for part in parts for edit in part]
        if re.fullmatch("(s?(ua)+)?", "".join(e[2][:1] for e in edits if e[2])):
            found = sum(e[1] for e in edits), "".join(e[0] for e in edits), [(e[2], e[3]) for e in edits if e[2]]
            best = found if best is None else min(best, found)
    return best


def test_edits_are_the_cheapest_of_all(spark):
    draw = random.Random(5)
    found = {k: [(draw.choice(["user", "user", "assistant", "assistant", "system", "tool"]),
                  draw.choice(["A.", "B!", "C?", "cut", "cut off", " ", ""])) for _ in range(draw.randint(1, 3))]
             for k in range(60)}
    # Equal turn numbers are ordered by role and text, so each turn gets its own.
    rows = [(k, n, role, text, "x") for k, turns in found.items() for n, (role, text) in enumerate(turns)]
    report = {r.conv_id: r for r in repair_report(*[spark.createDataFrame(rows, TURNS)] * 2).collect()}
    for k, turns in found.items():
        cost, audit, repaired = cheapest(turns)
        text = "\n".join(f"{role}:{text}" for role, text in repaired)
        assert (report[k].cost, report[k].audit, report[k].repaired_sha256) == (
            cost, audit, hashlib.sha256(text.encode()).hexdigest()), turns


def test_faults_gaps_and_missing_conversations_are_reported(spark):
    turns = spark.createDataFrame([
        (1, None, None, None, "x"), (1, 2, "user", "Hi.", "x"), (1, 2, "user", "Hi.", "x"), (1, 5, "assistant", "So \n", "x"),
        (2, None, "user", "Hi.", "x"), (None, 0, "user", "Hi.", "x")], TURNS)
    ids = spark.createDataFrame([(1,), (1,), (2,), (3,), (None,)], "conv_id bigint")
    found = {r.conv_id: tuple(r)[1:8] for r in repair_report(turns, ids).collect()}
    assert found == {1: (2, 1, 1, 1, 2, 11, "DKDK"), 2: (0, 0, 0, 0, 0, 3, "KI"), 3: (0, 0, 0, 0, 0, 0, ""),
                     None: (0, 0, 0, 0, 0, 3, "KI")}
    assert repair_report(turns.limit(0), ids.limit(0)).count() == 0


def test_edits_rebuild_the_conversation(spark):
    turns = spark.createDataFrame([(7, 0, "assistant", "A.", "x"), (7, 1, "user", "B.", "x")], TURNS)
    rows = sorted(tuple(r) for r in repair_edits(turns).collect())
    assert rows == [(7, 0, "I", 3, None, None, "user", "", None), (7, 1, "K", 0, 0, "assistant", "assistant", "A.", None),
                    (7, 2, "K", 0, 1, "user", "user", "B.", None), (7, 3, "I", 3, None, None, "assistant", "", None)]


def test_a_long_conversation_holds_only_its_undecided_end():
    draw, repairer, longest, emitted = random.Random(3), TurnRepairer(), 0, 0
    for n in range(20_000):
        role = "user assistant".split()[n % 2] if draw.random() < 0.8 else draw.choice(["user", "assistant", "system"])
        emitted += sum(step.edit != "I" for step in repairer.take((n, role, f"{n}.", None)))
        longest = max(longest, n + 1 - emitted)
    assert longest < 100
