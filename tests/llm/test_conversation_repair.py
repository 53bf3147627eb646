"""Conversation repair against a search over all edits. All conversations are made up for the tests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from routewise.llm.conversation_repair import Repair, conversation_digests, repair_conversations

GOOD = re.compile(r"(s?(ua)+)?\Z")
SCHEMA = "conv_id long, turn int, role string, text string, fault string, seen int"


def faults(rows: list[tuple]) -> list[str | None]:
    found, seen = [], set()
    for _, role, text in rows:
        end = (text or "").strip(" \t\n\x0b\x0c\r")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else None if end[-1] in ".!?" else "truncated"
        seen.add((role, text))
        found.append(fault)
    return found


def cheapest(rows: list[tuple]) -> tuple[int, str, list[str]]:
    """Uniform-cost search over all edits, by (cost, edits): at most two inserts before each turn."""
    marks = faults(rows)
    heap = [(0, "", 0, "", ())]
    goals: list[tuple] = []
    while heap:
        cost, edits, at, roles, lines = heapq.heappop(heap)
        if goals and cost > goals[0][0]:
            break
        if at == len(rows) and GOOD.match(roles):
            goals.append((cost, edits, list(lines)))
        if not edits.endswith("II"):
            for role in ("user", "assistant"):
                if re.match(r"s?(ua)*u?\Z", roles + role[0]):
                    heapq.heappush(heap, (cost + 5, edits + "I", at, roles + role[0], (*lines, f"{role}:")))
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 2, edits + "D", at + 1, roles, lines))
            if marks[at] not in ("blank", "duplicate"):
                more = 5 * (marks[at] == "truncated")
                for letter, new, price in (("K", role, 0), ("R", "user", 1), ("R", "assistant", 1)):
                    if new and re.match(r"s?(ua)*u?\Z", roles + new[0]):
                        heapq.heappush(heap, (cost + price + more, edits + letter, at + 1, roles + new[0], (*lines, f"{new}:{text}")))
    return min(goals)


def expected(rows: list[tuple]) -> tuple:
    marks = faults(rows)
    cost, audit, lines = cheapest(rows)
    turns = [t for t, _, _ in rows if t is not None]
    initials = [(role or "")[:1] for _, role, _ in rows]
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:], strict=False))
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    counts = [marks.count(f) for f in ("blank", "duplicate", "truncated")]
    return gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest()


def conversation(rng: random.Random) -> list[tuple]:
    texts = ["Hi.", "Yes!", "Why?", "cut off", "", " \n", None, "Well. ", "Ok.", "So it goes."]
    roles = ["user", "assistant", "user", "assistant", "system", "tool", None]
    rows = [(rng.choice([None, *range(9)]), rng.choice(roles), rng.choice(texts)) for _ in range(rng.randint(1, 6))]
    return sorted(rows, key=lambda r: tuple((v is not None, v or "" if i else v or 0) for i, v in enumerate(r)))


def test_repairs_equal_the_search_over_all_edits(spark):
    rng = random.Random(8)
    convs = {i: conversation(rng) for i in range(250)}
    convs[None] = conversation(rng)
    rows = [(i, *r, "x", 1) for i, conv in convs.items() for r in conv]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows, SCHEMA).repartition(4)
    got = {r.conv_id: tuple(r)[1:] for r in conversation_digests(repair_conversations(turns)).collect()}
    assert got == {i: expected(conv) for i, conv in convs.items()}
    assert repair_conversations(turns.limit(0)).count() == 0


def test_a_repaired_conversation_needs_no_repair(spark):
    rng = random.Random(9)
    turns = spark.createDataFrame([(i, *r, None, None) for i in range(60) for r in conversation(rng)], SCHEMA)
    left = repair_conversations(turns).where("edit <> 'D'").collect()
    assert len({r.conv_id for r in left}) > 20
    again = spark.createDataFrame([(r.conv_id, n, r.role, f"{n}.", None, None) for n, r in enumerate(left)], SCHEMA)
    assert [r.edit for r in repair_conversations(again).select("edit").distinct().collect()] == ["K"]


@pytest.mark.parametrize("pattern", ["ua", "suuaau"])
def test_settled_edits_are_handed_out_while_turns_arrive(pattern):
    repair, waiting, handed = Repair(), 0, 0
    for n in range(3000):
        role = {"u": "user", "a": "assistant", "s": "system"}[pattern[n % len(pattern)]]
        handed += sum(1 for _ in repair.add(role, None, (n, role, None, "Yes.")))
        waiting = max(waiting, n + 1 - handed)
    assert waiting < 40
    assert handed + sum(1 for _ in repair.finish()) >= 3000
