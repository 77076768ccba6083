"""Repair of conversations against a search over whole lists of edits."""
from __future__ import annotations

import hashlib
import random

import pytest

from rebuy.llm import conversations

SCHEMA = "conv_id long, turn long, role string, text string, edit string"
NEXT = {"": "user", "system": "user", "user": "assistant", "assistant": "user"}


def _expected(rows: list[tuple]) -> tuple:
    """Faults, cost, edits and digest of one conversation, by keeping the cheapest
    whole list of edits for each kind of last turn."""
    rows = sorted(((t, r or "", x or "") for t, r, x in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))

    def with_inserts(best):
        for _ in range(3):
            for last, (cost, edits, out) in list(best.items()):
                role = NEXT[last]
                way = (cost + 3, edits + "I", out + [f"{role}:"])
                best[role] = min(best.get(role, way), way)
        return best

    best, seen, faults = {"": (0, "", [])}, set(), {"blank": 0, "duplicate": 0, "truncated": 0}
    for _, role, text in rows:
        end = text.strip(" \t\n\r\x0b\x0c")
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "truncated" if end[-1] not in ".!?" else None
        seen.add((role, text))
        if fault:
            faults[fault] += 1
        ways: dict[str, tuple] = {}
        for last, (cost, edits, out) in with_inserts(best).items():
            new = [(last, cost + 4, "D", out)]
            if fault not in ("blank", "duplicate"):
                cost += 3 * (fault == "truncated")
                to = NEXT[last]
                new.append((to, cost + 3, "R", out + [f"{to}:{text}"]))
                if role[:1] == to[0]:
                    new.append((to, cost, "K", out + [f"{role}:{text}"]))
                if role[:1] == "s" and last == "":
                    new.append(("system", cost, "K", out + [f"{role}:{text}"]))
            for end_role, price, edit, lines in new:
                way = (price, edits + edit, lines)
                ways[end_role] = min(ways.get(end_role, way), way)
        best = ways
    cost, edits, out = min(v for k, v in with_inserts(best).items() if k in ("", "assistant"))
    turns = {t for t, _, _ in rows if t is not None}
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *faults.values(), illegal, cost, edits,
            hashlib.sha256("\n".join(out).encode()).hexdigest())


def _made_up_turns(seed: int, turns: int) -> list[tuple]:
    """Random chat turns, invented for the test."""
    draw = random.Random(seed)
    roles = ["user"] * 4 + ["assistant"] * 4 + ["system", "tool", "uncle", "", None]
    texts = ["Yes.", "No!", "Why?", "and then", " \n", "", None, "Fine. \t", *(f"Line {i}." for i in range(turns))]
    return [(draw.choice([None, *range(turns)]), draw.choice(roles), draw.choice(texts)) for _ in range(turns)]


@pytest.fixture
def small_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    yield
    spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.parametrize("waiting_bytes", [conversations.WAITING_BYTES, 0])
def test_edits_are_the_cheapest(spark, small_batches, waiting_bytes):
    made = {i: _made_up_turns(i, 1 + i % 9) for i in range(300)}
    made[None] = _made_up_turns(1000, 4)
    made[1001] = _made_up_turns(1001, 500)  # goes on over many batches
    made[1002] = [(i, "user", f"Made-up line {i}.") for i in range(60)]  # open to its end
    rows = spark.createDataFrame([(c, *turn, "clashes") for c, turns in made.items() for turn in turns], SCHEMA)
    repaired = conversations.repair_conversations(rows.repartition(5), waiting_bytes)
    found = {r[0]: tuple(r[1:]) for r in conversations.repair_reports(repaired).collect()}
    assert found == {c: _expected(turns) for c, turns in made.items()}


def test_repaired_turns(spark):
    made_up = [(1, 0, "system", "Be brief."), (1, 1, "user", "Hello?"), (1, 2, "user", "Anyone there?"), (1, 4, "assistant", "")]
    rows = spark.createDataFrame([(*r, None) for r in made_up], SCHEMA)
    found = conversations.repair_conversations(rows).collect()
    assert [(r.turn, r.edit, r.fault, r.role, r.new_role, r.text) for r in found] == [
        (0, "K", None, "system", "system", "Be brief."), (1, "K", None, "user", "user", "Hello?"),
        (2, "R", None, "user", "assistant", "Anyone there?"), (4, "D", "blank", "assistant", None, "")]


def test_no_conversations(spark):
    none = conversations.repair_conversations(spark.createDataFrame([], SCHEMA))
    assert none.count() == 0 and conversations.repair_reports(none).count() == 0
