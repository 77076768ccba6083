"""Repairing the structure of chat conversations at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs of a
user and an assistant turn.  Turns can be kept, given the other role, deleted, and
empty ones inserted.  The cheapest edits are found by dynamic programming while a
conversation's turns stream through one task in order: the state after each turn is
a few costs, whatever the conversation's length, and what leads back to the best
edits is one small number for each turn.  Turns wait for the end of their
conversation in bounded memory and beyond that in a temporary file of the task.
"""

from __future__ import annotations

import hashlib
import pickle
import tempfile
from array import array
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 3, 4, 3, 3
#: Bytes of waiting turns that a task keeps in memory.
WAITING_BYTES = 64_000_000

# What the repaired turns so far are: none, a system turn, or some that end with a
# user or an assistant turn.
_NOTHING, _SYSTEM, _USER, _ASSISTANT = range(4)
_AFTER = {"user": _USER, "assistant": _ASSISTANT}
#: Turns to insert after the last one.
_MISSING = {_NOTHING: "", _SYSTEM: "II", _USER: "I", _ASSISTANT: ""}
#: First letters of the roles that can be kept, and another one.
_INITIALS = ("s", "u", "a", "")
_FAULTS = (None, "blank", "duplicate", "truncated")


def _next_role(state: int) -> str:
    return "assistant" if state == _USER else "user"


def _ways(state: int, initial: str, fault: str | None) -> Iterator[tuple[int, int, str]]:
    """Ways to pass one turn from a state: the state after it, the cost and the
    initials of the edits, inserted turns first."""
    cost, inserted = 0, ""
    while len(inserted) <= 2:
        yield state, cost + DELETE_COST, inserted + "D"
        role = _next_role(state)
        if fault not in ("blank", "duplicate"):
            end = cost + (TRUNCATED_COST if fault else 0)
            if initial == role[0]:
                yield _AFTER[role], end, inserted + "K"
            elif initial == "s" and state == _NOTHING:
                yield _SYSTEM, end, inserted + "K"
            yield _AFTER[role], end + REROLE_COST, inserted + "R"
        state, cost, inserted = _AFTER[role], cost + INSERT_COST, inserted + "I"


class _Planner:
    """Steps from the possible states after one turn to those after the next.

    Each state has its cost above the cheapest one and the place of its edits in
    ASCII order.  No such list of edits begins another, as each ends with the edit of
    the same turn, so the order stays when more edits follow.  Few different sets of
    states occur; each step between them is worked out once and has a number.
    """

    START = ((_NOTHING, 0, 0),)

    def __init__(self):
        self.numbers: dict[tuple, int] = {}
        self.after: list[tuple] = []
        #: For each step and state after it: the state before and the turn's plan.
        self.back: list[dict[int, tuple[int, int]]] = []
        #: Edits of a turn and the roles that they set.
        self.plans: list[tuple[str, tuple]] = []
        self.plan_numbers: dict[tuple, int] = {}

    def plan(self, state: int, edits: str, system: bool = False) -> int:
        """The number of edits that start from a state."""
        roles = []
        for edit in edits:
            role = None if edit == "D" else "system" if system and edit == "K" else _next_role(state)
            roles.append(role if edit in "IR" else None)
            state = state if edit == "D" else _SYSTEM if role == "system" else _AFTER[role]
        key = (edits, tuple(roles))
        if key not in self.plan_numbers:
            self.plan_numbers[key] = len(self.plans)
            self.plans.append(key)
        return self.plan_numbers[key]

    def step(self, states: tuple, kind: int) -> int:
        number = self.numbers.get((states, kind))
        if number is None:
            fault, initial = divmod(kind, len(_INITIALS))
            best: dict[int, tuple] = {}
            for state, cost, place in states:
                for after, more, edits in _ways(state, _INITIALS[initial], _FAULTS[fault]):
                    way = (cost + more, place, edits, state)
                    best[after] = min(best.get(after, way), way)
            least = min(way[0] for way in best.values())
            order = sorted(best, key=lambda after: best[after][1:3])
            number = self.numbers[states, kind] = len(self.after)
            self.after.append(tuple((s, best[s][0] - least, order.index(s)) for s in sorted(best)))
            self.back.append({s: (way[3], self.plan(way[3], way[2], s == _SYSTEM)) for s, way in best.items()})
        return number

    def last_plan(self, states: tuple, number: int) -> tuple[int, int]:
        """The state before the last turn, and the turn's plan with the turns to
        insert after it, on the cheapest way to a whole conversation."""
        _, _, state = min((cost + INSERT_COST * len(_MISSING[s]), place, s) for s, cost, place in states)
        before, plan = self.back[number][state]
        edits = self.plans[plan][0]
        return before, self.plan(before, edits + _MISSING[state], state == _SYSTEM) if _MISSING[state] else plan


class _Waiting:
    """Values by key, in memory up to a limit and in a temporary file beyond it."""

    def __init__(self, limit: int):
        self.left, self.here, self.places, self.file = limit, {}, {}, None

    def put(self, key: object, value: object, size: int) -> None:
        if size <= self.left:
            self.left -= size
            self.here[key] = value, size
        else:
            self.file = self.file or tempfile.TemporaryFile()
            self.places[key] = self.file.seek(0, 2)
            pickle.dump(value, self.file, pickle.HIGHEST_PROTOCOL)

    def take(self, key: object) -> object:
        if key in self.here:
            value, size = self.here.pop(key)
            self.left += size
            return value
        self.file.seek(self.places.pop(key))
        value = pickle.load(self.file)
        if not self.places:
            self.file.close()  # which removes it
            self.file = None
        return value


def _edited(frame: pd.DataFrame, plans: np.ndarray, known: list[tuple[str, tuple]]) -> pd.DataFrame:
    """The turns of a frame with their edits, inserted turns among them."""
    sizes = np.array([len(edits) for edits, _ in known])
    edits = np.array([e for edits, _ in known for e in edits], object)
    roles = np.array([r for _, roles in known for r in roles], object)
    counts = sizes[plans]
    ends = np.cumsum(counts)
    places = np.repeat((np.cumsum(sizes) - sizes)[plans] - (ends - counts), counts) + np.arange(ends[-1])
    out = frame.take(np.repeat(np.arange(len(frame)), counts)).reset_index(drop=True)
    edit, role = edits[places], roles[places]
    added = edit == "I"
    out["edit"] = edit
    out["new_role"] = np.where(edit == "K", out["role"].to_numpy(), role)
    out["turn"] = np.where(added, None, out["turn"])
    out["role"] = np.where(added, None, out["role"])
    out["text"] = np.where(added, "", out["text"])
    out["fault"] = np.where(added, None, np.array(_FAULTS, object)[out.pop("kind").to_numpy() // len(_INITIALS)])
    return out


def _starts(ids: np.ndarray, last: tuple) -> set[int]:
    """Places where another conversation begins than the one before."""
    new = np.append(not last or ids[0] != last[0], ids[1:] != ids[:-1])
    return set(np.flatnonzero(new).tolist())


def _repair(waiting_bytes: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        planner, store = _Planner(), _Waiting(waiting_bytes)
        states, parts, last, first = planner.START, [], (), 0

        def trace(here: int, codes: array) -> None:
            """Turn the steps of the conversation that ended into plans."""
            state = None
            for number, start, stop in reversed(parts):
                steps = codes if number == here else store.take(("steps", number))
                at = stop - 1
                if state is None:
                    state, steps[at] = planner.last_plan(states, steps[at])
                    at -= 1
                for i in range(at, start - 1, -1):
                    state, steps[i] = planner.back[steps[i]][state]
                if number != here:
                    store.put(("steps", number), steps, 4 * len(steps))

        def ready(until: int) -> Iterator[pd.DataFrame]:
            for number in range(first, until):
                yield _edited(store.take(("turns", number)), np.array(store.take(("steps", number))), planner.plans)

        number = 0
        for frame in frames:
            if not len(frame):
                continue
            ids, kinds, codes = frame["conv_id"].to_numpy(), frame["kind"].tolist(), array("I")
            starts = _starts(ids, last)
            last = (ids[-1],)
            for start, stop in pairwise(sorted({0, len(frame), *starts})):
                if start in starts:
                    if parts:
                        trace(number, codes)
                    states, parts = planner.START, []
                for kind in kinds[start:stop]:
                    codes.append(planner.step(states, kind))
                    states = planner.after[codes[-1]]
                parts.append((number, start, stop))
            if starts:  # the frames before hold no turn of the open conversation
                yield from ready(number)
                first = number
            store.put(("turns", number), frame, 200 * len(frame) + int(frame["text"].str.len().sum()))
            store.put(("steps", number), codes, 4 * len(codes))
            number += 1
        if parts:
            trace(number, array("I"))
            yield from ready(number)
    return run


def _kind(first: Column) -> Column:
    """A turn's fault and the first letter of its role, as one number."""
    has_text = F.col("text").rlike(r"[^\x20\x09-\x0D]")
    fault = (F.when(~has_text, 1).when(~first, 2)
             .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z"), 3).otherwise(0))
    initial = F.substring("role", 1, 1)
    letter = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    return fault * len(_INITIALS) + letter


def repair_conversations(rows: DataFrame, waiting_bytes: int = WAITING_BYTES) -> DataFrame:
    """The turns of ``rows(conv_id, turn, role, text)`` with the edits that make
    every conversation whole at the least cost.

    Returns ``conv_id, turn, role, text, fault, edit, new_role``, also for turns that
    go.  ``fault`` is the first that applies: ``blank`` (only white space),
    ``duplicate`` (role and text occurred before) or ``truncated`` (the last
    character is none of ``.!?``).  ``edit`` is ``K`` (keep), ``R`` (another role), ``D``
    (delete; blank and duplicate turns must go) or ``I`` (an inserted turn without
    text, whose ``turn`` and ``role`` are null).  Of equally cheap repairs the one
    whose edits are least in ASCII order is taken.

    Each conversation comes as a whole, in order and inside one partition.  Turns are
    ordered by ``turn`` with nulls first, then by role and text; repeated rows are
    duplicates.  Null roles and texts count as empty.  Rows without ``conv_id`` are one
    conversation.  An empty table gives an empty result.  Other columns are ignored.
    """
    turns = rows.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    order = [F.col("turn").asc_nulls_first(), F.col("role"), F.col("text")]
    # All that follows keeps this distribution: turns are shuffled once.
    placed = turns.repartition("conv_id").withColumn(
        "place", F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())))
    ready = placed.sortWithinPartitions("conv_id", *order, "place").select(
        F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", _kind(F.col("place") == 1).alias("kind"))
    edited = ready.mapInPandas(_repair(waiting_bytes), "conv_id string, turn string, role string, text string, "
                                                       "fault string, edit string, new_role string")
    types = dict(rows.select("conv_id", "turn").dtypes)
    return edited.withColumns({c: F.col(c).cast(t) for c, t in types.items()})


class _Report:
    """Counts of one conversation, turn by turn."""

    def __init__(self, conv_id: str | None):
        self.conv_id, self.counts, self.cost, self.edits = conv_id, dict.fromkeys(_FAULTS, 0), 0, []
        self.turns, self.first_turn, self.last_turn = 0, None, None
        self.illegal, self.initial = 0, None
        self.digest, self.any_text = hashlib.sha256(), False

    def add(self, turn: str | None, role: str | None, text: str, fault: str | None, edit: str, new_role: str | None) -> None:
        self.edits.append(edit)
        self.counts[fault] += 1
        self.cost += {"K": 0, "R": REROLE_COST, "D": DELETE_COST, "I": INSERT_COST}[edit]
        if edit != "D":
            self.cost += TRUNCATED_COST * (fault == "truncated")
            self.digest.update(f"{chr(10) * self.any_text}{new_role}:{text}".encode())
            self.any_text = True
        if edit != "I":
            self.illegal += self.initial is not None and self.initial + role[:1] not in ("su", "ua", "au")
            self.initial = role[:1]
            if turn is not None and turn != self.last_turn:
                self.turns, self.last_turn = self.turns + 1, turn
                self.first_turn = self.first_turn or turn

    def row(self) -> tuple:
        gaps = int(self.last_turn) - int(self.first_turn) + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.counts["blank"], self.counts["duplicate"], self.counts["truncated"], self.illegal,
                self.cost, "".join(self.edits), self.digest.hexdigest())


_REPORT = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]


def _reports(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    report = None
    for frame in frames:
        done = []
        for conv_id, *turn in frame.itertuples(index=False, name=None):
            if report is None or conv_id != report.conv_id:
                if report:
                    done.append(report.row())
                report = _Report(conv_id)
            report.add(*turn)
        yield pd.DataFrame(done, columns=_REPORT)
    if report:
        yield pd.DataFrame([report.row()], columns=_REPORT)


def repair_reports(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that ``repair_conversations`` returned, which
    must be passed on as it came.

    ``gaps`` counts missing whole turn numbers, ``blank``, ``duplicate`` and
    ``truncated`` the faults, ``illegal`` neighbouring roles that cannot follow each
    other, ``cost`` the price of the edits and ``audit`` lists their initials.
    ``repaired_sha256`` is the digest of the repaired turns as lines of ``role:text``.
    """
    turns = repaired.select(F.col("conv_id").cast("string"), F.col("turn").cast("string"), "role", "text", "fault", "edit", "new_role")
    found = turns.mapInPandas(_reports, "conv_id string, gaps long, blank long, duplicate long, truncated long, "
                                        "illegal long, cost long, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(dict(repaired.dtypes)["conv_id"]))
