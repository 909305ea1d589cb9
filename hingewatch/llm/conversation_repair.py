"""Conversations whose turns are out of shape, and the cheapest way to mend them.

A sound conversation is empty, or has turns of user and assistant in pairs, with
at most one system turn before them. A turn can be kept, given to the other
speaker or deleted, and an empty one can be put in. Dynamic programming from the
last turn to the first gives the least cost from each place on. Only some of
these costs are kept, at checkpoints as far apart as the square root of the
number of turns. On the way forward the turns between two checkpoints are costed
again and their edits written down. So a conversation of any length is
streamed, once backwards and once forwards, with a small part of it in memory.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import groupby
from math import isqrt
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.words import row_groups

RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired_sha256 string")
# Conversations with more turns are streamed backwards in a job of their own.
LONG_TURNS = 4096

# Where a conversation stands: at its start, after a system turn, after a user turn
# and after an assistant turn. Whose turn follows, if it isn't kept as it is, and
# where each speaker's initial leads.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = (USER, USER, ASSISTANT, USER)
LEADS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
SPEAKERS = {USER: "user", ASSISTANT: "assistant"}
DELETE, INSERT, REROLE, CUT_SHORT = 2, 5, 1, 5
# What it costs to end a conversation that stands at each of these places.
END = (0, 2 * INSERT, INSERT, 0)
LEGAL = {"su", "ua", "au"}

Costs = tuple[int, int, int, int]
# A turn as the edits see it: its speaker's initial and its fault.
Turn = tuple[str, str]


def _edits(turn: Turn, at: int, after: Costs) -> list[tuple[str, int, int]]:
    """Ways to get past a turn as (letter, cost to the end, where it leads)."""
    initial, fault = turn
    ways = [("D", DELETE + after[at], at)]
    if fault not in ("blank", "duplicate"):
        kept = CUT_SHORT if fault == "truncated" else 0
        to = LEADS.get(initial, {}).get(at)
        if to is not None:
            ways.append(("K", kept + after[to], to))
        ways.append(("R", kept + REROLE + after[FOLLOWS[at]], FOLLOWS[at]))
    return ways


def costs_before(turn: Turn, after: Costs) -> Costs:
    """Least cost to the end from before a turn, given those from after it."""
    costs = [min(cost for _, cost, _ in _edits(turn, at, after)) for at in range(4)]
    costs[USER], costs[ASSISTANT] = min(costs[USER], INSERT + costs[ASSISTANT]), min(costs[ASSISTANT], INSERT + costs[USER])
    for at in (START, SYSTEM):
        costs[at] = min(costs[at], INSERT + costs[USER])
    return tuple(costs)


def checkpoints(turns: Iterable[Turn], count: int) -> list[Costs]:
    """Costs from before every ``isqrt(count)``-th turn, and from the end. ``turns``
    come last first."""
    step, costs, kept = isqrt(count), END, [END]
    for left, turn in zip(range(count - 1, -1, -1), turns):
        costs = costs_before(turn, costs)
        if left % step == 0:
            kept.append(costs)
    return kept[::-1]


def walk(turns: list[Turn], at: int, end: Costs) -> tuple[list[str], int]:
    """The cheapest edits of neighbouring turns, the ASCII-least among equals: for
    each turn the letters up to its own, and where the last one leads."""
    costs = [end]
    for turn in reversed(turns):
        costs.append(costs_before(turn, costs[-1]))
    out = []
    for turn, before, after in zip(turns, costs[:0:-1], costs[-2::-1]):
        letters = ""
        while letters[-1:] in ("", "I"):
            ways = _edits(turn, at, after) + [("I", INSERT + before[FOLLOWS[at]], FOLLOWS[at])]
            letter, _, at = min(way for way in ways if way[1] == before[at])
            letters += letter
        out.append(letters)
    return out, at


class Conversation:
    """One conversation on its way forward."""

    def __init__(self, conv_id: int, count: int = 0, costs: list[Costs] | None = None) -> None:
        self.conv_id, self.costs, self.step, self.mended = conv_id, costs or [], isqrt(count), 0
        self.rows: list[tuple[str, str, str]] = []
        self.at, self.audit, self.hash, self.separator = START, [], hashlib.sha256(), b""
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.first = self.turn = self.initial = None
        self.numbers = self.illegal = 0

    def add(self, turn: int | None, role: str, text: str, fault: str) -> None:
        if turn is not None and turn != self.turn:
            self.first = turn if self.first is None else self.first
            self.numbers, self.turn = self.numbers + 1, turn
        self.illegal += self.initial is not None and self.initial + role[:1] not in LEGAL
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
        self.rows.append((role, text, fault))
        if self.costs and len(self.rows) == self.step:
            self._mend(self.rows)
            self.rows = []

    def _say(self, speaker: str, text: str) -> None:
        self.hash.update(self.separator + f"{speaker}:{text}".encode())
        self.separator = b"\n"

    def _mend(self, rows: list[tuple[str, str, str]]) -> None:
        """Edit the turns up to the next checkpoint."""
        self.mended += 1
        at = self.at
        edits, self.at = walk([(role[:1], fault) for role, _, fault in rows], at, self.costs[self.mended])
        for (role, text, _), letters in zip(rows, edits):
            for letter in letters:
                if letter == "D":
                    continue
                at = LEADS[role[:1]][at] if letter == "K" else FOLLOWS[at]
                self._say(role if letter == "K" else SPEAKERS[at], "" if letter == "I" else text)
        self.audit += edits

    def result(self) -> tuple:
        """The values of RESULT."""
        if not self.costs:
            self.step = isqrt(len(self.rows))
            self.costs = checkpoints(((role[:1], fault) for role, _, fault in reversed(self.rows)), len(self.rows))
        for start in range(0, len(self.rows), max(1, self.step)):
            self._mend(self.rows[start : start + self.step])
        while self.at in (SYSTEM, USER):
            self.at = FOLLOWS[self.at]
            self._say(SPEAKERS[self.at], "")
            self.audit.append("I")
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.numbers
        return (self.conv_id, gaps, *self.faults.values(), self.illegal, self.costs[0][START], "".join(self.audit),
                self.hash.hexdigest())


def _with_faults(turns: DataFrame) -> DataFrame:
    """conv_id, turn, role, text and the first fault of each turn. Of rows that are
    equal in all columns, all but one are duplicates too; these are told apart
    where the rows are in order."""
    rows = turns.where("conv_id is not null").select(
        "conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    last = F.right(F.rtrim("text", F.lit(" \t\n\v\f\r")), F.lit(1))
    rows = rows.withColumns({
        "said": F.sha2(F.concat_ws("\n", "role", "text"), 256), "at": F.struct(F.col("turn").isNotNull(), "turn"),
        "fault": F.when(last == "", "blank").when(~last.isin(*".!?"), "truncated").otherwise("")})
    first = (rows.where("fault <> 'blank'").groupBy("conv_id", "said")
             .agg(F.min("at").alias("first_at"), F.count("*").alias("times")).where("times > 1"))
    fault = F.when(F.col("at") > F.col("first_at"), "duplicate").otherwise(F.col("fault"))
    return rows.join(first, ["conv_id", "said"], "left").select("conv_id", "turn", "role", "text", fault.alias("fault"))


def _backwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The costs at the checkpoints of each conversation, whose rows (conv_id, turn,
    role, text, fault, count) come last first."""

    def turns(rows: Iterator[tuple]) -> Iterator[Turn]:
        row = next(rows)
        for earlier in rows:
            yield row[2][:1], "duplicate" if row[4] != "blank" and earlier[:4] == row[:4] else row[4]
            row = earlier
        yield row[2][:1], row[4]

    for (conv_id, count), rows in groupby((row for rows in row_groups(batches) for row in rows), itemgetter(0, 5)):
        costs = [cost for place in checkpoints(turns(rows), count) for cost in place]
        yield pa.RecordBatch.from_arrays(
            [pa.array([conv_id]), pa.array([count]), pa.array([costs])], ["conv_id", "count", "costs"])


def _forwards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """RESULT for each conversation, whose rows come in order, after one with its
    ``count`` and ``costs`` if it is long."""
    names = [c.split()[0] for c in RESULT.split(", ")]
    now, before = None, ()
    for rows in row_groups(batches):
        done = []
        for conv_id, turn, role, text, fault, count, costs in rows:
            if now is None or now.conv_id != conv_id:
                done += [now.result()] if now else []
                now = Conversation(conv_id, count or 0, costs and list(zip(*[iter(costs)] * 4)))
            if costs is None:
                repeated = fault != "blank" and before == (conv_id, turn, role, text)
                now.add(turn, role, text, "duplicate" if repeated else fault)
                before = conv_id, turn, role, text
        if done:
            yield pa.RecordBatch.from_pylist([dict(zip(names, d)) for d in done])
    if now:
        yield pa.RecordBatch.from_pylist([dict(zip(names, now.result()))])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """For each conversation in ``turns`` (conv_id, turn, role, text): what is wrong
    with it, the cheapest edits that mend it and a hash of the result.

    Rows go by turn, null first, then role and text. Each has one fault at most:
    blank (no text but white space), duplicate (role and text were there before)
    or truncated (no ``.``, ``!`` or ``?`` at its end). gaps is how many turn
    numbers are missing between the least and the largest, illegal how many
    neighbours can't follow each other.

    audit holds a letter for each edit: K (keep) costs 0, R (give to user or
    assistant) 1, D (delete) 2 and I (insert) 5. Blank and duplicate turns must
    go, and a truncated one that stays costs 5 more. Of equally cheap audits the
    ASCII-least is taken. repaired_sha256 is that of the lines ``role:text``.

    A null role or text counts as empty. Rows with a null conv_id belong to no
    conversation and are left out. Other columns are ignored. A hash needs all
    text of a conversation in order, so one task streams it.
    """
    rows = _with_faults(turns)
    long = turns.groupBy("conv_id").agg(F.count("*").alias("count")).where(F.col("count") > LONG_TURNS)
    costs = (rows.join(long, "conv_id").repartition("conv_id")
             .sortWithinPartitions("conv_id", F.desc_nulls_last("turn"), F.desc("role"), F.desc("text"))
             .mapInArrow(_backwards, "conv_id long, count long, costs array<long>"))
    return (rows.unionByName(costs, allowMissingColumns=True).repartition("conv_id")
            .sortWithinPartitions("conv_id", F.col("costs").isNull(), "turn", "role", "text")
            .mapInArrow(_forwards, RESULT))
