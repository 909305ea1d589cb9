"""Conversation repair against a search through all edits."""

from __future__ import annotations

import hashlib
import heapq
import random

import pytest

from hingewatch.llm import conversation_repair

FOLLOW = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("a", "u"): "u", ("u", "a"): "a"}


def cheapest(rows: list[tuple]) -> tuple:
    """(cost, audit, lines) of the best way to mend (role, text, fault), from a
    search by cost and then by letters."""
    open_, seen = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, i, last, said = heapq.heappop(open_)
        if i == len(rows) and last in ("", "a"):
            return cost, audit, said
        if (i, last) in seen:
            continue
        seen.add((i, last))
        ways = [(5, "I", i, name, "") for name in ("user", "assistant")]
        if i < len(rows):
            role, text, fault = rows[i]
            heapq.heappush(open_, (cost + 2, audit + "D", i + 1, last, said))
            if fault not in ("blank", "duplicate"):
                more = 5 if fault else 0
                ways += [(more, "K", i + 1, role, text)] + [(more + 1, "R", i + 1, name, text) for name in ("user", "assistant")]
        for price, letter, to, role, text in ways:
            if (last, role[:1]) in FOLLOW:
                heapq.heappush(open_, (cost + price, audit + letter, to, FOLLOW[last, role[:1]], said + (f"{role}:{text}",)))


def expected(turns: list[tuple]) -> tuple:
    rows, seen = [], set()
    for turn, role, text in sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1] or "", t[2] or "")):
        role, text = role or "", text or ""
        end = text.rstrip(" \t\n\v\f\r")[-1:]
        fault = "blank" if not end else "duplicate" if (role, text) in seen else "" if end in ".!?" else "truncated"
        seen.add((role, text))
        rows.append((role, text, fault))
    numbers = {t[0] for t in turns} - {None}
    faults = [r[2] for r in rows]
    illegal = sum(a[0][:1] + b[0][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    cost, audit, said = cheapest(rows)
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0, *map(faults.count, ("blank", "duplicate", "truncated")),
            illegal, cost, audit, hashlib.sha256("\n".join(said).encode()).hexdigest())


@pytest.mark.parametrize("long_turns", [4096, 3])
def test_repairs_equal_a_full_search(spark, monkeypatch, long_turns):
    monkeypatch.setattr(conversation_repair, "LONG_TURNS", long_turns)
    # Made-up turns with every fault, repeated and tied rows.
    pick, rows = random.Random(2), []
    for conv_id in range(150):
        for turn in range(pick.randint(1, 25)):
            rows.append((conv_id, pick.choice([turn, turn, turn, 3, None]), pick.choice(["user", "assistant", "user", "assistant", "system", "tool", "", None]),
                         pick.choice(["Yes.", "No!", f"{turn}?", f"{turn}? \n", "é and", " \t", "", None, "😀"]), "x"))
            if pick.random() < 0.1:
                rows.append(rows[-1])
    table = spark.createDataFrame(rows + [(None, 1, "user", "Hi.", "x")], "conv_id long, turn long, role string, text string, fault string")
    found = {r.conv_id: tuple(r)[1:] for r in conversation_repair.repair_conversations(table.repartition(5)).collect()}
    assert found == {c: expected([r[1:4] for r in rows if r[0] == c]) for c in range(150)}


def test_sound_conversation_and_empty_table(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello!"), (1, 2, "assistant", "Hello.")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    (row,) = conversation_repair.repair_conversations(table).collect()
    assert (row.cost, row.audit, row.gaps) == (0, "KKK", 0)
    assert conversation_repair.repair_conversations(table.limit(0)).count() == 0
