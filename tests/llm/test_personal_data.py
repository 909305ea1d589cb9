"""Personal data against a plain search, and labelers whose reliability is known."""

from __future__ import annotations

import random
import re

import numpy as np

from hingewatch.llm import personal_data

FIXED = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def holds_up(kind: str, text: str) -> bool:
    digits = [int(d) for d in text if d.isdigit()]
    if kind == "ip":
        return all(int(part) <= 255 for part in text.split("."))
    if kind == "card":
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 13 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def fixed_spans(text: str | None) -> list[tuple]:
    return [(kind, *m.span()) for kind, pattern in FIXED.items() for m in re.finditer(pattern, text or "") if holds_up(kind, m[0])]


def find(spark, texts: list, **options) -> list[list]:
    # A column that the result replaces, and one that could clash with names inside.
    rows = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], "doc_id int, text string, personal_data string, kind int")
    found = personal_data.find_personal_data(rows.repartition(3), **options)
    assert set(found.columns) == {"doc_id", "text", "personal_data", "kind"}
    return [r.personal_data for r in found.orderBy("doc_id").collect()]


def test_fixed_forms_equal_a_plain_search(spark):
    # Made-up text of signs that the forms are made of.
    pick = random.Random(7)
    parts = ["4", "1", "11", "255", "256", ".", ".", "-", " ", "@", "+", "(", ")", "a", "b.c", "_", "é", "😀", "\n", "4111111111111111",
             "10.0.0.1", "+1 (555) 010-2030", "me@example.org"]
    texts = ["".join(pick.choices(parts, k=pick.randint(1, 60))) for _ in range(600)] + [None, "", " ", "a@b.c " * 700]
    for text, found in zip(texts, find(spark, texts, weights={})):
        assert [(s.kind, s.start, s.end) for s in found] == fixed_spans(text), text


def test_long_runs_take_no_longer_than_their_length(spark):
    texts = ["a" * 400_000, "1" * 400_000, "+" + " " * 400_000, "a@" + "b." * 100_000 + "c", "Aa " * 200_000]
    assert [len(f) for f in find(spark, texts, weights={})] == [0, 0, 0, 1, 0]


def test_spans_that_labelers_agree_on(spark):
    # Made-up people and numbers.
    texts = ["Please call me on 415-555-2671 today", "order 415-555-2672", "My SSN is 123-45-6789; part 000-12-3456",
             "Kind regards, Mary Smith", "so the Great Wall is long", "+1 (269) 555-3296 4524132264652876", None, ""] * 3
    found = [{text[s.start : s.end]: (s.kind, s.fixed) for s in spans} for text, spans in zip(texts, find(spark, texts))]
    assert found[0] == {"415-555-2671": ("phone", False)} and found[1] == {}
    assert found[2] == {"123-45-6789": ("id", False)} and found[3] == {"Mary Smith": ("person", False)} and found[4] == {}
    assert found[5] == {"+1 (269) 555-3296": ("phone", False), "4524132264652876": ("card", False)}
    assert found[6] == found[7] == {}


def test_reliabilities_are_learned_without_labels():
    """Three labelers of 90, 80 and 55 per cent: votes are weighed, not counted."""
    pick = np.random.default_rng(1)
    truth = pick.random(40_000) < 0.4
    right = pick.random((len(truth), 3)) < [0.9, 0.8, 0.55]
    cast = np.where(right == truth[:, None], 1, -1)
    ways, which, times = np.unique(cast, axis=0, return_inverse=True, return_counts=True)
    likely = personal_data.estimate_truth(ways, times.astype(float))[which.ravel()]
    assert ((likely > 0.5) == truth).mean() > 0.89
    assert abs(likely.mean() - truth.mean()) < 0.05


def test_empty_table(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert personal_data.find_personal_data(none).count() == 0
