"""Personal data in texts: e-mail and IP addresses, card and phone numbers, ID
numbers and names of people.

Some forms are personal data by themselves. Other spans only may be: a number
that runs into its neighbour, or two capitalised words. Labelers vote on those by
their form, by lists of known values and by the words around them, and each may
abstain. Expectation-maximisation finds how far each labeler can be trusted from
how they agree, with no labelled text, and its verdicts train a classifier that
decides each span.

Texts are only handled by SQL functions. The labelers' votes leave the executors
as counts of the few ways in which they can fall.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.quality_score import fit_logistic

# Forms that are personal data by themselves. A look at the character before keeps
# long runs from being tried at each of their characters; \G lets a match begin
# where the last one ended.
LOCAL = "[A-Za-z0-9._%+-]"
FIXED = {
    "email": rf"(?:(?<!{LOCAL})|\G){LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Spans that may be personal data.
POSSIBLE = {
    "card": r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([\x20-])[0-9]{4}\1[0-9]{4}\1[0-9]{4})(?![0-9])",
    "phone": r"(?<![0-9A-Za-z])(?:\+?[0-9]{1,3}[\x20.-]?)?(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "id": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "person": r"(?<!\p{L})(?!(?:Dear|Mr|Mrs|Ms|Miss|Dr|Prof)\b)\p{Lu}\p{Ll}++(?:\x20\p{Lu}\p{Ll}++){1,2}+",
}
# What a text must hold for a form to occur in it. Most texts lack it, and this is
# found much faster.
NEEDED = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"[0-9][^\p{L}]*[0-9]{2}", "id": "-[0-9]{2}-", "person": r"\p{Ll}\x20\p{Lu}"}
KINDS = ("email", "ip", "card", "phone", "id", "person")

# Words before a span that speak for it and, for any number, against it.
CUES = {
    "card": "card|visa|mastercard|amex|credit|debit|paid with",
    "phone": "phone|tel|call|mobile|cell|fax|contact|ring|text|sms|whatsapp|reach",
    "id": "ssn|social security|tax id|national id|identity|insurance",
    "person": "mr|mrs|ms|miss|dr|prof|dear|name|named|called|signed|sincerely|regards|contact|patient|author",
}
COUNTER_CUES = "order|invoice|version|isbn|issn|part|serial|tracking|page|chapter|section|figure|table|total|id|ref"
GIVEN_NAMES = (
    "Alice Anna Anne Antonio Carlos Carmen Charles Christopher Claire Daniel David Elena Elizabeth Emily Emma Eva Francisco "
    "Hans Isabel James Jean Jennifer John Jose Joseph Juan Karl Laura Linda Louis Lucas Luis Maria Marie Mary Michael Miguel "
    "Patricia Paul Peter Pierre Richard Robert Sarah Sofia Sophie Susan Thomas William").split()
NOT_NAMES = (
    "Monday Tuesday Wednesday Thursday Friday Saturday Sunday January February March April May June July August September "
    "October November December North South East West New United The This That").split()
CONTEXT_CHARS = 40
BLOCK = 256
ROUNDS = 50
# How a labeler votes (for, not at all, against) on personal data, to begin with;
# the same turned round for other spans. Counts as so many votes.
PRIOR, PRIOR_VOTES = np.array([0.55, 0.35, 0.10]), 10


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often it occurs."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def running_totals(numbers: Column) -> Column:
    """The sum up to and with each element of an array of longs. Blocks keep the
    work in proportion for long arrays, as each step copies what it has so far."""
    def steps(values: Column, start: Column) -> Column:
        grown = F.aggregate(values, F.array(start), lambda done, x: F.concat(done, F.array(F.element_at(done, -1) + x)))
        return F.slice(grown, 2, F.size(grown))

    def by_block(blocks: Column) -> Column:
        sums = F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda total, x: total + x))
        return F.flatten(F.zip_with(blocks, steps(sums, F.lit(0).cast("long")), lambda b, end: steps(
            b, end - F.aggregate(b, F.lit(0).cast("long"), lambda total, x: total + x))))

    return _let(numbers, lambda all_: _let(F.transform(
        F.sequence(F.lit(0), F.greatest(F.size(all_) - 1, F.lit(0)), F.lit(BLOCK)),
        lambda at: F.slice(all_, at + 1, BLOCK)), by_block))


def find_all(text: Column, pattern: str, needed: str) -> Column:
    """Every match of a pattern that never matches nothing: an array of (start,
    end, text, before, after) with the characters around it. Places are in code
    points, end exclusive. A text without a match of ``needed`` has none."""
    # Gaps are what stands between the matches, from the start to the end.
    parts = _let(F.when(text.rlike(needed), text).otherwise(""), lambda t: F.struct(
        F.regexp_extract_all(t, F.lit(pattern), F.lit(0)).alias("found"), F.split(t, pattern, -1).alias("gaps")))
    return _let(parts, lambda t: F.zip_with(
        F.arrays_zip(t.found.alias("text"), F.slice(t.gaps, 1, F.size(t.found)).alias("before"),
                     F.slice(t.gaps, 2, F.size(t.found)).alias("after")),
        running_totals(F.zip_with(t.found, F.slice(t.gaps, 1, F.size(t.found)),
                                  lambda m, gap: (F.length(gap) + F.length(m)).cast("long"))),
        lambda m, end: F.struct(
            (end - F.length(m.text)).alias("start"), end.alias("end"), m.text.alias("text"),
            F.right(m.before, F.lit(CONTEXT_CHARS)).alias("before"), F.left(m.after, F.lit(1)).alias("after"))))


def digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def passes_luhn(text: Column) -> Column:
    """Whether the last digit is the check digit of the others."""
    return F.call_function("luhn_check", digits(text))


def holds_up(kind: str, text: Column) -> Column:
    """Whether a match can be what it looks like: parts of an IP address are at most
    255, cards have 13 to 19 digits with the right check digit, phones 9 to 15.
    Some ID numbers are never given out."""
    if kind == "ip":
        return F.forall(F.split(text, r"\."), lambda part: F.coalesce(part.try_cast("decimal(38,0)") <= 255, F.lit(False)))
    if kind == "card":
        return F.length(digits(text)).between(13, 19) & passes_luhn(text)
    if kind == "id":
        return ~text.rlike("^(?:000|666|9)|-00-|-0000$")
    return F.length(digits(text)).between(9, 15) if kind == "phone" else F.lit(True)


def _vote(in_favour: Column, against: Column) -> Column:
    return F.when(against, -1).when(in_favour, 1).otherwise(0)


def _any_of(words: Column, listed: list[str]) -> Column:
    return F.arrays_overlap(words, F.array(*map(F.lit, listed)))


def votes(kind: str, span: Column) -> list[Column]:
    """What the labelers say of a possible span: 1 for, -1 against, 0 nothing."""
    text = span.text
    before = F.lower(span.before)
    cue = before.rlike(rf"(?<!\p{{L}})(?:{CUES[kind]})[^\p{{L}}]*+(?:(?:is|no|nr|number|at|me|us|of|on)[^\p{{L}}]*+){{0,3}}$")
    joined = span.after.rlike(r"[\p{L}\p{N}_/@]") | span.before.rlike(r"[\p{L}\p{N}_/@]$")
    if kind == "person":
        form = _vote(F.lit(False), span.before.rlike(r"(?:^|[.!?:\n])\s*$"))
        words = F.split(text, " ")
        known = _vote(_any_of(words, GIVEN_NAMES), _any_of(words, NOT_NAMES))
        return [form, known, _vote(cue, F.lit(False)), _vote(F.lit(False), joined)]
    counter = before.rlike(rf"(?<!\p{{L}})(?:{COUNTER_CUES})[^\p{{L}}]*$")
    if kind == "card":
        form = _vote(F.length(digits(text)).isin(15, 16), F.lit(False))
        known = _vote(digits(text).rlike("^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)"), digits(text).startswith("0"))
    elif kind == "phone":
        form = _vote(text.rlike(r"^\+|\("), F.lit(False))
        known = _vote(text.rlike(r"^\+?(?:1|3[0-9]|4[0-9]|5[1-8]|6[0-6]|7|8[1-6]|9[0-8])[^0-9]"), digits(text).startswith("000"))
    else:
        form = known = F.lit(0)
    return [form, known, _vote(cue, counter), _vote(F.lit(False), joined)]


def _possible(text: Column, kind: str) -> Column:
    """Spans (start, end, votes) that hold up and that at least one labeler speaks for."""
    found = F.filter(find_all(text, POSSIBLE[kind], NEEDED[kind]), lambda s: holds_up(kind, s.text))
    spans = F.transform(found, lambda s: F.struct(
        s.start.alias("start"), s.end.alias("end"), F.array(*votes(kind, s)).alias("votes")))
    return F.filter(spans, lambda s: F.array_contains(s.votes, 1))


def estimate_truth(ways: np.ndarray, times: np.ndarray) -> np.ndarray:
    """How likely each way of voting means personal data, by expectation-
    maximisation over how often the ways occur. ``ways`` is (way x labeler)."""
    cast = np.stack([ways == v for v in (1, 0, -1)], axis=2)
    said = np.stack([PRIOR, PRIOR[::-1]])[:, None].repeat(ways.shape[1], axis=1)
    share = 0.5
    for _ in range(ROUNDS):
        likely = np.stack([np.where(cast, s, 1).prod(axis=(1, 2)) for s in said]) * np.array([[share], [1 - share]])
        truth = likely[0] / likely.sum(axis=0)
        share = ((truth * times).sum() + 1) / (times.sum() + 2)
        for own, weight, prior in zip(said, (truth * times, (1 - truth) * times), (PRIOR, PRIOR[::-1])):
            own[:] = ((cast * weight[:, None, None]).sum(axis=0) + PRIOR_VOTES * prior) / (weight.sum() + PRIOR_VOTES)
    return truth


def _features(ways: np.ndarray) -> np.ndarray:
    """Votes for and votes against of each labeler, and a constant."""
    return np.column_stack([ways == 1, ways == -1, np.ones(len(ways))]).astype(float)


def _way(kind: str, span: Column) -> Column:
    return F.struct(F.lit(kind).alias("kind"), span.votes.alias("votes"))


def fit_span_classifier(documents: DataFrame) -> dict[str, list[float]]:
    """For each kind of possible span, weights of the labelers' votes for it, of
    those against it, and a constant. Learned from all ``documents``, without
    labels. A kind with no possible spans isn't in it."""
    text = F.coalesce("text", F.lit(""))
    cast = [F.transform(_possible(text, kind), partial(_way, kind)) for kind in POSSIBLE]
    ways = documents.select(F.explode(F.flatten(F.array(*cast))).alias("way"))
    counted: dict[str, list] = {}
    for row in ways.groupBy("way.kind", "way.votes").count().collect():
        counted.setdefault(row.kind, []).append((row.votes, row["count"]))
    weights = {}
    for kind, rows in counted.items():
        ways, times = np.array([r[0] for r in rows]), np.array([r[1] for r in rows], float)
        weights[kind] = fit_logistic(_features(ways), estimate_truth(ways, times), times=times).tolist()
    return weights


def _is_personal(span: Column, weights: list[float]) -> Column:
    n = len(weights) // 2
    score = F.lit(weights[-1])
    for i in range(n):
        vote = F.get(span.votes, F.lit(i))
        score = score + F.when(vote == 1, weights[i]).when(vote == -1, weights[n + i]).otherwise(0.0)
    return score > 0


def _packed(span: Column) -> Column:
    """Start and end as one number, which Spark can sort and compare by hash."""
    return F.shiftleft(span.start, 31) + span.end


def find_personal_data(documents: DataFrame, weights: dict[str, list[float]] | None = None) -> DataFrame:
    """``documents`` with personal_data, an array of (kind, start, end, fixed) by
    kind in the order of KINDS, then start, in code points, end exclusive.

    fixed spans have one of the FIXED forms: the leftmost matches of each kind
    that hold up, each kind on its own, so spans of two kinds can overlap. Others
    are possible spans that the classifier takes for personal data; a span that
    is already a fixed one of its kind isn't repeated. ``weights`` come from
    ``fit_span_classifier``, by default fitted on ``documents``.

    Whole texts are searched. Null and empty texts have no spans. All rows and
    columns stay, repeated rows too; an existing personal_data is replaced.
    """
    weights = fit_span_classifier(documents) if weights is None else weights
    text = F.coalesce("text", F.lit(""))
    kinds = [_let(F.struct(_fixed_places(text, kind).alias("fixed"), _likely_places(text, kind, weights).alias("likely")),
                  partial(_spans, kind)) for kind in KINDS]
    return documents.withColumn("personal_data", F.flatten(F.array(*kinds)))


def _fixed_places(text: Column, kind: str) -> Column:
    if kind not in FIXED:
        return F.array().cast("array<bigint>")
    return F.transform(F.filter(find_all(text, FIXED[kind], NEEDED[kind]), lambda s: holds_up(kind, s.text)), _packed)


def _likely_places(text: Column, kind: str, weights: dict[str, list[float]]) -> Column:
    if kind not in weights:
        return F.array().cast("array<bigint>")
    return F.transform(F.filter(_possible(text, kind), lambda s: _is_personal(s, weights[kind])), _packed)


def _spans(kind: str, places: Column) -> Column:
    def unpacked(numbers: Column, fixed: bool) -> Column:
        return F.transform(numbers, lambda n: F.struct(
            F.lit(kind).alias("kind"), F.shiftright(n, 31).cast("int").alias("start"),
            n.bitwiseAND((1 << 31) - 1).cast("int").alias("end"), F.lit(fixed).alias("fixed")))

    return F.sort_array(F.concat(unpacked(places.fixed, True), unpacked(F.array_except(places.likely, places.fixed), False)))
