"""Languages of texts, also of texts that mix several.

Each word gets a score for each language from its letter triples. The script of
a word first narrows down which languages it can be in. Viterbi's algorithm then
labels the words of a text so that their scores are best in all, at a penalty
for each change of language, which makes spans of the labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.words import row_groups, small_batches

# Scripts by ranges of code points, last included.
SCRIPTS = [
    ("latin", 0x41, 0x24F), ("greek", 0x370, 0x3FF), ("cyrillic", 0x400, 0x52F), ("armenian", 0x531, 0x58F),
    ("hebrew", 0x590, 0x5FF), ("arabic", 0x600, 0x77F), ("devanagari", 0x900, 0x97F), ("bengali", 0x980, 0x9FF),
    ("tamil", 0xB80, 0xBFF), ("thai", 0xE00, 0xE7F), ("georgian", 0x10A0, 0x10FF), ("hangul", 0x1100, 0x11FF),
    ("latin", 0x1E00, 0x1EFF), ("greek", 0x1F00, 0x1FFF), ("kana", 0x3040, 0x30FF), ("han", 0x3400, 0x9FFF),
    ("hangul", 0xAC00, 0xD7AF), ("han", 0x20000, 0x323AF),
]
SCRIPT_NAMES = ["other", *dict.fromkeys(s[0] for s in SCRIPTS)]
SLOT_BITS = 16
# Labelled rows of each language that the model is fitted on, about; how much
# worse all words after a change must score together; scores held at a time.
SAMPLE_ROWS = 20_000
CHANGE = 12.0
HELD_SCORES = 8_000_000
# A language counts as written in a script that has this share of its letters.
SCRIPT_SHARE = 0.01


@lru_cache(1)
def letters() -> tuple[np.ndarray, np.ndarray]:
    """For each code point: its lower-case letter (0 if it is none), its script."""
    low = np.zeros(0x110000, np.uint32)
    script = np.zeros(0x110000, np.uint8)
    for c in range(0x323B0):
        if chr(c).isalpha():
            small = chr(c).lower()
            low[c] = ord(small) if len(small) == 1 else c
    for name, first, last in SCRIPTS:
        script[first : last + 1] = SCRIPT_NAMES.index(name)
    return low, script


def triples(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each letter the slot of the triple around it, its script and its place
    in the text, and the places among the letters where words start."""
    low, script = letters()
    codes = np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)
    chars = np.zeros(len(codes) + 2, np.uint32)
    chars[1:-1] = low[codes]
    at = np.flatnonzero(chars)
    mixed = chars[at - 1] * np.uint32(0x9E3779B1) + chars[at] * np.uint32(0x85EBCA77) + chars[at + 1] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return mixed >> np.uint32(32 - SLOT_BITS), script[codes[at - 1]], at - 1, np.flatnonzero(chars[at - 1] == 0)


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods of triples (slot x language) and of scripts."""

    languages: list[str]
    triples: np.ndarray
    scripts: np.ndarray

    def word_scores(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Scores (word x language), lengths and places in the text of the words."""
        slots, scripts, places, starts = triples(text)
        if not len(starts):
            return np.empty((0, len(self.languages)), np.float32), starts, starts
        scores = np.add.reduceat(self.triples[slots], starts, axis=0)
        return scores + self.scripts[scripts[starts]], np.diff(starts, append=len(slots)), places[starts]

    def long_labels(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``best_labels`` of a text whose scores are too many to hold at once,
        lengths and places of its words. Only the totals before each block of
        words are kept; from the last block on, each is scored once more."""
        slots, scripts, places, starts = triples(text)
        ends, letters = np.append(starts[1:], len(slots)), max(1, HELD_SCORES // len(self.languages))
        cuts = [0]
        while cuts[-1] < len(starts):
            cuts.append(max(cuts[-1] + 1, int(np.searchsorted(ends, starts[cuts[-1]] + letters, "right"))))

        def scores(first: int, end: int) -> np.ndarray:
            own = self.scripts[scripts[starts[first:end]]]
            if end - first > 1:
                return own + np.add.reduceat(self.triples[slots[starts[first] : ends[end - 1]]], starts[first:end] - starts[first], axis=0)
            pieces = range(starts[first], ends[first], letters)
            return own + sum(self.triples[slots[i : min(i + letters, ends[first])]].sum(axis=0) for i in pieces)

        totals = [np.zeros(len(self.languages), np.float64)]
        for first, end in zip(cuts, cuts[1:]):
            totals.append(_follow(scores(first, end), totals[-1])[0])
        out, label = np.empty(len(starts), np.int32), int(totals[-1].argmax())
        for first, end, total in reversed(list(zip(cuts, cuts[1:], totals))):
            _, changed, before = _follow(scores(first, end), total)
            for at in range(end - first - 1, -1, -1):
                out[first + at] = label
                label = int(before[at]) if changed[at, label] else label
        return out, ends - starts, places[starts]


def fit_language_model(labelled: DataFrame) -> LanguageModel:
    """Fit on ``labelled`` (text, lang): all rows of a language that has up to
    SAMPLE_ROWS, and about as many of any other, chosen by a hash of the text. So
    every language is learned, however rare it is among the rows. Rows with a null
    text or lang aren't used."""
    rows = labelled.where("text is not null and lang is not null").select(
        F.col("lang").cast("string"), "text", F.pmod(F.xxhash64("text"), F.lit(1_000_000)).alias("h"))
    # The lowest hash is always in, also where a few texts make up all rows.
    below = F.greatest(F.lit(1_000_000 * SAMPLE_ROWS) / F.count("*"), F.min("h") + 1)
    limits = rows.groupBy("lang").agg(below.alias("below"))
    sample = rows.join(F.broadcast(limits), "lang").where("h < below").select("lang", "text")
    n_slots = 1 << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for group in row_groups(batches):
            for lang, text in group:
                slots, scripts, *_ = triples(text)
                own = counts.setdefault(lang, np.zeros(n_slots + len(SCRIPT_NAMES), np.int64))
                own[:n_slots] += np.bincount(slots, minlength=n_slots)
                own[n_slots:] += np.bincount(scripts, minlength=len(SCRIPT_NAMES))
        for lang, own in counts.items():
            at = np.flatnonzero(own)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(at), pa.string()), pa.array(at), pa.array(own[at])], ["lang", "slot", "n"])

    found = sample.mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow()
    names = found.column("lang").to_pylist()
    languages = sorted(set(names))
    table = np.zeros((n_slots + len(SCRIPT_NAMES), len(languages)))
    table[found.column("slot").to_numpy(), [languages.index(n) for n in names]] = found.column("n").to_numpy()
    grams, scripts = table[:n_slots] + 0.5, table[n_slots:]
    written_in = scripts >= SCRIPT_SHARE * np.maximum(1, scripts.sum(axis=0))
    # A script that no language uses leaves the choice to the words around.
    fits = np.where(written_in | ~written_in.any(axis=1, keepdims=True), 0, -100)
    return LanguageModel(languages, np.log(grams / grams.sum(axis=0)).astype(np.float32), fits.astype(np.float32))


def _follow(scores: np.ndarray, total: np.ndarray, change: float = CHANGE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The best total of each label after some words of one text, where a change of
    label paid off before each word, and from which label."""
    changed, before = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int32)
    for at, own in enumerate(scores):
        before[at] = total.argmax()
        other = total[before[at]] - change
        changed[at] = total < other
        total = np.maximum(total, other) + own
    return total, changed, before


def best_labels(scores: np.ndarray, lengths: np.ndarray, change: float = CHANGE) -> np.ndarray:
    """Viterbi labels of the words of many texts at once. ``scores`` holds the
    words of one text after the other, ``lengths`` how many each text has."""
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = (np.cumsum(lengths) - lengths)[order], lengths[order]
    active = len(lengths) - np.searchsorted(lengths[::-1], np.arange(1, lengths.max(initial=0) + 1), "left")
    total = np.zeros((len(lengths), scores.shape[1]), np.float32)
    changed, before = np.zeros(scores.shape, bool), np.zeros(len(scores), np.int32)
    for step, n in enumerate(active.tolist()):
        at, now = starts[:n] + step, total[:n]
        if step:
            best = now.argmax(axis=1)
            other = now[np.arange(n), best][:, None] - change
            changed[at], before[at] = now < other, best
            np.maximum(now, other, out=now)
        now += scores[at]
    label = total.argmax(axis=1)
    out = np.zeros(len(scores), np.int32)
    for step in range(len(active) - 1, -1, -1):
        n = active[step]
        at, now = starts[:n] + step, label[:n]
        out[at] = now
        label[:n] = np.where(changed[at, now], before[at], now)
    return out


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with language_spans, an array of (start, end, lang), and
    languages, an array of (lang, share): the languages of these spans and their
    shares of the text's letters, largest first.

    A span reaches from the first to the last letter of neighbouring words in one
    language, in code points, end exclusive. The spans cover all words of the
    whole text in order. Both arrays are empty if the text is null or has no
    letter, or if the model knows no language. All columns stay; existing ones
    with these two names are replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in documents.columns if c not in ("language_spans", "languages")]
    rows = documents.select(*columns)
    text_at = columns.index("text")
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("lang", pa.string())]))
    shares_type = pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())]))

    def label(held: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> list[tuple[list[dict], list[dict]]]:
        """Spans and shares of texts, given the scores of their words, or the labels."""
        names = shared.value.languages
        n_words = np.array([len(h[1]) for h in held], np.int64)
        scores, lengths, places = (np.concatenate(part) for part in zip(*held))
        best = best_labels(scores, n_words) if scores.ndim == 2 else scores
        # Words with equal labels in one text are a span.
        labels = np.repeat(np.arange(len(held)), n_words) * len(names) + best
        first = np.flatnonzero(np.diff(labels, prepend=-1))
        last = np.append(first[1:], len(labels))[: len(first)] - 1
        letters = np.diff(np.append(0, np.cumsum(lengths))[np.append(first, len(labels))])
        spans: list[list[dict]] = [[] for _ in held]
        for at, start, end in zip(labels[first].tolist(), places[first].tolist(), (places + lengths)[last].tolist()):
            spans[at // len(names)].append({"start": start, "end": end, "lang": names[at % len(names)]})
        shares = np.bincount(labels[first], letters, len(held) * len(names)).reshape(len(held), -1)
        return [(own, [{"lang": names[i], "share": row[i] / row.sum()} for i in np.argsort(-row, kind="stable") if row[i]])
                for own, row in zip(spans, shares)]

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            found, held, size = [], [], 0
            for value in batch.column(text_at):
                text = value.as_py() or ""
                long = len(text) * len(shared.value.languages) > HELD_SCORES
                if held and (long or size > HELD_SCORES):
                    found += label(held)
                    held, size = [], 0
                if long:
                    found += label([shared.value.long_labels(text)])
                else:
                    held.append(shared.value.word_scores(text))
                    size += held[-1][0].size
            if held:
                found += label(held) if shared.value.languages else [([], [])] * len(held)
            new = [pa.array([f[i] for f in found], kind) for i, kind in enumerate((spans_type, shares_type))]
            yield pa.RecordBatch.from_arrays([*batch.columns, *new], [*columns, "language_spans", "languages"])

    schema = rows.select("*", F.expr("cast(null as array<struct<start: int, end: int, lang: string>>) as language_spans"),
                         F.expr("cast(null as array<struct<lang: string, share: double>>) as languages")).schema
    return rows.mapInArrow(identify, schema)
