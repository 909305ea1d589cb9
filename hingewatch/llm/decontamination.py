"""Benchmark passages in training text: finding them and cutting them out."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.storage import written
from hingewatch.llm.words import row_groups, small_batches, window_hashes, word_hashes

# Lower-cases A-Z, keeps a-z, 0-9 and all non-ASCII bytes, and blanks the rest.
NORMAL = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))
WORD = re.compile(rb"[0-9A-Za-z\x80-\xff]+")
FILTER_BITS = 22


def normal_words(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(NORMAL).split()


class BenchmarkWindows:
    """The word windows of benchmark items, with a bit table in front that
    turns away almost every other window by its hash alone."""

    def __init__(self, rows: list) -> None:
        self.items = defaultdict(set)
        for item_id, window in rows:
            self.items[bytes(window)].add(item_id)
        self.sizes = sorted({w.count(b" ") + 1 for w in self.items})
        self.known = {size: np.zeros(1 << FILTER_BITS, bool) for size in self.sizes}
        for window in self.items:
            words = window.split(b" ")
            self.known[len(words)][self._slots(word_hashes(words), len(words))] = True

    @staticmethod
    def _slots(hashes: np.ndarray, size: int) -> np.ndarray:
        return window_hashes(hashes, size) >> np.uint64(64 - FILTER_BITS)

    def find(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word ranges of all windows in ``words`` and the items they are from."""
        hashes, spans, items = word_hashes(words), [], set()
        for size in self.sizes:
            for start in np.flatnonzero(self.known[size][self._slots(hashes, size)]).tolist():
                found = self.items.get(b" ".join(words[start : start + size]))
                if found:
                    spans.append((start, start + size))
                    items |= found
        return spans, items


def _windows(benchmark: DataFrame, size: int) -> DataFrame:
    """Distinct (item_id, window): each run of ``size`` words, or all words of
    an item with fewer."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            out = [(item, b" ".join(words[i : i + size])) for item, data in rows if (words := normal_words(data))
                   for i in range(max(1, len(words) - size + 1))]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.string()), pa.array([o[1] for o in out], pa.binary())],
                ["item_id", "window"])

    return (benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("binary"))
            .mapInArrow(split, "item_id string, window binary").distinct())


def merged(spans: list) -> list[tuple[int, int]]:
    """Sorted ranges without overlaps."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(map(tuple, spans)):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def cut_passages(text: str | None, hits: list) -> str | None:
    """``text`` without the given ranges of words and what stands between them."""
    if not len(hits):
        return text
    data = text.encode()
    places = [m.span() for m in WORD.finditer(data)]
    out, at = [], 0
    for hit in hits:
        out.append(data[at : places[hit["start"]][0]])
        at = places[hit["end"] - 1][1]
    return b"".join([*out, data[at:]]).decode()


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = 10,
                            broadcast_windows: int = 200_000, cut: bool = False) -> DataFrame:
    """Add n_words, hits and items to ``documents``.

    hits are the ranges of words (start, end exclusive) inside any occurrence of
    a benchmark window, items the sorted item_ids whose windows occur. Words are
    runs of letters, digits and non-ASCII characters, with A-Z lower-cased.

    The windows go to the executors as a hash set. If the benchmark has more
    than ``broadcast_windows`` of them, they go in as many parts, one scan of
    the documents each, so that memory stays bounded and no window is left out.
    With ``cut``, the text returned lacks the hits and what stands between their
    words.

    Null texts have no words. Items without words never occur; windows of items
    with a null item_id are hits but name no item. All columns of ``documents``
    stay; existing ones named n_words, hits or items are replaced.
    """
    windows = written(_windows(benchmark, window_words), "benchmark-windows")
    parts = max(1, -(-windows.count() // broadcast_windows))
    columns = [c for c in documents.columns if c not in ("n_words", "hits", "items")]
    found = documents.select(
        *columns, F.lit(0).cast("long").alias("n_words"),
        F.expr("cast(array() as array<struct<start: int, end: int>>)").alias("hits"),
        F.expr("cast(array() as array<string>)").alias("items"))
    text_at, spark = columns.index("text"), documents.sparkSession
    for part in range(parts):
        rows = windows.where(F.pmod(F.xxhash64("window"), F.lit(parts)) == part).collect()
        known = spark.sparkContext.broadcast([tuple(r) for r in rows])
        last = part == parts - 1
        found = found.mapInArrow(_scan(known, text_at, cut and last), found.schema)
        if parts > 1:
            found = written(found, "benchmark-passages")
    return found


def _scan(known, text_at: int, cut: bool):
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = BenchmarkWindows(known.value)
        for batch in small_batches(batches):
            n_words, hits, items = [], [], []
            for data, old, named in zip(batch.column(text_at), batch.column("hits"), batch.column("items")):
                words = normal_words(data.as_buffer().to_pybytes() if data.is_valid else None)
                spans, found = windows.find(words)
                n_words.append(len(words))
                hits.append([{"start": s, "end": e} for s, e in
                             merged(spans + [(h["start"], h["end"]) for h in old.as_py()])])
                items.append(sorted({*named.as_py(), *(found - {None})}))
            new = {"n_words": n_words, "hits": hits, "items": items}
            if cut and any(hits):
                new["text"] = [cut_passages(t, h) for t, h in zip(batch.column(text_at).to_pylist(), hits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(new[f.name], f.type) if f.name in new else batch.column(i)
                 for i, f in enumerate(batch.schema)], schema=batch.schema)

    return scan


def remove_benchmark_passages(documents: DataFrame, benchmark: DataFrame, window_words: int = 10) -> DataFrame:
    """``documents`` with every benchmark passage cut out of ``text``.

    A document of which no word is left is dropped; all others keep their row,
    and those without a hit keep their text unchanged. n_chars, if there is
    one, follows the new text.
    """
    found = find_benchmark_passages(documents, benchmark, window_words, cut=True)
    hit = F.size("hits") > 0
    left = F.col("n_words") > F.aggregate("hits", F.lit(0), lambda n, h: n + h.end - h.start)
    new = found.where(left | ~hit)
    if "n_chars" in documents.columns:
        length = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        new = new.withColumn("n_chars", F.when(hit, length).otherwise(F.col("n_chars")))
    return new.select(*documents.columns)
