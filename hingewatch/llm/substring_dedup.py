"""Removal of passages that already occur earlier in the corpus.

Works by level-wise doubling: windows of ``min_words / 2`` words that repeat
anywhere are extended to ``min_words``, the only length at which a passage
counts as repeated. Where nothing repeats at the short length, no long window
is ever made.

The short level needs no window at every position. Of the short windows inside
each run of ``min_words`` words, only the one with the smallest hash is taken.
Equal runs choose equal windows, so every repeated run still has a short window
that repeats, at about a sixth of the rows.

No step gathers the places of one window: a window's rows are reduced to a
count and the first place before the shuffle. What goes back to a document are
the places where a window is *not* a repetition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.storage import written
from hingewatch.llm.words import OTHER_BASE, row_groups, window_hashes, word_hashes

RESULT = "doc_id long, n_words long, n_removed long, kept_text binary, kept_sha256 string"


def chosen_windows(hashes: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and hashes of the short windows that stand for a document."""
    short = min_words // 2
    span = min_words - short + 1
    windows = window_hashes(hashes, short)
    if len(windows) < span:
        return np.empty(0, np.int64), windows[:0]
    lowest = np.lib.stride_tricks.sliding_window_view(windows, span).argmin(axis=1)
    starts = np.unique(lowest + np.arange(len(lowest)))
    return starts, windows[starts]


def candidate_starts(hashes: np.ndarray, unique: list[int] | None, min_words: int) -> np.ndarray:
    """Starts of the long windows around every chosen short window that is not
    in ``unique``, the starts of those found nowhere else."""
    starts, _ = chosen_windows(hashes, min_words)
    starts = np.setdiff1d(starts, np.asarray(unique or [], np.int64), assume_unique=True)
    reach = min_words - min_words // 2
    around = (starts[:, None] - np.arange(reach + 1)).ravel()
    return np.unique(around[(around >= 0) & (around <= len(hashes) - min_words)])


def _starts_by_document(places: DataFrame, name: str) -> DataFrame:
    return places.groupBy("doc_id").agg(F.collect_list("start").alias(name))


def remove_repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove each word covered by a window of ``min_words`` words whose word
    sequence also starts earlier: in a smaller doc_id, or before in the same
    document. Windows are judged on the input, not on what is left.

    Returns doc_id, n_words, n_removed, kept_text (the kept words joined by one
    space, UTF-8) and its kept_sha256. A null text has no words. Texts of fewer
    than ``min_words`` words stay whole. Rows with a null doc_id stay whole as
    well and count for nobody; rows that repeat a doc_id with the same text get
    the same result each. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("data"))

    def short_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            ids, starts, hashes = [], [], []
            for doc_id, data in rows:
                at, h = chosen_windows(word_hashes((data or b"").split()), min_words)
                ids.append(np.full(len(at), doc_id, np.int64))
                starts.append(at.astype(np.int32))
                hashes.append(h.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in (ids, starts, hashes)], ["doc_id", "start", "hash"])

    def long_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            ids, starts, left, right = [], [], [], []
            for doc_id, data, unique in rows:
                if doc_id is None:
                    continue
                hashes = word_hashes((data or b"").split())
                at = candidate_starts(hashes, unique, min_words)
                ids.append(np.full(len(at), doc_id, np.int64))
                starts.append(at.astype(np.int32))
                left.append(window_hashes(hashes, min_words)[at].view(np.int64))
                right.append(window_hashes(hashes, min_words, OTHER_BASE)[at].view(np.int64))
            if ids:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in (ids, starts, left, right)],
                    ["doc_id", "start", "hash", "other_hash"])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            out = []
            for doc_id, data, unique, first in rows:
                words = (data or b"").split()
                removed = np.zeros(len(words) + 1, np.int64)
                if doc_id is not None:
                    at = candidate_starts(word_hashes(words), unique, min_words)
                    at = np.setdiff1d(at, np.asarray(first or [], np.int64), assume_unique=True)
                    removed[at] += 1
                    removed[at + min_words] -= 1
                gone = np.cumsum(removed)[:-1] > 0
                kept = b" ".join([w for w, g in zip(words, gone.tolist()) if not g]) if gone.any() else b" ".join(words)
                out.append((doc_id, len(words), int(gone.sum()), kept, hashlib.sha256(kept).hexdigest()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.string()))],
                ["doc_id", "n_words", "n_removed", "kept_text", "kept_sha256"])

    short = texts.where("doc_id is not null").mapInArrow(short_level, "doc_id long, start int, hash long")
    alone = short.groupBy("hash").agg(F.count("*").alias("times"), F.min("doc_id").alias("doc_id"),
                                      F.min("start").alias("start")).where("times = 1")
    unique = written(_starts_by_document(alone, "unique"), "repeated-passages")

    marked = texts.join(unique.hint("merge"), "doc_id", "left")
    long = marked.mapInArrow(long_level, "doc_id long, start int, hash long, other_hash long")
    first = (long.groupBy("hash", "other_hash").agg(F.min(F.struct("doc_id", "start")).alias("place"))
             .select("place.*"))
    return (marked.join(_starts_by_document(first, "first").hint("merge"), "doc_id", "left")
            .select("doc_id", "data", "unique", "first").mapInArrow(cut, RESULT))
