"""Quality scores from compression: does a text pack better beside good text or
beside bad text?

Two zstandard dictionaries are built from labelled text, one for each label. A
text is compressed with both, in pieces short enough for the dictionaries to
matter. The difference in size, normalised by the size, tells which label it
resembles, and a logistic curve fitted on other labelled rows turns it into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.words import row_groups, small_batches

PIECE_BYTES = 512
DICTIONARY_BYTES = 16384
LEVEL = 1
# From how many labelled rows of each label the model is fitted, about, and how
# many pieces of each row reach a dictionary.
SAMPLE_ROWS = 4000
PIECES_PER_ROW = 8


def pieces(data: bytes) -> list[bytes]:
    return [data[i : i + PIECE_BYTES] for i in range(0, len(data), PIECE_BYTES)]


def build_dictionary(samples: list[bytes]) -> bytes:
    """A trained dictionary, or the samples themselves if they are too few."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[:DICTIONARY_BYTES]


class Compressors:
    """Compression beside bad (0) and good (1) text."""

    def __init__(self, dictionaries: tuple[bytes, bytes]) -> None:
        self.pair = [zstandard.ZstdCompressor(
            level=LEVEL, dict_data=zstandard.ZstdCompressionDict(d) if d else None, write_content_size=False,
            write_dict_id=False) for d in dictionaries]

    def measure(self, data: bytes) -> tuple[float, float, float] | None:
        """How much larger the text gets beside bad text than beside good text,
        in all and in its worst piece, and how far its most repetitive piece
        shrinks. None for an empty text."""
        if not data:
            return None
        parts = pieces(data)
        bad, good = (np.array([len(c.compress(p)) for p in parts], float) for c in self.pair)
        whole = [i for i, p in enumerate(parts) if 2 * len(p) >= PIECE_BYTES] or [0]
        apart = (bad - good) / (bad + good)
        sizes = np.array([len(p) for p in parts])
        return (bad.sum() - good.sum()) / (bad.sum() + good.sum()), apart[whole].min(), np.log(good / sizes)[whole].min()


@dataclass(frozen=True)
class QualityModel:
    """A fitted classifier; ``weights`` are of the scaled measures, then the constant."""

    dictionaries: tuple[bytes, bytes]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def score(self, measures: list[tuple | None]) -> np.ndarray:
        """Probability of label 1. Empty texts score as an average one."""
        x = np.array([self.centre if m is None else m for m in measures], float).reshape(-1, len(self.centre))
        return 1 / (1 + np.exp(-np.clip(design((x - self.centre) / self.scale) @ self.weights, -30, 30)))


def design(x: np.ndarray) -> np.ndarray:
    x = np.clip(x, -8, 8)
    return np.column_stack([x, np.ones(len(x))])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, times: np.ndarray | float = 1.0) -> np.ndarray:
    """Newton's method with a small penalty on all but the constant. Each row
    counts ``times``."""
    weights, ridge = np.zeros(x.shape[1]), np.eye(x.shape[1]) * penalty
    ridge[-1, -1] = 1e-6
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (times * (y - p)) - ridge @ weights
        weights = weights + np.linalg.solve((x * (times * p * (1 - p))[:, None]).T @ x + ridge, slope)
    return weights


def fit_quality_model(documents: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on ``documents`` (doc_id, text) that ``labels`` (doc_id, quality 0 or 1)
    covers: about SAMPLE_ROWS of each label, chosen by a hash of the doc_id. Half
    of them build the dictionaries and the other half set the curve. Only this
    small sample of the labels goes to the documents, which stay where they are.
    Null or empty texts and null labels aren't used. Without texts of both
    labels, every text gets the share of label 1, or 0.5 without labels."""
    known_labels = labels.where("doc_id is not null and quality in (0, 1)").select(
        "doc_id", F.col("quality").cast("int"), F.xxhash64("doc_id").alias("h"))
    counts = {r.quality: r["count"] for r in known_labels.groupBy("quality").count().collect()}
    bad, good = (min(1.0, SAMPLE_ROWS / max(1, counts.get(label, 0))) for label in (0, 1))
    share = F.when(F.col("quality") == 1, good).otherwise(bad)
    chosen = known_labels.where(F.pmod("h", F.lit(1_000_000)) < share * 1_000_000)
    texts = documents.where("text <> ''").select("doc_id", F.col("text").cast("binary").alias("data"))
    sample = texts.join(F.broadcast(chosen), "doc_id").select("quality", "data", "h")
    first = F.pmod(F.shiftright("h", 32), F.lit(2)) == 0

    def some_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in row_groups(batches):
            out = []
            for quality, data, h in group:
                parts = pieces(data)
                chosen = np.random.default_rng(abs(h)).permutation(len(parts))[:PIECES_PER_ROW]
                out += [(quality, parts[i]) for i in chosen]
            yield pa.RecordBatch.from_arrays(
                [pa.array([o[0] for o in out], pa.int32()), pa.array([o[1] for o in out], pa.binary())],
                ["quality", "piece"])

    samples: tuple[list[bytes], list[bytes]] = ([], [])
    for row in sample.where(first).mapInArrow(some_pieces, "quality int, piece binary").collect():
        samples[row.quality].append(bytes(row.piece))
    dictionaries = build_dictionary(sorted(samples[0])), build_dictionary(sorted(samples[1]))
    measured = sample.where(~first).select("quality", "data").mapInArrow(
        _measurer(dictionaries), "quality int, measures array<double>").collect()
    x, y = np.array([r.measures for r in measured], float).reshape(-1, 3), np.array([r.quality for r in measured])
    if not all(samples) or len(set(y.tolist())) < 2:
        known = sum(counts.values())
        share_good = min(max(counts.get(1, 0) / known, 1e-6), 1 - 1e-6) if known else 0.5
        return QualityModel(dictionaries, np.zeros(3), np.ones(3), np.array([0, 0, 0, np.log(share_good / (1 - share_good))]))
    centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-9
    weights = fit_logistic(design((x - centre) / scale), y)
    # The sample holds the labels in other shares than the rows do.
    weights[-1] += np.log(counts[1] / counts[0]) - np.log(max(1, y.sum()) / max(1, len(y) - y.sum()))
    return QualityModel(dictionaries, centre, scale, weights)


def _measurer(dictionaries: tuple[bytes, bytes]):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(dictionaries)
        for group in row_groups(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([g[0] for g in group], pa.int32()),
                 pa.array([compressors.measure(g[1]) for g in group], pa.list_(pa.float64()))], ["quality", "measures"])

    return measure


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """``documents`` with quality_score, the probability that a text is good.

    Every whole text is compressed; nothing but the text counts. Null and empty
    texts score as an average text does. All columns stay; an existing
    quality_score is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    columns = [c for c in documents.columns if c != "quality_score"]
    rows = documents.select(*columns)
    text_at = columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressors = Compressors(shared.value.dictionaries)
        for batch in small_batches(batches):
            measures = [compressors.measure(t.as_buffer().to_pybytes() if t.is_valid else b"") for t in batch.column(text_at)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(shared.value.score(measures))], [*columns, "quality_score"])

    return rows.mapInArrow(score, rows.withColumn("quality_score", F.lit(0.0)).schema)
