"""Whitening of embeddings: projections on their main directions, which are then
uncorrelated and of equal spread.

The centred vectors are the rows of a distributed matrix in blocks. Its transpose
times itself is the scatter matrix, which is as small as one vector squared, so its
eigenvectors are found in one place. They make the whitening matrix, by which the
blocks are multiplied in turn.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hingewatch.llm.storage import written

BLOCK_ROWS = 1024
# Blocks that one task multiplies, about, and how many tasks share the scatter matrix.
BLOCKS_PER_TASK = 8
MOST_TASKS = 2000
# Directions with less than this share of the largest spread have none.
LEAST_SPREAD = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was learned: the number of vectors, their sums in each dimension, the
    spread along each component and in all, and how far the covariance of the
    whitened vectors is from the identity, at most."""

    count: int
    sums: list
    spreads: list[float]
    total: float
    identity_error: float


def usable(vectors: DataFrame) -> DataFrame:
    """``vectors`` without those that are null or empty or hold null, infinite or
    undefined numbers."""
    odd = F.exists("embedding", lambda c: c.isNull() | F.isnan(c) | F.abs(c).isin(float("inf")))
    return vectors.where("size(embedding) > 0").where(~odd)


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with row, counted from 0 without gaps. They must be stored, and
    ``place`` be what ``monotonically_increasing_id`` gave them: a part and a number
    in it."""
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count("*").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = F.broadcast(sizes.select("part", before.alias("start")))
    return rows.withColumn("part", part).join(starts, "part").withColumn(
        "row", F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)).drop("part", "start", "place")


def _scatter(centred: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix. Rows are shared out among tasks, whose sums
    are added up; the plain product would send all rows to one task."""
    tasks = min(MOST_TASKS, max(1, centred.numRows() // (BLOCK_ROWS * BLOCKS_PER_TASK)))
    turned = centred.transpose()._java_matrix_wrapper
    product = turned.call("multiply", centred._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, centred.colsPerBlock, centred.colsPerBlock).toLocalMatrix().toArray()


def whiten_vectors(vectors: DataFrame, components: int = 8) -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with whitened: the projection of each embedding, less the mean, on
    up to ``components`` unit eigenvectors of the covariance, by falling
    eigenvalue, each over the root of its eigenvalue. The covariance has the
    number of vectors as its divisor.

    Rows that ``usable`` leaves out are dropped, as are vectors of another length than
    the most common (the greater at a tie). Directions without spread are left
    out, so equal vectors have none. Repeated rows count each time. Other columns
    stay; an existing whitened is replaced. Without vectors the result is empty
    and nothing is learned.
    """
    rows = usable(vectors.drop("whitened"))
    columns = rows.columns
    lengths = rows.groupBy(F.size("embedding").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    if lengths is None:
        return rows.withColumn("whitened", F.array().cast("array<double>")), None
    size, count = lengths.n, lengths["count"]
    stored = written(rows.where(F.size("embedding") == size).select(
        F.struct(*columns).alias("kept"), F.monotonically_increasing_id().alias("place")), "vectors")
    rows = _numbered(stored)
    sums = [r.total for r in stored.select(F.posexplode("kept.embedding")).groupBy("pos")
            .agg(F.sum("col").alias("total")).orderBy("pos").collect()]
    # One division rounds less than taking a rounded mean away.
    away = F.transform(F.arrays_zip(F.col("kept.embedding").alias("embedding"), F.array(*map(F.lit, sums)).alias("total")),
                       lambda x: ((x.embedding * count - x.total) / count).cast("double"))
    centred = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(
        rows.select(F.col("row").alias("index"), array_to_vector(away).alias("vector")), "vector"),
        count, size).toBlockMatrix(BLOCK_ROWS, size)
    spreads, directions = np.linalg.eigh(_scatter(centred) / count)
    total = float(spreads.sum())
    first = np.argsort(-spreads)[:components]
    first = first[spreads[first] > LEAST_SPREAD * max(spreads.max(), 1e-300)]
    if not len(first):
        return rows.select("kept.*", F.array().cast("array<double>").alias("whitened")), Whitening(count, sums, [], total, 0.0)
    matrix = directions[:, first] / np.sqrt(spreads[first])
    whitening = BlockMatrix(vectors.sparkSession.sparkContext.parallelize(
        [((0, 0), DenseMatrix(size, len(first), matrix.ravel(order="F")))], 1), size, len(first))
    projected = callMLlibFunc("getIndexedRows", centred.multiply(whitening).toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    found = written(rows.join(projected.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened")), "row")
                    .select("kept.*", "whitened"), "whitened-vectors")
    return found, Whitening(count, sums, spreads[first].tolist(), total, _identity_error(found, len(first)))


def _identity_error(whitened: DataFrame, size: int) -> float:
    """The largest entry of the whitened vectors' covariance less the identity."""
    w = [F.get("whitened", F.lit(i)) for i in range(size)]
    means = whitened.agg(*map(F.avg, w)).first()
    pairs = [(i, j) for i in range(size) for j in range(i + 1)]
    products = whitened.agg(*[F.avg((w[i] - means[i]) * (w[j] - means[j])) for i, j in pairs]).first()
    return max(abs(p - (i == j)) for p, (i, j) in zip(products, pairs))
