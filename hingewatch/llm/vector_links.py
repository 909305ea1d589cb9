"""Near-duplicate vectors by cosine similarity, exactly, without comparing all.

Unit vectors with a cosine of at least c lie within a squared distance of
2 - 2c. The vectors are rotated and split into a few blocks. By the pigeonhole
principle a linked pair is within a proportional share of that distance in one
block at least. So each block has a range join of its own: the space of the
block is cut into cells around pivots, each vector is at home in the cell of the
nearest pivot, and it visits every other cell that its range reaches. Pairs
within range there are checked with the whole vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from hingewatch.llm.components import connected_components
from hingewatch.llm.storage import written
from hingewatch.llm.words import small_batches

# Vectors at home in one tile, about, and how many visitors meet them at a time.
HOME_VECTORS = 4096
VISITORS = 2048
MOST_CELLS = 16_384
SLACK = 1e-9
# Distances between cells are rounded more coarsely; a visit too many does no harm.
REACH_SLACK = 1e-7


def unit_rows(batch: pa.RecordBatch) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, unit vectors and vectors as given of a batch (id, vector) by vector
    length, without those that are null, zero or hold a null or non-finite number."""
    vectors, by_length = batch.column(1), {}
    for row, vector in enumerate(vectors):
        if vector.is_valid and len(vector):
            by_length.setdefault(len(vector), []).append(row)
    out = {}
    for length, rows in by_length.items():
        flat = vectors.take(pa.array(rows)).flatten()
        given = flat.to_numpy(zero_copy_only=False).reshape(-1, length)
        x = unit(given)
        good = np.isfinite(x).all(axis=1)
        out[length] = batch.column(0).take(pa.array(rows)).to_numpy()[good], x[good], given[good]
    return out


def unit(x: np.ndarray) -> np.ndarray:
    """The rows of ``x`` at length 1, in double precision."""
    x = x.astype(np.float64)
    with np.errstate(all="ignore"):
        x = x / np.abs(x).max(axis=1, keepdims=True)
        return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def rotation(length: int) -> np.ndarray:
    """The same random rotation on every machine."""
    return np.linalg.qr(np.random.default_rng(length).standard_normal((length, length)))[0]


class Blocks:
    """Blocks of rotated vectors of one length, with their share of the distance."""

    def __init__(self, length: int, blocks: int, cosine: float, pivots: np.ndarray | None = None) -> None:
        self.turn = rotation(length)
        self.pivots = None if pivots is None else pivots @ self.turn
        self.parts = [p for p in np.array_split(np.arange(length), blocks) if len(p)]
        self.budgets = [(2 - 2 * cosine) * len(p) / length + SLACK for p in self.parts]

    def visits(self, x: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each block: every vector's home cell, and which cells it reaches."""
        x = x @ self.turn
        for k, part in enumerate(self.parts):
            p = self.pivots[:, part]
            away = _squares_apart(x[:, part], p)
            home = away.argmin(axis=1)
            reach = 2 * np.sqrt(self.budgets[k]) * np.sqrt(np.maximum(0, _squares_apart(p[home], p)))
            yield k, home, away - away[np.arange(len(x)), home][:, None] <= reach + REACH_SLACK


def _squares_apart(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (x**2).sum(axis=1)[:, None] + (y**2).sum(axis=1) - 2 * x @ y.T


class Tile:
    """The vectors at home in a cell, and what the vectors that meet them add."""

    def __init__(self, blocks: Blocks, block: int, cosine: float) -> None:
        self.blocks, self.block, self.cosine = blocks, block, cosine
        self.held: list[tuple[np.ndarray, np.ndarray]] = []

    def settle(self) -> None:
        self.ids = np.concatenate([h[0] for h in self.held])
        self.x = np.concatenate([h[1] for h in self.held])
        self.turned = self.x @ self.blocks.turn
        self.links, self.root = np.zeros(len(self.ids), np.int64), np.arange(len(self.ids))
        y = self.turned[:, self.blocks.parts[self.block]].astype(np.float32)
        self.index = np.column_stack([2 * y, -(y * y).sum(axis=1), np.ones(len(y), np.float32)]).T.copy()

    def meet(self, ids: np.ndarray, x: np.ndarray) -> list[tuple[int, int]]:
        """Count the links of the vectors at home and return links that connect
        all vectors connected here."""
        turned = x @ self.blocks.turn
        y = turned[:, self.blocks.parts[self.block]].astype(np.float32)
        close = np.column_stack([y, np.ones(len(y), np.float32), -(y * y).sum(axis=1)]) @ self.index
        i, j = np.nonzero(close >= -self.blocks.budgets[self.block] - 1e-5)
        linked = np.zeros(len(i), bool)
        for start in range(0, len(i), 1 << 15):
            a, b = i[start : start + (1 << 15)], j[start : start + (1 << 15)]
            ok = (ids[a] != self.ids[b]) & ((x[a] * self.x[b]).sum(axis=1) >= self.cosine)
            apart = (turned[a] - self.turned[b]) ** 2
            within = [apart[:, p].sum(axis=1) <= budget for p, budget in zip(self.blocks.parts, self.blocks.budgets)]
            # A pair within range in several blocks counts in the first of them.
            linked[start : start + (1 << 15)] = ok & (np.argmax(within, axis=0) == self.block) & within[self.block]
        i, j = i[linked], j[linked]
        np.add.at(self.links, j, 1)
        found = []
        for at, near in zip(*_by_first(i, j)):
            roots, first = np.unique(self.root[near], return_index=True)
            found += [(int(ids[at]), int(self.ids[n])) for n in near[first]]
            if len(roots) > 1:
                self.root[np.isin(self.root, roots)] = roots[0]
        return found


def _by_first(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """``j`` split where the sorted ``i`` changes."""
    each, starts = np.unique(i, return_index=True)
    return each, np.split(j, starts[1:]) if len(each) else []


def link_vectors(vectors: DataFrame, cosine: float = 0.95, blocks: int = 4) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding) the number of other
    vectors with a cosine of at least ``cosine`` (n_links), the smallest vec_id
    reachable by such links (component_id), and whether it is its own (kept).

    Vectors that are null, empty, zero or hold null or non-finite numbers link
    with nothing, nor do vectors of different length or without a vec_id. Rows
    that repeat a vec_id are one vector, the least of theirs, and get the same
    result each. Other columns are ignored.

    Cells and their number follow the number of vectors. A cell with many at
    home is cut into slices, each of which all its visitors meet, so memory stays
    bounded. Links are counted and reduced to a spanning forest where they are
    found; the pairs of a large group never leave its tile.
    """
    rows = vectors.select("vec_id", "embedding")
    number = "float" if isinstance(vectors.schema["embedding"].dataType.elementType, FloatType) else "double"
    usable = written(_once(rows.where("vec_id is not null and size(embedding) > 0").select(
        "vec_id", F.col("embedding").cast(f"array<{number}>"))), "vectors-to-link")
    spark = vectors.sparkSession
    cells = min(MOST_CELLS, -(-usable.count() // HOME_VECTORS))
    sample = usable.orderBy(F.xxhash64("vec_id"), "vec_id").limit(cells).toArrow()
    pivots = {}
    for batch in sample.to_batches():
        for length, (_, x, _) in unit_rows(batch).items():
            pivots[length] = np.concatenate([pivots.get(length, x[:0]), x])
    shape = spark.sparkContext.broadcast(pivots)

    def all_visits(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        """(length, ids, vectors as given, block, home, reached) of all vectors."""
        known: dict[int, Blocks] = {}
        for batch in small_batches(batches):
            for length, (ids, x, given) in unit_rows(batch).items():
                if length not in known:
                    found = shape.value.get(length)
                    cells = found if found is not None and len(found) else np.zeros((1, length))
                    known[length] = Blocks(length, blocks, cosine, cells)
                for visit in known[length].visits(x):
                    yield length, ids, given, *visit

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, _, _, k, home, _ in all_visits(batches):
            cell, n = np.unique(home, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(cell), v)) for v in (length, k)] + [pa.array(cell), pa.array(n)],
                ["length", "block", "cell", "n"])

    at_home = (usable.mapInArrow(count, "length long, block long, cell long, n long")
               .groupBy("length", "block", "cell").agg(F.sum("n").alias("n")).where(F.col("n") > HOME_VECTORS))
    slices = spark.sparkContext.broadcast({(r[0], r[1], r[2]): -(-r[3] // HOME_VECTORS) for r in at_home.collect()})

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, ids, given, k, home, reached in all_visits(batches):
            packed, tiles, rows, visiting = [v.tobytes() for v in given], [], [], []
            for cell in np.flatnonzero(reached.any(axis=0)).tolist():
                there = np.flatnonzero(reached[:, cell])
                parts = slices.value.get((length, k, cell), 1)
                for part in range(parts):
                    tiles += [f"{length}/{k}/{cell}/{part}"] * len(there)
                    rows += there.tolist()
                    visiting.append((home[there] != cell) | (ids[there] % parts != part))
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(tiles), pa.array(np.concatenate(visiting)), pa.array(ids[rows]),
                     pa.array([packed[r] for r in rows], pa.binary())], ["tile", "visiting", "id", "x"])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tile, name = None, None
        for key, visiting, ids, x in _parts(batches, np.float32 if number == "float" else np.float64):
            if key != name:
                if tile:
                    yield counted(tile)
                length, block, *_ = map(int, key.split("/"))
                tile, name = Tile(Blocks(length, blocks, cosine), block, cosine), key
            if not visiting:
                tile.held.append((ids, x))
                continue
            if tile.held:
                if not hasattr(tile, "ids"):
                    yield from settled(tile)
                yield linked(tile.meet(ids, x))
        if tile:
            yield counted(tile)

    def settled(tile: Tile) -> Iterator[pa.RecordBatch]:
        tile.settle()
        for start in range(0, len(tile.ids), VISITORS):
            yield linked(tile.meet(tile.ids[start : start + VISITORS], tile.x[start : start + VISITORS]))

    def linked(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64()),
             pa.array([0] * len(pairs), pa.int64())], ["a", "b", "n"])

    def counted(tile: Tile) -> pa.RecordBatch:
        edges = []
        if tile.held and not hasattr(tile, "ids"):
            edges = [b for b in settled(tile)]
        if not tile.held:
            return linked([])
        some = tile.links > 0
        own = pa.RecordBatch.from_arrays(
            [pa.array(tile.ids[some]), pa.array(tile.ids[some]), pa.array(tile.links[some])], ["a", "b", "n"])
        return pa.Table.from_batches([own, *edges]).combine_chunks().to_batches()[0] if some.any() else own

    met = written(
        usable.mapInArrow(send, "tile string, visiting boolean, id long, x binary")
        .repartition("tile").sortWithinPartitions("tile", "visiting")
        .mapInArrow(join, "a long, b long, n long"), "vector-links")
    counts = met.where("a = b").groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    groups = connected_components(met.where("a <> b"), "vector-groups").withColumnRenamed("id", "vec_id")
    return (rows.select("vec_id").join(counts, "vec_id", "left").join(groups, "vec_id", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def _once(vectors: DataFrame) -> DataFrame:
    """One row for each vec_id. Only repeated ones are grouped with their vectors."""
    again = vectors.groupBy("vec_id").count().where("count > 1").select("vec_id")
    least = vectors.join(again, "vec_id", "left_semi").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    return vectors.join(again, "vec_id", "left_anti").unionByName(least)


def _parts(batches: Iterator[pa.RecordBatch], number: type) -> Iterator[tuple[str, bool, np.ndarray, np.ndarray]]:
    """Neighbouring rows of one tile and role, as ids and a matrix of unit vectors.
    The vectors travel as they were given, in single precision if they can."""
    for batch in batches:
        for start in range(0, batch.num_rows, VISITORS):
            rows = batch.slice(start, VISITORS)
            keys = list(zip(rows.column(0).to_pylist(), rows.column(1).to_pylist()))
            ids, x = rows.column(2).to_numpy(), rows.column(3).to_pylist()
            cuts = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1]), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                yield *keys[a], ids[a:b], unit(np.frombuffer(b"".join(x[a:b]), number).reshape(b - a, -1))
