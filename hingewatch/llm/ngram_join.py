"""Near-duplicate documents by the Jaccard similarity of their word n-grams.

An exact join: no link between two documents is missed, and none is guessed.

1. Each document becomes a set of 64-bit n-gram hashes. Documents with equal
   sets are one class, and one of them stands for all.
2. Sets put their rarest n-grams first. Two similar sets share one of the first
   few, so only documents that share such a prefix n-gram are ever compared.
3. A hashed bitmap for each set holds the parity of its n-grams per bit. Bits
   that differ between two bitmaps count n-grams that only one set has, which
   bounds the overlap from above. Pairs that can't reach the threshold go, so
   that a common n-gram doesn't tie unlike documents together.
4. What is left falls into clusters. Each is a tile, and a large one is cut into
   size bands and slices. Inside a tile bitmaps are compared first, then the
   sorted arrays exactly. Documents already connected aren't compared again,
   and a tile returns a spanning forest, not its pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.components import connected_components
from hingewatch.llm.storage import written
from hingewatch.llm.words import row_groups, window_hashes, word_hashes

# How many documents one tile holds. Up to how many a prefix n-gram pairs, and up
# to how many their bitmaps are compared where they are grouped by it.
TILE_DOCUMENTS = 4096
PAIRED_DOCUMENTS = 32
GROUPED_DOCUMENTS = 4096
# The n-grams known as frequent: how many, and among how many n-grams one must
# occur twice to be noted. They only order the prefixes; results don't depend on
# them.
FREQUENT = 1 << 18
COUNTED = 1 << 21


def ngram_set(data: bytes | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word n-grams of a text, A-Z
    lower-cased. A text with fewer words is one n-gram."""
    words = (data or b"").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    return np.unique(window_hashes(word_hashes(words), min(width, len(words))))


def parity_bits(grams: np.ndarray, size: int) -> bytes:
    """For each of ``size`` bits, whether an odd number of n-grams fall on it."""
    slots = (grams & np.uint64(size - 1)).astype(np.int64)
    return np.packbits((np.bincount(slots, minlength=size) & 1).astype(bool)).tobytes()


def differing_bits(a: bytes, b: bytes) -> int:
    """At most the number of n-grams that only one of two sets has. The longer
    bitmap is folded to the length of the shorter."""
    if len(a) < len(b):
        a, b = b, a
    x, y, bits = int.from_bytes(a), int.from_bytes(b), 8 * len(a)
    while bits > 8 * len(b):
        bits //= 2
        x = (x >> bits) ^ (x & ((1 << bits) - 1))
    return (x ^ y).bit_count()


def most_differences(n: int, m: int, percent: int) -> int:
    """How many n-grams two linked sets of these sizes can differ in."""
    least_overlap = -(-percent * (n + m) // (100 + percent))
    return n + m - 2 * least_overlap


def frequent_ngrams(texts: DataFrame, width: int) -> np.ndarray:
    """Hashes of the most frequent n-grams, the most frequent last."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def noted() -> pa.RecordBatch:
            grams = np.concatenate(held)
            held.clear()
            grams.sort()
            again, times = np.unique(grams[1:][grams[1:] == grams[:-1]], return_counts=True)
            return pa.RecordBatch.from_arrays([pa.array(again.view(np.int64)), pa.array(times + 1)], ["gram", "times"])

        held, size = [np.empty(0, np.uint64)], 0
        for rows in row_groups(batches):
            for (data,) in rows:
                held.append(ngram_set(data, width))
                size += len(held[-1])
                if size >= COUNTED:
                    yield noted()
                    held.append(np.empty(0, np.uint64))
                    size = 0
        yield noted()

    noted_grams = written(texts.select("data").mapInArrow(count, "gram long, times long").groupBy("gram")
                          .agg(F.sum("times").alias("times")), "frequent-ngrams")
    level = F.floor(8 * F.log2("times"))
    kept, least = 0, 0
    for row in noted_grams.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        kept += row["count"]
        if kept > FREQUENT:
            least = row.level + 1
            break
    top = noted_grams.where(level >= least).toPandas().sort_values(["times", "gram"])
    return top["gram"].to_numpy(np.int64).view(np.uint64)


def _signatures(texts: DataFrame, width: int, percent: int) -> DataFrame:
    """doc_id, n, digest of the set, its prefix and its bitmap."""
    frequent = texts.sparkSession.sparkContext.broadcast(frequent_ngrams(texts, width))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(frequent.value)
        known = frequent.value[order]
        for rows in row_groups(batches):
            out = []
            for doc_id, data in rows:
                grams = ngram_set(data, width)
                n = len(grams)
                length = n - -(-percent * n // 100) + 1 if n else 0
                at = np.searchsorted(known, grams)
                often = np.zeros(n, bool)
                if len(known):
                    often = known[np.minimum(at, len(known) - 1)] == grams
                prefix = grams[~often][:length]
                if len(prefix) < length:
                    ranks = np.sort(order[at[often]])[: length - len(prefix)]
                    prefix = np.concatenate([prefix, frequent.value[ranks]])
                bits = 1 << max(6, n.bit_length())
                out.append((doc_id, n, xxhash.xxh3_128_digest(grams.tobytes()), prefix.view(np.int64),
                            parity_bits(grams, bits)))
            types = pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()), pa.binary()
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*out), types)], ["doc_id", "n", "digest", "prefix", "bits"])

    return texts.select("doc_id", "data").mapInArrow(
        sign, "doc_id long, n long, digest binary, prefix array<long>, bits binary")


def _clusters(sets: DataFrame, firsts: DataFrame, percent: int) -> DataFrame:
    """(id, component) for the first documents of each class: linked ones always
    share a component. N-grams are compared by 48 bits here, as a chance match
    only costs a comparison."""
    grams = (sets.select("doc_id", "n", "prefix").join(firsts.select("doc_id"), "doc_id", "left_semi")
             .select("doc_id", "n", F.explode("prefix").alias("gram"))
             .withColumn("gram", F.shiftrightunsigned("gram", 16)))
    counts = grams.groupBy("gram").agg(F.count("*").alias("times")).where("times > 1")
    shared = written(grams.join(counts.hint("merge"), "gram"), "ngram-prefixes")
    few = shared.where(F.col("times") <= PAIRED_DOCUMENTS)
    a, b = few.alias("a"), few.alias("b")
    alike = (F.col("a.n") * 100 >= F.col("b.n") * percent) & (F.col("b.n") * 100 >= F.col("a.n") * percent)
    pairs = (a.join(b, (F.col("a.gram") == F.col("b.gram")) & (F.col("a.doc_id") < F.col("b.doc_id")) & alike)
             .select(F.col("a.doc_id").alias("a"), F.col("b.doc_id").alias("b")).distinct())
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("doc_id").alias(side), F.col("n").alias(f"n_{side}"),
                                       F.col("bits").alias(f"bits_{side}")), side)

    def possible(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            kept = [(a, b) for a, b, n, m, x, y in rows if differing_bits(x, y) <= most_differences(n, m, percent)]
            yield pa.RecordBatch.from_arrays([pa.array([k[i] for k in kept], pa.int64()) for i in (0, 1)], ["a", "b"])

    def tied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in runs(rows for group in row_groups(batches) for rows in group):
            found = list(possible_groups(*zip(*(r[1:] for r in held)), percent))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    close = pairs.select("a", "b", "n_a", "n_b", "bits_a", "bits_b").mapInArrow(possible, "a long, b long")
    grouped = (shared.where((F.col("times") > PAIRED_DOCUMENTS) & (F.col("times") <= GROUPED_DOCUMENTS))
               .select("gram", "doc_id").join(sets.select("doc_id", "n", "bits"), "doc_id").select("gram", "doc_id", "n", "bits")
               .repartition("gram").sortWithinPartitions("gram").mapInArrow(tied, "a long, b long").distinct())
    most = _stars(shared.where(F.col("times") > max(PAIRED_DOCUMENTS, GROUPED_DOCUMENTS)), percent)
    return connected_components(close.union(grouped).union(most), "ngram-clusters")


def _stars(shared: DataFrame, percent: int) -> DataFrame:
    """Tie documents that share an n-gram and are of similar size to the first
    of them, not to each other. Size bands are twice as wide as linked sizes can
    be apart, and laid twice, half a band apart, so that one holds both."""
    width = 2.0002 * max(math.log(100 / percent), 1e-6)
    banded = shared.select("gram", "doc_id", "n", F.explode(F.array(F.lit(0.0), F.lit(0.5))).alias("shift")).select(
        "gram", "doc_id", "shift", F.floor(F.log("n") / width + F.col("shift")).alias("band"))
    first = banded.groupBy("gram", "shift", "band").agg(F.min("doc_id").alias("first"))
    return banded.join(first, ["gram", "shift", "band"]).where("doc_id <> first").select("doc_id", "first").distinct()


def possible_groups(ids: Sequence[int], sizes: Sequence[int], bitmaps: Sequence[bytes],
                    percent: int) -> Iterator[tuple[int, int]]:
    """Each document that others may be linked to, by its size and bitmap, tied to
    the smallest id among them."""
    order = np.argsort(sizes, kind="stable")
    ids, n = [ids[i] for i in order], np.array(sizes)[order]
    root = np.arange(len(ids))
    bits: list[np.ndarray] = [np.frombuffer(bitmaps[i], np.uint8) for i in order]
    start = 0
    while start < len(ids):
        # Larger sets have bitmaps at least as long. They are folded to this length.
        length = len(bits[start])
        stop = start + sum(len(b) == length for b in bits[start:])
        end = int(np.searchsorted(n, n[stop - 1] * 100 // percent, "right"))
        same = np.stack([np.bitwise_xor.reduce(b.reshape(-1, length)) for b in bits[start:end]]).view(np.uint64)
        for i in range(start, stop):
            last = int(np.searchsorted(n, n[i] * 100 // percent, "right"))
            others = i + 1 + np.flatnonzero(root[i + 1 : last] != root[i])
            apart = np.bitwise_count(same[others - start] ^ same[i - start]).sum(axis=1)
            most = n[i] + n[others] - 2 * -(-percent * (n[i] + n[others]) // (100 + percent))
            near = np.unique(root[others[apart <= most]])
            if len(near):
                root[np.isin(root, near)] = root[i]
        start = stop
    return _tied_to_least(root, ids)


def _tied_to_least(root: np.ndarray, ids: list[int]) -> Iterator[tuple[int, int]]:
    first: dict[int, int] = {}
    for at, doc_id in zip(root.tolist(), ids):
        first[at] = min(doc_id, first.get(at, doc_id))
    for at, doc_id in zip(root.tolist(), ids):
        if doc_id != first[at]:
            yield first[at], doc_id


def forest(ids: list[int], sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """Each document of a tile that links connect to others, tied to the smallest
    id among them. Such stars join across tiles in few steps, unlike chains."""
    order = np.argsort([len(s) for s in sets], kind="stable")
    ids, sets = [ids[i] for i in order], [sets[i] for i in order]
    n = np.array([len(s) for s in sets])
    root = np.arange(len(ids))
    size = 1 << max(6, int(4 * n[-1]).bit_length()) if len(ids) > 2 else 64
    size = min(size, 1 << 14)
    bits = np.frombuffer(b"".join(parity_bits(s, size) for s in sets), np.uint64).reshape(len(sets), -1)
    for i in range(len(ids) - 1):
        end = int(np.searchsorted(n, n[i] * 100 // percent, "right"))
        others = i + 1 + np.flatnonzero(root[i + 1 : end] != root[i])
        if not len(others):
            continue
        apart = np.bitwise_count(bits[others] ^ bits[i]).sum(axis=1)
        most = n[i] + n[others] - 2 * -(-percent * (n[i] + n[others]) // (100 + percent))
        near = np.flatnonzero(apart <= most)
        for j in others[near[np.argsort(apart[near], kind="stable")]].tolist():
            if root[j] == root[i]:
                continue
            both = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
            if 100 * both >= percent * (n[i] + n[j] - both):
                root[root == root[j]] = root[i]
    yield from _tied_to_least(root, ids)


def _tiles(members: DataFrame, percent: int) -> DataFrame:
    """The tiles of each document: its cluster, or for a large cluster every
    pairing of its own slice with slices of its own and both next size bands. A
    band has as many slices as its own documents need."""
    band = F.floor(F.log("n") / (math.log(100 / percent) * 1.0001)).cast("int") if percent < 100 else F.col("n").cast("int")
    members = members.withColumn("band", band)
    slices = F.ceil(F.count("*") / TILE_DOCUMENTS).cast("int").alias("slices")
    bands = members.where(F.col("size") > TILE_DOCUMENTS).groupBy("component", "band").agg(slices)
    # Each band also tells its neighbours how many slices it has.
    near = (bands.select("component", "slices", F.explode(F.array(*[F.struct((F.col("band") - side).alias("band"), F.lit(side).alias("side"))
                                                                  for side in (-1, 0, 1)])).alias("to"))
            .groupBy("component", "to.band").agg(*[F.coalesce(F.max(F.when(F.col("to.side") == side, F.col("slices"))), F.lit(0)).alias(name)
                                                   for side, name in ((-1, "below"), (0, "slices"), (1, "above"))])
            .where("slices > 0").withColumnRenamed("component", "of").withColumnRenamed("band", "its"))
    tile = """flatten(array(
        transform(sequence(0, slices - 1), s -> struct(component, band, 0 as up, least(own, s) as i, greatest(own, s) as j)),
        transform(filter(sequence(0, above), s -> s < above), s -> struct(component, band, 1 as up, own as i, s as j)),
        transform(filter(sequence(0, below), s -> s < below), s -> struct(component, band - 1 as band, 1 as up, s as i, own as j))))"""
    whole = "array(struct(component, 0 as band, 0 as up, 0 as i, 0 as j))"
    return (members.join(near, (F.col("component") == F.col("of")) & (F.col("band") == F.col("its")), "left")
            .withColumn("own", F.pmod(F.xxhash64("doc_id"), F.col("slices")).cast("int"))
            .withColumn("tiles", F.expr(f"if(slices is null, {whole}, {tile})"))
            .select("doc_id", F.transform("tiles", lambda t: F.xxhash64(t)).alias("tiles")))


def _links(texts: DataFrame, sets: DataFrame, clusters: DataFrame, width: int, percent: int) -> DataFrame:
    sizes = clusters.groupBy("component").agg(F.count("*").alias("size"))
    members = (clusters.join(sizes, "component").withColumnRenamed("id", "doc_id")
               .join(sets.select("doc_id", "n"), "doc_id"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.int64()),
                 pa.array([ngram_set(r[1], width).tobytes() for r in rows], pa.binary()),
                 pa.array([r[2] for r in rows], pa.list_(pa.int64()))], ["doc_id", "grams", "tiles"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in runs(rows for group in row_groups(batches) for rows in group):
            found = list(forest([r[1] for r in held], [np.frombuffer(r[2], np.uint64) for r in held], percent))
            yield pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], pa.int64()) for i in (0, 1)], ["a", "b"])

    return (texts.join(_tiles(members, percent).hint("merge"), "doc_id").select("doc_id", "data", "tiles")
            .mapInArrow(read, "doc_id long, grams binary, tiles array<long>")
            .select(F.explode("tiles").alias("tile"), "doc_id", "grams")
            .repartition("tile").sortWithinPartitions("tile").mapInArrow(compare, "a long, b long"))


def runs(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Neighbouring rows with the same first value, if there are several."""
    held: list[tuple] = []
    for row in rows:
        if held and held[0][0] != row[0]:
            if len(held) > 1:
                yield held
            held = []
        held.append(row)
    if len(held) > 1:
        yield held


def near_duplicate_groups(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word n-grams have a Jaccard
    similarity of at least ``percent`` / 100, directly or through others.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest
    doc_id of the group, which is the document's own if it is alone. Texts that
    are null or have no word have an empty set and are alone. Rows with a null
    doc_id are alone and have a null component_id. Rows that repeat a doc_id get
    a row each. Other columns are ignored.
    """
    texts = documents.select("doc_id", F.col("text").cast("binary").alias("data"))
    signed = written(_signatures(texts, width, percent), "ngram-sets")
    sets = signed.where("n > 0 and doc_id is not null")
    firsts = written(sets.groupBy("digest").agg(F.min("doc_id").alias("doc_id")), "ngram-classes")
    links = _links(texts, sets, _clusters(sets, firsts, percent), width, percent)
    groups = connected_components(links, "ngram-groups")
    classes = (firsts.select("digest", F.col("doc_id").alias("id")).join(groups, "id", "left")
               .select("digest", F.coalesce("component", "id").alias("component")))
    return (signed.select("doc_id", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("digest")).alias("digest"))
            .join(classes, "digest", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id")))


def keep_one_per_group(documents: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``documents`` without near duplicates: of each group the one with the
    smallest doc_id stays. Rows with a null doc_id stay."""
    groups = near_duplicate_groups(documents, width, percent)
    others = groups.where("component_id <> doc_id").select("doc_id")
    return documents.join(others, "doc_id", "left_anti").select(*documents.columns)
