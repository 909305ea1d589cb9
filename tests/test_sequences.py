"""Skew-safe next-row pairing equals the plain per-key window."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from hingewatch.operators.sequences import in_slices, pair_with_next


def test_matches_plain_window_with_a_hot_key(spark):
    rnd = random.Random(11)
    base = dt.datetime(2026, 2, 1)
    rows = []
    for i in range(3000):
        # Key 1 holds about half of all rows; times repeat to exercise ties.
        key = 1 if rnd.random() < 0.5 else rnd.randint(2, 40)
        t = base + dt.timedelta(seconds=rnd.randint(0, 20_000))
        rows.append((key, t, f"e{rnd.randint(0, 5000)}", rnd.choice(["open", "close", None])))
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id string, kind string")
    got = pair_with_next(df, "k", "t", ["id", "kind"], ["id", "t"], slice_rows=50)
    w = Window.partitionBy("k").orderBy(F.col("t"), F.col("id").asc_nulls_last(),
                                        F.col("kind").asc_nulls_last())
    want = df.select("*", F.lead("id").over(w).alias("next_id"), F.lead("t").over(w).alias("next_t"))
    cols = ["k", "t", "id", "kind", "next_id", "next_t"]

    def norm(d):
        return sorted((tuple(r) for r in d.select(*cols).collect()), key=repr)

    # Rows tied on every ordering column may swap partners; compare only rows
    # whose ordering key is unique.
    unique = (df.groupBy("k", "t", "id", "kind").count().where("count = 1")
              .drop("count"))
    assert norm(got.join(unique, ["k", "t", "id", "kind"])) == \
        norm(want.join(unique, ["k", "t", "id", "kind"]))
    assert got.count() == df.count()


def test_single_row_keys_have_no_next(spark):
    df = spark.createDataFrame([(1, dt.datetime(2026, 2, 1), "a")], "k bigint, t timestamp_ntz, id string")
    (row,) = pair_with_next(df, "k", "t", ["id"], ["id"]).collect()
    assert row.next_id is None


def test_a_burst_within_one_second_is_spread(spark):
    second = dt.datetime(2026, 2, 1)
    rows = [(1, second + dt.timedelta(microseconds=7 * i), i) for i in range(5000)] + [(1, second - dt.timedelta(days=300), -1)]
    df = spark.createDataFrame(rows, "k bigint, t timestamp_ntz, id int")
    sizes = [r["count"] for r in in_slices(df, "k", "t", 500).groupBy("_slice").count().collect()]
    assert len(sizes) == 11 and max(sizes) < 600
    paired = pair_with_next(df, "k", "t", ["id"], ["id"], slice_rows=500)
    assert {(r.id, r.next_id) for r in paired.collect()} == {(i, i + 1 if i < 4999 else None) for i in range(-1, 5000)}
