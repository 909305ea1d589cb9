"""Ordered pairing of each row with the next row of its key, safe under skew.

A plain ``lead`` over ``Window.partitionBy(key)`` sorts every row of a key in
one task, so a device holding a third of all events would run in a single
task. Here the rows of a large key are cut into slices of about equal size, at
quantiles of their times, so that a burst within one second is spread as well.
``lead`` runs inside (key, slice) windows, and the last row of a slice is
stitched to the first row of the key's next non-empty slice through a per-slice
summary. The result equals the plain window's.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_SLICE_ROWS = 1_000_000
MOST_SLICES = 1024


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def in_slices(df: DataFrame, key: str, time_col: str, slice_rows: int) -> DataFrame:
    """``df`` with _slice, which rises with the time. Rows of equal time share one."""
    t = _micros(F.col(time_col))
    large = (df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > slice_rows)
             .select(key, F.least(F.ceil(F.col("_n") / F.lit(slice_rows)), F.lit(MOST_SLICES)).cast("int").alias("_slices")))
    # Of the finest cuts, each key takes as many as it has slices, evenly.
    finest = F.percentile_approx(t, [i / MOST_SLICES for i in range(1, MOST_SLICES)], 10 * MOST_SLICES)
    at = F.transform(F.sequence(F.lit(1), F.col("_slices") - 1),
                     lambda i: F.greatest(F.lit(1), F.floor(i * MOST_SLICES / F.col("_slices")).cast("int")))
    cuts = (df.join(large, key).groupBy(key, "_slices").agg(finest.alias("_finest"))
            .select(key, F.transform(at, lambda i: F.element_at("_finest", i)).alias("_cuts")))
    before = F.size(F.filter("_cuts", lambda cut: cut < F.col("_time")))
    return (df.join(cuts, key, "left").withColumn("_time", t)
            .withColumn("_slice", F.greatest(F.coalesce(before, F.lit(0)), F.lit(0))).drop("_cuts", "_time"))


def pair_with_next(df: DataFrame, key: str, time_col: str, tie_cols: list[str],
                   payload: list[str], slice_rows: int = DEFAULT_SLICE_ROWS) -> DataFrame:
    """Each row of ``df`` with ``next_<c>`` for every ``c`` in ``payload``.

    Rows are ordered per ``key`` by ``time_col`` then ``tie_cols`` (ascending,
    NULL last); ``time_col`` and ``key`` must be non-NULL. The next row's
    columns are NULL for a key's last row.
    """
    rows = in_slices(df, key, time_col, slice_rows)

    order = [F.col(time_col).asc()] + [F.col(c).asc_nulls_last() for c in tie_cols]
    w = Window.partitionBy(key, "_slice").orderBy(*order)
    nxt_struct = F.struct(*[F.col(c) for c in payload])
    with_next = rows.withColumn("_next", F.lead(nxt_struct).over(w))

    # First row of every non-empty slice, ordered as above, and the first row
    # of the following non-empty slice of the same key.
    sort_key = F.struct(F.col(time_col), *[
        F.struct(F.col(c).isNull(), F.col(c)) for c in tie_cols])
    firsts = (rows.groupBy(key, "_slice")
              .agg(F.min_by(nxt_struct, sort_key).alias("_first")))
    sw = Window.partitionBy(key).orderBy("_slice")
    boundary = firsts.select(key, "_slice", F.lead("_first").over(sw).alias("_after"))

    stitched = (with_next.join(boundary, [key, "_slice"], "left")
                .withColumn("_next", F.coalesce("_next", "_after")))
    return stitched.select(*df.columns, *[F.col(f"_next.{c}").alias(f"next_{c}") for c in payload])
