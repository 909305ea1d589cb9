"""Column functions on values with known answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from hingewatch.functions import (
    day_start, event_key, fixed_decimals, grouped_thousands, hour_start, iso_micros,
    parse_iso_timestamp, seconds_between,
)
from hingewatch.sources.tables import read_messages
from hingewatch.streaming import decode


def test_time_buckets_and_text(spark):
    ts = dt.datetime(2026, 2, 28, 23, 59, 59, 999999)
    row = spark.createDataFrame([(ts,)], "t timestamp_ntz").select(
        day_start("t").alias("d"), hour_start("t").alias("h"), iso_micros("t").alias("iso"),
        seconds_between(F.col("t"), F.col("t") - F.expr("INTERVAL 90 SECONDS")).alias("s"),
    ).first()
    assert row.d == dt.datetime(2026, 2, 28) and row.h == dt.datetime(2026, 2, 28, 23)
    assert row.iso == "2026-02-28T23:59:59.999999" and row.s == 90.0


def test_strict_time_parsing(spark):
    cases = {"2026-02-01T00:00:00": dt.datetime(2026, 2, 1), "2026-02-01 00:00:00.5": dt.datetime(2026, 2, 1, 0, 0, 0, 500000),
             "2026-02-30T00:00:00": None, "2026-02-01": None, "2026-02-01T00:00:00Z": None,
             "2026-02-01T00:00:00.1234567": None, "+2026-02-01T00:00:00": None}
    rows = spark.createDataFrame([(k,) for k in cases], "v string").select(
        "v", parse_iso_timestamp("v").alias("t")).collect()
    assert {r.v: r.t for r in rows} == cases


def test_labels(spark):
    row = spark.createDataFrame([(1234567, 12.345, 0.0)], "n bigint, r double, z double").select(
        grouped_thousands("n").alias("n"), fixed_decimals("r", 2).alias("r"),
        fixed_decimals("z", 1).alias("z")).first()
    assert (row.n, row.r, row.z) == ("1,234,567", "12.35", "0.0")


def test_stream_event_ids_follow_the_key_rule(spark, data_dir):
    events = decode.accepted_events(decode.decode_messages(read_messages(spark, f"{data_dir}/sf0.01")))
    # Device ids sent as text or as JSON null make the id and the columns differ; compare the rest.
    plain = events.where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull()
                         & F.col("event_id").rlike("^[0-9]+-[0-9]+$"))
    mismatched = plain.where(F.col("event_id") != event_key("device_id", "created_at")).count()
    assert plain.count() > 0 and mismatched == 0
