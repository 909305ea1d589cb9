"""The dashboard's two wide inputs: device-day grain and event grain.

Both keep only rows whose device and household are known. The dimension
profile is joined once as a unit, so each wide table costs one join against
its large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.operators.dimensions import device_profile
from hingewatch.schemas import DAILY_SUMMARY_COLUMNS

DAILY_WIDE_COLUMNS = DAILY_SUMMARY_COLUMNS + ("device_type", "model", "firmware_version", "region")
EVENTS_WIDE_COLUMNS = ("event_id", "device_id", "event_ts", "event_type", "trigger_source",
                       "device_type", "model", "firmware_version", "region", "event_date")


def known_device_profile(dim_dev: DataFrame, dim_hh: DataFrame) -> DataFrame:
    """Attributes of devices whose household is listed, one row per listing."""
    return device_profile(dim_dev, dim_hh, "inner").select(
        "device_id", "device_type", "model", "firmware_version", "region")


def daily_wide(summary: DataFrame, dim_dev: DataFrame, dim_hh: DataFrame) -> DataFrame:
    """Summary rows with device type, model, firmware and region attached."""
    return (summary.join(known_device_profile(dim_dev, dim_hh), "device_id", "inner")
            .select(*DAILY_WIDE_COLUMNS))


def events_wide_from_raw(raw_events: DataFrame, dim_dev: DataFrame, dim_hh: DataFrame) -> DataFrame:
    """Event-fact rows with device attributes, region and calendar day, straight from raw events.

    The fact repeats each event once per household listing and the wide join
    repeats it again, so the dimensions are first joined into one table with
    that many rows per device; the large event table then meets a single join.
    """
    from hingewatch.operators.staging import stg_access_events

    fact_rows = device_profile(dim_dev, dim_hh, "left").select("device_id")
    expanded = fact_rows.join(known_device_profile(dim_dev, dim_hh), "device_id", "inner")
    ev = stg_access_events(raw_events).select(
        "event_id", "device_id", "event_ts", "event_type", "trigger_source")
    return (ev.join(expanded, "device_id", "inner")
            .withColumn("event_date", F.to_date("event_ts"))
            .select(*EVENTS_WIDE_COLUMNS))


def weighted_events_wide(raw_events: DataFrame, dim_dev: DataFrame, dim_hh: DataFrame,
                         keys: list) -> DataFrame:
    """``events_wide`` pre-counted by device and ``keys``, with a ``rows`` weight.

    Each group holds the number of ``events_wide`` rows it stands for (the
    events of a device times its row multiplicity) and, in ``failed_rows``,
    how many of them are failed commands. Counting before the join turns an
    event-grain join into a device-grain one; sums of ``rows`` equal counts
    over ``events_wide``. ``keys`` are column names or named expressions over
    the raw event columns (``event_ts`` is the event time).
    """
    from hingewatch.functions import count_where
    from hingewatch.operators.staging import stg_access_events

    fact_rows = device_profile(dim_dev, dim_hh, "left").select("device_id")
    expanded = fact_rows.join(known_device_profile(dim_dev, dim_hh), "device_id", "inner")
    per_device = (stg_access_events(raw_events)
                  .groupBy("device_id", *keys)
                  .agg(F.count(F.lit(1)).alias("_n"),
                       count_where(F.col("event_type") == "command_failed").alias("_f")))
    return (per_device.join(expanded, "device_id", "inner")
            .withColumnRenamed("_n", "rows").withColumnRenamed("_f", "failed_rows"))
