"""Event fact and the device-day summary.

The summary counts fact rows per device and day. Counting the raw events per
device and day first and multiplying by each device's fact multiplicity gives
the same numbers as counting the joined fact, but the heavy aggregation runs
before any join and combines map-side, so a device holding a large share of
all events never concentrates raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.functions import count_where, day_start, nan_to_null, online_indicator
from hingewatch.operators.dimensions import device_profile, fact_multiplicity
from hingewatch.operators.staging import stg_access_events, stg_device_health
from hingewatch.schemas import DAILY_SUMMARY_COLUMNS

FCT_ACCESS_EVENTS_COLUMNS = (
    "event_id", "event_ts", "device_id", "device_key", "household_id", "household_key",
    "user_id", "event_type", "trigger_source", "lat", "lon", "device_type", "model",
    "firmware_version", "region", "timezone",
)


def fct_access_events(raw_events: DataFrame, dim_dev: DataFrame, dim_hh: DataFrame, *more: str) -> DataFrame:
    """Every raw event with its device's current attributes and its household's.

    Events of unknown devices or households stay, with NULL attributes; a
    household listed k times yields k rows per event. Columns ``more`` of the
    events are kept.
    """
    ev = stg_access_events(raw_events, *more)
    profile = device_profile(dim_dev, dim_hh, "left").drop("installed_date")
    return ev.join(profile, "device_id", "left").select(*FCT_ACCESS_EVENTS_COLUMNS, *more)


def count_daily_events(events: DataFrame, ts_col: str = "event_ts") -> DataFrame:
    """Rows per device and day, split by exact event type.

    NULL device ids and NULL times form their own groups; unknown and NULL
    types count in ``total_events`` only.
    """
    t = F.col("event_type")
    return (events.groupBy(F.col("device_id"), day_start(ts_col).alias("date"))
            .agg(F.count(F.lit(1)).alias("total_events"),
                 count_where(t == "open").alias("opens"),
                 count_where(t == "close").alias("closes"),
                 count_where(t == "command_failed").alias("failures")))


def daily_event_counts(raw_events: DataFrame, dim_dev: DataFrame, dim_hh: DataFrame) -> DataFrame:
    """Per device and day, the event-fact rows split into opens, closes and failures."""
    counts = count_daily_events(stg_access_events(raw_events))
    mult = fact_multiplicity(dim_dev, dim_hh)
    k = F.coalesce(F.col("fact_rows"), F.lit(1))
    return (counts.join(mult, "device_id", "left")
            .select("device_id", "date",
                    *[(F.col(c) * k).cast("bigint").alias(c)
                      for c in ("total_events", "opens", "closes", "failures")]))


def daily_health(raw_health: DataFrame) -> DataFrame:
    """Per device and day: mean battery, mean signal and share of online reports."""
    h = stg_device_health(raw_health)
    return (h.groupBy(F.col("device_id"), day_start("reported_at").alias("date"))
            .agg(F.avg(nan_to_null("battery_pct")).alias("avg_battery_pct"),
                 F.avg("signal_strength_dbm").alias("avg_signal_strength_dbm"),
                 F.avg(online_indicator("is_online")).alias("online_ratio")))


def device_daily_summary(counts: DataFrame, health: DataFrame) -> DataFrame:
    """Event counts of every device-day with events, with that day's health.

    Days with health but no events are absent; days with events but no health
    keep NULL measures. NULL keys never match, so the NULL groups of the counts
    get NULL health. Both inputs are already grouped by (device, day), so the
    join reuses their partitioning.
    """
    hl = health.where(F.col("device_id").isNotNull() & F.col("date").isNotNull())
    return counts.join(hl, ["device_id", "date"], "left").select(*DAILY_SUMMARY_COLUMNS)


def build_daily_summary(raw_events: DataFrame, raw_health: DataFrame,
                        dim_dev: DataFrame, dim_hh: DataFrame) -> DataFrame:
    """The device-day summary straight from raw events, raw health and the dimensions."""
    return device_daily_summary(daily_event_counts(raw_events, dim_dev, dim_hh),
                                daily_health(raw_health))


# Additive device-day partials -------------------------------------------------
#
# The summary is a function of per-(device, day) sums that add up across any
# split of the input: event counts by type, and sums and counts of each health
# measure. Partials of separately landed batches can therefore be stored side
# by side and combined for any set of days without touching raw rows again.

PARTIAL_MEASURES = ("n_events", "n_open", "n_close", "n_failed", "battery_sum", "battery_n",
                    "signal_sum", "signal_n", "online_n", "reports_n")


def daily_partials(raw_events: DataFrame, raw_health: DataFrame, extra_keys=()) -> DataFrame:
    """Per device and day, additive event and health sums of the given rows.

    Events keep their NULL device and NULL day groups; health reports without
    a device or a day can never meet an event group, so they are left out.
    Counts are raw (before the household multiplicity). ``extra_keys`` are
    further grouping columns present in both inputs (such as a batch id).
    """
    keys = [F.col(k) for k in extra_keys]
    ev = raw_events.select(F.col("device_id").cast("bigint").alias("device_id"),
                           F.col("created_at").cast("timestamp_ntz").alias("event_ts"),
                           F.col("event_type").cast("string").alias("event_type"), *keys)
    t = F.col("event_type")
    zero_d, zero_l = F.lit(0.0), F.lit(0).cast("bigint")
    events = (ev.groupBy(*keys, F.col("device_id"), day_start("event_ts").alias("date"))
              .agg(F.count(F.lit(1)).alias("n_events"),
                   count_where(t == "open").alias("n_open"),
                   count_where(t == "close").alias("n_close"),
                   count_where(t == "command_failed").alias("n_failed"))
              .select(*keys, "device_id", "date", "n_events", "n_open", "n_close", "n_failed",
                      zero_d.alias("battery_sum"), zero_l.alias("battery_n"),
                      zero_d.alias("signal_sum"), zero_l.alias("signal_n"),
                      zero_l.alias("online_n"), zero_l.alias("reports_n")))
    h = (raw_health.select(F.col("device_id").cast("bigint").alias("device_id"),
                           F.col("reported_at").cast("timestamp_ntz").alias("reported_at"),
                           F.col("battery_pct").cast("double").alias("battery_pct"),
                           F.col("signal_strength_dbm").cast("double").alias("signal_strength_dbm"),
                           F.col("is_online").cast("boolean").alias("is_online"), *keys)
         .where(F.col("device_id").isNotNull() & F.col("reported_at").isNotNull()))
    battery, signal = nan_to_null("battery_pct"), F.col("signal_strength_dbm")
    health = (h.groupBy(*keys, F.col("device_id"), day_start("reported_at").alias("date"))
              .agg(F.coalesce(F.sum(battery), zero_d).alias("battery_sum"),
                   F.count(battery).alias("battery_n"),
                   F.coalesce(F.sum(signal), zero_d).alias("signal_sum"),
                   F.count(signal).alias("signal_n"),
                   count_where(F.col("is_online")).alias("online_n"),
                   F.count(F.lit(1)).alias("reports_n"))
              .select(*keys, "device_id", "date", zero_l.alias("n_events"), zero_l.alias("n_open"),
                      zero_l.alias("n_close"), zero_l.alias("n_failed"), "battery_sum",
                      "battery_n", "signal_sum", "signal_n", "online_n", "reports_n"))
    return events.unionByName(health)


def summary_from_partials(partials: DataFrame, multiplicity: DataFrame | None = None) -> DataFrame:
    """The device-day summary from any number of partials per (device, day).

    Device-days without events drop out, means are sums over counts (NULL when
    nothing was measured), and event counts are scaled by each device's fact
    multiplicity when one is given.
    """
    sums = (partials.groupBy("device_id", "date")
            .agg(*[F.sum(c).alias(c) for c in PARTIAL_MEASURES])
            .where(F.col("n_events") > 0))
    if multiplicity is not None:
        sums = sums.join(multiplicity, "device_id", "left")
        k = F.coalesce(F.col("fact_rows"), F.lit(1))
    else:
        k = F.lit(1)
    return sums.select(
        "device_id", "date",
        (F.col("n_events") * k).cast("bigint").alias("total_events"),
        (F.col("n_open") * k).cast("bigint").alias("opens"),
        (F.col("n_close") * k).cast("bigint").alias("closes"),
        (F.col("n_failed") * k).cast("bigint").alias("failures"),
        F.when(F.col("battery_n") > 0, F.col("battery_sum") / F.col("battery_n")).alias("avg_battery_pct"),
        F.when(F.col("signal_n") > 0, F.col("signal_sum") / F.col("signal_n")).alias("avg_signal_strength_dbm"),
        F.when(F.col("reports_n") > 0, F.col("online_n") / F.col("reports_n")).alias("online_ratio"))
