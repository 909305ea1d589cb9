"""Completeness and consistency reports over the raw landing tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.functions import calendar_date, count_where, day_start
from hingewatch.schemas import ACCEPTED_EVENT_TYPES, RAW_SCHEMAS
from hingewatch.operators.staging import stg_device_health


def duplicate_event_ids(raw_events: DataFrame) -> DataFrame:
    """Event ids on more than one row, with how many distinct rows they cover.

    Rows are first grouped on all eight columns (NULL equal to NULL), which
    folds exact repeats map-side; grouping those by id then yields both the
    number of rows and the number of distinct versions.
    """
    cols = list(RAW_SCHEMAS["raw_access_events"].fieldNames())
    versions = (raw_events.where(F.col("event_id").isNotNull())
                .groupBy(*cols).agg(F.count(F.lit(1)).alias("_rows")))
    return (versions.groupBy("event_id")
            .agg(F.sum("_rows").cast("bigint").alias("occurrences"),
                 F.count(F.lit(1)).alias("versions"))
            .where(F.col("occurrences") > 1))


def unknown_event_types(raw_events: DataFrame) -> DataFrame:
    """Non-NULL event types outside the accepted list, with their row counts."""
    t = F.col("event_type")
    return (raw_events.where(t.isNotNull() & ~t.isin(list(ACCEPTED_EVENT_TYPES)))
            .groupBy("event_type").agg(F.count(F.lit(1)).alias("rows")))


def orphan_event_devices(raw_events: DataFrame, raw_devices: DataFrame) -> DataFrame:
    """Devices that send events but are not in the device table.

    Events are reduced to one row per device before the anti-join.
    """
    per_device = (raw_events.where(F.col("device_id").isNotNull()).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("events"),
                       F.min("created_at").alias("first_seen"),
                       F.max("created_at").alias("last_seen")))
    known = raw_devices.select("device_id").where(F.col("device_id").isNotNull())
    return per_device.join(known, "device_id", "left_anti")


def orphan_event_households(raw_events: DataFrame, dim_dev: DataFrame,
                            raw_households: DataFrame) -> DataFrame:
    """Known devices with events whose current household is not listed."""
    per_device = (raw_events.where(F.col("device_id").isNotNull()).groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("events")))
    listed = raw_households.select("household_id").where(F.col("household_id").isNotNull())
    orphans = (dim_dev.select("device_id", "household_id")
               .where(F.col("household_id").isNotNull())
               .join(listed, "household_id", "left_anti"))
    return orphans.join(per_device, "device_id", "inner").select("device_id", "household_id", "events")


def duplicate_households(raw_households: DataFrame) -> DataFrame:
    """Household ids listed more than once, with the number of regions claimed."""
    return (raw_households.groupBy("household_id")
            .agg(F.count(F.lit(1)).alias("listings"),
                 F.count_distinct("region").alias("regions"))
            .where(F.col("listings") > 1))


def health_only_days(raw_health: DataFrame, summary: DataFrame) -> DataFrame:
    """Device-days with health reports but no events (dropped by the summary)."""
    h = stg_device_health(raw_health)
    from hingewatch.functions import nan_to_null, online_indicator

    per_day = (h.where(F.col("device_id").isNotNull() & F.col("reported_at").isNotNull())
               .groupBy("device_id", day_start("reported_at").alias("date"))
               .agg(F.count(F.lit(1)).alias("reports"),
                    F.avg(nan_to_null("battery_pct")).alias("avg_battery_pct"),
                    F.avg("signal_strength_dbm").alias("avg_signal_strength_dbm"),
                    F.avg(online_indicator("is_online")).alias("online_ratio")))
    with_events = summary.select("device_id", "date").where(
        F.col("device_id").isNotNull() & F.col("date").isNotNull())
    return per_day.join(with_events, ["device_id", "date"], "left_anti")


def null_field_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and NULL count (NaN too, for battery) of every raw column.

    One aggregate per table computes all of its columns in a single scan.
    """
    parts = []
    for name, df in tables.items():
        cols = df.columns
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for i, c in enumerate(cols):
            missing = F.col(c).isNull()
            if c == "battery_pct":
                missing = missing | F.isnan(F.col(c))
            aggs.append(count_where(missing).alias(f"_n{i}"))
        wide = df.agg(*aggs)
        stacked = F.stack(F.lit(len(cols)), *[x for i, c in enumerate(cols)
                                                for x in (F.lit(c), F.col(f"_n{i}"))])
        parts.append(wide.select(F.lit(name).alias("table_name"), F.col("_rows").alias("rows"),
                                 stacked.alias("column_name", "nulls"))
                     .select("table_name", "column_name", "rows", "nulls"))
    return reduce(DataFrame.unionByName, parts)


def mart_reconciliation(raw_events: DataFrame, dim_dev: DataFrame, dim_hh: DataFrame, fact: DataFrame,
                        summary: DataFrame, wide: DataFrame) -> DataFrame:
    """Per calendar day, how raw events turn into fact, summary and dashboard totals.

    Events of unknown devices or households don't reach the dashboard, and
    households listed several times multiply theirs. Each source is reduced to
    days, or to devices and days, before anything is joined or combined.
    """
    known = (dim_dev.join(dim_hh.select("household_id"), "household_id", "left_semi")
             .select("device_id", F.lit(True).alias("known")))
    raw = (raw_events.groupBy("device_id", calendar_date("created_at").alias("day"))
           .agg(F.count(F.lit(1)).alias("n")).join(known, "device_id", "left"))
    parts = [
        raw.select("day", F.col("n").alias("raw_events"),
                   F.when(F.col("known").isNull(), F.col("n")).alias("unknown_events")),
        fact.groupBy(calendar_date("event_ts").alias("day")).agg(F.count(F.lit(1)).alias("fact_events")),
        summary.select(calendar_date("date").alias("day"), F.col("total_events").alias("summary_events")),
        wide.select(calendar_date("date").alias("day"), F.col("total_events").alias("dashboard_events")),
    ]
    totals = ["raw_events", "unknown_events", "fact_events", "summary_events", "dashboard_events"]
    days = (reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).groupBy("day")
            .agg(*[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in totals]))
    return days.withColumn("multiplied_events",
                           F.col("dashboard_events") - (F.col("raw_events") - F.col("unknown_events")))
