"""Answers of the fleet dashboard, computed over the (filtered) wide tables.

``daily`` is the device-day wide table and ``events`` the event-grain one.
Group keys that are NULL are left out, as the dashboard's grouping does;
ratios are ratios of sums, and means are plain means of device-day values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hingewatch.functions import (
    fixed_decimals, grouped_thousands, mean_or_zero, percent_or_zero, safe_percent,
)
from hingewatch.operators.filters import filter_present


def row_count(events: DataFrame):
    """Rows represented: a plain count, or the sum of a pre-counted ``rows`` weight."""
    return (F.sum("rows").cast("bigint") if "rows" in events.columns
            else F.count(F.lit(1)))


def failed_count(events: DataFrame):
    """Failed commands represented, plain or pre-counted (``failed_rows``)."""
    if "failed_rows" in events.columns:
        return F.sum("failed_rows").cast("bigint")
    return F.sum(F.when(F.col("event_type") == "command_failed", 1).otherwise(0)).cast("bigint")


KPI_COLUMNS = ("total_events", "total_failures", "failure_rate", "avg_online_pct", "avg_battery_pct")


def date_bounds(daily: DataFrame) -> DataFrame:
    """First and last calendar day with data (both NULL when there is none)."""
    return daily.agg(F.to_date(F.min("date")).alias("min_date"),
                     F.to_date(F.max("date")).alias("max_date"))


def filter_options(daily: DataFrame) -> DataFrame:
    """Distinct non-NULL regions, models and device types, sorted, in one scan."""
    return (daily.select("region", "model", "device_type")
            .unpivot([], ["region", "model", "device_type"], "dimension", "value")
            .where(F.col("value").isNotNull())
            .distinct()
            .orderBy("dimension", "value"))


def kpi_measures(prefix: str = "") -> list:
    """The five KPI aggregates; 0 and 0.0 stand in for an empty selection."""
    events = F.coalesce(F.sum("total_events"), F.lit(0)).cast("bigint")
    failures = F.coalesce(F.sum("failures"), F.lit(0)).cast("bigint")
    return [
        events.alias(f"{prefix}total_events"),
        failures.alias(f"{prefix}total_failures"),
        percent_or_zero(failures, events).alias(f"{prefix}failure_rate"),
        mean_or_zero("online_ratio", 100.0).alias(f"{prefix}avg_online_pct"),
        mean_or_zero("avg_battery_pct").alias(f"{prefix}avg_battery_pct"),
    ]


def kpi_summary(daily: DataFrame) -> DataFrame:
    """Headline KPIs in one aggregation: totals, failure rate, online and battery."""
    return daily.agg(*kpi_measures())


def kpi_labels(kpis: DataFrame) -> DataFrame:
    """Display text of the KPI tiles."""
    return kpis.select(
        grouped_thousands("total_events").alias("total_events_label"),
        F.concat(fixed_decimals("failure_rate", 2), F.lit("%")).alias("failure_rate_label"),
        F.concat(grouped_thousands("total_failures"), F.lit(" failures")).alias("failures_label"),
        F.concat(fixed_decimals("avg_online_pct", 1), F.lit("%")).alias("avg_online_label"),
        F.concat(fixed_decimals("avg_battery_pct", 1), F.lit("%")).alias("avg_battery_label"),
    )


def daily_trends(daily: DataFrame) -> DataFrame:
    """Fleet sums per day with activity, ascending; silent days are absent."""
    return (daily.where(F.col("date").isNotNull())
            .groupBy("date")
            .agg(*[F.sum(c).cast("bigint").alias(c)
                   for c in ("opens", "closes", "failures", "total_events")])
            .orderBy("date"))


def failure_rate_by(daily: DataFrame, *keys: str) -> DataFrame:
    """Failures, commands and their ratio in percent per non-NULL key."""
    present = daily
    for k in keys:
        present = present.where(F.col(k).isNotNull())
    f = F.sum("failures").cast("bigint")
    n = F.sum("total_events").cast("bigint")
    return (present.groupBy(*keys)
            .agg(f.alias("failures"), n.alias("total_events"))
            .withColumn("failure_rate", safe_percent("failures", "total_events")))


def failure_rate_by_model(daily: DataFrame) -> DataFrame:
    return failure_rate_by(daily, "model")


def failure_rate_by_firmware(daily: DataFrame) -> DataFrame:
    return failure_rate_by(daily, "firmware_version")


def battery_by_device_type(daily: DataFrame) -> DataFrame:
    """Mean of device-day battery means per type; types without readings drop out."""
    return (filter_present(daily, ["device_type", "avg_battery_pct"])
            .groupBy("device_type")
            .agg(F.avg("avg_battery_pct").alias("avg_battery_pct")))


def signal_histogram(daily: DataFrame, bins: int = 30) -> DataFrame:
    """Counts of device-day mean signal in ``bins`` equal-width bins over min..max.

    The maximum falls in the last bin; with a single distinct value every value
    is in bin 1. Only bins holding a value appear. The bounds are one scalar
    subquery (a global aggregate) attached to each value, so values are binned
    where they lie and the bounds are computed once.
    """
    vals = daily.select(F.col("avg_signal_strength_dbm").alias("x")).where(F.col("x").isNotNull())
    bounds = vals.agg(F.struct(F.min("x").alias("lo"), F.max("x").alias("hi")).alias("b")).scalar()
    with_bounds = vals.select("x", bounds.alias("b"))
    lo, hi = F.col("b.lo"), F.col("b.hi")
    nb = F.lit(float(bins))
    raw_bin = F.floor(nb * (F.col("x") - lo) / (hi - lo)) + 1
    b = F.when(hi > lo, F.least(F.lit(bins).cast("bigint"), raw_bin)).otherwise(F.lit(1))
    counts = (with_bounds.groupBy(b.cast("int").alias("bin"), F.col("b"))
              .agg(F.count(F.lit(1)).alias("count")))
    width = (hi - lo) / nb
    return (counts.select(
                "bin",
                F.when(hi > lo, lo + (F.col("bin") - 1) * width).otherwise(lo).alias("lower"),
                F.when(hi > lo, lo + F.col("bin") * width).otherwise(lo).alias("upper"),
                "count")
            .orderBy("bin"))


def breakdown(events: DataFrame, col: str) -> DataFrame:
    """Count and share of each non-NULL value of ``col``, largest first.

    The denominator is a window sum over the grouped counts, which hold one
    row per distinct value, so the events are scanned once.
    """
    counts = (events.where(F.col(col).isNotNull())
              .groupBy(col).agg(row_count(events).alias("count")))
    total = F.sum("count").over(Window.partitionBy())
    return (counts.withColumn("share", F.col("count") / total)
            .orderBy(F.desc("count"), F.asc(col)))


def event_type_breakdown(events: DataFrame) -> DataFrame:
    return breakdown(events, "event_type")


def trigger_source_breakdown(events: DataFrame) -> DataFrame:
    return breakdown(events, "trigger_source")


def recent_daily(daily: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest device-day rows (a top-k, not a full sort)."""
    return (daily.orderBy(F.col("date").desc_nulls_last(), F.col("device_id").asc_nulls_last())
            .limit(n)
            .select("date", "device_id", "device_type", "model", "total_events", "opens",
                    "closes", "failures", "avg_battery_pct", "online_ratio"))


RECENT_EVENT_COLUMNS = ("event_ts", "event_id", "device_id", "device_type", "model",
                        "event_type", "trigger_source", "region")


def recent_events(events: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` newest commands; ties broken by id and then every column."""
    order = [F.col("event_ts").desc_nulls_last(), F.col("event_id").asc_nulls_last()] + [
        F.col(c).asc_nulls_last() for c in RECENT_EVENT_COLUMNS[2:]]
    return events.select(*RECENT_EVENT_COLUMNS).orderBy(*order).limit(n)


def daily_sorted(daily: DataFrame) -> DataFrame:
    """The whole device-day table, newest day first (NULL dates first)."""
    return daily.orderBy(F.col("date").desc_nulls_first())
