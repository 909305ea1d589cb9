"""The dashboard job: every answer for one filter selection.

The filtered device-day table is computed once and kept (it feeds eight
answers); the event-grain answers share one small aggregate by event type
and trigger source (counted per device before the dimension join), plus a
top-100 pass, so the large event table is never cached.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.operators import dashboard
from hingewatch.operators.filters import Filters, apply_filters


def fleet_report(daily_wide: DataFrame, events_wide: DataFrame,
                 filters: Filters | None = None,
                 event_counts: DataFrame | None = None) -> dict[str, DataFrame]:
    """All dashboard answers for one selection, by section name.

    ``event_counts`` may give ``events_wide`` pre-counted by day, event type
    and trigger source (a ``rows`` weight per group), which keeps the event
    breakdowns at device grain. The caller should ``unpersist`` the returned
    ``_cached`` frames when done.
    """
    from hingewatch.operators.dashboard import row_count

    daily = apply_filters(daily_wide, filters, "date").persist(StorageLevel.MEMORY_AND_DISK)
    events = apply_filters(events_wide, filters, "event_date")
    counted = events if event_counts is None else apply_filters(event_counts, filters, "event_date")
    mix = (counted.groupBy("event_type", "trigger_source").agg(row_count(counted).alias("_n"))
           .persist(StorageLevel.MEMORY_AND_DISK))
    by_type = mix.groupBy("event_type").agg(F.sum("_n").alias("_n"))
    by_source = mix.groupBy("trigger_source").agg(F.sum("_n").alias("_n"))
    kpis = dashboard.kpi_summary(daily)
    return {
        "kpi_summary": kpis,
        "kpi_labels": dashboard.kpi_labels(kpis),
        "daily_trends": dashboard.daily_trends(daily),
        "failure_rate_by_model": dashboard.failure_rate_by_model(daily),
        "failure_rate_by_firmware": dashboard.failure_rate_by_firmware(daily),
        "battery_by_device_type": dashboard.battery_by_device_type(daily),
        "signal_histogram": dashboard.signal_histogram(daily),
        "event_type_breakdown": _shares(by_type, "event_type"),
        "trigger_source_breakdown": _shares(by_source, "trigger_source"),
        "recent_daily": dashboard.recent_daily(daily),
        "recent_events": dashboard.recent_events(events),
        "_cached": [daily, mix],
    }


def _shares(counts: DataFrame, col: str) -> DataFrame:
    from pyspark.sql import Window

    present = counts.where(F.col(col).isNotNull()).select(col, F.col("_n").alias("count"))
    total = F.sum("count").over(Window.partitionBy())
    return present.withColumn("share", F.col("count") / total).orderBy(F.desc("count"), F.asc(col))


def report_payload(sections: dict[str, DataFrame]) -> DataFrame:
    """One row per section: its row count and its rows as JSON.

    Every section is a small, bounded answer (KPIs, per-value groups, bins,
    days or a top-100), so gathering a section's rows into one value is safe.
    """
    parts = []
    for name, df in sections.items():
        if name.startswith("_"):
            continue
        # Positions follow the section's own sort (ids grow with partition
        # and row order), so sorted sections keep their order in the payload.
        ranked = df.select(F.monotonically_increasing_id().alias("_pos"),
                           F.struct(*df.columns).alias("_row"))
        ordered = F.transform(F.array_sort(F.collect_list(F.struct("_pos", "_row"))),
                              lambda x: x["_row"])
        payload = F.to_json(ordered, {"ignoreNullFields": "false"})
        parts.append(ranked.agg(F.count(F.lit(1)).alias("rows"), payload.alias("payload"))
                     .select(F.lit(name).alias("section"), "rows", "payload"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
