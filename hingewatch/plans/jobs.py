"""Named queries that run whole jobs: refreshes, exports, publishing, views."""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingewatch import schemas
from hingewatch.operators import cleaning
from hingewatch.operators.filters import Filters
from hingewatch.plans import erasure, refresh
from hingewatch.plans.models import models
from hingewatch.plans.report import fleet_report as build_fleet_report, report_payload
from hingewatch.session import configure, new_run_dir
from hingewatch.sources.csv import csv_export as write_csv, csv_ingest
from hingewatch.sources.messages import keyed_messages, publish, table_stream
from hingewatch.sources.tables import load_raw, read_table
from hingewatch.streaming import ingest

SUMMARY = "fct_device_daily_summary"


def _warehouse(spark: SparkSession, job: str) -> refresh.Warehouse:
    configure(spark)
    return refresh.Warehouse(new_run_dir(spark, job))


def full_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Run the nightly refresh into a new warehouse; return the published summary.

    The checks' outcome is in the warehouse's quality report (violations are
    reported there rather than raised here).
    """
    wh = _warehouse(spark, "full-refresh")
    refresh.full_refresh(spark, load_raw(spark, root), wh, fail_on_violations=False)
    return refresh.read_mart(spark, wh, SUMMARY).select(*schemas.DAILY_SUMMARY_COLUMNS)


def _streamed_warehouse(spark: SparkSession, root: str) -> refresh.Warehouse:
    """Full refresh of the batch tables, then the topics applied incrementally."""
    wh = _warehouse(spark, "incremental-refresh")
    refresh.full_refresh(spark, load_raw(spark, root), wh, fail_on_violations=False)
    refresh.stream_refresh(spark, table_stream(spark, root), wh)
    return wh


def incremental_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The device-day summary after the topics were applied incrementally."""
    return refresh.read_mart(spark, _streamed_warehouse(spark, root), SUMMARY).select(*schemas.DAILY_SUMMARY_COLUMNS)


def incremental_event_fact(spark: SparkSession, root: str) -> DataFrame:
    """The event fact after the topics were applied incrementally."""
    return refresh.read_mart(spark, _streamed_warehouse(spark, root), "fct_access_events")


def incremental_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """The quality report after the topics were applied incrementally."""
    return spark.read.parquet(_streamed_warehouse(spark, root).quality_report)


def stream_device_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Device-day summary maintained from the two topics alone, per micro-batch."""
    wh = _warehouse(spark, "stream-summary")
    refresh.stream_refresh(spark, table_stream(spark, root), wh, with_batch=False)
    path = wh.mart(SUMMARY)
    try:
        return refresh.read_mart(spark, wh, SUMMARY).select(*schemas.DAILY_SUMMARY_COLUMNS)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        empty = spark.createDataFrame([], "device_id bigint, date timestamp_ntz, total_events bigint, "
                                          "opens bigint, closes bigint, failures bigint, "
                                          "avg_battery_pct double, avg_signal_strength_dbm double, "
                                          "online_ratio double")
        empty.write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)


def clean_access_events(spark: SparkSession, root: str) -> DataFrame:
    """Clean the raw events into a new warehouse; return what passed the checks.
    The other rows are stored beside it, with their reasons."""
    wh = _warehouse(spark, "clean-events")
    raw = load_raw(spark, root)
    clean, refused = cleaning.clean_access_events(raw.events, raw.devices)
    refused.write.parquet(wh.refused("raw_access_events"))
    clean.write.parquet(wh.raw("raw_access_events"))
    return spark.read.parquet(wh.raw("raw_access_events"))


def erase_user_data(spark: SparkSession, root: str) -> DataFrame:
    """Erase the people who asked for it from a new warehouse of loaded and streamed
    events; return its raw events."""
    wh = _warehouse(spark, "erasure")
    ingest.run_ingest(table_stream(spark, root), wh.landing)
    refresh.load_raw_tables(spark, load_raw(spark, root), wh)
    refresh.publish_marts(spark, wh)
    erasure.erase_user_data(spark, wh, read_table(spark, root, "erasure_requests"))
    return refresh.read_all_events(spark, wh)


def csv_export(spark: SparkSession, root: str) -> DataFrame:
    """Export raw health as headered CSV and read it back by header name."""
    folder = f"{new_run_dir(spark, 'csv-export')}/raw_device_health"
    write_csv(read_table(spark, root, "raw_device_health"), folder)
    return csv_ingest(spark, folder, schemas.RAW_DEVICE_HEALTH)


def keyed_publish_events(spark: SparkSession, root: str) -> DataFrame:
    """Publish raw events as keyed JSON messages; return what was published."""
    folder = f"{new_run_dir(spark, 'publish')}/access-events"
    publish(keyed_messages(read_table(spark, root, "raw_access_events")), schemas.EVENTS_TOPIC,
            folder=folder)
    return spark.read.parquet(folder).select(F.col("key").cast("string").alias("key"),
                                             F.col("value").cast("string").alias("value"))


def published_views(spark: SparkSession, root: str) -> DataFrame:
    """Register the eight models as SQL views and count each through SQL."""
    from hingewatch.sources.views import publish_views

    names = publish_views(spark, models(spark, root).published())
    parts = [spark.sql(f"SELECT '{n}' AS model, count(*) AS rows FROM {n}") for n in names]
    return reduce(DataFrame.unionByName, parts)


def fleet_report(spark: SparkSession, root: str, filters: Filters | None = None) -> DataFrame:
    """Every dashboard answer for one selection, one row per section."""
    m = models(spark, root)
    if filters is not None:
        m = m.for_days(filters.start, filters.end)
    counts = m.events_wide_counts(F.to_date("event_ts").alias("event_date"), "event_type",
                                  "trigger_source")
    sections = build_fleet_report(m.daily_wide, m.events_wide, filters, counts)
    path = f"{new_run_dir(spark, 'fleet-report')}/sections"
    try:
        report_payload(sections).write.parquet(path)
    finally:
        for shared in sections["_cached"]:
            shared.unpersist()
    return spark.read.parquet(path)
