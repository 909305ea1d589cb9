"""Staging models: typed, renamed projections of the raw tables.

Staging neither filters nor deduplicates; the quality checks report what it
lets through. Battery NaN becomes NULL here so it cannot spread into means.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.functions import nan_to_null


def stg_access_events(raw_events: DataFrame, *more: str) -> DataFrame:
    """Raw events with ``created_at`` renamed to ``event_ts``, and columns ``more`` as they are."""
    return raw_events.select(
        F.col("event_id").cast("string").alias("event_id"),
        F.col("device_id").cast("bigint").alias("device_id"),
        F.col("user_id").cast("bigint").alias("user_id"),
        F.col("event_type").cast("string").alias("event_type"),
        F.col("trigger_source").cast("string").alias("trigger_source"),
        F.col("created_at").cast("timestamp_ntz").alias("event_ts"),
        F.col("lat").cast("double").alias("lat"),
        F.col("lon").cast("double").alias("lon"), *more,
    )


def stg_devices(raw_devices: DataFrame) -> DataFrame:
    """Raw installation records with typed columns."""
    return raw_devices.select(
        F.col("device_id").cast("bigint").alias("device_id"),
        F.col("household_id").cast("bigint").alias("household_id"),
        F.col("device_type").cast("string").alias("device_type"),
        F.col("model").cast("string").alias("model"),
        F.col("firmware_version").cast("string").alias("firmware_version"),
        F.col("installed_at").cast("timestamp_ntz").alias("installed_at"),
    )


def stg_households(raw_households: DataFrame) -> DataFrame:
    """Raw household lines with typed columns."""
    return raw_households.select(
        F.col("household_id").cast("bigint").alias("household_id"),
        F.col("region").cast("string").alias("region"),
        F.col("timezone").cast("string").alias("timezone"),
    )


def stg_device_health(raw_health: DataFrame) -> DataFrame:
    """Raw health reports with typed metrics; NaN battery becomes NULL."""
    return raw_health.select(
        F.col("device_id").cast("bigint").alias("device_id"),
        F.col("reported_at").cast("timestamp_ntz").alias("reported_at"),
        nan_to_null(F.col("battery_pct").cast("double")).alias("battery_pct"),
        F.col("signal_strength_dbm").cast("double").alias("signal_strength_dbm"),
        F.col("is_online").cast("boolean").alias("is_online"),
    )
