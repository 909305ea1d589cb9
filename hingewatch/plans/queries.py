"""Named queries over a warehouse folder of raw tables.

Each function takes a session and the folder holding the raw tables and
returns a lazy DataFrame; nothing runs until the caller acts on it, except
that the quality report is written first and the models are fitted first.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingewatch.operators import dashboard, diagnostics, dimensions, insights, outages, prediction, upgrades
from hingewatch.operators.filters import Filters, apply_filters
from hingewatch.plans.models import models
from hingewatch.session import new_run_dir
from hingewatch.sources.tables import load_raw

# Saved dashboard selections used by the filtered reports.
WEEK_WEST_GDO100 = Filters(start=dt.date(2026, 2, 8), end=dt.date(2026, 2, 14),
                           region="US-West", model="GDO-100")
EAST_GATES = Filters(region="US-East", device_type="gate")
GARAGE_DOORS_WEEK3 = Filters(start=dt.date(2026, 2, 15), end=dt.date(2026, 2, 21),
                             device_type="garage_door")


# Models -------------------------------------------------------------------

def dim_household(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_household


def dim_device(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).dim_device


def fct_access_events(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).fct_access_events


def daily_event_counts(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).daily_event_counts


def daily_health(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).daily_health


def device_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).device_daily_summary


def daily_wide(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).daily_wide


def events_wide(spark: SparkSession, root: str) -> DataFrame:
    return models(spark, root).events_wide


# Dashboard ------------------------------------------------------------------

def date_bounds(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.date_bounds(models(spark, root).daily_wide)


def filter_options(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.filter_options(models(spark, root).daily_wide)


def kpi_summary(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.kpi_summary(models(spark, root).daily_wide)


def _selected_daily(spark: SparkSession, root: str, filters: Filters) -> DataFrame:
    m = models(spark, root).for_days(filters.start, filters.end)
    return apply_filters(m.daily_wide, filters, "date")


def kpi_summary_filtered(spark: SparkSession, root: str) -> DataFrame:
    daily = _selected_daily(spark, root, WEEK_WEST_GDO100)
    return dashboard.kpi_summary(daily)


def kpi_labels(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.kpi_labels(dashboard.kpi_summary(models(spark, root).daily_wide))


def daily_trends(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.daily_trends(models(spark, root).daily_wide)


def daily_trends_filtered(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.daily_trends(apply_filters(models(spark, root).daily_wide, EAST_GATES, "date"))


def failure_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.failure_rate_by_model(models(spark, root).daily_wide)


def failure_rate_by_model_filtered(spark: SparkSession, root: str) -> DataFrame:
    daily = _selected_daily(spark, root, GARAGE_DOORS_WEEK3)
    return dashboard.failure_rate_by_model(daily)


def failure_rate_by_firmware(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.failure_rate_by_firmware(models(spark, root).daily_wide)


def battery_by_device_type(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.battery_by_device_type(models(spark, root).daily_wide)


def signal_histogram(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.signal_histogram(models(spark, root).daily_wide)


def event_type_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.event_type_breakdown(models(spark, root).events_wide_counts("event_type"))


def trigger_source_breakdown(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.trigger_source_breakdown(
        models(spark, root).events_wide_counts("trigger_source"))


def recent_daily(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.recent_daily(models(spark, root).daily_wide)


def recent_events(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.recent_events(models(spark, root).events_wide)


def daily_sorted(spark: SparkSession, root: str) -> DataFrame:
    return dashboard.daily_sorted(models(spark, root).daily_wide)


# Quality and completeness ------------------------------------------------------


def duplicate_event_ids(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.duplicate_event_ids(load_raw(spark, root).events)


def unknown_event_types(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.unknown_event_types(load_raw(spark, root).events)


def mart_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return diagnostics.mart_reconciliation(m.raw.events, m.dim_device, m.dim_household, m.fct_access_events,
                                           m.device_daily_summary, m.daily_wide)


def implausible_user_travel(spark: SparkSession, root: str) -> DataFrame:
    return insights.implausible_user_travel(load_raw(spark, root).events)


def orphan_event_devices(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    return diagnostics.orphan_event_devices(raw.events, raw.devices)


def orphan_event_households(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return diagnostics.orphan_event_households(m.raw.events, m.dim_device, m.raw.households)


def duplicate_households(spark: SparkSession, root: str) -> DataFrame:
    return diagnostics.duplicate_households(load_raw(spark, root).households)


def health_only_days(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return diagnostics.health_only_days(m.raw.health, m.device_daily_summary)


def null_field_counts(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    return diagnostics.null_field_counts({
        "raw_households": raw.households, "raw_devices": raw.devices,
        "raw_access_events": raw.events, "raw_device_health": raw.health})


# Insights -------------------------------------------------------------------

def model_firmware_failure_matrix(spark: SparkSession, root: str) -> DataFrame:
    return insights.model_firmware_failure_matrix(models(spark, root).daily_wide)


def household_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.household_activity_from_raw(m.raw.events, m.dim_device, m.dim_household)


def region_daily_kpis(spark: SparkSession, root: str) -> DataFrame:
    return insights.region_daily_kpis(models(spark, root).daily_wide)


def hourly_usage_profile(spark: SparkSession, root: str) -> DataFrame:
    return insights.hourly_usage_profile(
        models(spark, root).events_wide_counts(F.hour("event_ts").alias("hour")))


def top_failing_devices(spark: SparkSession, root: str) -> DataFrame:
    return insights.top_failing_devices(models(spark, root).device_daily_summary)


def low_battery_devices(spark: SparkSession, root: str) -> DataFrame:
    return insights.low_battery_devices(models(spark, root).daily_health)


def silent_devices(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.silent_devices(m.dim_device, m.raw.events)


def door_open_intervals(spark: SparkSession, root: str) -> DataFrame:
    return insights.door_open_intervals(load_raw(spark, root).events)


def anomalous_device_days(spark: SparkSession, root: str) -> DataFrame:
    return insights.anomalous_device_days(models(spark, root).device_daily_summary)


def battery_drain_trend(spark: SparkSession, root: str) -> DataFrame:
    return insights.battery_drain_trend(models(spark, root).daily_health)


def weak_signal_failure_correlation(spark: SparkSession, root: str) -> DataFrame:
    return insights.weak_signal_failure_correlation(models(spark, root).device_daily_summary)


def approx_active_devices_per_day(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_active_devices_per_day(load_raw(spark, root).events)


def approx_battery_quantiles_by_model(spark: SparkSession, root: str) -> DataFrame:
    return insights.approx_battery_quantiles_by_model(models(spark, root).daily_wide)


def approx_distinct_users_by_model(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.approx_distinct_users_by_model(m.raw.events, m.dim_device)


def device_history_scd2(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.device_history_scd2(load_raw(spark, root).devices)


def regional_offline_peaks(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    m = models(spark, root)
    return outages.regional_offline_peaks(raw.health, m.dim_device, m.dim_household)


def firmware_upgrade_impact(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    return upgrades.firmware_upgrade_impact(raw.events, dimensions.device_history_scd2(raw.devices))


def failure_rate_by_firmware_asof(spark: SparkSession, root: str) -> DataFrame:
    raw = load_raw(spark, root)
    return insights.failure_rate_by_firmware_asof(raw.events,
                                                  dimensions.device_history_scd2(raw.devices))


# Prediction and segmentation --------------------------------------------------

def failure_risk_model(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return prediction.failure_risk_model(m.device_daily_summary, m.daily_health, m.dim_device)


def battery_level_forecast(spark: SparkSession, root: str) -> DataFrame:
    return prediction.battery_level_forecast(models(spark, root).daily_health)


def device_usage_clusters(spark: SparkSession, root: str) -> DataFrame:
    return prediction.device_usage_clusters(load_raw(spark, root).events)


def trigger_failure_rates(spark: SparkSession, root: str) -> DataFrame:
    m = models(spark, root)
    return insights.trigger_failure_rates(m.raw.events, m.dim_device)


def failure_streaks(spark: SparkSession, root: str) -> DataFrame:
    return insights.failure_streaks(models(spark, root).device_daily_summary)


def firmware_adoption(spark: SparkSession, root: str) -> DataFrame:
    return insights.firmware_adoption(models(spark, root).dim_device)
