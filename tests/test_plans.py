"""Physical plans: pushed-down filters, pruned columns, no Python or cartesian nodes."""

from __future__ import annotations

import pytest

from hingewatch.plans import queries

BATCH_QUERIES = [
    "dim_device", "fct_access_events", "device_daily_summary", "daily_wide", "events_wide",
    "kpi_summary", "failure_rate_by_model", "signal_histogram", "event_type_breakdown",
    "recent_events", "door_open_intervals", "failure_rate_by_firmware_asof",
    "approx_distinct_users_by_model", "household_activity_summary",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_cartesian_nodes(spark, data_dir, name):
    plan = _plan(getattr(queries, name)(spark, f"{data_dir}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_event_scan_is_pruned_and_filtered(spark, data_dir):
    plan = _plan(queries.failure_rate_by_model(spark, f"{data_dir}/sf0.001"))
    scans = [ln for ln in plan.splitlines() if "raw_access_events" in ln]
    assert scans
    for ln in scans:
        assert "ReadSchema: struct<device_id:bigint,event_type:string,created_at:timestamp_ntz>" in ln
        assert "PushedFilters: [IsNotNull(device_id)]" in ln


def test_filtered_kpis_push_the_date_range_to_the_scan(spark, data_dir):
    plan = _plan(queries.kpi_summary_filtered(spark, f"{data_dir}/sf0.001"))
    health_scans = [ln for ln in plan.splitlines() if "raw_device_health" in ln and "FileScan" in ln]
    assert any("reported_at" in ln and "PushedFilters" in ln and "GreaterThanOrEqual" in ln
               for ln in health_scans)
