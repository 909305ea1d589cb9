"""Whole jobs: reload idempotence, CSV round trips and dimension merges."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from hingewatch.operators import dimensions
from hingewatch.plans import refresh
from hingewatch.session import new_run_dir
from hingewatch.sources.tables import load_raw, read_table
from tests.compare import as_multiset


def _snapshot(spark, wh):
    return {name: as_multiset(refresh.read_mart(spark, wh, name).collect())
            for name in ("dim_household", "dim_device", "fct_access_events", "fct_device_daily_summary")}


def test_full_refresh_twice_equals_once(spark, data_dir):
    wh = refresh.Warehouse(new_run_dir(spark, "test-refresh"))
    raw = load_raw(spark, f"{data_dir}/sf0.001")
    first = refresh.full_refresh(spark, raw, wh, fail_on_violations=False)
    snap = _snapshot(spark, wh)
    second = refresh.full_refresh(spark, raw, wh, fail_on_violations=False)
    assert _snapshot(spark, wh) == snap
    assert first.failed_checks == second.failed_checks > 0
    assert spark.read.parquet(wh.quality_report).count() == 18


def test_dimension_merge_equals_rebuild_and_is_idempotent(spark, data_dir):
    devices = read_table(spark, f"{data_dir}/odd", "raw_devices")
    cut = F.col("installed_at").isNull() | (F.col("installed_at") < F.lit(dt.datetime(2024, 6, 1)))
    path = f"{new_run_dir(spark, 'test-merge')}/dim_device"
    refresh.store_device_dimension(dimensions.dim_device_with_time(devices.where(cut)), path, buckets=8)
    refresh.merge_device_dimension_table(spark, path, devices.where(~cut), buckets=8)
    once = as_multiset(spark.read.parquet(path).select(*dimensions.DIM_DEVICE_COLUMNS).collect())
    refresh.merge_device_dimension_table(spark, path, devices.where(~cut), buckets=8)
    twice = as_multiset(spark.read.parquet(path).select(*dimensions.DIM_DEVICE_COLUMNS).collect())
    assert once == twice == as_multiset(dimensions.dim_device(devices).collect())
