"""Queries without an exact answer: sketches within bounds, models on held-out days."""

from __future__ import annotations

import math

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from hingewatch.plans import queries
from hingewatch.plans.models import models


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_active_devices_within_ten_percent(spark, root):
    est = {r.day: r.active_devices_est for r in queries.approx_active_devices_per_day(spark, root).collect()}
    ev = models(spark, root).raw.events.where("device_id is not null and created_at is not null")
    exact = {r.day: r.n for r in ev.groupBy(F.to_date("created_at").alias("day"))
             .agg(F.count_distinct("device_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.1 * exact[d] for d in exact)


def test_distinct_users_within_ten_percent(spark, root):
    m = models(spark, root)
    est = {r.model: r.users_est for r in queries.approx_distinct_users_by_model(spark, root).collect()}
    fact = m.fct_access_events.where("model is not null and user_id is not null")
    exact = {r.model: r.n for r in fact.groupBy("model").agg(F.count_distinct("user_id").alias("n")).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[k] - exact[k]) <= 0.1 * exact[k] for k in exact)


def test_battery_quantiles_close_to_exact_ranks(spark, root):
    m = models(spark, root)
    got = {r.model: r for r in queries.approx_battery_quantiles_by_model(spark, root).collect()}
    vals = (m.daily_wide.where("model is not null and avg_battery_pct is not null")
            .groupBy("model").agg(F.sort_array(F.collect_list("avg_battery_pct")).alias("v")).collect())
    assert set(got) == {r.model for r in vals}
    for r in vals:
        v, n = r.v, len(r.v)
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            exact = v[max(0, math.ceil(q * n) - 1)]
            assert abs(got[r.model][col] - exact) <= 0.02 * abs(exact) + 1e-9


def test_failure_risk_ranks_held_out_days(spark, root):
    m = models(spark, root)
    risk = queries.failure_risk_model(spark, root)
    labels = (m.device_daily_summary
              .where("device_id is not null and date is not null")
              .where("to_date(date) between date'2026-02-22' and date'2026-02-28'")
              .select("device_id", "date", (F.col("failures") > 0).cast("double").alias("label")))
    joined = risk.join(labels, ["device_id", "date"], "inner")
    assert risk.count() == labels.count() == joined.count()
    assert risk.where("risk < 0 or risk > 1").count() == 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk", labelCol="label").evaluate(joined)
    assert auc >= 0.60


def test_battery_forecast_error_on_held_out_days(spark, root):
    m = models(spark, root)
    fc = queries.battery_level_forecast(spark, root)
    actual = m.daily_health.select("device_id", "date", "avg_battery_pct")
    joined = fc.join(actual, ["device_id", "date"])
    assert joined.count() == fc.count() > 0
    mae = joined.agg(F.avg(F.abs(F.col("predicted_battery_pct") - F.col("avg_battery_pct")))).first()[0]
    assert mae <= 5.0


def test_usage_clusters_cover_every_active_device(spark, root):
    clusters = queries.device_usage_clusters(spark, root)
    devices = models(spark, root).raw.events.where("device_id is not null and created_at is not null")
    assert clusters.count() == devices.select("device_id").distinct().count()
    assert clusters.select("cluster").distinct().count() >= 2
