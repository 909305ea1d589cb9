"""Predictive maintenance and segmentation with Spark's own estimators.

Features are built with window functions over device-day rows (a few dozen
per device), so no device's raw events meet in one task. Models are MLlib
estimators trained on the cluster; nothing is fitted on the driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hingewatch.functions import count_where

TRAIN_START, TRAIN_END = dt.date(2026, 2, 1), dt.date(2026, 2, 21)
SCORE_START, SCORE_END = dt.date(2026, 2, 22), dt.date(2026, 2, 28)


def _prior(days: int | None = None):
    """Rows strictly before the current device-day (optionally only the last ``days``)."""
    start = Window.unboundedPreceding if days is None else -days
    return Window.partitionBy("device_id").orderBy("date").rowsBetween(start, -1)


def failure_risk_features(summary: DataFrame, health_days: DataFrame,
                          dim_dev: DataFrame, fleet_rate: float) -> DataFrame:
    """Per device-day, features from that device's earlier days only.
    ``fleet_rate``, the fleet's share of failed commands, smooths them.

    Prior failure share (smoothed towards a 7% prior for devices with few
    earlier commands),
    prior mean daily commands, share of prior days with a failure, recent
    means over the last week, the latest earlier battery and signal, and the
    device's model and type as indicators.
    """
    days = (summary.where(F.col("device_id").isNotNull() & F.col("date").isNotNull())
            .select("device_id", "date", "total_events", "failures"))
    hd = health_days.where(F.col("device_id").isNotNull() & F.col("date").isNotNull()).select(
        "device_id", F.col("date").alias("hdate"), "avg_battery_pct", "avg_signal_strength_dbm")
    w_all, w_week = _prior(), _prior(7)
    feats = days.select(
        "device_id", "date", "total_events", "failures",
        F.sum("failures").over(w_all).alias("prior_failures"),
        F.sum("total_events").over(w_all).alias("prior_events"),
        F.count(F.lit(1)).over(w_all).alias("prior_days"),
        F.avg(F.when(F.col("failures") > 0, 1.0).otherwise(0.0)).over(w_all).alias("prior_fail_day_share"),
        F.avg("total_events").over(w_week).alias("week_mean_events"),
        F.sum("failures").over(w_week).alias("week_failures"),
        F.sum("total_events").over(w_week).alias("week_events"))
    # Latest health summary strictly before the day: device-days and health
    # days merged into one time line per device; on equal dates the device-day
    # sorts first, so the running "last non-NULL" sees only earlier health.
    line = (days.select("device_id", "date", F.lit(0).alias("_kind"),
                        F.lit(None).cast("double").alias("_b"), F.lit(None).cast("double").alias("_s"))
            .unionByName(hd.select("device_id", F.col("hdate").alias("date"), F.lit(1).alias("_kind"),
                                   F.col("avg_battery_pct").alias("_b"),
                                   F.col("avg_signal_strength_dbm").alias("_s"))))
    upto = Window.partitionBy("device_id").orderBy("date", "_kind").rowsBetween(
        Window.unboundedPreceding, -1)
    latest_health = (line.select("device_id", "date", "_kind",
                                 F.struct(F.last("_b", ignorenulls=True).over(upto).alias("avg_battery_pct"),
                                          F.last("_s", ignorenulls=True).over(upto)
                                          .alias("avg_signal_strength_dbm")).alias("_h"))
                     .where(F.col("_kind") == 0).drop("_kind"))
    attrs = dim_dev.select("device_id", "model", "device_type")
    # Pseudo-commands and prior failure share used to smooth sparse histories.
    smooth = 20.0
    out = (feats.join(latest_health, ["device_id", "date"], "left")
           .join(attrs, "device_id", "left")
           .select(
               "device_id", "date",
               (F.col("failures") > 0).cast("double").alias("label"),
               ((F.coalesce("prior_failures", F.lit(0)) + F.lit(smooth * fleet_rate))
                / (F.coalesce("prior_events", F.lit(0)) + F.lit(smooth))).alias("f_rate"),
               F.log1p(F.coalesce(F.col("prior_events") / F.col("prior_days"), F.lit(0.0)))
                .alias("f_log_mean_events"),
               F.coalesce("prior_fail_day_share", F.lit(0.0)).alias("f_fail_day_share"),
               F.log1p(F.coalesce("week_mean_events", F.lit(0.0))).alias("f_log_week_events"),
               ((F.coalesce("week_failures", F.lit(0)) + F.lit(smooth * fleet_rate))
                / (F.coalesce("week_events", F.lit(0)) + F.lit(smooth))).alias("f_week_rate"),
               F.log1p(F.coalesce("prior_days", F.lit(0)).cast("double")).alias("f_log_days"),
               F.coalesce(F.col("_h.avg_battery_pct"), F.lit(70.0)).alias("f_battery"),
               F.coalesce(F.col("_h.avg_signal_strength_dbm"), F.lit(-70.0)).alias("f_signal"),
               (F.col("model") == "GATE-10").cast("double").alias("f_gate_model"),
               (F.col("device_type") == "gate").cast("double").alias("f_gate_type"))
           .na.fill(0.0, ["f_gate_model", "f_gate_type"]))
    return out


FEATURES = ["f_rate", "f_log_mean_events", "f_fail_day_share", "f_log_week_events", "f_week_rate",
            "f_log_days", "f_battery", "f_signal", "f_gate_model", "f_gate_type"]


def failure_risk_model(summary: DataFrame, health_days: DataFrame, dim_dev: DataFrame,
                       train_start: dt.date = TRAIN_START, train_end: dt.date = TRAIN_END,
                       score_start: dt.date = SCORE_START, score_end: dt.date = SCORE_END) -> DataFrame:
    """Risk in [0, 1] of at least one failed command, for each device-day to score.

    A logistic regression is trained on device-days from ``train_start`` to
    ``train_end`` (nothing earlier is used) and applied to the device-days from ``score_start`` to ``score_end``.
    """
    day = F.to_date("date")
    summary, health_days = (t.where(day >= F.lit(train_start)) for t in (summary, health_days))
    known = summary.where(day <= F.lit(train_end)).agg(F.sum("failures") / F.sum("total_events")).first()[0]
    feats = failure_risk_features(summary, health_days, dim_dev, known or 0.0)
    train = feats.where(day <= F.lit(train_end))
    score = feats.where((day >= F.lit(score_start)) & (day <= F.lit(score_end)))
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        LogisticRegression(featuresCol="features", labelCol="label", regParam=0.01, maxIter=50),
    ])
    model = pipe.fit(train)
    scored = model.transform(score)
    return scored.select("device_id", "date",
                         vector_to_array("probability")[1].alias("risk"))


def battery_level_forecast(health_days: DataFrame, train_start: dt.date = TRAIN_START,
                           train_end: dt.date = TRAIN_END, score_start: dt.date = SCORE_START,
                           score_end: dt.date = SCORE_END, min_days: int = 5,
                           half_life_days: float = 4.0) -> DataFrame:
    """Forecast daily battery for the scoring days from earlier readings.

    Qualifying devices have ``min_days`` or more training days. Each gets a
    least-squares line through all its training days, extrapolated to the days
    to score and clipped to 0..100. A day counts half as much as one
    ``half_life_days`` later, as recent days follow a replaced battery or a
    changed drain rate. Rows are the device's days with
    a reading in the scoring window.
    """
    pts = (health_days.where(F.col("device_id").isNotNull() & F.col("date").isNotNull()
                             & F.col("avg_battery_pct").isNotNull())
           .withColumn("x", F.datediff(F.to_date("date"), F.lit(train_end)).cast("double")))
    day = F.to_date("date")
    train = pts.where((day >= F.lit(train_start)) & (day <= F.lit(train_end)))
    qualified = train.groupBy("device_id").agg(F.count(F.lit(1)).alias("n")).where(
        F.col("n") >= min_days).select("device_id")
    w, x, y = F.pow(F.lit(2.0), F.col("x") / half_life_days), F.col("x"), F.col("avg_battery_pct")
    sums = train.groupBy("device_id").agg(
        F.sum(w).alias("w"), F.sum(w * x).alias("wx"), F.sum(w * y).alias("wy"),
        F.sum(w * x * x).alias("wxx"), F.sum(w * x * y).alias("wxy"))
    spread = F.col("w") * F.col("wxx") - F.col("wx") * F.col("wx")
    slope = F.when(spread > 1e-9, (F.col("w") * F.col("wxy") - F.col("wx") * F.col("wy")) / spread).otherwise(0.0)
    fit = sums.select("device_id", slope.alias("slope"), (F.col("wx") / F.col("w")).alias("mx"),
                      (F.col("wy") / F.col("w")).alias("my"))
    targets = pts.where((day >= F.lit(score_start)) & (day <= F.lit(score_end)))
    pred = F.col("my") + F.col("slope") * (F.col("x") - F.col("mx"))
    return (targets.join(qualified, "device_id").join(fit, "device_id")
            .select("device_id", "date",
                    F.least(F.lit(100.0), F.greatest(F.lit(0.0), pred)).alias("predicted_battery_pct")))


def device_usage_clusters(events: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Usage profile of each device from its hour-of-day mix, volume and failure share.

    Per-device features come from one aggregation by (device, hour) (combined
    map-side, so a busy device costs no more than a quiet one), pivoted to 24
    hourly shares; k-means on standardised features assigns the profiles.
    """
    ev = events.where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull())
    by_hour = (ev.groupBy("device_id", F.hour("created_at").alias("hour"))
               .agg(F.count(F.lit(1)).alias("n"),
                    count_where(F.col("event_type") == "command_failed").alias("f")))
    hours = list(range(24))
    wide = by_hour.groupBy("device_id").pivot("hour", hours).agg(F.sum("n")).na.fill(0)
    totals = by_hour.groupBy("device_id").agg(F.sum("n").alias("events"), F.sum("f").alias("failures"))
    feats = wide.join(totals, "device_id")
    share_cols = [(F.col(str(h)) / F.col("events")).alias(f"h{h:02d}") for h in hours]
    feats = feats.select("device_id", "events", "failures", *share_cols,
                         F.log1p("events").alias("log_events"),
                         (F.col("failures") / F.col("events")).alias("failure_share"))
    cols = [f"h{h:02d}" for h in hours] + ["log_events", "failure_share"]
    pipe = Pipeline(stages=[
        VectorAssembler(inputCols=cols, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features", withMean=True),
        KMeans(featuresCol="features", predictionCol="cluster", k=k, seed=seed),
    ])
    model = pipe.fit(feats)
    peak = F.array_position(F.array(*[F.col(f"h{h:02d}") for h in hours]),
                            F.array_max(F.array(*[F.col(f"h{h:02d}") for h in hours]))) - 1
    return (model.transform(feats)
            .select("device_id", F.col("cluster").cast("int").alias("cluster"),
                    F.col("events").cast("bigint").alias("events"), "failure_share",
                    peak.cast("int").alias("peak_hour")))
