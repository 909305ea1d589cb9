"""Fleet insights beyond the dashboard: usage, reliability, batteries, outliers.

Each function reads the models (summary, wide tables, fact or raw tables)
and is expressed with Spark's own aggregates and windows. Per-device windows
run over device-day rows (a few hundred per device); event-level sequences
go through the skew-safe pairing in ``sequences``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hingewatch.functions import count_where, safe_percent, seconds_between
from hingewatch.operators.dashboard import failed_count, failure_rate_by, kpi_measures, row_count
from hingewatch.operators.sequences import pair_with_next
from hingewatch.operators.staging import stg_access_events

PERIOD_START = dt.date(2026, 2, 1)


def model_firmware_failure_matrix(daily: DataFrame) -> DataFrame:
    """Failure rate for every (model, firmware) pair."""
    return failure_rate_by(daily, "model", "firmware_version")


def household_activity_summary(fact: DataFrame) -> DataFrame:
    """Per household: active devices, commands, failures and the latest command."""
    return (fact.where(F.col("household_key").isNotNull())
            .groupBy("household_id")
            .agg(F.count_distinct("device_id").alias("active_devices"),
                 F.count(F.lit(1)).alias("events"),
                 count_where(F.col("event_type") == "command_failed").alias("failures"),
                 F.max("event_ts").alias("last_event_ts")))


def household_activity_from_raw(raw_events: DataFrame, dim_dev: DataFrame,
                                dim_hh: DataFrame) -> DataFrame:
    """``household_activity_summary`` without building the event fact.

    Events are counted per device first; a household listed k times turns
    each of its devices' events into k fact rows, so counts scale by k while
    the set of active devices and the latest time do not.
    """
    from hingewatch.operators.dimensions import fact_multiplicity
    from hingewatch.operators.staging import stg_access_events

    per_device = (stg_access_events(raw_events).where(F.col("device_id").isNotNull())
                  .groupBy("device_id")
                  .agg(F.count(F.lit(1)).alias("_n"),
                       count_where(F.col("event_type") == "command_failed").alias("_f"),
                       F.max("event_ts").alias("_last")))
    listed = dim_hh.select("household_id").where(F.col("household_id").isNotNull()).distinct()
    homes = (dim_dev.select("device_id", "household_id").join(listed, "household_id", "inner")
             .join(fact_multiplicity(dim_dev, dim_hh), "device_id"))
    k = F.col("fact_rows")
    return (per_device.join(homes, "device_id", "inner")
            .groupBy("household_id")
            .agg(F.count(F.lit(1)).alias("active_devices"),
                 F.sum(F.col("_n") * k).cast("bigint").alias("events"),
                 F.sum(F.col("_f") * k).cast("bigint").alias("failures"),
                 F.max("_last").alias("last_event_ts")))


def region_daily_kpis(daily: DataFrame) -> DataFrame:
    """The headline KPIs per region and day."""
    return (daily.where(F.col("region").isNotNull() & F.col("date").isNotNull())
            .groupBy("region", "date").agg(*kpi_measures()))


def hourly_usage_profile(events: DataFrame) -> DataFrame:
    """Commands and failures by hour of day for each device type."""
    hour = F.col("hour") if "hour" in events.columns else F.hour("event_ts").alias("hour")
    present = events.where(F.col("device_type").isNotNull() & F.col("hour").isNotNull()) \
        if "hour" in events.columns else \
        events.where(F.col("device_type").isNotNull() & F.col("event_ts").isNotNull())
    return (present.groupBy("device_type", hour)
            .agg(row_count(present).alias("events"), failed_count(present).alias("failures")))


def top_failing_devices(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` devices with the most failed commands (a top-k report)."""
    per_device = (summary.where(F.col("device_id").isNotNull())
                  .groupBy("device_id")
                  .agg(F.sum("failures").cast("bigint").alias("failures"),
                       F.sum("total_events").cast("bigint").alias("total_events")))
    top = per_device.orderBy(F.desc("failures"), F.asc("device_id")).limit(n)
    w = Window.orderBy(F.desc("failures"), F.asc("device_id"))
    return top.select(F.row_number().over(w).alias("rank"), "device_id", "failures",
                      "total_events",
                      safe_percent("failures", "total_events").alias("failure_rate"))


def low_battery_devices(health_days: DataFrame, threshold: float = 20.0) -> DataFrame:
    """Devices whose latest day with battery readings averaged below ``threshold``."""
    latest = (health_days.where(F.col("device_id").isNotNull() & F.col("date").isNotNull()
                                & F.col("avg_battery_pct").isNotNull())
              .groupBy("device_id")
              .agg(F.max_by(F.struct("date", "avg_battery_pct"), "date").alias("_last")))
    return (latest.select("device_id", "_last.date", "_last.avg_battery_pct")
            .where(F.col("avg_battery_pct") < threshold))


def silent_devices(dim_dev: DataFrame, raw_events: DataFrame,
                   start: dt.date = dt.date(2026, 2, 22), end: dt.date = dt.date(2026, 2, 28)) -> DataFrame:
    """Devices with no command from ``start`` to ``end``, with their last command time."""
    day = F.to_date("created_at")
    in_window = (day >= F.lit(start)) & (day <= F.lit(end))
    per_device = (raw_events.where(F.col("device_id").isNotNull())
                  .groupBy("device_id")
                  .agg(F.max("created_at").alias("last_event_ts"),
                       count_where(in_window).alias("_recent")))
    return (dim_dev.select("device_id").join(per_device, "device_id", "left")
            .where(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
            .select("device_id", "last_event_ts"))


def door_open_intervals(raw_events: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Each open command paired with the device's next command when that is a close."""
    # Few rows repeat, so they are spread before repeats are looked for. Otherwise each
    # task would first hold nearly all rows of the file it reads.
    cand = (raw_events.select("event_id", "device_id", "event_type", "created_at")
            .where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull()
                   & F.col("event_type").isin("open", "close"))
            .repartition("device_id", "created_at").distinct())
    kw = {} if slice_rows is None else {"slice_rows": slice_rows}
    paired = pair_with_next(cand, "device_id", "created_at", ["event_id"],
                            ["event_type", "created_at"], **kw)
    return (paired.where((F.col("event_type") == "open") & (F.col("next_event_type") == "close"))
            .select("device_id", F.col("created_at").alias("opened_at"),
                    F.col("next_created_at").alias("closed_at"),
                    seconds_between("next_created_at", "created_at").alias("open_seconds")))


def anomalous_device_days(summary: DataFrame, min_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Device-days with more than ``sigmas`` standard deviations above the
    device's own mean daily commands (devices with at least ``min_days`` days)."""
    days = summary.where(F.col("device_id").isNotNull() & F.col("date").isNotNull())
    stats = (days.groupBy("device_id")
             .agg(F.count(F.lit(1)).alias("_days"),
                  F.avg("total_events").alias("mean_events"),
                  F.stddev_samp("total_events").alias("std_events"))
             .where(F.col("_days") >= min_days))
    return (days.join(stats, "device_id", "inner")
            .where(F.col("total_events") > F.col("mean_events") + F.lit(sigmas) * F.col("std_events"))
            .select("device_id", "date", "total_events", "mean_events", "std_events"))


def battery_drain_trend(health_days: DataFrame, min_days: int = 5,
                        origin: dt.date = PERIOD_START) -> DataFrame:
    """Least-squares line of daily mean battery against day number, per device."""
    pts = (health_days.where(F.col("device_id").isNotNull() & F.col("date").isNotNull()
                             & F.col("avg_battery_pct").isNotNull())
           .select("device_id", "date",
                   F.datediff(F.to_date("date"), F.lit(origin)).cast("double").alias("x"),
                   F.col("avg_battery_pct").alias("y")))
    fit = (pts.groupBy("device_id")
           .agg(F.count(F.lit(1)).alias("days"),
                F.regr_slope("y", "x").alias("slope"),
                F.regr_intercept("y", "x").alias("intercept"),
                F.max("date").alias("last_date"))
           .where(F.col("days") >= min_days))
    return fit.select("device_id", "days", "slope", "intercept", "last_date")


def weak_signal_failure_correlation(summary: DataFrame) -> DataFrame:
    """Pearson correlation of daily mean signal with the daily failure share."""
    rows = summary.where(F.col("device_id").isNotNull() & F.col("date").isNotNull()
                         & F.col("avg_signal_strength_dbm").isNotNull())
    x = F.col("avg_signal_strength_dbm")
    y = F.col("failures") / F.col("total_events")
    defined = (F.count(F.lit(1)) >= 2) & (F.var_pop(x) > 0) & (F.var_pop(y) > 0)
    return rows.agg(F.count(F.lit(1)).alias("pairs"),
                    F.when(defined, F.corr(x, y)).alias("pearson"))


def approx_active_devices_per_day(raw_events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct devices per day (HyperLogLog++, relative error ``rsd``)."""
    return (raw_events.where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull())
            .groupBy(F.to_date("created_at").alias("day"))
            .agg(F.approx_count_distinct("device_id", rsd).cast("double").alias("active_devices_est")))


def approx_battery_quantiles_by_model(daily: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentile of device-day battery per model."""
    q = F.percentile_approx("avg_battery_pct", [0.1, 0.5, 0.9], accuracy)
    return (daily.where(F.col("model").isNotNull() & F.col("avg_battery_pct").isNotNull())
            .groupBy("model").agg(q.alias("_q"))
            .select("model", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90")))


def approx_distinct_users_by_model(raw_events: DataFrame, dim_dev: DataFrame,
                                   lg_k: int = 12) -> DataFrame:
    """Estimated distinct users per current device model.

    Users are sketched per device first (HLL sketches merge exactly), so the
    join to the device dimension moves one sketch per device rather than
    every event; repeated household listings cannot change a distinct count.
    """
    per_device = (stg_access_events(raw_events)
                  .where(F.col("device_id").isNotNull() & F.col("user_id").isNotNull())
                  .groupBy("device_id").agg(F.hll_sketch_agg("user_id", lg_k).alias("_sk")))
    return (per_device.join(dim_dev.select("device_id", "model").where(F.col("model").isNotNull()),
                            "device_id", "inner")
            .groupBy("model").agg(F.hll_union_agg("_sk").alias("_sk"))
            .select("model", F.hll_sketch_estimate("_sk").cast("double").alias("users_est")))


def failure_rate_by_firmware_asof(raw_events: DataFrame, history: DataFrame) -> DataFrame:
    """Failure rate per firmware actually installed when each command happened.

    Events are first counted per (device, timestamp) and then matched to the
    history interval covering that time: an equi-join on device with a range
    condition over the device's few validity intervals. Ties of ``valid_from``
    resolve to the interval that stays valid (the last of the tie).
    """
    counts = (raw_events.where(F.col("device_id").isNotNull() & F.col("created_at").isNotNull())
              .groupBy("device_id", "created_at")
              .agg(F.count(F.lit(1)).alias("_n"),
                   count_where(F.col("event_type") == "command_failed").alias("_f")))
    iv = history.select(F.col("device_id").alias("_d"), "firmware_version", "valid_from",
                        "valid_to")
    # The last interval of a tie of equal valid_from has valid_to > valid_from
    # or NULL; earlier members of a tie are empty intervals and never match.
    cond = ((F.col("device_id") == F.col("_d")) & (F.col("valid_from") <= F.col("created_at"))
            & (F.col("valid_to").isNull() | (F.col("created_at") < F.col("valid_to"))))
    matched = counts.join(iv, cond, "inner")
    f = F.sum("_f").cast("bigint")
    n = F.sum("_n").cast("bigint")
    return (matched.where(F.col("firmware_version").isNotNull())
            .groupBy("firmware_version").agg(f.alias("failures"), n.alias("total_events"))
            .withColumn("failure_rate", safe_percent("failures", "total_events")))


def trigger_failure_rates(raw_events: DataFrame, dim_dev: DataFrame) -> DataFrame:
    """Failure rate per trigger source and device type: do app, keypad or
    scheduled commands fail more often, and on which kind of device? Each event
    counts once, however often its household is listed."""
    counts = (raw_events.where(F.col("trigger_source").isNotNull()).groupBy("device_id", "trigger_source")
              .agg(F.count(F.lit(1)).alias("_n"), F.count_if(F.col("event_type") == "command_failed").alias("_f")))
    kinds = dim_dev.where(F.col("device_type").isNotNull()).select("device_id", "device_type")
    return (counts.join(kinds, "device_id").groupBy("trigger_source", "device_type")
            .agg(F.sum("_f").alias("failures"), F.sum("_n").alias("total_events"))
            .withColumn("failure_rate", safe_percent("failures", "total_events")))


def failure_streaks(summary: DataFrame) -> DataFrame:
    """Each device's longest run of consecutive days with a failed command.

    Gaps-and-islands over the device's failing days: day number minus the
    day's rank is constant along a run. Ties go to the earliest run. Windows
    span one device's days, not its events.
    """
    failing = (summary.where(F.col("device_id").isNotNull() & F.col("date").isNotNull()
                             & (F.col("failures") > 0))
               .select("device_id", F.to_date("date").alias("day"))
               .distinct())
    w = Window.partitionBy("device_id").orderBy("day")
    islands = failing.withColumn(
        "_island", F.date_sub(F.col("day"), F.row_number().over(w)))
    runs = (islands.groupBy("device_id", "_island")
            .agg(F.count(F.lit(1)).alias("days"), F.min("day").alias("start"), F.max("day").alias("end")))
    best = runs.groupBy("device_id").agg(
        F.max_by(F.struct("days", "start", "end"),
                 F.struct(F.col("days"), F.datediff(F.lit("2100-01-01"), F.col("start")))).alias("_b"))
    return best.select("device_id", F.col("_b.days").cast("bigint").alias("longest_streak_days"),
                       F.col("_b.start").alias("streak_start"), F.col("_b.end").alias("streak_end"))


def firmware_adoption(dim_dev: DataFrame) -> DataFrame:
    """Share of each model's current devices on each firmware version.

    Counted from the device dimension (one row per device); the per-model
    total is a window over the grouped counts, one row per version.
    """
    counts = (dim_dev.where(F.col("model").isNotNull() & F.col("firmware_version").isNotNull())
              .groupBy("model", "firmware_version").agg(F.count(F.lit(1)).alias("devices")))
    per_model = F.sum("devices").over(Window.partitionBy("model"))
    return counts.withColumn("share", F.col("devices") / per_model)


EARTH_RADIUS_KM = 6371
FASTEST_KMH = 900


def implausible_user_travel(raw_events: DataFrame) -> DataFrame:
    """Consecutive places of one person that are too far apart for the time between.

    A shared or stolen account shows as travel faster than an airliner. Places
    are compared once each, in order of time. Latitude and longitude 0 stand for
    an unknown place and are left out.
    """
    where = ["lat", "lon"]
    points = (raw_events.select("user_id", "created_at", *where).dropna()
              .where(~((F.col("lat") == 0) & (F.col("lon") == 0))).distinct())
    moves = pair_with_next(points, "user_id", "created_at", where, ["created_at", *where])
    lat, to_lat = F.radians("lat"), F.radians("next_lat")
    chord = (F.pow(F.sin((to_lat - lat) / 2), F.lit(2)) + F.cos(lat) * F.cos(to_lat)
             * F.pow(F.sin((F.radians("next_lon") - F.radians("lon")) / 2), F.lit(2)))
    return (moves.select(
        "user_id", F.col("created_at").alias("from_ts"), F.col("lat").alias("from_lat"), F.col("lon").alias("from_lon"),
        F.col("next_created_at").alias("to_ts"), F.col("next_lat").alias("to_lat"), F.col("next_lon").alias("to_lon"),
        (2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(chord, F.lit(1.0))))).alias("km"),
        seconds_between("next_created_at", "created_at").alias("seconds"))
        .where(F.col("km") * 3600 > FASTEST_KMH * F.col("seconds")))
