"""What a firmware release did to the devices that received it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hingewatch.functions import safe_percent

WINDOW_DAYS = 7


def firmware_upgrades(history: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Each change of a device's firmware: when it was (``at``), between which
    versions, and from when to when the device's events tell of it: ``days``
    before and after, as long as the device stayed as it was.

    ``history`` has the validity intervals of ``device_history_scd2``. Windows span
    one device's installation records.
    """
    lasting = history.where("valid_to is null or valid_to <> valid_from")
    device = Window.partitionBy("device_id").orderBy("valid_from")
    week = F.make_dt_interval(F.lit(days))
    return (lasting.select("device_id", F.col("valid_from").alias("at"), F.col("firmware_version").alias("to_version"),
                           F.lag("firmware_version").over(device).alias("from_version"),
                           F.lag("valid_from").over(device).alias("before"), "valid_to")
            .where("from_version <> to_version")
            .select("device_id", "at", "from_version", "to_version",
                    F.greatest("before", F.col("at") - week).alias("since"),
                    F.least("valid_to", F.col("at") + week).alias("until")))


def firmware_upgrade_impact(events: DataFrame, history: DataFrame, days: int = WINDOW_DAYS) -> DataFrame:
    """Failure rates before and after each kind of upgrade, over the upgrades with
    events on both sides. Repeated events count each time.

    An upgrade is joined to the calendar days around it, so a busy device's events
    only meet the upgrades close to them.
    """
    upgrades = firmware_upgrades(history, days)
    nearby = upgrades.withColumn("day", F.explode(F.sequence(F.to_date("since"), F.to_date("until"))))
    used = events.where("device_id is not null and created_at is not null").select(
        "device_id", F.to_date("created_at").alias("day"), "created_at", (F.col("event_type") == "command_failed").alias("failed"))
    after = F.col("created_at") >= F.col("at")
    sides = (used.join(nearby, ["device_id", "day"]).where("created_at >= since and created_at < until")
             .groupBy("device_id", "at", "from_version", "to_version")
             .agg(F.count_if(~after).alias("events_before"), F.count_if(~after & F.col("failed")).alias("failures_before"),
                  F.count_if(after).alias("events_after"), F.count_if(after & F.col("failed")).alias("failures_after")))
    counts = ("events_before", "failures_before", "events_after", "failures_after")
    return (sides.where("events_before > 0 and events_after > 0").groupBy("from_version", "to_version")
            .agg(F.count("*").alias("upgrades"), *[F.sum(c).alias(c) for c in counts])
            .select("from_version", "to_version", "upgrades",
                    "events_before", "failures_before", safe_percent("failures_before", "events_before").alias("rate_before"),
                    "events_after", "failures_after", safe_percent("failures_after", "events_after").alias("rate_after")))
