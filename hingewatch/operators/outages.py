"""Devices that are offline at the same time: a regional outage or single faults."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hingewatch.operators.sequences import pair_with_next


def offline_changes(health: DataFrame) -> DataFrame:
    """When each device went offline (``change`` 1) and came back (-1).

    Reports of one device at one time are one, offline if any of them is. A device
    is offline from such a report until its next online one.
    """
    reports = (health.where("device_id is not null and reported_at is not null and is_online is not null")
               .groupBy("device_id", "reported_at").agg(F.min("is_online").alias("online")))
    first = (reports.groupBy("device_id").agg(F.min(F.struct("reported_at", "online")).alias("r"))
             .where("not r.online").select("device_id", F.col("r.reported_at").alias("at"), F.lit(1).alias("change")))
    turns = pair_with_next(reports, "device_id", "reported_at", [], ["reported_at", "online"]).where("online <> next_online")
    return first.unionByName(turns.select(
        "device_id", F.col("next_reported_at").alias("at"), F.when(F.col("next_online"), -1).otherwise(1).alias("change")))


def regional_offline_peaks(health: DataFrame, dim_device: DataFrame, dim_household: DataFrame) -> DataFrame:
    """The most devices of each region that were offline at once, per calendar day,
    and the earliest time of it: midnight if they were offline already.

    Days without an offline device have no row. Days run up to that of the latest
    report. A device belongs to every region its household is listed in. Running
    counts stay within a region's day, and days are joined through their totals.
    """
    regions = (dim_device.select("device_id", "household_id").join(dim_household, "household_id")
               .where("region is not null").select("device_id", "region").distinct())
    used = health.where("device_id is not null and reported_at is not null and is_online is not null")
    last_day = used.agg(F.to_date(F.max("reported_at"))).scalar()
    changes = (offline_changes(health).join(regions, "device_id").groupBy("region", "at").agg(F.sum("change").alias("change"))
               .withColumn("day", F.to_date("at")))
    by_day = Window.partitionBy("region").orderBy("day")
    days = (changes.groupBy("region", "day").agg(F.sum("change").alias("change"))
            .withColumn("after", F.sum("change").over(by_day)).withColumn("until", F.lead("day").over(by_day))
            .select("region", "day", "after", (F.col("after") - F.col("change")).alias("before"),
                    F.coalesce(F.date_sub("until", 1), last_day).alias("until")))
    running = Window.partitionBy("region", "day").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    within = changes.withColumn("so_far", F.sum("change").over(running)).join(days, ["region", "day"]).select(
        "region", "day", "at", (F.col("before") + F.col("so_far")).alias("offline"))
    midnight = F.col("day").cast("timestamp_ntz")
    # What the day before left holds at midnight, unless something changes right then.
    carried = (days.select("region", "day", midnight.alias("at"), F.col("before").alias("offline"))
               .join(changes.select("region", "at"), ["region", "at"], "left_anti"))
    quiet = (days.where("until > day").select("region", F.explode(F.sequence(F.date_add("day", 1), F.col("until"))).alias("day"), "after")
             .select("region", "day", midnight.alias("at"), F.col("after").alias("offline")))
    most = F.max(F.struct("offline", (-F.unix_micros(F.col("at").cast("timestamp"))).alias("early"), "at"))
    return (within.unionByName(carried).unionByName(quiet).where("offline > 0").groupBy("region", "day").agg(most.alias("m"))
            .select("region", "day", F.col("m.offline").alias("peak_offline"), F.col("m.at").alias("peak_at")))
