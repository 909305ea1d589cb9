"""Doors and gates that stay open too long, from the event stream.

Messages may come days late, so an alert can turn out to be wrong. What is kept for
each device and day is therefore enough to judge the days again in any order: the
periods that began and ended that day, and its first and last openings that other
days may bear on. A batch only recomputes the days it touches, from their landed
rows; alerts then follow from a few rows for each device and day.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hingewatch.functions import calendar_date
from hingewatch.schemas import EVENTS_TOPIC
from hingewatch.streaming import decode, ingest

OPEN_MINUTES = 30
DAYS_SCHEMA = ("device_id long, opened_at timestamp_ntz, closed_at timestamp_ntz, settled boolean, latest timestamp_ntz, "
               "day date")


def door_events(events: DataFrame) -> DataFrame:
    """device_id, at and whether a door was opened or closed then; copies are one."""
    used = events.where("device_id is not null and created_at is not null and event_type in ('open', 'close')")
    return (used.groupBy("device_id", F.col("created_at").alias("at"))
            .agg(F.max(F.col("event_type") == "open").alias("opens"), F.max(F.col("event_type") == "close").alias("closes")))


def open_periods(events: DataFrame, *keys: str) -> DataFrame:
    """Periods (opened_at, closed_at) of each group of ``door_events``: from the first
    opening after a close to the next close. opened_at is null for a first close
    with no opening before it, closed_at where no close follows. Only these and
    whole periods are returned, with ``first`` on the period of the first close."""
    later = Window.partitionBy(*keys).orderBy("at").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy(*keys)
    close = F.when(F.col("closes"), F.col("at"))
    ahead = events.select(*keys, "at", "opens", F.min(close).over(later).alias("closed_at"), F.min(close).over(whole).alias("c1"),
                          F.max("at").over(whole).alias("latest"))
    return (ahead.groupBy(*keys, "closed_at", "c1", "latest").agg(F.min(F.when(F.col("opens"), F.col("at"))).alias("opened_at"))
            .withColumn("first", F.coalesce(F.col("closed_at") == F.col("c1"), F.lit(False)))
            .where("opened_at is not null or first").drop("c1"))


def _long_enough(until: Column, minutes: int) -> Column:
    return until >= F.col("opened_at") + F.make_dt_interval(mins=F.lit(minutes))


def summarise_days(events: DataFrame, minutes: int = OPEN_MINUTES) -> DataFrame:
    """What must be kept of each device and day, as rows of DAYS_SCHEMA. ``settled``
    periods are long enough and no other day can change them."""
    days = open_periods(door_events(events).withColumn("day", calendar_date("at")), "device_id", "day")
    settled = F.col("closed_at").isNotNull() & ~F.col("first")
    return (days.withColumn("settled", settled).where(~settled | _long_enough(F.col("closed_at"), minutes))
            .select("device_id", "opened_at", "closed_at", "settled", "latest", "day"))


def doors_left_open(days: DataFrame, minutes: int = OPEN_MINUTES) -> DataFrame:
    """Every period of ``minutes`` or more that a door was open, from the summaries
    of all days. One that hasn't ended counts if the newest event of any device is
    late enough; its closed_at is null."""
    loose = days.where("not settled")
    ends = loose.select("device_id", F.explode(F.array(
        F.struct(F.col("opened_at").alias("at"), F.lit(True).alias("opens"), F.lit(False).alias("closes")),
        F.struct(F.col("closed_at").alias("at"), F.lit(False).alias("opens"), F.lit(True).alias("closes")))).alias("e"))
    events = (ends.select("device_id", "e.*").where("at is not null").groupBy("device_id", "at")
              .agg(F.max("opens").alias("opens"), F.max("closes").alias("closes")))
    newest = days.agg(F.max("latest")).scalar()
    across = open_periods(events, "device_id").where("opened_at is not null").where(
        _long_enough(F.coalesce("closed_at", newest), minutes))
    columns = ["device_id", "opened_at", "closed_at"]
    return days.where("settled").select(*columns).unionByName(across.select(*columns))


class DoorWatch:
    """Keeps the alerts up to date as batches land; for ``ingest.run_ingest``.

    ``folder``/days holds the day summaries and ``folder``/alerts the alerts after
    the last batch, from which those that late messages disproved are gone. A batch
    that runs again gives the same.
    """

    def __init__(self, landing: ingest.Landing, folder: str, minutes: int = OPEN_MINUTES) -> None:
        self.landing, self.days, self.alerts, self.minutes = landing, f"{folder}/days", f"{folder}/alerts", minutes

    def __call__(self, spark: SparkSession, batch_id: int, decoded: DataFrame) -> None:
        touched = decode.accepted_events(decoded).select(calendar_date("created_at").alias("d")).where("d is not null").distinct()
        days = [r.d for r in touched.collect()]
        if days:
            rows = ingest.landed_rows(spark, self.landing, EVENTS_TOPIC).where(ingest.on_days("event_day", days))
            (summarise_days(rows, self.minutes).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("day").parquet(self.days))
        kept = ingest.read_if_there(spark, self.days, DAYS_SCHEMA)
        if kept is None:
            kept = spark.createDataFrame([], DAYS_SCHEMA)
        doors_left_open(kept, self.minutes).write.mode("overwrite").parquet(self.alerts)
