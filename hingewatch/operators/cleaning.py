"""Raw events repaired so that they pass the event checks, and what can't be repaired."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingewatch.schemas import ACCEPTED_EVENT_TYPES, RAW_ACCESS_EVENTS

COLUMNS = RAW_ACCESS_EVENTS.fieldNames()


def _reasons(known: Column) -> Column:
    """Why a row fails the checks by itself."""
    kind, device = F.col("event_type"), F.col("device_id")
    faults = [F.when(F.col("event_id").isNull(), "missing event_id"),
              F.when(kind.isNotNull() & ~kind.isin(*ACCEPTED_EVENT_TYPES), "unknown event_type"),
              F.when(device.isNull(), "missing device_id"),
              F.when(device.isNotNull() & ~known, "unknown device_id")]
    return F.filter(F.array(*faults), lambda f: f.isNotNull())


def clean_access_events(events: DataFrame, devices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The events that pass the checks, and the others with their ``reasons``.

    Event types lose the spaces around them and their capitals, and inner spaces
    become ``_``. Then rows that are equal in all columns are one. Of these,
    quarantined are those of an unknown type, of no listed device or without an
    id, and all that share an id, as nothing tells which is genuine. Each distinct
    row is in one of the two results. Cleaning clean events changes nothing.

    Ids are judged by the least and the largest of their rows, so however many
    rows an id has, they are never gathered.
    """
    kind = F.translate(F.lower(F.trim("event_type")), " ", "_")
    rows = events.select(*COLUMNS).withColumn("event_type", kind)
    row = F.struct(*COLUMNS)
    ids = rows.groupBy(F.col("event_id").alias("id")).agg(F.min(row).alias("row"), F.max(row).alias("last"))
    known = devices.where("device_id is not null").select(F.col("device_id").alias("known")).distinct()

    def judged(distinct: DataFrame) -> DataFrame:
        return (distinct.join(known, F.col("device_id") == F.col("known"), "left")
                .select(*COLUMNS, _reasons(F.col("known").isNotNull()).alias("reasons")))

    alone = F.col("id").isNotNull() & F.col("row").eqNullSafe(F.col("last"))
    single = judged(ids.where(alone).select("row.*"))
    shared = rows.join(ids.where(~alone).select("id"), F.col("event_id").eqNullSafe(F.col("id")), "left_semi").distinct()
    repeated = F.when(F.col("event_id").isNotNull(), F.array(F.lit("repeated event_id"))).otherwise(F.array().cast("array<string>"))
    refused = single.where(F.size("reasons") > 0).unionByName(
        judged(shared).withColumn("reasons", F.concat(repeated, "reasons")))
    return single.where(F.size("reasons") == 0).drop("reasons"), refused
