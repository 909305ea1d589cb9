"""Refused messages that can be read after all."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingewatch.functions import calendar_date
from hingewatch.schemas import EVENTS_TOPIC
from hingewatch.session import new_run_dir
from hingewatch.sources.partitions import on_days, replace_parts
from hingewatch.streaming import decode, ingest
from hingewatch.streaming.ingest import Landing


def recover_events(spark: SparkSession, landing: Landing) -> DataFrame:
    """Land the refused access events whose device or time their event id tells, and
    take them out of the refused messages.

    Each counts as landed by the batch that refused it. Events go first, and those
    that are there already aren't added again, so an interrupted run can be repeated.
    Runs must not overlap with each other or with a merge of files. Returns the
    recovered events with their lineage, event_day and landed_in.
    """
    refused = spark.read.schema(ingest.REJECTS_SCHEMA).parquet(landing.rejects)
    restored = decode.restore_from_event_id(refused.where(F.col("topic") == EVENTS_TOPIC))
    events = decode.accepted_events(decode.decode_messages(restored, "batch_id"), True, "batch_id")
    path = f"{new_run_dir(spark, 'recovery')}/events"
    events.withColumnRenamed("batch_id", "landed_in").withColumn("event_day", calendar_date("created_at")).write.parquet(path)
    recovered = spark.read.parquet(path)

    days = [r.event_day for r in recovered.select("event_day").distinct().collect()]
    if days:
        message = ["msg_partition", "msg_offset"]
        there = ingest.landed_rows(spark, landing, EVENTS_TOPIC).where(on_days("event_day", days)).select(*message)
        merges = ingest.merged_days(spark, landing, EVENTS_TOPIC).withColumnRenamed("event_day", "merged_day")
        # Where the batch's files of that day were merged, only the merged ones are read.
        beside = F.when(F.col("landed_in") <= F.col("upto"), -F.col("generation")).otherwise(F.col("landed_in"))
        (recovered.join(there, message, "left_anti")
         .join(merges, F.col("event_day").eqNullSafe(F.col("merged_day")), "left")
         .withColumn("batch_id", beside).drop("merged_day", "generation", "upto")
         .write.mode("append").partitionBy("event_day", "batch_id").parquet(landing.events))

        batches = [r.landed_in for r in recovered.select("landed_in").distinct().collect()]
        taken = recovered.select(F.col("msg_topic").alias("topic"), F.col("msg_partition").alias("partition"),
                                 F.col("msg_offset").alias("offset"))
        left = refused.where(F.col("batch_id").isin(batches)).join(taken, ingest.MESSAGE_KEY, "left_anti")
        replace_parts(left, landing.rejects, ("batch_id",), batches)
    return recovered
