"""Incremental backup of message topics, and restoring them as they once stood."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from hingewatch.schemas import DEVICE_MESSAGES
from hingewatch.streaming.ingest import MESSAGE_KEY


def back_up(messages: DataFrame, folder: str) -> None:
    """Store all messages that have arrived since the last run, unchanged.

    ``messages`` is a stream of recorded or live topics. Its checkpoint in
    ``folder`` knows what is stored already, and files count only once their batch
    is complete, so a run that was stopped half-way or is repeated adds nothing
    twice.
    """
    (messages.withColumn("day", F.to_date("timestamp")).writeStream.format("parquet").partitionBy("day")
     .option("path", f"{folder}/messages").option("checkpointLocation", f"{folder}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())


def restore(spark: SparkSession, folder: str, before: dt.datetime) -> DataFrame:
    """Every message with a timestamp before ``before``, from the backup alone. Days
    after it aren't read. A message that was delivered again is returned once."""
    stored = spark.read.schema(StructType([*DEVICE_MESSAGES.fields, StructField("day", DateType())]))
    until = F.lit(before).cast("timestamp_ntz")
    return (stored.parquet(f"{folder}/messages").where((F.col("day") <= F.to_date(until)) & (F.col("timestamp") < until))
            .dropDuplicates(MESSAGE_KEY).select(*MESSAGE_KEY, "key", "value", "timestamp"))
