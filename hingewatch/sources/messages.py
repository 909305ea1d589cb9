"""Message sources and sinks: Kafka topics, or recorded topics in Parquet.

A recorded topic folder has the Kafka source's columns (key, value, topic,
partition, offset, timestamp), so the same ingest runs against a broker in
production and against recorded files in tests and replays.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingewatch import schemas
from hingewatch.functions import iso_micros


@dataclass(frozen=True)
class FlushPolicy:
    """When a micro-batch is cut: after ``min_rows`` messages, or when rows
    are waiting and ``max_wait`` has passed since the last batch. A backlog is
    taken ``max_rows`` messages at a time."""

    min_rows: int = 100
    max_rows: int = 1_000_000
    max_wait: str = "5 seconds"


def kafka_stream(spark: SparkSession, bootstrap_servers: str,
                 topics=(schemas.EVENTS_TOPIC, schemas.HEALTH_TOPIC),
                 policy: FlushPolicy = FlushPolicy(), starting_offsets: str = "latest",
                 extra_options: dict | None = None) -> DataFrame:
    """Subscribe to the topics; needs the Spark Kafka connector on the classpath."""
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", ",".join(topics))
              .option("startingOffsets", starting_offsets)
              .option("minOffsetsPerTrigger", str(policy.min_rows))
              .option("maxOffsetsPerTrigger", str(policy.max_rows))
              .option("maxTriggerDelay", policy.max_wait.replace(" seconds", "s")))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return reader.load().select(
        "key", "value", "topic", "partition", "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("timestamp"))


def recorded_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the recorded messages in ``folder`` (files matching ``file_glob``).

    New files dropped into the folder are picked up by later micro-batches.
    """
    reader = (spark.readStream.schema(schemas.DEVICE_MESSAGES)
              .option("pathGlobFilter", file_glob))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def table_stream(spark: SparkSession, root: str, name: str = "device_messages") -> DataFrame:
    """Stream a recorded topic table stored as ``<root>/<name>.parquet``.

    The table is one file or a folder of part files. Spark streams folders only,
    so a single file is picked out of the folder that holds it.
    """
    path = f"{root.rstrip('/')}/{name}.parquet"
    files = spark.read.schema(schemas.DEVICE_MESSAGES).parquet(path).inputFiles()
    if len(files) == 1 and files[0].endswith(f"/{name}.parquet"):
        return recorded_stream(spark, root.rstrip("/"), file_glob=f"{name}.parquet")
    return recorded_stream(spark, path)


def keyed_messages(events: DataFrame) -> DataFrame:
    """Raw access events as keyed JSON messages (key and value as text).

    The key is the device id; the value carries every event key, explicit
    ``null`` for missing values and times with six fraction digits, so the
    ingest decodes each message back into exactly the row it came from.
    """
    value = F.to_json(F.struct(
        F.col("event_id"), F.col("device_id"), iso_micros("created_at").alias("event_ts"),
        F.col("event_type"), F.col("trigger_source"), F.col("user_id"), F.col("lat"),
        F.col("lon")), {"ignoreNullFields": "false"})
    return events.select(F.col("device_id").cast("string").alias("key"), value.alias("value"))


def publish(messages: DataFrame, topic: str, *, folder: str | None = None,
            bootstrap_servers: str | None = None) -> None:
    """Write keyed messages to a Kafka topic, or as a recorded topic folder."""
    if bootstrap_servers:
        (messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
         .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
         .option("topic", topic).save())
        return
    if folder is None:
        raise ValueError("publish needs a folder or a Kafka address")
    (messages.select(F.col("key").cast("binary").alias("key"),
                     F.col("value").cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))
     .write.mode("overwrite").parquet(folder))
