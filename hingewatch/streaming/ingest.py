"""Checkpointed stream ingest of both topics into landed raw tables.

One streaming query reads every topic once. Each micro-batch is decoded,
routed by topic and written as four tables under the landing folder:

- ``events`` and ``health``: accepted rows plus message lineage,
  partitioned by event day and batch;
- ``rejects``: refused messages with their reason, partitioned by batch;
- ``metrics``: messages, written and rejected per topic and partition, and the
  newest offset of each partition so far.

Every write replaces exactly the partitions of its own batch id, so a batch
replayed after a failure overwrites its earlier attempt instead of adding to
it. Messages that another batch has landed are left out. So each message, known
by topic, partition and offset, lands exactly once.

Files of accepted rows are merged by ``streaming.compaction``, so both tables are
read through ``landed_rows``, which leaves out what a merge has replaced.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hingewatch.functions import calendar_date
from hingewatch.schemas import EVENTS_TOPIC, HEALTH_TOPIC
from hingewatch.sources.partitions import on_days
from hingewatch.streaming import decode


@dataclass(frozen=True)
class Landing:
    """Locations of the landed tables of one ingest."""

    root: str

    @property
    def events(self) -> str:
        return f"{self.root}/events"

    @property
    def health(self) -> str:
        return f"{self.root}/health"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def compactions(self) -> str:
        return f"{self.root}/compactions"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


EVENTS_SCHEMA = T.StructType([
    T.StructField("event_id", T.StringType()), T.StructField("device_id", T.LongType()),
    T.StructField("user_id", T.LongType()), T.StructField("event_type", T.StringType()),
    T.StructField("trigger_source", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()), T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
    T.StructField("msg_topic", T.StringType()), T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("msg_timestamp", T.TimestampNTZType()),
    T.StructField("landed_in", T.LongType()),
    T.StructField("event_day", T.DateType()), T.StructField("batch_id", T.LongType()),
])
HEALTH_SCHEMA = T.StructType([
    T.StructField("device_id", T.LongType()), T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("signal_strength_dbm", T.DoubleType()),
    T.StructField("is_online", T.BooleanType()),
    T.StructField("msg_topic", T.StringType()), T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()), T.StructField("msg_timestamp", T.TimestampNTZType()),
    T.StructField("landed_in", T.LongType()),
    T.StructField("event_day", T.DateType()), T.StructField("batch_id", T.LongType()),
])
REJECTS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("value", T.BinaryType()),
    T.StructField("reason", T.StringType()), T.StructField("timestamp", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])
METRICS_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("messages", T.LongType()), T.StructField("written", T.LongType()),
    T.StructField("rejected", T.LongType()), T.StructField("first_offset", T.LongType()),
    T.StructField("last_offset", T.LongType()), T.StructField("last_timestamp", T.TimestampNTZType()),
    T.StructField("newest_offset", T.LongType()), T.StructField("newest_timestamp", T.TimestampNTZType()),
    T.StructField("batch_id", T.LongType()),
])
# Which merged rows hold for a day: those of ``generation``, and of batches after
# ``upto``. They lie in the landed table under the negative generation number.
COMPACTIONS_SCHEMA = "topic string, event_day date, generation long, upto long"
LANDED_SCHEMAS = {EVENTS_TOPIC: EVENTS_SCHEMA, HEALTH_TOPIC: HEALTH_SCHEMA}


# How many messages of a batch one task writes, and how many offsets of a topic's
# partitions are written together.
TASK_MESSAGES = 200_000
OFFSET_BLOCK = 200_000


def _gathered(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` with those of a day in few tasks, so that a batch leaves few files for
    each day however many tasks decoded it. A busy day is split by offsets."""
    return rows.repartition(tasks, "event_day", F.floor(F.col("msg_offset") / OFFSET_BLOCK))


def _replace_partitions(df: DataFrame, path: str, *cols: str) -> None:
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*cols).parquet(path))


def read_if_there(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """The table at ``path``, or None if there is nothing. Any other fault is an error."""
    try:
        table = spark.read.schema(schema).parquet(path)
        table.limit(0).collect()
        return table
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merged_days(spark: SparkSession, landing: Landing, topic: str) -> DataFrame:
    """The newest merge of each day that has had one: event_day, generation and upto."""
    merges = read_if_there(spark, landing.compactions, COMPACTIONS_SCHEMA)
    if merges is None:
        merges = spark.createDataFrame([], COMPACTIONS_SCHEMA)
    last = F.max(F.struct("generation", "upto")).alias("last")
    return merges.where(F.col("topic") == topic).groupBy("event_day").agg(last).select("event_day", "last.*")


def landed_rows(spark: SparkSession, landing: Landing, topic: str, other_than: int | None = None) -> DataFrame:
    """All accepted rows of a topic with their lineage, event_day and the batch_id
    that landed them. Files that a merge has replaced aren't opened, nor are those
    of the batch ``other_than``, which may be about to be written again."""
    rows = spark.read.schema(LANDED_SCHEMAS[topic]).parquet(landing.events if topic == EVENTS_TOPIC else landing.health)
    newest: dict[tuple[int, int], list] = {}
    for day in merged_days(spark, landing, topic).collect():
        newest.setdefault((day.generation, day.upto), []).append(day.event_day)
    valid = ~on_days("event_day", [day for days in newest.values() for day in days]) & (F.col("batch_id") >= 0)
    for (generation, upto), days in newest.items():
        valid |= on_days("event_day", days) & ((F.col("batch_id") == -generation) | (F.col("batch_id") > upto))
    batch = F.coalesce("landed_in", "batch_id")
    if other_than is not None:
        valid &= (F.col("batch_id") != other_than) & (batch != other_than)
    return rows.where(valid).withColumn("batch_id", batch).drop("landed_in")


MESSAGE_KEY = ["topic", "partition", "offset"]


def _newest_offsets(spark: SparkSession, landing: Landing, batch_id: int) -> dict[tuple[str, int], tuple]:
    """The newest (offset, timestamp) of each topic partition before a batch. The
    batch before it tells; only where that isn't there are all batches asked."""
    before = read_if_there(spark, f"{landing.metrics}/batch_id={batch_id - 1}", METRICS_SCHEMA)
    if before is None:
        before = landed_metrics(spark, landing).where(F.col("batch_id") != batch_id)
    newest = F.max(F.struct("newest_offset", "newest_timestamp")).alias("newest")
    return {(r.topic, r.partition): tuple(r.newest) for r in before.groupBy("topic", "partition").agg(newest).collect()}


def first_deliveries(decoded: DataFrame, batch_id: int, landing: Landing, newest: dict) -> DataFrame:
    """``decoded`` with each message once and without those that other batches landed.

    Offsets normally rise from batch to batch, beyond the ``newest`` so far. Only
    if they don't are the landed rows of other batches read, and only of those
    whose offset ranges overlap.
    """
    spark = decoded.sparkSession
    spans = decoded.groupBy("topic", "partition").agg(
        F.min("offset").alias("low"), F.max("offset").alias("high"),
        (F.count("offset") > F.count_distinct("offset")).alias("repeated")).collect()
    if not spans:
        return decoded
    if any(s.repeated for s in spans):
        decoded = decoded.dropDuplicates(MESSAGE_KEY)
    if not any((s.topic, s.partition) in newest and s.low <= newest[s.topic, s.partition][0] for s in spans):
        return decoded
    ranges = spark.createDataFrame(spans, "topic string, partition int, low long, high long, repeated boolean")
    others = [r.batch_id for r in landed_metrics(spark, landing).where(F.col("batch_id") != batch_id)
              .join(ranges, ["topic", "partition"]).where("first_offset <= high and last_offset >= low")
              .select("batch_id").distinct().collect()]
    if not others:
        return decoded
    accepted = [landed_rows(spark, landing, topic, other_than=batch_id).select(
        F.col("msg_topic").alias("topic"), F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"), "batch_id") for topic in LANDED_SCHEMAS]
    refused = spark.read.schema(REJECTS_SCHEMA).parquet(landing.rejects).select(*MESSAGE_KEY, "batch_id")
    landed = accepted[0].unionByName(accepted[1]).unionByName(refused).where(F.col("batch_id").isin(others))
    return decoded.join(landed, MESSAGE_KEY, "left_anti")


def apply_batch(messages: DataFrame, batch_id: int, landing: Landing, after_batch=None) -> None:
    """Decode and land one batch of messages, then call ``after_batch`` with what was new."""
    decoded = decode.decode_messages(messages).persist()
    try:
        newest = _newest_offsets(messages.sparkSession, landing, batch_id)
        new = first_deliveries(decoded, batch_id, landing, newest)
        land_batch(new, batch_id, landing, newest)
        if after_batch is not None:
            after_batch(messages.sparkSession, batch_id, new)
    finally:
        decoded.unpersist()


def land_batch(decoded: DataFrame, batch_id: int, landing: Landing, newest: dict) -> None:
    """Write one decoded micro-batch to the landed tables (idempotent per batch).
    The metrics come last, so a batch that has them has landed."""
    bid = F.lit(batch_id).cast("bigint").alias("batch_id")
    landed_in = bid.alias("landed_in")
    tasks = 1 + decoded.count() // TASK_MESSAGES
    events = decode.accepted_events(decoded, lineage=True)
    _replace_partitions(_gathered(events.select("*", landed_in, calendar_date("created_at").alias("event_day"), bid), tasks),
                        landing.events, "event_day", "batch_id")
    health = decode.accepted_health(decoded, lineage=True)
    _replace_partitions(_gathered(health.select("*", landed_in, calendar_date("reported_at").alias("event_day"), bid), tasks),
                        landing.health, "event_day", "batch_id")
    _replace_partitions(decode.rejected(decoded).select("*", bid), landing.rejects, "batch_id")
    ok = F.col("reason").isNull()
    metrics = (decoded.groupBy("topic", "partition")
               .agg(F.count(F.lit(1)).alias("messages"),
                    F.sum(F.when(ok, 1).otherwise(0)).cast("bigint").alias("written"),
                    F.sum(F.when(ok, 0).otherwise(1)).cast("bigint").alias("rejected"),
                    F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                    F.max("timestamp").alias("last_timestamp")))
    # Partitions without new messages get a row too, to carry their newest offset on.
    so_far = decoded.sparkSession.createDataFrame(
        [(*key, *place) for key, place in newest.items()],
        "topic string, partition int, old_offset long, old_timestamp timestamp_ntz")
    newer = F.greatest(F.struct(F.col("last_offset").alias("o"), F.col("last_timestamp").alias("t")),
                       F.struct(F.col("old_offset").alias("o"), F.col("old_timestamp").alias("t")))
    metrics = metrics.join(F.broadcast(so_far), ["topic", "partition"], "full").select(
        "topic", "partition", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("messages", "written", "rejected")],
        "first_offset", "last_offset", "last_timestamp", newer.o.alias("newest_offset"), newer.t.alias("newest_timestamp"))
    _replace_partitions(metrics.select("*", bid).coalesce(1), landing.metrics, "batch_id")


def ensure_landing(spark: SparkSession, landing: Landing) -> None:
    """Create the landed tables empty, with their schemas, if absent."""
    for path, schema, parts in ((landing.events, EVENTS_SCHEMA, ("event_day", "batch_id")),
                                (landing.health, HEALTH_SCHEMA, ("event_day", "batch_id")),
                                (landing.rejects, REJECTS_SCHEMA, ("batch_id",)),
                                (landing.metrics, METRICS_SCHEMA, ("batch_id",))):
        if read_if_there(spark, path, schema) is None:
            spark.createDataFrame([], schema).write.mode("append").partitionBy(*parts).parquet(path)


def start_ingest(messages: DataFrame, landing: Landing, *, available_now: bool = False,
                 processing_time: str | None = None, query_name: str | None = None,
                 after_batch=None):
    """Start the ingest query over a streaming DataFrame of messages.

    ``after_batch(spark, batch_id, decoded)`` runs after a batch has landed,
    for work that depends on the landed rows (such as refreshing marts).
    """
    spark = messages.sparkSession
    ensure_landing(spark, landing)

    def process(batch: DataFrame, batch_id: int) -> None:
        apply_batch(batch, batch_id, landing, after_batch)

    writer = (messages.writeStream.foreachBatch(process)
              .option("checkpointLocation", landing.checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def run_ingest(messages: DataFrame, landing: Landing, after_batch=None) -> None:
    """Ingest everything available now, then stop (drains before returning)."""
    q = start_ingest(messages, landing, available_now=True, after_batch=after_batch)
    q.awaitTermination()


def landed_events(spark: SparkSession, landing: Landing, lineage: bool = False) -> DataFrame:
    df = landed_rows(spark, landing, EVENTS_TOPIC)
    cols = list(decode.EVENT_COLUMNS) + (list(decode.LINEAGE_COLUMNS) if lineage else [])
    return df.select(*cols)


def landed_health(spark: SparkSession, landing: Landing, lineage: bool = False) -> DataFrame:
    df = landed_rows(spark, landing, HEALTH_TOPIC)
    cols = list(decode.HEALTH_COLUMNS) + (list(decode.LINEAGE_COLUMNS) if lineage else [])
    return df.select(*cols)


def landed_rejects(spark: SparkSession, landing: Landing) -> DataFrame:
    return spark.read.schema(REJECTS_SCHEMA).parquet(landing.rejects).drop("timestamp", "batch_id")


def landed_metrics(spark: SparkSession, landing: Landing) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(landing.metrics)


def ingest_metrics(metrics: DataFrame) -> DataFrame:
    """Messages read, rows written and messages rejected per topic."""
    return (metrics.groupBy("topic")
            .agg(F.sum("messages").cast("bigint").alias("messages"),
                 F.sum("written").cast("bigint").alias("written"),
                 F.sum("rejected").cast("bigint").alias("rejected")))
