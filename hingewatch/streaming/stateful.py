"""Stream reports that keep state across micro-batches and restarts.

Each report is a streaming aggregation whose state lives in Spark's state
store under the query's checkpoint. In update mode a micro-batch emits only
the keys it changed; they are written to a change log partitioned by batch
id (replacing that batch's partition, so a replay after a failure is
harmless). The current result is the newest logged row of every key. No
watermark is set: lateness is unbounded and no message may be dropped, so
state is kept per key for the life of the query.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hingewatch.functions import count_where, hour_start, safe_percent
from hingewatch.schemas import ACCEPTED_EVENT_TYPES
from hingewatch.streaming import decode
from hingewatch.streaming.decode import EVENT_COLUMNS, HEALTH_COLUMNS

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def configure_state_store(spark: SparkSession) -> None:
    """Keep large per-key state in RocksDB unless a provider is already chosen."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        try:
            spark.conf.set(key, ROCKSDB_PROVIDER)
        except Exception:
            pass


def run_change_log(aggregated: DataFrame, log_path: str, checkpoint: str,
                   available_now: bool = True, processing_time: str | None = None):
    """Run an update-mode streaming aggregation into a change log folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(log_path))

    writer = (aggregated.writeStream.outputMode("update").foreachBatch(write)
              .option("checkpointLocation", checkpoint))
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_state(spark: SparkSession, log_path: str, keys: list[str], schema) -> DataFrame:
    """Newest logged row of every key."""
    log = spark.read.schema(schema).parquet(log_path)
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return (log.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .drop("_r", "batch_id"))


def repeated_ids_by_batch(log: DataFrame) -> DataFrame:
    """(batch_id, failures): by how much each batch raised the number of rows whose
    event id occurs more than once. ``log`` has the running count of each id
    after every batch that changed it (see ``event_id_counts_state``)."""
    def repeated(rows: Column) -> Column:
        return F.when(rows > 1, rows).otherwise(0)

    before = F.lag("rows").over(Window.partitionBy("event_id").orderBy("batch_id"))
    more = repeated(F.col("rows")) - repeated(F.coalesce(before, F.lit(0)))
    return log.groupBy("event_id", "batch_id").agg(F.max("rows").alias("rows")).select("batch_id", more.alias("more")).groupBy(
        "batch_id").agg(F.sum("more").alias("failures"))


def _events(messages: DataFrame) -> DataFrame:
    return decode.accepted_events(decode.decode_messages(messages), lineage=True)


def _health(messages: DataFrame) -> DataFrame:
    return decode.accepted_health(decode.decode_messages(messages), lineage=True)


def event_dedup_state(messages: DataFrame) -> DataFrame:
    """Per event id, the first message (smallest time, partition, offset).

    Messages without an event id are each their own key, so all are kept.
    """
    ev = _events(messages)
    key = F.when(F.col("event_id").isNull(),
                 F.concat_ws(":", F.lit("#"), F.col("msg_topic"), F.col("msg_partition"),
                             F.col("msg_offset"))).otherwise(F.concat(F.lit("="), F.col("event_id")))
    first = F.min(F.struct("msg_timestamp", "msg_partition", "msg_offset",
                           *[F.col(c) for c in EVENT_COLUMNS]))
    return (ev.groupBy(key.alias("dedup_key")).agg(first.alias("first"))
            .select("dedup_key", "first.*"))


def latest_health_state(messages: DataFrame) -> DataFrame:
    """Per device, the report with the newest report time (message order on ties)."""
    hl = _health(messages).where(F.col("device_id").isNotNull() & F.col("reported_at").isNotNull())
    newest = F.max(F.struct("reported_at", "msg_timestamp", "msg_partition", "msg_offset",
                            *[F.col(c) for c in HEALTH_COLUMNS if c not in ("reported_at",)]))
    return hl.groupBy("device_id").agg(newest.alias("n")).select(
        "device_id", "n.reported_at", "n.battery_pct", "n.signal_strength_dbm", "n.is_online",
        "n.msg_timestamp", "n.msg_partition", "n.msg_offset")


def hourly_event_counts_state(messages: DataFrame) -> DataFrame:
    """Commands per clock hour of event time and exact event type."""
    ev = _events(messages).where(F.col("created_at").isNotNull())
    start = hour_start("created_at")
    return (ev.groupBy(start.alias("window_start"), F.col("event_type"))
            .agg(F.count(F.lit(1)).alias("events"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR"))
                    .alias("window_end"), "event_type", "events"))


def failure_rate_by_model_state(messages: DataFrame, dim_dev: DataFrame) -> DataFrame:
    """Streamed commands and failures per current device model (stream-static join)."""
    ev = _events(messages).where(F.col("device_id").isNotNull())
    models = dim_dev.select("device_id", "model").where(F.col("model").isNotNull())
    return (ev.join(models, "device_id", "inner")
            .groupBy("model")
            .agg(count_where(F.col("event_type") == "command_failed").alias("failures"),
                 F.count(F.lit(1)).alias("total_events")))


def with_failure_rate(counts: DataFrame) -> DataFrame:
    return counts.select("model", F.col("failures").cast("bigint"),
                         F.col("total_events").cast("bigint"),
                         safe_percent("failures", "total_events").alias("failure_rate"))


def event_id_counts_state(messages: DataFrame) -> DataFrame:
    """Rows per non-NULL event id, for the repeated-id check."""
    ev = _events(messages).where(F.col("event_id").isNotNull())
    return ev.groupBy("event_id").agg(F.count(F.lit(1)).alias("rows"))


# Per-batch quality checks of the in-stream monitor.
EVENT_CHECKS = ("null_device_id", "unknown_device", "unknown_event_type", "repeated_event_id")
HEALTH_CHECKS = ("null_device_id", "unknown_device", "missing_metric")


def batch_quality_counts(decoded: DataFrame, known_devices: DataFrame) -> DataFrame:
    """Suspect accepted rows of one micro-batch per topic and stateless check."""
    known = known_devices.select(F.col("device_id").alias("_known")).distinct()
    ev = decode.accepted_events(decoded).join(
        known, F.col("device_id") == F.col("_known"), "left")
    hl = decode.accepted_health(decoded).join(
        known, F.col("device_id") == F.col("_known"), "left")
    unknown = F.col("device_id").isNotNull() & F.col("_known").isNull()
    t = F.col("event_type")
    ev_counts = ev.agg(
        count_where(F.col("device_id").isNull()).alias("null_device_id"),
        count_where(unknown).alias("unknown_device"),
        count_where(t.isNotNull() & ~t.isin(list(ACCEPTED_EVENT_TYPES))).alias("unknown_event_type"))
    hl_counts = hl.agg(
        count_where(F.col("device_id").isNull()).alias("null_device_id"),
        count_where(unknown).alias("unknown_device"),
        count_where(F.col("battery_pct").isNull() | F.col("signal_strength_dbm").isNull()
                    | F.col("is_online").isNull()).alias("missing_metric"))
    ev_rows = ev_counts.select(F.lit("access-events").alias("topic"), F.stack(
        F.lit(3), F.lit("null_device_id"), "null_device_id", F.lit("unknown_device"),
        "unknown_device", F.lit("unknown_event_type"), "unknown_event_type")
        .alias("check_name", "failures"))
    hl_rows = hl_counts.select(F.lit("device-health").alias("topic"), F.stack(
        F.lit(3), F.lit("null_device_id"), "null_device_id", F.lit("unknown_device"),
        "unknown_device", F.lit("missing_metric"), "missing_metric")
        .alias("check_name", "failures"))
    return ev_rows.unionByName(hl_rows)
