"""Named queries fed by the message topics.

Each run streams the recorded topics under ``root`` through a checkpointed
query into a new folder under the session's shared checkpoint root, then
returns a batch read of what the stream wrote. The same functions run
against Kafka by swapping the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hingewatch.operators.dimensions import dim_device as build_dim_device
from hingewatch.session import configure, new_run_dir
from hingewatch.sources.messages import table_stream
from hingewatch.sources.tables import read_table
from hingewatch.streaming import ingest, inventory, open_doors, recovery, reports, stateful
from hingewatch.streaming.decode import EVENT_COLUMNS, HEALTH_COLUMNS, decode_messages


def land_topics(spark: SparkSession, root: str, after_batch=None) -> ingest.Landing:
    """Ingest the recorded topics under ``root`` into a new landing folder."""
    configure(spark)
    landing = ingest.Landing(new_run_dir(spark, "ingest"))
    ingest.run_ingest(table_stream(spark, root), landing, after_batch=after_batch)
    return landing


def stream_ingest_events(spark: SparkSession, root: str) -> DataFrame:
    return ingest.landed_events(spark, land_topics(spark, root))


def stream_ingest_health(spark: SparkSession, root: str) -> DataFrame:
    return ingest.landed_health(spark, land_topics(spark, root))


def stream_reject_messages(spark: SparkSession, root: str) -> DataFrame:
    return ingest.landed_rejects(spark, land_topics(spark, root))


def recover_rejected_events(spark: SparkSession, root: str) -> DataFrame:
    """Land the topics, then recover refused events by their ids."""
    return recovery.recover_events(spark, land_topics(spark, root)).select(
        F.col("msg_partition").alias("partition"), F.col("msg_offset").alias("offset"), *EVENT_COLUMNS)


def ingest_metrics(spark: SparkSession, root: str) -> DataFrame:
    return ingest.ingest_metrics(ingest.landed_metrics(spark, land_topics(spark, root)))


def raw_union_events(spark: SparkSession, root: str) -> DataFrame:
    streamed = ingest.landed_events(spark, land_topics(spark, root))
    return reports.union_raw_events(read_table(spark, root, "raw_access_events"), streamed)


def raw_row_counts(spark: SparkSession, root: str) -> DataFrame:
    landing = land_topics(spark, root)
    return reports.raw_row_counts({
        "events": [read_table(spark, root, "raw_access_events"), ingest.landed_events(spark, landing)],
        "health": [read_table(spark, root, "raw_device_health"), ingest.landed_health(spark, landing)],
    })


def stream_touched_days(spark: SparkSession, root: str) -> DataFrame:
    landing = land_topics(spark, root)
    return reports.stream_touched_days(ingest.landed_events(spark, landing),
                                       ingest.landed_health(spark, landing))


def late_arrival_profile(spark: SparkSession, root: str) -> DataFrame:
    landing = land_topics(spark, root)
    return reports.late_arrival_profile(ingest.landed_events(spark, landing, lineage=True),
                                        ingest.landed_health(spark, landing, lineage=True))


def stream_offline_transitions(spark: SparkSession, root: str) -> DataFrame:
    landing = land_topics(spark, root)
    return reports.offline_transitions(ingest.landed_health(spark, landing, lineage=True))


def message_schema_inventory(spark: SparkSession, root: str) -> DataFrame:
    return inventory.message_schema_inventory(read_table(spark, root, "device_messages"))


def doors_left_open(spark: SparkSession, root: str) -> DataFrame:
    """Alerts for doors open half an hour or longer, kept while the topics land."""
    configure(spark)
    run = new_run_dir(spark, "doors")
    landing = ingest.Landing(f"{run}/landing")
    watch = open_doors.DoorWatch(landing, run)
    # The empty batch makes the tables of a topic without messages.
    watch(spark, -1, decode_messages(read_table(spark, root, "device_messages").limit(0)))
    ingest.run_ingest(table_stream(spark, root), landing, after_batch=watch)
    return spark.read.parquet(watch.alerts)


def _run_log(spark: SparkSession, job: str, aggregated: DataFrame) -> tuple[str, T.StructType]:
    """Run a stateful aggregation; return where its change log is, and its schema."""
    configure(spark)
    stateful.configure_state_store(spark)
    run = new_run_dir(spark, job)
    stateful.run_change_log(aggregated, f"{run}/changes", f"{run}/_checkpoint")
    return f"{run}/changes", T.StructType([*aggregated.schema.fields, T.StructField("batch_id", T.LongType())])


def _run_state(spark: SparkSession, job: str, aggregated: DataFrame, keys: list[str]) -> DataFrame:
    log, schema = _run_log(spark, job, aggregated)
    return stateful.current_state(spark, log, keys, schema)


def stream_event_dedup(spark: SparkSession, root: str) -> DataFrame:
    state = _run_state(spark, "dedup", stateful.event_dedup_state(table_stream(spark, root)),
                       ["dedup_key"])
    return state.select(*EVENT_COLUMNS)


def stream_latest_device_health(spark: SparkSession, root: str) -> DataFrame:
    state = _run_state(spark, "latest-health",
                       stateful.latest_health_state(table_stream(spark, root)), ["device_id"])
    return state.select(*HEALTH_COLUMNS)


def stream_hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    state = _run_state(spark, "hourly-counts",
                       stateful.hourly_event_counts_state(table_stream(spark, root)),
                       ["window_start", "event_type"])
    return state.select("window_start", "window_end", "event_type",
                        F.col("events").cast("bigint").alias("events"))


def stream_failure_rate_by_model(spark: SparkSession, root: str) -> DataFrame:
    dim = build_dim_device(read_table(spark, root, "raw_devices"))
    state = _run_state(spark, "model-failures",
                       stateful.failure_rate_by_model_state(table_stream(spark, root), dim),
                       ["model"])
    return stateful.with_failure_rate(state)


QUALITY_HISTORY = "topic string, check_name string, failures bigint, source string, batch_id bigint"


def quality_history(spark: SparkSession, messages: DataFrame, devices: DataFrame, run: str) -> DataFrame:
    """Run the in-stream checks over a stream of messages; return what each
    micro-batch added to each check's failures, as stored under ``run``.

    Most checks look at a batch's rows alone. An id may repeat one of any earlier
    batch, so the state store keeps every id's running count.
    """
    known = devices.select("device_id")
    path = f"{run}/history"

    def store(counts: DataFrame, source: str) -> None:
        (counts.withColumn("source", F.lit(source)).select("topic", "check_name", "failures", "source", "batch_id")
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("source", "batch_id").parquet(path))

    def record(sp: SparkSession, batch_id: int, decoded: DataFrame) -> None:
        store(stateful.batch_quality_counts(decoded, known).withColumn("batch_id", F.lit(batch_id).cast("bigint")), "rows")

    ingest.run_ingest(messages, ingest.Landing(f"{run}/landing"), after_batch=record)
    log, schema = _run_log(spark, "event-id-counts", stateful.event_id_counts_state(messages))
    store(stateful.repeated_ids_by_batch(spark.read.schema(schema).parquet(log)).select(
        F.lit("access-events").alias("topic"), F.lit("repeated_event_id").alias("check_name"), "failures", "batch_id"), "ids")
    return spark.read.schema(QUALITY_HISTORY).parquet(path).drop("source")


def stream_quality_monitor(spark: SparkSession, root: str) -> DataFrame:
    """Suspect streamed rows per topic and check, over every micro-batch."""
    configure(spark)
    history = quality_history(spark, table_stream(spark, root), read_table(spark, root, "raw_devices"),
                              new_run_dir(spark, "quality-monitor"))
    summed = history.groupBy("topic", "check_name").agg(F.sum("failures").alias("failures"))
    all_checks = spark.createDataFrame(
        [("access-events", c) for c in stateful.EVENT_CHECKS]
        + [("device-health", c) for c in stateful.HEALTH_CHECKS], "topic string, check_name string")
    return (all_checks.join(summed, ["topic", "check_name"], "left")
            .select("topic", "check_name", F.coalesce("failures", F.lit(0)).cast("bigint").alias("failures")))
