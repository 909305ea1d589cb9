"""Reports over the landed stream tables (accepted rows with message lineage)."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.functions import calendar_date, seconds_between
from hingewatch.operators.sequences import pair_with_next
from hingewatch.schemas import EVENTS_TOPIC, HEALTH_TOPIC
from hingewatch.streaming.decode import EVENT_COLUMNS

# Lateness buckets, lower bound included, in seconds.
LATENESS_BUCKETS = (("early", None, 0), ("under_1m", 0, 60), ("1m_to_1h", 60, 3600),
                    ("1h_to_1d", 3600, 86400), ("1d_plus", 86400, None))


def union_raw_events(batch_events: DataFrame, streamed_events: DataFrame) -> DataFrame:
    """Batch-landed and stream-landed events as one relation, every row kept."""
    cols = list(EVENT_COLUMNS)
    return batch_events.select(*cols).unionByName(streamed_events.select(*cols))


def stream_touched_days(events: DataFrame, health: DataFrame) -> DataFrame:
    """Calendar days holding streamed rows, with row counts per topic.

    Both sides are reduced to one row per day before they are combined.
    """
    ev = (events.where(F.col("created_at").isNotNull())
          .groupBy(calendar_date("created_at").alias("day"))
          .agg(F.count(F.lit(1)).alias("event_rows")))
    hl = (health.where(F.col("reported_at").isNotNull())
          .groupBy(calendar_date("reported_at").alias("day"))
          .agg(F.count(F.lit(1)).alias("health_rows")))
    return (ev.join(hl, "day", "full")
            .select("day", F.coalesce("event_rows", F.lit(0)).cast("bigint").alias("event_rows"),
                    F.coalesce("health_rows", F.lit(0)).cast("bigint").alias("health_rows")))


def late_arrival_profile(events: DataFrame, health: DataFrame) -> DataFrame:
    """How late accepted messages arrive after their own event time, per topic."""
    ev = events.select(F.lit(EVENTS_TOPIC).alias("topic"),
                       seconds_between("msg_timestamp", "created_at").alias("lateness"))
    hl = health.select(F.lit(HEALTH_TOPIC).alias("topic"),
                       seconds_between("msg_timestamp", "reported_at").alias("lateness"))
    late = ev.unionByName(hl).where(F.col("lateness").isNotNull())
    bucket = None
    for name, lo, hi in LATENESS_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("lateness") >= lo)
        if hi is not None:
            cond = cond & (F.col("lateness") < hi)
        bucket = F.when(cond, F.lit(name)) if bucket is None else bucket.when(cond, F.lit(name))
    return (late.groupBy("topic", bucket.alias("bucket"))
            .agg(F.count(F.lit(1)).alias("messages"),
                 F.max("lateness").alias("max_lateness_s")))


def offline_transitions(health: DataFrame, slice_rows: int | None = None) -> DataFrame:
    """Each online-to-offline change of a device, in report-time order.

    Identical re-sent reports collapse to their first message; reports are
    ordered per device by report time, then by message time, partition and
    offset, and paired with the next report through the skew-safe pairing.
    """
    reports = (health.where(F.col("device_id").isNotNull() & F.col("reported_at").isNotNull()
                            & F.col("is_online").isNotNull())
               .groupBy("device_id", "reported_at", "battery_pct", "signal_strength_dbm",
                        "is_online")
               .agg(F.min(F.struct("msg_timestamp", "msg_partition", "msg_offset")).alias("_m"))
               .select("device_id", "reported_at", "is_online", "_m.*"))
    kw = {} if slice_rows is None else {"slice_rows": slice_rows}
    paired = pair_with_next(reports, "device_id", "reported_at",
                            ["msg_timestamp", "msg_partition", "msg_offset"],
                            ["reported_at", "is_online"], **kw)
    return (paired.where(F.col("is_online") & ~F.col("next_is_online"))
            .select("device_id", F.col("next_reported_at").alias("offline_at"),
                    F.col("reported_at").alias("last_online_at")))


def newest_offsets(messages: DataFrame) -> DataFrame:
    """The newest message of each topic partition: source_offset and source_timestamp."""
    newest = F.max(F.struct("offset", "timestamp"))
    return messages.groupBy("topic", "partition").agg(newest.alias("n")).select(
        "topic", "partition", F.col("n.offset").alias("source_offset"), F.col("n.timestamp").alias("source_timestamp"))


def consumer_lag(metrics: DataFrame, source: DataFrame) -> DataFrame:
    """How far ingestion trails the ``source`` (see ``newest_offsets``) after each
    micro-batch and for each topic partition.

    lag_messages counts offsets still to be read, lag_seconds the message time
    between the newest one read and the newest there is. A partition of which
    nothing was read yet lags by all it has, counted from offset 0, and its
    seconds are null.
    """
    steps = metrics.select("batch_id", "topic").distinct().join(source, "topic")
    read = metrics.select("batch_id", "topic", "partition", F.col("newest_offset").alias("ingested_offset"), "newest_timestamp")
    behind = F.col("source_offset") - F.coalesce("ingested_offset", F.lit(-1))
    seconds = F.greatest(seconds_between("source_timestamp", "newest_timestamp"), F.lit(0.0))
    return steps.join(read, ["batch_id", "topic", "partition"], "left").select(
        "batch_id", "topic", "partition", "ingested_offset", F.col("source_offset").alias("newest_offset"),
        F.greatest(behind, F.lit(0)).alias("lag_messages"),
        F.when(F.col("newest_timestamp").isNotNull(), seconds).alias("lag_seconds"))


def raw_row_counts(parts: dict[str, list[DataFrame]]) -> DataFrame:
    """One row of counts, summing every landing source of each kind."""
    spark = next(iter(parts.values()))[0].sparkSession
    cols = []
    for name, dfs in parts.items():
        total = reduce(lambda a, b: a + b, [d.agg(F.count(F.lit(1))).scalar() for d in dfs])
        cols.append(total.cast("bigint").alias(name))
    return spark.range(1).select(*cols)
