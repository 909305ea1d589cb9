"""Stream ingest: exactly-once landing, restarts, replays and the wire format."""

from __future__ import annotations

import datetime as dt
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hingewatch import schemas
from hingewatch.plans import refresh
from hingewatch.session import new_run_dir
from hingewatch.sources.messages import keyed_messages, publish, recorded_stream, table_stream
from hingewatch.sources.tables import load_raw, read_table
from hingewatch.streaming import decode, ingest
from tests.compare import as_multiset


def _topic_files(spark, root, folder, parts=5):
    msgs = read_table(spark, root, "device_messages").withColumn(
        "_part", F.pmod(F.col("offset"), F.lit(parts)))
    for p in range(parts):
        (msgs.where(F.col("_part") == p).drop("_part").coalesce(1)
         .write.mode("overwrite").parquet(f"{folder}/part={p}"))


def test_rerun_on_same_checkpoint_adds_nothing(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    landing = ingest.Landing(new_run_dir(spark, "test-rerun"))
    ingest.run_ingest(table_stream(spark, root), landing)
    first = ingest.landed_events(spark, landing).count()
    ingest.run_ingest(table_stream(spark, root), landing)
    assert ingest.landed_events(spark, landing).count() == first > 0


class Stop(RuntimeError):
    pass


def test_restart_after_stop_inside_a_batch_lands_each_message_once(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    run = new_run_dir(spark, "test-restart")
    folder = f"{run}/topic"
    _topic_files(spark, root, folder)
    landing = ingest.Landing(f"{run}/landing")

    def stop_in_second(sp, batch_id, decoded):
        if batch_id == 1:
            raise Stop("stopping inside a batch")

    def stream():
        return recorded_stream(spark, f"{folder}/*", max_files_per_trigger=1)

    q = ingest.start_ingest(stream(), landing, available_now=True, after_batch=stop_in_second)
    with pytest.raises(Exception):
        q.awaitTermination()
    ingest.run_ingest(stream(), landing)
    ingest.run_ingest(stream(), landing)
    got = as_multiset(ingest.landed_events(spark, landing).collect())
    want = as_multiset(decode.accepted_events(decode.decode_messages(
        read_table(spark, root, "device_messages"))).collect())
    assert got == want


def test_keyed_publish_round_trips(spark, data_dir):
    root = f"{data_dir}/sf0.001"
    events = read_table(spark, root, "raw_access_events")
    folder = f"{new_run_dir(spark, 'test-publish')}/topic"
    publish(keyed_messages(events), schemas.EVENTS_TOPIC, folder=folder)
    msgs = (spark.read.parquet(folder)
            .select("key", "value", "topic", F.lit(0).alias("partition"),
                    F.monotonically_increasing_id().alias("offset"),
                    F.lit(dt.datetime(2026, 3, 1)).cast("timestamp_ntz").alias("timestamp")))
    decoded = decode.decode_messages(msgs)
    assert decode.rejected(decoded).count() == 0
    assert as_multiset(decode.accepted_events(decoded).collect(), 9) == \
        as_multiset(events.collect(), 9)


def test_late_event_creates_its_day_and_replay_changes_nothing(spark):
    from tests.fixtures import edge_tables

    wh = refresh.Warehouse(new_run_dir(spark, "test-late"))
    refresh.full_refresh(spark, edge_tables(spark), wh, fail_on_violations=False)
    # A made-up late event for device 2 on March 2 (a health-only day so far).
    late = (b'{"event_id": "2-late", "device_id": 2, "event_ts": "2025-03-02T05:00:00", '
            b'"event_type": "open", "trigger_source": "app"}')
    msgs = spark.createDataFrame([(b"2", bytearray(late), "access-events", 0, 0, dt.datetime(2025, 3, 6))],
                                 schemas.DEVICE_MESSAGES)
    r = refresh.IncrementalRefresh(spark, wh)
    r.apply(msgs, 0)
    r.apply(msgs, 0)
    r.apply(msgs.union(msgs), 1)
    fact = refresh.read_mart(spark, wh, "fct_access_events")
    assert fact.where("event_id = '2-late'").count() == 1
    rows = {(x.device_id, x.date): x for x in refresh.read_mart(spark, wh, "fct_device_daily_summary").collect()}
    new = rows[(2, dt.datetime(2025, 3, 2))]
    assert (new.total_events, new.opens) == (1, 1)
    assert new.avg_battery_pct == pytest.approx(10.0) and new.online_ratio == pytest.approx(0.0)
    assert sum(x.total_events for x in rows.values()) == 10


def test_incremental_refresh_equals_full_recompute(spark, data_dir):
    from hingewatch.operators import dimensions, facts

    root = f"{data_dir}/sf0.001"
    wh = refresh.Warehouse(new_run_dir(spark, "test-incremental"))
    raw = load_raw(spark, root)
    refresh.full_refresh(spark, raw, wh, fail_on_violations=False)
    refresh.stream_refresh(spark, table_stream(spark, root), wh)
    got = refresh.read_mart(spark, wh, "fct_device_daily_summary").select(*schemas.DAILY_SUMMARY_COLUMNS)
    decoded = decode.decode_messages(read_table(spark, root, "device_messages"))
    events = raw.events.unionByName(decode.accepted_events(decoded))
    health = raw.health.unionByName(decode.accepted_health(decoded))
    want = facts.build_daily_summary(events, health, dimensions.dim_device(raw.devices),
                                     dimensions.dim_household(raw.households))
    assert as_multiset(got.collect()) == as_multiset(want.collect())
    # Everything published equals a rebuild over batch and landed rows.
    def published():
        return [as_multiset(df.collect()) for df in (
            refresh.read_mart(spark, wh, "fct_access_events"), spark.read.parquet(wh.quality_report),
            refresh.read_mart(spark, wh, "fct_device_daily_summary"))]

    streamed = published()
    assert sum(streamed[0].values()) > raw.events.count()
    refresh.publish_marts(spark, wh)
    refresh.run_quality_checks(spark, wh)
    assert published() == streamed
    # The same messages under another batch id, each twice, change nothing.
    messages = read_table(spark, root, "device_messages")
    refresh.IncrementalRefresh(spark, wh).apply(messages.union(messages), 77)
    assert published() == streamed


def test_consumer_lag(spark):
    """Hand-worked: partition 0 is read in three steps, 1 late and 2 never."""
    from hingewatch.streaming import reports

    t = dt.datetime(2026, 2, 1)
    rows = [_msg("access-events", b"{}", part, offset, t + dt.timedelta(seconds=10 * offset))
            for part, offsets in ((0, range(10)), (1, range(4)), (2, range(3))) for offset in offsets]
    messages = spark.createDataFrame(rows, schemas.DEVICE_MESSAGES)
    landing = ingest.Landing(new_run_dir(spark, "test-lag"))
    ingest.ensure_landing(spark, landing)
    for batch, taken in enumerate(("partition = 0 and offset < 3", "partition = 0 and offset between 3 and 6",
                                   "partition = 0 and offset > 6 or partition = 1 and offset < 2")):
        ingest.apply_batch(messages.where(taken), batch, landing)
    lag = reports.consumer_lag(ingest.landed_metrics(spark, landing), reports.newest_offsets(messages))
    assert {(r.batch_id, r.partition): (r.lag_messages, r.lag_seconds) for r in lag.collect()} == {
        (0, 0): (7, 70.0), (0, 1): (4, None), (0, 2): (3, None),
        (1, 0): (3, 30.0), (1, 1): (4, None), (1, 2): (3, None),
        (2, 0): (0, 0.0), (2, 1): (2, 20.0), (2, 2): (3, None)}


def _msg(topic, value, partition, offset, ts):
    return (None, bytearray(value), topic, partition, offset, ts)


def test_stream_state_keeps_first_copy_and_newest_report(spark):
    """Across two micro-batches: an event id whose earlier copy arrives second
    is replaced by it; an older health report arriving late never wins."""
    from hingewatch.streaming import stateful

    run = new_run_dir(spark, "test-state")
    folder = f"{run}/topic"
    t = dt.datetime
    # Made-up messages for the test.
    first = [
        _msg("access-events", b'{"event_id": "9-1", "device_id": 9, "event_ts": "2026-02-01T10:00:00", '
             b'"event_type": "open", "trigger_source": "app", "user_id": 5}', 0, 0, t(2026, 2, 1, 10, 0, 5)),
        _msg("device-health", b'{"device_id": 9, "reported_at": "2026-02-02T00:00:00", "battery_pct": 50, '
             b'"signal_strength_dbm": -60, "is_online": true}', 1, 0, t(2026, 2, 2, 0, 0, 1)),
    ]
    second = [
        _msg("access-events", b'{"event_id": "9-1", "device_id": 9, "event_ts": "2026-02-01T10:00:00", '
             b'"event_type": "open", "trigger_source": "app", "user_id": 6}', 2, 0, t(2026, 2, 1, 10, 0, 1)),
        _msg("device-health", b'{"device_id": 9, "reported_at": "2026-02-01T00:00:00", "battery_pct": 90, '
             b'"signal_strength_dbm": -50, "is_online": false}', 1, 1, t(2026, 2, 3)),
    ]
    for i, rows in enumerate((first, second)):
        spark.createDataFrame(rows, schemas.DEVICE_MESSAGES).coalesce(1).write.parquet(f"{folder}/b={i}")

    def stream():
        return recorded_stream(spark, f"{folder}/*", max_files_per_trigger=1)

    stateful.configure_state_store(spark)
    dedup = stateful.event_dedup_state(stream())
    stateful.run_change_log(dedup, f"{run}/dedup", f"{run}/dedup_ckpt")
    schema = T.StructType(dedup.schema.fields + [T.StructField("batch_id", T.LongType())])
    kept = stateful.current_state(spark, f"{run}/dedup", ["dedup_key"], schema).collect()
    assert [(r.event_id, r.user_id) for r in kept] == [("9-1", 6)]

    latest = stateful.latest_health_state(stream())
    stateful.run_change_log(latest, f"{run}/latest", f"{run}/latest_ckpt")
    schema = T.StructType(latest.schema.fields + [T.StructField("batch_id", T.LongType())])
    (row,) = stateful.current_state(spark, f"{run}/latest", ["device_id"], schema).collect()
    assert (row.reported_at, row.battery_pct) == (t(2026, 2, 2), 50.0)


def test_quality_history_names_the_batch_that_repeats_an_id(spark):
    from hingewatch.plans.stream_queries import quality_history

    run, t = new_run_dir(spark, "test-quality"), dt.datetime(2026, 2, 1)

    def event(offset, event_id, device):
        value = ('{"event_id": "%s", "device_id": %s, "event_ts": "2026-02-01T10:00:00", "event_type": "open", "trigger_source": "app"}'
                 % (event_id, device)).encode()
        return _msg("access-events", value, 0, offset, t)

    # Made-up messages in two batches: "a" is repeated by the second, "b" within the first.
    batches = [[event(0, "a", 1), event(1, "b", 1), event(2, "b", "null")], [event(3, "a", 1), event(4, "c", 2), event(5, "b", 1)]]
    for i, rows in enumerate(batches):
        spark.createDataFrame(rows, schemas.DEVICE_MESSAGES).coalesce(1).write.parquet(f"{run}/topic/b={i}")
    history = quality_history(spark, recorded_stream(spark, f"{run}/topic/*", max_files_per_trigger=1),
                              spark.createDataFrame([(1,)], "device_id long"), run)
    found = {(r.batch_id, r.check_name): r.failures for r in history.where("topic = 'access-events' and failures > 0").collect()}
    assert found == {(0, "repeated_event_id"): 2, (1, "repeated_event_id"): 3, (0, "null_device_id"): 1, (1, "unknown_device"): 1}
