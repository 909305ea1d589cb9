"""Merged stream files: same rows, few files, and a stream that goes on."""

from __future__ import annotations

from pyspark.sql import functions as F

from hingewatch import schemas
from hingewatch.session import new_run_dir
from hingewatch.sources.messages import recorded_stream
from hingewatch.sources.tables import read_table
from hingewatch.streaming import compaction, decode, ingest
from tests.compare import as_multiset


def _rows(spark, landing):
    return [as_multiset(ingest.landed_rows(spark, landing, topic).collect()) for topic in ingest.LANDED_SCHEMAS]


def _days(days):
    return {(r.topic, r.day): tuple(r)[2:] for r in days.collect()}


def test_merged_files_hold_the_same_rows_and_the_stream_goes_on(spark, data_dir):
    messages = read_table(spark, f"{data_dir}/sf0.001", "device_messages")
    run = new_run_dir(spark, "test-compaction")
    landing = ingest.Landing(f"{run}/landing")

    def arrive(part):
        (messages.where(F.pmod("offset", F.lit(4)) == part).coalesce(1).write.parquet(f"{run}/topic/part={part}"))

    def stream():
        ingest.run_ingest(recorded_stream(spark, f"{run}/topic/*", max_files_per_trigger=1), landing)

    for part in range(3):
        arrive(part)
    stream()
    rows, reader = _rows(spark, landing), ingest.landed_events(spark, landing)
    expected = as_multiset(reader.collect())
    days = _days(compaction.compact_landing(spark, landing))
    assert all(after == 1 <= before for _, before, after in days.values())
    assert max(before for _, before, _ in days.values()) > 1
    assert sum(n for n, *_ in days.values()) == sum(sum(r.values()) for r in rows)
    # Nothing has changed, also for a reader that began before.
    assert _rows(spark, landing) == rows and as_multiset(reader.collect()) == expected
    assert compaction.replaced_files(spark, landing, schemas.EVENTS_TOPIC).count() > 0

    merges = spark.read.parquet(landing.compactions).count()
    assert {day: (n, after, after) for day, (n, _, after) in days.items()} == _days(compaction.compact_landing(spark, landing))
    assert spark.read.parquet(landing.compactions).count() == merges

    # More messages arrive, then old ones once more under a new batch number.
    arrive(3)
    stream()
    ingest.apply_batch(messages.where("offset % 4 = 1"), 99, landing)
    again = compaction.compact_landing(spark, landing)
    assert all(after == 1 for *_, after in _days(again).values())
    accepted = decode.decode_messages(messages)
    assert as_multiset(ingest.landed_events(spark, landing).collect()) == as_multiset(decode.accepted_events(accepted).collect())
    assert as_multiset(ingest.landed_health(spark, landing).collect()) == as_multiset(decode.accepted_health(accepted).collect())

    # A batch that runs again after a merge changes nothing.
    ingest.apply_batch(messages.where("offset % 4 = 3"), 3, landing)
    assert as_multiset(ingest.landed_events(spark, landing).collect()) == as_multiset(decode.accepted_events(accepted).collect())


def test_a_batch_leaves_few_files_for_a_day(spark, data_dir):
    landing = ingest.Landing(new_run_dir(spark, "test-few-files"))
    messages = read_table(spark, f"{data_dir}/sf0.001", "device_messages")
    ingest.ensure_landing(spark, landing)
    ingest.apply_batch(messages.repartition(8), 0, landing)
    days = compaction.landed_days(spark, landing).collect()
    assert {d.files for d in days} == {1}
    accepted = decode.accepted_events(decode.decode_messages(messages))
    assert as_multiset(ingest.landed_events(spark, landing).collect()) == as_multiset(accepted.collect())


def test_large_days_keep_several_files(spark, data_dir, monkeypatch):
    monkeypatch.setattr(compaction, "FILE_BYTES", 1500)
    landing = ingest.Landing(new_run_dir(spark, "test-large-days"))
    messages = read_table(spark, f"{data_dir}/sf0.001", "device_messages")
    ingest.ensure_landing(spark, landing)
    for part in range(4):
        ingest.apply_batch(messages.where(F.pmod("offset", F.lit(4)) == part), part, landing)
    rows = _rows(spark, landing)
    compaction.compact_landing(spark, landing)
    days = compaction.landed_days(spark, landing).collect()
    assert all(d.files <= 1 + d.bytes // 1500 for d in days) and max(d.files for d in days) > 1
    assert _rows(spark, landing) == rows
