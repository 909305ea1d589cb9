"""Tables in several files, empty tables, strict message decoding and read errors."""

from __future__ import annotations

import datetime as dt

import pytest

from hingewatch import schemas
from hingewatch.operators import prediction
from hingewatch.plans import refresh
from hingewatch.sources.messages import table_stream
from hingewatch.sources.tables import load_raw
from hingewatch.streaming.decode import decode_messages


def test_a_topic_table_in_several_files_streams_every_message(spark, tmp_path, data_dir):
    messages = spark.read.parquet(f"{data_dir}/sf0.001/device_messages.parquet")
    messages.repartition(3).write.parquet(f"{tmp_path}/device_messages.parquet")
    query = (table_stream(spark, str(tmp_path)).writeStream.format("memory").queryName("folder_messages")
             .option("checkpointLocation", f"{tmp_path}/state").trigger(availableNow=True).start())
    query.awaitTermination()
    assert spark.table("folder_messages").count() == messages.count() > 0


# Made-up message values, each broken in one way.
GOOD = '{"device_id": 7, "reported_at": "2026-02-03T04:05:06", "battery_pct": 50, "signal_strength_dbm": -60, "is_online": true}'
BROKEN = [GOOD + GOOD, GOOD + " junk}", GOOD.replace('"', "'"), GOOD.replace("50", "NaN"), GOOD.replace("7,", '"7\\n",'),
          GOOD.replace("06\"", '06\\n"'), f"[{GOOD}]", "null"]


def test_only_one_valid_json_object_is_accepted(spark):
    rows = [(b"7", v.encode(), "device-health", 0, i, dt.datetime(2026, 2, 3)) for i, v in enumerate([GOOD, *BROKEN])]
    decoded = decode_messages(spark.createDataFrame(rows, schemas.DEVICE_MESSAGES))
    assert [r.offset for r in decoded.where("reason is null").collect()] == [0]


@pytest.mark.parametrize("empty", ["raw_access_events", "raw_device_health"])
def test_full_refresh_of_an_empty_table(spark, tmp_path, data_dir, empty):
    raw = load_raw(spark, f"{data_dir}/sf0.001")
    field = "events" if empty == "raw_access_events" else "health"
    raw = type(raw)(**{**vars(raw), field: getattr(raw, field).limit(0)})
    warehouse = refresh.Warehouse(str(tmp_path))
    refresh.full_refresh(spark, raw, warehouse, fail_on_violations=False)
    fact = refresh.read_mart(spark, warehouse, "fct_access_events")
    assert (fact.count() == 0) == (field == "events")


def test_only_a_missing_folder_counts_as_absent(spark, tmp_path):
    assert not refresh._exists(spark, f"{tmp_path}/none", "id long")
    with pytest.raises(Exception, match="nostore"):
        refresh._exists(spark, "nostore://table", "id long")


def test_days_before_the_training_period_change_nothing(spark):
    days = [(d, dt.datetime(2026, 2, 1) + dt.timedelta(n), 90.0 - n * d) for d in (1, 2) for n in range(0, 28)]
    late = [(3, dt.datetime(2026, 2, n), 50.0) for n in (18, 19, 20, 23)]
    early = [(3, dt.datetime(2026, 1, n), 5.0) for n in range(20, 30)] + [(1, dt.datetime(2026, 1, 9), 1.0)]
    kind = "device_id long, date timestamp_ntz, avg_battery_pct double"
    a, b = ({(r.device_id, r.date): r.predicted_battery_pct for r in prediction.battery_level_forecast(
        spark.createDataFrame(rows, kind)).collect()} for rows in (days + late, days + late + early))
    assert a == pytest.approx(b) and {k[0] for k in a} == {1, 2}
    assert a[1, dt.datetime(2026, 2, 28)] == pytest.approx(63.0)
    assert prediction.TRAIN_START == dt.date(2026, 2, 1)
