"""Repaired events, refused CSV lines, message inventory and upgrades, worked by hand."""

from __future__ import annotations

import datetime as dt

from hingewatch import schemas
from hingewatch.operators import cleaning, dimensions, upgrades
from hingewatch.plans import refresh
from hingewatch.session import new_run_dir
from hingewatch.streaming import inventory
from tests.compare import as_multiset

DAY = dt.datetime(2026, 2, 1)


def _events(spark, rows):
    return spark.createDataFrame([(i, d, 5, kind, "app", at, 1.0, None) for i, d, kind, at in rows], schemas.RAW_ACCESS_EVENTS)


def test_each_distinct_event_is_clean_or_quarantined(spark):
    devices = spark.createDataFrame([(1,), (2,), (None,)], "device_id long")
    events = _events(spark, [
        ("a", 1, " Command Failed ", DAY), ("a", 1, "command_failed", DAY), ("b", 1, None, DAY), ("c", 2, "opened", DAY),
        ("d", None, "open", DAY), ("e", 7, "shut", DAY), ("f", 1, "open", DAY), ("f", 1, "close", DAY), ("f", 1, "close", DAY),
        (None, 1, "open", DAY), (None, 2, "open", DAY), ("g", 2, "OPEN", None)])
    clean, refused = cleaning.clean_access_events(events, devices)
    assert {(r.event_id, r.event_type) for r in clean.collect()} == {("a", "command_failed"), ("b", None), ("g", "open")}
    assert sorted((r.event_id or "", r.event_type, r.reasons) for r in refused.collect()) == [
        ("", "open", ["missing event_id"]), ("", "open", ["missing event_id"]), ("c", "opened", ["unknown event_type"]),
        ("d", "open", ["missing device_id"]), ("e", "shut", ["unknown event_type", "unknown device_id"]),
        ("f", "close", ["repeated event_id"]), ("f", "open", ["repeated event_id"])]
    again, none = cleaning.clean_access_events(clean, devices)
    assert as_multiset(again.collect()) == as_multiset(clean.collect()) and none.count() == 0


def test_csv_lines_that_do_not_fit_are_refused_whole(spark, tmp_path):
    # Made-up lines, each with another fault, and columns in another order.
    header = "device_id,event_id,user_id,event_type,trigger_source,created_at,lat,lon"
    lines = ['7.0,1,,open,"app, ""x""\ny",2026-02-01T10:00:00,1.5,', "unknown,2,x,open,app,2026-02-01,1,2", "7,3,5.5,open,app,,1,2",
             "7,4,5,open,app,soon,north,2", "7,5,5,open,app", "7,6,5,open,app,,,,more", '7,7,5,"",app,,,']
    (tmp_path / "a.csv").write_text("\n".join([header, *lines]) + "\n")
    wh = refresh.Warehouse(new_run_dir(spark, "test-refused"))
    for _ in range(2):
        refresh.load_checked_csv(spark, f"file://{tmp_path}", "raw_access_events", wh)
    loaded = {r.event_id: r for r in refresh.read_raw(spark, wh, "raw_access_events").collect()}
    assert set(loaded) == {"1", "7"} and loaded["7"].event_type == ""
    assert tuple(loaded["1"])[1:] == (7, None, "open", 'app, "x"\ny', dt.datetime(2026, 2, 1, 10), 1.5, None)
    refused = {r.event_id: r.refused for r in spark.read.parquet(wh.refused("raw_access_events")).collect()}
    assert refused == {"2": ["device_id", "user_id"], "3": ["user_id"], "4": ["created_at", "lat"], "5": [], "6": []}


def test_inventory_of_made_up_messages(spark):
    values = [b'{"device_id": 1, "x": 1, "x": {"y": 1, "y": 2}}', b'{"device_id": "1", "reported_at": null, "n": 1.0, "m": 1e3}',
              b'{"is_online": true, "list": []}', b"[1]", b"{} {}", b"\xff", b"{}"]
    rows = [(None, bytearray(v), schemas.HEALTH_TOPIC, 0, i, DAY + dt.timedelta(i)) for i, v in enumerate(values)]
    found = {(r.key, r.json_type): (r.messages, r.declared, (r.first_seen - DAY).days) for r in inventory.message_schema_inventory(
        spark.createDataFrame(rows, schemas.DEVICE_MESSAGES)).collect()}
    assert found == {
        ("device_id", "integer"): (1, True, 0), ("device_id", "string"): (1, True, 1), ("device_id", "absent"): (2, True, 2),
        ("reported_at", "null"): (1, True, 1), ("reported_at", "absent"): (3, True, 0), ("battery_pct", "absent"): (4, True, 0),
        ("signal_strength_dbm", "absent"): (4, True, 0), ("is_online", "boolean"): (1, True, 2), ("is_online", "absent"): (3, True, 0),
        ("x", "object"): (1, False, 0), ("n", "number"): (1, False, 1), ("m", "number"): (1, False, 1), ("list", "array"): (1, False, 2)}


def test_upgrades_count_only_the_weeks_around_them(spark):
    day = lambda n: DAY + dt.timedelta(n)
    # Device 1 is upgraded on day 10 and again on day 12; device 2 has no event before.
    records = [(1, 1, "gate", "M", v, day(n)) for v, n in (("1", 0), ("2", 10), ("3", 12))]
    records += [(2, 1, "gate", "M", v, day(n)) for v, n in (("1", 0), ("2", 10))]
    events = _events(spark, [(str(i), d, kind, day(n)) for i, (d, kind, n) in enumerate([
        (1, "open", 2), (1, "open", 3), (1, "command_failed", 9), (1, "open", 10), (1, "command_failed", 11), (1, "open", 12),
        (1, "open", 18.9), (1, "open", 19), (2, "open", 11)])])
    history = dimensions.device_history_scd2(spark.createDataFrame(records, schemas.RAW_DEVICES))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in upgrades.firmware_upgrade_impact(events, history).collect()}
    assert found == {("1", "2"): (1, 2, 1, 50.0, 2, 1, 50.0), ("2", "3"): (1, 2, 1, 50.0, 2, 0, 0.0)}


def test_devices_offline_together(spark):
    from hingewatch.operators import outages

    at = lambda day, hour=0: DAY + dt.timedelta(day, hours=hour)
    health = [(1, at(0, 5), False), (1, at(3), True), (2, at(0, 6), False), (2, at(0, 7), True), (2, at(0, 7), False), (2, at(0, 9), True),
              (3, at(1, 1), True), (3, at(4, 2), False), (4, at(0, 6), False), (5, at(5), True), (None, at(9), False)]
    reports = spark.createDataFrame([(d, t, 1.0, 1.0, on) for d, t, on in health], schemas.RAW_DEVICE_HEALTH)
    # Device 4 belongs to no listed household; household 1 is listed twice in one region.
    devices = spark.createDataFrame([(1, 1), (2, 1), (3, 2), (4, 9), (5, 2)], "device_id long, household_id long")
    households = spark.createDataFrame([(1, "a"), (1, "a"), (2, "a"), (2, None), (2, "b")], "household_id long, region string")
    found = sorted(tuple(r) for r in outages.regional_offline_peaks(reports, devices, households).collect())
    day = lambda n: at(n).date()
    assert found == [("a", day(0), 2, at(0, 6)), ("a", day(1), 1, at(1)), ("a", day(2), 1, at(2)), ("a", day(4), 1, at(4, 2)),
                     ("a", day(5), 1, at(5)), ("b", day(4), 1, at(4, 2)), ("b", day(5), 1, at(5))]
