"""Message acceptance against a plain-Python statement of the same rules."""

from __future__ import annotations

import datetime as dt
import json
import re

import pytest

from hingewatch import schemas
from hingewatch.streaming import decode

ISO = re.compile(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$")
INT = re.compile(r"^-?[0-9]+$")
NUM = re.compile(r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?$")


def _text(v):
    if v is None or isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def _time(v):
    if v is None:
        return None, True
    if not isinstance(v, str) or not ISO.match(v):
        return None, False
    try:
        return dt.datetime.fromisoformat(v.replace(" ", "T")), True
    except ValueError:
        return None, False


def _int(v):
    t = _text(v)
    if t is None:
        return None, True
    if isinstance(v, (dict, list)) or not INT.match(t):
        return None, False
    n = int(t)
    return (n, True) if -2**63 <= n < 2**63 else (None, False)


def _num(v):
    t = _text(v)
    if t is None:
        return None, True
    if isinstance(v, (dict, list, bool)) or not NUM.match(t):
        return None, False
    return float(t), True


def _bool(v):
    t = _text(v)
    if t is None:
        return None, True
    return ({"true": True, "false": False}.get(t.lower()), t.lower() in ("true", "false"))


def brute_force(topic, value):
    """(reason, row) for one message under the documented acceptance rules."""
    try:
        text = value.decode("utf-8")
    except (UnicodeDecodeError, AttributeError):
        return "invalid UTF-8", None
    try:
        obj = json.loads(text)
    except ValueError:
        return "not a JSON object", None
    if not isinstance(obj, dict):
        return "not a JSON object", None
    if topic == schemas.EVENTS_TOPIC:
        for k in decode.EVENT_REQUIRED:
            if k not in obj:
                return f"missing key {k}", None
        dev, ok = _int(obj["device_id"])
        if not ok:
            return "bad device_id", None
        ts, ok = _time(obj["event_ts"])
        if not ok:
            return "bad time", None
        optional = []
        for key, read, default in (("user_id", _int, 1), ("lat", _num, 0.0), ("lon", _num, 0.0)):
            value, ok = read(obj[key]) if key in obj else (default, True)
            if not ok:
                return f"bad {key}", None
            optional.append(value)
        user, lat, lon = optional
        return None, (_text(obj["event_id"]), dev, user, _text(obj["event_type"]),
                      _text(obj["trigger_source"]), ts, lat, lon)
    if topic == schemas.HEALTH_TOPIC:
        for k in decode.HEALTH_REQUIRED:
            if k not in obj:
                return f"missing key {k}", None
        dev, ok = _int(obj["device_id"])
        if not ok:
            return "bad device_id", None
        ts, ok = _time(obj["reported_at"])
        if not ok:
            return "bad time", None
        bat, ok_b = _num(obj["battery_pct"])
        sig, ok_s = _num(obj["signal_strength_dbm"])
        if not (ok_b and ok_s):
            return "bad number", None
        onl, ok = _bool(obj["is_online"])
        if not ok:
            return "bad boolean", None
        return None, (dev, ts, bat, sig, onl)
    return "unknown topic", None


def _event(rest: bytes) -> tuple[str, bytes]:
    return ("access-events", b'{"event_id": "2-1", "device_id": 7, "event_ts": "2026-02-01T00:00:00", '
                             b'"event_type": "open", "trigger_source": "app", ' + rest + b'}')


# Made-up messages covering each rule; none of these come from a real device.
EDGE_MESSAGES = [
    ("access-events", b'{"event_id": "1-1", "device_id": 7, "event_ts": "2026-02-01T00:00:00", '
                      b'"event_type": "open", "trigger_source": "app"}'),
    ("access-events", b'{"event_id": "1-2", "device_id": "7", "event_ts": "2026-02-01 00:00:00.5", '
                      b'"event_type": "Open ", "trigger_source": "app", "extra": {"x": [1, 2]}}'),
    ("access-events", b'{"event_id": "1-3", "device_id": null, "event_ts": null, "event_type": null, '
                      b'"trigger_source": "app", "user_id": null, "lat": null, "lon": 12.5}'),
    ("access-events", b'{"event_id": "1-4", "device_id": 7.5, "event_ts": "2026-02-01T00:00:00", '
                      b'"event_type": "open", "trigger_source": "app"}'),
    ("access-events", b'{"event_id": "1-5", "device_id": 7, "event_ts": "2026-02-30T00:00:00", '
                      b'"event_type": "open", "trigger_source": "app"}'),
    ("access-events", b'{"event_id": "1-6", "device_id": 7, "event_ts": "2026-02-01T00:00:00Z", '
                      b'"event_type": "open", "trigger_source": "app"}'),
    ("access-events", b'{"event_id": "1-7", "device_id": 7, "event_type": "open", "trigger_source": "app"}'),
    ("access-events", b'{oops'),
    ("access-events", b''),
    ("access-events", b'null'),
    ("access-events", b'[1, 2]'),
    ("access-events", b'{"event_id": "1-8"} trailing'),
    ("access-events", b'\xff\xfe{"event_id": "1-9"}'),
    ("device-health", b'{"device_id": 7, "reported_at": "2026-02-01T01:00:00.123456", "battery_pct": "0.85", '
                      b'"signal_strength_dbm": -70, "is_online": "TRUE"}'),
    ("device-health", b'{"device_id": 7, "reported_at": "2026-02-01T01:00:00", "battery_pct": "high", '
                      b'"signal_strength_dbm": -70, "is_online": true}'),
    ("device-health", b'{"device_id": 7, "reported_at": "2026-02-01T01:00:00", "battery_pct": 50, '
                      b'"signal_strength_dbm": -70, "is_online": "yes"}'),
    ("device-health", b'{"device_id": 7, "reported_at": "2026-02-01T01:00:00", "battery_pct": null, '
                      b'"signal_strength_dbm": null, "is_online": null}'),
    ("device-health", b'{"device_id": 7, "reported_at": "2026-02-01T01:00:00", "battery_pct": 50}'),
    ("other-topic", b'{"device_id": 7}'),
    _event(b'"user_id": "abc"'), _event(b'"user_id": 7.0'), _event(b'"user_id": "12"'),
    _event(b'"lat": "north"'), _event(b'"lat": "12.5"'), _event(b'"lat": [1]'),
    _event(b'"lon": true'), _event(b'"lon": -1e1'), _event(b'"lat": null, "lon": ""'),
    _event(b'"device_id": 8'), _event(b'"device_id": "x"'), _event(b'"user_id": "abc", "user_id": 5'),
    _event(b'"lat": 3, "lat": null'), _event(b'"event_ts": "soon", "event_ts": "2026-02-02 00:00:00"'),
]


def _messages(spark, pairs):
    rows = [(None, bytearray(v), t, 0, i, dt.datetime(2026, 2, 1)) for i, (t, v) in enumerate(pairs)]
    return spark.createDataFrame(rows, schemas.DEVICE_MESSAGES)


def _compare(spark, messages):
    pairs = [(r.topic, bytes(r.value) if r.value is not None else None, r.partition, r.offset)
             for r in messages.collect()]
    decoded = decode.decode_messages(messages)
    got_reason = {(r.topic, r.partition, r.offset): r.reason
                  for r in decoded.select("topic", "partition", "offset", "reason").collect()}
    got_events = sorted(map(tuple, decode.accepted_events(decoded).collect()), key=repr)
    got_health = sorted(map(tuple, decode.accepted_health(decoded).collect()), key=repr)
    want_events, want_health = [], []
    for topic, value, part, off in pairs:
        reason, row = brute_force(topic, value)
        assert got_reason[(topic, part, off)] == reason, (value, got_reason[(topic, part, off)], reason)
        if row is not None:
            (want_events if topic == schemas.EVENTS_TOPIC else want_health).append(row)
    assert got_events == sorted(want_events, key=repr)
    assert got_health == sorted(want_health, key=repr)


def test_edge_messages(spark):
    _compare(spark, _messages(spark, EDGE_MESSAGES))


def test_recorded_topics(spark, data_dir):
    from hingewatch.sources.tables import read_messages

    _compare(spark, read_messages(spark, f"{data_dir}/sf0.01"))


def test_explicit_null_is_not_a_default(spark):
    decoded = decode.decode_messages(_messages(spark, EDGE_MESSAGES[:3]))
    rows = {r.event_id: r for r in decode.accepted_events(decoded).collect()}
    assert (rows["1-1"].user_id, rows["1-1"].lat, rows["1-1"].lon) == (1, 0.0, 0.0)
    assert (rows["1-3"].user_id, rows["1-3"].lat, rows["1-3"].lon) == (None, None, 12.5)
    assert rows["1-2"].device_id == 7 and rows["1-2"].event_type == "Open "


def test_last_value_of_a_repeated_key_counts(spark):
    decoded = decode.decode_messages(_messages(spark, [_event(b'"device_id": 8')]))
    assert [r.device_id for r in decode.accepted_events(decoded).collect()] == [8]


@pytest.mark.parametrize("value", [b"{oops", b"", b"null"])
def test_bad_values_do_not_stop_other_rows(spark, value):
    msgs = _messages(spark, [("access-events", value), EDGE_MESSAGES[0]])
    decoded = decode.decode_messages(msgs)
    assert decode.accepted_events(decoded).count() == 1
    assert decode.rejected(decoded).count() == 1


def test_each_message_is_parsed_once(spark):
    messages = spark.createDataFrame([], schemas.DEVICE_MESSAGES)
    events = decode.accepted_events(decode.decode_messages(messages)).where("device_id > 0")
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    # Two tell whether the value is a single object, one gives its keys.
    assert plan.count("from_json(") <= 3, plan


def test_json_is_read_once_and_nothing_is_checked_inside_the_reading(spark):
    """Spark interprets for each row what stands inside from_json."""
    messages = spark.createDataFrame([], schemas.DEVICE_MESSAGES)
    plan = decode.decode_messages(messages)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1, plan
    reading = next(line for line in plan.splitlines() if "from_json(" in line)
    assert "RLIKE" not in reading and "CASE WHEN" not in reading, reading


def test_restored_messages_are_parsed_a_few_times_only(spark):
    messages = spark.createDataFrame([], schemas.DEVICE_MESSAGES)
    events = decode.accepted_events(decode.decode_messages(decode.restore_from_event_id(messages)))
    plan = events._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") <= 9, plan


def test_decoding_stays_within_what_the_jvm_compiles(spark, capsys):
    """The JVM only interprets methods of more than 8,000 bytes."""
    messages = spark.createDataFrame([], schemas.DEVICE_MESSAGES)
    capsys.readouterr()
    decode.decode_messages(messages).explain(mode="codegen")
    sizes = [int(size) for size in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= 8000
