"""Decoding and validation of topic messages as a pure DataFrame transform.

Batch tests and streaming micro-batches run the same expressions. A message
is accepted when its value is valid UTF-8 holding one JSON object with the
topic's required keys, and every present, non-null required value converts;
otherwise it gets the reason of the first rule it fails. Nothing is parsed in
Python: JSON is read into a string map on the JVM, which keeps explicit
``null`` apart from an absent key. If an object repeats a key, its last value
counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hingewatch.functions import iso_micros, parse_iso_timestamp
from hingewatch.schemas import EVENTS_TOPIC, HEALTH_TOPIC

EVENT_COLUMNS = ("event_id", "device_id", "user_id", "event_type", "trigger_source",
                 "created_at", "lat", "lon")
HEALTH_COLUMNS = ("device_id", "reported_at", "battery_pct", "signal_strength_dbm", "is_online")
EVENT_REQUIRED = ("event_id", "device_id", "event_ts", "event_type", "trigger_source")
HEALTH_REQUIRED = ("device_id", "reported_at", "battery_pct", "signal_strength_dbm", "is_online")
# Defaults for optional event keys that are absent (an explicit null stays NULL).
EVENT_DEFAULTS = {"user_id": 1, "lat": 0.0, "lon": 0.0}
LINEAGE_COLUMNS = ("msg_topic", "msg_partition", "msg_offset", "msg_timestamp")

_INTEGER_TEXT = r"^-?[0-9]+\z"
_NUMBER_TEXT = r"^-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?\z"
_JSON_MAP = T.MapType(T.StringType(), T.StringType())
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _has(key: str) -> Column:
    return F.array_contains("_keys", key)


def _get(key: str) -> Column:
    """The last value of ``key``; keys and values are held last first."""
    return F.get("_values", F.array_position("_keys", key).cast("int") - 1)


def _integer(key: str) -> Column:
    v = _get(key)
    return F.when(v.rlike(_INTEGER_TEXT), v.try_cast("bigint"))


def _number(key: str) -> Column:
    v = _get(key)
    return F.when(v.rlike(_NUMBER_TEXT), v.try_cast("double"))


def _boolean(key: str) -> Column:
    v = F.lower(_get(key))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def _converts(key: str, parsed: Column) -> Column:
    """The key's value is JSON null, or it converts."""
    return _get(key).isNull() | parsed.isNotNull()


def _first_failure(rules: list[tuple[Column, str]]) -> Column:
    out = F.lit(None).cast("string")
    for ok, reason in reversed(rules):
        out = F.when(~ok, F.lit(reason)).otherwise(out)
    return out


def _missing_key_rules(keys) -> list[tuple[Column, str]]:
    return [(_has(k), f"missing key {k}") for k in keys]


def _settled(rows: DataFrame, *names: str) -> DataFrame:
    """``rows`` whose columns ``names`` are worked out once for each row.

    Spark puts the expression of a column into every filter on it, down to the reading
    of the JSON, which would then run again for each key and each rule. It leaves the
    output of a generator as it is.

    It also makes one Java method of all that stands between two generators, and the
    JVM only interprets methods of more than 8,000 bytes, which is several times slower.
    """
    others = [c for c in rows.columns if c not in names]
    return rows.select(*others, F.inline(F.array(F.struct(*names)))).select(*rows.columns)


def opened(messages: DataFrame) -> DataFrame:
    """Messages with their value as the map ``_obj``, if it is valid UTF-8 and exactly one
    JSON object, and that object's keys and values, last first. Else the three are NULL.

    from_json reads the first object and ignores what follows it. In an array with the
    value's hash behind it, the hash comes second only if the value is exactly one JSON
    value. All is checked after the reading, as Spark interprets what stands inside
    from_json for each row. The hash is no key, since the JSON reader remembers all keys.
    """
    text, mark = F.col("value").cast("string"), F.md5("value")
    listed = F.from_json(F.concat(F.lit("["), text, F.lit(',{"hash":"'), mark, F.lit('"}]')), T.ArrayType(_JSON_MAP), STRICT_JSON)
    read = _settled(messages.withColumn("_read", listed), "_read")
    first, second = (F.get("_read", F.lit(i)) for i in (0, 1))
    one_object = F.is_valid_utf8(text) & text.rlike(r"^\s*\{") & (F.size("_read") == 2) & (second["hash"] == mark)
    return read.select(*messages.columns, F.when(one_object, first).alias("_obj")).select(
        "*", F.reverse(F.map_keys("_obj")).alias("_keys"), F.reverse(F.map_values("_obj")).alias("_values"))


# Event ids name the device and the event's milliseconds since 1970.
_EVENT_ID = r"^([0-9]+)-([0-9]+)\z"
_LAST_MILLISECOND = 253402300799999  # of the year 9999, the last that a message can state


def restore_from_event_id(messages: DataFrame) -> DataFrame:
    """Access-event messages whose device or time is absent or unreadable get it from
    their event id, if that names it. JSON null is readable. All else stays as it is.

    What is restored follows the other keys, as the last value of a key counts.
    """
    def unfit(key: str, parsed: Column) -> Column:
        return ~_has(key) | ~_converts(key, parsed)

    def named(part: int) -> Column:
        return F.regexp_extract(_get("event_id"), _EVENT_ID, part).try_cast("bigint")

    at = F.when(named(2) <= _LAST_MILLISECOND, iso_micros(
        F.timestamp_add("MILLISECOND", named(2), F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))))
    device = F.concat(F.lit(',"device_id":'), named(1).cast("string"))
    time = F.concat(F.lit(',"event_ts":"'), at, F.lit('"'))
    restored = F.concat(F.regexp_replace(F.col("value").cast("string"), r"\}\s*\z", ""),
                        F.when(unfit("device_id", _integer("device_id")), device).otherwise(""),
                        F.when(unfit("event_ts", parse_iso_timestamp(_get("event_ts"))), time).otherwise(""), F.lit("}"))
    value = F.when(_get("event_id").rlike(_EVENT_ID), restored).cast("binary")
    return _settled(opened(messages).withColumn("value", F.coalesce(value, "value")).select(*messages.columns), "value")


def decode_messages(messages: DataFrame, *more: str) -> DataFrame:
    """Every message with its decoded event or health fields and ``reason``.

    ``reason`` is NULL for an accepted message. Output keeps the message's
    topic, partition, offset, timestamp and value, and its columns ``more``.
    """
    text = F.col("value").cast("string")
    utf8 = F.col("value").isNotNull() & F.is_valid_utf8(text)
    topic = F.col("topic")
    objects = opened(messages.select("topic", "partition", "offset", "timestamp", "value", *more, utf8.alias("_utf8")))
    base = _settled(objects.withColumn("_obj", F.col("_obj").isNotNull()), "_utf8", "_obj", "_keys", "_values")

    ev = {
        "event_id": _get("event_id"),
        "device_id": _integer("device_id"),
        "user_id": F.when(_has("user_id"), _integer("user_id")).otherwise(
            F.lit(EVENT_DEFAULTS["user_id"]).cast("bigint")),
        "event_type": _get("event_type"),
        "trigger_source": _get("trigger_source"),
        "created_at": parse_iso_timestamp(_get("event_ts")),
        "lat": F.when(_has("lat"), _number("lat")).otherwise(F.lit(EVENT_DEFAULTS["lat"])),
        "lon": F.when(_has("lon"), _number("lon")).otherwise(F.lit(EVENT_DEFAULTS["lon"])),
    }
    hl = {
        "device_id": _integer("device_id"),
        "reported_at": parse_iso_timestamp(_get("reported_at")),
        "battery_pct": _number("battery_pct"),
        "signal_strength_dbm": _number("signal_strength_dbm"),
        "is_online": _boolean("is_online"),
    }
    is_ev, is_hl = topic == EVENTS_TOPIC, topic == HEALTH_TOPIC
    with_event = _settled(base.withColumn(
        "event", F.struct(*[F.when(is_ev, c).alias(k) for k, c in ev.items()])), "event")
    parsed = _settled(with_event.withColumn(
        "health", F.struct(*[F.when(is_hl, c).alias(k) for k, c in hl.items()])), "health")

    event, health = F.col("event"), F.col("health")
    event_rules = _missing_key_rules(EVENT_REQUIRED) + [
        (_converts("device_id", event.device_id), "bad device_id"),
        (_converts("event_ts", event.created_at), "bad time"),
        *[(~_has(key) | _converts(key, event[key]), f"bad {key}") for key in EVENT_DEFAULTS],
    ]
    health_rules = _missing_key_rules(HEALTH_REQUIRED) + [
        (_converts("device_id", health.device_id), "bad device_id"),
        (_converts("reported_at", health.reported_at), "bad time"),
        (_converts("battery_pct", health.battery_pct), "bad number"),
        (_converts("signal_strength_dbm", health.signal_strength_dbm), "bad number"),
        (_converts("is_online", health.is_online), "bad boolean"),
    ]
    reason = (F.when(~F.col("_utf8"), F.lit("invalid UTF-8"))
              .when(~F.col("_obj"), F.lit("not a JSON object"))
              .when(is_ev, _first_failure(event_rules))
              .when(is_hl, _first_failure(health_rules))
              .otherwise(F.lit("unknown topic")))
    decoded = parsed.select("topic", "partition", "offset", "timestamp", "value", reason.alias("reason"),
                            "event", "health", *more)
    return _settled(decoded, "reason")


def _lineage() -> list[Column]:
    return [F.col("topic").alias("msg_topic"), F.col("partition").alias("msg_partition"),
            F.col("offset").alias("msg_offset"), F.col("timestamp").alias("msg_timestamp")]


def accepted_events(decoded: DataFrame, lineage: bool = False, *more: str) -> DataFrame:
    """Accepted access-event messages as raw event rows. Columns ``more`` are kept."""
    rows = decoded.where((F.col("topic") == EVENTS_TOPIC) & F.col("reason").isNull())
    cols = [F.col(f"event.{c}").alias(c) for c in EVENT_COLUMNS]
    return rows.select(*cols, *(_lineage() if lineage else []), *more)


def accepted_health(decoded: DataFrame, lineage: bool = False) -> DataFrame:
    """Accepted device-health messages as raw health rows."""
    rows = decoded.where((F.col("topic") == HEALTH_TOPIC) & F.col("reason").isNull())
    cols = [F.col(f"health.{c}").alias(c) for c in HEALTH_COLUMNS]
    return rows.select(*cols, *(_lineage() if lineage else []))


def rejected(decoded: DataFrame) -> DataFrame:
    """Refused messages with the reason of their first failed rule."""
    return decoded.where(F.col("reason").isNotNull()).select(
        "topic", "partition", "offset", "value", "reason", "timestamp")
