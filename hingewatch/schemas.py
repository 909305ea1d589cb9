"""Declared schemas of the raw tables and of the message topics."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_HOUSEHOLDS = T.StructType([
    T.StructField("household_id", T.LongType()),
    T.StructField("region", T.StringType()),
    T.StructField("timezone", T.StringType()),
])

RAW_DEVICES = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("household_id", T.LongType()),
    T.StructField("device_type", T.StringType()),
    T.StructField("model", T.StringType()),
    T.StructField("firmware_version", T.StringType()),
    T.StructField("installed_at", T.TimestampNTZType()),
])

RAW_ACCESS_EVENTS = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("device_id", T.LongType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("trigger_source", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("lat", T.DoubleType()),
    T.StructField("lon", T.DoubleType()),
])

RAW_DEVICE_HEALTH = T.StructType([
    T.StructField("device_id", T.LongType()),
    T.StructField("reported_at", T.TimestampNTZType()),
    T.StructField("battery_pct", T.DoubleType()),
    T.StructField("signal_strength_dbm", T.DoubleType()),
    T.StructField("is_online", T.BooleanType()),
])

RAW_SCHEMAS = {
    "raw_households": RAW_HOUSEHOLDS,
    "raw_devices": RAW_DEVICES,
    "raw_access_events": RAW_ACCESS_EVENTS,
    "raw_device_health": RAW_DEVICE_HEALTH,
}

# Records of the two message topics, in the column layout of a Kafka source.
DEVICE_MESSAGES = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampNTZType()),
])

EVENTS_TOPIC = "access-events"
HEALTH_TOPIC = "device-health"

# The event types the models count; anything else is an unknown type.
ACCEPTED_EVENT_TYPES = ("open", "close", "command_failed")

DAILY_SUMMARY_COLUMNS = (
    "device_id", "date", "total_events", "opens", "closes", "failures",
    "avg_battery_pct", "avg_signal_strength_dbm", "online_ratio",
)
