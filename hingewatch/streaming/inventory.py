"""What messages really carry, held against the declared message schema."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hingewatch.schemas import EVENTS_TOPIC, HEALTH_TOPIC
from hingewatch.streaming.decode import EVENT_DEFAULTS, EVENT_REQUIRED, HEALTH_REQUIRED, STRICT_JSON, opened

DECLARED = {EVENTS_TOPIC: (*EVENT_REQUIRED, *EVENT_DEFAULTS), HEALTH_TOPIC: HEALTH_REQUIRED}


def _json_type(value: Column, text: Column) -> Column:
    """Name of a value's JSON type. Numbers are told apart by how they are written."""
    kind = F.schema_of_variant(value)
    return (F.when(kind == "VOID", "null").when(kind == "STRING", "string").when(kind == "BOOLEAN", "boolean")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(text.rlike(r"^-?[0-9]+\z"), "integer").otherwise("number"))


def message_schema_inventory(messages: DataFrame) -> DataFrame:
    """One row per topic, top-level key and JSON type found: how many messages carry
    it and when they came, first and last.

    Counts messages whose value is one JSON object; of a repeated key the last
    value counts. ``declared`` tells whether the topic's schema has the key. A
    declared key that messages lack has a row of type ``absent`` for them, so the
    counts of each declared key add up to the topic's objects.
    """
    objects = opened(messages).where("_obj is not null").select("topic", "timestamp", F.col("value").cast("string").alias("text"))
    declared = F.array().cast("array<string>")
    for topic, keys in DECLARED.items():
        declared = F.when(F.col("topic") == topic, F.array(*map(F.lit, keys))).otherwise(declared)
    values, texts = (F.map_entries(F.from_json("text", kind, STRICT_JSON)) for kind in ("map<string,variant>", "map<string,string>"))
    # Last first, so that the first place of a key tells its last type. In an array of
    # one, all this is worked out once for a message, not for each key.
    read = F.array(F.struct(
        declared.alias("declared"), F.reverse(F.map_keys(F.from_json("text", "map<string,string>", STRICT_JSON))).alias("keys"),
        F.reverse(F.zip_with(values, texts, lambda v, t: _json_type(v.value, t.value))).alias("types")))
    rows = F.flatten(F.transform(read, _found))
    row = F.col("row")
    return (objects.select("topic", "timestamp", F.explode(rows).alias("row"))
            .groupBy("topic", row.key.alias("key"), row.json_type.alias("json_type"), row.declared.alias("declared"))
            .agg(F.count("*").alias("messages"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")))


def _found(message: Column) -> Column:
    """(key, json_type, declared) for each key that a message has or lacks."""
    def row(key: Column, json_type: Column) -> Column:
        return F.struct(key.alias("key"), json_type.alias("json_type"), F.array_contains(message.declared, key).alias("declared"))

    return F.concat(
        F.transform(F.array_distinct(message["keys"]), lambda k: row(
            k, F.get(message.types, F.array_position(message["keys"], k).cast("int") - 1))),
        F.transform(F.array_except(message.declared, message["keys"]), lambda k: row(k, F.lit("absent"))))
