"""Requests to be forgotten.

A request covers what its person did up to the time it was received. Covered rows
lose who and where, in every stored copy; the rest of the row stays, so that no
figure about devices changes. When a command happened counts, not when it arrived,
so rows that land later are erased by the next run, which opens only days that hold
any.

The topics themselves and backups of them lie outside a warehouse. They need an
expiry of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hingewatch.functions import parse_iso_timestamp
from hingewatch.plans.refresh import DAY, Warehouse
from hingewatch.session import configure
from hingewatch.sources.partitions import on_days, rewrite_parts
from hingewatch.streaming import ingest

PERSONAL = ("user_id", "lat", "lon")

# A JSON value behind one of the personal keys, also where the text breaks off.
_PERSONAL_VALUE = (r'("(?:user_id|lat|lon)"\s*:\s*)'
                   r'(?:"[^"\\]*+(?:\\.[^"\\]*+)*+"?|\{[^{}]*+\}?|\[[^\[\]]*+\]?|[^,}\]\s]++)')


def _marked(rows: DataFrame, requests: DataFrame, user: Column, time: Column) -> DataFrame:
    """``rows`` with ``_covered``: whether a request covers the row. A request without
    a time covers all that its person did, and any request a row without a time."""
    until = requests.where(F.col("user_id").isNotNull()).groupBy(F.col("user_id").alias("_user")).agg(
        F.max("requested_at").alias("_until"), F.bool_or(F.col("requested_at").isNull()).alias("_always"))
    covered = F.col("_user").isNotNull() & (F.col("_always") | F.col("_time").isNull() | (F.col("_time") <= F.col("_until")))
    return (rows.withColumn("_who", user).withColumn("_time", time)
            .join(until, F.col("_who") == F.col("_user"), "left")
            .select(*rows.columns, F.coalesce(covered, F.lit(False)).alias("_covered")))


def erase_people(events: DataFrame, requests: DataFrame, time: str = "created_at") -> DataFrame:
    """``events`` without the person and place of commands that ``requests`` cover."""
    return _without(_marked(events, requests, F.col("user_id"), F.col(time)))


def _without(marked: DataFrame) -> DataFrame:
    return marked.withColumns({c: F.when(~F.col("_covered"), F.col(c)) for c in PERSONAL}).drop("_covered")


def erase_from_messages(messages: DataFrame, requests: DataFrame) -> DataFrame:
    """Messages whose ``value`` no longer tells the person and place of covered
    commands. They needn't be valid JSON; all other bytes stay as they are."""
    return _blanked(_marked_messages(messages, requests))


def _text() -> Column:
    # One character for each byte, so that any bytes survive the way there and back.
    return F.decode("value", "ISO-8859-1")


def _marked_messages(messages: DataFrame, requests: DataFrame) -> DataFrame:
    def last(pattern: str) -> Column:
        return F.try_element_at(F.regexp_extract_all(_text(), F.lit(pattern), F.lit(1)), F.lit(-1))

    return _marked(messages, requests, last(r'"user_id"\s*:\s*"?(-?[0-9]+)').try_cast("bigint"),
                   parse_iso_timestamp(last(r'"event_ts"\s*:\s*"([^"]*+)"')))


def _blanked(marked: DataFrame) -> DataFrame:
    blank = F.encode(F.regexp_replace(_text(), _PERSONAL_VALUE, "$1null"), "ISO-8859-1")
    return marked.withColumn("value", F.when(F.col("_covered"), blank).otherwise(F.col("value"))).drop("_covered")


def erase_user_data(spark: SparkSession, wh: Warehouse, requests: DataFrame) -> None:
    """Erase covered persons and places from the raw events, batch-loaded and streamed,
    from the event fact and from refused messages.

    ``requests`` has user_id and requested_at. Files that a merge of stream files has
    replaced are erased too, although no reader opens them.
    """
    configure(spark)
    _erase(spark.read.parquet(wh.raw("raw_access_events")), requests, "created_at", wh.raw("raw_access_events"), (DAY,))
    fact = wh.mart("fct_access_events")
    _erase(spark.read.parquet(fact), requests, "event_ts", fact, (DAY, "source"))
    landing = wh.landing
    streamed = ingest.read_if_there(spark, landing.events, ingest.EVENTS_SCHEMA)
    if streamed is not None:
        _erase(streamed, requests, "created_at", landing.events, ("event_day", "batch_id"))
        refused = spark.read.schema(ingest.REJECTS_SCHEMA).parquet(landing.rejects)
        _rewrite(_marked_messages(refused, requests), _blanked, landing.rejects, ("batch_id",))


def _erase(rows: DataFrame, requests: DataFrame, time: str, path: str, columns: tuple[str, ...]) -> None:
    _rewrite(_marked(rows, requests, F.col("user_id"), F.col(time)), _without, path, columns)


def _rewrite(marked: DataFrame, erased, path: str, columns: tuple[str, ...]) -> None:
    """Write the parts of a table again that hold covered rows. Each row stays in its part."""
    parts = [r[0] for r in marked.where("_covered").select(columns[0]).distinct().collect()]
    if parts:
        rewrite_parts(erased(marked.where(on_days(columns[0], parts))), path, columns)
