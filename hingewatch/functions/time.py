"""Time expressions over zoneless (``timestamp_ntz``) columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 local date-time with an optional fraction of up to six digits;
# a space may stand in for the 'T'.
ISO_LOCAL_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def calendar_date(ts) -> Column:
    """Calendar date of a timestamp."""
    return F.to_date(_col(ts))


def day_start(ts) -> Column:
    """Midnight of the timestamp's day, still a zoneless timestamp."""
    return F.to_date(_col(ts)).cast("timestamp_ntz")


def hour_start(ts) -> Column:
    """The timestamp truncated to its clock hour, zoneless."""
    c = _col(ts)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c),
                                F.lit(0), F.lit(0))


def iso_micros(ts) -> Column:
    """ISO-8601 text with exactly six fraction digits."""
    return F.date_format(_col(ts), "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")


def parse_iso_timestamp(text) -> Column:
    """Strict parse of ISO local date-time text; NULL when it is not one.

    The pattern check rejects zone suffixes, signs, date-only text and fractions
    longer than microseconds, which a plain cast would accept; the cast then
    rejects impossible calendar values such as February 30.
    """
    t = _col(text)
    return F.when(t.rlike(ISO_LOCAL_PATTERN),
                  F.regexp_replace(t, "T", " ").try_cast("timestamp_ntz"))


def epoch_millis(ts) -> Column:
    """Milliseconds since the epoch of a zoneless timestamp read as UTC."""
    return F.timestamp_diff("MILLISECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"),
                            _col(ts))


def seconds_between(later, earlier) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return F.timestamp_diff("MICROSECOND", _col(earlier), _col(later)) / F.lit(1_000_000.0)


def event_key(device_id, ts) -> Column:
    """Stream event id ``<device id>-<epoch milliseconds of the event time>``."""
    return F.concat_ws("-", _col(device_id).cast("string"), epoch_millis(ts).cast("string"))
