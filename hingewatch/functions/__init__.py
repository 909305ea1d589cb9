"""Column expressions shared by the operators: times, metrics and labels."""

from hingewatch.functions.time import (
    calendar_date, day_start, hour_start, iso_micros, parse_iso_timestamp,
    epoch_millis, event_key, seconds_between,
)
from hingewatch.functions.metrics import (
    nan_to_null, online_indicator, safe_percent, percent_or_zero, mean_or_zero,
    count_where, grouped_thousands, fixed_decimals,
)

__all__ = [
    "calendar_date", "day_start", "hour_start", "iso_micros", "parse_iso_timestamp",
    "epoch_millis", "event_key", "seconds_between", "nan_to_null", "online_indicator",
    "safe_percent", "percent_or_zero", "mean_or_zero", "count_where",
    "grouped_thousands", "fixed_decimals",
]
