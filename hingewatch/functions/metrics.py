"""Metric and label expressions used by the models and the dashboard."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c) -> Column:
    """NaN becomes NULL, so it is skipped by means instead of spreading."""
    x = _col(c)
    return F.when(~F.isnan(x), x)


def online_indicator(flag) -> Column:
    """1.0 for an online report, 0.0 otherwise; a NULL flag counts as offline."""
    return F.when(_col(flag), F.lit(1.0)).otherwise(F.lit(0.0))


def count_where(cond: Column) -> Column:
    """Number of rows meeting ``cond``, 0 (never NULL) for an empty group."""
    return F.count_if(cond)


def safe_percent(num, den) -> Column:
    """``100 * num / den`` as a double; NULL when the denominator is 0 or NULL.

    Scaling before dividing rounds once, so the result is the correctly
    rounded value of the exact ratio times 100 for whole-number inputs.
    """
    return F.try_divide(F.lit(100.0) * _col(num).cast("double"), _col(den).cast("double"))


def percent_or_zero(num, den) -> Column:
    """``100 * num / den``, or 0.0 when there is nothing to divide by."""
    return F.coalesce(safe_percent(num, den), F.lit(0.0))


def mean_or_zero(c, scale: float = 1.0) -> Column:
    """Mean of the non-NULL values times ``scale``; 0.0 when there are none."""
    return F.coalesce(F.avg(_col(c)) * F.lit(float(scale)), F.lit(0.0))


def grouped_thousands(c) -> Column:
    """Whole number with a comma every three digits, e.g. 1,234,567."""
    return F.format_number(_col(c).cast("bigint"), 0)


def fixed_decimals(c, digits: int) -> Column:
    """Number rounded half-up to ``digits`` places without grouping commas."""
    return F.format_string(f"%.{digits}f", F.round(_col(c).cast("double"), digits))
