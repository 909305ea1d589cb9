"""The dashboard's filter selection, applied the same way to both wide tables."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Filters:
    """One dashboard selection. ``None`` means "all" for every field.

    Dates are inclusive calendar days; a start without an end selects one day.
    Text filters compare exactly, and a NULL value never matches.
    """

    start: dt.date | None = None
    end: dt.date | None = None
    region: str | None = None
    model: str | None = None
    device_type: str | None = None


def filter_date_range(df: DataFrame, date_col: str, start, end=None) -> DataFrame:
    """Rows whose calendar day lies in ``[start, end]``."""
    if start is None and end is None:
        return df
    day = F.to_date(F.col(date_col))
    cond = F.lit(True)
    if start is not None:
        cond = cond & (day >= F.lit(start).cast("date"))
    last = end if end is not None else start
    if last is not None:
        cond = cond & (day <= F.lit(last).cast("date"))
    return df.where(cond)


def _equals(df: DataFrame, col: str, value: str | None) -> DataFrame:
    return df if value is None else df.where(F.col(col) == F.lit(value))


def filter_region(df: DataFrame, region: str | None = None) -> DataFrame:
    """Rows of exactly this region (all rows when ``None``)."""
    return _equals(df, "region", region)


def filter_model(df: DataFrame, model: str | None = None) -> DataFrame:
    """Rows of exactly this device model (all rows when ``None``)."""
    return _equals(df, "model", model)


def filter_device_type(df: DataFrame, device_type: str | None = None) -> DataFrame:
    """Rows of exactly this device type (all rows when ``None``)."""
    return _equals(df, "device_type", device_type)


def apply_filters(df: DataFrame, filters: Filters | None, date_col: str) -> DataFrame:
    """AND of the date range and the region, model and device-type matches."""
    if filters is None:
        return df
    out = filter_date_range(df, date_col, filters.start, filters.end)
    out = filter_region(out, filters.region)
    out = filter_model(out, filters.model)
    return filter_device_type(out, filters.device_type)


def filter_present(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows where every listed metric is present."""
    return df.na.drop(subset=list(cols))
