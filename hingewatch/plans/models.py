"""The modelled warehouse: lazily composed staging, dimension and fact plans."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from hingewatch.operators import dimensions, facts, staging, wide
from hingewatch.operators.filters import filter_date_range
from hingewatch.sources.tables import RawTables, load_raw


@dataclass
class Models:
    """Every model of the star schema over one set of raw tables.

    Properties build Catalyst plans, nothing runs until an action, and plans
    that share a model share its definition.
    """

    raw: RawTables

    @cached_property
    def stg_access_events(self) -> DataFrame:
        return staging.stg_access_events(self.raw.events)

    @cached_property
    def stg_devices(self) -> DataFrame:
        return staging.stg_devices(self.raw.devices)

    @cached_property
    def stg_households(self) -> DataFrame:
        return staging.stg_households(self.raw.households)

    @cached_property
    def stg_device_health(self) -> DataFrame:
        return staging.stg_device_health(self.raw.health)

    @cached_property
    def dim_household(self) -> DataFrame:
        return dimensions.dim_household(self.raw.households)

    @cached_property
    def dim_device(self) -> DataFrame:
        return dimensions.dim_device(self.raw.devices)

    @cached_property
    def fct_access_events(self) -> DataFrame:
        return facts.fct_access_events(self.raw.events, self.dim_device, self.dim_household)

    @cached_property
    def daily_event_counts(self) -> DataFrame:
        return facts.daily_event_counts(self.raw.events, self.dim_device, self.dim_household)

    @cached_property
    def daily_health(self) -> DataFrame:
        return facts.daily_health(self.raw.health)

    @cached_property
    def device_daily_summary(self) -> DataFrame:
        return facts.device_daily_summary(self.daily_event_counts, self.daily_health)

    @cached_property
    def daily_wide(self) -> DataFrame:
        return wide.daily_wide(self.device_daily_summary, self.dim_device, self.dim_household)

    @cached_property
    def events_wide(self) -> DataFrame:
        return wide.events_wide_from_raw(self.raw.events, self.dim_device, self.dim_household)

    def events_wide_counts(self, *keys) -> DataFrame:
        """``events_wide`` pre-counted by device and ``keys`` (see ``weighted_events_wide``)."""
        return wide.weighted_events_wide(self.raw.events, self.dim_device, self.dim_household,
                                         list(keys))

    def for_days(self, start, end=None) -> "Models":
        """Models whose facts cover only calendar days ``start`` to ``end``.

        The summary and both wide tables are per-day aggregates, so restricting
        raw events and health to the days first gives the same rows for those
        days while letting both scans skip everything else. Dimensions keep all
        installation records.
        """
        if start is None and end is None:
            return self
        return Models(RawTables(
            households=self.raw.households, devices=self.raw.devices,
            events=filter_date_range(self.raw.events, "created_at", start, end),
            health=filter_date_range(self.raw.health, "reported_at", start, end)))

    def quality_inputs(self) -> dict[str, DataFrame]:
        """The models the declared checks look at, by model name."""
        return {
            "stg_access_events": self.stg_access_events,
            "dim_device": self.dim_device,
            "dim_household": self.dim_household,
            "fct_access_events": self.fct_access_events,
            "fct_device_daily_summary": self.device_daily_summary,
        }

    def published(self) -> dict[str, DataFrame]:
        """The eight models published under their names."""
        return {
            "stg_access_events": self.stg_access_events,
            "stg_devices": self.stg_devices,
            "stg_households": self.stg_households,
            "stg_device_health": self.stg_device_health,
            "dim_household": self.dim_household,
            "dim_device": self.dim_device,
            "fct_access_events": self.fct_access_events,
            "fct_device_daily_summary": self.device_daily_summary,
        }


def models(spark: SparkSession, root: str) -> Models:
    """Models over the raw tables stored under ``root``."""
    return Models(load_raw(spark, root))
