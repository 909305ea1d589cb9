"""Household and device dimensions, device history and dimension merges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hingewatch.operators.staging import stg_devices, stg_households

DIM_DEVICE_COLUMNS = ("device_key", "device_id", "household_id", "device_type", "model",
                      "firmware_version", "installed_date")


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column]) -> DataFrame:
    """Keep the first row of each key under ``order``.

    Catalyst turns rank-then-filter into a group limit on both sides of the
    shuffle, so only one candidate per key and map task crosses the network.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return (df.withColumn("_rank", F.row_number().over(w))
              .where(F.col("_rank") == 1)
              .drop("_rank"))


def installation_order() -> list[Column]:
    """Newest installation first: install date descending with NULL first,
    then install time, firmware, model, type and household descending with
    NULL last."""
    return [
        F.to_date("installed_at").desc_nulls_first(),
        F.col("installed_at").desc_nulls_last(),
        F.col("firmware_version").desc_nulls_last(),
        F.col("model").desc_nulls_last(),
        F.col("device_type").desc_nulls_last(),
        F.col("household_id").desc_nulls_last(),
    ]


def dim_household(raw_households: DataFrame) -> DataFrame:
    """Every household line with ``household_key`` equal to its id.

    Repeated lines are kept on purpose: the unique check reports them, and the
    facts show their effect (each listing multiplies the household's rows).
    """
    return stg_households(raw_households).select(
        F.col("household_id").alias("household_key"), "household_id", "region", "timezone")


def _dimension_columns() -> list:
    return [F.col("device_id").alias("device_key"), "device_id", "household_id", "device_type",
            "model", "firmware_version", F.to_date("installed_at").alias("installed_date")]


def _as_dimension(devices: DataFrame) -> DataFrame:
    return devices.select(*_dimension_columns())


def current_installations(raw_devices: DataFrame) -> DataFrame:
    """The winning installation record of each device, all raw columns kept."""
    return latest_per_key(stg_devices(raw_devices), ["device_id"], installation_order())


def dim_device(raw_devices: DataFrame) -> DataFrame:
    """One row per device: its current (newest) installation record."""
    return _as_dimension(current_installations(raw_devices))


def device_profile(dim_dev: DataFrame, dim_hh: DataFrame, how: str = "left") -> DataFrame:
    """Devices with their household's attributes, one row per household listing.

    Joining the two dimensions once, before they meet the large event table,
    replaces two joins against the events by one. ``how="left"`` keeps devices
    whose household is unknown (attributes NULL); ``"inner"`` drops them.
    """
    hh = dim_hh.select("household_key", F.col("household_id").alias("_hh_id"), "region", "timezone")
    joined = dim_dev.join(hh, dim_dev["household_id"] == hh["_hh_id"], how)
    return joined.select("device_id", "device_key", "household_id", "device_type", "model",
                         "firmware_version", "installed_date", "household_key", "region", "timezone")


def fact_multiplicity(dim_dev: DataFrame, dim_hh: DataFrame) -> DataFrame:
    """How many event-fact rows each known device's events become.

    A device whose household is listed k times yields k fact rows per event;
    a device without a matching household yields one.
    """
    listings = (dim_hh.where(F.col("household_id").isNotNull())
                .groupBy("household_id").agg(F.count(F.lit(1)).alias("_listings")))
    return (dim_dev.select("device_id", "household_id")
            .join(listings, "household_id", "left")
            .select("device_id", F.coalesce("_listings", F.lit(1)).cast("bigint").alias("fact_rows")))


def dim_device_with_time(raw_devices: DataFrame) -> DataFrame:
    """``dim_device`` plus the winning record's full ``installed_at``, as stored
    for later merges."""
    cur = current_installations(raw_devices)
    return cur.select(*_dimension_columns(), "installed_at")


def merge_device_dimension(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert new installation records into a stored device dimension.

    ``current`` is a dimension (``DIM_DEVICE_COLUMNS``, optionally with the
    winner's ``installed_at``); ``changes`` holds raw installation records.
    Each touched device keeps the winner of its current row and its change
    rows under the installation order, so merging a batch twice, or in
    pieces, gives the same dimension as a rebuild from all records. Devices
    the batch does not touch pass through without being re-ranked. The
    result keeps ``installed_at`` when ``current`` has it.
    """
    keep_time = "installed_at" in current.columns
    staged = stg_devices(changes)
    # Without a stored install time, midnight of the stored date stands in;
    # it only matters against a change row installed later on the same day.
    stored_time = (F.col("installed_at") if keep_time
                   else F.col("installed_date").cast("timestamp_ntz"))
    stored = current.select(
        "device_id", "household_id", "device_type", "model", "firmware_version",
        stored_time.alias("installed_at"), F.lit(0).alias("_from_change"))
    touched = staged.select("device_id").distinct()
    candidates = (stored.join(touched, "device_id", "left_semi")
                  .unionByName(staged.withColumn("_from_change", F.lit(1))))
    # On a full tie the stored row keeps its place.
    winners = latest_per_key(candidates, ["device_id"],
                             installation_order() + [F.col("_from_change").asc()])
    cols = list(DIM_DEVICE_COLUMNS) + (["installed_at"] if keep_time else [])
    merged = winners.select(*_dimension_columns(), "installed_at")
    untouched = current.join(touched, "device_id", "left_anti")
    return untouched.select(*cols).unionByName(merged.select(*cols))


def device_history_scd2(raw_devices: DataFrame) -> DataFrame:
    """Validity intervals of every distinct installation record of a device.

    Rows without a device or an install time are left out and exact repeats
    collapse. Per device, records are ordered by install time and then by
    firmware, model, type and household (NULL last); each record is valid from
    its install time until the next record's install time. Windows here span
    one device's installation records, a handful of rows each.
    """
    recs = (stg_devices(raw_devices)
            .where(F.col("device_id").isNotNull() & F.col("installed_at").isNotNull())
            .distinct())
    w = Window.partitionBy("device_id").orderBy(
        F.col("installed_at").asc(), F.col("firmware_version").asc_nulls_last(),
        F.col("model").asc_nulls_last(), F.col("device_type").asc_nulls_last(),
        F.col("household_id").asc_nulls_last())
    nxt = F.lead("installed_at").over(w)
    return recs.select(
        "device_id", "household_id", "device_type", "model", "firmware_version",
        F.col("installed_at").alias("valid_from"),
        nxt.alias("valid_to"),
        nxt.isNull().alias("is_current"))
