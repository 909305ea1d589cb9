"""Scans of the raw tables by logical name."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from hingewatch import schemas
from hingewatch.session import configure


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` under ``root`` (one Parquet dataset each)."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan a table; raw tables are read with their declared schema."""
    configure(spark)
    reader = spark.read
    schema = schemas.RAW_SCHEMAS.get(name) or (
        schemas.DEVICE_MESSAGES if name == "device_messages" else None)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class RawTables:
    """The four raw landing tables of one warehouse."""

    households: DataFrame
    devices: DataFrame
    events: DataFrame
    health: DataFrame


def load_raw(spark: SparkSession, root: str) -> RawTables:
    """Lazily scan the four raw tables under ``root``."""
    return RawTables(
        households=read_table(spark, root, "raw_households"),
        devices=read_table(spark, root, "raw_devices"),
        events=read_table(spark, root, "raw_access_events"),
        health=read_table(spark, root, "raw_device_health"),
    )


def read_messages(spark: SparkSession, root: str) -> DataFrame:
    """Batch scan of the recorded message topics."""
    return read_table(spark, root, "device_messages")
