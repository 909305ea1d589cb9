"""Relational database tables through Spark's JDBC data source.

Writes replace a table's rows (truncate, keeping its definition) in batches,
committed per partition; reads split on a numeric column into parallel
range queries. The driver class of the target database must be on the
classpath.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def jdbc_write(df: DataFrame, url: str, table: str, mode: str = "overwrite",
               properties: dict | None = None, batch_size: int = 10_000,
               partitions: int | None = None) -> None:
    """Reload (``overwrite``) or append to ``table``.

    Overwrite truncates instead of dropping, so grants and indexes survive;
    ``partitions`` caps concurrent connections to the database.
    """
    out = df.coalesce(partitions) if partitions else df
    writer = (out.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", str(batch_size)).option("truncate", "true").mode(mode))
    for k, v in (properties or {}).items():
        writer = writer.option(k, v)
    writer.save()


def jdbc_read(spark: SparkSession, url: str, query_or_table: str, split_column: str | None = None,
              partitions: int = 8, properties: dict | None = None) -> DataFrame:
    """Read a table or a ``(SELECT ...) alias`` subquery, in parallel when a
    numeric ``split_column`` is given (its bounds are read first)."""
    base = spark.read.format("jdbc").option("url", url)
    for k, v in (properties or {}).items():
        base = base.option(k, v)
    if split_column is None:
        return base.option("dbtable", query_or_table).load()
    bounds = (base.option("query", f"SELECT min({split_column}) AS lo, max({split_column}) AS hi "
                                   f"FROM {query_or_table}").load().first())
    if bounds is None or bounds["lo"] is None:
        return base.option("dbtable", query_or_table).load()
    return (base.option("dbtable", query_or_table)
            .option("partitionColumn", split_column)
            .option("lowerBound", str(bounds["lo"])).option("upperBound", str(int(bounds["hi"]) + 1))
            .option("numPartitions", str(partitions)).load())


def publish_marts(dim_device: DataFrame, summary: DataFrame, url: str,
                  properties: dict | None = None) -> None:
    """Replace the device dimension and the daily summary in the database."""
    jdbc_write(dim_device, url, "dim_device", properties=properties)
    jdbc_write(summary, url, "fct_device_daily_summary", properties=properties)


def read_summary(spark: SparkSession, url: str, properties: dict | None = None) -> DataFrame:
    """The published summary, read in parallel ranges of device id."""
    df = jdbc_read(spark, url, "fct_device_daily_summary", split_column="device_id",
                   properties=properties)
    return df.select(F.col("device_id").cast("bigint"), F.col("date").cast("timestamp_ntz"),
                     *[F.col(c) for c in df.columns if c not in ("device_id", "date")])
