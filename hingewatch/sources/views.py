"""Publishing models under their names for ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_views(spark: SparkSession, models: dict[str, DataFrame]) -> list[str]:
    """Register each model as a temporary view named after it."""
    for name, df in models.items():
        df.createOrReplaceTempView(name)
    return list(models)
