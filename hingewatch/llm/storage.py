"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from hingewatch.session import new_run_dir


def written(rows: DataFrame, job: str) -> DataFrame:
    """``rows`` written as Parquet to the shared folder and read back.

    Later steps start from the files, so a lost executor costs only the tasks
    it ran and nothing upstream is computed twice.
    """
    spark = rows.sparkSession
    path = f"{new_run_dir(spark, job)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)
