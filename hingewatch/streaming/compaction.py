"""Merging the many small files that a stream leaves behind.

Every micro-batch adds a file or more to each day it touches. A merge writes a
day's rows again into few files, beside the old ones, and then names these files
in a manifest. Readers that start after that see the merged rows alone, and those
already reading keep the old files, so nobody misses a row or sees one twice. The
stream goes on meanwhile; batches that land during a merge stay as they are.

Files that a merge has replaced are never opened again. They stay in place for a
storage rule to expire: ``replaced_files`` lists them.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingewatch.schemas import EVENTS_TOPIC
from hingewatch.session import new_run_dir
from hingewatch.streaming import ingest
from hingewatch.streaming.ingest import LANDED_SCHEMAS, Landing

# A day may have one file more than it fills at this size.
FILE_BYTES = 128 << 20


def landed_files(spark: SparkSession, landing: Landing, topic: str) -> DataFrame:
    """Every file that holds valid rows: path, event_day, its rows and bytes. Only
    the files' footers are read."""
    file = F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_size").alias("size")
    return (ingest.landed_rows(spark, landing, topic).select("event_day", *file)
            .groupBy("path", "event_day").agg(F.count("*").alias("rows"), F.max("size").alias("bytes")))


def landed_days(spark: SparkSession, landing: Landing) -> DataFrame:
    """Rows, files and bytes of each topic's days. Rows without a time have a null day."""
    days = [landed_files(spark, landing, topic).groupBy(F.lit(topic).alias("topic"), F.col("event_day").alias("day"))
            .agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("bytes").alias("bytes"))
            for topic in LANDED_SCHEMAS]
    return reduce(DataFrame.unionByName, days)


def compact_landing(spark: SparkSession, landing: Landing) -> DataFrame:
    """Merge the files of every day that has more than it needs, in both tables.

    Returns topic, day, rows, files_before and files_after of all days. A second
    run finds nothing to do. Runs must not overlap.
    """
    before = f"{new_run_dir(spark, 'compaction')}/before"
    landed_days(spark, landing).write.parquet(before)
    days = spark.read.parquet(before)
    merges = ingest.read_if_there(spark, landing.compactions, ingest.COMPACTIONS_SCHEMA)
    generation = 1 + (merges.agg(F.coalesce(F.max("generation"), F.lit(0))).first()[0] if merges is not None else 0)
    upto = ingest.landed_metrics(spark, landing).agg(F.max("batch_id")).first()[0]
    crowded = days.where(F.col("files") > 1 + F.floor(F.col("bytes") / FILE_BYTES))
    for topic in LANDED_SCHEMAS:
        own = {r.day: max(1, r.bytes // (2 * FILE_BYTES)) for r in crowded.where(F.col("topic") == topic).collect()}
        if own:
            _merge(spark, landing, topic, own, generation, upto)
    after = landed_days(spark, landing).select("topic", "day", F.col("files").alias("files_after"))
    same = (days.topic == after.topic) & days.day.eqNullSafe(after.day)
    return days.join(after, same).select(
        days.topic, days.day, "rows", F.col("files").alias("files_before"), "files_after")


def _merge(spark: SparkSession, landing: Landing, topic: str, files: dict, generation: int, upto: int) -> None:
    """Write the rows of the days in ``files`` into as many files each, then name
    them in the manifest. The manifest's rows are one file, so they appear at once."""
    # Merged files pack better than small ones. So they are sized at twice the limit,
    # which keeps them few enough for what they hold in the end.
    several = {n: [day for day, m in files.items() if m == n] for n in set(files.values())}
    part = F.lit(0)
    for n, days in several.items():
        if n > 1:
            part = F.when(ingest.on_days("event_day", days), F.pmod(F.xxhash64("msg_partition", "msg_offset"), F.lit(n))).otherwise(part)
    rows = ingest.landed_rows(spark, landing, topic).where(ingest.on_days("event_day", list(files)) & (F.col("batch_id") <= upto))
    (rows.withColumnRenamed("batch_id", "landed_in").withColumn("batch_id", F.lit(-generation).cast("bigint"))
     .repartition("event_day", part).sortWithinPartitions("event_day", "device_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day", "batch_id")
     .parquet(landing.events if topic == EVENTS_TOPIC else landing.health))
    (spark.createDataFrame([(topic, day, generation, upto) for day in files], ingest.COMPACTIONS_SCHEMA)
     .coalesce(1).write.mode("append").parquet(landing.compactions))


def replaced_files(spark: SparkSession, landing: Landing, topic: str) -> DataFrame:
    """Paths of the files in a landed table that no reader opens any more."""
    path = landing.events if topic == EVENTS_TOPIC else landing.health
    every = spark.read.schema(LANDED_SCHEMAS[topic]).parquet(path).select(F.col("_metadata.file_path").alias("path")).distinct()
    return every.join(landed_files(spark, landing, topic), "path", "left_anti")
