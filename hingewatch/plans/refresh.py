"""Warehouse jobs: full refresh, stream-driven incremental refresh, dimension merge.

A warehouse folder holds the typed raw tables, the published marts and the
quality report. Event and health tables and both facts are partitioned by
calendar day, so a refresh rewrites only the days it touches and readers of a
day prune every other partition. Marts are rebuilt from the written raw
tables, never from the upstream plan, which keeps lineage short and lets a
lost executor recompute only from stored files.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hingewatch import schemas
from hingewatch.functions import calendar_date
from hingewatch.operators import dimensions, facts, quality
from hingewatch.session import configure
from hingewatch.sources.csv import table_ensure, table_reload
from hingewatch.sources.partitions import on_days, replace_parts
from hingewatch.sources.tables import RawTables
from hingewatch.streaming import ingest
from hingewatch.streaming.reports import union_raw_events

DAY = "day"  # partition column of day-partitioned tables


@dataclass(frozen=True)
class Warehouse:
    """Table locations under one warehouse folder."""

    root: str

    def raw(self, name: str) -> str:
        return f"{self.root}/raw/{name}"

    def refused(self, name: str) -> str:
        """Lines or rows that couldn't become part of a raw table."""
        return f"{self.root}/refused/{name}"

    def mart(self, name: str) -> str:
        return f"{self.root}/marts/{name}"

    @property
    def quality_report(self) -> str:
        return f"{self.quality}/report"

    @property
    def quality(self) -> str:
        return f"{self.root}/marts/quality"

    @property
    def unread_cells(self) -> str:
        return f"{self.root}/raw/unread_cells"

    @property
    def landing(self) -> ingest.Landing:
        return ingest.Landing(f"{self.root}/stream")


# Day-partitioned raw tables and the column whose calendar day partitions them.
_RAW_DAY_COLUMN = {"raw_access_events": "created_at", "raw_device_health": "reported_at"}


def read_raw(spark: SparkSession, wh: Warehouse, name: str, days: list | None = None) -> DataFrame:
    """A typed raw table, or what a day-partitioned one holds for ``days``."""
    rows = spark.read.schema(schemas.RAW_SCHEMAS[name]).parquet(wh.raw(name))
    if days is not None:
        rows = rows.where(on_days(DAY, days))
    return rows.select(*schemas.RAW_SCHEMAS[name].fieldNames())


def read_mart(spark: SparkSession, wh: Warehouse, name: str) -> DataFrame:
    return spark.read.parquet(wh.mart(name)).drop(DAY, "source")


def read_all_events(spark: SparkSession, wh: Warehouse) -> DataFrame:
    """Raw events of the batch tables and of the stream."""
    events = read_raw(spark, wh, "raw_access_events")
    if _exists(spark, wh.landing.events, ingest.EVENTS_SCHEMA):
        events = union_raw_events(events, ingest.landed_events(spark, wh.landing))
    return events


def load_raw_tables(spark: SparkSession, raw: RawTables, wh: Warehouse) -> None:
    """Replace the four typed raw tables (create them first if absent)."""
    sources = {"raw_households": raw.households, "raw_devices": raw.devices,
               "raw_access_events": raw.events, "raw_device_health": raw.health}
    for name, df in sources.items():
        _store_raw(spark, name, df, wh)


def _store_raw(spark: SparkSession, name: str, df: DataFrame, wh: Warehouse) -> None:
    schema = schemas.RAW_SCHEMAS[name]
    typed = df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
    if name in _RAW_DAY_COLUMN:
        table_reload(typed.withColumn(DAY, calendar_date(_RAW_DAY_COLUMN[name]))
                     .hint("rebalance", DAY), wh.raw(name), (DAY,))
    else:
        table_ensure(spark, wh.raw(name), schema)
        table_reload(typed, wh.raw(name))


@dataclass
class RefreshResult:
    """Outcome of a refresh: where the marts are and how the checks went."""

    warehouse: Warehouse
    failed_checks: int

    @property
    def passed(self) -> bool:
        return self.failed_checks == 0


def publish_marts(spark: SparkSession, wh: Warehouse) -> None:
    """Rebuild dimensions, event fact and daily summary from the raw tables and landed stream rows."""
    table_reload(dimensions.dim_household(read_raw(spark, wh, "raw_households")), wh.mart("dim_household"))
    table_reload(dimensions.dim_device_with_time(read_raw(spark, wh, "raw_devices")), wh.mart("dim_device"))
    # Rebalancing gathers each day in few files and still splits a busy one.
    for name, rows in (("fct_access_events", _event_fact), ("daily_partials", _daily_partials)):
        table_reload(rows(spark, wh).hint("rebalance", DAY, "source"), wh.mart(name), (DAY, "source"))
    table_reload(_daily_summary(spark, wh), wh.mart("fct_device_daily_summary"), (DAY,))


def rebuild_days(spark: SparkSession, wh: Warehouse, days: list) -> None:
    """Bring the event fact and the daily summary up to date on ``days`` (None stands
    for rows without a time), whose stored raw rows have changed. Other days stay."""
    replace_parts(_event_fact(spark, wh, days), wh.mart("fct_access_events"), (DAY, "source"), days)
    replace_parts(_daily_partials(spark, wh, days), wh.mart("daily_partials"), (DAY, "source"), days)
    replace_parts(_daily_summary(spark, wh, days), wh.mart("fct_device_daily_summary"), (DAY,), days)


BATCH_SOURCE = "batch"


def _stream_source(batch_id) -> F.Column:
    return F.format_string("s%012d", F.lit(batch_id) if isinstance(batch_id, int) else batch_id)


def sourced_rows(spark: SparkSession, wh: Warehouse, name: str, days: list | None = None) -> DataFrame:
    """Rows of a day-partitioned raw table and those streamed into it, with their source.

    Stream rows keep their own batch ids as sources, the same keys the
    incremental refresh writes, so replaying a landed batch later overwrites
    what the marts hold of it instead of adding to it.
    """
    rows = read_raw(spark, wh, name, days).withColumn("source", F.lit(BATCH_SOURCE))
    if not _exists(spark, wh.landing.events, ingest.EVENTS_SCHEMA):
        return rows
    topic = schemas.EVENTS_TOPIC if name == "raw_access_events" else schemas.HEALTH_TOPIC
    landed = ingest.landed_rows(spark, wh.landing, topic)
    if days is not None:
        landed = landed.where(on_days("event_day", days))
    return rows.unionByName(landed.select(*schemas.RAW_SCHEMAS[name].fieldNames(), _stream_source(F.col("batch_id")).alias("source")))


def _event_fact(spark: SparkSession, wh: Warehouse, days: list | None = None) -> DataFrame:
    dim_dev = read_mart(spark, wh, "dim_device").drop("installed_at")
    fact = facts.fct_access_events(sourced_rows(spark, wh, "raw_access_events", days), dim_dev,
                                   read_mart(spark, wh, "dim_household"), "source")
    return fact.withColumn(DAY, calendar_date("event_ts"))


def _daily_partials(spark: SparkSession, wh: Warehouse, days: list | None = None) -> DataFrame:
    return facts.daily_partials(sourced_rows(spark, wh, "raw_access_events", days),
                                sourced_rows(spark, wh, "raw_device_health", days),
                                extra_keys=["source"]).withColumn(DAY, F.to_date("date"))


def _daily_summary(spark: SparkSession, wh: Warehouse, days: list | None = None) -> DataFrame:
    partials = read_partials(spark, wh)
    if days is not None:
        partials = partials.where(on_days(DAY, days))
    mult = dimensions.fact_multiplicity(read_mart(spark, wh, "dim_device"), read_mart(spark, wh, "dim_household"))
    return facts.summary_from_partials(partials, mult).withColumn(DAY, F.to_date("date"))


def _exists(spark: SparkSession, path: str, schema) -> bool:
    return ingest.read_if_there(spark, path, schema) is not None


def read_partials(spark: SparkSession, wh: Warehouse) -> DataFrame:
    return spark.read.parquet(wh.mart("daily_partials"))


def run_quality_checks(spark: SparkSession, wh: Warehouse) -> int:
    """Evaluate the declared checks on the published tables. Store the report and
    its outcome, and return how many checks failed."""
    models = {
        "stg_access_events": read_all_events(spark, wh),
        "dim_device": read_mart(spark, wh, "dim_device"),
        "dim_household": read_mart(spark, wh, "dim_household"),
        "fct_access_events": read_mart(spark, wh, "fct_access_events"),
        "fct_device_daily_summary": read_mart(spark, wh, "fct_device_daily_summary"),
    }
    report = quality.store_report(quality.quality_report(models), wh.quality)
    return report.where(~F.col("passed")).count()


def full_refresh(spark: SparkSession, raw: RawTables, wh: Warehouse,
                 fail_on_violations: bool = True) -> RefreshResult:
    """Nightly job: reload raw tables, rebuild marts, run the checks.

    Marts are published before the checks run; any violation then fails the
    job (``QualityCheckFailed``) unless ``fail_on_violations`` is off. Every
    step replaces what it writes, so rerunning on the same input changes
    nothing.
    """
    configure(spark)
    load_raw_tables(spark, raw, wh)
    publish_marts(spark, wh)
    failed = run_quality_checks(spark, wh)
    result = RefreshResult(wh, failed)
    if failed and fail_on_violations:
        raise quality.QualityCheckFailed(f"{failed} quality checks failed; see {wh.quality_report}")
    return result


class IncrementalRefresh:
    """Bring the event fact and the daily summary up to date as streamed rows land.

    Each landed micro-batch adds its events to the fact, in partitions of its
    own. It also stores its own device-day partials (additive
    sums) under its batch id, then the calendar days it touches in either
    topic are recomputed from all partials of those days, and only those day
    partitions of the summary are replaced. The cost follows the touched
    days' partials, not their raw rows. Because a day is recomputed from
    everything stored for it, late rows of any age are counted, a health-only
    day stays absent, and replaying a batch (which overwrites its own
    partials) gives the same table. Dimensions come from the batch tables; a
    dimension change needs a full refresh. With ``recheck``, all quality checks
    run over the published tables after each batch.
    """

    def __init__(self, spark: SparkSession, wh: Warehouse, recheck: bool = True,
                 with_batch: bool = True):
        self.spark = spark
        self.wh = wh
        self.recheck = recheck and with_batch
        # Without batch tables the summary is built from the topics alone,
        # with no dimension join.
        self.with_batch = with_batch
        self._landing_ready = False

    def touched_days(self, decoded: DataFrame) -> list:
        from hingewatch.streaming import decode

        ev = decode.accepted_events(decoded).select(calendar_date("created_at").alias("d"))
        hl = decode.accepted_health(decoded).select(calendar_date("reported_at").alias("d"))
        return [r["d"] for r in ev.unionByName(hl).distinct().collect()]

    def add_events(self, decoded: DataFrame, batch_id: int) -> None:
        """Add this batch's events to the published fact."""
        from hingewatch.streaming import decode

        dim_dev = read_mart(self.spark, self.wh, "dim_device").drop("installed_at")
        dim_hh = read_mart(self.spark, self.wh, "dim_household")
        fact = facts.fct_access_events(decode.accepted_events(decoded), dim_dev, dim_hh)
        (fact.withColumn(DAY, calendar_date("event_ts")).withColumn("source", _stream_source(batch_id))
         .hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY, "source").parquet(self.wh.mart("fct_access_events")))

    def write_batch_partials(self, decoded: DataFrame, batch_id: int) -> None:
        """Store this batch's device-day partials under its own batch id."""
        from hingewatch.streaming import decode

        parts = facts.daily_partials(decode.accepted_events(decoded),
                                     decode.accepted_health(decoded))
        (parts.withColumn("source", _stream_source(batch_id))
         .withColumn(DAY, F.to_date("date"))
         .hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY, "source").parquet(self.wh.mart("daily_partials")))

    def refresh_days(self, days: list) -> None:
        """Recompute the summary of ``days`` from their partials; replace those days."""
        if not days:
            return
        spark, wh = self.spark, self.wh
        partials = read_partials(spark, wh).where(ingest.on_days(DAY, days))
        mult = None
        if self.with_batch:
            dim_dev = read_mart(spark, wh, "dim_device").drop("installed_at")
            dim_hh = read_mart(spark, wh, "dim_household")
            mult = dimensions.fact_multiplicity(dim_dev, dim_hh)
        summary = facts.summary_from_partials(partials, mult)
        (summary.withColumn(DAY, F.to_date("date"))
         .hint("rebalance", DAY).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(DAY).parquet(wh.mart("fct_device_daily_summary")))

    def __call__(self, spark: SparkSession, batch_id: int, decoded: DataFrame) -> None:
        days = self.touched_days(decoded)
        if not days:
            return
        if self.with_batch:
            self.add_events(decoded, batch_id)
        self.write_batch_partials(decoded, batch_id)
        self.refresh_days(days)
        if self.recheck:
            run_quality_checks(spark, self.wh)

    def apply(self, messages: DataFrame, batch_id: int) -> None:
        """Land one batch of messages and refresh; replaying a batch id is harmless."""
        if not self._landing_ready:
            ingest.ensure_landing(self.spark, self.wh.landing)
            self._landing_ready = True
        ingest.apply_batch(messages, batch_id, self.wh.landing, self)


def stream_refresh(spark: SparkSession, messages: DataFrame, wh: Warehouse, available_now: bool = True,
                   with_batch: bool = True):
    """Run the topic ingest with an incremental refresh after every batch.

    With ``available_now`` the quality checks run once, after the last batch,
    and their outcome is stored with the report. Otherwise they run after each
    batch, and the running query is returned.
    """
    refresher = IncrementalRefresh(spark, wh, recheck=not available_now, with_batch=with_batch)
    if available_now:
        ingest.run_ingest(messages, wh.landing, after_batch=refresher)
        if with_batch:
            run_quality_checks(spark, wh)
        return None
    return ingest.start_ingest(messages, wh.landing, processing_time="5 seconds",
                               after_batch=refresher)


DIM_BUCKETS = 64


def store_device_dimension(dim_with_time: DataFrame, path: str, buckets: int = DIM_BUCKETS) -> None:
    """Store a device dimension split into hash buckets of device id."""
    (dim_with_time.withColumn("device_bucket", F.pmod(F.xxhash64("device_id"), F.lit(buckets)))
     .write.mode("overwrite").partitionBy("device_bucket").parquet(path))


def merge_device_dimension_table(spark: SparkSession, path: str, changes: DataFrame,
                                 buckets: int = DIM_BUCKETS) -> None:
    """Upsert installation records into a stored, bucketed device dimension.

    Only the buckets holding a changed device are read, merged and rewritten;
    the merged rows are checkpointed before they replace their buckets, since
    a table cannot be overwritten from a plan that still reads it.
    """
    staged = changes.withColumn("device_bucket", F.pmod(F.xxhash64("device_id"), F.lit(buckets)))
    touched = [r[0] for r in staged.select("device_bucket").distinct().collect()]
    if not touched:
        return
    stored = spark.read.parquet(path).where(F.col("device_bucket").isin(touched))
    merged = dimensions.merge_device_dimension(stored.drop("device_bucket"),
                                               staged.drop("device_bucket"))
    out = merged.withColumn("device_bucket", F.pmod(F.xxhash64("device_id"), F.lit(buckets)))
    out = out.checkpoint(eager=True)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("device_bucket").parquet(path))


def load_checked_csv(spark: SparkSession, path: str, name: str, wh: Warehouse, multi_line: bool = True) -> None:
    """Replace one typed raw table by the lines of a CSV folder that fit it, and
    the table of refused lines beside it by the others, with the columns at fault.
    No line is lost, and loading again leaves one copy.

    Turn ``multi_line`` off for large files without line breaks in their cells, so
    that each is read by several tasks.
    """
    from hingewatch.sources.csv import csv_checked

    configure(spark)
    loaded, refused = csv_checked(spark, path, schemas.RAW_SCHEMAS[name], multi_line)
    table_reload(refused, wh.refused(name))
    _store_raw(spark, name, loaded, wh)


def load_raw_csv(spark: SparkSession, folders: dict[str, str], wh: Warehouse) -> DataFrame:
    """Load headered CSV landing folders into the warehouse's typed raw tables.

    ``folders`` maps each raw table name to its CSV folder. Columns bind by
    header name and every table is replaced, so reruns never duplicate. Cells
    that don't convert are loaded as NULL and counted in the warehouse's table
    ``unread_cells``. Returns the row count of each loaded table.
    """
    from hingewatch.sources.csv import csv_ingest, unread_cells

    configure(spark)
    frames = {name: csv_ingest(spark, path, schemas.RAW_SCHEMAS[name]) for name, path in folders.items()}
    load_raw_tables(spark, RawTables(households=frames["raw_households"],
                                     devices=frames["raw_devices"],
                                     events=frames["raw_access_events"],
                                     health=frames["raw_device_health"]), wh)
    unread = [unread_cells(spark, path, schemas.RAW_SCHEMAS[name]).select(F.lit(name).alias("table_name"), "*")
              for name, path in folders.items()]
    table_reload(reduce(DataFrame.unionByName, unread), wh.unread_cells)
    parts =[read_raw(spark, wh, name).agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name in folders]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
