"""Web captures judged by the URL lists that were in force when they were fetched."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DAYS_PER_SLICE = 30


def _slice(day: str) -> Column:
    return F.floor(F.unix_date(F.to_date(day)) / DAYS_PER_SLICE)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """(pattern, since, until): when each pattern was on the list.

    ``entries`` say that a ``pattern`` was listed or not (``listed``) from
    ``changed_at`` on. An entry holds until the pattern's next one, and the last
    for good (until is null). Of entries at the same time, one that lists wins.
    Entries with a null pattern or time say nothing.
    """
    changes = (entries.where("pattern is not null and changed_at is not null")
               .groupBy(F.lower("pattern").alias("pattern"), F.col("changed_at").alias("since"))
               .agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    later = F.lead("since").over(Window.partitionBy("pattern").orderBy("since"))
    return changes.withColumn("until", later).where("listed").select("pattern", "since", "until")


def pattern_sizes(patterns: DataFrame) -> tuple[list[int], list[int]]:
    """How many labels the listed domains have, and how many steps the paths."""
    place = F.col("pattern")
    is_path = place.contains("/")
    sizes = patterns.agg(
        F.collect_set(F.when(~is_path, F.size(F.split(place, r"\.")))).alias("labels"),
        F.collect_set(F.when(is_path, F.size(F.split(place, "/")) - 1)).alias("steps")).first()
    return sorted(sizes.labels), sorted(sizes.steps)


def url_patterns(url: Column, labels_listed: list[int], steps_listed: list[int]) -> Column:
    """Every pattern of the listed sizes that would match a URL: its host and the
    domains above it, and the host with leading parts of the path. Other sizes
    match nothing, so a long URL costs no more than the patterns it is held
    against, and a domain such as ``com`` only counts if such domains are listed."""
    rest = F.regexp_replace(F.lower(url), r"^[a-z][a-z0-9+.-]*://([^/?#@]*@)?", "")
    place = F.regexp_replace(rest, r"[?#].*$", "")
    host = F.regexp_replace(F.substring_index(place, "/", 1), r":\d*$", "")
    labels = F.split(host, r"\.")
    domains = F.transform(F.filter(_sizes(labels_listed), lambda n: n <= F.size(labels)),
                          lambda n: F.array_join(F.slice(labels, -n, n), "."))
    steps = F.filter(F.split(F.regexp_replace(place, r"^[^/]*", ""), "/"), lambda s: s != "")
    paths = F.transform(F.filter(_sizes(steps_listed), lambda n: n <= F.size(steps)),
                        lambda n: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, n), "/")))
    return F.array_distinct(F.concat(domains, paths))


def _sizes(numbers: list[int]) -> Column:
    return F.array(*map(F.lit, numbers)).cast("array<int>")


def match_url_lists(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add listed_by to ``captures``: the longest pattern on the list at the time
    ``fetched_at`` that matches ``url``, or null.

    A pattern is a domain, which covers its subdomains, or a host with a path,
    which covers all below it; case doesn't matter. Captures with a null url or
    time match nothing. Every row stays, repeated ones too, with all columns; an
    existing listed_by is replaced.

    Intervals are cut into slices of a month, so a join on pattern and slice
    meets only the few entries around a capture's time, however long a pattern's
    history. Each distinct capture is judged once, and a host with a large share
    of the captures can be split by Spark, as nothing is grouped by host.
    """
    kept = captures.select([c for c in captures.columns if c != "listed_by"])
    visits = kept.select("url", "fetched_at").where("url is not null and fetched_at is not null").distinct()
    newest, oldest = visits.agg(F.max("fetched_at"), F.min("fetched_at")).first()
    newest, oldest = F.lit(newest).cast("timestamp"), F.lit(oldest).cast("timestamp")
    intervals = (validity_intervals(entries)
                 .where((F.col("since") <= newest) & (F.col("until").isNull() | (F.col("until") > oldest)))
                 .withColumn("first", F.greatest("since", oldest)).withColumn("last", F.least("until", newest))
                 .select("pattern", "since", "until",
                         F.explode(F.sequence(_slice("first"), _slice("last"))).alias("slice")))
    sought = visits.select("url", "fetched_at", _slice("fetched_at").alias("slice"),
                           F.explode(url_patterns(F.col("url"), *pattern_sizes(intervals))).alias("pattern"))
    active = (F.col("fetched_at") >= F.col("since")) & (F.col("until").isNull() | (F.col("fetched_at") < F.col("until")))
    hits = (sought.join(intervals, ["pattern", "slice"]).where(active).groupBy("url", "fetched_at")
            .agg(F.max(F.struct(F.length("pattern").alias("n"), "pattern")).alias("best"))
            .select("url", "fetched_at", F.col("best.pattern").alias("listed_by")))
    return kept.join(hits, ["url", "fetched_at"], "left").select(*kept.columns, "listed_by")
