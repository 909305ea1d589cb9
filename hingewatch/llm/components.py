"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.storage import written


def _to_least(pairs: DataFrame, keep: str) -> DataFrame:
    """Point the neighbours ``v`` of each ``u`` that pass ``keep`` at the
    smallest id among ``u`` and its neighbours.

    The minimum is aggregated before the shuffle and joined back, so the many
    neighbours of one id are never gathered in one task.
    """
    least = pairs.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return pairs.join(least, "u").where(keep).select(F.col("v").alias("u"), F.col("m").alias("v"))


def _only_stars(links: DataFrame) -> bool:
    """Whether every id either has one smaller neighbour or only larger ones."""
    ends = links.select(F.stack(F.lit(2), "u", F.lit(1), "v", F.lit(0)).alias("id", "below"))
    return ends.groupBy("id").agg(F.sum("below").alias("n"), F.min("below").alias("least")).where(
        "n > 1 or (n = 1 and least = 0)").isEmpty()


def connected_components(edges: DataFrame, job: str = "components") -> DataFrame:
    """(id, component) for every id in the first two columns of ``edges``;
    component is the smallest id reachable. Edges with a null end or from an
    id to itself connect nothing and are left out.

    Alternates the large-star and small-star steps: first every larger
    neighbour, then every smaller one, moves to the smallest id around. Each
    round shortens paths, and it ends when only stars are left.
    """
    a, b = (F.col(c) for c in edges.columns[:2])
    links = written(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u <> v").distinct(), job)
    while not _only_stars(links):
        both = links.union(links.select("v", "u"))
        large = _to_least(both, "v > u").where("u <> v").distinct()
        roots = large.groupBy("u").agg(F.min("v").alias("m"))
        moved = large.join(roots, "u")
        small = moved.select("u", F.col("m").alias("v")).union(moved.select("v", "m"))
        links = written(small.where("u <> v").distinct(), job)
    members = links.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return members.union(members.select("component", "component").distinct())
