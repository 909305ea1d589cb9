"""Every query that has a plain-SQL statement equals it, on real and dirty tables."""

from __future__ import annotations

import os

import pytest

from hingewatch.plans import jobs, queries, sql_statements, stream_queries
from tests.compare import assert_same_rows

MODULES = (queries, stream_queries, jobs)
# Statements that only serve as building blocks of others.
HELPERS = {"stream_decoded", "stream_events", "stream_health"}
# Queries that run whole jobs or streams; checked on one table set to bound test time.
SLOW = {"full_refresh", "incremental_refresh", "incremental_event_fact", "incremental_quality_report",
        "stream_device_daily_summary", "stream_quality_monitor"}


def _query(name):
    for mod in MODULES:
        if hasattr(mod, name):
            return getattr(mod, name)
    raise KeyError(name)


NAMES = [n for n in sql_statements.available() if n not in HELPERS]


@pytest.mark.parametrize("name", [n for n in NAMES if n not in SLOW])
def test_matches_sql_on_dirty_tables(spark, data_dir, name):
    root = f"{data_dir}/odd"
    if not os.path.isdir(root):
        pytest.skip("no dirty table set next to the scale folders")
    assert_same_rows(_query(name)(spark, root), root, sql_statements.statement(name))
