"""Session settings and the shared working folder."""

from __future__ import annotations

import os

from hingewatch.session import configure, new_run_dir, shared_root


def test_run_folders_are_new_and_under_the_shared_root(spark):
    root = shared_root(spark)
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b
    assert a.startswith(root) and b.startswith(root)
    if not root.startswith(("hdfs:", "s3a:", "gs:", "abfs:")):
        assert os.path.isdir(a.removeprefix("file:"))


def test_configure_sets_utc_and_adaptive_execution(spark):
    configure(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.adaptive.skewJoin.enabled") == "true"
