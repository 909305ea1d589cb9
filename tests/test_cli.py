"""The command-line jobs, run in-process on the smallest table set."""

from __future__ import annotations

from hingewatch.__main__ import main
from hingewatch.plans import refresh
from hingewatch.session import new_run_dir


def test_full_refresh_reports_failing_checks_with_status_2(spark, data_dir):
    wh = new_run_dir(spark, "test-cli")
    # These tables carry duplicate ids and orphans, so some checks must fail.
    assert main(["full-refresh", "--source", f"{data_dir}/sf0.001", "--warehouse", wh]) == 2
    published = refresh.read_mart(spark, refresh.Warehouse(wh), "fct_device_daily_summary")
    assert published.count() > 0


def test_report_prints_every_section(spark, data_dir, capsys):
    assert main(["report", "--source", f"{data_dir}/sf0.001", "--region", "US-West"]) == 0
    sections = {line.split(" ", 1)[0] for line in capsys.readouterr().out.splitlines()}
    assert {"kpi_summary", "recent_events", "signal_histogram"} <= sections
