"""The dashboard job's sections equal the standalone answers for the same selection."""

from __future__ import annotations

import datetime as dt
import json

from hingewatch.operators.filters import Filters
from hingewatch.plans import jobs, queries

ORDERED = {"recent_daily", "recent_events", "daily_trends", "signal_histogram",
           "event_type_breakdown", "trigger_source_breakdown"}


def _norm(rows):
    out = []
    for r in rows:
        vals = []
        for v in r.values():
            if isinstance(v, float):
                vals.append(round(v, 6))
            elif isinstance(v, (dt.datetime, dt.date)):
                vals.append(v.isoformat()[:19])
            elif isinstance(v, str) and len(v) >= 19 and v[10:11] == "T":
                vals.append(v[:19])
            else:
                vals.append(v)
        out.append(tuple(vals))
    return out


def test_sections_match_standalone_queries(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    report = {r.section: json.loads(r.payload) for r in jobs.fleet_report(spark, root).collect()}
    for section in ("kpi_summary", "kpi_labels", "daily_trends", "failure_rate_by_model",
                    "failure_rate_by_firmware", "battery_by_device_type", "signal_histogram",
                    "event_type_breakdown", "trigger_source_breakdown", "recent_daily", "recent_events"):
        want = _norm(r.asDict() for r in getattr(queries, section)(spark, root).collect())
        got = _norm(report[section])
        if section in ORDERED:
            assert got == want, section
        else:
            assert sorted(got, key=repr) == sorted(want, key=repr), section


def test_filtered_report_matches_filtered_kpis(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    selection = Filters(start=dt.date(2026, 2, 8), end=dt.date(2026, 2, 14), region="US-West",
                        model="GDO-100")
    report = {r.section: json.loads(r.payload)
              for r in jobs.fleet_report(spark, root, selection).collect()}
    want = _norm(r.asDict() for r in queries.kpi_summary_filtered(spark, root).collect())
    assert _norm(report["kpi_summary"]) == want
