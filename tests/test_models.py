"""Models and dashboard answers on the hand-built edge tables."""

from __future__ import annotations

import datetime as dt

import pytest

from hingewatch.operators import dashboard
from hingewatch.operators.filters import Filters, apply_filters
from hingewatch.plans.models import Models
from tests.fixtures import edge_tables

D = dt.datetime


@pytest.fixture(scope="module")
def m(spark):
    return Models(edge_tables(spark))


def test_dim_device_picks_current_installation(m):
    fw = {r.device_id: r.firmware_version for r in m.dim_device.collect()}
    # Newest date wins; a NULL install date wins; a same-day tie goes to the later time.
    assert fw == {1: "2.0.0", 2: "1.1.0", 3: "1.1.0"}


def test_daily_summary_golden_rows(m):
    rows = {(r.device_id, r.date): r for r in m.device_daily_summary.collect()}
    assert set(rows) == {(1, D(2025, 3, 1)), (1, D(2025, 3, 2)), (2, D(2025, 3, 1)),
                         (3, D(2025, 3, 1)), (99, D(2025, 3, 1)), (None, None)}
    r = rows[(1, D(2025, 3, 1))]
    assert (r.total_events, r.opens, r.closes, r.failures) == (4, 1, 1, 2)
    assert r.avg_battery_pct == pytest.approx(75.5)
    assert r.avg_signal_strength_dbm == pytest.approx(-65.0)
    assert r.online_ratio == pytest.approx(1 / 3)
    no_health = rows[(1, D(2025, 3, 2))]
    assert no_health.avg_battery_pct is None and no_health.online_ratio is None
    unknown_type = rows[(2, D(2025, 3, 1))]
    assert (unknown_type.total_events, unknown_type.opens, unknown_type.closes,
            unknown_type.failures) == (1, 0, 0, 0)
    assert unknown_type.online_ratio == pytest.approx(1.0)
    assert rows[(None, None)].total_events == 1
    # The health-only day of device 2 is absent.
    assert (2, D(2025, 3, 2)) not in rows


def test_wide_tables_drop_orphans(m):
    assert m.daily_wide.count() == 3
    assert m.events_wide.count() == 6


def test_kpis_and_breakdowns(m):
    k = dashboard.kpi_summary(m.daily_wide).first()
    assert (k.total_events, k.total_failures) == (6, 2)
    assert k.failure_rate == pytest.approx(100 * 2 / 6)
    assert k.avg_online_pct == pytest.approx(100 * (1 / 3 + 1.0) / 2)
    assert k.avg_battery_pct == pytest.approx((75.5 + 20.0) / 2)
    by_model = {r.model: (r.failures, r.total_events, r.failure_rate)
                for r in dashboard.failure_rate_by_model(m.daily_wide).collect()}
    assert by_model == {"GDO-100": (2, 5, 40.0), "GATE-10": (0, 1, 0.0)}
    trends = [(r.date, r.opens, r.closes, r.failures, r.total_events)
              for r in dashboard.daily_trends(m.daily_wide).collect()]
    assert trends == [(D(2025, 3, 1), 1, 1, 2, 5), (D(2025, 3, 2), 1, 0, 0, 1)]
    battery = {r.device_type: r.avg_battery_pct
               for r in dashboard.battery_by_device_type(m.daily_wide).collect()}
    assert battery == {"garage_door": pytest.approx(75.5), "gate": pytest.approx(20.0)}
    types = {r.event_type: r["count"] for r in dashboard.event_type_breakdown(m.events_wide).collect()}
    assert types == {"open": 2, "command_failed": 2, "close": 1, "tamper": 1}
    sources = {r.trigger_source: r["count"]
               for r in dashboard.trigger_source_breakdown(m.events_wide).collect()}
    assert sources == {"app": 4, "keypad": 1, "voice": 1}


def test_labels_format(m):
    labels = dashboard.kpi_labels(dashboard.kpi_summary(m.daily_wide)).first()
    assert labels.total_events_label == "6"
    assert labels.failure_rate_label == "33.33%"
    assert labels.failures_label == "2 failures"
    assert labels.avg_online_label == "66.7%"
    assert labels.avg_battery_label == "47.8%"


def test_empty_selection_gives_zero_kpis(m):
    none = apply_filters(m.daily_wide, Filters(region="Atlantis"), "date")
    k = dashboard.kpi_summary(none).first()
    assert tuple(k) == (0, 0, 0.0, 0.0, 0.0)
    assert dashboard.failure_rate_by_model(none).count() == 0
    assert dashboard.signal_histogram(none).count() == 0


def test_single_day_filter_is_inclusive(m):
    one_day = apply_filters(m.daily_wide, Filters(start=dt.date(2025, 3, 2)), "date")
    assert [r.date for r in one_day.collect()] == [D(2025, 3, 2)]


def test_histogram_single_value_and_max_bin(spark, m):
    hist = dashboard.signal_histogram(m.daily_wide).collect()
    assert [(r.bin, r["count"]) for r in hist] == [(1, 1), (30, 1)]
    assert hist[0].lower == pytest.approx(-90.0) and hist[-1].upper == pytest.approx(-65.0)
    one = m.daily_wide.where("device_id = 2")
    (only,) = dashboard.signal_histogram(one).collect()
    assert (only.bin, only.lower, only.upper, only["count"]) == (1, -90.0, -90.0, 1)
