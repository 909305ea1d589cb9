"""Open-door alerts don't depend on how messages arrive."""

from __future__ import annotations

import datetime as dt
import json
import random

from pyspark.sql import functions as F

from hingewatch import schemas
from hingewatch.session import new_run_dir
from hingewatch.streaming import ingest, open_doors

START = dt.datetime(2026, 2, 1)


def left_open(events: list[tuple]) -> set[tuple]:
    """The alerts of (device, minute, type), from one walk through each device's events."""
    found, newest = set(), max(m for _, m, _ in events)
    for device in {d for d, *_ in events}:
        since = None
        for minute, kind in sorted({(m, k) for d, m, k in events if d == device}, key=lambda e: (e[0], e[1] == "close")):
            if kind == "open" and since is None:
                since = minute
            elif kind == "close":
                if since is not None and minute - since >= 30:
                    found.add((device, since, minute))
                since = None
        if since is not None and newest - since >= 30:
            found.add((device, since, None))
    return found


def test_late_messages_correct_alerts(spark):
    # Made-up messages over four days, some sent twice, in two orders of arrival.
    pick = random.Random(3)
    events = [(pick.randint(1, 4), 10 * pick.randint(0, 570), pick.choice(["open", "open", "close"])) for _ in range(160)]
    events += events[:20] + [(9, 60, "open"), (9, 60, "close"), (8, 1430, "open"), (8, 4400, "close")]

    def message(offset: int, event: tuple) -> tuple:
        device, minute, kind = event
        value = {"event_id": "x", "device_id": device, "event_ts": (START + dt.timedelta(minutes=minute)).isoformat(),
                 "event_type": kind, "trigger_source": "app"}
        return None, bytearray(json.dumps(value).encode()), schemas.EVENTS_TOPIC, 0, offset, START

    for order in range(2):
        pick.shuffle(events)
        run = new_run_dir(spark, "test-doors")
        landing = ingest.Landing(f"{run}/landing")
        watch = open_doors.DoorWatch(landing, run)
        ingest.ensure_landing(spark, landing)
        for batch in range(3):
            part = [(i, e) for i, e in enumerate(events) if i % 3 == batch]
            ingest.apply_batch(spark.createDataFrame([message(*p) for p in part], schemas.DEVICE_MESSAGES), batch, landing, watch)
            seen = [e for i, e in enumerate(events) if i % 3 <= batch]
            minutes = [F.timestamp_diff("MINUTE", F.lit(START).cast("timestamp_ntz"), c) for c in ("opened_at", "closed_at")]
            rows = [tuple(r) for r in spark.read.parquet(watch.alerts).select("device_id", *minutes).collect()]
            assert len(rows) == len(set(rows)) and set(rows) == left_open(seen)
