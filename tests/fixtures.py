"""Small hand-built raw tables with the awkward cases the models must handle.

All rows are made up for the tests: two households, three devices with
superseded, NULL-dated and same-day installations, duplicated and orphaned
events, a NULL event, and health reports with fractions, NULLs and a
health-only day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from hingewatch import schemas
from hingewatch.sources.tables import RawTables

T = dt.datetime


def edge_tables(spark: SparkSession, households=None) -> RawTables:
    households = households or [(1, "US-East", "America/Chicago"), (2, "US-West", "America/Chicago")]
    devices = [
        (1, 1, "garage_door", "GDO-100", "1.0.0", T(2025, 1, 1)),
        (1, 1, "garage_door", "GDO-100", "2.0.0", T(2025, 2, 1)),
        (2, 2, "gate", "GATE-10", "1.0.0", T(2025, 2, 1)),
        (2, 2, "gate", "GATE-10", "1.1.0", None),
        (3, 9, "gate", "GDO-200", "1.0.0", T(2025, 2, 1, 8)),
        (3, 9, "gate", "GDO-200", "1.1.0", T(2025, 2, 1, 17)),
    ]
    events = [
        ("1", 1, 1, "open", "app", T(2025, 3, 1), 41.8, -87.6),
        ("2", 1, 1, "close", "keypad", T(2025, 3, 1, 23, 59, 59, 999999), 41.8, -87.6),
        ("3", 1, 1, "command_failed", "app", T(2025, 3, 1, 12), 41.8, -87.6),
        ("3", 1, 1, "command_failed", "app", T(2025, 3, 1, 12), 41.8, -87.6),
        ("4", 1, 1, "open", "app", T(2025, 3, 2), 41.8, -87.6),
        ("2-1740823200000", 2, 1, "tamper", "voice", T(2025, 3, 1, 10), 41.8, -87.6),
        ("6", 3, 1, "open", "app", T(2025, 3, 1, 11), 41.8, -87.6),
        ("7", 99, 1, "close", "app", T(2025, 3, 1, 11, 30), 41.8, -87.6),
        ("8", None, 1, None, None, None, 41.8, -87.6),
    ]
    health = [
        (1, T(2025, 3, 1, 1), 80.5, -60.0, True),
        (1, T(2025, 3, 1, 2), 70.5, -70.0, False),
        (1, T(2025, 3, 1, 3), None, None, None),
        (2, T(2025, 3, 1, 1), 20.0, -90.0, True),
        (2, T(2025, 3, 2, 1), 10.0, -80.0, False),
    ]
    return RawTables(
        households=spark.createDataFrame(households, schemas.RAW_HOUSEHOLDS),
        devices=spark.createDataFrame(devices, schemas.RAW_DEVICES),
        events=spark.createDataFrame(events, schemas.RAW_ACCESS_EVENTS),
        health=spark.createDataFrame(health, schemas.RAW_DEVICE_HEALTH),
    )
