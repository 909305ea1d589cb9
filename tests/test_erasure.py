"""Requests to be forgotten. All people, places and messages are made up for the test."""

from __future__ import annotations

import datetime as dt

from hingewatch.plans import erasure

T = dt.datetime


def _requests(spark):
    return spark.createDataFrame([(5, T(2026, 2, 1)), (5, T(2026, 2, 3)), (6, None), (None, None)],
                                 "user_id bigint, requested_at timestamp_ntz")


def test_requests_cover_what_happened_before_them(spark):
    rows = [("before", 5, T(2026, 2, 3), 1.0, 2.0), ("after", 5, T(2026, 2, 4), 1.0, 2.0), ("undated", 5, None, 1.0, 2.0),
            ("always", 6, T(2027, 1, 1), 1.0, 2.0), ("other", 7, None, 1.0, 2.0), ("nobody", None, None, 1.0, 2.0)]
    events = spark.createDataFrame(rows, "event_id string, user_id bigint, created_at timestamp_ntz, lat double, lon double")
    once = erasure.erase_people(events, _requests(spark))
    found = {r.event_id: (r.user_id, r.lat, r.lon) for r in once.collect()}
    gone = (None, None, None)
    assert found == {"before": gone, "undated": gone, "always": gone, "after": (5, 1.0, 2.0), "other": (7, 1.0, 2.0),
                     "nobody": (None, 1.0, 2.0)}


def test_messages_lose_persons_but_no_other_byte(spark):
    cases = {
        b'{"user_id": 5, "lat":1.5,"lon":"x\\"y", "event_ts":"2026-02-02T00:00:00", "n":"\xc3\xa9"}':
            b'{"user_id": null, "lat":null,"lon":null, "event_ts":"2026-02-02T00:00:00", "n":"\xc3\xa9"}',
        b'\xff{"lat":[1,2],"user_id":"5","lon":3.2': b'\xff{"lat":null,"user_id":null,"lon":null',
        b'{"user_id":5,"lat":1,"event_ts":"2026-02-09T00:00:00"}': b'{"user_id":5,"lat":1,"event_ts":"2026-02-09T00:00:00"}',
        b'{"user_id":55,"lat":1}': b'{"user_id":55,"lat":1}',
        b"": b"",
    }
    messages = spark.createDataFrame([(i, bytearray(v)) for i, v in enumerate(cases)] + [(99, None)], "i int, value binary")
    found = {r.i: r.value and bytes(r.value) for r in erasure.erase_from_messages(messages, _requests(spark)).collect()}
    assert [found[i] or b"" for i in range(len(cases))] == list(cases.values()) and found[99] is None
