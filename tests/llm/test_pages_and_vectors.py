"""Archives, URL lists and vector links against round trips and brute force."""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import numpy as np

from hingewatch.llm import url_lists, vector_links, warc, zip_archive


def test_zip_directories_with_and_without_zip64():
    for wide in (False, True):
        file = io.BytesIO()
        with zipfile.ZipFile(file, "w") as archive:
            for name, data in (("a/b", b"first"), ("c", b"second one")):
                with archive.open(name, "w", force_zip64=wide) as member:
                    member.write(data)
        found = zip_archive.members(file, len(file.getvalue()))
        assert [zip_archive.read_range(file, m.data_at(file), m.size) for m in found.values()] == [b"first", b"second one"]


def test_pages_survive_the_archives(spark, tmp_path):
    html = ["<p>é</p>", "same", None, "same", "", "x\r\n\r\ny" * 9000, "same"]
    pages = spark.createDataFrame([(i + 3, f"http://a/{i}\n" if i else None, h, 1) for i, h in enumerate(html)],
                                  "page_id long, url string, html string, payload int").repartition(2)
    rows = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, f"file://{tmp_path}/pages")).collect()}
    assert {i: r.refers_to for i, r in rows.items() if r.record_type == "revisit"} == {6: 4, 9: 4, 7: 5}
    for i, text in enumerate(html):
        payload = (text or "").encode()
        row = rows[i + 3]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), warc.payload_digest(payload))
        assert row.record_type == "revisit" or bytes(row.payload) == payload


def test_url_lists_hold_only_while_listed(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(n)
    entries = spark.createDataFrame(
        [("bad.org", day(10), True), ("bad.org", day(100), False), ("ok.org/ads", day(5), True), (None, day(1), True)],
        "pattern string, changed_at timestamp, listed boolean")
    asked = [("http://www.BAD.org/x", 9), ("http://www.bad.org:80/x?y", 10), ("https://bad.org", 99), ("https://bad.org", 100),
             ("http://notbad.org/", 50), ("http://ok.org/ads/1", 300), ("http://ok.org/adsense", 300), (None, 20), ("https://bad.org", 99)]
    captures = spark.createDataFrame([(u, day(n), "x") for u, n in asked], "url string, fetched_at timestamp, pattern string")
    found = {(r.url, r.fetched_at): r.listed_by for r in url_lists.match_url_lists(captures, entries).collect()}
    assert [found[u, day(n)] for u, n in asked] == [None, "bad.org", "bad.org", None, None, "ok.org/ads", None, None, "bad.org"]
    assert url_lists.match_url_lists(captures, entries).count() == len(asked)
    assert url_lists.match_url_lists(captures.limit(0), entries).count() == 0


def test_vector_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "HOME_VECTORS", 40)
    rng = np.random.default_rng(3)
    x = rng.standard_normal((300, 12))
    x[100:180] = x[0] + rng.standard_normal((80, 12)) * 0.2
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(300, None), (301, [0.0] * 12), (302, [float("nan")] * 12), (303, [1.0, 2.0]), (304, [1.0, 2.0]), (305, [None] * 12), (306, [])]
    u = x / np.linalg.norm(x, axis=1)[:, None]
    near = u @ u.T >= 0.95
    near[np.diag_indices(300)] = False
    group = np.arange(300)
    for a, b in zip(*np.nonzero(near)):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    found = {r.vec_id: (r.n_links, r.component_id) for r in vector_links.link_vectors(
        spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()}
    assert [found[i] for i in range(300)] == list(zip(near.sum(axis=1), group))
    single = spark.createDataFrame([(i, v) for i, v in rows if i < 300], "vec_id long, embedding array<float>")
    assert vector_links.link_vectors(single).agg({"n_links": "sum"}).first()[0] == near.sum()
    assert [found[i] for i in range(300, 307)] == [(0, 300), (0, 301), (0, 302), (1, 303), (1, 303), (0, 305), (0, 306)]


def test_repeated_vectors_are_one(spark):
    rows = [(1, [1.0, 0.0], "x"), (1, [1.0, 0.0], "y"), (2, [1.0, 0.01], "x"), (3, [0.0, 1.0], "x"), (None, [1.0, 0.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, tile string")
    found = vector_links.link_vectors(table)
    assert sorted((r.vec_id or 0, r.n_links, r.component_id) for r in found.collect()) == [
        (0, 0, None), (1, 1, 1), (1, 1, 1), (2, 1, 1), (3, 0, 3)]
    assert vector_links.link_vectors(table.limit(0)).count() == 0
