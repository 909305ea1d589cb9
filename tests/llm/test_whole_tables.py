"""The operators as applied to whole tables, and the pipeline, against plain Python."""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import os
import random
import re

import pytest

import corpus_pipeline
from hingewatch.llm import queries, url_lists

PICK = random.Random(11)
WORDS = [f"word{i}" for i in range(300)] + ["Ü", "naïve", "A-b", "x_y", "7"]


def prose(n: int) -> str:
    return " ".join(PICK.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Made-up documents, with made-up secrets and benchmark passages in some."""
    root = f"file://{tmp_path_factory.mktemp('corpus')}"
    items = [("b", prose(30)), ("a", prose(12)), ("short", "Only three words"), ("empty", "..."), ("none", None)]
    texts = [prose(PICK.randint(1, 200)) for _ in range(60)] + [None, "", "only THREE, words"]
    for i in range(0, 60, 3):
        cut = items[i % 2][1].split()
        texts[i] += " " + " ".join(cut[i % 5 : i % 5 + 11]) + ". " + prose(5)
    secrets = ['password = "hunter2hunter2"', "api_key:abc", "AKIA" + "Z9" * 9, "é " + "0af3" * 9, "Token= 12345678token=12345678"]
    texts += [f"{prose(9)} {s} {prose(4)}" for s in secrets] + [texts[1]] * 4
    rows = [(i, t, ["en", "de", None][i % 3], "src", len(t or "")) for i, t in enumerate(texts)]
    tables = {"documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
              "benchmark": (items, "item_id string, text string"),
              "labels": ([(i, int(i % 4 > 0), 0) for i in range(60)], "doc_id long, quality int, toxic int"),
              "pages": ([(i, f"http://h{i % 3}/", h) for i, h in enumerate(["<p>é", "", None, "<p>é", "x" * 9999, ""])],
                        "page_id long, url string, html string")}
    for name, (values, schema) in tables.items():
        spark.createDataFrame(values, schema).repartition(3).write.parquet(f"{root}/{name}.parquet")
    return root


def documents(spark, folder) -> dict:
    return {r.doc_id: r.text or "" for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}


def test_secrets(spark, folder):
    patterns = {"assign": r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""",
                "access": "AKIA[A-Z0-9]+", "hex": "[0-9a-f]+"}
    least = {"assign": 8, "access": 16, "hex": 32}
    texts, n = documents(spark, folder), 0
    for row in queries.secrets(spark, folder).collect():
        spans = [(m.start(), order, f"{kind}:{m.start()}:{m.end()}") for order, (kind, pattern) in enumerate(patterns.items())
                 for m in re.finditer(pattern, texts[row.doc_id]) if len(m[2] if kind == "assign" else m[0]) >= least[kind]]
        spans = [s[2] for s in sorted(spans)]
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert [row.n_assign, row.n_access, row.n_hex] == [sum(s.startswith(k) for s in spans) for k in patterns]
        assert set(spans) <= set(row.spans.split(",")) | {""}
        n += len(spans)
    assert n == 4


def test_benchmark_passages(spark, folder):
    def words(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    windows = {}
    for item in spark.read.parquet(f"{folder}/benchmark.parquet").collect():
        own = words(item.text)
        for i in range(max(1, len(own) - 9) if own else 0):
            windows.setdefault(tuple(own[i : i + 10]), set()).add(item.item_id)
    texts, found = documents(spark, folder), queries.benchmark_leaks(spark, folder).collect()
    for row in found:
        own, hit, items = words(texts[row.doc_id]), set(), set()
        for window, names in windows.items():
            for i in range(len(own) - len(window) + 1):
                if tuple(own[i : i + len(window)]) == window:
                    hit |= set(range(i, i + len(window)))
                    items |= names
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert tuple(row)[1:] == (len(own), len(hit), len(items), digest, bool(hit))
    assert len(found) == len(texts) and sum(r.contaminated for r in found) > 10


def test_archived_pages(spark, folder):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    first = {data: min(i for i, d in pages.items() if d == data) for data in pages.values()}
    assert {tuple(r) for r in queries.archived_pages(spark, folder).collect()} == {
        (i, len(d), base64.b32encode(hashlib.sha1(d).digest()).decode(), "response" if first[d] == i else "revisit", None if first[d] == i else first[d])
        for i, d in pages.items()}


def test_packed_sequences_are_full(spark, folder):
    """Also if every document is a few tokens long."""
    rows = queries.packed_sequences(spark, folder).collect()
    tiny = spark.createDataFrame([(i, "a b") for i in range(20_000)], "doc_id long, text string").coalesce(1)
    for pieces in (rows, queries.packing.pack_documents(tiny).collect()):
        filled = {}
        for p in pieces:
            filled[p.sequence_id] = filled.get(p.sequence_id, 0) + p.length
        padded = sum(0 if n & (n - 1) == 0 else 4096 - n for n in filled.values())
        assert padded <= 0.01 * sum(filled.values())


def test_url_lists_equal_trying_every_entry(spark):
    day = lambda n: dt.datetime(2024, 1, 1) + dt.timedelta(n)
    hosts, steps = ["a.org", "b.a.org", "org", "c.com"], ["", "/x", "/x/y", "/z"]
    entries = [(PICK.choice(hosts) + PICK.choice(steps), day(PICK.randint(0, 90)), PICK.random() < 0.6) for _ in range(80)]
    captures = [(f"https://{PICK.choice(['', 'www.'])}{PICK.choice(hosts[:2] + hosts[3:])}{PICK.choice(steps)}{PICK.choice(['', '/w?q'])}", day(PICK.randint(0, 100)))
                for _ in range(300)]
    found = url_lists.match_url_lists(spark.createDataFrame(captures, "url string, fetched_at timestamp"),
                                      spark.createDataFrame(entries, "pattern string, changed_at timestamp, listed boolean"))
    for row in found.collect():
        host, _, path = row.url.removeprefix("https://").split("?")[0].partition("/")
        hits = []
        for pattern in {e[0] for e in entries}:
            past = [(at, listed) for p, at, listed in entries if p == pattern and at <= row.fetched_at]
            place, _, below = pattern.partition("/")
            fits = (f"/{path}/".startswith(f"/{below}/") and host == place) if below else f".{host}".endswith(f".{place}")
            if fits and past and max(past)[1]:
                hits.append(pattern)
        assert (len(row.listed_by or ""), row.listed_by in hits or not hits) == (max(map(len, hits), default=0), True)


def test_pipeline_runs_all_stages(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, kept = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder).checkpoint()
        kept[name] = {r.doc_id for r in docs.collect()}
        assert name == "packing" or docs.columns == columns
    assert kept["quality"] >= kept["near_duplicates"] >= kept["benchmark_text"] == kept["secrets"] == kept["packing"]
    assert len(kept["near_duplicates"] & {1, 68, 69, 70, 71}) <= 1 and kept["packing"]
    assert corpus_pipeline.run(spark, folder).count() == docs.count()
