"""Whitening against numpy on one machine."""

from __future__ import annotations

import numpy as np

from hingewatch.llm import vector_whitening


def test_whitened_vectors_equal_numpy(spark, monkeypatch):
    monkeypatch.setattr(vector_whitening, "BLOCK_ROWS", 16)
    monkeypatch.setattr(vector_whitening, "BLOCKS_PER_TASK", 2)
    rng = np.random.default_rng(4)
    x = np.round(rng.standard_normal((300, 6)) * [9, 7, 5, 3, 2, 1] * 100 + 5000)
    x[40:60] = x[0]
    rows = [(i % 250, v.tolist(), i) for i, v in enumerate(x)]
    rows += [(900, None, 0), (901, [], 0), (902, [1.0] * 5 + [None], 0), (903, [float("nan")] * 6, 0), (904, [float("-inf")] * 6, 0), (905, [1.0] * 5, 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, row int").repartition(4)
    found, learned = vector_whitening.whiten_vectors(table, components=4)
    assert found.columns == [*table.columns, "whitened"]
    centred = x - x.mean(axis=0)
    spreads, directions = np.linalg.eigh(centred.T @ centred / len(x))
    got = {r.row: r.whitened for r in found.where("vec_id < 900").collect()}
    assert len(got) == found.count() == 300
    got, expected = np.array([got[i] for i in range(300)]), (centred @ directions / np.sqrt(spreads))[:, ::-1][:, :4]
    assert np.allclose(got * np.sign((got * expected).sum(axis=0)), expected, atol=1e-9)
    assert learned.count == 300 and np.allclose(learned.sums, x.sum(axis=0)) and learned.identity_error < 1e-9
    assert np.allclose(learned.spreads, spreads[::-1][:4]) and np.isclose(learned.total, spreads.sum())


def test_tables_without_spread_or_rows(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    found, learned = vector_whitening.whiten_vectors(table)
    assert [r.whitened for r in found.collect()] == [[], []] and learned.count == 2
    found, learned = vector_whitening.whiten_vectors(table.limit(0))
    assert found.count() == 0 and learned is None
