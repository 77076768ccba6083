"""Neighbour search against brute force; SMOTE and Tomek invariants."""
from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from rebuy.operators.neighbors import (
    ROWS_PER_BLOCK, _other_cells, approx_nearest_neighbors, nearest_neighbors, tomek_links)
from rebuy.operators.resample import smote


def _points(spark, n=300, d=4, seed=3, duplicates=20):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, d))
    x[:duplicates] = x[0]          # a block of identical rows
    rows = [(f"c{i:04d}", int(i % 4 == 0), [float(v) for v in x[i]]) for i in range(n)]
    return spark.createDataFrame(rows, "CustomerID string, label long, features array<double>"), rows


def _brute(rows, k):
    ids = [r[0] for r in rows]
    x = np.array([r[2] for r in rows])
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(-1))
    out = {}
    for i, q in enumerate(ids):
        cand = sorted((round(d[i, j], 9), ids[j]) for j in range(len(ids)) if j != i)[:k]
        out[q] = [c[1] for c in cand]
    return out


def test_exact_neighbors_match_brute_force(spark):
    df, rows = _points(spark)
    got = nearest_neighbors(df, df, k=5, pivots=8).collect()
    by_q: dict = {}
    for r in got:
        by_q.setdefault(r["CustomerID"], []).append((r["rank"], r["neighbor_id"]))
    expected = _brute(rows, 5)
    assert {q: [n for _, n in sorted(v)] for q, v in by_q.items()} == expected


def test_dense_cells_are_cut_into_blocks(spark, monkeypatch):
    monkeypatch.setattr("rebuy.operators.neighbors.ROWS_PER_BLOCK", 30)
    df, rows = _points(spark, n=400, duplicates=150)
    got = nearest_neighbors(df, df.where("CustomerID is not null"), k=3, pivots=6).orderBy("CustomerID", "rank").collect()
    by_q: dict = {}
    for r in got:
        by_q.setdefault(r["CustomerID"], []).append(r["neighbor_id"])
    assert by_q == _brute(rows, 3)


def test_queries_of_a_cell_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr("rebuy.operators.neighbors.QUERIES_PER_BLOCK", 25)
    df, rows = _points(spark, n=300, duplicates=100)
    by_q: dict = {}
    for r in nearest_neighbors(df, df, k=3, pivots=4).orderBy("CustomerID", "rank").collect():
        by_q.setdefault(r["CustomerID"], []).append(r["neighbor_id"])
    assert by_q == _brute(rows, 3)


def test_visits_to_other_cells_leave_in_small_batches():
    rng = np.random.default_rng(1)
    pivots = rng.normal(size=(50, 3))
    rows = pd.DataFrame({"CustomerID": [str(i) for i in range(1000)], "features": list(rng.normal(size=(1000, 3))),
                         "cell": 0, "reach": float("inf")})
    sizes = [len(batch) for batch in _other_cells(pivots)(iter([rows]))]
    assert sum(sizes) == 1000 * 49 and max(sizes) <= ROWS_PER_BLOCK


def test_approximate_neighbors_recall_and_true_distances(spark):
    df, rows = _points(spark, n=400, duplicates=0)
    got = approx_nearest_neighbors(df, df, k=5, pivots=8).collect()
    expected = _brute(rows, 5)
    pairs = {(r["CustomerID"], r["neighbor_id"]) for r in got}
    exact = {(q, n) for q, ns in expected.items() for n in ns}
    assert len(pairs & exact) / len(exact) >= 0.9
    vec = {r[0]: np.array(r[2]) for r in rows}
    for r in got[:200]:
        assert r["distance"] == pytest.approx(float(np.linalg.norm(vec[r["CustomerID"]] - vec[r["neighbor_id"]])))


def test_tomek_known_example(spark):
    pts = [("a", 0, [0.0]), ("b", 0, [1.0]), ("c", 1, [1.1]), ("d", 1, [3.0]), ("e", 1, [3.5])]
    df = spark.createDataFrame(pts, "CustomerID string, label long, features array<double>")
    links = [(r["id_a"], r["id_b"]) for r in tomek_links(df).collect()]
    assert links == [("b", "c")]


def test_smote_counts_and_segments(spark):
    rows = [(f"m{i}", 1, [float(i), float(i % 2)]) for i in range(6)] + \
           [(f"M{i}", 0, [10.0 + i, 1.0]) for i in range(10)]
    df = spark.createDataFrame(rows, "CustomerID string, label long, features array<double>")
    out = smote(df, k=5, seed=42)
    synth = out.where("synthetic").collect()
    assert len(synth) == 4 and all(r["CustomerID"] is None and r["label"] == 1 for r in synth)
    minority = np.array([r[2] for r in rows[:6]])
    for r in synth:
        v = np.array(r["features"])
        # On a segment between two minority rows: some pair (x, n) and u in [0, 1).
        found = False
        for x in minority:
            for nb in minority:
                diff = nb - x
                if np.allclose(diff, 0):
                    continue
                u = np.dot(v - x, diff) / np.dot(diff, diff)
                if 0 <= u < 1 and np.allclose(x + u * diff, v):
                    found = True
        assert found
    again = smote(df.repartition(5), k=5, seed=42).where("synthetic").collect()
    assert sorted(map(lambda r: tuple(r["features"]), again)) == sorted(map(lambda r: tuple(r["features"]), synth))


def test_smote_needs_six_minority_rows(spark):
    rows = [(f"m{i}", 1, [float(i)]) for i in range(5)] + [(f"M{i}", 0, [10.0 + i]) for i in range(10)]
    df = spark.createDataFrame(rows, "CustomerID string, label long, features array<double>")
    with pytest.raises(ValueError):
        smote(df, k=5).count()
