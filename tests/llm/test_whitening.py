"""Whitening against plain arithmetic on small exact cases."""
from __future__ import annotations

from fractions import Fraction

import numpy as np
import pytest

from rebuy.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, n string"


def _polynomial(matrix: np.ndarray) -> list[int]:
    """Characteristic polynomial from traces of products, in whole fractions."""
    n = len(matrix)
    m, out = np.zeros((n, n), object), [Fraction(1)]
    for k in range(1, n + 1):
        m = matrix @ m + out[-1] * np.eye(n, dtype=int).astype(object)
        out.append(-Fraction(np.trace(matrix @ m)) / k)
    return [int(c) for c in reversed(out)]


def _squares(seed: int, n: int, size: int) -> np.ndarray:
    rows = np.random.default_rng(seed).integers(-size, size, (n + 2, n)).astype(object)
    return rows.T @ rows


@pytest.mark.parametrize("matrix", [_squares(1, 9, 10 ** 9), _squares(2, 5, 3), np.diag([7, 7, 0, 2, 7]).astype(object), np.zeros((3, 3), object)],
                         ids=["large", "small", "repeated", "zero"])
def test_characteristic_polynomial(spark, matrix):
    assert whitening.characteristic_polynomial(spark, matrix) == _polynomial(matrix)


def test_roots_with_repeats_and_close_ones():
    # (x - 5)^2 (x - 1000001)(x - 1000000) x
    poly = [1]
    for root in (5, 5, 1000001, 1000000, 0):
        poly = [(poly[i - 1] if i else 0) - root * (poly[i] if i < len(poly) else 0) for i in range(len(poly) + 1)]
    assert [r >> whitening.ROOT_BITS for r in whitening.largest_roots(poly, 9)] == [1000001, 1000000, 5, 5]


def test_whitened_vectors_are_uncorrelated(spark):
    draw = np.random.default_rng(3)
    vectors = draw.normal(size=(400, 6)) * [3, 2, 1, 0.5, 1, 0] + 4
    vectors[:, 4] = vectors[:, 0]  # two directions without variance
    rows = [(i, v.tolist(), None) for i, v in enumerate(vectors)]
    odd = [(900, None, None), (901, [1.0] * 5 + [None], None), (902, [float("nan")] * 6, None), (903, [float("inf")] * 6, None),
           (904, [1e30] * 6, None), (905, [1.0], None), (906, [], None)]
    found = whitening.whiten_vectors(spark.createDataFrame(rows + rows[:9] + odd, SCHEMA)).toPandas()
    whole = np.floor(64 * np.array([v for _, v, _ in rows + rows[:9]], np.float32).astype(float)).astype(int) + whitening.SHIFT
    n = len(whole)
    assert set(found.vec_id) == set(range(400)) and set(found.component) == {1, 2, 3, 4} and set(found.n) == {n}
    values, directions = np.linalg.eigh(np.cov(whole.T, bias=True))
    table = found.drop_duplicates(["vec_id", "component"]).pivot(index="vec_id", columns="component", values="whitened").to_numpy()
    plain = (whole - whole.mean(axis=0))[:400] @ directions[:, ::-1][:, :4] / np.sqrt(values[::-1][:4])
    assert np.allclose(table * np.sign((table * plain).sum(axis=0)), plain, atol=1e-9)
    assert np.allclose(found.drop_duplicates("component").sort_values("component").explained, values[::-1][:4] / values.sum())
    deviation = ((n * whole - whole.sum(axis=0)) ** 2).sum(axis=1)
    assert all(deviation[r.vec_id] == r.deviation for r in found.itertuples())
    assert found.identity_error.max() < 1e-9


def test_equal_eigenvalues_and_very_large_entries(spark):
    big = 2.0 ** 45
    rows = [(i, [s * big if j == i // 2 else 0.0 for j in range(3)], None) for i, s in enumerate([1, -1] * 3)]
    found = whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA)).toPandas()
    assert len(found) == 18 and found.identity_error.max() < 1e-9 and found.deviation.isna().all()
    assert np.allclose(found.explained, 1 / 3)


@pytest.mark.parametrize("rows", [[], [(1, None, None)], [(1, [1.0, 2.0], None)], [(1, [1.0, 2.0], None), (2, [1.0, 2.0], None)]])
def test_no_variance_gives_no_rows(spark, rows):
    assert whitening.whiten_vectors(spark.createDataFrame(rows, SCHEMA)).count() == 0
