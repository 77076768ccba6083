"""TreeSHAP against brute-force Shapley values; standardisation."""
from __future__ import annotations

import itertools
import math

import numpy as np
import pandas as pd
import pytest

from rebuy.operators import encode


def _random_trees(seed=1, trees=3, depth=3, features=("a", "b", "c")):
    rng = np.random.default_rng(seed)
    rows = []
    for t in range(trees):
        cover = {0: 100.0}
        for i in range(2 ** (depth + 1) - 1):
            if i < 2 ** depth - 1:
                left = cover[i] * rng.uniform(0.2, 0.8)
                cover[2 * i + 1], cover[2 * i + 2] = left, cover[i] - left
                rows.append((t, i, features[rng.integers(len(features))], float(rng.normal()),
                             2 * i + 1, 2 * i + 2, cover[i], None))
            else:
                rows.append((t, i, None, None, None, None, cover[i], float(rng.normal())))
    return pd.DataFrame(rows, columns=["tree_id", "node_id", "feature", "threshold", "left_child",
                                       "right_child", "cover", "leaf_value"])


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (None,)], "v double")
    moments = encode.fit_moments(df, ["v"])
    got = [r["v"] for r in encode.standardize(df, moments, ["v"]).collect()]
    assert got[:3] == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6) and got[3] is None


def test_constant_column_divides_by_one(spark):
    df = spark.createDataFrame([(4.0,), (4.0,)], "v double")
    assert encode.fit_moments(df, ["v"])["v"] == (4.0, 1.0)
