"""The boosting kernel against a brute-force search for the best split, the
prefix rule, and scoring against a walk down the trees."""
from __future__ import annotations

import numpy as np
import pandas as pd

from rebuy.operators.boosting import TreeSettings
from rebuy.operators.trees import BinnedRows, Forest, StoredRows, boost, fit_forests, grow_tree


def _rows(n=300, seed=3):
    rng = np.random.default_rng(seed)
    x = np.column_stack([rng.normal(size=n), rng.integers(0, 4, n), rng.random(n) < 0.1, np.ones(n)]).astype(float)
    y = ((x[:, 0] > 0.3) ^ (x[:, 2] > 0)).astype(float)
    return x, y


def _brute_gain(x, g, h):
    best = (-np.inf, None, None)
    for j in range(x.shape[1]):
        for cut in np.unique(x[:, j])[1:]:
            left = x[:, j] < cut
            if h[left].sum() >= 1 and h[~left].sum() >= 1:
                gain = sum(g[s].sum() ** 2 / (h[s].sum() + 1) for s in (left, ~left)) - g.sum() ** 2 / (h.sum() + 1)
                best = max(best, (gain, j, cut), key=lambda b: b[0])
    return best


def test_first_split_is_the_best_one():
    x, y = _rows()
    g, h = 0.5 - y, np.full(len(y), 0.25)
    nodes, output = grow_tree(BinnedRows(x, 1000), g, h, np.ones(4, bool), 1, 0.0, 1.0)
    gain, feature, cut = _brute_gain(x, g, h)
    root = nodes[0]
    assert root[1] == feature and np.isclose(root[5], gain)
    left = x[:, feature] < cut
    assert np.array_equal(left, x[:, feature] < root[2])
    assert np.allclose(output[left], -g[left].sum() / (h[left].sum() + 1))


def test_shorter_fit_is_a_prefix_and_scores_follow_the_trees():
    x, y = _rows()
    settings = TreeSettings(n_estimators=12, max_depth=3, subsample=0.8, colsample=0.8, learning_rate=0.3)
    long = boost(x, y, np.ones(len(y)), settings)
    short = boost(x, y, np.ones(len(y)), TreeSettings(**{**settings.__dict__, "n_estimators": 5}))
    pd.testing.assert_frame_equal(Forest(long).first(5).nodes, short)

    table = {(r.tree_id, r.node_id): r for r in long.itertuples()}

    def walk(row, tree):
        node = table[tree, 0]
        while not np.isnan(node.feature):
            node = table[tree, node.left_child if row[int(node.feature)] < node.threshold else node.right_child]
        return node.leaf_value

    expected = [1 / (1 + np.exp(-sum(walk(row, t) for t in range(12)))) for row in x[:40]]
    got = Forest(long).compiled().probability(x)
    assert np.allclose(got[:40], expected)
    assert ((got > 0.5) == (y > 0.5)).mean() > 0.95


def test_split_penalty_and_one_class():
    x, y = _rows()
    plain = TreeSettings(n_estimators=3)
    assert len(boost(x, y, np.ones(len(y)), TreeSettings(n_estimators=3, min_split_gain=1e9))) == 3
    assert len(boost(x, np.zeros(len(y)), np.ones(len(y)), plain)) >= 3


def test_rows_in_batches_give_the_same_trees_and_keep_no_zeros():
    x, y = _rows()
    stored = StoredRows()
    for start in range(0, len(x), 70):
        stored.add(x[start:start + 70])
    settings = TreeSettings(n_estimators=5, max_depth=4, subsample=0.8)
    pd.testing.assert_frame_equal(boost(stored, y, np.ones(len(y)), settings), boost(x, y, np.ones(len(y)), settings))
    assert sum(len(at) for found in stored.entries for at, _ in found) == np.count_nonzero(x)


def test_deeper_levels_split_as_if_all_rows_were_added_up():
    """A child's sums may be what remains of its parent's."""
    x, y = _rows(n=800)
    g, h = 0.5 - y, np.full(len(y), 0.25)
    nodes = {n[0]: n for n in grow_tree(BinnedRows(x, 1000), g, h, np.ones(4, bool), 3, 0.0, 1.0)[0]}
    inside = {0: np.ones(len(x), bool)}
    for i in sorted(nodes):
        _, feature, threshold, left, right, gain, cover, _ = nodes[i]
        assert np.isclose(cover, h[inside[i]].sum())
        if feature is not None:
            assert np.isclose(gain, _brute_gain(x[inside[i]], g[inside[i]], h[inside[i]])[0])
            goes_left = x[:, feature] < threshold
            inside[left], inside[right] = inside[i] & goes_left, inside[i] & ~goes_left


def test_every_row_is_learned_from_when_a_fit_is_dealt_into_parts(spark):
    x, y = _rows(n=900)
    deal = np.arange(len(y)) * 7919
    rows = spark.createDataFrame([(0, int(c), 1.0, v, int(d)) for c, v, d in zip(y, x.tolist(), deal)],
                                 "rows_id int, label long, weight double, features array<double>, deal long")
    settings = TreeSettings(n_estimators=6, learning_rate=0.3)
    forest, = fit_forests(rows, [(0, settings)], part_rows=300)
    alone = [Forest(boost(x[at], y[at], np.ones(at.sum()), settings)) for at in (deal % 3 == i for i in range(3))]
    def odds(f):
        p = f.compiled().probability(x)
        return np.log(p / (1 - p))

    assert np.allclose(odds(forest), np.mean([odds(f) for f in alone], axis=0))
    assert np.allclose(odds(forest.first(2)), np.mean([odds(f.first(2)) for f in alone], axis=0))
    first_trees = forest.nodes[(forest.nodes["tree_id"] < 3) & (forest.nodes["node_id"] == 0)]
    assert np.isclose(first_trees["cover"].sum(), 900 / 4)  # each row weighs 1/4 before the first tree
