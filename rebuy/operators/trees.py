"""Boosted trees: second-order histogram boosting (Chen and Guestrin, 2016),
spread over Spark tasks.

Every row is learned from.  Up to ``PART_ROWS`` rows are one task's; more are dealt
at random into equal parts, each part grows its own trees, and the fit's log-odds are
the mean of theirs (parameter mixing, McDonald et al., 2010), so a task's memory and
time do not grow with the table.  A search sends all its fits out in one Spark job.
Trees only depend on the settings and the trees before them: the first 200 trees of a
fit of 400 are the fit of 200.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.session import ship_to_tasks

# Tasks run the kernel below; send its code with them.
ship_to_tasks(sys.modules[__name__])

#: Penalty on squared leaf values, and the least second-order weight of a leaf.
LEAF_PENALTY = 1.0
MIN_LEAF_WEIGHT = 1.0
#: About the most rows that one task learns from.
PART_ROWS = 500_000
#: Rows times trees that are scored at once.
_SCORED_VALUES = 1_000_000

NODE_SCHEMA = ("task int, tree_id int, node_id int, feature int, threshold double, left_child int, "
               "right_child int, gain double, cover double, leaf_value double")
_NODE_COLUMNS = [c.split()[0] for c in NODE_SCHEMA.split(", ")]


def cut_points(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Where a feature may be split: between all its values, or at quantiles
    when it has more than ``max_bins`` of them."""
    distinct = np.unique(values[~np.isnan(values)])
    if len(distinct) > max_bins:
        distinct = np.unique(np.quantile(values[~np.isnan(values)], np.linspace(0, 1, max_bins)))
    return (distinct[:-1] + distinct[1:]) / 2


class StoredRows:
    """Rows of numbers that arrive in batches, of which only what is not 0 is kept: most
    inputs are country flags."""

    def __init__(self) -> None:
        self.n, self.entries = 0, []

    def add(self, x: np.ndarray) -> None:
        self.entries = self.entries or [[] for _ in range(x.shape[1])]
        for j, found in enumerate(self.entries):
            at = np.flatnonzero(x[:, j])
            found.append(((self.n + at).astype(np.int32), x[at, j]))
        self.n += len(x)

    def columns(self) -> Iterator[np.ndarray]:
        for found in self.entries:
            column = np.zeros(self.n)
            for at, values in found:
                column[at] = values
            yield column


class BinnedRows:
    """Rows as bin numbers.  Most country flags are 0 nearly everywhere: of such a
    feature histograms add up only the entries outside its most frequent bin, and that
    bin is what remains of the node's total."""

    def __init__(self, x: np.ndarray | StoredRows, max_bins: int):
        self.cuts, self.codes, self.dense = [], [], []
        rows, codes, of, common = [], [], [], []
        for j, column in enumerate(x.T if isinstance(x, np.ndarray) else x.columns()):
            cuts = cut_points(column, max_bins)
            code = np.searchsorted(cuts, column, side="right").astype(np.min_scalar_type(len(cuts)))
            frequent = np.bincount(code, minlength=1).argmax()
            other = np.flatnonzero(code != frequent)
            self.cuts.append(cuts)
            self.codes.append(code)
            if len(other) > len(code) // 4:
                self.dense.append(j)
            else:
                rows.append(other.astype(np.int32))
                codes.append(code[other])
                of.append(j)
                common.append(frequent)
        self.codes = np.array(self.codes)  # a row for each feature
        self.features, self.n = self.codes.shape
        self.widths = np.array([len(c) + 1 for c in self.cuts])
        self.starts = np.cumsum(self.widths) - self.widths
        self.bins = int(self.widths.sum())
        self.feature_of = np.repeat(np.arange(self.features), self.widths)
        self.last = self.starts + self.widths - 1
        self.sparse = np.array(of, np.int64)
        self.common = self.starts[self.sparse] + np.array(common, np.int64)
        self.rows = np.concatenate([np.zeros(0, np.int32), *rows])
        self.places = np.concatenate([np.zeros(0, np.int32), *[c + self.starts[j].astype(np.int32) for c, j in zip(codes, of)]])

    def histograms(self, slot: np.ndarray, slots: int, amounts: list[np.ndarray], usable: np.ndarray) -> np.ndarray:
        """The sum of each of ``amounts`` for every node and bin of the ``usable`` features;
        other features may be left at 0.  Rows with slot ``slots`` are in no node."""
        out = np.zeros((len(amounts), slots, self.bins))
        inside = np.flatnonzero(slot < slots)
        at, held = slot[inside], [a[inside] for a in amounts]
        for j in (j for j in self.dense if usable[j]):
            width, start = int(self.widths[j]), int(self.starts[j])
            place = at * width + self.codes[j][inside]
            for found, amount in zip(out, held):
                found[:, start:start + width] = np.bincount(place, amount, slots * width).reshape(slots, width)
        if len(self.sparse):
            of = slot[self.rows]
            kept = np.flatnonzero(of < slots)
            rows, place = self.rows[kept], of[kept] * self.bins + self.places[kept]
            for found, amount, mine in zip(out, amounts, held):
                found += np.bincount(place, amount[rows], slots * self.bins).reshape(slots, self.bins)
                sums = np.add.reduceat(found, self.starts, axis=1)[:, self.sparse]
                found[:, self.common] += np.bincount(at, mine, slots)[:, None] - sums
        return out

    def left_sums(self, histogram: np.ndarray) -> np.ndarray:
        """For every node and bin the amount in this and the feature's lower bins."""
        running = np.cumsum(histogram, axis=1)
        before = running[:, self.starts] - histogram[:, self.starts]
        return running - before[:, self.feature_of]


def _summable(amounts: np.ndarray) -> np.ndarray:
    """``amounts`` rounded to multiples of a power of two (about 14 digits of their sum),
    so that sums and differences of them are exact in any order."""
    power = 46 - int(np.frexp(np.abs(amounts).sum())[1])
    return np.ldexp(np.rint(np.ldexp(amounts, power)), -power)


def grow_tree(data: BinnedRows, gradient: np.ndarray, weight: np.ndarray, usable: np.ndarray, depth: int,
              min_gain: float, rate: float) -> tuple[list[tuple], np.ndarray]:
    """One tree, level by level: its nodes (the columns of ``NODE_SCHEMA`` from
    ``node_id``) and each row's leaf value.  ``usable`` marks the features that
    may split.

    Of two children only the one with fewer rows is added up; the other is what remains
    of their parent."""
    slot, ids, nodes = np.zeros(data.n, np.int64), np.zeros(1, np.int64), []
    output = np.zeros(data.n)
    allowed = usable[data.feature_of]
    allowed[data.last] = False
    amounts = [_summable(gradient), _summable(weight)]
    g, h = (a.sum(keepdims=True) for a in amounts)
    sums = data.histograms(slot, 1, amounts, usable) if depth else None
    for level in range(depth + 1):
        slots = len(ids)
        values = -rate * g / (h + LEAF_PENALTY)
        split = np.zeros(slots, bool)
        if level < depth:
            left_g, left_h = data.left_sums(sums[0]), data.left_sums(sums[1])
            right_g, right_h = g[:, None] - left_g, h[:, None] - left_h
            fits = allowed & (left_h >= MIN_LEAF_WEIGHT) & (right_h >= MIN_LEAF_WEIGHT)
            gains = np.where(fits, left_g ** 2 / (np.abs(left_h) + LEAF_PENALTY)
                             + right_g ** 2 / (np.abs(right_h) + LEAF_PENALTY), -np.inf)
            best = gains.argmax(axis=1)
            gain = gains[np.arange(slots), best] - g ** 2 / (h + LEAF_PENALTY)
            split = gain > max(min_gain, 1e-6)
            feature = data.feature_of[best]
            code = best - data.starts[feature]
        for i, node in enumerate(ids.tolist()):
            if split[i]:
                j = int(feature[i])
                nodes.append((node, j, float(data.cuts[j][code[i]]), 2 * node + 1, 2 * node + 2,
                              float(gain[i]), float(h[i]), None))
            else:
                nodes.append((node, None, None, None, None, None, float(h[i]), float(values[i])))
        # Rows of leaves take their value; the others move to a child's slot.
        parents = np.flatnonzero(split)
        after = np.full(slots + 1, 2 * len(parents))
        after[parents] = 2 * np.arange(len(parents))
        done = np.flatnonzero(~np.append(split, True)[slot] & (slot < slots))
        output[done] = values[slot[done]]
        if not len(parents):
            break
        moving = np.flatnonzero(np.append(split, False)[slot])
        at = slot[moving]
        slot = after[slot]
        slot[moving] += data.codes[feature[at], moving] > code[at]
        ids = np.stack([2 * ids[parents] + 1, 2 * ids[parents] + 2], axis=1).ravel()
        chosen = parents, best[parents]
        g, h = (np.stack([left[chosen], total[parents] - left[chosen]], axis=1).ravel() for left, total in ((left_g, g), (left_h, h)))
        if level + 1 < depth:
            sizes = np.bincount(slot, minlength=2 * len(parents))[:2 * len(parents)].reshape(-1, 2)
            smaller = 2 * np.arange(len(parents)) + sizes.argmin(axis=1)
            place = np.full(2 * len(parents) + 1, len(parents))
            place[smaller] = np.arange(len(parents))
            counted = data.histograms(place[slot], len(parents), amounts, usable)
            children = np.empty((2, 2 * len(parents), data.bins))
            children[:, smaller], children[:, smaller ^ 1] = counted, sums[:, parents] - counted
            sums = children
    return nodes, output


def boost(x: np.ndarray | StoredRows, label: np.ndarray, weight: np.ndarray, settings) -> pd.DataFrame:
    """The nodes of all trees of one fit (``boosting.TreeSettings``) on log loss.
    Rows are drawn for each tree, features once for each tree."""
    data, rng = BinnedRows(x, settings.max_bins), np.random.default_rng(settings.seed)
    margin, nodes = np.zeros(data.n), []
    drawn = max(1, round(settings.colsample * data.features))
    for tree in range(settings.n_estimators):
        p = 1 / (1 + np.exp(-margin))
        use = weight if settings.subsample >= 1 else weight * (rng.random(data.n) < settings.subsample)
        usable = np.zeros(data.features, bool)
        usable[rng.permutation(data.features)[:drawn]] = True
        found, output = grow_tree(data, use * (p - label), use * p * (1 - p), usable, settings.max_depth,
                                  settings.min_split_gain, settings.learning_rate)
        margin += output
        nodes += [(tree, *node) for node in found]
    return pd.DataFrame(nodes, columns=_NODE_COLUMNS[1:])


@dataclass
class Forest:
    """The trees of one fit as a node table with feature numbers.  Of rows learned in
    several ``parts``, the parts' first trees come first, then their second ones."""
    nodes: pd.DataFrame
    parts: int = 1

    def first(self, trees: int) -> Forest:
        """The fit of the first ``trees`` trees of each part."""
        return Forest(self.nodes[self.nodes["tree_id"] < trees * self.parts], self.parts)

    def named(self, names: list[str]) -> pd.DataFrame:
        """The node table with feature names instead of numbers."""
        return self.nodes.assign(feature=[None if pd.isna(j) else names[int(j)] for j in self.nodes["feature"]])

    def compiled(self) -> CompiledForest:
        return CompiledForest(self.nodes)


class CompiledForest:
    """Trees as flat arrays; a leaf is its own child, so all rows take as many
    steps as the deepest tree has levels."""

    def __init__(self, nodes: pd.DataFrame):
        nodes = nodes.sort_values(["tree_id", "node_id"])
        tree, node = nodes["tree_id"].to_numpy(np.int64), nodes["node_id"].to_numpy(np.int64)
        keys, own = tree << 32 | node, np.arange(len(nodes))
        self.leaf = nodes["feature"].isna().to_numpy()
        self.feature = nodes["feature"].fillna(0).to_numpy(np.int64)
        self.threshold = nodes["threshold"].to_numpy(np.float64)
        self.value = nodes["leaf_value"].fillna(0).to_numpy(np.float64)
        self.left, self.right = (
            np.where(self.leaf, own, np.searchsorted(keys, tree << 32 | nodes[side].fillna(0).to_numpy(np.int64)))
            for side in ("left_child", "right_child"))
        self.roots = own[node == 0]
        self.steps = int(np.log2(node.max() + 1)) if len(node) else 0

    def probability(self, x: np.ndarray) -> np.ndarray:
        out = np.empty(len(x))
        step = max(1, min(2048, _SCORED_VALUES // max(1, len(self.roots))))
        for a in range(0, len(x), step):
            block = x[a:a + step]
            at = np.broadcast_to(self.roots, (len(block), len(self.roots)))
            for _ in range(self.steps):
                goes_left = np.take_along_axis(block, self.feature[at], axis=1) < self.threshold[at]
                at = np.where(goes_left, self.left[at], self.right[at])
            out[a:a + step] = 1 / (1 + np.exp(-self.value[at].sum(axis=1)))
        return out


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _mean_forest(parts: list[pd.DataFrame]) -> Forest:
    """The forest whose log-odds are the mean of the parts'."""
    nodes = pd.concat([n.assign(tree_id=n["tree_id"] * len(parts) + i, leaf_value=n["leaf_value"] / len(parts))
                       for i, n in enumerate(parts)])
    return Forest(nodes.sort_values("tree_id", kind="stable").reset_index(drop=True), len(parts))


def fit_forests(rows: DataFrame, fits: list[tuple[int, object]], part_rows: int = PART_ROWS) -> list[Forest]:
    """Fit many forests in one Spark job.

    ``rows`` has ``rows_id``, ``label``, ``weight``, ``features`` (an array of numbers)
    and ``deal``, a hash that deals them into parts of about ``part_rows``; each fit is a
    ``rows_id`` and its settings.  Only the trees come back to the driver; their number
    grows with that of the parts.
    """
    spark = rows.sparkSession
    # One row for each set of training rows.
    parts = {rows_id: 1 for rows_id, _ in fits}
    parts |= {r["rows_id"]: -(-r["count"] // part_rows) for r in rows.groupBy("rows_id").count().collect()}
    tasks = [(i, rows_id, part) for i, (rows_id, _) in enumerate(fits) for part in range(parts[rows_id])]
    wanted = spark.createDataFrame([(t, rows_id, part, parts[rows_id]) for t, (_, rows_id, part) in enumerate(tasks)],
                                   "task int, rows_id int, part int, parts int")
    settings = [replace(fits[i][1], seed=fits[i][1].seed + part) for i, _, part in tasks]

    def fit(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, rows, labels, weights = key[0].as_py(), StoredRows(), [], []
        for batch in batches:
            rows.add(_matrix(batch["features"]))
            labels.append(batch["label"].to_numpy())
            weights.append(batch["weight"].to_numpy())
        nodes = boost(rows, np.concatenate(labels), np.concatenate(weights), settings[number])
        nodes.insert(0, "task", number)
        yield pa.RecordBatch.from_pandas(nodes, schema=node_schema, preserve_index=False)

    kinds = {"int": pa.int32(), "double": pa.float64()}
    node_schema = pa.schema([(c.split()[0], kinds[c.split()[1]]) for c in NODE_SCHEMA.split(", ")])
    dealt = (rows.join(F.broadcast(wanted), "rows_id").where(F.pmod("deal", "parts") == F.col("part"))
             .select("task", "label", "weight", "features").repartitionByRange(len(tasks), "task"))
    if any(s.subsample < 1 for s in settings):
        # Shuffles deliver rows in any order; the rows drawn for a tree need a fixed one.
        dealt = dealt.sortWithinPartitions("task", "label", F.reverse("features"))
    nodes = dealt.groupBy("task").applyInArrow(fit, NODE_SCHEMA).toArrow().to_pandas()
    grown: list[list[pd.DataFrame]] = [[] for _ in fits]
    for task, found in nodes.groupby("task"):
        grown[tasks[task][0]].append(found.drop(columns="task"))
    return [_mean_forest(found or [nodes.iloc[:0].drop(columns="task")]) for found in grown]


def probability(forest: Forest, features: Column) -> Column:
    """Probability of class 1 from a column with an array of numbers."""
    compiled = forest.compiled()

    @F.pandas_udf("double")
    def score(x: pd.Series) -> pd.Series:
        return pd.Series(compiled.probability(np.stack(x)) if len(x) else np.zeros(0))

    return score(features)
