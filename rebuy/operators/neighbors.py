"""Nearest neighbours in the encoded customer space, without comparing every
pair of rows.

Exact search partitions the space into cells around pivot rows (each row
belongs to its nearest pivot), as in Voronoi-based kNN joins (Lu, Shen, Chen
and Ooi, 2012):

1. Pivots are drawn, one for some thousand rows up to a bound, and every row
   finds its nearest one.  A cell that holds more rows than one task should
   compare, such as many equal rows, is cut into blocks.
2. Each query row finds its k nearest among the candidates of its own cell;
   its k-th distance ``r`` bounds how far its true neighbours can be.
3. A candidate in cell j can only be within ``r`` of a query ``x`` of cell i
   if the hyperplane bisecting pivots i and j is, that is if
   ``(d(x, p_j)^2 - d(x, p_i)^2) / (2 d(p_i, p_j)) <= r``; the query visits
   only such cells (outliers with a large ``r`` visit more cells, but only
   they do).
4. Each query keeps its k best over the blocks it searched.

The result is exact.  Distances are compared after rounding to 1e-9, ties broken
by the neighbour's key.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.session import materialize, ship_to_tasks

ship_to_tasks(sys.modules[__name__])

KEY = "CustomerID"
VEC = "features"
#: Target number of candidate rows per cell, and about the most candidates and queries that
#: one task compares at once.
ROWS_PER_CELL, ROWS_PER_BLOCK, QUERIES_PER_BLOCK = 2000, 10_000, 20_000
#: Pivots reach the driver and every task, so their number is bounded.
MAX_PIVOTS = 16_384
#: Distances computed at once, and those made exact at once.
_TABLE_VALUES, _EXACT_ROWS = 2_000_000, 100_000

NEIGHBOR_SCHEMA = T.StructType([
    T.StructField(KEY, T.StringType()), T.StructField("rank", T.IntegerType()),
    T.StructField("neighbor_id", T.StringType()), T.StructField("distance", T.DoubleType())])


def _matrix(series: pd.Series) -> np.ndarray:
    return np.stack(series.to_numpy()).astype(float) if len(series) else np.zeros((0, 0))


def _squares(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Squared distances by one matrix product, rounded in their last digits."""
    return np.maximum((x * x).sum(1)[:, None] + (y * y).sum(1) - 2.0 * x @ y.T, 0.0)


def _exact(x: np.ndarray, y: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    parts = [np.sqrt(((x[rows[i:i + _EXACT_ROWS]] - y[columns[i:i + _EXACT_ROWS]]) ** 2).sum(1))
             for i in range(0, len(rows), _EXACT_ROWS)]
    return np.concatenate(parts) if parts else np.zeros(0)


def _top_k(queries: pd.DataFrame, candidates: pd.DataFrame, k: int, exclude_self: bool) -> pd.DataFrame:
    """The k nearest candidates of each query.  Quick distances choose those that may
    be among them, whose distances are then computed exactly."""
    candidates = candidates.sort_values(KEY, kind="stable")
    qx, cx = _matrix(queries[VEC]), _matrix(candidates[VEC])
    qid, cid = queries[KEY].to_numpy(), candidates[KEY].to_numpy()
    place = pd.Series(np.arange(len(cid)), cid) if exclude_self else None
    take, found = min(k + exclude_self, len(cid)), []
    step = max(1, _TABLE_VALUES // max(1, len(cid)))
    for start in range(0, len(qid) if take else 0, step):
        block = qx[start:start + step]
        table = _squares(block, cx)
        kth = np.partition(table, take - 1, axis=1)[:, take - 1]
        # Room for the rounding of the product and of compared distances.
        slack = 1e-12 * ((block * block).sum(1) + (cx * cx).sum(1).max()) + 4e-9 * (1 + np.sqrt(kth))
        rows, columns = np.nonzero(table <= (kth + slack)[:, None])
        if exclude_self:
            own = place.reindex(qid[start:start + step]).to_numpy()
            other = own[rows] != columns
            rows, columns = rows[other], columns[other]
        distance = _exact(block, cx, rows, columns)
        order = np.lexsort((columns, np.round(distance, 9), rows))
        rows, columns, distance = rows[order], columns[order], distance[order]
        first = np.searchsorted(rows, np.arange(len(block)))
        near = np.arange(len(rows)) - first[rows] < k
        found.append(pd.DataFrame({KEY: qid[start + rows[near]], "neighbor_id": cid[columns[near]], "distance": distance[near]}))
    return pd.concat(found) if found else pd.DataFrame({KEY: [], "neighbor_id": [], "distance": []})


def _pivots(candidates: DataFrame, count: int, seed: int) -> np.ndarray:
    """Distinct rows drawn by a hash of their key."""
    drawn = (candidates.select(VEC, F.xxhash64(F.lit(seed), KEY).alias("_h"))
             .orderBy("_h").limit(count * 2).select(VEC).collect())
    return np.array(list(dict.fromkeys(tuple(r[0]) for r in drawn))[:count], dtype=float)


def _in_cells(rows: DataFrame, pivots: np.ndarray, nearest: int = 1) -> DataFrame:
    """Each row once in each of its ``nearest`` cells."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), step := max(1, _TABLE_VALUES // len(pivots))):
                part = pdf.iloc[start:start + step]
                cells = np.argsort(_squares(_matrix(part[VEC]), pivots), axis=1, kind="stable")[:, :nearest]
                out = part.loc[part.index.repeat(cells.shape[1])]
                yield out.assign(cell=cells.ravel().astype("int32"))
    return rows.select(KEY, VEC).mapInPandas(run, f"{KEY} string, {VEC} array<double>, cell int")


def _search(queries: DataFrame, placed: DataFrame, k: int, exclude_self: bool) -> DataFrame:
    """The k nearest of each query in each block of the cells that it is in.  The queries
    of a cell are dealt out too, as any number of them may visit it; they are read twice."""
    blocks = placed.groupBy("cell").agg(F.ceil(F.count("*") / ROWS_PER_BLOCK).alias("blocks"))
    parts = queries.groupBy("cell").agg(F.ceil(F.count("*") / QUERIES_PER_BLOCK).alias("parts"))
    cells = F.broadcast(blocks.join(parts, "cell"))
    each = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    dealt = lambda count: F.pmod(F.xxhash64(KEY), F.col(count))
    asked = queries.join(cells, "cell").select(KEY, VEC, "cell", each("blocks").alias("block"), dealt("parts").alias("part"))
    held = placed.join(cells, "cell").select(KEY, VEC, "cell", dealt("blocks").alias("block"), each("parts").alias("part"))
    held = held.toDF(*held.columns)  # a table may search itself
    compare = lambda left, right: _top_k(left, right, k, exclude_self)
    return asked.groupBy("cell", "block", "part").cogroup(held.groupBy("cell", "block", "part")).applyInPandas(
        compare, f"{KEY} string, neighbor_id string, distance double")


def _best(found: DataFrame, k: int) -> DataFrame:
    """Each query's k nearest of all found: at most k from each block."""
    entry: Column = F.struct(F.round("distance", 9).alias("rounded"), "neighbor_id", "distance")
    return found.groupBy(KEY).agg(F.slice(F.array_sort(F.collect_list(entry)), 1, k).alias("near"))


def _ranked(best: DataFrame) -> DataFrame:
    return best.select(KEY, F.posexplode("near").alias("at", "n")).select(
        KEY, (F.col("at") + 1).alias("rank"), "n.neighbor_id", "n.distance")


def _other_cells(pivots: np.ndarray):
    """The cells besides its own in which a row may have neighbours within ``reach``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for start in range(0, len(pdf), step := max(1, _TABLE_VALUES // len(pivots))):
                part = pdf.iloc[start:start + step]
                squares, home = _squares(_matrix(part[VEC]), pivots), part["cell"].to_numpy()
                at = np.arange(len(part))
                homes, inverse = np.unique(home, return_inverse=True)
                gap = np.sqrt(_squares(pivots[homes], pivots))[inverse]
                with np.errstate(divide="ignore", invalid="ignore"):
                    bound = (squares - squares[at, home][:, None]) / (2.0 * gap)
                need = ~(bound > part["reach"].to_numpy()[:, None] + 1e-6)
                need[at, home] = False
                rows, cells = np.nonzero(need)
                for i in range(0, len(rows), ROWS_PER_BLOCK):
                    yield part.iloc[rows[i:i + ROWS_PER_BLOCK]][[KEY, VEC]].assign(cell=cells[i:i + ROWS_PER_BLOCK].astype("int32"))
    return run


def _pivot_count(candidates: DataFrame) -> int:
    return max(1, min(MAX_PIVOTS, candidates.count() // ROWS_PER_CELL))


def nearest_neighbors(queries: DataFrame, candidates: DataFrame, k: int = 5,
                      exclude_self: bool = True, pivots: int | None = None,
                      seed: int = 0) -> DataFrame:
    """Exact k nearest candidates of every query row.

    Both inputs have ``CustomerID`` and ``features`` (array<double>).  Output:
    one row per (query, rank) with the neighbour's key and true distance.
    Each query searches its own cell, then visits only the cells the
    hyperplane bound cannot rule out; the per-query results are merged, at
    most k per visited block.
    """
    drawn = _pivots(candidates, pivots or _pivot_count(candidates), seed)
    if len(drawn) == 0:
        return queries.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA)
    placed = materialize(_in_cells(candidates, drawn))
    asking = placed if queries is candidates else materialize(_in_cells(queries, drawn))
    home = _best(_search(asking, placed, k, exclude_self), k)
    if len(drawn) == 1:
        return _ranked(home)
    home = materialize(home)
    reach = F.when(F.size("near") == k, F.element_at("near", -1)["distance"]).otherwise(float("inf"))
    away = materialize(asking.join(home.select(KEY, reach.alias("reach")), KEY, "left").fillna(float("inf"), "reach").mapInPandas(
        _other_cells(drawn), f"{KEY} string, {VEC} array<double>, cell int"))
    near = home.select(KEY, F.explode("near").alias("n")).select(KEY, "n.neighbor_id", "n.distance")
    return _ranked(_best(near.unionByName(_search(away, placed, k, exclude_self)), k))


def approx_nearest_neighbors(queries: DataFrame, candidates: DataFrame, k: int = 5,
                             exclude_self: bool = True, pivots: int | None = None,
                             spill: int = 3, seed: int = 0) -> DataFrame:
    """Approximate k nearest candidates in one pass: each candidate is placed
    in its ``spill`` nearest cells and each query searches its own cell.  No
    bound is computed, so no second pass is needed; reported distances are exact, and
    recall is measured against the exact search in the tests."""
    drawn = _pivots(candidates, pivots or _pivot_count(candidates), seed)
    if len(drawn) == 0:
        return queries.sparkSession.createDataFrame([], NEIGHBOR_SCHEMA)
    placed = materialize(_in_cells(candidates, drawn, max(1, spill)))
    return _ranked(_best(_search(materialize(_in_cells(queries, drawn)), placed, k, exclude_self), k))


def minority_label(labelled: DataFrame, label: str = "label") -> int:
    """The rarer label (1 on a tie), from one aggregate."""
    row = labelled.agg(F.count_if(F.col(label) == 1).alias("p"),
                       F.count_if(F.col(label) == 0).alias("n")).first()
    return 1 if row["p"] <= row["n"] else 0


def minority_neighbors(encoded: DataFrame, k: int = 5, label: str = "label",
                       approximate: bool = False) -> DataFrame:
    """For every row of the rarer class, its k nearest other rows of that
    class."""
    minority = encoded.where(F.col(label) == minority_label(encoded, label))
    search = approx_nearest_neighbors if approximate else nearest_neighbors
    return search(minority, minority, k=k)


def tomek_links(encoded: DataFrame, label: str = "label") -> DataFrame:
    """Pairs of opposite-label rows that are each other's nearest neighbour,
    with ``id_a < id_b``."""
    nearest = nearest_neighbors(encoded, encoded, k=1).select(
        F.col(KEY).alias("a"), F.col("neighbor_id").alias("b"), "distance")
    labels = encoded.select(F.col(KEY).alias("_id"), F.col(label).alias("_label"))
    back = nearest.select(F.col("a").alias("b"), F.col("b").alias("a"))
    mutual = nearest.join(back, ["a", "b"], "inner").where(F.col("a") < F.col("b"))
    with_labels = (mutual.join(labels.withColumnRenamed("_id", "a").withColumnRenamed("_label", "la"), "a")
                   .join(labels.withColumnRenamed("_id", "b").withColumnRenamed("_label", "lb"), "b"))
    return with_labels.where(F.col("la") != F.col("lb")).select(
        F.col("a").alias("id_a"), F.col("b").alias("id_b"), "distance")
