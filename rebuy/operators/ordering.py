"""Chronological order of customers, previews, samples and time folds.

Global numbering uses ``scan.global_positions`` (range partitions plus a
per-partition carry), never an unpartitioned window.  Top-n and samples use
``orderBy(..).limit(n)``, which Spark runs as a per-partition top-n followed
by a merge of at most n rows per partition.  Samples rank customers by a hash
of the seed and the key, so the same seed picks the same customers whatever
the partitioning, and every customer is equally likely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.scan import global_positions
from rebuy.session import materialize

KEY = "CustomerID"
DEFAULT_FOLDS = 5
DEFAULT_TEST_SIZE = 180
#: Broadcast a sample only up to this many rows; larger samples are joined
#: with a shuffle.
MAX_BROADCAST_SAMPLE = 1_000_000


def chronological_position(firsts: DataFrame, date: str = "first_date") -> DataFrame:
    """Zero-based rank of each customer by (first purchase time, CustomerID)."""
    positioned = global_positions(firsts.select(KEY, date), [date, KEY], name="position")
    return positioned.select(KEY, date, "position")


def preview(lines: DataFrame, n: int = 5, order: str = "line_id") -> DataFrame:
    """The first ``n`` rows in file order, all columns unchanged."""
    return lines.orderBy(order).limit(n)


def latest_rows(firsts: DataFrame, n: int = 200, date: str = "first_date") -> DataFrame:
    """The ``n`` customers with the latest first purchase, ties broken by the
    larger CustomerID."""
    return firsts.select(KEY, date).orderBy(F.col(date).desc(), F.col(KEY).desc()).limit(n)


def _draw_order(seed: int):
    """A uniform, partitioning-independent random order of customers."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(KEY)))


def sample_exact(firsts: DataFrame, n: int = 15, seed: int = 0) -> DataFrame:
    """Exactly ``n`` distinct customers drawn without replacement; fewer than
    ``n`` customers is an error raised when the sample is computed."""
    drawn = firsts.select(KEY, "first_date").orderBy(_draw_order(seed), F.col(KEY)).limit(n)
    # The window sees at most n rows.
    found = F.count(F.lit(1)).over(Window.partitionBy())
    return drawn.select(
        F.when(found < n, F.raise_error(F.lit(f"sample_exact: fewer than {n} customers")))
        .otherwise(F.col(KEY)).alias(KEY), "first_date")


def sample_ordered(firsts: DataFrame, n: int = 200, seed: int = 0) -> DataFrame:
    """Up to ``n`` random customers with their position in the whole
    population's chronological order, returned in that order."""
    positions = chronological_position(firsts)
    drawn = firsts.select(KEY).orderBy(_draw_order(seed), F.col(KEY)).limit(n)
    if n <= MAX_BROADCAST_SAMPLE:
        drawn = F.broadcast(drawn)
    return positions.join(drawn, on=KEY, how="inner").orderBy("position")


def fold_bounds(n: int, folds: int = DEFAULT_FOLDS, test_size: int = DEFAULT_TEST_SIZE) -> list[int]:
    """Start position of each fold's test block; fold i tests
    ``[n - (folds - i) * test_size, n - (folds - 1 - i) * test_size)``."""
    if n <= folds * test_size:
        raise ValueError(f"{n} customers cannot fill {folds} folds of {test_size}")
    return [n - (folds - i) * test_size for i in range(folds)]


def time_folds(positions: DataFrame, folds: int = DEFAULT_FOLDS,
               test_size: int = DEFAULT_TEST_SIZE) -> DataFrame:
    """Expanding-window folds: one row per (fold, customer) with role
    ``train`` (all earlier positions) or ``test`` (the fold's block).

    The number of customers is one scalar counted up front (the positions
    are kept, so they are not computed twice); fold membership is then a
    narrow explode, with no shuffle.
    """
    positions = materialize(positions)
    n = positions.count()
    starts = fold_bounds(n, folds, test_size)
    first_start = starts[0]
    pos = F.col("position")
    # Fold i trains on positions below its start, and tests its own block.
    test_fold = F.when(pos >= first_start, F.floor((pos - first_start) / test_size).cast("int"))
    first_train = F.when(pos < first_start, F.lit(0)).otherwise(test_fold + 1)
    entries = F.transform(
        F.sequence(F.lit(0), F.lit(folds - 1)),
        lambda i: F.struct(i.alias("fold"), F.when(i == test_fold, F.lit("test"))
                           .when(i >= first_train, F.lit("train")).alias("role")))
    exploded = positions.select(KEY, "position", F.explode(entries).alias("e"))
    return (exploded.where(F.col("e.role").isNotNull())
            .select(F.col("e.fold").cast("int").alias("fold"), KEY, "position",
                    F.col("e.role").alias("role")))


def holdout_split(positions: DataFrame, test_size: int = DEFAULT_TEST_SIZE) -> DataFrame:
    """The last fold's split: the latest ``test_size`` customers are held out."""
    positions = materialize(positions)
    n = positions.count()
    if n <= test_size:
        raise ValueError(f"{n} customers cannot hold out {test_size}")
    return positions.select(KEY, "position", F.when(F.col("position") >= n - test_size, "test")
                            .otherwise("train").alias("role"))
