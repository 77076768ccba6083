"""Running totals and positions over a global sort order, without sending a
whole group (or the whole table) to one task.

A window such as ``row_number().over(Window.orderBy(...))`` moves every row to
a single task, and ``Window.partitionBy(key)`` moves a whole key to one task,
which stalls when one key holds a large share of the rows.  Here the rows are
range-partitioned on ``(keys, order)`` instead, so a heavy key is split over
several balanced partitions.  Each partition computes its own running totals
in sort order (an Arrow-batched scan), and a tiny table with one row per
partition carries the totals of a key across partition boundaries.  That
carry table has at most one row per partition, a proven size bound, so it is
broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.session import materialize, shuffle_partitions

_PID = "_scan_pid"
_LOCAL = "_scan_local_"
_OFFSET = "_scan_offset_"


def _local_scan(key_names: list[str], value_names: list[str]):
    """Per-partition scan: inclusive running sums of ``value_names`` within
    runs of equal keys, in the order rows arrive (the caller sorts)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        carry_key = None
        carry = np.zeros(len(value_names))
        for pdf in batches:
            if pdf.empty:
                for v in value_names:
                    pdf[_LOCAL + v] = pdf[v]
                yield pdf
                continue
            n = len(pdf)
            if key_names:
                keys = pdf[key_names]
                change = keys.ne(keys.shift()).any(axis=1).to_numpy()
                first_key = tuple(keys.iloc[0].tolist())
                change[0] = carry_key is None or first_key != carry_key
            else:
                change = np.zeros(n, dtype=bool)
                change[0] = carry_key is None
            # Segment 0 (when present) continues the previous batch's run.
            seg = np.cumsum(change)
            for i, v in enumerate(value_names):
                values = pdf[v].to_numpy()
                run_sum = pd.Series(values).groupby(seg).cumsum().to_numpy()
                if not change[0]:
                    run_sum = np.where(seg == 0, run_sum + carry[i], run_sum)
                pdf[_LOCAL + v] = run_sum.astype(values.dtype, copy=False)
                carry[i] = run_sum[-1]
            carry_key = tuple(pdf[key_names].iloc[-1].tolist()) if key_names else ()
            yield pdf

    return run


#: Groups of up to this many rows are summed by a window partitioned by the
#: key (one task holds at most this many rows); larger groups go through the
#: range-partitioned scan.
DEFAULT_WINDOW_ROWS = 1_000_000


def split_by_size(df: DataFrame, keys: Sequence[str], window_rows: int) -> tuple[DataFrame, DataFrame | None]:
    """The rows of groups with at most ``window_rows`` rows, and those of larger groups
    or None where there are none.  At most ``rows / window_rows`` groups are larger, so
    their list is broadcast."""
    sizes = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_scan_rows"))
    heavy = materialize(sizes.where(F.col("_scan_rows") > window_rows)
                        .select(*keys, F.lit(True).alias("_scan_heavy")))
    if heavy.isEmpty():
        return df, None
    tagged = df.join(F.broadcast(heavy), list(keys), "left")
    return (tagged.where(F.col("_scan_heavy").isNull()).drop("_scan_heavy"),
            tagged.where(F.col("_scan_heavy").isNotNull()).drop("_scan_heavy"))


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                   sums: dict[str, Column], num_partitions: int | None = None,
                   descending: Sequence[bool] | None = None,
                   window_rows: int | None = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Add inclusive running sums within each ``keys`` group in ``order``.

    ``keys`` must be non-null; ``keys`` plus ``order`` should identify a row
    so that the order is total.  ``descending`` flags order columns sorted
    from high to low (numeric columns only).  ``sums`` maps an output column
    to a non-null numeric expression.  Output keeps every input column.

    Groups are counted first: those with at most ``window_rows`` rows use a
    JVM window partitioned by the key, the others the range scan.  At most
    ``rows / window_rows`` groups can be heavy, so their list is broadcast.
    """
    keys = list(keys)
    if not keys or window_rows is None:
        return _range_totals(df, keys, order, sums, num_partitions, descending)
    plain = [F.col(c) if isinstance(c, str) else c for c in order]
    flags = list(descending) if descending is not None else [False] * len(plain)
    light, big = split_by_size(df, keys, window_rows)
    frame = (Window.partitionBy(*keys)
             .orderBy(*[c.desc() if d else c.asc() for c, d in zip(plain, flags)])
             .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    types = df.select(*[e.alias(n) for n, e in sums.items()]).schema
    light_out = light.select(*df.columns, *[F.sum(e).over(frame).cast(types[n].dataType).alias(n)
                                           for n, e in sums.items()])
    if big is None:
        return light_out
    big_out = _range_totals(big, keys, order, sums, num_partitions, descending)
    return light_out.unionByName(big_out)


def _range_totals(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
                  sums: dict[str, Column], num_partitions: int | None = None,
                  descending: Sequence[bool] | None = None) -> DataFrame:
    """Running totals over range partitions with a per-partition carry."""
    spark = df.sparkSession
    n = num_partitions or shuffle_partitions(spark)
    keys = list(keys)
    plain = [F.col(c) if isinstance(c, str) else c for c in order]
    flags = list(descending) if descending is not None else [False] * len(plain)
    order_cols = [c.desc() if d else c.asc() for c, d in zip(plain, flags)]
    # The same order as a comparable value: descending columns negated.
    order_value = [-c if d else c for c, d in zip(plain, flags)]
    value_names = [f"_scan_v{i}" for i in range(len(sums))]
    staged = df.select("*", *[expr.alias(v) for v, expr in zip(value_names, sums.values())])

    ranged = (staged
              .repartitionByRange(n, *[F.col(k) for k in keys], *order_cols)
              .sortWithinPartitions(*[F.col(k) for k in keys], *order_cols)
              .withColumn(_PID, F.spark_partition_id()))

    out_schema = T.StructType(
        list(ranged.schema.fields)
        + [T.StructField(_LOCAL + v, ranged.schema[v].dataType, False) for v in value_names])
    # Both uses below must see the same rows in the same partitions, and a second
    # sampling of the ranges may cut them elsewhere: keep one copy.
    scanned = materialize(ranged.mapInPandas(_local_scan(keys, value_names), out_schema))

    # One row per non-empty partition: its last key and that key's local total.
    last = scanned.groupBy(_PID).agg(F.max_by(
        F.struct(*[F.col(k) for k in keys], *[F.col(_LOCAL + v) for v in value_names]),
        F.struct(*[F.col(k) for k in keys], *order_value)).alias("last"))
    last = last.select(_PID, *[F.col("last")[k].alias(k) for k in keys],
                       *[F.col("last")[_LOCAL + v].alias(_LOCAL + v) for v in value_names])
    by_pid = Window.orderBy(_PID)
    by_key = Window.partitionBy(*keys).orderBy(_PID) if keys else Window.orderBy(_PID)
    carry = (last
             .withColumn("_scan_next", F.lead(_PID).over(by_pid))
             .select(F.col("_scan_next").alias(_PID), *keys,
                     *[F.sum(_LOCAL + v).over(by_key.rowsBetween(Window.unboundedPreceding, 0))
                       .alias(_OFFSET + v) for v in value_names])
             .where(F.col(_PID).isNotNull()))

    joined = scanned.join(F.broadcast(carry), on=[_PID, *keys], how="left")
    outputs = [
        (F.col(_LOCAL + v) + F.coalesce(F.col(_OFFSET + v), F.lit(0)))
        .cast(staged.schema[v].dataType).alias(name)
        for v, name in zip(value_names, sums.keys())
    ]
    return joined.select(*df.columns, *outputs)


def global_positions(df: DataFrame, order: Sequence[Column | str], name: str = "position",
                     keys: Sequence[str] = (), num_partitions: int | None = None,
                     window_rows: int | None = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Zero-based position of each row in ``order`` (within ``keys`` groups
    when given), numbered without gaps across the whole table."""
    ranked = running_totals(df, keys, order, {name: F.lit(1).cast("long")},
                            num_partitions=num_partitions, window_rows=window_rows)
    return ranked.withColumn(name, F.col(name) - F.lit(1))


def _local_shift(keys: list[str], value: str, name: str):
    """Each row's value of the row before it in a sorted partition, with ``_scan_first``
    on the partition's first row."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for pdf in batches:
            if pdf.empty:
                continue
            before = pd.concat([pdf.iloc[:1] if last is None else last, pdf.iloc[:-1]])
            same = (before[keys].to_numpy() == pdf[keys].to_numpy()).all(axis=1)
            same[0] &= last is not None
            pdf[name] = before[value].where(same).to_numpy()
            pdf["_scan_first"] = np.arange(len(pdf)) == (0 if last is None else -1)
            last = pdf.iloc[-1:]
            yield pdf
    return run


def previous_values(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str, name: str,
                    window_rows: int = DEFAULT_WINDOW_ROWS) -> DataFrame:
    """Add ``value`` of the row before, within each ``keys`` group in ``order``; null for
    a group's first row.  ``keys`` must be non-null.

    Groups of up to ``window_rows`` rows use a window by key.  Larger ones are cut into
    sorted ranges, and the last row of each range is handed to the next."""
    keys = list(keys)
    light, big = split_by_size(df, keys, window_rows)
    out = light.withColumn(name, F.lag(value).over(Window.partitionBy(*keys).orderBy(*order)))
    if big is None:
        return out
    ranged = (big.repartitionByRange(shuffle_partitions(df.sparkSession), *keys, *order)
              .sortWithinPartitions(*keys, *order).withColumn(_PID, F.spark_partition_id()))
    schema = T.StructType([*ranged.schema.fields, T.StructField(name, df.schema[value].dataType), T.StructField("_scan_first", T.BooleanType())])
    shifted = materialize(ranged.mapInPandas(_local_shift(keys, value, name), schema))
    # One row for each range.
    last = shifted.groupBy(_PID).agg(F.max_by(F.struct(*keys, F.col(value).alias("_scan_value")), F.struct(*keys, *order)).alias("last"))
    handed = last.select(F.lead(_PID).over(Window.orderBy(_PID)).alias(_PID), "last.*", F.lit(True).alias("_scan_first"))
    joined = shifted.join(F.broadcast(handed), [_PID, *keys, "_scan_first"], "left")
    return out.unionByName(joined.select(*df.columns, F.coalesce(name, "_scan_value").alias(name)))
