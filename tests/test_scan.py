"""Running totals over range partitions equal window results."""
from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from rebuy.operators.scan import global_positions, previous_values, running_totals


def _data(spark):
    return spark.range(0, 3000).select(
        F.when(F.col("id") % 3 == 0, F.lit("heavy")).otherwise((F.col("id") % 11).cast("string")).alias("k"),
        (F.col("id") * 7919 % 3000).alias("o"), (F.col("id") % 5).alias("v"))


def test_running_totals_match_window(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "41")
    try:
        df = _data(spark)
        got = running_totals(df, ["k"], ["o"], {"cs": F.col("v")}, num_partitions=7, window_rows=None)
        expected = df.select("*", F.sum("v").over(Window.partitionBy("k").orderBy("o")).alias("cs"))
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


def test_descending_totals(spark):
    df = _data(spark)
    got = running_totals(df, ["k"], ["o"], {"cs": F.col("v")}, num_partitions=5, descending=[True])
    expected = df.select("*", F.sum("v").over(Window.partitionBy("k").orderBy(F.col("o").desc())).alias("cs"))
    assert got.exceptAll(expected).count() == 0


def test_global_positions_are_gapless(spark):
    df = _data(spark)
    pos = global_positions(df, ["o", "k"], num_partitions=6)
    expected = df.select("*", (F.row_number().over(Window.orderBy("o", "k")) - 1).alias("position"))
    assert pos.exceptAll(expected).count() == 0


def test_light_and_heavy_groups_take_different_paths_with_equal_results(spark):
    df = _data(spark)
    expected = df.select("*", F.sum("v").over(Window.partitionBy("k").orderBy("o")).alias("cs"))
    # The "heavy" key has 1,000 rows: above the bound it is scanned, the rest use windows.
    mixed = running_totals(df, ["k"], ["o"], {"cs": F.col("v")}, num_partitions=5, window_rows=500)
    assert mixed.exceptAll(expected).count() == 0 and expected.exceptAll(mixed).count() == 0


def test_positions_do_not_need_reused_exchanges(spark):
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        rows = spark.range(3_000_000).select(F.xxhash64("id").alias("v"), "id")
        found = global_positions(rows, ["v", "id"]).agg(
            F.count_distinct("position").alias("n"), F.max("position").alias("top")).first()
    finally:
        spark.conf.unset("spark.sql.exchange.reuse")
    assert (found["n"], found["top"]) == (3_000_000, 2_999_999)


@pytest.mark.parametrize("window_rows", [10_000, 500])
def test_previous_values_match_a_window(spark, window_rows):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "41")
    try:
        df = _data(spark)
        got = previous_values(df, ["k"], ["o"], "v", "before", window_rows=window_rows)
        expected = df.select("*", F.lag("v").over(Window.partitionBy("k").orderBy("o")).alias("before"))
        assert got.exceptAll(expected).count() == 0 and expected.exceptAll(got).count() == 0
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
