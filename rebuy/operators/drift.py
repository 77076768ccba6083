"""How far two tables of model inputs differ, input by input."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.customers import NUMERIC_FEATURES
from rebuy.operators.encode import country_columns
from rebuy.operators.scan import running_totals


def _as_numbers(rows: DataFrame, inputs: list[str], scoring: bool) -> DataFrame:
    """The inputs as doubles; a country flag that the table lacks is 0."""
    flags = set(country_columns(rows))
    number = lambda c: F.col(c).cast("int") if c in flags else F.col(c) if c in NUMERIC_FEATURES else F.lit(0)
    return rows.select(*[number(c).cast("double").alias(c) for c in inputs], F.lit(scoring).alias("scoring"))


def feature_drift(training: DataFrame, scoring: DataFrame) -> DataFrame:
    """One row for each model input of either table: rows of both, nulls among the
    scoring rows, both means, and ``distance``: the largest difference between the
    shares of values up to any point.  Shares and means leave nulls out.

    All inputs are compared in one pass: equal values are counted first, and running
    counts over the sorted values give the shares.
    """
    inputs = NUMERIC_FEATURES + sorted({*country_columns(training), *country_columns(scoring)})
    rows = _as_numbers(training, inputs, False).unionByName(_as_numbers(scoring, inputs, True))
    counts = rows.unpivot("scoring", inputs, "feature", "value").groupBy("feature", "value").agg(
        F.count_if(~F.col("scoring")).alias("train"), F.count_if("scoring").alias("scoring"))
    known = F.col("value").isNotNull()
    valued = lambda side: F.sum(F.when(known, F.col(side)).otherwise(0))
    mean = lambda side: F.try_divide(F.sum(F.col("value") * F.col(side)), valued(side))
    totals = counts.groupBy("feature").agg(
        F.sum("train").alias("train_rows"), F.sum("scoring").alias("scoring_rows"),
        F.sum(F.when(~known, F.col("scoring")).otherwise(0)).alias("scoring_nulls"),
        mean("train").alias("train_mean"), mean("scoring").alias("scoring_mean"),
        valued("train").alias("_train"), valued("scoring").alias("_scoring"))
    shares = running_totals(counts.where(known), ["feature"], ["value"], {"train_upto": F.col("train"), "scoring_upto": F.col("scoring")})
    # One row for each input.
    gaps = shares.join(F.broadcast(totals.select("feature", "_train", "_scoring")), "feature").groupBy("feature").agg(F.max(
        F.abs(F.try_divide("train_upto", "_train") - F.try_divide("scoring_upto", "_scoring"))).alias("distance"))
    return totals.drop("_train", "_scoring").join(gaps, "feature", "left")
