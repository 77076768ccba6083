"""Jobs over attribution tables and saved tree nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuy.operators import explain
from rebuy.sources.tables import read_attributions, read_table


def explanation_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Features ranked by mean absolute attribution, with spread and
    correlation to the feature value."""
    return explain.explanation_summary(read_attributions(spark, folder))


def feature_dependence(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution against feature value over ten equal-width buckets."""
    return explain.feature_dependence(read_attributions(spark, folder))


def top_feature_gains(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen features with the largest total split gain per trial."""
    return explain.top_feature_gains(read_table(spark, folder, "tree_nodes"))


def approx_attribution_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate 10th, 50th and 90th attribution percentiles per feature."""
    return explain.attribution_quantiles(read_attributions(spark, folder))


def explain_rows(spark: SparkSession, folder: str, trial: int = 5) -> DataFrame:
    """Exact path-dependent TreeSHAP attributions of one trial's trees."""
    return explain.explain_rows(read_attributions(spark, folder),
                                read_table(spark, folder, "tree_nodes"), trial=trial)
