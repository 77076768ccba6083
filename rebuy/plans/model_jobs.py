"""Jobs that encode customers, search neighbours and rebalance classes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.operators import drift, encode, neighbors, resample
from rebuy.operators.customers import NUMERIC_FEATURES, feature_table
from rebuy.plans.line_jobs import _clean
from rebuy.session import materialize
from rebuy.sources.tables import read_new_customers


def encoded_customers(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Model-input rows built from the invoice lines: key, label, vector.
    The feature table is kept (checkpointed when the cluster names a folder), since
    scaling and a neighbour search read it several times."""
    return encode.encoded_customers(materialize(feature_table(_clean(spark, folder), horizon=horizon)))


def standardize(spark: SparkSession, folder: str) -> DataFrame:
    """The seven numeric inputs of the scoring rows, standardised."""
    rows = read_new_customers(spark, folder)
    scaled = encode.standardize(rows)
    return scaled.select("CustomerID", *[F.col(c).cast("double").alias(c) for c in NUMERIC_FEATURES])


def encode_features(spark: SparkSession, folder: str) -> DataFrame:
    """Each scoring row as the model's numeric vector."""
    return encode.encode_features(read_new_customers(spark, folder))


def minority_neighbors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Exact k nearest same-class neighbours of every rarer-class customer."""
    return neighbors.minority_neighbors(encoded_customers(spark, folder), k=k)


def approx_minority_neighbors(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """Approximate k nearest same-class neighbours, one pass."""
    return neighbors.minority_neighbors(encoded_customers(spark, folder), k=k, approximate=True)


def tomek_links(spark: SparkSession, folder: str) -> DataFrame:
    """Opposite-class mutual nearest pairs."""
    return neighbors.tomek_links(encoded_customers(spark, folder))


def smote(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Oversampled model-input rows (label: repurchase within ``horizon``
    days)."""
    return resample.smote(encoded_customers(spark, folder, horizon))


def smote_tomek(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Oversampled rows with Tomek links removed."""
    return resample.smote_tomek(encoded_customers(spark, folder, horizon))


def feature_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the scoring rows differ from the customers that models learn from, input
    by input; exact copies among the scoring rows count once."""
    return drift.feature_drift(materialize(feature_table(_clean(spark, folder))), read_new_customers(spark, folder).distinct())
