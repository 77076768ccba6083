"""Declared schemas and readers for the tables the jobs consume.

Reading with a declared schema keeps types fixed whatever the files carry and
lets Parquet prune columns and push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

#: Raw invoice lines as exported by the shop, one row per line.
INVOICE_LINES_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()),
    T.StructField("Invoice", T.StringType()),
    T.StructField("StockCode", T.StringType()),
    T.StructField("Description", T.StringType()),
    T.StructField("Quantity", T.LongType()),
    T.StructField("InvoiceDate", T.TimestampNTZType()),
    T.StructField("Price", T.DoubleType()),
    T.StructField("Customer_ID", T.DoubleType()),
    T.StructField("Country", T.StringType()),
    T.StructField("sheet", T.StringType()),
])

#: Scored hold-out rows of cross-validation.
FOLD_PREDICTIONS_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("label", T.LongType()),
    T.StructField("probability", T.DoubleType()),
    T.StructField("scored_at", T.TimestampNTZType()),
])

#: Per-customer, per-feature attributions in log-odds.
ATTRIBUTIONS_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("CustomerID", T.StringType()),
    T.StructField("feature", T.StringType()),
    T.StructField("feature_value", T.DoubleType()),
    T.StructField("attribution", T.DoubleType()),
])

TRIAL_PARAMS_TYPE = T.StructType([
    T.StructField("n_estimators", T.IntegerType()),
    T.StructField("max_depth", T.IntegerType()),
    T.StructField("learning_rate", T.DoubleType()),
    T.StructField("subsample", T.DoubleType()),
    T.StructField("colsample_bytree", T.DoubleType()),
    T.StructField("gamma", T.DoubleType()),
])

#: One row per tuning trial.
TRIALS_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("search", T.StringType()),
    T.StructField("params", TRIAL_PARAMS_TYPE),
    T.StructField("sampler", T.StringType()),
    T.StructField("scoring", T.StringType()),
    T.StructField("started_at", T.TimestampNTZType()),
])

#: One row per fit of a trial on a fold (fold null = final refit).
FOLD_FITS_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("fold", T.IntegerType()),
    T.StructField("train_rows", T.LongType()),
    T.StructField("test_rows", T.LongType()),
    T.StructField("fit_seconds", T.DoubleType()),
    T.StructField("score_seconds", T.DoubleType()),
    T.StructField("finished_at", T.TimestampNTZType()),
])

#: Nodes of saved boosted trees.
TREE_NODES_SCHEMA = T.StructType([
    T.StructField("trial_id", T.LongType()),
    T.StructField("tree_id", T.IntegerType()),
    T.StructField("node_id", T.IntegerType()),
    T.StructField("feature", T.StringType()),
    T.StructField("threshold", T.DoubleType()),
    T.StructField("left_child", T.IntegerType()),
    T.StructField("right_child", T.IntegerType()),
    T.StructField("gain", T.DoubleType()),
    T.StructField("cover", T.DoubleType()),
    T.StructField("leaf_value", T.DoubleType()),
])

SCHEMAS = {
    "invoice_lines": INVOICE_LINES_SCHEMA,
    "fold_predictions": FOLD_PREDICTIONS_SCHEMA,
    "attributions": ATTRIBUTIONS_SCHEMA,
    "trials": TRIALS_SCHEMA,
    "fold_fits": FOLD_FITS_SCHEMA,
    "tree_nodes": TREE_NODES_SCHEMA,
}

#: Every table the profile job describes, in a fixed order.
PROFILED_TABLES = ("invoice_lines", "new_customers", "fold_predictions",
                   "attributions", "trials", "fold_fits", "tree_nodes")


def table_path(folder: str, name: str) -> str:
    """Location of table ``name`` stored as ``<folder>/<name>.parquet``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder``; tables with a known layout are read with
    their declared schema, others (such as scoring rows whose country flags
    vary) with the stored one."""
    reader = spark.read
    schema = SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(folder, name))


def read_invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def read_fold_predictions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "fold_predictions")


def read_attributions(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "attributions")


def read_new_customers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "new_customers")
