"""Jobs over the invoice line export.

Each function takes a session and the folder holding the tables and returns a
lazy DataFrame; nothing is collected.  They are the entry points a scheduler
or notebook calls; the operators they compose live in ``rebuy.operators``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.operators import clean as clean_ops
from rebuy.operators import customers as cust
from rebuy.operators import cohorts, comebacks, ordering, profile, returns, sheets
from rebuy.session import materialize
from rebuy.sources.files import read_export, write_csv, write_table
from rebuy.sources.tables import PROFILED_TABLES, read_invoice_lines, table_path


def _clean(spark: SparkSession, folder: str) -> DataFrame:
    return clean_ops.clean_transactions(read_invoice_lines(spark, folder))


def normalize_customer_id(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's customer number as canonical text."""
    lines = clean_ops.normalize_customer_id(read_invoice_lines(spark, folder))
    return lines.select("line_id", "CustomerID")


def clean_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines: returns and guest lines dropped, repeats kept."""
    return _clean(spark, folder)


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders, units and first and last purchase per customer."""
    return cust.customer_summary(_clean(spark, folder))


def first_line(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first purchase line and first known country."""
    return cust.first_line(_clean(spark, folder))


def line_day_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines with first purchase time, day offsets, revenue and rank."""
    return cust.line_day_offsets(_clean(spark, folder))


def first_day_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines on the calendar day of the first purchase."""
    return cust.first_day_lines(_clean(spark, folder))


def early_window_lines(spark: SparkSession, folder: str, days: int = 3) -> DataFrame:
    """Clean lines within ``days`` elapsed days of the first purchase."""
    return cust.early_window_lines(_clean(spark, folder), days=days)


def later_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Clean lines at least 24 hours after the first purchase."""
    return cust.later_lines(_clean(spark, folder))


def repurchase_label(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Seven-day (by default) repurchase label and gap per customer."""
    return cust.repurchase_label(_clean(spark, folder), horizon=horizon)


def horizon_sweep(spark: SparkSession, folder: str, horizons=(1, 7, 30, 90)) -> DataFrame:
    """Customers and repurchasers for several horizons."""
    return cust.horizon_sweep(_clean(spark, folder), horizons=horizons)


def class_distribution(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Share of customers per label class."""
    return cust.class_distribution(cust.repurchase_label(_clean(spark, folder), horizon=horizon))


def positive_weight(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """Negatives / positives, the weight of positive rows in training."""
    return cust.positive_weight(cust.repurchase_label(_clean(spark, folder), horizon=horizon))


def repurchase_rate_by_first_country(spark: SparkSession, folder: str) -> DataFrame:
    """Repurchase rate per first known country."""
    return cust.repurchase_rate_by_first_country(_clean(spark, folder))


def customer_features(spark: SparkSession, folder: str) -> DataFrame:
    """All features, the label and the gap per customer, country as text."""
    return cust.customer_features(_clean(spark, folder))


def feature_table(spark: SparkSession, folder: str) -> DataFrame:
    """The model's feature table with one flag per first country."""
    return cust.feature_table(_clean(spark, folder))


def features_from_export(spark: SparkSession, csv_path: str, workbook_folder: str, sheets=None) -> DataFrame:
    """The feature table straight from the shop's export: a CSV file or folder, or
    workbooks where there is none.  The export is read once."""
    lines = clean_ops.clean_transactions(read_export(spark, csv_path, workbook_folder, sheets))
    return cust.feature_table(materialize(lines))


def feature_table_any_gap(spark: SparkSession, folder: str) -> DataFrame:
    """The feature table with the gap-based label variant."""
    return cust.feature_table_any_gap(_clean(spark, folder))


def approx_early_diversity(spark: SparkSession, folder: str, days: int = 7,
                           relative_error: float = 0.01) -> DataFrame:
    """Approximate distinct products per customer in the first ``days`` days,
    from mergeable HyperLogLog++ sketches instead of exact sets, for logs
    whose per-customer product sets are too large to shuffle.  The estimate
    is kept between 1 and the customer's number of window lines."""
    lines = cust.with_first_date(_clean(spark, folder))
    in_window = F.col("elapsed_days") <= days
    agg = lines.groupBy("CustomerID").agg(
        F.approx_count_distinct(F.when(in_window, F.col("StockCode")), relative_error).alias("a"),
        F.count_if(in_window).alias("n"))
    return agg.select("CustomerID",
                      F.least(F.greatest(F.col("a"), F.lit(1)), F.col("n")).cast("long")
                      .alias("diversity_7d"))


def _firsts(spark: SparkSession, folder: str) -> DataFrame:
    return cust.customer_firsts(_clean(spark, folder)).select("CustomerID", "first_date")


def chronological_position(spark: SparkSession, folder: str) -> DataFrame:
    """Customers numbered in order of first purchase."""
    return ordering.chronological_position(_firsts(spark, folder))


def latest_rows(spark: SparkSession, folder: str, n: int = 200) -> DataFrame:
    """The ``n`` newest customers by first purchase."""
    return ordering.latest_rows(_firsts(spark, folder), n=n)


def sample_exact(spark: SparkSession, folder: str, n: int = 15, seed: int = 0) -> DataFrame:
    """Exactly ``n`` seeded random customers."""
    return ordering.sample_exact(_firsts(spark, folder), n=n, seed=seed)


def sample_ordered(spark: SparkSession, folder: str, n: int = 200, seed: int = 0) -> DataFrame:
    """Up to ``n`` seeded random customers in chronological order."""
    return ordering.sample_ordered(_firsts(spark, folder), n=n, seed=seed)


def time_folds(spark: SparkSession, folder: str, folds: int = 5, test_size: int = 180) -> DataFrame:
    """Expanding-window folds in first-purchase order."""
    positions = ordering.chronological_position(_firsts(spark, folder))
    return ordering.time_folds(positions, folds=folds, test_size=test_size)


def holdout_split(spark: SparkSession, folder: str, test_size: int = 180) -> DataFrame:
    """The last fold's train / test roles."""
    positions = ordering.chronological_position(_firsts(spark, folder))
    return ordering.holdout_split(positions, test_size=test_size)


def preview(spark: SparkSession, folder: str, n: int = 5) -> DataFrame:
    """The first ``n`` lines of the export."""
    return ordering.preview(read_invoice_lines(spark, folder), n=n)


def union_periods(spark: SparkSession, folder: str, sheets=None) -> DataFrame:
    """The lines of the named sheets, or of all, stacked with every duplicate."""
    lines = read_invoice_lines(spark, folder)
    return profile.union_periods(profile.split_sheets(lines, sheets)) if sheets else lines


def repeated_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated lines per group of equal values, before any de-duplication."""
    return profile.repeated_line_report(read_invoice_lines(spark, folder))


def table_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, columns and column names of every input table."""
    # Read with the stored schemas so names and order are exactly as stored.
    return profile.table_profile({name: spark.read.parquet(table_path(folder, name))
                                  for name in PROFILED_TABLES})


def ingest_transactions(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Read the raw lines with the declared schema, drop returns, write-offs
    and guest lines, turn the customer number into text, and write the clean
    line table as a new version that replaces earlier output for readers.
    Returns the written table."""
    lines = read_invoice_lines(spark, folder)
    clean = clean_ops.clean_transactions(lines, columns=clean_ops.INGEST_COLUMNS)
    target = output or (spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rebuy_output/clean_lines")
    return spark.read.parquet(write_table(clean, target))


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Returning customers, orders and revenue by month of first purchase."""
    return cohorts.cohort_retention(read_invoice_lines(spark, folder))


def comeback_products(spark: SparkSession, folder: str) -> DataFrame:
    """Products of the first comeback by products bought at first."""
    return comebacks.comeback_products(_clean(spark, folder))


def net_of_returns(spark: SparkSession, folder: str, output: str | None = None) -> DataFrame:
    """Purchase lines with what customers kept of them; returns that no purchase accounts
    for are written to ``output``."""
    settled = materialize(returns.settle_returns(read_invoice_lines(spark, folder)))
    write_table(returns.unmatched_returns(settled), output or _output_path(spark, "unmatched_returns"))
    return returns.net_purchases(settled)


def merge_overlapping_sheets(spark: SparkSession, folder: str, store: str | None = None) -> DataFrame:
    """Add the export's sheets one by one to the stored lines; returns those that count."""
    lines = read_invoice_lines(spark, folder)
    store = store or f"{_output_path(spark, 'sales')}/{uuid.uuid4().hex}"
    for row in lines.select("sheet").distinct().orderBy("sheet").collect():
        sheets.add_lines(spark, store, lines.where(F.col("sheet").eqNullSafe(F.lit(row[0]))))
    return sheets.read_sales(spark, store)


def _output_path(spark: SparkSession, name: str) -> str:
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/rebuy_output/{name}"


def scoring_batch(spark: SparkSession, folder: str, n: int = 15, seed: int = 0,
                  output: str | None = None) -> DataFrame:
    """Export ``n`` seeded random customers' feature rows for scoring: the
    feature table without label, dates and repurchase gap, written as a new
    headed CSV version and returned."""
    table = cust.feature_table(_clean(spark, folder))
    drawn = ordering.sample_exact(table.select("CustomerID", "first_date"), n=n, seed=seed)
    rows = table.join(F.broadcast(drawn.select("CustomerID")), "CustomerID").drop(
        "did_repurchase_7d", "first_date", "last_date", "days_to_repurchase")
    target = output or (spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/rebuy_output/scoring_batch")
    written = write_csv(rows, target)
    return spark.read.option("header", True).schema(rows.schema).csv(written)
