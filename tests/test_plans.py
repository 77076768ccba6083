"""Physical plan checks: filters reach the scan, the feature aggregate runs
without Python, and no window is left unpartitioned over lines."""
from __future__ import annotations

import datetime as dt

from rebuy.plans import line_jobs, training_jobs
from rebuy.session import materialize
from rebuy.sources.tables import INVOICE_LINES_SCHEMA


def _plan(df) -> str:
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_cleaning_filters_are_pushed_into_the_scan(spark, sf0001):
    plan = _plan(line_jobs.clean_transactions(spark, sf0001))
    pushed = plan.split("PushedFilters: [")[1].split("]")[0]
    for f in ("IsNotNull(Quantity)", "IsNotNull(Customer_ID)", "GreaterThan(Quantity,0)"):
        assert f in pushed
    read_schema = plan.split("ReadSchema: ")[1].split("\n")[0]
    assert "Description" not in read_schema and "sheet" not in read_schema


def test_feature_aggregate_stays_in_the_jvm(spark, sf0001):
    plan = _plan(line_jobs.customer_features(spark, sf0001))
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas"):
        assert python_node not in plan
    assert "Window" not in plan
    # Lines are read for the products only; all else comes from kept invoice totals.
    assert "Expand" not in plan and plan.count("FileScan") <= 2


def test_results_do_not_depend_on_partitioning(spark, sf0001):
    a = line_jobs.customer_summary(spark, sf0001).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = line_jobs.customer_summary(spark, sf0001).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))


def test_monthly_replay_counts_known_outcomes_and_stores_no_lines(spark, tmp_path, monkeypatch):
    # Made-up lines: one customer in January, one in February and the end of the table.
    bought = [(1.0, dt.datetime(2011, 1, 5, 9)), (1.0, dt.datetime(2011, 1, 8, 9)), (2.0, dt.datetime(2011, 2, 10, 9)),
              (3.0, dt.datetime(2011, 3, 1, 9))]
    given = [{"line_id": i, "Invoice": str(i), "StockCode": "a", "Quantity": 1, "InvoiceDate": at, "Price": 1.0,
              "Customer_ID": customer, "Country": "France", "sheet": "s"} for i, (customer, at) in enumerate(bought)]
    rows = [tuple(r.get(c) for c in INVOICE_LINES_SCHEMA.names) for r in given]
    spark.createDataFrame(rows, INVOICE_LINES_SCHEMA).write.parquet(str(tmp_path / "invoice_lines.parquet"))
    kept = []
    monkeypatch.setattr(training_jobs, "materialize", lambda df: kept.append(df.columns) or materialize(df))
    found = training_jobs.monthly_backtest(spark, str(tmp_path), output=str(tmp_path / "months")).collect()
    assert sorted((r.month.month, r.train_rows, r.prediction, r.did_repurchase) for r in found) == [(1, 0, None, 1), (2, 1, None, 0)]
    assert kept and not any("StockCode" in columns for columns in kept)
