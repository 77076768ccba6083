"""Day arithmetic and the hand-worked edge-case customers."""
from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rebuy.functions.columns import customer_id_text, day_of_week, elapsed_days
from rebuy.operators.clean import clean_transactions
from rebuy.operators.customers import (
    complete_follow_up, customer_features, gap_labels, nth_lines, repurchase_label)
from rebuy.sources.tables import INVOICE_LINES_SCHEMA

# Invented invoice lines covering day boundaries, ties, returns, guests,
# missing countries and out-of-order lines.
EDGE_LINES = [
    (0, "1001", "A", 2, "2011-01-03 23:00:00", 1.50, 1.0, "France"),
    (1, "1001", "B", 1, "2011-01-03 23:00:00", 4.00, 1.0, "France"),
    (2, "C1002", "A", -1, "2011-01-04 00:30:00", 1.50, 1.0, "France"),
    (3, "1003", "C", 3, "2011-01-04 01:00:00", 2.00, 1.0, "France"),
    (4, "1004", "D", 1, "2011-01-07 22:59:00", 5.00, 1.0, "France"),
    (5, "1005", "E", 1, "2011-01-07 23:00:00", 7.00, 1.0, "France"),
    (6, "1006", "A", 5, "2011-01-05 10:00:00", 1.00, None, "France"),
    (7, "1007", "A", 4, "2011-01-09 09:00:00", 2.50, 2.0, "United Kingdom"),
    (8, "1008", "A", 1, "2011-01-04 12:00:00", 1.00, 3.0, "Spain"),
    (9, "1008", "B", 2, "2011-01-04 12:00:00", 3.00, 3.0, "Spain"),
    (10, "1010", "B", 1, "2011-01-13 07:59:00", 2.00, 4.0, "Spain"),
    (11, "1009", "A", 6, "2011-01-05 08:00:00", 0.50, 4.0, "France"),
    (12, "1011", "A", 1, "2011-01-06 15:00:00", 0.00, 5.0, None),
    (13, "1012", "B", 2, "2011-01-14 15:00:00", 1.00, 5.0, None),
    (14, "1013", "A", 0, "2011-01-06 16:00:00", 1.00, 6.0, "France"),
]

EXPECTED = {
    "total_orders": [4, 1, 1, 2, 2],
    "total_quantity": [8, 4, 3, 7, 3],
    "first_quantity": [2, 4, 1, 6, 1],
    "first_revenue": [3.0, 10.0, 1.0, 3.0, 0.0],
    "diversity_first_day": [2, 1, 2, 1, 1],
    "first_country": ["France", "United Kingdom", "Spain", "Spain", None],
    "recency_2nd": [0, 999, 0, 7, 8],
    "freq_3d": [3, 1, 1, 1, 1],
    "monetary_3d": [18.0, 10.0, 7.0, 3.0, 0.0],
    "first_hour": [23, 9, 12, 8, 15],
    "first_dow": [0, 6, 1, 2, 3],
    "diversity_7d": [5, 1, 2, 2, 1],
}


def edge_lines(spark):
    rows = [(i, inv, sc, q, dt.datetime.fromisoformat(ts), p, c, co, None, "Year 2010-2011")
            for i, inv, sc, q, ts, p, c, co in EDGE_LINES]
    reordered = [(r[0], r[1], r[2], None, r[3], r[4], r[5], r[6], r[7], r[9]) for r in rows]
    return spark.createDataFrame(reordered, INVOICE_LINES_SCHEMA).repartition(3)


def test_elapsed_days_rounds_down_and_ignores_clock_changes(spark):
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/London")
    try:
        row = spark.sql("""SELECT timestamp_ntz'2011-03-26 01:30' a, timestamp_ntz'2011-03-27 01:15' b,
                                  timestamp_ntz'2011-01-02 01:00' c, timestamp_ntz'2011-01-01 23:00' d""").select(
            elapsed_days("b", "a").alias("x"), elapsed_days("d", "c").alias("y")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)
    assert (row["x"], row["y"]) == (0, -1)


def test_weekday_and_customer_text(spark):
    row = spark.sql("SELECT timestamp_ntz'2011-01-09 09:00' t, 17850.0D d, '12481.0' s").select(
        day_of_week("t").alias("dow"), customer_id_text("d").alias("a"), customer_id_text("s").alias("b")).first()
    assert (row["dow"], row["a"], row["b"]) == (6, "17850", "12481")


def test_cleaning_drops_returns_guests_and_zero_quantities(spark):
    clean = clean_transactions(edge_lines(spark))
    assert sorted(r["line_id"] for r in clean.collect()) == [0, 1, 3, 4, 5, 7, 8, 9, 10, 11, 12, 13]
    assert clean.where(F.col("CustomerID") == "6").count() == 0


def test_edge_customers_features(spark):
    feats = {r["CustomerID"]: r for r in customer_features(clean_transactions(edge_lines(spark))).collect()}
    assert sorted(feats) == ["1", "2", "3", "4", "5"]
    for column, values in EXPECTED.items():
        got = [feats[str(i + 1)][column] for i in range(5)]
        assert got == pytest.approx(values) if isinstance(values[0], float) else got == values, column


def test_edge_customers_labels(spark):
    labels = {r["CustomerID"]: r for r in repurchase_label(clean_transactions(edge_lines(spark))).collect()}
    assert [labels[str(i)]["days_to_repurchase"] for i in range(1, 6)] == [3, None, None, 7, 8]
    assert [labels[str(i)]["did_repurchase"] for i in range(1, 6)] == [1, 0, 0, 1, 0]


def test_heavy_customer_is_salted_without_changing_results(spark):
    clean = clean_transactions(edge_lines(spark))
    plain = customer_features(clean).collect()
    salted = customer_features(clean, hot_rows=1, salt_buckets=4).collect()
    assert sorted(map(tuple, plain)) == sorted(map(tuple, salted))


def test_edge_customers_gap_labels(spark):
    gaps = {r["CustomerID"]: r for r in gap_labels(clean_transactions(edge_lines(spark))).collect()}
    assert [gaps[str(i)]["any_gap_label"] for i in range(1, 6)] == [1, 0, 1, 1, 0]
    assert [gaps[str(i)]["min_gap_days"] for i in range(1, 6)] == [0, 999, 0, 7, 8]


def test_nth_lines_and_follow_up(spark):
    clean = clean_transactions(edge_lines(spark))
    second = {r["CustomerID"]: r["line_id"] for r in nth_lines(clean, [1]).collect()}
    assert second == {"1": 1, "3": 9, "4": 10, "5": 13}
    feats = customer_features(clean)
    kept = {r["CustomerID"] for r in complete_follow_up(feats, horizon=7).collect()}
    assert kept == {"1", "3", "4", "5"}
