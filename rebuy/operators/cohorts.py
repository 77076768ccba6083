"""Customers followed by the month of their first purchase."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.columns import line_revenue
from rebuy.operators.clean import drop_anonymous, drop_returns, normalize_customer_id
from rebuy.operators.customers import KEY
from rebuy.operators.profile import invoices_together


def _months_between(later: Column, earlier: Column) -> Column:
    return ((F.year(later) - F.year(earlier)) * 12 + F.month(later) - F.month(earlier)).cast("int")


def copies_counted_once(lines: DataFrame) -> DataFrame:
    """Groups of lines that are equal in all but ``line_id`` and ``sheet``, with
    ``copies``: how many the sheet with most of them has.  Sheets overlap, so the same
    sale may stand in several; repeats inside one sheet are sales of their own."""
    same = [c for c in lines.columns if c not in ("line_id", "sheet")]
    return (invoices_together(lines).groupBy(*same, "sheet").agg(F.count("*").alias("copies"))
            .groupBy(*same).agg(F.max("copies").alias("copies")))


def cohort_retention(lines: DataFrame) -> DataFrame:
    """One row for each month of first purchase and each month since, up to the last
    one in the data: the cohort's ``customers``, how many were ``active``, their
    ``share``, their distinct ``orders`` and their ``revenue``.

    Lines are first reduced to one row for each customer, invoice and month; the
    months of first purchase are joined to those.
    """
    bought = normalize_customer_id(copies_counted_once(drop_anonymous(drop_returns(lines))))
    orders = bought.groupBy(KEY, "Invoice", F.trunc("InvoiceDate", "month").alias("bought_in")).agg(
        F.sum(line_revenue() * F.col("copies")).alias("revenue"))
    firsts = orders.groupBy(KEY).agg(F.min("bought_in").alias("cohort"))
    since = _months_between(F.col("bought_in"), F.col("cohort")).alias("month")
    found = orders.join(firsts, KEY).groupBy("cohort", since).agg(
        F.count_distinct(KEY).alias("active"), F.count_distinct("Invoice").alias("orders"), F.sum("revenue").alias("revenue"))
    # From here on there is one row for each pair of months.
    last = F.max(F.add_months("cohort", F.col("month"))).over(Window.partitionBy())
    cohorts = found.withColumn("last", last).where("month = 0").select(
        "cohort", F.col("active").alias("customers"),
        F.explode(F.sequence(F.lit(0), _months_between(F.col("last"), F.col("cohort")))).alias("month"))
    return cohorts.join(found, ["cohort", "month"], "left").select(
        "cohort", "month", "customers", F.coalesce("active", F.lit(0)).cast("long").alias("active"),
        (F.coalesce("active", F.lit(0)) / F.col("customers")).alias("share"),
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
