"""What customers buy when they first come back, given what they bought at first."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.customers import KEY, repurchase_days, with_first_date


def comeback_products(clean: DataFrame) -> DataFrame:
    """One row for each first and next product that a customer has: ``customers`` with
    both, with either one, the ``share`` of the first product's customers, and the
    ``lift`` over what chance would give.

    First products are those of the first 24 hours, next ones those of the elapsed day
    of the first repurchase, whenever it is.
    """
    days = repurchase_days(clean).where("days_to_repurchase is not null").select(KEY, "days_to_repurchase")
    lines = with_first_date(clean).select(KEY, "StockCode", "elapsed_days").distinct().join(days, KEY)
    first = lines.where("elapsed_days = 0").select(KEY, F.col("StockCode").alias("first_product"))
    following = lines.where("elapsed_days = days_to_repurchase").select(KEY, F.col("StockCode").alias("next_product"))
    count = lambda rows, by, name: rows.groupBy(by).agg(F.count("*").alias(name))
    pairs = first.join(following, KEY).groupBy("first_product", "next_product").agg(F.count("*").alias("customers"))
    n = days.count()
    return (pairs.join(count(first, "first_product", "first_customers"), "first_product")
            .join(count(following, "next_product", "next_customers"), "next_product")
            .select("first_product", "next_product", "customers", "first_customers", "next_customers",
                    (F.col("customers") / F.col("first_customers")).alias("share"),
                    (F.col("customers") * F.lit(float(n)) / (F.col("first_customers") * F.col("next_customers"))).alias("lift")))
