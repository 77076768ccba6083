"""Matching returned units to the purchases they take back."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.operators.clean import drop_anonymous, normalize_customer_id
from rebuy.operators.customers import KEY


def settle_returns(lines: DataFrame) -> DataFrame:
    """Purchases and returns of known customers with ``matched`` units: those of a
    purchase that were sent back, or those of a return that found a purchase.

    A return takes the latest purchases of the same customer and product first, so units
    on hand form a stack.  Its height after each line is the running sum of units, lifted
    by the returns that found nothing.  What a purchase keeps is what the height never
    again falls below.  Each customer and product is one group of a window.
    """
    known = normalize_customer_id(drop_anonymous(lines.where("Quantity <> 0")))
    # A return may take back what was bought at the same time.
    group = Window.partitionBy(KEY, "StockCode")
    order = group.orderBy("InvoiceDate", F.col("Quantity") < 0, "line_id")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    # The rows from here on, as those so far in reverse order: a frame that ends with the
    # group would be added up anew for each row.
    from_here = group.orderBy(F.desc("_place")).rowsBetween(Window.unboundedPreceding, 0)
    lifted = F.greatest(-F.min("_sum").over(so_far), F.lit(0))
    heights = (known.withColumn("_sum", F.sum("Quantity").over(so_far)).withColumn("_place", F.row_number().over(order))
               .withColumn("_lift", lifted).withColumn("_height", F.col("_sum") + F.col("_lift"))
               .withColumn("_unmatched", F.col("_lift") - F.coalesce(F.lag("_lift").over(order), F.lit(0)))
               .withColumn("_least", F.min("_height").over(from_here)))
    kept = F.greatest(F.col("_least") - (F.col("_height") - F.col("Quantity")), F.lit(0))
    matched = F.when(F.col("Quantity") > 0, F.col("Quantity") - kept).otherwise(-F.col("Quantity") - F.col("_unmatched"))
    return heights.withColumn("matched", matched.cast("long")).drop("_sum", "_place", "_lift", "_height", "_least", "_unmatched")


def net_purchases(settled: DataFrame) -> DataFrame:
    """Each purchase line with the units returned and kept, and the revenue kept."""
    kept = F.col("Quantity") - F.col("matched")
    return settled.where("Quantity > 0").select(
        "line_id", KEY, "Invoice", "StockCode", "InvoiceDate", "Quantity", F.col("matched").alias("returned"),
        kept.alias("kept"), (kept * F.col("Price")).alias("net_revenue"))


def unmatched_returns(settled: DataFrame) -> DataFrame:
    """Returns with units that no purchase accounts for, and their number."""
    rest = -F.col("Quantity") - F.col("matched")
    return settled.where((F.col("Quantity") < 0) & (rest > 0)).select(
        "line_id", KEY, "Invoice", "StockCode", "InvoiceDate", rest.alias("unmatched"))
