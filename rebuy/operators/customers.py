"""Per-customer aggregates, line annotations, labels and the feature table.

Design: every per-customer value is an aggregate with map-side partial
aggregation, so a heavy customer is reduced inside each map task before the
shuffle.  Values that depend on the customer's first purchase time are
computed after attaching that time to the lines with ``attach_per_key``,
which spreads heavy customers over several tasks.  Exact distinct counts use
Spark's distinct aggregation, which first groups by (customer, value), so no
task ever holds a whole customer's set of invoices or products.  No window is
partitioned by customer.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rebuy.functions.columns import (
    NO_GAP_DAYS, calendar_days, day_of_week, elapsed_days, hour_of_day, line_revenue)
from rebuy.operators.keyed import DEFAULT_HOT_ROWS, DEFAULT_SALT_BUCKETS, attach_per_key
from rebuy.operators.scan import global_positions, previous_values
from rebuy.session import materialize

KEY = "CustomerID"

#: The seven numeric model inputs, in model order.
NUMERIC_FEATURES = ["total_orders", "total_quantity", "first_quantity", "first_revenue",
                    "diversity_first_day", "first_hour", "first_dow"]
#: Early-behaviour features kept in the table but not used by the model
#: because they look past the first purchase.
EARLY_FEATURES = ["recency_2nd", "freq_3d", "monetary_3d"]
DEFAULT_HORIZON = 7
DEFAULT_EARLY_DAYS = 3
DEFAULT_DIVERSITY_DAYS = 7


def customer_firsts(clean: DataFrame) -> DataFrame:
    """One row per customer: ``first_date`` and the number of clean lines."""
    return clean.groupBy(KEY).agg(F.min("InvoiceDate").alias("first_date"),
                                  F.count(F.lit(1)).alias("lines"))


def with_first_date(clean: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS,
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Add the customer's ``first_date`` and each line's ``elapsed_days``
    from it to every clean line."""
    firsts = customer_firsts(clean)
    joined = attach_per_key(clean, firsts, KEY, "lines", salt_by="line_id",
                            hot_rows=hot_rows, salt_buckets=salt_buckets)
    return joined.withColumn("elapsed_days", elapsed_days("InvoiceDate", "first_date"))


def line_day_offsets(clean: DataFrame, **salting) -> DataFrame:
    """Each clean line with its customer's first purchase time, elapsed and
    calendar day offsets, its revenue and its zero-based rank in the
    customer's (InvoiceDate, line_id) order.

    The rank is a running count over range partitions, so a heavy customer
    is numbered by several tasks.
    """
    annotated = with_first_date(clean, **salting).select(
        "line_id", KEY, "InvoiceDate", "first_date", "elapsed_days",
        calendar_days("InvoiceDate", "first_date").alias("calendar_days"),
        line_revenue().alias("revenue"))
    # Only the output columns pass through the ranking scan.
    ranked = global_positions(annotated, ["InvoiceDate", "line_id"], name="line_rank", keys=[KEY])
    return ranked.select("line_id", KEY, "first_date", "elapsed_days", "calendar_days", "revenue",
                         "line_rank")


_LINE_OUT = ["line_id", KEY, "Invoice", "StockCode", "Quantity", "InvoiceDate", "Price",
             "elapsed_days"]


def first_day_lines(clean: DataFrame, **salting) -> DataFrame:
    """Clean lines on the calendar day of the customer's first purchase
    (a line two hours later but after midnight is excluded)."""
    annotated = with_first_date(clean, **salting)
    return (annotated.where(F.to_date("InvoiceDate") == F.to_date("first_date"))
            .select(*_LINE_OUT))


def early_window_lines(clean: DataFrame, days: int = DEFAULT_EARLY_DAYS, **salting) -> DataFrame:
    """Clean lines within ``days`` elapsed days of the first purchase, that is
    under ``(days + 1) * 24`` hours after it."""
    annotated = with_first_date(clean, **salting)
    return annotated.where(F.col("elapsed_days") <= days).select(*_LINE_OUT)


def later_lines(clean: DataFrame, **salting) -> DataFrame:
    """Clean lines at least 24 hours after the first purchase: the candidates
    for a repurchase."""
    annotated = with_first_date(clean, **salting)
    return annotated.where(F.col("elapsed_days") > 0).select(*_LINE_OUT)


def customer_summary(clean: DataFrame) -> DataFrame:
    """Distinct orders, units and first and last purchase times per customer."""
    return clean.groupBy(KEY).agg(
        F.count_distinct("Invoice").alias("total_orders"),
        F.sum("Quantity").cast("long").alias("total_quantity"),
        F.min("InvoiceDate").alias("first_date"),
        F.max("InvoiceDate").alias("last_date"))


def _first_line_struct():
    return F.min(F.struct("InvoiceDate", "line_id", "Invoice", "StockCode", "Quantity", "Price"))


def _first_country():
    return F.min(F.when(F.col("Country").isNotNull(), F.struct("line_id", "Country")))["Country"]


def first_line(clean: DataFrame) -> DataFrame:
    """Each customer's first line, least by (InvoiceDate, line_id), and the
    country of the customer's earliest line (in file order) that has one."""
    agg = clean.groupBy(KEY).agg(_first_line_struct().alias("f"),
                                 _first_country().alias("first_country"))
    return agg.select(
        KEY, F.col("f.Invoice").alias("Invoice"), F.col("f.StockCode").alias("StockCode"),
        F.col("f.Quantity").alias("Quantity"), F.col("f.Price").alias("Price"),
        line_revenue("f.Quantity", "f.Price").alias("first_revenue"), "first_country")


def repurchase_days(clean: DataFrame, hot_rows: int = DEFAULT_HOT_ROWS,
                    salt_buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Per customer: ``first_date`` and ``days_to_repurchase``, the smallest
    positive elapsed-day count from the first purchase to any clean line
    (null when none).

    Lines are first reduced to distinct (customer, time) pairs, since all
    lines of one invoice share a time; only those pairs are joined to the
    first purchase time.
    """
    stamps = clean.groupBy(KEY, "InvoiceDate").agg(F.lit(1).alias("_one")).drop("_one")
    firsts = stamps.groupBy(KEY).agg(F.min("InvoiceDate").alias("first_date"),
                                     F.count(F.lit(1)).alias("stamps"))
    joined = attach_per_key(stamps, firsts, KEY, "stamps", salt_by="InvoiceDate",
                            hot_rows=hot_rows, salt_buckets=salt_buckets)
    gap = elapsed_days("InvoiceDate", "first_date")
    return joined.groupBy(KEY).agg(
        F.min("first_date").alias("first_date"),
        F.min(F.when(gap > 0, gap)).alias("days_to_repurchase"))


def label_from_days(days: str = "days_to_repurchase", horizon: int = DEFAULT_HORIZON):
    """1 when the customer bought again within ``horizon`` days, else 0."""
    return F.coalesce(F.col(days) <= F.lit(horizon), F.lit(False)).cast("long")


def repurchase_label(clean: DataFrame, horizon: int = DEFAULT_HORIZON, **salting) -> DataFrame:
    """Which customers bought again within ``horizon`` days of their first
    purchase, and after how many days."""
    days = repurchase_days(clean, **salting)
    return days.select(KEY, "first_date", "days_to_repurchase",
                       label_from_days(horizon=horizon).alias("did_repurchase"))


def horizon_sweep(clean: DataFrame, horizons: Sequence[int] = (1, 7, 30, 90), **salting) -> DataFrame:
    """Customers and repurchasers for several horizons from one pass."""
    days = repurchase_days(clean, **salting)
    counts = days.agg(
        F.count(F.lit(1)).alias("customers"),
        *[F.count_if(F.col("days_to_repurchase") <= h).alias(f"p{i}")
          for i, h in enumerate(horizons)])
    rows = F.explode(F.array(*[
        F.struct(F.lit(int(h)).alias("horizon"), F.col(f"p{i}").alias("positives"))
        for i, h in enumerate(horizons)])).alias("r")
    out = counts.select("customers", rows)
    return out.select(
        F.col("r.horizon").alias("horizon"), F.col("customers").cast("long").alias("customers"),
        F.col("r.positives").cast("long").alias("positives"),
        (F.col("r.positives") / F.col("customers")).alias("share"))


def class_distribution(labels: DataFrame, label: str = "did_repurchase") -> DataFrame:
    """Customers and share per label class; the shares sum to 1."""
    counts = labels.groupBy(F.col(label).cast("long").alias("label")).agg(
        F.count(F.lit(1)).alias("customers"))
    # At most two rows reach this window.
    total = F.sum("customers").over(Window.partitionBy())
    return counts.select("label", "customers", (F.col("customers") / total).alias("share"))


def positive_weight(labels: DataFrame, label: str = "did_repurchase") -> DataFrame:
    """Negatives, positives and negatives / positives (null without positives)."""
    return labels.agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives")).select(
        "negatives", "positives",
        F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives"))
        .cast("double").alias("weight"))


def repurchase_rate_by_first_country(clean: DataFrame, horizon: int = DEFAULT_HORIZON,
                                     **salting) -> DataFrame:
    """Repurchase rate of customers grouped by their first known country
    (customers with no country form their own group)."""
    countries = clean.groupBy(KEY).agg(_first_country().alias("first_country"))
    labels = repurchase_label(clean, horizon=horizon, **salting)
    per_customer = labels.join(countries, on=KEY, how="inner")
    return per_customer.groupBy("first_country").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("did_repurchase").cast("long").alias("positives")).select(
        "first_country", "customers", "positives",
        (F.col("positives") / F.col("customers")).alias("rate"))


def country_column(name: str) -> str:
    """Flag column for a country: ``country_`` plus the name with spaces as
    underscores, as in the scoring rows."""
    return "country_" + name.replace(" ", "_")


def country_vocabulary(clean: DataFrame) -> list[str]:
    """Sorted distinct first countries of the customers (nulls left out).

    Only the key, line id and country columns are read; the result is
    bounded by the number of countries, so it is collected."""
    firsts = clean.groupBy(KEY).agg(_first_country().alias("first_country"))
    rows = firsts.where(F.col("first_country").isNotNull()).select("first_country").distinct().collect()
    return sorted(r[0] for r in rows)


#: Larger than any line id: sorts lines that must not be picked last.
_LAST = 1 << 62


def all_countries(clean: DataFrame) -> list[str]:
    """Sorted distinct non-null countries of the clean lines (bounded by the
    number of countries, so collected)."""
    rows = clean.where(F.col("Country").isNotNull()).select("Country").distinct().collect()
    return sorted(r[0] for r in rows)


def invoice_totals(clean: DataFrame) -> DataFrame:
    """Clean lines summed by customer, invoice, time and country, usually one row for
    each invoice: units, revenue, lines, and the earliest line with its values."""
    return clean.groupBy(KEY, "Invoice", "InvoiceDate", "Country").agg(
        F.sum("Quantity").alias("quantity"), F.sum(line_revenue()).alias("revenue"), F.count("*").alias("lines"),
        F.min("line_id").alias("line_id"), F.min_by("Quantity", "line_id").alias("line_quantity"),
        F.min_by("Price", "line_id").alias("line_price"))


def customer_features(clean: DataFrame, horizon: int = DEFAULT_HORIZON,
                      early_days: int = DEFAULT_EARLY_DAYS,
                      diversity_days: int = DEFAULT_DIVERSITY_DAYS, totals: DataFrame | None = None,
                      **salting) -> DataFrame:
    """All per-customer features, with ``first_country`` still as text.

    Lines are reduced once to invoice totals and once to the time each customer first
    bought each product.  Only those rows meet the customer's first purchase time, and
    since a product or invoice falls into an early window when its first time does,
    plain counts replace distinct ones.  ``totals`` are kept ``invoice_totals``.

    Every aggregation buffer is fixed-width so Spark uses hash aggregation: the first
    line's values are ``min_by`` a numeric key (lines at the first purchase time first,
    then by line id), and the first country is carried as its index in the sorted
    country vocabulary."""
    totals = materialize(invoice_totals(clean)) if totals is None else totals
    countries = all_countries(totals)
    vocabulary = F.array(*[F.lit(c) for c in countries]) if countries else F.array().cast("array<string>")
    firsts = totals.groupBy(KEY).agg(F.min("InvoiceDate").alias("first_date"), F.count("*").alias("rows"))
    times = attach_per_key(totals, firsts, KEY, "rows", salt_by="line_id", **salting).withColumn(
        "elapsed", elapsed_days("InvoiceDate", "first_date"))
    at_first = F.col("InvoiceDate") == F.col("first_date")
    line_key = F.when(at_first, F.col("line_id")).otherwise(F.lit(_LAST) + F.col("line_id"))
    country_key = F.when(F.col("Country").isNotNull(), F.col("line_id")).otherwise(F.lit(_LAST))
    # 0 stands for "no country"; buffers then never hold a null value.
    country = F.coalesce(F.array_position(vocabulary, F.col("Country")), F.lit(0)).cast("int")
    invoices = times.groupBy(KEY, "Invoice").agg(
        F.min("first_date").alias("first_date"), F.max("InvoiceDate").alias("last_date"), F.sum("quantity").alias("quantity"),
        F.min("elapsed").alias("elapsed"), F.sum(F.when(F.col("elapsed") <= early_days, F.col("revenue"))).alias("early_revenue"),
        F.min(line_key).alias("line_key"), F.min_by("line_quantity", line_key).alias("line_quantity"),
        F.min_by("line_price", line_key).alias("line_price"),
        F.min(country_key).alias("country_key"), F.min_by(country, country_key).alias("country"),
        F.sum(F.when(at_first, F.col("lines")).otherwise(0)).alias("lines_at_first"),
        F.min(F.when(~at_first, F.col("InvoiceDate"))).alias("next_date"),
        F.min(F.when(F.col("elapsed") > 0, F.col("elapsed"))).alias("days"))
    orders = invoices.groupBy(KEY).agg(
        F.min("first_date").alias("first_date"), F.max("last_date").alias("last_date"),
        F.count("Invoice").alias("total_orders"), F.sum("quantity").cast("long").alias("total_quantity"),
        F.min_by("line_quantity", "line_key").alias("first_quantity"), F.min_by("line_price", "line_key").alias("first_price"),
        F.min_by("country", "country_key").alias("country"), F.sum("lines_at_first").alias("lines_at_first"),
        F.min("next_date").alias("next_date"), F.min("days").alias("days"),
        F.count_if((F.col("elapsed") <= early_days) & F.col("Invoice").isNotNull()).alias("freq_3d"),
        F.sum("early_revenue").alias("monetary_3d"))
    first_bought = clean.where(F.col("StockCode").isNotNull()).groupBy(KEY, "StockCode").agg(F.min("InvoiceDate").alias("bought"))
    products = first_bought.join(firsts.drop("rows"), KEY).groupBy(KEY).agg(
        F.count_if(F.to_date("bought") == F.to_date("first_date")).alias("diversity_first_day"),
        F.count_if(elapsed_days("bought", "first_date") <= diversity_days).alias("diversity_7d"))
    recency = (F.when(F.col("lines_at_first") >= 2, F.lit(0))
               .when(F.col("next_date").isNull(), F.lit(NO_GAP_DAYS))
               .otherwise(elapsed_days("next_date", "first_date"))).cast("long")
    return orders.join(products, KEY, "left").select(
        KEY,
        label_from_days("days", horizon).alias("did_repurchase_7d"),
        "first_date", "last_date",
        F.coalesce(F.col("days"), F.lit(0)).cast("long").alias("days_to_repurchase"),
        "total_orders", "total_quantity", "first_quantity",
        line_revenue("first_quantity", "first_price").alias("first_revenue"),
        F.coalesce("diversity_first_day", F.lit(0)).cast("long").alias("diversity_first_day"),
        F.when(F.col("country") > 0, F.element_at(vocabulary, F.col("country"))).alias("first_country"),
        recency.alias("recency_2nd"), "freq_3d",
        F.coalesce(F.col("monetary_3d"), F.lit(0.0)).alias("monetary_3d"),
        hour_of_day("first_date").alias("first_hour"),
        day_of_week("first_date").alias("first_dow"),
        F.coalesce("diversity_7d", F.lit(0)).cast("long").alias("diversity_7d"))


def add_country_flags(features: DataFrame, countries: Sequence[str],
                      column: str = "first_country") -> DataFrame:
    """Replace the country text with one boolean per vocabulary entry; a null
    country gives all false.  Entries may be written as in flag names, with
    ``_`` for a space."""
    known = F.replace(F.col(column), F.lit(" "), F.lit("_"))
    flags = [F.coalesce(known == F.lit(c.replace(" ", "_")), F.lit(False)).alias(country_column(c))
             for c in countries]
    cols = []
    for name in features.columns:
        if name == column:
            cols.extend(flags)
        else:
            cols.append(F.col(name))
    return features.select(*cols)


def feature_table(clean: DataFrame, horizon: int = DEFAULT_HORIZON,
                  countries: Sequence[str] | None = None, more_countries: Sequence[str] = (),
                  **options) -> DataFrame:
    """The model's feature table: key, label, dates, repurchase gap, the
    numeric features, one flag per country, then the early features.

    ``countries`` fixes the flag vocabulary (a saved model's); by default it
    is every first country seen and ``more_countries``, sorted.
    """
    totals = materialize(invoice_totals(clean))
    if countries is None:
        flags = {country_column(c): c for c in [*more_countries, *country_vocabulary(totals)]}
        countries = [flags[c] for c in sorted(flags)] if more_countries else list(flags.values())
    features = customer_features(clean, horizon=horizon, totals=totals, **options)
    return add_country_flags(features, countries)


def gap_labels(clean: DataFrame, horizon: int = DEFAULT_HORIZON) -> DataFrame:
    """The gap-based label variant, per customer:

    * ``any_gap_label`` - 1 if two lines adjacent in file order are at most
      ``horizon`` elapsed days apart (a later line dated earlier gives a
      negative gap, which counts); lines of one invoice are 0 days apart, so
      this is true for most multi-line customers;
    * ``min_gap_days`` - the smallest gap between lines adjacent in time
      order, 999 for a customer with a single line.
    """
    lines = clean.select(KEY, "line_id", "InvoiceDate")
    gap = elapsed_days("InvoiceDate", "_before")
    in_file = previous_values(lines, [KEY], ["line_id"], "InvoiceDate", "_before").groupBy(KEY).agg(
        F.max((gap <= horizon).cast("long")).alias("_any"))
    in_time = previous_values(lines, [KEY], ["InvoiceDate", "line_id"], "InvoiceDate", "_before").groupBy(KEY).agg(
        F.min(gap).alias("_min"))
    return in_file.join(in_time, KEY).select(
        KEY, F.coalesce("_any", F.lit(0)).cast("long").alias("any_gap_label"),
        F.coalesce("_min", F.lit(NO_GAP_DAYS)).cast("long").alias("min_gap_days"))


def feature_table_any_gap(clean: DataFrame, horizon: int = DEFAULT_HORIZON,
                          countries: Sequence[str] | None = None, **options) -> DataFrame:
    """The feature table with the gap-based label: ``did_repurchase_7d`` is
    ``any_gap_label`` and ``days_to_repurchase`` is ``min_gap_days``."""
    table = feature_table(clean, horizon=horizon, countries=countries, **options)
    gaps = gap_labels(clean, horizon)
    cols = [F.col("g.any_gap_label").alias("did_repurchase_7d") if c == "did_repurchase_7d"
            else F.col("g.min_gap_days").alias("days_to_repurchase") if c == "days_to_repurchase"
            else F.col(f"t.`{c}`") for c in table.columns]
    return table.alias("t").join(gaps.alias("g"), KEY).select(*cols)


def nth_lines(clean: DataFrame, positions: Sequence[int] = (0, 1), **salting) -> DataFrame:
    """Each customer's lines at the given zero-based positions of its
    (InvoiceDate, line_id) order, with the position as ``line_rank``."""
    ranked = global_positions(clean, ["InvoiceDate", "line_id"], name="line_rank", keys=[KEY])
    return ranked.where(F.col("line_rank").isin(list(positions)))


def complete_follow_up(features: DataFrame, horizon: int = DEFAULT_HORIZON,
                       data_end=None) -> DataFrame:
    """Keep customers whose first purchase is at least ``horizon`` days
    before the end of the data (by default the latest purchase in
    ``features``, one scalar aggregate), so every kept label had its whole
    window observed."""
    if data_end is None:
        data_end = features.agg(F.max("last_date")).first()[0]
    if data_end is None:
        return features
    return features.where(F.col("first_date") <= F.lit(data_end) - F.expr(f"INTERVAL {int(horizon)} DAYS"))
