"""Cleaning of raw invoice lines.

Returns and write-offs (quantity <= 0) and guest lines (no customer) are
dropped; the customer number becomes whole-number text.  Nothing is
de-duplicated: repeated lines and both copies of sheet-overlap days stay,
because dropping them is a separate, measured decision (see
``profile.repeated_line_report``).  Every step is a narrow transformation, so
cleaning never shuffles and its filters reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.functions.columns import customer_id_text

#: Columns of the clean line table used by the feature jobs.
CLEAN_COLUMNS = ["line_id", "Invoice", "StockCode", "Quantity", "InvoiceDate", "Price",
                 "CustomerID", "Country"]

#: Columns of the full clean line table written by ingestion.
INGEST_COLUMNS = ["line_id", "Invoice", "StockCode", "Description", "Quantity", "InvoiceDate",
                  "Price", "CustomerID", "Country", "sheet"]


def rename_customer_column(lines: DataFrame) -> DataFrame:
    """Accept the export's spellings of the customer column (``Customer ID``,
    ``Customer_ID``) and expose it as ``Customer_ID``; a no-op otherwise."""
    for name in ("Customer ID", "CustomerID"):
        if name in lines.columns and "Customer_ID" not in lines.columns:
            lines = lines.withColumnRenamed(name, "Customer_ID")
    return lines


def drop_returns(lines: DataFrame) -> DataFrame:
    """Keep lines with a positive quantity; price is not checked."""
    return lines.where(F.col("Quantity") > 0)


def drop_anonymous(lines: DataFrame) -> DataFrame:
    """Keep lines that carry a customer number."""
    return lines.where(F.col("Customer_ID").isNotNull())


def normalize_customer_id(lines: DataFrame) -> DataFrame:
    """Replace ``Customer_ID`` (a whole-valued double) with ``CustomerID``
    text for every line, in place; null stays null."""
    lines = rename_customer_column(lines)
    cols = [customer_id_text("Customer_ID").alias("CustomerID") if c == "Customer_ID" else F.col(c)
            for c in lines.columns]
    return lines.select(*cols)


def clean_transactions(lines: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Drop returns and guest lines and turn the customer number into text.

    ``columns`` selects the output columns (default ``CLEAN_COLUMNS``); all
    values are kept as they are and every repeat stays.
    """
    lines = rename_customer_column(lines)
    cleaned = normalize_customer_id(drop_anonymous(drop_returns(lines)))
    return cleaned.select(*(columns or CLEAN_COLUMNS))
