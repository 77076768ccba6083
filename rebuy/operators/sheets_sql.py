"""Which stored lines count once all sheets are added, as one SQL statement."""

_SAME = "Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country"

MERGE_OVERLAPPING_SHEETS_SQL = f"""
WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY {_SAME}, sheet) AS copies,
           row_number() OVER (PARTITION BY {_SAME} ORDER BY line_id) AS place
    FROM invoice_lines)
SELECT line_id, {_SAME}, sheet FROM counted
QUALIFY place <= max(copies) OVER (PARTITION BY {_SAME})
"""
