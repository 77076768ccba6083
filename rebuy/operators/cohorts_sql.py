"""What the cohort job returns, as one SQL statement."""

COHORT_RETENTION_SQL = """
WITH clean AS (
    SELECT * FROM invoice_lines WHERE Quantity > 0 AND Customer_ID IS NOT NULL),
firsts AS (
    SELECT Customer_ID, CAST(date_trunc('month', min(InvoiceDate)) AS DATE) AS cohort FROM clean GROUP BY 1),
months AS (
    SELECT f.cohort, c.Customer_ID, c.Invoice,
           date_diff('month', f.cohort, CAST(date_trunc('month', c.InvoiceDate) AS DATE)) AS month
    FROM clean c JOIN firsts f USING (Customer_ID)),
per_sheet AS (
    SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country, sheet, count(*) AS copies
    FROM clean GROUP BY ALL),
once AS (
    SELECT Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country, max(copies) AS copies
    FROM per_sheet GROUP BY ALL),
revenue AS (
    SELECT f.cohort, date_diff('month', f.cohort, CAST(date_trunc('month', o.InvoiceDate) AS DATE)) AS month,
           sum(o.Quantity * o.Price * o.copies) AS revenue
    FROM once o JOIN firsts f USING (Customer_ID) GROUP BY 1, 2),
counts AS (
    SELECT cohort, month, count(DISTINCT Customer_ID) AS active, count(DISTINCT Invoice) AS orders FROM months GROUP BY 1, 2),
grid AS (
    SELECT cohort, customers, unnest(range(date_diff('month', cohort, (
        SELECT CAST(date_trunc('month', max(InvoiceDate)) AS DATE) FROM clean)) + 1)) AS month
    FROM (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1))
SELECT cohort, CAST(month AS INT) AS month, customers, coalesce(active, 0) AS active,
       coalesce(active, 0) / customers AS share, coalesce(orders, 0) AS orders, coalesce(revenue, 0.0) AS revenue
FROM grid LEFT JOIN counts USING (cohort, month) LEFT JOIN revenue USING (cohort, month)
"""
