"""What the comeback job returns, as one SQL statement."""

COMEBACK_PRODUCTS_SQL = """
WITH clean AS (SELECT * FROM invoice_lines WHERE Quantity > 0 AND Customer_ID IS NOT NULL),
days AS (
    SELECT Customer_ID, StockCode,
           CAST(floor(epoch(InvoiceDate - min(InvoiceDate) OVER (PARTITION BY Customer_ID)) / 86400) AS BIGINT) AS day
    FROM clean),
back AS (SELECT Customer_ID, min(day) AS back FROM days WHERE day > 0 GROUP BY 1),
first AS (SELECT DISTINCT Customer_ID, StockCode AS first_product FROM days JOIN back USING (Customer_ID) WHERE day = 0),
next AS (SELECT DISTINCT Customer_ID, StockCode AS next_product FROM days JOIN back USING (Customer_ID) WHERE day = back),
pairs AS (SELECT first_product, next_product, count(*) AS customers FROM first JOIN next USING (Customer_ID) GROUP BY 1, 2)
SELECT first_product, next_product, customers, first_customers, next_customers, customers / first_customers AS share,
       customers * (SELECT count(*) FROM back) / (first_customers * next_customers) AS lift
FROM pairs
JOIN (SELECT first_product, count(*) AS first_customers FROM first GROUP BY 1) USING (first_product)
JOIN (SELECT next_product, count(*) AS next_customers FROM next GROUP BY 1) USING (next_product)
"""
