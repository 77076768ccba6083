"""Plain SQL statements of what the cleaning and customer operators return.

Each constant is a DuckDB query over a view named ``invoice_lines``; the
tests run it beside the Spark job and compare the rows.  Elapsed days are
taken from microsecond epochs and rounded down; DuckDB's double-to-integer
cast rounds, so customer numbers are truncated first.
"""

_CLEAN = """
clean AS (
  SELECT line_id, Invoice, StockCode, Quantity, InvoiceDate, Price,
         CAST(CAST(trunc(Customer_ID) AS BIGINT) AS VARCHAR) AS CustomerID, Country
  FROM invoice_lines
  WHERE Quantity > 0 AND Customer_ID IS NOT NULL)"""

_FIRST_DATES = """
firsts AS (SELECT CustomerID, min(InvoiceDate) AS first_date FROM clean GROUP BY CustomerID)"""

_FIRSTS = _FIRST_DATES + """,
annotated AS (
  SELECT c.*, f.first_date,
         CAST(floor((epoch_us(c.InvoiceDate) - epoch_us(f.first_date)) / 86400000000.0) AS BIGINT)
           AS elapsed_days
  FROM clean c JOIN firsts f USING (CustomerID))"""

_DAYS = """
days AS (
  SELECT CustomerID, min(first_date) AS first_date,
         min(elapsed_days) FILTER (WHERE elapsed_days > 0) AS days_to_repurchase
  FROM annotated GROUP BY CustomerID)"""

NORMALIZE_CUSTOMER_ID_SQL = """
SELECT line_id, CAST(CAST(trunc(Customer_ID) AS BIGINT) AS VARCHAR) AS CustomerID
FROM invoice_lines"""

CLEAN_TRANSACTIONS_SQL = f"WITH {_CLEAN} SELECT * FROM clean"

CUSTOMER_SUMMARY_SQL = f"""
WITH {_CLEAN}
SELECT CustomerID, count(DISTINCT Invoice) AS total_orders, sum(Quantity) AS total_quantity,
       min(InvoiceDate) AS first_date, max(InvoiceDate) AS last_date
FROM clean GROUP BY CustomerID"""

_LINE_COLS = "line_id, CustomerID, Invoice, StockCode, Quantity, InvoiceDate, Price, elapsed_days"

FIRST_DAY_LINES_SQL = f"""
WITH {_CLEAN}, {_FIRSTS}
SELECT {_LINE_COLS} FROM annotated
WHERE CAST(InvoiceDate AS DATE) = CAST(first_date AS DATE)"""

EARLY_WINDOW_LINES_SQL = f"""
WITH {_CLEAN}, {_FIRSTS}
SELECT {_LINE_COLS} FROM annotated WHERE elapsed_days <= 3"""

LATER_LINES_SQL = f"""
WITH {_CLEAN}, {_FIRSTS}
SELECT {_LINE_COLS} FROM annotated WHERE elapsed_days > 0"""

LINE_DAY_OFFSETS_SQL = f"""
WITH {_CLEAN}, {_FIRSTS}
SELECT line_id, CustomerID, first_date, elapsed_days,
       CAST(CAST(InvoiceDate AS DATE) - CAST(first_date AS DATE) AS BIGINT) AS calendar_days,
       Quantity * Price AS revenue,
       row_number() OVER (PARTITION BY CustomerID ORDER BY InvoiceDate, line_id) - 1 AS line_rank
FROM annotated"""

FIRST_LINE_SQL = f"""
WITH {_CLEAN},
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY CustomerID ORDER BY InvoiceDate, line_id) AS rn
  FROM clean),
country AS (
  SELECT CustomerID, arg_min(Country, line_id) AS first_country
  FROM clean WHERE Country IS NOT NULL GROUP BY CustomerID)
SELECT r.CustomerID, r.Invoice, r.StockCode, r.Quantity, r.Price,
       r.Quantity * r.Price AS first_revenue, c.first_country
FROM ranked r LEFT JOIN country c USING (CustomerID)
WHERE r.rn = 1"""

REPURCHASE_LABEL_SQL = f"""
WITH {_CLEAN}, {_FIRSTS}, {_DAYS}
SELECT CustomerID, first_date, days_to_repurchase,
       CAST(coalesce(days_to_repurchase <= 7, false) AS BIGINT) AS did_repurchase
FROM days"""

HORIZON_SWEEP_SQL = f"""
WITH {_CLEAN}, {_FIRSTS}, {_DAYS},
h AS (SELECT unnest([1, 7, 30, 90]) AS horizon)
SELECT CAST(h.horizon AS INTEGER) AS horizon, count(*) AS customers,
       count(*) FILTER (WHERE d.days_to_repurchase <= h.horizon) AS positives,
       count(*) FILTER (WHERE d.days_to_repurchase <= h.horizon) / count(*) AS share
FROM h, days d GROUP BY h.horizon"""

_LABELS = f"""
{_CLEAN}, {_FIRSTS}, {_DAYS},
labels AS (SELECT CustomerID, CAST(coalesce(days_to_repurchase <= 7, false) AS BIGINT) AS label
           FROM days)"""

CLASS_DISTRIBUTION_SQL = f"""
WITH {_LABELS}
SELECT label, count(*) AS customers, count(*) / sum(count(*)) OVER () AS share
FROM labels GROUP BY label"""

POSITIVE_WEIGHT_SQL = f"""
WITH {_LABELS}
SELECT count(*) FILTER (WHERE label = 0) AS negatives,
       count(*) FILTER (WHERE label = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE label = 1) > 0
            THEN count(*) FILTER (WHERE label = 0) / count(*) FILTER (WHERE label = 1) END AS weight
FROM labels"""

REPURCHASE_RATE_BY_FIRST_COUNTRY_SQL = f"""
WITH {_LABELS},
country AS (
  SELECT CustomerID, arg_min(Country, line_id) FILTER (WHERE Country IS NOT NULL) AS first_country
  FROM clean GROUP BY CustomerID)
SELECT c.first_country, count(*) AS customers, sum(l.label) AS positives,
       sum(l.label) / count(*) AS rate
FROM labels l JOIN country c USING (CustomerID) GROUP BY c.first_country"""

FEATURE_TABLE_SQL = f"""
WITH {_CLEAN}, {_FIRSTS},
first_line AS (
  SELECT CustomerID, Quantity, Price,
         row_number() OVER (PARTITION BY CustomerID ORDER BY InvoiceDate, line_id) AS rn
  FROM clean),
country AS (
  SELECT CustomerID, arg_min(Country, line_id) FILTER (WHERE Country IS NOT NULL) AS first_country
  FROM clean GROUP BY CustomerID),
agg AS (
  SELECT CustomerID, min(first_date) AS first_date, max(InvoiceDate) AS last_date,
         count(DISTINCT Invoice) AS total_orders, sum(Quantity) AS total_quantity,
         count(DISTINCT StockCode) FILTER (WHERE CAST(InvoiceDate AS DATE) = CAST(first_date AS DATE))
           AS diversity_first_day,
         count(*) FILTER (WHERE InvoiceDate = first_date) AS at_first,
         min(InvoiceDate) FILTER (WHERE InvoiceDate > first_date) AS next_ts,
         count(DISTINCT Invoice) FILTER (WHERE elapsed_days <= 3) AS freq_3d,
         sum(Quantity * Price) FILTER (WHERE elapsed_days <= 3) AS monetary_3d,
         count(DISTINCT StockCode) FILTER (WHERE elapsed_days <= 7) AS diversity_7d,
         min(elapsed_days) FILTER (WHERE elapsed_days > 0) AS days
  FROM annotated GROUP BY CustomerID)
SELECT a.CustomerID,
       CAST(coalesce(a.days <= 7, false) AS BIGINT) AS did_repurchase_7d,
       a.first_date, a.last_date, coalesce(a.days, 0) AS days_to_repurchase,
       a.total_orders, a.total_quantity, f.Quantity AS first_quantity,
       f.Quantity * f.Price AS first_revenue, a.diversity_first_day, c.first_country,
       CASE WHEN a.at_first >= 2 THEN 0 WHEN a.next_ts IS NULL THEN 999
            ELSE CAST(floor((epoch_us(a.next_ts) - epoch_us(a.first_date)) / 86400000000.0) AS BIGINT)
       END AS recency_2nd,
       a.freq_3d, a.monetary_3d,
       CAST(hour(a.first_date) AS INTEGER) AS first_hour,
       CAST(isodow(a.first_date) - 1 AS INTEGER) AS first_dow,
       a.diversity_7d
FROM agg a JOIN first_line f ON f.CustomerID = a.CustomerID AND f.rn = 1
JOIN country c ON c.CustomerID = a.CustomerID"""

_POSITIONS = f"""
{_CLEAN}, {_FIRST_DATES},
positions AS (
  SELECT CustomerID, first_date, row_number() OVER (ORDER BY first_date, CustomerID) - 1 AS position
  FROM firsts)"""

CHRONOLOGICAL_POSITION_SQL = f"WITH {_POSITIONS} SELECT * FROM positions"

LATEST_ROWS_SQL = f"""
WITH {_CLEAN}, {_FIRST_DATES}
SELECT CustomerID, first_date FROM firsts ORDER BY first_date DESC, CustomerID DESC LIMIT 200"""

TIME_FOLDS_SQL = f"""
WITH {_POSITIONS},
n AS (SELECT count(*) AS n FROM positions),
folds AS (SELECT CAST(unnest(range(5)) AS INTEGER) AS fold)
SELECT f.fold, p.CustomerID, p.position,
       CASE WHEN p.position >= n.n - (5 - f.fold) * 180 THEN 'test' ELSE 'train' END AS role
FROM positions p, folds f, n
WHERE p.position < n.n - (5 - 1 - f.fold) * 180"""

HOLDOUT_SPLIT_SQL = f"""
WITH {_POSITIONS}, n AS (SELECT count(*) AS n FROM positions)
SELECT CustomerID, position, CASE WHEN position >= n.n - 180 THEN 'test' ELSE 'train' END AS role
FROM positions, n"""

PREVIEW_SQL = "SELECT * FROM invoice_lines ORDER BY line_id LIMIT 5"

UNION_PERIODS_SQL = """
SELECT * FROM invoice_lines WHERE sheet = 'Year 2009-2010'
UNION ALL
SELECT * FROM invoice_lines WHERE sheet = 'Year 2010-2011'"""

REPEATED_LINE_REPORT_SQL = """
SELECT Invoice, StockCode, InvoiceDate, count(*) AS copies, CAST(count(DISTINCT sheet) AS INTEGER) AS sheets,
       min(line_id) AS first_line_id
FROM invoice_lines
GROUP BY Invoice, StockCode, Description, Quantity, InvoiceDate, Price, Customer_ID, Country
HAVING count(*) > 1"""

CUSTOMER_FEATURES_SQL = FEATURE_TABLE_SQL

INGEST_TRANSACTIONS_SQL = """
SELECT line_id, Invoice, StockCode, Description, Quantity, InvoiceDate, Price,
       CAST(CAST(trunc(Customer_ID) AS BIGINT) AS VARCHAR) AS CustomerID, Country, sheet
FROM invoice_lines WHERE Quantity > 0 AND Customer_ID IS NOT NULL"""
