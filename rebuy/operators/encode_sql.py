"""Plain SQL statements of what encoding and neighbour search return, for
DuckDB over views named ``new_customers`` and ``invoice_lines``.  The
neighbour statements compare all pairs; they are only meant for small test
tables."""

from rebuy.operators.customers_sql import FEATURE_TABLE_SQL

_NUMERIC = ["total_orders", "total_quantity", "first_quantity", "first_revenue",
            "diversity_first_day", "first_hour", "first_dow"]


def _scaled(table: str, keep: str) -> str:
    stats = ", ".join(f"avg({c}) AS m_{c}, stddev_pop({c}) AS s_{c}" for c in _NUMERIC)
    cols = ", ".join(
        f"(t.{c} - s.m_{c}) / CASE WHEN coalesce(s.s_{c}, 0) = 0 THEN 1 ELSE s.s_{c} END AS {c}"
        for c in _NUMERIC)
    return (f"stats AS (SELECT {stats} FROM {table}), "
            f"scaled AS (SELECT {keep}, {cols} FROM {table} t, stats s)")


STANDARDIZE_SQL = f"""
WITH {_scaled("new_customers", "t.CustomerID")}
SELECT * FROM scaled"""

_ENCODED = f"""
feats AS ({FEATURE_TABLE_SQL}),
{_scaled("feats", "t.CustomerID, t.did_repurchase_7d AS label, t.first_country")},
enc AS (SELECT * FROM scaled),
pairs AS (
  SELECT a.CustomerID AS a, b.CustomerID AS b, a.label AS la, b.label AS lb,
         sqrt({" + ".join(f"(a.{c} - b.{c}) ^ 2" for c in _NUMERIC)}
              + CASE WHEN a.first_country IS NOT DISTINCT FROM b.first_country THEN 0
                     WHEN a.first_country IS NULL OR b.first_country IS NULL THEN 1 ELSE 2 END) AS distance
  FROM enc a JOIN enc b ON a.CustomerID <> b.CustomerID)"""

MINORITY_NEIGHBORS_SQL = f"""
WITH {_ENCODED},
minority AS (SELECT CASE WHEN count(*) FILTER (WHERE label = 1) <= count(*) FILTER (WHERE label = 0)
                         THEN 1 ELSE 0 END AS m FROM enc),
ranked AS (
  SELECT a AS CustomerID, b AS neighbor_id, distance,
         row_number() OVER (PARTITION BY a ORDER BY round(distance, 9), b) AS rank
  FROM pairs, minority WHERE la = minority.m AND lb = minority.m)
SELECT CustomerID, CAST(rank AS INTEGER) AS rank, neighbor_id, distance FROM ranked WHERE rank <= 5"""

TOMEK_LINKS_SQL = f"""
WITH {_ENCODED},
nn AS (
  SELECT a, b, la, lb, distance,
         row_number() OVER (PARTITION BY a ORDER BY round(distance, 9), b) AS rn FROM pairs),
first AS (SELECT * FROM nn WHERE rn = 1)
SELECT x.a AS id_a, x.b AS id_b, x.distance
FROM first x JOIN first y ON x.a = y.b AND x.b = y.a
WHERE x.a < x.b AND x.la <> x.lb"""
