"""Plain SQL statements of what the explanation summaries return, for DuckDB
over views named ``attributions`` and ``tree_nodes``."""

EXPLANATION_SUMMARY_SQL = """
WITH agg AS (
  SELECT trial_id, feature, count(*) AS rows, avg(abs(attribution)) AS mean_abs,
         min(attribution) AS min_attribution, max(attribution) AS max_attribution,
         CASE WHEN stddev_pop(feature_value) > 0 AND stddev_pop(attribution) > 0
              THEN corr(feature_value, attribution) END AS value_correlation
  FROM attributions GROUP BY trial_id, feature)
SELECT trial_id, feature, rows, mean_abs,
       CAST(row_number() OVER (PARTITION BY trial_id ORDER BY mean_abs DESC, feature) AS INTEGER) AS rank,
       min_attribution, max_attribution, value_correlation
FROM agg"""

FEATURE_DEPENDENCE_SQL = """
WITH b AS (SELECT trial_id, feature, min(feature_value) AS lo, max(feature_value) AS hi
           FROM attributions GROUP BY trial_id, feature),
placed AS (
  SELECT a.*, CAST(CASE WHEN b.hi = b.lo THEN 1
                        ELSE least(10, floor((a.feature_value - b.lo) / (b.hi - b.lo) * 10) + 1) END
                   AS INTEGER) AS bucket
  FROM attributions a JOIN b USING (trial_id, feature))
SELECT trial_id, feature, bucket, count(*) AS rows, avg(feature_value) AS mean_value,
       avg(attribution) AS mean_attribution
FROM placed GROUP BY trial_id, feature, bucket"""

TOP_FEATURE_GAINS_SQL = """
WITH agg AS (SELECT trial_id, feature, sum(gain) AS total_gain, count(*) AS splits
             FROM tree_nodes WHERE feature IS NOT NULL GROUP BY trial_id, feature),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY trial_id ORDER BY total_gain DESC, feature)
                AS INTEGER) AS rank FROM agg)
SELECT trial_id, rank, feature, total_gain, splits FROM r WHERE rank <= 15"""
