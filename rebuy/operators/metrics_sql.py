"""Plain SQL statements of what the metric operators return, for DuckDB over
a view named ``fold_predictions`` (and ``trials``, ``fold_fits``)."""

_SCORED = """
scored AS (SELECT DISTINCT trial_id, fold, CustomerID, label, probability FROM fold_predictions),
counts AS (
  SELECT trial_id, fold, probability AS threshold,
         count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label <> 1) AS neg
  FROM scored GROUP BY ALL),
ladder AS (
  SELECT *, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp,
         sum(pos) OVER g AS P, sum(neg) OVER g AS N
  FROM counts
  WINDOW w AS (PARTITION BY trial_id, fold ORDER BY threshold DESC
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         g AS (PARTITION BY trial_id, fold)),
points AS (
  SELECT *, tp / (tp + fp) AS precision, CASE WHEN P > 0 THEN tp / P END AS recall FROM ladder),
f1s AS (SELECT *, 2 * precision * recall / (precision + recall + 1e-9) AS f1 FROM points),
best AS (
  SELECT trial_id, fold, arg_max(threshold, (f1, -threshold)) AS threshold,
         arg_max(precision, (f1, -threshold)) AS precision,
         arg_max(recall, (f1, -threshold)) AS recall, max(f1) AS f1
  FROM f1s WHERE P > 0 GROUP BY trial_id, fold),
summary AS (
  SELECT trial_id, fold, any_value(P) AS P, any_value(N) AS N,
         sum(pos / P * precision) AS ap,
         sum(pos * ((N - fp) + neg / 2.0)) AS auc
  FROM points GROUP BY trial_id, fold)"""

PR_CURVE_SQL = f"""
WITH {_SCORED}
SELECT trial_id, fold, threshold, precision, recall FROM points
UNION ALL
SELECT DISTINCT trial_id, fold, NULL, 1.0, 0.0 FROM points"""

AVERAGE_PRECISION_SQL = f"""
WITH {_SCORED}
SELECT trial_id, fold, CASE WHEN P > 0 THEN ap END AS average_precision FROM summary"""

ROC_AUC_SQL = f"""
WITH {_SCORED}
SELECT trial_id, fold, CASE WHEN P > 0 AND N > 0 THEN auc / (P * N) END AS roc_auc FROM summary"""

BEST_F1_THRESHOLD_SQL = f"WITH {_SCORED} SELECT * FROM best"

FOLD_EVALUATION_SQL = f"""
WITH {_SCORED}
SELECT s.trial_id, s.fold, CAST(s.P + s.N AS BIGINT) AS rows, CAST(s.P AS BIGINT) AS positives,
       CASE WHEN s.P > 0 THEN s.ap END AS average_precision,
       CASE WHEN s.P > 0 AND s.N > 0 THEN s.auc / (s.P * s.N) END AS roc_auc,
       b.threshold AS best_threshold, b.f1 AS best_f1
FROM summary s LEFT JOIN best b USING (trial_id, fold)"""

RECALL_AT_PRECISION_SQL = f"""
WITH {_SCORED},
ok AS (SELECT * FROM points WHERE P > 0 AND precision >= 0.6),
grp AS (SELECT DISTINCT trial_id, fold FROM points WHERE P > 0),
m AS (SELECT trial_id, fold, max(recall) AS recall,
             arg_max(threshold, (recall, threshold)) AS threshold FROM ok GROUP BY ALL)
SELECT g.trial_id, g.fold, coalesce(m.recall, 0.0) AS recall, m.threshold
FROM grp g LEFT JOIN m USING (trial_id, fold)"""

APPLY_THRESHOLD_SQL = f"""
WITH {_SCORED}
SELECT trial_id, fold, CustomerID, probability, CAST(probability >= 0.5 AS INTEGER) AS decision
FROM scored"""

_COUNTS = """
cls AS (
  SELECT trial_id, fold,
         count(*) FILTER (WHERE label = 1 AND probability >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND probability >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND probability < 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND probability < 0.5) AS tn
  FROM scored GROUP BY trial_id, fold),
pc AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0
  FROM cls),
pf AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
            CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0,
            tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS s
  FROM pc)"""

CLASSIFICATION_REPORT_SQL = f"""
WITH {_SCORED}, {_COUNTS}
SELECT trial_id, fold, '0' AS row, p0 AS precision, r0 AS recall, f1_0 AS f1, s0 AS support FROM pf
UNION ALL SELECT trial_id, fold, '1', p1, r1, f1_1, s1 FROM pf
UNION ALL SELECT trial_id, fold, 'accuracy', NULL, NULL, (tp + tn) / s, s FROM pf
UNION ALL SELECT trial_id, fold, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, s FROM pf
UNION ALL SELECT trial_id, fold, 'weighted avg', (p0 * s0 + p1 * s1) / s, (r0 * s0 + r1 * s1) / s,
                 (f1_0 * s0 + f1_1 * s1) / s, s FROM pf"""

CONFUSION_MATRIX_SQL = f"""
WITH {_SCORED},
cells AS (SELECT l.label, d.decision FROM (VALUES (0), (1)) l(label), (VALUES (0), (1)) d(decision)),
decided AS (
  SELECT s.trial_id, s.fold, s.label, CAST(s.probability >= b.threshold AS INTEGER) AS decision
  FROM scored s JOIN best b USING (trial_id, fold))
SELECT b.trial_id, b.fold, CAST(c.label AS BIGINT) AS label, CAST(c.decision AS INTEGER) AS decision,
       (SELECT count(*) FROM decided d WHERE d.trial_id = b.trial_id AND d.fold = b.fold
          AND d.label = c.label AND d.decision = c.decision) AS count
FROM best b, cells c"""

TRIAL_LEADERBOARD_SQL = f"""
WITH {_SCORED},
ap AS (SELECT trial_id, fold, CASE WHEN P > 0 THEN ap END AS ap FROM summary),
per AS (
  SELECT trial_id, max(ap) FILTER (WHERE fold = 0) AS f0, max(ap) FILTER (WHERE fold = 1) AS f1,
         max(ap) FILTER (WHERE fold = 2) AS f2, max(ap) FILTER (WHERE fold = 3) AS f3,
         max(ap) FILTER (WHERE fold = 4) AS f4
  FROM ap GROUP BY trial_id),
arr AS (SELECT t.trial_id, [p.f0, p.f1, p.f2, p.f3, p.f4] AS fold_scores
        FROM trials t LEFT JOIN per p USING (trial_id)),
stats AS (
  SELECT trial_id, fold_scores,
         list_avg(list_filter(fold_scores, lambda x: x IS NOT NULL)) AS mean_score,
         CASE WHEN len(list_filter(fold_scores, lambda x: x IS NOT NULL)) > 0
              THEN sqrt(list_aggregate(list_filter(fold_scores, lambda x: x IS NOT NULL), 'var_pop')) END
           AS std_score
  FROM arr),
fits AS (
  SELECT trial_id, fold, arg_max(fit_seconds, finished_at) AS fit_seconds,
         arg_max(score_seconds, finished_at) AS score_seconds
  FROM (SELECT DISTINCT * FROM fold_fits WHERE fold IS NOT NULL) GROUP BY trial_id, fold),
timing AS (
  SELECT trial_id, avg(fit_seconds) AS mean_fit_seconds, stddev_pop(fit_seconds) AS std_fit_seconds,
         avg(score_seconds) AS mean_score_seconds, stddev_pop(score_seconds) AS std_score_seconds
  FROM fits GROUP BY trial_id)
SELECT t.trial_id, t.search, t.params, s.fold_scores, s.mean_score, s.std_score,
       CAST(rank() OVER (ORDER BY s.mean_score DESC NULLS LAST) AS INTEGER) AS rank,
       m.mean_fit_seconds, m.std_fit_seconds, m.mean_score_seconds, m.std_score_seconds
FROM trials t LEFT JOIN stats s USING (trial_id) LEFT JOIN timing m USING (trial_id)"""

FIT_METRICS_SQL = """
WITH scored AS (SELECT DISTINCT trial_id, fold, CustomerID, label, probability FROM fold_predictions),
cls AS (
  SELECT trial_id,
         count(*) FILTER (WHERE label = 1 AND probability >= 0.5) AS tp,
         count(*) FILTER (WHERE label = 0 AND probability >= 0.5) AS fp,
         count(*) FILTER (WHERE label = 1 AND probability < 0.5) AS fn,
         count(*) FILTER (WHERE label = 0 AND probability < 0.5) AS tn,
         avg(-ln(least(greatest(CASE WHEN label = 1 THEN probability ELSE 1 - probability END, 1e-15),
                       1 - 1e-15))) AS log_loss
  FROM scored GROUP BY trial_id),
pc AS (
  SELECT *,
    CASE WHEN tp + fp = 0 THEN 0 ELSE tp / (tp + fp) END AS p1,
    CASE WHEN tp + fn = 0 THEN 0 ELSE tp / (tp + fn) END AS r1,
    CASE WHEN tn + fn = 0 THEN 0 ELSE tn / (tn + fn) END AS p0,
    CASE WHEN tn + fp = 0 THEN 0 ELSE tn / (tn + fp) END AS r0,
    tp + fn AS s1, tn + fp AS s0, tp + fn + tn + fp AS s
  FROM cls),
pf AS (
  SELECT *, CASE WHEN p1 + r1 = 0 THEN 0 ELSE 2 * p1 * r1 / (p1 + r1) END AS f1_1,
            CASE WHEN p0 + r0 = 0 THEN 0 ELSE 2 * p0 * r0 / (p0 + r0) END AS f1_0
  FROM pc),
counts AS (
  SELECT trial_id, probability AS t, count(*) FILTER (WHERE label = 1) AS pos,
         count(*) FILTER (WHERE label <> 1) AS neg FROM scored GROUP BY ALL),
lad AS (
  SELECT *, sum(neg) OVER (PARTITION BY trial_id ORDER BY t DESC
                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp_cum,
         sum(pos) OVER (PARTITION BY trial_id) AS P, sum(neg) OVER (PARTITION BY trial_id) AS N
  FROM counts),
auc AS (
  SELECT trial_id, CASE WHEN any_value(P) > 0 AND any_value(N) > 0
    THEN sum(pos * ((N - fp_cum) + neg / 2.0)) / (any_value(P) * any_value(N)) END AS roc_auc
  FROM lad GROUP BY trial_id)
SELECT pf.trial_id, (tp + tn) / s AS accuracy, (p0 * s0 + p1 * s1) / s AS precision,
       (r0 * s0 + r1 * s1) / s AS recall, (f1_0 * s0 + f1_1 * s1) / s AS f1, log_loss, auc.roc_auc
FROM pf JOIN auc USING (trial_id)"""

GAIN_OVER_BASELINE_SQL = """
WITH scored AS (SELECT DISTINCT trial_id, fold, CustomerID, label, probability FROM fold_predictions),
first AS (SELECT min(trial_id) AS id FROM trials WHERE search = 'baseline'),
shared AS (
    SELECT s.trial_id, s.fold, s.CustomerID, s.label, s.probability AS own, b.probability AS base
    FROM scored s JOIN scored b ON b.fold = s.fold AND b.CustomerID = s.CustomerID AND b.trial_id = (SELECT id FROM first)
    WHERE s.trial_id <> b.trial_id),
wins AS (
    SELECT a.trial_id, a.fold, a.CustomerID, a.label,
           avg(CASE WHEN a.own = o.own THEN 0.5 WHEN (a.own > o.own) = (a.label = 1) THEN 1 ELSE 0 END)
           - avg(CASE WHEN a.base = o.base THEN 0.5 WHEN (a.base > o.base) = (a.label = 1) THEN 1 ELSE 0 END) AS d
    FROM shared a JOIN shared o ON a.trial_id = o.trial_id AND a.fold = o.fold AND a.label <> o.label GROUP BY ALL),
folds AS (
    SELECT trial_id, fold, count(*) AS n, avg(d) FILTER (label = 1) AS gain,
           var_samp(d) FILTER (label = 1) / count(*) FILTER (label = 1)
           + var_samp(d) FILTER (label = 0) / count(*) FILTER (label = 0) AS variance
    FROM wins GROUP BY 1, 2 HAVING count(*) FILTER (label = 1) >= 2 AND count(*) FILTER (label = 0) >= 2),
summed AS (
    SELECT trial_id, count(*) AS folds, sum(n) AS customers, avg(gain) AS gain, sqrt(sum(variance)) / count(*) AS std_error
    FROM folds GROUP BY 1)
SELECT t.trial_id, CAST(coalesce(folds, 0) AS INT) AS folds, CAST(coalesce(customers, 0) AS BIGINT) AS customers, gain, std_error,
       gain - 1.96 * std_error AS low, gain + 1.96 * std_error AS high
FROM trials t LEFT JOIN summed USING (trial_id) WHERE t.trial_id IS DISTINCT FROM (SELECT id FROM first)
"""
