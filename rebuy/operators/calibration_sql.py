"""What the calibration job returns, as one SQL statement: at each score, the largest
over all starts before it of the least mean label up to any end after it."""

CALIBRATE_SCORES_SQL = """
WITH scored AS (SELECT DISTINCT trial_id, fold, CustomerID, label, probability FROM fold_predictions),
points AS (
    SELECT trial_id, probability, count(*) AS n, sum(label) AS pos,
           row_number() OVER (PARTITION BY trial_id ORDER BY probability) AS i
    FROM scored WHERE fold < 4 GROUP BY trial_id, probability),
sums AS (
    SELECT *, sum(n) OVER w AS upto, sum(pos) OVER w AS pos_upto FROM points
    WINDOW w AS (PARTITION BY trial_id ORDER BY i)),
means AS (
    SELECT a.trial_id, a.i AS first, b.i AS last,
           (b.pos_upto - a.pos_upto + a.pos) / (b.upto - a.upto + a.n) AS mean
    FROM sums a JOIN sums b ON a.trial_id = b.trial_id AND a.i <= b.i),
least AS (
    SELECT trial_id, first, last AS i, min(mean) OVER (PARTITION BY trial_id, first ORDER BY last DESC) AS low FROM means),
curve AS (
    SELECT p.trial_id, p.probability, max(l.low) AS rate
    FROM least l JOIN points p USING (trial_id, i) GROUP BY 1, 2),
last_fold AS (
    SELECT *, (SELECT max(c.probability) FROM curve c WHERE c.trial_id = s.trial_id AND c.probability <= s.probability) AS below,
           (SELECT min(c.probability) FROM curve c WHERE c.trial_id = s.trial_id AND c.probability >= s.probability) AS above
    FROM scored s WHERE fold = 4)
SELECT s.trial_id, s.CustomerID, s.label, s.probability,
       CASE WHEN b.rate IS NULL THEN a.rate WHEN a.rate IS NULL OR above = below THEN b.rate
            ELSE b.rate + (s.probability - below) / (above - below) * (a.rate - b.rate) END AS calibrated
FROM last_fold s
LEFT JOIN curve b ON b.trial_id = s.trial_id AND b.probability = below
LEFT JOIN curve a ON a.trial_id = s.trial_id AND a.probability = above
"""
