"""Ranking and threshold metrics for scored rows, per group (trial and fold).

Everything derives from one *score ladder*: per group and distinct score
``t``, the positives and negatives scored exactly ``t`` and the running
counts ``tp``/``fp`` of rows scored at least ``t``.  The ladder is built by
a partial aggregate on (group, score) and a running total over range
partitions, so a group holding most of the rows is still split over many
tasks.  Each metric is then one aggregate over the ladder:

* precision = tp / (tp + fp), recall = tp / P
* average precision = sum over thresholds of (pos_t / P) * precision_t
  (the step-wise area, not the trapezoid one)
* ROC-AUC = sum over thresholds of pos_t * (negatives below t + neg_t / 2),
  divided by P * N (tied pairs count one half)
* best F1 threshold = the distinct score maximising 2pr / (p + r + 1e-9),
  the lowest one winning exact ties.

Per-group tables are joined back by broadcast; they have one row per group
(trial x fold), which does not grow with the number of scored rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rebuy.functions.columns import f1_score, safe_ratio
from rebuy.operators.scan import running_totals

GROUPS = ("trial_id", "fold")
SCORED_COLUMNS = ("trial_id", "fold", "CustomerID", "label", "probability")


def scored_rows(predictions: DataFrame, columns: Sequence[str] = SCORED_COLUMNS) -> DataFrame:
    """Scored rows with exact repeats counted once."""
    return predictions.select(*columns).distinct()


def score_ladder(scored: DataFrame, groups: Sequence[str] = GROUPS, score: str = "probability",
                 label: str = "label") -> DataFrame:
    """One row per group and distinct score with pos, neg, tp, fp, P and N."""
    groups = list(groups)
    counts = scored.groupBy(*groups, F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"),
        F.count_if(F.col(label) != 1).alias("neg"))
    ladder = running_totals(counts, groups, ["threshold"],
                            {"tp": F.col("pos"), "fp": F.col("neg")}, descending=[True])
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    return ladder.join(F.broadcast(totals), on=groups, how="inner")


def _precision() -> Column:
    return F.col("tp") / (F.col("tp") + F.col("fp"))


def _recall() -> Column:
    return F.when(F.col("P") > 0, F.col("tp") / F.col("P"))


def pr_curve(ladder: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Precision and recall at every distinct score, plus one end row per
    group (threshold null, precision 1, recall 0)."""
    groups = list(groups)
    points = ladder.select(*groups, F.col("threshold").cast("double"),
                           _precision().alias("precision"), _recall().alias("recall"))
    ends = ladder.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return points.unionByName(ends)


def _ap_sum() -> Column:
    return F.sum(F.when(F.col("P") > 0, F.col("pos") / F.col("P") * _precision()))


def _auc_sum() -> Column:
    return F.sum(F.col("pos") * ((F.col("N") - F.col("fp")) + F.col("neg") / F.lit(2.0)))


def _best_f1() -> Column:
    precision, recall = _precision(), _recall()
    f1 = f1_score(precision, recall)
    return F.max_by(F.struct(F.col("threshold").alias("threshold"), precision.alias("precision"),
                             recall.alias("recall"), f1.alias("f1")),
                    F.struct(f1, -F.col("threshold")))


def ranking_summary(ladder: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """Per group in one aggregate: rows, positives, average precision,
    ROC-AUC and the best-F1 point; metrics are null when a class is absent."""
    groups = list(groups)
    agg = ladder.groupBy(*groups).agg(
        F.first("P").alias("P"), F.first("N").alias("N"),
        _ap_sum().alias("_ap"), _auc_sum().alias("_auc"), _best_f1().alias("_best"))
    return agg.select(
        *groups,
        (F.col("P") + F.col("N")).cast("long").alias("rows"),
        F.col("P").cast("long").alias("positives"),
        F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"),
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc") / (F.col("P") * F.col("N")))
        .alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_best")).alias("best"))


def average_precision(ladder: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    return ranking_summary(ladder, groups).select(*groups, "average_precision")


def roc_auc(ladder: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    return ranking_summary(ladder, groups).select(*groups, "roc_auc")


def best_f1_threshold(ladder: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """The distinct score with the highest F1 per group with positives."""
    summary = ranking_summary(ladder, groups).where(F.col("positives") > 0)
    return summary.select(*groups, F.col("best.threshold").cast("double").alias("threshold"),
                          F.col("best.precision").alias("precision"),
                          F.col("best.recall").alias("recall"), F.col("best.f1").alias("f1"))


def fold_evaluation(ladder: DataFrame, groups: Sequence[str] = GROUPS) -> DataFrame:
    """All ranking metrics for every group; null where it lacks a class."""
    summary = ranking_summary(ladder, groups)
    both = (F.col("positives") > 0) & (F.col("positives") < F.col("rows"))
    return summary.select(*groups, "rows", "positives",
                          F.when(both, F.col("average_precision")).alias("average_precision"), "roc_auc",
                          F.when(both, F.col("best.threshold").cast("double")).alias("best_threshold"),
                          F.when(both, F.col("best.f1")).alias("best_f1"))


def recall_at_precision(ladder: DataFrame, min_precision: float = 0.6,
                        groups: Sequence[str] = GROUPS) -> DataFrame:
    """Largest recall among curve points with precision >= ``min_precision``
    (the end point, precision 1 and recall 0, included) and the highest
    threshold reaching it; groups without positives are left out."""
    groups = list(groups)
    ok = _precision() >= F.lit(min_precision)
    agg = ladder.where(F.col("P") > 0).groupBy(*groups).agg(
        F.max(F.when(ok, F.struct(_recall().alias("recall"), F.col("threshold").alias("threshold"))))
        .alias("m"))
    return agg.select(*groups, F.coalesce(F.col("m.recall"), F.lit(0.0)).alias("recall"),
                      F.col("m.threshold").cast("double").alias("threshold"))


def apply_threshold(scored: DataFrame, threshold: float | Column = 0.5,
                    score: str = "probability") -> DataFrame:
    """Decision 1 when the score is at or above the threshold, else 0."""
    cut = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return scored.withColumn("decision", (F.col(score) >= cut).cast("int"))


def _class_counts(decided: DataFrame, groups: Sequence[str]) -> DataFrame:
    y, d = F.col("label"), F.col("decision")
    return decided.groupBy(*groups).agg(
        F.count_if((y == 1) & (d == 1)).alias("tp"), F.count_if((y == 0) & (d == 1)).alias("fp"),
        F.count_if((y == 1) & (d == 0)).alias("fn"), F.count_if((y == 0) & (d == 0)).alias("tn"))


def _per_class(tp: Column, fp: Column, fn: Column):
    precision = safe_ratio(tp, tp + fp)
    recall = safe_ratio(tp, tp + fn)
    f1 = safe_ratio(F.lit(2.0) * precision * recall, precision + recall)
    return precision, recall, f1


def classification_report(scored: DataFrame, threshold: float = 0.5,
                          groups: Sequence[str] = GROUPS) -> DataFrame:
    """Per-class precision, recall, F1 and support, accuracy, and the macro
    and support-weighted means, at a decision threshold (0/0 is 0)."""
    groups = list(groups)
    counts = _class_counts(apply_threshold(scored, threshold), groups)
    tp, fp, fn, tn = (F.col(c) for c in ("tp", "fp", "fn", "tn"))
    p1, r1, f1_1 = _per_class(tp, fp, fn)
    p0, r0, f1_0 = _per_class(tn, fn, fp)
    s1, s0 = tp + fn, tn + fp
    total = s0 + s1
    acc = safe_ratio(tp + tn, total)

    def row(name, p, r, f, s):
        return F.struct(F.lit(name).alias("row"), p.cast("double").alias("precision"),
                        r.cast("double").alias("recall"), f.cast("double").alias("f1"),
                        s.cast("long").alias("support"))

    def weighted(a, b):
        return safe_ratio(a * s0 + b * s1, total)

    rows = F.array(
        row("0", p0, r0, f1_0, s0), row("1", p1, r1, f1_1, s1),
        row("accuracy", F.lit(None), F.lit(None), acc, total),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, total),
        row("weighted avg", weighted(p0, p1), weighted(r0, r1), weighted(f1_0, f1_1), total))
    out = counts.select(*groups, F.explode(rows).alias("r"))
    return out.select(*groups, "r.row", "r.precision", "r.recall", "r.f1", "r.support")


def confusion_matrix(scored: DataFrame, thresholds: DataFrame,
                     groups: Sequence[str] = GROUPS) -> DataFrame:
    """Counts per (label, decision) at each group's threshold, all four cells
    present; groups without a threshold are left out."""
    groups = list(groups)
    cut = scored.join(F.broadcast(thresholds.select(*groups, F.col("threshold").alias("_cut"))),
                      on=groups, how="inner")
    counts = _class_counts(apply_threshold(cut, F.col("_cut")), groups)
    cells = F.array(*[
        F.struct(F.lit(lab).cast("long").alias("label"), F.lit(dec).alias("decision"),
                 F.col(name).cast("long").alias("count"))
        for lab, dec, name in ((0, 0, "tn"), (0, 1, "fp"), (1, 0, "fn"), (1, 1, "tp"))])
    return counts.select(*groups, F.explode(cells).alias("c")).select(
        *groups, "c.label", "c.decision", "c.count")


def fit_metrics(scored: DataFrame, threshold: float = 0.5, group: str = "trial_id") -> DataFrame:
    """Per trial over all its scored rows: accuracy, support-weighted
    precision, recall and F1 at the threshold, log loss and ROC-AUC."""
    report = classification_report(scored, threshold, groups=[group])
    wide = report.groupBy(group).agg(
        F.max(F.when(F.col("row") == "accuracy", F.col("f1"))).alias("accuracy"),
        F.max(F.when(F.col("row") == "weighted avg", F.col("precision"))).alias("precision"),
        F.max(F.when(F.col("row") == "weighted avg", F.col("recall"))).alias("recall"),
        F.max(F.when(F.col("row") == "weighted avg", F.col("f1"))).alias("f1"))
    eps = 1e-15
    p_true = F.when(F.col("label") == 1, F.col("probability")).otherwise(1 - F.col("probability"))
    loss = scored.groupBy(group).agg(
        F.avg(-F.log(F.least(F.greatest(p_true, F.lit(eps)), F.lit(1 - eps)))).alias("log_loss"))
    auc = roc_auc(score_ladder(scored, groups=[group]), groups=[group])
    return (wide.join(loss, group).join(auc, group)
            .select(group, "accuracy", "precision", "recall", "f1", "log_loss", "roc_auc"))


def leakage_free_holdout(scored: DataFrame, last_fold: int = 4) -> DataFrame:
    """Per trial: the best-F1 threshold chosen on folds before ``last_fold``
    pooled, then average precision and precision, recall and F1 at that
    threshold on ``last_fold`` only."""
    group = ["trial_id"]
    earlier = scored.where(F.col("fold") < last_fold)
    last = scored.where(F.col("fold") == last_fold)
    chosen = best_f1_threshold(score_ladder(earlier, groups=group), groups=group).select(
        "trial_id", F.col("threshold").alias("_cut"))
    ap = average_precision(score_ladder(last, groups=group), groups=group)
    judged = last.join(F.broadcast(chosen), "trial_id", "inner")
    counts = _class_counts(apply_threshold(judged, F.col("_cut")), group)
    tp, fp, fn = F.col("tp"), F.col("fp"), F.col("fn")
    precision, recall, f1 = _per_class(tp, fp, fn)
    has_pos = (tp + fn) > 0
    metrics = counts.select(
        "trial_id", precision.alias("precision"), F.when(has_pos, recall).alias("recall"),
        F.when(has_pos, f1).alias("f1"))
    trials = scored.select("trial_id").distinct()
    return (trials.join(chosen.withColumnRenamed("_cut", "threshold"), "trial_id", "left")
            .join(metrics, "trial_id", "left").join(ap, "trial_id", "left")
            .select("trial_id", "threshold", "average_precision", "precision", "recall", "f1"))
