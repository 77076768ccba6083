"""Approximate queries stay within their stated error of the exact values."""
from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from rebuy.plans import explain_jobs, line_jobs
from rebuy.sources.tables import read_attributions


def test_approx_diversity_within_bounds(spark, sf001):
    approx = {r["CustomerID"]: r["diversity_7d"] for r in line_jobs.approx_early_diversity(spark, sf001).collect()}
    exact = {r["CustomerID"]: r["diversity_7d"] for r in
             line_jobs.customer_features(spark, sf001).select("CustomerID", "diversity_7d").collect()}
    assert approx.keys() == exact.keys()
    good = sum(abs(approx[c] - exact[c]) <= 0.05 * exact[c] + 1 for c in exact)
    assert good >= 0.99 * len(exact) and min(approx.values()) >= 1


def test_attribution_quantiles_rank_bounds(spark, sf001):
    got = explain_jobs.approx_attribution_quantiles(spark, sf001).collect()
    values = read_attributions(spark, sf001).groupBy("trial_id", "feature").agg(
        F.collect_list("attribution").alias("v")).collect()
    by_group = {(r["trial_id"], r["feature"]): np.sort(np.array(r["v"])) for r in values}
    for r in got:
        v = by_group[(r["trial_id"], r["feature"])]
        n = len(v)
        assert r["rows"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(v == r[col])[0] + 1
            assert ranks.size and np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1
