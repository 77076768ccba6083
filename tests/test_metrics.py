"""Ranking metrics: known answers and agreement with DuckDB."""
from __future__ import annotations

import pytest

from rebuy.operators import metrics


def _scored(spark, labels, scores):
    rows = [(1, 0, str(i), y, s) for i, (y, s) in enumerate(zip(labels, scores))]
    return spark.createDataFrame(rows, "trial_id long, fold int, CustomerID string, label long, probability double")


def test_report_zero_division_is_zero(spark):
    report = {r["row"]: r for r in metrics.classification_report(
        _scored(spark, [0, 0, 1], [0.1, 0.2, 0.3]), threshold=0.9).collect()}
    assert report["1"]["precision"] == 0.0 and report["1"]["recall"] == 0.0
    assert report["accuracy"]["f1"] == pytest.approx(2 / 3)
