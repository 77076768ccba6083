"""Calibration, drift and the jobs around the saved model, on small made-up rows."""
from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.operators import calibration, drift
from rebuy.operators.customers import NUMERIC_FEATURES
from rebuy.plans import line_jobs, training_jobs


def _scored(spark, rows):
    return spark.createDataFrame(rows, "trial_id long, fold int, CustomerID string, label long, probability double")


def test_calibration_pools_and_interpolates(spark):
    earlier = [(1, i % 4, str(i), y, p) for i, (p, y) in enumerate([(0.1, 0), (0.2, 1), (0.3, 0), (0.4, 1)])]
    last = [(1, 4, f"n{p}", 0, p) for p in (0.0, 0.1, 0.15, 0.25, 0.35, 0.4, 0.9)] + [(2, 4, "x", 1, 0.5)]
    found = {(r.trial_id, r.probability): r.calibrated for r in calibration.calibrate_last_fold(_scored(spark, earlier + last)).collect()}
    expected = {0.0: 0, 0.1: 0, 0.15: 0.25, 0.25: 0.5, 0.35: 0.75, 0.4: 1, 0.9: 1}
    assert {p: found[1, p] for p in expected} == pytest.approx(expected)
    assert found[2, 0.5] is None and len(found) == 8


@pytest.mark.parametrize("window_rows", [1_000_000, 10])
def test_curve_is_the_best_rising_one(spark, monkeypatch, window_rows):
    monkeypatch.setattr("rebuy.operators.scan.DEFAULT_WINDOW_ROWS", window_rows)
    draw = np.random.default_rng(4)
    p = draw.integers(0, 300, 3000) / 300
    y = (draw.random(3000) < p ** 2).astype(int)
    curve = calibration.isotonic_curve(_scored(spark, [(7, 0, str(i), int(b), float(a)) for i, (a, b) in enumerate(zip(p, y))])).orderBy("low").collect()
    scores = np.unique(p)
    n = np.array([(p == s).sum() for s in scores])
    positives = np.array([y[p == s].sum() for s in scores])
    up_to, positives_up_to = np.append(0, np.cumsum(n)), np.append(0, np.cumsum(positives))
    mean = lambda a, b: (positives_up_to[b + 1] - positives_up_to[a]) / (up_to[b + 1] - up_to[a])
    every = range(len(scores))
    best = [max(min(mean(a, b) for b in every[i:]) for a in every[:i + 1]) for i in every]
    found = [next(r.rate for r in curve if r.low <= s <= r.high) for s in scores]
    assert found == pytest.approx(best)
    assert [r.step for r in curve] == list(range(len(curve))) and all(a.rate < b.rate for a, b in zip(curve, curve[1:]))


def test_drift_is_the_largest_gap_between_shares(spark):
    names = ", ".join(f"{c} double" for c in NUMERIC_FEATURES)
    row = lambda v, flag: (*[v] * len(NUMERIC_FEATURES), flag)
    training = spark.createDataFrame([row(1.0, True), row(2.0, True), row(2.0, False)], f"{names}, country_A boolean")
    scoring = spark.createDataFrame([row(2.0, True), row(3.0, False), row(None, False)], f"{names}, country_B boolean")
    found = {r.feature: r for r in drift.feature_drift(training, scoring).collect()}
    assert set(found) == {*NUMERIC_FEATURES, "country_A", "country_B"}
    one = found["total_orders"]
    assert (one.train_rows, one.scoring_rows, one.scoring_nulls, one.scoring_mean) == (3, 3, 1, 2.5)
    assert one.train_mean == pytest.approx(5 / 3) and one.distance == pytest.approx(0.5)
    assert found["country_A"].distance == pytest.approx(2 / 3) and found["country_B"].distance == pytest.approx(1 / 3)
    empty = drift.feature_drift(training, scoring.limit(0)).where("feature = 'total_orders'").first()
    assert empty.distance is None and empty.scoring_mean is None and empty.train_mean == pytest.approx(5 / 3)


@pytest.fixture(scope="module")
def saved(spark, sf001, tmp_path_factory):
    """A model saved for the scoring jobs."""
    path = str(tmp_path_factory.mktemp("model"))
    return path, training_jobs.model_signature(spark, sf001), training_jobs.model_in_use(spark, sf001, path)


def test_signature_lists_inputs_with_examples(spark, sf001, saved):
    _, signature, model = saved
    rows = signature.orderBy("position").collect()
    table = line_jobs.feature_table(spark, sf001)
    left_out = {"CustomerID", "did_repurchase_7d", "first_date", "last_date", "days_to_repurchase", "recency_2nd", "diversity_7d", "freq_3d", "monetary_3d"}
    assert [(r.name, r.type) for r in rows] == [(c, t) for c, t in table.dtypes if c not in left_out]
    tested = line_jobs.holdout_split(spark, sf001).where("role = 'test'").orderBy("position").limit(3)
    customers = {r.CustomerID: r for r in table.join(tested.select("CustomerID"), "CustomerID").collect()}
    for i, r in enumerate(tested.collect()):
        assert [x.examples[i] for x in rows] == [float(customers[r.CustomerID][x.name]) for x in rows]
    scores = model.score(model.examples(spark).withColumn("CustomerID", F.lit("example"))).collect()
    assert len(scores) == 3 and all(0 <= r.prediction <= 1 for r in scores)


def test_recent_shoppers_are_seen_as_of_a_moment(spark, sf001, saved, tmp_path):
    as_of = dt.datetime(2011, 6, 15, 12)
    found = training_jobs.score_recent_shoppers(spark, sf001, as_of=as_of, model_path=saved[0], output=str(tmp_path)).collect()
    dates: dict = {}
    for r in line_jobs.clean_transactions(spark, sf001).select("CustomerID", "InvoiceDate").collect():
        if r.InvoiceDate <= as_of:
            dates.setdefault(r.CustomerID, []).append(r.InvoiceDate)
    day = dt.timedelta(days=1)
    expected = {c: (min(d), 7 - (as_of - min(d)) // day) for c, d in dates.items()
                if (as_of - min(d)) // day <= 7 and max(d) - min(d) < day}
    assert expected and {r.CustomerID: (r.first_date, r.days_left) for r in found} == expected
    assert all(r["rank"] == 1 + sum(o.prediction > r.prediction for o in found) for r in found)
    assert all(r.decision == (r.prediction >= saved[2].threshold) for r in found)


def test_feature_csv_scores_like_the_table(spark, sf001, saved, tmp_path):
    from rebuy.sources.tables import read_new_customers

    rows = read_new_customers(spark, sf001)
    texts = [F.initcap(F.col(c).cast("string")).alias(c.replace("_", " ") if c.startswith("country_") else c) for c in reversed(rows.columns)]
    rows.select(*texts).write.option("header", True).csv(str(tmp_path / "rows.csv"))
    found = training_jobs.score_feature_csv(spark, str(tmp_path / "rows.csv"), saved[0], str(tmp_path / "out"))
    expected = training_jobs.score_customers(spark, sf001, saved[0], str(tmp_path / "same"))
    assert sorted(map(tuple, found.collect())) == sorted(map(tuple, expected.collect()))


def test_promoted_trial_is_the_model_in_use(spark, sf001, tmp_path):
    path = str(tmp_path / "model")
    row = training_jobs.promote_best_trial(spark, sf001, path).first()
    model = training_jobs.model_in_use(spark, sf001, path)
    assert model.threshold == row.threshold and model.settings.n_estimators == row.params.n_estimators
    assert model.settings.min_split_gain == (row.params.gamma or 0) and model.settings.sampler == row.sampler
    assert row.train_rows == line_jobs.customer_summary(spark, sf001).count() and len(model.inputs[0]["examples"]) == 3
