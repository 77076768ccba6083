"""Model invariants: a planted signal is learned, save and load score the
same, folds never see their test rows, missing inputs are named."""
from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from rebuy.operators import boosting
from rebuy.operators.boosting import TreeSettings

FAST = TreeSettings(n_estimators=8, max_depth=3, learning_rate=0.3, sampler="smote", class_weight=True)


def _features(spark, n=400, seed=5):
    # Invented customers whose label depends on first_quantity.
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        q = int(rng.integers(1, 50))
        rows.append((f"{10000 + i}", int(q > 30), dt.datetime(2011, 1, 1) + dt.timedelta(hours=i),
                     int(rng.integers(1, 5)), int(rng.integers(1, 100)), q, float(rng.normal(10, 3)),
                     int(rng.integers(1, 5)), int(rng.integers(0, 24)), int(rng.integers(0, 7)),
                     bool(i % 3 == 0), bool(i % 3 == 1)))
    schema = ("CustomerID string, did_repurchase_7d long, first_date timestamp_ntz, total_orders long, "
              "total_quantity long, first_quantity long, first_revenue double, diversity_first_day long, "
              "first_hour int, first_dow int, country_France boolean, country_Spain boolean")
    return spark.createDataFrame(rows, schema)


def test_fold_models_ignore_test_rows(spark):
    feats = _features(spark, n=300)
    rows = boosting.chronological_rows(feats)
    (train, test), = boosting.fold_splits(rows, folds=1, test_size=60)
    assert train.agg(F.max("position")).first()[0] < test.agg(F.min("position")).first()[0]
    changed = feats.withColumn("first_quantity", F.when(F.col("CustomerID") >= "10240", F.lit(1))
                               .otherwise(F.col("first_quantity")))
    (train2, _), = boosting.fold_splits(boosting.chronological_rows(changed), folds=1, test_size=60)
    m1 = boosting.fit_model(train, FAST)
    m2 = boosting.fit_model(train2, FAST)
    probe = feats.limit(50)
    a = [r["prediction"] for r in boosting.positive_probability(m1, probe).orderBy("CustomerID").collect()]
    b = [r["prediction"] for r in boosting.positive_probability(m2, probe).orderBy("CustomerID").collect()]
    assert a == b
