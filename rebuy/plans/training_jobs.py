"""Jobs that fit, search, save, load and apply the repurchase model.

Models are saved under ``<warehouse>/rebuy_models/repurchase`` unless a
path is given, so every executor and later job sees the same copy.  Scoring
jobs load that model; if none has been saved yet they first fit one without a
search (``fit_first_model``).
"""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.functions.columns import elapsed_days
from rebuy.operators import boosting, metrics, search, trees
from rebuy.operators.boosting import BASELINE, GRID, KEY, LABEL, TreeSettings
from rebuy.operators.customers import feature_table, repurchase_label, with_first_date
from rebuy.operators.encode import country_columns
from rebuy.operators.scan import running_totals
from rebuy.operators.trials import fold_score_arrays
from rebuy.plans.line_jobs import _clean
from rebuy.session import materialize
from rebuy.sources.files import read_features_csv
from rebuy.sources.tables import TRIAL_PARAMS_TYPE, read_fold_predictions, read_new_customers, read_table, table_path
from rebuy.sources.versions import exists, write_csv_version, write_parquet_version

#: Model inputs in the order of the feature table's columns.
TABLE_ORDER = ["total_orders", "total_quantity", "first_quantity", "first_revenue", "diversity_first_day", "country_",
               "first_hour", "first_dow"]
MODEL_FOLDER = "rebuy_models/repurchase"
OUTPUT_FOLDER = "rebuy_output"


def _warehouse(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def default_model_path(spark: SparkSession) -> str:
    return f"{_warehouse(spark)}/{MODEL_FOLDER}"


def default_output_path(spark: SparkSession, name: str) -> str:
    return f"{_warehouse(spark)}/{OUTPUT_FOLDER}/{name}"


def training_features(spark: SparkSession, folder: str, horizon: int = 7) -> DataFrame:
    """The feature table the models learn from, kept for the many fits that
    read it.  Its country flags are those of the customers and, where there is a
    table of rows to be scored, of those rows."""
    scoring = []
    if exists(spark, table_path(folder, "new_customers")):
        scoring = [c.removeprefix("country_") for c in country_columns(read_new_customers(spark, folder))]
    return materialize(feature_table(_clean(spark, folder), horizon=horizon, more_countries=scoring))


def _fit_summary(features: DataFrame, settings: TreeSettings) -> DataFrame:
    model = boosting.fit_model(features, settings)
    scored = boosting.positive_probability(model, features, keep=[KEY, LABEL], name="probability")
    scored = scored.select(F.lit(0).cast("long").alias("trial_id"), KEY,
                           F.col(LABEL).cast("long").alias("label"), "probability")
    summary = metrics.ranking_summary(metrics.score_ladder(scored, groups=["trial_id"]),
                                      groups=["trial_id"])
    return summary.select(
        F.lit(settings.n_estimators).alias("n_estimators"), F.lit(settings.max_depth).alias("max_depth"),
        F.lit(settings.learning_rate).alias("learning_rate"),
        F.lit(settings.sampler).cast("string").alias("sampler"),
        F.lit(settings.class_weight).alias("class_weight"),
        F.col("rows").alias("train_rows"), F.col("positives").alias("train_positives"),
        F.col("roc_auc").alias("training_roc_auc"),
        F.col("average_precision").alias("training_average_precision"))


def fit_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Default boosted trees on all scaled inputs, no rebalancing; returns
    the fit's settings and training-row quality."""
    return _fit_summary(training_features(spark, folder), BASELINE)


def fit_boosted(spark: SparkSession, folder: str, settings: TreeSettings = GRID[0]) -> DataFrame:
    """Class-weighted boosted trees on SMOTE-oversampled training rows."""
    return _fit_summary(training_features(spark, folder), settings)


def cross_validate(spark: SparkSession, folder: str, folds: int = 5, test_size: int = 180) -> DataFrame:
    """The baseline scored on each chronological fold: ROC-AUC per fold."""
    features = training_features(spark, folder)
    scored = boosting.cross_validated_scores(features, [BASELINE], folds=folds, test_size=test_size)
    auc = metrics.roc_auc(metrics.score_ladder(scored))
    sizes = boosting.fold_sizes(features, folds, test_size)
    return sizes.join(auc.select("fold", F.col("roc_auc").alias("score")), "fold", "left")


def _search(features: DataFrame, candidates: list[TreeSettings], folds: int, test_size: int,
            parallelism: int, cache: dict | None = None):
    scored = materialize(boosting.cross_validated_scores(
        features, candidates, folds=folds, test_size=test_size, parallelism=parallelism,
        cache=cache))
    evaluation = metrics.fold_evaluation(metrics.score_ladder(scored))
    board = fold_score_arrays(evaluation, folds=folds).collect()
    by_trial = {r["trial_id"]: r for r in board}
    means = [(by_trial[i]["mean_score"] if i in by_trial else None) for i in range(len(candidates))]
    ranks = [1 + sum(1 for o in means if o is not None and (m is None or o > m)) for m in means]
    best = min(range(len(candidates)), key=lambda i: (ranks[i], i))
    return scored, by_trial, means, ranks, best


def _leaderboard(spark: SparkSession, candidates, by_trial, ranks) -> DataFrame:
    rows = []
    for i, c in enumerate(candidates):
        r = by_trial.get(i)
        rows.append((c.max_depth, c.n_estimators, list(r["fold_scores"]) if r else None,
                     r["mean_score"] if r else None, r["std_score"] if r else None, ranks[i]))
    schema = T.StructType([
        T.StructField("max_depth", T.IntegerType()), T.StructField("n_estimators", T.IntegerType()),
        T.StructField("fold_scores", T.ArrayType(T.DoubleType())),
        T.StructField("mean_score", T.DoubleType()), T.StructField("std_score", T.DoubleType()),
        T.StructField("rank", T.IntegerType())])
    return spark.createDataFrame(rows, schema)


def _threshold_from_earlier_folds(scored: DataFrame, trial: int, last_fold: int) -> float:
    earlier = scored.where((F.col("trial_id") == trial) & (F.col("fold") < last_fold))
    best = metrics.best_f1_threshold(metrics.score_ladder(earlier, groups=["trial_id"]),
                                     groups=["trial_id"]).first()
    if best is None:
        raise ValueError("the folds before the last have no positive rows to choose a threshold from")
    return float(best["threshold"])


def _refit_and_save(spark, features, settings, threshold, model_path) -> str:
    inputs = boosting.model_inputs(features)
    model = boosting.fit_model(features, settings, inputs=inputs)
    path = model_path or default_model_path(spark)
    boosting.save_model(spark, model, path, boosting.signature(features, inputs), threshold, settings)
    return path


def grid_search(spark: SparkSession, folder: str, candidates: list[TreeSettings] = GRID,
                folds: int = 5, test_size: int = 180, model_path: str | None = None,
                parallelism: int = boosting.DEFAULT_PARALLELISM) -> DataFrame:
    """Score each candidate by average precision on the chronological folds,
    rank them, refit the best on all rows and save it (with the best-F1
    threshold of its earlier folds' out-of-fold scores)."""
    features = training_features(spark, folder)
    scored, by_trial, _, ranks, best = _search(features, candidates, folds, test_size, parallelism)
    threshold = _threshold_from_earlier_folds(scored, best, folds - 1)
    _refit_and_save(spark, features, candidates[best], threshold, model_path)
    return _leaderboard(spark, candidates, by_trial, ranks)


def train_and_evaluate(spark: SparkSession, folder: str, candidates: list[TreeSettings] = GRID,
                       folds: int = 5, test_size: int = 180, model_path: str | None = None,
                       parallelism: int = boosting.DEFAULT_PARALLELISM) -> DataFrame:
    """Search the candidates, choose the decision threshold on the earlier
    folds only, judge the winner once on the last fold, refit it on all rows
    and save it.  Returns the report as (metric, value) rows."""
    features = training_features(spark, folder)
    scored, by_trial, means, _, best = _search(features, candidates, folds, test_size, parallelism)
    last = folds - 1
    threshold = _threshold_from_earlier_folds(scored, best, last)
    held_out = scored.where((F.col("trial_id") == best) & (F.col("fold") == last))
    ap = metrics.average_precision(metrics.score_ladder(held_out, groups=["trial_id"]),
                                   groups=["trial_id"]).first()
    report = metrics.classification_report(held_out, threshold, groups=["trial_id"])
    cls1 = report.where(F.col("row") == "1").first()
    path = _refit_and_save(spark, features, candidates[best], threshold, model_path)
    chosen = candidates[best]
    rows = [("best_max_depth", float(chosen.max_depth)), ("best_n_estimators", float(chosen.n_estimators)),
            ("cv_average_precision_mean", means[best]),
            ("threshold", threshold),
            ("holdout_average_precision", ap["average_precision"] if ap else None),
            ("holdout_precision", cls1["precision"] if cls1 else None),
            ("holdout_recall", cls1["recall"] if cls1 else None),
            ("holdout_f1", cls1["f1"] if cls1 else None)]
    out = spark.createDataFrame(rows, "metric string, value double")
    return out.withColumn("model_path", F.lit(path))


def fit_first_model(spark: SparkSession, folder: str, model_path: str, settings: TreeSettings = GRID[0],
                    test_size: int = 180) -> None:
    """Save a model without a search: a fit on all but the latest customers gives
    the threshold by their scores, and the saved one learns from all."""
    features = training_features(spark, folder)
    inputs = boosting.model_inputs(features)
    (train, latest), = boosting.fold_splits(materialize(boosting.chronological_rows(features)), 1, test_size)
    model = boosting.fit_model(train, settings, inputs=inputs)
    scored = materialize(boosting.positive_probability(model, latest, keep=[KEY, LABEL], name="probability").select(
        F.lit(0).cast("long").alias("trial_id"), F.lit(0).alias("fold"), KEY,
        F.col(LABEL).cast("long").alias("label"), "probability"))
    _refit_and_save(spark, features, settings, _threshold_from_earlier_folds(scored, 0, 1), model_path)


def model_in_use(spark: SparkSession, folder: str, model_path: str | None = None) -> boosting.SavedModel:
    """The saved model; where there is none, one is fitted first."""
    path = model_path or default_model_path(spark)
    if not boosting.model_exists(spark, path):
        fit_first_model(spark, folder, path)
    return boosting.load_model(spark, path)


def score_customers(spark: SparkSession, folder: str, model_path: str | None = None,
                    output: str | None = None) -> DataFrame:
    """Probability of a repurchase for every scoring row, keyed by the row's
    CustomerID as given; written as a headed CSV and returned."""
    model = model_in_use(spark, folder, model_path)
    scored = model.score(read_new_customers(spark, folder), keep=[KEY])
    written = write_csv_version(scored, output or default_output_path(spark, "predictions"))
    return spark.read.option("header", True).schema(scored.schema).csv(written)


def score_and_decide(spark: SparkSession, folder: str, model_path: str | None = None,
                     output: str | None = None) -> DataFrame:
    """Scores plus yes/no decisions at the model's saved threshold, written
    with the key and returned."""
    model = model_in_use(spark, folder, model_path)
    scored = model.score(read_new_customers(spark, folder), keep=[KEY])
    decided = scored.select(KEY, "prediction", F.lit(model.threshold).alias("threshold"),
                            (F.col("prediction") >= F.lit(model.threshold)).cast("int").alias("decision"))
    written = write_parquet_version(decided, output or default_output_path(spark, "decisions"))
    return spark.read.parquet(written)


def score_feature_csv(spark: SparkSession, path: str, model_path: str | None = None, output: str | None = None) -> DataFrame:
    """Score a CSV file or folder of feature rows and write the predictions as a headed
    CSV with the file's own CustomerID text; returns what was written.

    Columns are found by name.  A missing model input and a value that does not fit its
    input's type are errors; nulls are allowed."""
    model = boosting.load_model(spark, model_path or default_model_path(spark))
    fields = [f"{KEY} string", *(f"`{c['name']}` {c['type']}" for c in model.inputs)]
    rows = read_features_csv(spark, path, T.StructType.fromDDL(", ".join(fields)))
    scored = model.score(rows, keep=[KEY])
    written = write_csv_version(scored, output or default_output_path(spark, "csv_predictions"))
    return spark.read.option("header", True).schema(scored.schema).csv(written)


def score_recent_shoppers(spark: SparkSession, folder: str, as_of: datetime | None = None, horizon: int = 7,
                          model_path: str | None = None, output: str | None = None) -> DataFrame:
    """First-time shoppers who may still buy again within ``horizon`` days, ranked by
    the saved model's probability that they do, with the days left and the decision at
    the model's threshold; written with the key and returned.

    Everything is seen as of ``as_of``, by default the latest purchase: later lines do
    not count.  Only the shoppers listed have features made."""
    clean = _clean(spark, folder)
    as_of = as_of or clean.agg(F.max("InvoiceDate")).first()[0] or datetime.min
    now = F.lit(as_of.isoformat(sep=" ")).cast("timestamp_ntz")
    seen = clean.where(F.col("InvoiceDate") <= now)
    age = elapsed_days(now, "first_date")
    waiting = seen.groupBy(KEY).agg(F.min("InvoiceDate").alias("first_date"), F.max("InvoiceDate").alias("last_date")).where(
        (age <= horizon) & (elapsed_days("last_date", "first_date") == 0))
    # A shopper's lines are at most horizon days old: earlier ones need not be read.
    recent = seen.where(F.col("InvoiceDate") > now - F.expr(f"INTERVAL {horizon + 1} DAYS"))
    model = model_in_use(spark, folder, model_path)
    countries = [c["name"].removeprefix("country_") for c in model.inputs if c["name"].startswith("country_")]
    features = feature_table(recent.join(waiting.select(KEY), KEY, "left_semi").select(*clean.columns), countries=countries)
    scored = materialize(model.score(features, keep=[KEY, "first_date"]))
    counts = scored.groupBy("prediction").agg(F.count("*").alias("n"))
    ranks = running_totals(counts, [], ["prediction"], {"upto": F.col("n")}, descending=[True])
    listed = scored.join(ranks.select("prediction", (F.col("upto") - F.col("n") + 1).alias("rank")), "prediction").select(
        KEY, "first_date", (horizon - age).alias("days_left"), "prediction", "rank",
        (F.col("prediction") >= F.lit(model.threshold)).cast("int").alias("decision"))
    written = write_parquet_version(listed, output or default_output_path(spark, "recent_shoppers"))
    return spark.read.parquet(written)


def model_signature(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Inputs of the model saved at ``model_path``: position, name, type and the values
    of its example rows.  Without a path a baseline is fitted on the feature table,
    saved and read back."""
    if model_path is None:
        features = materialize(feature_table(_clean(spark, folder)))
        model_path = _refit_and_save(spark, features, BASELINE, 0.5, f"{_warehouse(spark)}/rebuy_models/baseline")
    inputs = boosting.load_model(spark, model_path).inputs
    by_table = sorted(inputs, key=lambda c: TABLE_ORDER.index("country_" if c["name"].startswith("country_") else c["name"]))
    return spark.createDataFrame([(i, c["name"], c["type"], c["examples"]) for i, c in enumerate(by_table)],
                                 "position int, name string, type string, examples array<double>")


def promote_best_trial(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Refit the recorded trial with the best mean score on all customers and save it as
    the model that scoring uses, with the best-F1 threshold of the trial's last fold that
    has positives.  Returns the trial with its settings."""
    evaluation = materialize(metrics.fold_evaluation(metrics.score_ladder(metrics.scored_rows(read_fold_predictions(spark, folder)))))
    board = read_table(spark, folder, "trials").join(fold_score_arrays(evaluation).select("trial_id", "mean_score"), "trial_id")
    best = board.where("mean_score is not null").orderBy(F.desc("mean_score"), "trial_id").first()
    if best is None:
        raise ValueError("no recorded trial has a score")
    folds = evaluation.where((F.col("trial_id") == best["trial_id"]) & (F.col("positives") > 0))
    last = folds.orderBy(F.desc("fold")).first()
    ladder = metrics.score_ladder(metrics.scored_rows(read_fold_predictions(spark, folder)).where(
        (F.col("trial_id") == best["trial_id"]) & (F.col("fold") == last["fold"])))
    threshold = metrics.best_f1_threshold(ladder).first()["threshold"]
    params = best["params"]
    given = {"n_estimators": params["n_estimators"], "max_depth": params["max_depth"], "learning_rate": params["learning_rate"],
             "subsample": params["subsample"], "colsample": params["colsample_bytree"], "min_split_gain": params["gamma"]}
    settings = TreeSettings(sampler=best["sampler"], class_weight=best["search"] != "baseline",
                            **{k: v for k, v in given.items() if v is not None})
    features = training_features(spark, folder)
    _refit_and_save(spark, features, settings, threshold, model_path)
    row = (best["trial_id"], best["search"], best["sampler"], params, best["mean_score"], threshold, features.count())
    return spark.createDataFrame([row], T.StructType([
        T.StructField("trial_id", T.LongType()), T.StructField("search", T.StringType()), T.StructField("sampler", T.StringType()),
        T.StructField("params", TRIAL_PARAMS_TYPE), T.StructField("mean_score", T.DoubleType()),
        T.StructField("threshold", T.DoubleType()), T.StructField("train_rows", T.LongType())]))


def save_load_model(spark: SparkSession, folder: str, settings: TreeSettings = GRID[0],
                    model_path: str | None = None) -> DataFrame:
    """Fit a grid pipeline, score the scoring rows, save, reload in a new
    session and score again: ``before`` and ``after`` must agree."""
    features = training_features(spark, folder)
    inputs = boosting.model_inputs(features)
    model = boosting.fit_model(features, settings, inputs=inputs)
    rows = read_new_customers(spark, folder).withColumn("_row", F.monotonically_increasing_id())
    rows = materialize(rows)
    saved = boosting.SavedModel(model, boosting.signature(features, inputs), 0.5, settings)
    before = saved.score(rows, keep=[KEY, "_row"]).withColumnRenamed("prediction", "before")
    path = model_path or f"{_warehouse(spark)}/rebuy_models/save_load_check"
    boosting.save_model(spark, model, path, saved.inputs, saved.threshold, settings)
    fresh = spark.newSession()
    reloaded = boosting.load_model(fresh, path)
    after = reloaded.score(rows, keep=["_row"]).withColumnRenamed("prediction", "after")
    return before.join(after, "_row").select(KEY, "before", "after")


def explain_model(spark: SparkSession, folder: str, n: int = 200, seed: int = 0,
                  model_path: str | None = None) -> DataFrame:
    """Rebuild the features, sample up to ``n`` customers in chronological
    order, encode them with the saved model's own stages, attribute its
    log-odds to the inputs with exact TreeSHAP and summarise the
    attributions per feature."""
    from rebuy.operators import explain, ordering

    path = model_path or default_model_path(spark)
    model = model_in_use(spark, folder, path)
    features = feature_table(_clean(spark, folder), countries=[
        c["name"][len("country_"):] for c in model.inputs if c["name"].startswith("country_")])
    sample = ordering.sample_ordered(features.select(KEY, "first_date"), n=n, seed=seed)
    rows = features.join(F.broadcast(sample.select(KEY)), KEY)
    encoded = boosting.encoded(model.model.encoder, rows, [KEY])
    names = [c["name"] for c in model.inputs]
    keyed = encoded.select(KEY, F.map_from_arrays(F.array(*[F.lit(c) for c in names]), "features").alias("values"))
    shap = explain.shap_values(keyed, model.model.forest.named(names), names)
    values = keyed.select(KEY, F.explode("values").alias("feature", "feature_value"))
    attributions = shap.join(values, [KEY, "feature"]).select(
        F.lit(0).cast("long").alias("trial_id"), KEY, "feature", "feature_value", "attribution")
    return explain.explanation_summary(attributions)


#: Search space of the guided search: depth, trees and split penalty.
ADAPTIVE_SPACE = [search.Dimension(3, 6, whole=True), search.Dimension(200, 600, whole=True), search.Dimension(0.001, 5.0, log=True)]


def adaptive_search(spark: SparkSession, folder: str, trials: int = 30, batch: int = 3,
                    folds: int = 5, test_size: int = 180, seed: int = 42,
                    parallelism: int = boosting.DEFAULT_PARALLELISM, space: list[search.Dimension] = ADAPTIVE_SPACE,
                    model_path: str | None = None) -> DataFrame:
    """Guided search over depth (3-6), trees (200-600) and split penalty
    (0.001-5, log scale) with SMOTE + Tomek, row and column sampling 0.8 and
    the class weight, in rounds of ``batch`` trials on the chronological
    folds.  Each round tries what earlier scores make most promising
    (``search.propose``).  The best trial is refitted on all customers and saved with
    the best-F1 threshold of its earlier folds."""
    import numpy as np

    rng = np.random.default_rng(seed)
    features = training_features(spark, folder)
    history: list[tuple[tuple, float | None]] = []
    spreads: list[float | None] = []
    best: tuple[float, TreeSettings, float] | None = None
    # Every round shares the folds and their rebalanced rows.
    cache: dict = {}
    while len(history) < trials:
        drawn = search.propose(space, history, min(batch, trials - len(history)), rng)
        candidates = [TreeSettings(n_estimators=t, max_depth=d, learning_rate=0.05, subsample=0.8,
                                   colsample=0.8, min_split_gain=g, sampler="smote_tomek",
                                   class_weight=True) for d, t, g in drawn]
        scored, by_trial, means, _, top = _search(features, candidates, folds, test_size, parallelism, cache)
        if means[top] is not None and (best is None or means[top] > best[0]):
            best = means[top], candidates[top], _threshold_from_earlier_folds(scored, top, folds - 1)
        history += zip(drawn, means)
        spreads += [by_trial[i]["std_score"] if i in by_trial else None for i in range(len(drawn))]
    if best is not None:
        _refit_and_save(spark, features, best[1], best[2], model_path)
    scores = [m for _, m in history if m is not None]
    rows = [(i + 1, i // batch, d, t, g, m, s, None if m is None else 1 + sum(o > m for o in scores))
            for i, (((d, t, g), m), s) in enumerate(zip(history, spreads))]
    return spark.createDataFrame(rows, "trial int, round int, max_depth int, n_estimators int, gamma double, "
                                       "mean_score double, std_score double, rank int")


#: The model whose recall with and without oversampling is compared.
PLAIN = TreeSettings(n_estimators=400, max_depth=4, learning_rate=0.05, class_weight=True)


def recall_gain_from_oversampling(spark: SparkSession, folder: str, min_precision: float = 0.6, folds: int = 5,
                                  test_size: int = 180, settings: TreeSettings = PLAIN) -> DataFrame:
    """Recall at a precision with SMOTE and without it, on the same chronological folds
    and with else equal models, and what it gains; a last row without fold has the
    sums and means."""
    candidates = [settings, replace(settings, sampler="smote")]
    scored = materialize(boosting.cross_validated_scores(training_features(spark, folder), candidates, folds, test_size))
    sizes = scored.where("trial_id = 0").groupBy("fold").agg(F.count("*").alias("test_rows"), F.count_if(F.col("label") == 1).alias("positives"))
    recalls = metrics.recall_at_precision(metrics.score_ladder(scored), min_precision)
    side = lambda trial, name: recalls.where(F.col("trial_id") == trial).select("fold", F.col("recall").alias(name))
    found = sizes.join(side(0, "recall_without"), "fold", "left").join(side(1, "recall_with"), "fold", "left")
    found = found.withColumn("gain", F.col("recall_with") - F.col("recall_without"))
    return found.unionByName(found.agg(
        F.lit(None).cast("int").alias("fold"), F.sum("test_rows").alias("test_rows"), F.sum("positives").alias("positives"),
        *[F.avg(c).alias(c) for c in ("recall_without", "recall_with", "gain")]))


def monthly_backtest(spark: SparkSession, folder: str, horizon: int = 7, settings: TreeSettings = replace(PLAIN, sampler="smote"),
                     parallelism: int = boosting.DEFAULT_PARALLELISM, output: str | None = None) -> DataFrame:
    """What a model trained on the outcomes known at a month's start would have predicted
    for that month's new shoppers, beside what they did.

    Inputs come from each customer's first 24 hours only, so no later order leaks in.
    A month's model learns from customers whose ``horizon`` days had passed before the
    month began; without six of each class there is no prediction.  Average precision and
    the share of repurchasers of each month are written to ``output``."""
    clean = _clean(spark, folder)
    outcome = repurchase_label(clean, horizon=horizon).select(KEY, F.col("did_repurchase").alias("_outcome"))
    first_day = with_first_date(clean).where("elapsed_days = 0").select(*clean.columns)
    known = F.expr(f"INTERVAL {horizon + 1} DAYS")
    rows = materialize(feature_table(first_day).join(outcome, KEY).withColumn(LABEL, F.col("_outcome")).drop("_outcome")
                       .withColumn("month", F.trunc("first_date", "month")))
    end = clean.agg(F.max("InvoiceDate")).first()[0]
    judged = rows.where(F.col("first_date") + known <= F.lit(str(end)).cast("timestamp_ntz"))
    inputs = boosting.model_inputs(rows)
    known_by = lambda month: F.col("first_date") + known <= F.lit(str(month)).cast("timestamp_ntz")
    before = lambda month: rows.where(known_by(month))
    # One row for each month.
    months = sorted(r[0] for r in judged.select("month").distinct().collect())
    classes = rows.agg(F.lit(0), *[F.count_if(known_by(m) & (F.col(LABEL) == c)) for m in months for c in (0, 1)]).first()
    counts = {m: classes[2 * i + 1:2 * i + 3] for i, m in enumerate(months)}
    fitted = [m for m in months if min(counts[m]) >= 6]
    prepared = boosting.run_parallel([lambda m=m: boosting.prepare_rows(before(m), settings, inputs=inputs) for m in fitted], parallelism)
    models = {}
    if fitted:
        train = reduce(DataFrame.unionByName, [p.rows.withColumn("rows_id", F.lit(i)) for i, p in enumerate(prepared)])
        forests = trees.fit_forests(train, [(i, settings) for i in range(len(fitted))])
        models = {m: boosting.ScoringModel(p.encoder, forest) for m, p, forest in zip(fitted, prepared, forests)}
    parts = []
    for m in months:
        new = judged.where(F.col("month") == F.lit(m))
        scored = (boosting.positive_probability(models[m], new, keep=[KEY, "month", "first_date", LABEL]) if m in models
                  else new.select(KEY, "month", "first_date", LABEL, F.lit(None).cast("double").alias("prediction")))
        parts.append(scored.select(KEY, "month", "first_date", F.lit(sum(counts[m])).cast("long").alias("train_rows"), "prediction",
                                   F.col(LABEL).cast("long").alias("did_repurchase")))
    found = materialize(reduce(DataFrame.unionByName, parts))
    ladder = metrics.score_ladder(found.where("prediction is not null"), groups=["month"], score="prediction", label="did_repurchase")
    shares = found.groupBy("month").agg(F.avg("did_repurchase").alias("repurchase_share"))
    write_parquet_version(shares.join(metrics.average_precision(ladder, groups=["month"]), "month", "left"),
                          output or default_output_path(spark, "monthly_backtest"))
    return found
