"""Boosted-tree scoring models, their folds and their search.

A scoring model encodes its inputs with a saved pipeline (a ``SQLTransformer``
that standardises the seven numbers with the training rows' mean and population
deviation, nulls becoming the mean, and a ``VectorAssembler`` that appends the
country flags) and sums boosted trees over them (``trees``).

Rebalancing happens only while fitting: the training rows are encoded,
oversampled (SMOTE or SMOTE + Tomek) as Spark jobs, and weighted by
negatives / positives of the *training* rows; a saved model never resamples.
It is saved with its input signature (column names and types) and its decision
threshold, and scoring checks the signature first.

Cross-validation folds are chronological (``ordering.time_folds``): each
fold trains on all earlier customers only, so nothing fitted for a fold sees
its test rows.  Folds are prepared by concurrent Spark jobs; then one job
fits all candidates on all folds, and one scores all test rows.
"""

from __future__ import annotations

import json
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from functools import reduce

import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.operators import encode, resample, trees
from rebuy.operators.customers import NUMERIC_FEATURES
from rebuy.operators.encode import country_columns
from rebuy.operators.ordering import DEFAULT_TEST_SIZE, chronological_position, fold_bounds
from rebuy.session import materialize
from rebuy.sources import versions

KEY = "CustomerID"
LABEL = "did_repurchase_7d"
VECTOR = "model_features"
#: Folds are prepared by this many concurrent Spark jobs.
DEFAULT_PARALLELISM = 16


@dataclass(frozen=True)
class TreeSettings:
    """Boosting settings.  ``subsample`` and ``colsample`` are the shares of
    rows and features drawn for each tree; a split must lower the loss (twice
    the second-order estimate) by more than ``min_split_gain``."""
    n_estimators: int = 100
    max_depth: int = 3
    learning_rate: float = 0.1
    subsample: float = 1.0
    colsample: float = 1.0
    min_split_gain: float = 0.0
    max_bins: int = 256
    seed: int = 42
    sampler: str | None = None          # None, "smote" or "smote_tomek"
    class_weight: bool = False


#: The baseline: default boosting on all scaled inputs, no rebalancing.
BASELINE = TreeSettings()
#: The four grid candidates: depth 3 or 4, 200 or 400 trees, SMOTE and
#: class weight on.
GRID = [TreeSettings(n_estimators=n, max_depth=d, learning_rate=0.05, sampler="smote",
                     class_weight=True)
        for d in (3, 4) for n in (200, 400)]


def model_inputs(features: DataFrame) -> list[str]:
    """Model input columns of a feature table: the seven numbers, then the
    country flags in sorted name order."""
    return list(NUMERIC_FEATURES) + country_columns(features)


def _fit_encoder(train: DataFrame, inputs: list[str]) -> PipelineModel:
    moments = encode.fit_moments(train, NUMERIC_FEATURES)
    assembler = VectorAssembler(
        inputCols=[c + "_scaled" for c in NUMERIC_FEATURES] + inputs[len(NUMERIC_FEATURES):],
        outputCol=VECTOR, handleInvalid="keep")
    return PipelineModel(stages=[encode.scaler(moments, keep_nulls=False), assembler])


@dataclass
class ScoringModel:
    """An encoder of the inputs and the trees over what it returns."""
    encoder: PipelineModel
    forest: trees.Forest


@dataclass
class PreparedRows:
    """Training rows encoded, rebalanced and weighted once (``label``,
    ``features``, ``weight``, and ``deal`` for ``trees.fit_forests``), for any number of
    fits with the same sampling."""
    encoder: PipelineModel
    rows: DataFrame


def _sampling_key(settings: TreeSettings) -> tuple:
    return settings.sampler, settings.class_weight, settings.seed


def encoded(encoder: PipelineModel, rows: DataFrame, keep: list[str | Column]) -> DataFrame:
    """``keep`` and the encoded inputs as ``features``."""
    return encoder.transform(rows).select(*keep, vector_to_array(VECTOR).alias("features"))


def prepare_rows(train: DataFrame, settings: TreeSettings, label: str = LABEL,
                 inputs: list[str] | None = None) -> PreparedRows:
    """Fit the scaler on ``train``, encode it, oversample it as ``settings``
    ask (SMOTE or SMOTE + Tomek) and add the class weight (negatives /
    positives of these training rows)."""
    inputs = inputs or model_inputs(train)
    rows = train.select(KEY, F.col(label).cast("long").alias("label"), *inputs)
    counts = rows.agg(F.count_if(F.col("label") == 0).alias("n"),
                      F.count_if(F.col("label") == 1).alias("p")).first()
    encoder = _fit_encoder(rows, inputs)
    ready = encoded(encoder, rows, [KEY, "label"])
    row = F.col(KEY)
    if settings.sampler:
        balance = resample.smote_tomek if settings.sampler == "smote_tomek" else resample.smote
        ready = balance(materialize(ready), seed=settings.seed, keep_draw=True)
        row = F.coalesce(row, F.col("draw").cast("string"))
    ratio = counts["n"] / counts["p"] if settings.class_weight and counts["p"] else 1.0
    weight = F.when(F.col("label") == 1, F.lit(float(ratio))).otherwise(F.lit(1.0))
    return PreparedRows(encoder, materialize(ready.select(
        "label", "features", weight.alias("weight"), F.xxhash64(F.lit(settings.seed), row).alias("deal"))))


def fit_model(train: DataFrame, settings: TreeSettings, label: str = LABEL,
              inputs: list[str] | None = None) -> ScoringModel:
    """Fit a scoring model on feature-table rows ``train``."""
    prepared = prepare_rows(train, settings, label, inputs)
    forest, = trees.fit_forests(prepared.rows.withColumn("rows_id", F.lit(0)), [(0, settings)])
    return ScoringModel(prepared.encoder, forest)


def positive_probability(model: ScoringModel, rows: DataFrame, keep: list[str] | None = None,
                         name: str = "prediction") -> DataFrame:
    """Score rows: the model's probability of class 1 per row."""
    keep = keep or [KEY]
    return encoded(model.encoder, rows, keep).select(
        *keep, trees.probability(model.forest, F.col("features")).alias(name))


# --- folds and search ---------------------------------------------------------

def chronological_rows(features: DataFrame) -> DataFrame:
    """Feature rows with their position in first-purchase order."""
    positions = chronological_position(features.select(KEY, "first_date"))
    return features.join(positions.select(KEY, "position"), KEY)


def fold_splits(rows: DataFrame, folds: int, test_size: int) -> list[tuple[DataFrame, DataFrame]]:
    """(train, test) per chronological fold; ``rows`` carries ``position``."""
    starts = fold_bounds(rows.count(), folds, test_size)
    pos = F.col("position")
    return [(rows.where(pos < s), rows.where((pos >= s) & (pos < s + test_size))) for s in starts]


def run_parallel(tasks, parallelism: int) -> list:
    """Results of functions that each start Spark jobs, several at a time."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        return list(pool.map(lambda task: task(), tasks))


def cross_validated_scores(features: DataFrame, candidates: list[TreeSettings], folds: int = 5,
                           test_size: int = 180, label: str = LABEL,
                           parallelism: int = DEFAULT_PARALLELISM,
                           cache: dict | None = None) -> DataFrame:
    """Fit every candidate on every fold's training rows and score that
    fold's test rows.  Each fold's rows are scaled and rebalanced once per
    sampling setting and shared by the candidates that use it.  Returns
    scored rows (candidate, fold, key, label, probability), ready for the
    metric operators.  ``cache`` (a dict the caller keeps) carries the
    folds and prepared rows over to later calls on the same features, as a
    search in rounds makes."""
    cache = {} if cache is None else cache
    if ("splits", folds, test_size) not in cache:
        rows = materialize(chronological_rows(features))
        cache[("splits", folds, test_size)] = fold_splits(rows, folds, test_size)
    splits = cache[("splits", folds, test_size)]
    inputs = model_inputs(features)
    keys = sorted({_sampling_key(c) for c in candidates}, key=str)
    by_key = {k: next(c for c in candidates if _sampling_key(c) == k) for k in keys}

    def prepare(key, fi):
        return lambda: ((key, fi), prepare_rows(splits[fi][0], by_key[key], label=label, inputs=inputs))

    missing = [prepare(k, fi) for k in keys for fi in range(folds) if (k, fi) not in cache]
    cache.update(dict(run_parallel(missing, parallelism)))

    # Candidates that differ only in their number of trees share the longest fit.
    longest: dict[TreeSettings, int] = {}
    for c in candidates:
        kind = replace(c, n_estimators=0)
        longest[kind] = max(longest.get(kind, 0), c.n_estimators)
    sets = [(k, fi) for k in keys for fi in range(folds)]
    train = reduce(DataFrame.unionByName, [
        cache[s].rows.withColumn("rows_id", F.lit(i)) for i, s in enumerate(sets)])
    fits = [(kind, fi) for kind in longest for fi in range(folds)]
    forests = dict(zip(fits, trees.fit_forests(train, [
        (sets.index((_sampling_key(kind), fi)), replace(kind, n_estimators=longest[kind])) for kind, fi in fits])))

    def scored(fi: int, key: tuple) -> DataFrame:
        """One fold's test rows, scored by the candidates with one sampling."""
        rows = encoded(cache[(key, fi)].encoder, splits[fi][1], [KEY, F.col(label).cast("long").alias("label")])
        probabilities = [
            F.struct(F.lit(ci).cast("long").alias("trial_id"), trees.probability(
                forests[(replace(c, n_estimators=0), fi)].first(c.n_estimators), F.col("features")).alias("probability"))
            for ci, c in enumerate(candidates) if _sampling_key(c) == key]
        return (rows.select(KEY, "label", F.explode(F.array(*probabilities)).alias("s"))
                .select("s.trial_id", F.lit(fi).cast("int").alias("fold"), KEY, "label", "s.probability"))

    return reduce(DataFrame.unionByName, [scored(fi, key) for key in keys for fi in range(folds)])


def fold_sizes(features: DataFrame, folds: int = 5, test_size: int = 180) -> DataFrame:
    n = features.count()
    starts = fold_bounds(n, folds, test_size)
    return features.sparkSession.createDataFrame(
        [(i, int(s), int(test_size)) for i, s in enumerate(starts)],
        T.StructType([T.StructField("fold", T.IntegerType()), T.StructField("train_rows", T.LongType()),
                      T.StructField("test_rows", T.LongType())]))


# --- persistence --------------------------------------------------------------

#: Example rows kept with a model.
EXAMPLE_ROWS = 3


def signature(features: DataFrame, inputs: list[str]) -> list[dict]:
    """Input names and Spark types the model expects, with example values: those of
    the first customers of the block that a hold-out split tests."""
    types = dict((f.name, f.dataType.simpleString()) for f in features.schema.fields)
    latest = features.orderBy(F.desc("first_date"), F.desc(KEY)).limit(DEFAULT_TEST_SIZE)
    rows = latest.orderBy("first_date", KEY).limit(EXAMPLE_ROWS).select(*[F.col(c).cast("double") for c in inputs]).collect()
    return [{"name": c, "type": types[c], "examples": [r[c] for r in rows]} for c in inputs]


def save_model(spark: SparkSession, model: ScoringModel, path: str, inputs: list[dict],
               threshold: float, settings: TreeSettings) -> str:
    """Save encoder and trees as a new version under ``path`` and, beside them, the
    signature, threshold and settings (one JSON row written by Spark, so any
    shared file system works).  The metadata is written last, so a version
    is complete once it exists; loading takes the newest complete version."""
    location = versions.new_version_path(path)
    model.encoder.write().save(f"{location}/encoder")
    spark.createDataFrame(pa.Table.from_pandas(model.forest.nodes, preserve_index=False)).write.parquet(
        f"{location}/trees")
    meta = json.dumps({"inputs": inputs, "threshold": threshold, "settings": asdict(settings)})
    spark.createDataFrame([(meta,)], "meta string").coalesce(1).write.text(f"{location}/metadata")
    return location


@dataclass
class SavedModel:
    model: ScoringModel
    inputs: list[dict]
    threshold: float
    settings: TreeSettings
    location: str | None = None

    def examples(self, spark: SparkSession) -> DataFrame:
        """The example rows saved with the model, in its inputs' types."""
        rows = list(zip(*[c["examples"] for c in self.inputs]))
        table = spark.createDataFrame(rows, ", ".join(f"`{c['name']}` double" for c in self.inputs))
        return table.select(*[F.col(f"`{c['name']}`").cast(c["type"]) for c in self.inputs])

    def check_inputs(self, rows: DataFrame) -> None:
        """A missing model input column is an error naming it."""
        missing = [c["name"] for c in self.inputs if c["name"] not in rows.columns]
        if missing:
            raise ValueError(f"input is missing model columns: {', '.join(missing)}")

    def score(self, rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
        """Positive-class probability per row from the inputs chosen by name
        and cast to the saved types; other columns are ignored."""
        self.check_inputs(rows)
        typed = rows.select(*[F.col(c["name"]).cast(c["type"]).alias(c["name"]) for c in self.inputs],
                               *[c for c in (keep or [KEY]) if c not in {i["name"] for i in self.inputs}])
        return positive_probability(self.model, typed, keep=keep)


_MODEL_MARKER = "metadata/_SUCCESS"


def load_model(spark: SparkSession, path: str) -> SavedModel:
    """The newest complete model version saved under ``path``."""
    location = versions.latest_version(spark, path, marker=_MODEL_MARKER)
    if location is None:
        raise FileNotFoundError(f"no saved model under {path}")
    model = ScoringModel(PipelineModel.load(f"{location}/encoder"),
                         trees.Forest(spark.read.parquet(f"{location}/trees").toArrow().to_pandas()))
    meta = json.loads(spark.read.text(f"{location}/metadata").first()[0])
    return SavedModel(model, meta["inputs"], float(meta["threshold"]),
                      replace(TreeSettings(), **meta["settings"]), location)


def model_exists(spark: SparkSession, path: str) -> bool:
    return versions.latest_version(spark, path, marker=_MODEL_MARKER) is not None
