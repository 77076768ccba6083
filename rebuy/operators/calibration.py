"""Turning skewed scores into true rates by isotonic regression.

The curve is the non-decreasing function of the score with the least summed squared
difference from the labels.  Neighbouring scores that would fall are pooled; the order
of pooling does not matter, so scores are pooled inside range partitions first and
what remains of each group is pooled across them.  A curve has far fewer steps than
there are scores, as each has a rate of its own.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.scan import global_positions, running_totals
from rebuy.session import shuffle_partitions

_STEP = ["low", "high", "rows", "positives"]


def _pool(steps: list[list], step: list) -> None:
    """Add the next step and pool it with those before while the rate would not rise."""
    steps.append(step)
    while len(steps) > 1 and steps[-2][3] * steps[-1][2] >= steps[-1][3] * steps[-2][2]:
        _, high, rows, positives = steps.pop()
        last = steps[-1]
        last[1], last[2], last[3] = high, last[2] + rows, last[3] + positives


def _pool_in_order(group: str):
    """Pools rows that come sorted by group and score."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, steps = None, []

        def finished() -> pd.DataFrame:
            out = pd.DataFrame(steps, columns=_STEP)
            out.insert(0, group, current)
            return out

        for frame in frames:
            for key, *step in frame[[group, *_STEP]].itertuples(index=False, name=None):
                if key != current:
                    if steps:
                        yield finished()
                    current, steps = key, []
                _pool(steps, step)
        if steps:
            yield finished()
    return run


def isotonic_curve(scored: DataFrame, group: str = "trial_id", score: str = "probability", label: str = "label") -> DataFrame:
    """The steps of each group's curve: ``low`` and ``high`` (its least and largest
    score), ``rows``, ``positives``, the ``rate`` between them and its place ``step``."""
    counts = scored.groupBy(group, F.col(score).cast("double").alias("low")).agg(
        F.count("*").alias("rows"), F.count_if(F.col(label) == 1).alias("positives")).select(group, "low", F.col("low").alias("high"), "rows", "positives")
    schema = f"{group} {dict(scored.dtypes)[group]}, low double, high double, rows long, positives long"
    ranges = counts.repartitionByRange(shuffle_partitions(scored.sparkSession), group, "low").sortWithinPartitions(group, "low")
    pooled = ranges.mapInPandas(_pool_in_order(group), schema)
    steps = pooled.repartition(group).sortWithinPartitions(group, "low").mapInPandas(_pool_in_order(group), schema)
    return global_positions(steps, ["low"], name="step", keys=[group]).withColumn("rate", F.col("positives") / F.col("rows"))


def calibrate(scored: DataFrame, curve: DataFrame, group: str = "trial_id", score: str = "probability",
              keep: Sequence[str] = ("CustomerID", "label")) -> DataFrame:
    """``scored`` with ``calibrated``: the curve's rate at the score, a straight line
    between the scores of two steps, the nearest step's rate beyond all of them, and
    null for groups without a curve.

    Each distinct score finds its step by a running count of the steps up to it.
    """
    points = scored.select(group, F.col(score).cast("double").alias("low"), F.lit(0).alias("begins")).distinct()
    marks = points.unionByName(curve.select(group, "low", F.lit(1).alias("begins")))
    counted = running_totals(marks, [group], ["low", "begins"], {"step": F.col("begins").cast("long")}, descending=[False, True])
    at = F.greatest(F.col("step") - 1, F.lit(0)).alias("step")
    placed = counted.where("begins = 0").select(group, F.col("low").alias("_score"), at)
    here = curve.select(group, "step", F.col("low").alias("_low"), F.col("high").alias("_high"), F.col("rate").alias("_rate"))
    following = curve.select(group, (F.col("step") - 1).alias("step"), F.col("low").alias("_next"), F.col("rate").alias("_next_rate"))
    found = placed.join(here, [group, "step"], "left").join(following, [group, "step"], "left")
    way = (F.col("_score") - F.col("_high")) / (F.col("_next") - F.col("_high"))
    between = F.col("_rate") + way * (F.col("_next_rate") - F.col("_rate"))
    rate = F.when((F.col("_score") > F.col("_high")) & F.col("_next").isNotNull(), F.least(between, "_next_rate")).otherwise(F.col("_rate"))
    return (scored.withColumn("_score", F.col(score).cast("double")).join(found.select(group, "_score", rate.alias("calibrated")), [group, "_score"])
            .select(group, *keep, score, "calibrated"))


def calibrate_last_fold(scored: DataFrame, last_fold: int = 4) -> DataFrame:
    """Each trial's last fold, calibrated on its earlier ones."""
    curve = isotonic_curve(scored.where(F.col("fold") < last_fold))
    return calibrate(scored.where(F.col("fold") == last_fold), curve)
