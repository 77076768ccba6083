"""Bounded samples of labelled rows, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_STEPS = 1 << 30


def labelled_sample(rows: DataFrame, label: str, key: str, per_label: int) -> DataFrame:
    """About ``per_label`` rows of each label, or all of them where there are
    fewer, with ``weight``: the number of rows that each stands for.

    Rows are chosen by a hash of ``key``, so a repeated run takes the same ones.
    Labels are few: one row for each is broadcast.
    """
    shares = rows.groupBy(label).agg(F.greatest(F.count("*") / per_label, F.lit(1.0)).alias("weight"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(_STEPS))
    return rows.join(F.broadcast(shares), label).where(draw * F.col("weight") < _STEPS)
