"""Encoding customers into the model's numeric space.

The seven numeric inputs are standardised with the mean and *population*
deviation of their non-null values (MLlib's ``StandardScaler`` uses the
sample deviation, so it is not used); a deviation of 0 divides by 1.  The
country flags follow as 1.0 / 0.0 in sorted column-name order.

Fitting is one aggregate (two numbers per column reach the driver), and the
fitted scaling is a ``SQLTransformer`` with the constants written into its
statement, so it runs JVM-side and saves and loads with a ``PipelineModel``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import SQLTransformer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rebuy.operators.customers import NUMERIC_FEATURES

COUNTRY_PREFIX = "country_"


def columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """(numeric, boolean) column names of ``df`` from its schema, in order;
    other columns (keys, dates, text) are in neither."""
    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
    flags = [f.name for f in df.schema.fields if isinstance(f.dataType, T.BooleanType)]
    return numeric, flags


def country_columns(df: DataFrame) -> list[str]:
    """The country flag columns of a feature table, in sorted name order."""
    return sorted(c for c in df.columns if c.startswith(COUNTRY_PREFIX))


def fit_moments(df: DataFrame, columns: Sequence[str] = NUMERIC_FEATURES) -> dict[str, tuple[float, float]]:
    """Mean and population deviation (0 replaced by 1) of each column's
    non-null values, from one aggregate."""
    row = df.agg(*[e for c in columns for e in (
        F.avg(F.col(c).cast("double")).alias(f"m_{c}"),
        F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}"))]).first()
    moments = {}
    for c in columns:
        mean = row[f"m_{c}"] if row[f"m_{c}"] is not None else 0.0
        std = row[f"s_{c}"]
        moments[c] = (float(mean), float(std) if std else 1.0)
    return moments


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def scaling_statement(moments: dict[str, tuple[float, float]], suffix: str = "",
                      keep_nulls: bool = True) -> str:
    """SQL that replaces each column by its standardised value (nulls kept,
    or set to 0 - the mean - when ``keep_nulls`` is false)."""
    parts = []
    for c, (mean, std) in moments.items():
        expr = f"(CAST({_quote(c)} AS DOUBLE) - {mean!r}) / {std!r}"
        if not keep_nulls:
            expr = f"coalesce({expr}, 0.0D)"
        parts.append(f"{expr} AS {_quote(c + suffix)}")
    return "SELECT *, " + ", ".join(parts) + " FROM __THIS__"


def standardize(df: DataFrame, moments: dict[str, tuple[float, float]] | None = None,
                columns: Sequence[str] = NUMERIC_FEATURES) -> DataFrame:
    """Standardise ``columns`` in place, fitting on ``df`` unless moments are
    given."""
    moments = moments or fit_moments(df, columns)
    out = df
    for c, (mean, std) in moments.items():
        out = out.withColumn(c, (F.col(c).cast("double") - F.lit(mean)) / F.lit(std))
    return out


def scaler(moments: dict[str, tuple[float, float]], keep_nulls: bool = False) -> SQLTransformer:
    """A saveable pipeline stage adding ``<column>_scaled`` columns."""
    return SQLTransformer(statement=scaling_statement(moments, suffix="_scaled", keep_nulls=keep_nulls))


def feature_array(df: DataFrame, countries: Sequence[str], numeric: Sequence[str] = NUMERIC_FEATURES) -> Column:
    """The encoded vector as ``array<double>``: scaled numbers (already
    standardised columns), then flags as 1.0 / 0.0."""
    return F.array(*[F.col(c).cast("double") for c in numeric],
                   *[F.when(F.col(c), F.lit(1.0)).otherwise(F.lit(0.0)) for c in countries])


def encode_features(df: DataFrame, moments: dict[str, tuple[float, float]] | None = None,
                    key: str = "CustomerID", extra: Sequence[Column | str] = ()) -> DataFrame:
    """Key (plus ``extra`` columns) and ``features``: seven standardised
    numbers then the country flags; null numbers stay null."""
    scaled = standardize(df, moments)
    return scaled.select(key, *extra, feature_array(scaled, country_columns(df)).alias("features"))



def encoded_customers(features: DataFrame, label: str = "did_repurchase_7d") -> DataFrame:
    """Model-input rows of a feature table: key, 0/1 label and the encoded
    vector, standardised over all its rows."""
    return encode_features(features, extra=[F.col(label).cast("long").alias("label")])
