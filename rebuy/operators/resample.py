"""Rebalancing classes: SMOTE oversampling and Tomek-link cleaning.

SMOTE (Chawla et al., 2002) adds ``majority - minority`` synthetic rows of
the rarer class.  Each synthetic row s picks a parent minority row, one of
its k nearest minority neighbours and a gap ``u`` in [0, 1) from hashes of
(seed, s), so the draws are reproducible whatever the partitioning, and
becomes ``x + u * (n - x)`` coordinate-wise.  The draws are a ``range``
joined to the numbered minority rows and to the neighbour table; nothing is
collected but the two class counts.

Tomek cleaning (Tomek, 1976) then drops both rows of every opposite-class
pair that are each other's nearest neighbour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rebuy.operators.neighbors import KEY, VEC, minority_label, nearest_neighbors, tomek_links
from rebuy.operators.scan import global_positions
from rebuy.session import materialize

_UNIT = float(2 ** 53)


def _uniform(seed: int, index, salt: str):
    """A reproducible uniform draw in [0, 1) from (seed, index, salt)."""
    h = F.xxhash64(F.lit(seed), index, F.lit(salt))
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_UNIT)


def smote(encoded: DataFrame, k: int = 5, seed: int = 42, label: str = "label",
          neighbors: DataFrame | None = None, keep_draw: bool = False) -> DataFrame:
    """All original rows (``synthetic`` false) plus synthetic minority rows
    (``synthetic`` true, ``CustomerID`` null) until both classes are equal.

    Fewer than ``k + 1`` minority rows is an error.  ``keep_draw`` adds ``draw``, which
    tells synthetic rows apart."""
    rows = _oversample(encoded, k, seed, label, neighbors)
    return rows if keep_draw else rows.drop("draw")


def _oversample(encoded: DataFrame, k: int, seed: int, label: str,
                neighbors: DataFrame | None) -> DataFrame:
    """SMOTE rows with ``draw``, the synthetic row's draw index (null for
    original rows)."""
    spark = encoded.sparkSession
    rows = encoded.select(KEY, F.col(label).cast("long").alias("label"), VEC)
    minority_value = minority_label(rows)
    counts = rows.agg(F.count_if(F.col("label") == minority_value).alias("m"),
                      F.count_if(F.col("label") != minority_value).alias("M")).first()
    n_min, n_maj = counts["m"], counts["M"]
    originals = rows.withColumn("synthetic", F.lit(False)).withColumn("draw", F.lit(None).cast("long"))
    if n_min < k + 1:
        raise ValueError(f"SMOTE needs at least {k + 1} minority rows, found {n_min}")
    need = n_maj - n_min
    if need <= 0:
        return originals
    minority = rows.where(F.col("label") == minority_value)
    numbered = global_positions(minority.select(KEY, VEC), [KEY], name="parent")
    nbrs = neighbors if neighbors is not None else nearest_neighbors(minority, minority, k=k)
    draws = spark.range(need).select(
        F.col("id").alias("s"),
        F.floor(_uniform(seed, F.col("id"), "parent") * n_min).cast("long").alias("parent"),
        (F.floor(_uniform(seed, F.col("id"), "neighbor") * k) + 1).cast("int").alias("rank"),
        _uniform(seed, F.col("id"), "gap").alias("u"))
    parents = draws.join(numbered.select("parent", F.col(KEY).alias("_pid"), F.col(VEC).alias("_x")),
                         "parent")
    with_nb = parents.join(nbrs.select(F.col(KEY).alias("_pid"), "rank", "neighbor_id"),
                           ["_pid", "rank"])
    with_vec = with_nb.join(minority.select(F.col(KEY).alias("neighbor_id"), F.col(VEC).alias("_n")),
                            "neighbor_id")
    synthetic = with_vec.select(
        F.lit(None).cast("string").alias(KEY), F.lit(minority_value).cast("long").alias("label"),
        F.zip_with("_x", "_n", lambda a, b: a + F.col("u") * (b - a)).alias(VEC),
        F.lit(True).alias("synthetic"), F.col("s").alias("draw"))
    return originals.unionByName(synthetic)


def smote_tomek(encoded: DataFrame, k: int = 5, seed: int = 42, label: str = "label",
                keep_draw: bool = False) -> DataFrame:
    """SMOTE, then remove both rows of every Tomek link of the result."""
    resampled = materialize(_oversample(encoded, k, seed, label, None))
    keyed = resampled.withColumn(
        "_row", F.coalesce(F.col(KEY), F.concat(F.lit("~synthetic:"), F.col("draw").cast("string"))))
    links = tomek_links(keyed.select(F.col("_row").alias(KEY), "label", VEC))
    ends = links.select(F.col("id_a").alias("_row")).unionByName(links.select(F.col("id_b").alias("_row")))
    kept = keyed.join(ends, "_row", "left_anti").drop("_row")
    return kept if keep_draw else kept.drop("draw")
