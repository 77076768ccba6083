"""Near-duplicate embeddings by an inverted multi-index.

Each half of a vector has a codebook of its own, and the pairs of codes form a
grid of cells.  A vector visits the cells that can hold a close enough vector: for
each half, a cell is at least as far away as the plane between its code and the
nearest one, and the squared distances of both halves add up.  Cells beyond the
link distance are left out, so no link is missed whatever the codebooks are, and
every visited vector is compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage
from rebuy.llm.components import label_links, merge_labels, smallest_connected

MIN_COSINE = 0.98
#: Vectors that codebooks are fitted on, at most about this many.
FIT_VECTORS = 5000
#: Vectors of a label in a cell, on average, that the codebook size aims at.
CELL_VECTORS = 300
#: Vectors of a cell in one block; each pair of blocks is compared in one task.
BLOCK_VECTORS = 2000
_ROUNDS = 8


def unit_vectors(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Places and unit vectors, in double precision, of the usable vectors in a
    column of vectors of one length."""
    rows = np.array(column.to_pylist(), float).reshape(len(column), -1)  # null components become NaN
    with np.errstate(all="ignore"):
        largest = np.abs(rows).max(axis=1, initial=0)
        good = np.flatnonzero(np.isfinite(rows).all(axis=1) & (largest > 0))
        rows = rows[good] / largest[good, None]
    return good, rows / np.sqrt((rows ** 2).sum(axis=1, keepdims=True))


def fit_codes(vectors: np.ndarray, size: int) -> np.ndarray:
    """Codebook of at most ``size`` codes by k-means, from evenly spread starts."""
    codes = np.unique(vectors[np.linspace(0, len(vectors) - 1, size).astype(int)], axis=0)
    for _ in range(_ROUNDS):
        nearest = np.argmin(((vectors[:, None] - codes) ** 2).sum(axis=2), axis=1)
        codes = np.unique([vectors[nearest == i].mean(axis=0) for i in np.unique(nearest)], axis=0)
    return codes


def plane_distances(vectors: np.ndarray, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest code of each vector, and how far away each code's region is at
    least, squared."""
    squares = ((vectors[:, None] - codes) ** 2).sum(axis=2)
    nearest = np.argmin(squares, axis=1)
    between = np.sqrt(((codes[:, None] - codes) ** 2).sum(axis=2))[nearest]
    gap = squares - squares[np.arange(len(vectors)), nearest][:, None]
    return nearest, np.where(between > 0, gap / (2 * np.where(between > 0, between, 1)), 0) ** 2


def _compare(group: pa.Table) -> pa.Table:
    ids = group.column("vec_id").to_numpy()
    _, vectors = unit_vectors(group.column("embedding").combine_chunks())
    asks = group.column("asks").to_numpy(zero_copy_only=False).astype(bool)
    left, right = np.flatnonzero(asks), np.flatnonzero(~asks)
    labels, counts = np.arange(len(ids)), np.zeros(len(left), np.int64)
    for i, ask in enumerate(left):
        near = right[vectors[right] @ vectors[ask] >= MIN_COSINE]
        near = near[ids[near] != ids[ask]]
        counts[i] = len(near)
        if len(near):
            merge_labels(labels, np.append(near, ask))
    a, b = label_links(ids, labels)
    return pa.table({"a": np.concatenate([ids[left], a]), "b": np.concatenate([ids[left], b]),
                     "n": np.concatenate([counts, np.zeros(len(a), np.int64)])})


def near_vector_groups(vectors: DataFrame) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for each row of
    ``vectors(vec_id, embedding, label)``.

    Vectors with equal, non-null labels and a cosine of at least 0.98 are linked.
    Null, zero and non-finite vectors, and those with null components, have no
    links; vectors of different lengths are never linked.  ``component_id`` is the
    smallest ``vec_id`` reachable over links.  Other columns are ignored.
    """
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "label", F.col("embedding").cast("array<double>").alias("embedding"))
    usable = rows.where("label is not null and size(embedding) > 0").where(
        F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists("embedding", lambda x: x != 0)).withColumn("width", F.size("embedding"))
    links = None
    # Vectors of a table have one length, or a few.
    for width, n, labels in usable.groupBy("width").agg(F.count("*"), F.approx_count_distinct("label")).collect():
        found = _links(usable.where(F.col("width") == width), width, n, labels)
        links = links.unionByName(found) if links else found
    if links is None:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))
    links = storage.written(links, "vector-links")
    counts = links.groupBy(F.col("a").alias("vec_id")).agg(F.sum("n").alias("n_links"))
    joined = smallest_connected(links.select("a", "b")).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return rows.select("vec_id").join(counts, "vec_id", "left").join(joined, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"), component.alias("component_id"),
        (component == F.col("vec_id")).alias("kept"))


def _links(vectors: DataFrame, width: int, n: int, labels: int) -> DataFrame:
    """``a, b, n``: links that keep connected vectors together, and the number of
    links found for ``a``."""
    half = max(1, width // 2)
    steps = 1 << 30
    draw = F.pmod(F.xxhash64("vec_id"), F.lit(steps)) * max(1.0, n / FIT_VECTORS) < steps
    sample = vectors.where(draw).select("embedding").toArrow().column("embedding").combine_chunks()
    _, fitted = unit_vectors(sample)
    size = int(np.clip(round((n / max(labels, 1) / CELL_VECTORS) ** 0.5), 1, max(len(fitted), 1)))
    books = [fit_codes(part, size) if len(fitted) else np.zeros((1, part.shape[1])) for part in (fitted[:, :half], fitted[:, half:])]
    reach = 2 - 2 * MIN_COSINE + 1e-9

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), 1000):
                batch = whole.slice(at, 1000)
                _, unit = unit_vectors(batch.column("embedding"))
                (first, far1), (second, far2) = (plane_distances(part, book) for part, book in zip((unit[:, :half], unit[:, half:]), books))
                near = far1[:, :, None] + far2[:, None, :] <= reach
                cells = [np.flatnonzero(x).tolist() for x in near.reshape(len(unit), -1)]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("vec_id", "label", "embedding")), pa.array(first * len(books[1]) + second, pa.int64()),
                     pa.array(cells, pa.list_(pa.int64()))], names=["vec_id", "label", "embedding", "cell", "visits"])

    label = vectors.schema["label"].dataType.simpleString()
    placed = storage.written(vectors.select("vec_id", "label", "embedding").mapInArrow(
        place, f"vec_id long, label {label}, embedding array<double>, cell long, visits array<long>"), "cells")
    visits = placed.select("vec_id", "label", F.explode("visits").alias("cell"))
    parts = lambda rows, name: rows.groupBy("label", "cell").agg(F.ceil(F.count("*") / BLOCK_VECTORS).alias(name))
    blocks = parts(placed, "held").join(parts(visits, "asked"), ["label", "cell"])
    own = lambda count: F.pmod(F.xxhash64("vec_id"), F.col(count))
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    held = (placed.select("vec_id", "label", "cell", "embedding").join(blocks, ["label", "cell"])
            .select("vec_id", "label", "cell", "embedding", F.lit(False).alias("asks"), own("held").alias("x"), every("asked").alias("y")))
    asking = (placed.select("vec_id", "label", "embedding", F.explode("visits").alias("cell")).join(blocks, ["label", "cell"])
              .select("vec_id", "label", "cell", "embedding", F.lit(True).alias("asks"), every("held").alias("x"), own("asked").alias("y")))
    return held.unionByName(asking).groupBy("label", "cell", "x", "y").applyInArrow(_compare, "a long, b long, n long")


def find_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return near_vector_groups(storage.read(spark, folder, "embeddings"))
