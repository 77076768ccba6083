"""Near-duplicate documents by shingle sets.

Two documents are linked when the Jaccard similarity of their sets of five-word
shingles is at least 0.75.  Candidates come from a multi-index over b-bit MinHash
signatures: the signature is cut into chunks of five values, and a chunk is
looked up with each of its values left out in turn.  If two signatures differ in
at most ``2 * CHUNKS - 1`` values, some chunk has at most one difference, so the
pair is always found.  At similarity 0.75 a pair is missed with a probability of
less than one in a hundred thousand, above it less.  Links are confirmed on the full sets.

Documents that share a key are not paired with each other.  Each joins the group
of the smallest document with that key; inside a group only the links needed to
keep its connected documents together are returned.  Groups of many or long
documents are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage
from rebuy.llm.components import label_links, merge_labels, smallest_connected
from rebuy.llm.texts import WordRows, text_slices
from rebuy.session import shuffle_partitions

SHINGLE_WORDS = 5
#: Links need 100 * |A and B| >= MIN_PERCENT * |A or B|.
MIN_PERCENT = 75
CHUNKS = 12
CHUNK_VALUES = 5
VALUE_BITS = 12
#: A group's documents and shingles in one block.
BLOCK_DOCUMENTS = 1500
BLOCK_SHINGLES = 1_500_000

_DRAWS = np.random.default_rng(7).integers(1, 1 << 63, CHUNKS * CHUNK_VALUES + SHINGLE_WORDS, np.uint64) | np.uint64(1)
_HASH_FACTORS, _WORD_FACTORS = _DRAWS[:-SHINGLE_WORDS], _DRAWS[-SHINGLE_WORDS:]

# Hashing is cheap: only frequent words are worth remembering.
_words = WordRows(lambda words: np.array([xxhash.xxh3_64_intdigest(w) for w in words], np.uint64), np.uint64, most=150_000)


def _mixed(x: np.ndarray) -> np.ndarray:
    return (x ^ (x >> np.uint64(31))) * _WORD_FACTORS[0]


def shingle_sets(texts: list[bytes]) -> list[np.ndarray]:
    """Sorted distinct 64-bit shingle hashes of each text."""
    places = _words.of([t.lower().split() for t in texts])  # of bytes: A-Z and ASCII white space only
    sets = []
    for found in places:
        words = _words.rows.data[found]
        width = min(len(words), SHINGLE_WORDS)
        if not width:
            sets.append(words)
            continue
        n = len(words) - width + 1
        joined = np.full(n, width, np.uint64)
        for i in range(width):
            joined = _mixed(joined + words[i:i + n] * _WORD_FACTORS[i])
        joined.sort()
        sets.append(joined[np.concatenate([[True], joined[1:] != joined[:-1]])])
    return sets


def signature_keys(sets: list[np.ndarray]) -> np.ndarray:
    """Index keys of each non-empty set, one for each chunk and left-out value."""
    joined = np.concatenate(sets)
    starts = np.cumsum([0, *map(len, sets[:-1])])
    values = np.stack([np.minimum.reduceat(joined * factor, starts) for factor in _HASH_FACTORS], axis=1)
    values = (_mixed(values) >> np.uint64(64 - VALUE_BITS)).astype(np.int64)
    keys = []
    for chunk in range(CHUNKS):
        for left_out in range(CHUNK_VALUES):
            key = np.full(len(sets), chunk * CHUNK_VALUES + left_out, np.int64)
            for i in range(CHUNK_VALUES):
                if i != left_out:
                    key = (key << VALUE_BITS) | values[:, chunk * CHUNK_VALUES + i]
            keys.append(key)
    return np.stack(keys, axis=1)


def _signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n_keys = CHUNKS * CHUNK_VALUES
    for batch in batches:
        for rows, texts in text_slices(batch):
            sets = shingle_sets(texts)
            sizes = np.array([len(s) for s in sets], np.int64)
            full = sizes > 0
            keys = signature_keys([s for s in sets if len(s)]) if full.any() else np.zeros((0, n_keys), np.int64)
            offsets = pa.array(np.concatenate([[0], np.cumsum(full * n_keys)]).astype(np.int32))
            marks = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(sizes), pa.array(marks, pa.binary()),
                 pa.ListArray.from_arrays(offsets, pa.array(keys.ravel()))],
                names=["doc_id", "n_shingles", "set_mark", "keys"])


def linked_sets(ids: np.ndarray, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect the same ids as all links between these sets do."""
    n, sizes = len(sets), np.array([len(s) for s in sets])
    if n == 2:
        common = 0
        if 100 * sizes.min() >= MIN_PERCENT * sizes.max():
            both = np.sort(np.concatenate(sets))
            common = np.count_nonzero(both[1:] == both[:-1])
        linked = 100 * common >= MIN_PERCENT * (sizes.sum() - common)
        return (np.array([ids.max()]), np.array([ids.min()])) if linked else (ids[:0], ids[:0])
    joined, owners = np.concatenate(sets), np.repeat(np.arange(n), sizes)
    order = np.argsort(joined, kind="stable")
    _, start, count = np.unique(joined[order], return_index=True, return_counts=True)
    spread = np.empty(len(joined), np.int64)
    spread[order] = np.repeat(np.arange(len(start)), count)
    owners, ends = owners[order], np.cumsum(sizes)

    def near(i: int) -> np.ndarray:
        mine = spread[ends[i] - sizes[i]:ends[i]]
        mine = mine[count[mine] > 1]
        before = np.cumsum(count[mine]) - count[mine]
        holders = owners[np.repeat(start[mine] - before, count[mine]) + np.arange(int(count[mine].sum()))]
        common = np.bincount(holders, minlength=n)
        common[i] = sizes[i]
        return np.flatnonzero(100 * common >= MIN_PERCENT * (sizes + sizes[i] - common))

    # The set that shares most links most others; then only those left need a look.
    hub = int(np.argmax(np.add.reduceat(count[spread], ends - sizes) / sizes))
    labels = np.arange(n)
    linked = near(hub)
    merge_labels(labels, linked)
    left = np.ones(n, bool)
    left[linked] = False
    for i in np.flatnonzero(left):
        merge_labels(labels, near(i))
    return label_links(ids, labels)


def _block_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links inside each pair of blocks; rows of one pair follow each other."""
    held: list[pa.RecordBatch] = []

    def links(rows: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rows if len(rows) == 1 else [pa.Table.from_batches(rows).combine_chunks().to_batches()[0]] if rows else []:
            ids, sets = batch.column("doc_id").to_numpy(), [s for _, texts in text_slices(batch) for s in shingle_sets(texts)]
            pairs = np.stack([batch.column(c).to_numpy() for c in ("head", "low", "high")])
            starts = np.flatnonzero(np.concatenate([[True], (pairs[:, 1:] != pairs[:, :-1]).any(axis=0)]))
            found = [linked_sets(ids[i:j], sets[i:j]) for i, j in zip(starts, [*starts[1:], len(ids)])]
            a, b = (np.concatenate(x) for x in zip(*found))
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    for batch in batches:
        for part, _ in text_slices(batch):
            pairs = np.stack([part.column(c).to_numpy() for c in ("head", "low", "high")])
            last = int(np.flatnonzero((pairs != pairs[:, -1:]).any(axis=0)).max(initial=-1)) + 1
            new = held and any(held[-1].column(c)[-1].as_py() != x for c, x in zip(("head", "low", "high"), pairs[:, 0].tolist()))
            if new:
                yield from links(held)
                held = []
            if last:
                yield from links([*held, part.slice(0, last)])
                held = []
            held.append(part.slice(last))
    yield from links(held)


def near_copy_groups(documents: DataFrame) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for each row of
    ``documents(doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, and
    ``kept`` marks that document.  Texts without words, and nulls, have no
    shingles and no links; texts of fewer than five words have one shingle.
    Other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    signed = storage.written(
        texts.mapInArrow(_signatures, "doc_id long, n_shingles long, set_mark binary, keys array<long>"), "signatures")

    full = signed.where("n_shingles > 0")
    firsts = full.groupBy("set_mark").agg(F.min("doc_id").alias("first_id"))
    copies = full.select("doc_id", "set_mark").join(firsts, "set_mark").select(
        F.col("doc_id").alias("a"), F.col("first_id").alias("b"))
    different = full.join(firsts, [full.set_mark == firsts.set_mark, full.doc_id == firsts.first_id], "left_semi")

    keyed = different.select("doc_id", "n_shingles", F.explode("keys").alias("key"))
    heads = (keyed.groupBy("key").agg(F.min("doc_id").alias("head"), F.max("doc_id").alias("last"))
             .where("head < last").select("key", "head"))
    members = storage.written(keyed.join(heads, "key").select("head", "doc_id", "n_shingles").distinct(), "members")
    blocks = members.groupBy("head").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_DOCUMENTS, F.sum("n_shingles") / BLOCK_SHINGLES)).alias("blocks"),
        F.count("*").alias("n"), F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    # Two sets of too different sizes cannot be similar.
    blocks = blocks.where((F.col("n") > 2) | (100 * F.col("least") >= MIN_PERCENT * F.col("most"))).select("head", "blocks")
    block = F.pmod(F.xxhash64("doc_id"), F.col("blocks"))
    placed = (members.join(blocks, "head")
              .select("head", "doc_id", block.alias("own"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("other"))
              .select("head", "doc_id", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")))
    links = (texts.join(placed.hint("merge"), "doc_id").repartition(shuffle_partitions(documents.sparkSession), "head", "low", "high")
             .sortWithinPartitions("head", "low", "high").mapInArrow(_block_links, "a long, b long"))

    found = smallest_connected(copies.unionByName(links))
    component = F.coalesce("component", "doc_id")
    return (signed.select("doc_id", "n_shingles").join(found, F.col("doc_id") == F.col("node"), "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")))


def find_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Near-copy groups of the whole corpus."""
    return near_copy_groups(storage.read(spark, folder, "documents"))
