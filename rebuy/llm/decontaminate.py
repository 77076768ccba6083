"""Benchmark passages inside documents, found with DataFrame operations only.

Each benchmark item is cut into windows of ten consecutive words; a document
contains a window when all its words follow each other there.  Containment needs
every word of the window, so one word is enough as its join prefix: the rarest
one, counted over all documents.  Each place of that word in a document, less its
position in the window, is a possible start; the start must leave room for the
window, and the words there must equal it.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage

WINDOW_WORDS = 10
#: Windows looked for in one pass over the documents: the bound of what is
#: broadcast.  A larger benchmark takes further passes.
BLOCK_WINDOWS = 20_000
#: Words of a window, rarest in the benchmark, that are counted in the documents.
COUNTED_WORDS = 3

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def edged_words(text: Column) -> Column:
    """Words of digits, letters and characters beyond ASCII, as written, with an
    empty string before and after them."""
    return F.split(F.concat(F.lit(" "), F.coalesce(text.cast("string"), F.lit("")), F.lit(" ")), _BETWEEN_WORDS)


def joined_words(words: Column) -> Column:
    """Words as one string with A-Z lowered, by which windows are compared."""
    return F.translate(F.array_join(words, " "), _UPPER, _LOWER)


def item_windows(benchmark: DataFrame) -> DataFrame:
    """``window, n, item_ids``: each distinct window as a string, its number of
    words and the items that hold it."""
    words = F.slice("split", 2, F.size("split") - 2)
    items = (benchmark.select(F.col("item_id").cast("string").alias("item_id"), edged_words(F.col("text")).alias("split"))
             .select("item_id", words.alias("words")).where(F.size("words") > 0))
    starts = F.explode(F.sequence(F.lit(1), F.greatest(F.size("words") - (WINDOW_WORDS - 1), F.lit(1))))
    return (items.select("item_id", "words", starts.alias("start"))
            .select("item_id", joined_words(F.slice("words", F.col("start"), WINDOW_WORDS)).alias("window"))
            .groupBy("window").agg(F.collect_set("item_id").alias("item_ids"))
            .select("window", F.size(F.split("window", " ")).alias("n"), "item_ids"))


def _listed(words: DataFrame) -> list[str]:
    """The words of a part of the benchmark, to be looked up in each task."""
    return [row.word for row in words.select("word").distinct().toLocalIterator()]


def _prefixes(windows: DataFrame, document_words: DataFrame) -> DataFrame:
    """Adds to each window its rarest ``word`` and the word's ``place`` in it."""
    placed = windows.select("window", F.posexplode(F.split("window", " ")).alias("place", "word"))
    placed = placed.withColumn("word", F.lower("word"))
    known = placed.join(placed.groupBy("word").agg(F.count("*").alias("known")), "word")
    rare = known.groupBy("window").agg(F.array_sort(F.collect_set(F.struct("known", "word", "place"))).alias("rare"))
    rare = rare.select("window", F.inline(F.slice("rare", 1, COUNTED_WORDS)))
    counted = _listed(rare)
    uses = (document_words.select(F.explode(F.filter("split", lambda x: F.lower(x).isin(counted))).alias("word"))
            .groupBy(F.lower("word").alias("word")).agg(F.count("*").alias("uses")))
    rarest = F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "word", "place"))
    chosen = rare.join(uses, "word", "left").groupBy("window").agg(rarest.alias("rarest"))
    return windows.join(chosen, "window").select("window", "n", "item_ids", "rarest.word", "rarest.place")


def _word_count() -> Column:
    return (F.size("split") - 2).cast("long")


def _marked(document_words: DataFrame, wanted: list[str]) -> DataFrame:
    """``doc_id, n_words, marks``: where a wanted word stands, with the words
    around it that a window could cover and how many of them come before."""
    reach = WINDOW_WORDS - 1
    places = F.array_compact(F.transform("split", lambda x, i: F.when(F.lower(x).isin(wanted), i)))

    def mark(at: Column) -> Column:
        before = F.least(at, F.lit(reach))
        return F.struct(at.alias("at"), before.alias("before"),
                        F.slice("split", at - before + 1, before + WINDOW_WORDS).alias("around"))

    return document_words.select("doc_id", _word_count().alias("n_words"), F.transform(places, mark).alias("marks"))


def _blocks(windows: DataFrame) -> Iterator[DataFrame]:
    """The windows in parts of about ``BLOCK_WINDOWS``, by hash."""
    blocks = -(-windows.count() // BLOCK_WINDOWS)
    for block in range(blocks):
        yield windows.where(F.pmod(F.xxhash64("window"), F.lit(blocks)) == block)


def contaminated_documents(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document repeats the benchmark.

    Returns for each row of ``documents(doc_id, text)``: ``n_words``, ``n_hit``
    (words inside a window), ``item_ids`` (items whose windows occur, sorted as
    text) and ``contaminated``.  An item of fewer than ten words is one window;
    items and documents without words, and nulls, match nothing; repeated items
    count under each id.  Other columns are ignored.
    """
    words = documents.select("doc_id", edged_words(F.col("text")).alias("split"))
    windows = storage.written(item_windows(benchmark), "windows")
    sizes, hits = None, None
    for block in _blocks(windows):
        prefixes = storage.written(_prefixes(block, words), "prefixes")
        marked = storage.written(_marked(words, _listed(prefixes)), "marked")
        start = F.col("at") - F.col("place")
        found = (marked.select("doc_id", F.inline("marks")).withColumn("word", F.lower(F.get("around", "before")))
                 .join(F.broadcast(prefixes), "word").where("before >= place")
                 .where(joined_words(F.slice("around", F.col("before") - F.col("place") + 1, F.col("n"))) == F.col("window"))
                 .select("doc_id", start.alias("start"), F.col("n").alias("length"), "item_ids"))
        sizes = sizes or marked.select("doc_id", "n_words")
        hits = hits.unionByName(found) if hits else found
    if sizes is None:
        return words.select("doc_id", _word_count().alias("n_words"), F.lit(0).cast("long").alias("n_hit"),
                            F.array().cast("array<string>").alias("item_ids"), F.lit(False).alias("contaminated"))
    # Overlapping windows count a word once: each adds what lies beyond the ends before it.
    spans = F.array_sort(F.collect_set(F.struct("start", "length")))
    beyond = F.aggregate(
        "spans", F.struct(F.lit(0).alias("hit"), F.lit(0).alias("end")),
        lambda sofar, x: F.struct(
            (sofar.hit + F.greatest(x.start + x.length - F.greatest(x.start, sofar.end), F.lit(0))).alias("hit"),
            F.greatest(sofar.end, x.start + x.length).alias("end")))
    per_document = (hits.groupBy("doc_id")
                    .agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("item_ids")))).alias("item_ids"))
                    .select("doc_id", beyond.hit.cast("long").alias("n_hit"), "item_ids"))
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return sizes.join(per_document, "doc_id", "left").select(
        "doc_id", "n_words", n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"), (n_hit > 0).alias("contaminated"))


def find_benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark overlap of the whole corpus, with a digest of the items."""
    found = contaminated_documents(storage.read(spark, folder, "documents"), storage.read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), "contaminated")
