"""Mixing the sources of a corpus to target weights, by weighted fair queueing.

Documents of a source wait in a queue in random order.  Each is given a virtual
finish time: the words of its source up to and including it, divided by the words
that the source is to give.  All sources then finish their share at time 1, and the
mix is every document before the time at which the total budget is used up.  A
source that is to give more than it has passes its queue again, in the same order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm import storage

#: Weights of the sources in the order of their names, from the first one again at the end.
WEIGHTS = (5, 2, 1)
#: Words of the mix, as a share of all words.
BUDGET_SHARE = 1.5
#: Times that a document may be taken at most.
MAX_REPEATS = 2
#: Documents of a source that one task puts in order, on average.
BLOCK_ROWS = 10_000
#: Steps of virtual time, at least, in which the end of the budget is looked for.
TIME_STEPS = 1000


def word_count(text: str | Column) -> Column:
    """Runs of characters that are no ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_weights(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS) -> DataFrame:
    """``weight`` for each row of ``sources(source)``, dealt in the order of the
    names' code points with null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.pmod(place, F.lit(len(weights))) + 1))


def source_targets(sources: DataFrame, budget_share: float = BUDGET_SHARE, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``target`` words for each row of ``sources(source, source_size, weight)``.

    The sources share the budget by weight; what a source cannot give within
    ``max_repeats`` passes is shared by the others in the same way.  So all sources
    give the same number of words for each unit of weight, but for those that end
    before: with the sources in the order in which they end, that level is the
    highest one found.  One row for each source is sorted in one task.
    """
    everything = Window.partitionBy()
    limit = F.when(F.col("weight") > 0, F.col("source_size") * F.lit(float(max_repeats))).otherwise(0.0)
    ends = Window.orderBy(F.try_divide(limit, "weight"), F.col("source").asc_nulls_last())
    before = F.coalesce(F.sum(limit).over(ends.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    waiting = F.sum("weight").over(ends.rowsBetween(0, Window.unboundedFollowing))
    return (sources.withColumn("budget", F.sum("source_size").over(everything) * F.lit(budget_share))
            .withColumn("level", F.try_divide(F.col("budget") - before, waiting))
            .withColumn("target", F.least(limit, F.max("level").over(everything) * F.col("weight")))
            .drop("budget", "level"))


def _queued(docs: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Adds its source's values to each document, and ``ahead``: the words of the
    source up to and including the document.

    A source of any size is cut into blocks by a random number, which also orders
    the documents inside; sums of the blocks before are added.
    """
    named = sources.withColumnRenamed("source", "_source")
    draws = docs.join(named, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn(
        "block", F.pmod(F.xxhash64("draw", F.lit(seed)), F.ceil(F.col("source_rows") / BLOCK_ROWS)))
    blocks = draws.groupBy("place", "block").agg(F.sum("size").alias("words"))
    earlier = Window.partitionBy("place").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("place", "block", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("offset"))
    inside = Window.partitionBy("place", "block").orderBy(F.xxhash64("draw", F.lit(seed + 1)), "draw", "doc_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return (draws.withColumn("inside", F.sum("size").over(inside)).join(blocks, ["place", "block"])
            .withColumn("ahead", F.col("inside") + F.col("offset")))


def _finish_times(max_repeats: int) -> Column:
    """Virtual finish times of a document's copies, one for each pass."""
    return F.array(*[(F.lit(i) * F.col("source_size") + F.col("ahead")) / F.col("target") for i in range(max_repeats)])


def _end_of_budget(queued: DataFrame, budget: float, max_repeats: int) -> float:
    """The last finish time up to which all copies together keep within the budget.

    Words are summed by steps of virtual time first; only the copies of the step in
    which the budget ends are put in order.
    """
    count = max(TIME_STEPS, queued.count() // BLOCK_ROWS)
    copies = queued.where("size > 0 and target > 0").select("size", F.explode(_finish_times(max_repeats)).alias("finish"))
    copies = copies.withColumn("step", F.floor(F.least(F.col("finish"), F.lit(2.0)) * count))
    room = budget * (1 + 1e-12)  # targets are rounded
    up_to = lambda column: Window.orderBy(column).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = copies.groupBy("step").agg(F.sum("size").alias("words"), F.max("finish").alias("finish"))
    steps = steps.withColumn("total", F.sum("words").over(up_to("step")))
    whole = steps.where(F.col("total") <= room).agg(F.max("finish"), F.max("total")).first()
    finish, total = whole[0] or 0.0, whole[1] or 0
    following = steps.where(F.col("total") > room).agg(F.min("step")).first()[0]
    times = copies.where(F.col("step") == following).groupBy("finish").agg(F.sum("size").alias("words"))
    times = times.withColumn("total", F.sum("words").over(up_to("finish")) + total)
    return max(finish, times.where(F.col("total") <= room).agg(F.max("finish")).first()[0] or 0.0)


def mix_documents(docs: DataFrame, weights: DataFrame | None = None, budget_share: float = BUDGET_SHARE,
                  max_repeats: int = MAX_REPEATS, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs(doc_id, source, text)``.

    Returns ``doc_id, source, size, source_size, target, repeats, finish``: the words
    of the document and of its source, the words wanted from the source, the number
    of copies taken and the virtual time of the first one.  ``weights(source,
    weight)`` gives the sources' shares, above 0; by default ``source_weights`` deals
    them.  A source missing there gives nothing.

    Null is a source like others.  Null and empty texts have no words and are never
    taken.  Repeated rows are documents of their own; rows that are equal in
    ``doc_id`` and text take turns in any order.  An empty table gives an empty
    result.  Other columns are ignored.  A rerun takes the same documents.
    """
    sized = storage.written(docs.select("doc_id", "source", word_count("text").alias("size"), F.xxhash64("doc_id", "text").alias("draw")), "sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
    if weights is None:
        weights = source_weights(totals.select("source"))
    given = weights.select(F.col("source").alias("_source"), "weight")
    weighted = totals.join(given, F.col("source").eqNullSafe(F.col("_source")), "left").drop("_source").fillna(0, "weight")
    sources = source_targets(weighted, budget_share, max_repeats).drop("weight")
    sources = storage.written(sources.withColumn("place", F.row_number().over(Window.orderBy("source"))), "sources")
    queued = storage.written(_queued(sized, sources, seed), "queued")
    end = _end_of_budget(queued, sources.agg(F.sum("target")).first()[0] or 0.0, max_repeats)
    times = _finish_times(max_repeats)
    taken = F.when((F.col("size") > 0) & (F.col("target") > 0), F.size(F.filter(times, lambda t: t <= end))).otherwise(0)
    return queued.select("doc_id", "source", "size", "source_size", "target", taken.alias("repeats"),
                         F.when(F.col("target") > 0, times[0]).alias("finish"))


def in_mixed_order(mix: DataFrame) -> DataFrame:
    """The copies that ``mix_documents`` takes, sorted into the order of the mix:
    ``doc_id, source, size, finish``, one row for each copy."""
    passes = F.explode(F.sequence(F.lit(0), F.col("repeats") - 1)).alias("pass")
    copies = mix.where("repeats > 0").select("doc_id", "source", "size", "source_size", "target", "finish", passes)
    return (copies.withColumn("finish", F.col("finish") + F.col("pass") * F.col("source_size") / F.col("target"))
            .select("doc_id", "source", "size", "finish").orderBy("finish", "source", "doc_id"))


def mix_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """Words that the mix takes from each document."""
    mix = mix_documents(storage.read(spark, folder, "documents"))
    return mix.select("doc_id", "size", "source_size", "target", (F.col("repeats") * F.col("size")).alias("taken"))
