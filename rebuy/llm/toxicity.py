"""Toxicity of a text by its nearest labelled examples.

Examples and texts are TF-IDF vectors over all words of the examples and the
beginnings of these words, so inflected forms match each other.  Document
frequencies are those of the whole corpus.  A term counts more the more its use
differs between toxic and clean examples: one insult in a long text would
otherwise be outweighed by the text's subject.  No term is left out, so copies of
an example always find it.

The examples are an inverted index in blocks.  The lists of the rarer terms give each
example a part of its cosine; the nearest of these parts set a floor.  For the common
terms each block knows their highest weights, and blocks that cannot reach the floor
with them are skipped, so the nearest examples are exact.  They vote with their squared
cosine.  The examples themselves, each without its own vote, show how often a share of
votes means a toxic text, and scores are corrected by that.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage
from rebuy.llm.language import held_out
from rebuy.llm.sampling import labelled_sample
from rebuy.llm.texts import WordLists, kept_in_worker, letter_words, text_slices

#: Labelled texts of each class that a fit uses at most.
FIT_TEXTS = 4000
#: Letters of the word beginnings that count besides whole words.
BEGINNINGS = (4, 5, 6)
NEIGHBOURS = 15
#: Terms in more than this share of the examples are compared as a dense matrix, the
#: others by their lists of examples.
COMMON = 0.1
#: Examples of a block.
BLOCK = 64
#: Sums of single precision differ by less than this.
SLACK = 1e-5
#: Texts compared together.
TEXTS = 256
#: Votes of an average text, as a share of one toxic example's.
PRIOR = 0.1
DECISION = 0.7
#: Steps of the fit that turns votes into probabilities, and the least part of a step.
CALIBRATION_STEPS, LEAST_STEP = 50, 1e-6


def terms(word: bytes) -> list[str]:
    """A word and its beginnings, as terms."""
    text = "".join(filter(str.isalpha, word.decode("utf-8", "replace").lower()))
    return [text + "."] * bool(text) + [text[:n] for n in BEGINNINGS if len(text) >= n]


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = {0: Counter(), 1: Counter()}
    for batch in batches:
        for rows, texts in text_slices(batch):
            for label, text in zip(rows.column("toxic").to_pylist(), texts):
                counts[label].update({t for w in set(letter_words(text)) for t in terms(w)})
    found = sorted(counts[0].keys() | counts[1].keys())
    for at in range(0, len(found), 50_000):
        part = found[at:at + 50_000]
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), *(pa.array([counts[y][t] for t in part], pa.int64()) for y in (1, 0))],
            names=["term", "toxic", "clean"])


class Vocabulary:
    """The terms that count, by place."""

    def __init__(self, names: pa.ChunkedArray):
        self.mark, self.names = uuid.uuid4().hex, names

    def counter(self) -> Callable[[list[bytes]], Iterator[tuple[np.ndarray, np.ndarray]]]:
        """For texts, the places of their terms and how often each appears."""
        return kept_in_worker(self.mark, lambda: _term_counts({t: i for i, t in enumerate(self.names.to_pylist())}))


class ExampleIndex:
    """Distinct example vectors with their votes."""

    def __init__(self, weights: np.ndarray, examples: list[tuple[int, int, float, np.ndarray, np.ndarray]], prior: float):
        """``weights`` of the terms by place; ``examples``: id, label, weight,
        places of terms and their counts."""
        self.weights = weights
        merged: dict[bytes, list] = {}
        for doc_id, label, weight, ids, counts in sorted(examples, key=lambda x: x[:3]):
            votes = merged.setdefault(self.key(ids, counts), [doc_id, 0.0, 0.0, ids, counts])
            votes[1] += weight * label
            votes[2] += weight
        none = merged.pop(b"", [None, 0.0, 0.0])
        toxic = [x[2] for x in examples if x[1]]
        self.prior_votes = PRIOR * (min(toxic) if toxic else 1.0)
        self.prior = prior
        self.score_without_terms = (none[1] + prior * self.prior_votes) / (none[2] + self.prior_votes)
        kept = list(merged.items())
        ids = np.concatenate([np.zeros(0, np.int32), *(x[3] for _, x in kept)])
        values = np.concatenate([np.zeros(0, np.float32), *(self.vector(*x[3:]).astype(np.float32) for _, x in kept)])
        holders = np.repeat(np.arange(len(kept), dtype=np.int32), [len(x[3]) for _, x in kept])
        held = np.bincount(ids, minlength=len(weights))
        common = np.flatnonzero(held > COMMON * len(kept))
        self.rows = np.full(len(weights), -1)
        self.rows[common] = np.arange(len(common))
        often = self.rows[ids] >= 0
        # Examples with much weight on common terms share blocks, so that others can be skipped.
        ranked = np.argsort(np.bincount(holders[often], values[often] ** 2, len(kept)), kind="stable")
        holders = np.argsort(ranked).astype(np.int32)[holders]
        kept = [kept[i] for i in ranked]
        self.places = {key: i for i, (key, _) in enumerate(kept)}
        self.evidence = np.array([x[0] for _, x in kept], np.int64)
        self.votes = np.array([x[1:3] for _, x in kept], float).reshape(-1, 2)
        self.common = np.zeros((len(common), len(kept)), np.float32)
        self.common[self.rows[ids[often]], holders[often]] = values[often]
        self.blocks = np.arange(0, len(kept), BLOCK)
        self.highest = np.maximum.reduceat(self.common, self.blocks, axis=1) if len(kept) else self.common
        order = np.flatnonzero(~often)
        order = order[np.argsort(ids[order], kind="stable")]
        self.holders, self.values = holders[order], values[order]
        held[common] = 0
        self.starts = np.concatenate([[0], np.cumsum(held)])

    def vector(self, ids: np.ndarray, counts: np.ndarray) -> np.ndarray:
        weights = (1 + np.log(counts)) * self.weights[ids]
        return weights / np.sqrt((weights ** 2).sum())

    @staticmethod
    def key(ids: np.ndarray, counts: np.ndarray) -> bytes:
        """The same for equal texts only."""
        return blake2b(np.concatenate([ids, counts]).astype(np.int32).tobytes(), digest_size=16).digest() if len(ids) else b""

    def cosines(self, texts: list[tuple[np.ndarray, np.ndarray]], left_out: list[int | None]) -> tuple[np.ndarray, np.ndarray]:
        """Of each text with every example that can be among its nearest, and the least
        cosine of these; the others have less.  ``left_out`` has a place for each text
        that is no neighbour of it."""
        dense = np.zeros((len(texts), len(self.common)), np.float32)
        found = np.zeros((len(texts), len(self.votes)), np.float32)
        for i, (ids, counts) in enumerate(texts):
            if len(ids):
                weights, rows = self.vector(ids, counts), self.rows[ids]
                often = rows >= 0
                dense[i, rows[often]] = weights[often]
                starts = self.starts[ids[~often]]
                sizes = self.starts[ids[~often] + 1] - starts
                at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                found[i] = np.bincount(self.holders[at], self.values[at] * np.repeat(weights[~often], sizes), len(self.votes))
            if left_out[i] is not None:
                found[i, left_out[i]] = -2
        floor = np.zeros(len(texts), np.float32)
        if found.shape[1] > NEIGHBOURS:
            floor = np.maximum(np.partition(found, -NEIGHBOURS, axis=1)[:, -NEIGHBOURS] - SLACK, 0)
        if found.shape[1]:
            reach = np.maximum.reduceat(found, self.blocks, axis=1) + dense @ self.highest + SLACK >= floor[:, None]
            for block, start in enumerate(self.blocks):
                asking = np.flatnonzero(reach[:, block])
                if len(asking):
                    found[asking, start:start + BLOCK] += dense[asking] @ self.common[:, start:start + BLOCK]
        return found, floor

    def nearest(self, texts: list[tuple[np.ndarray, np.ndarray]],
                left_out: list[int | None] | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each text places and cosines of the nearest examples; of equals,
        those with the smallest ids."""
        for cosines, floor in zip(*self.cosines(texts, left_out or [None] * len(texts))):
            places = np.flatnonzero((cosines >= floor) & (cosines > 0))
            ranks = cosines[places].round(6)  # beyond that, sums depend on their order
            if len(places) > NEIGHBOURS:
                near = ranks >= np.partition(ranks, -NEIGHBOURS)[-NEIGHBOURS]
                places, ranks = places[near], ranks[near]
            places = places[np.lexsort((self.evidence[places], -ranks))[:NEIGHBOURS]]
            yield places, cosines[places].astype(float)

    def share(self, places: np.ndarray, cosines: np.ndarray, votes: np.ndarray) -> float:
        toxic, all_votes = (cosines[:, None] ** 2 * votes).sum(axis=0)
        return (toxic + self.prior * self.prior_votes) / (all_votes + self.prior_votes)

    def scores(self, texts: list[tuple[np.ndarray, np.ndarray]], calibration: tuple[float, float]) -> Iterator[tuple[float, list[int]]]:
        """For each text the chance that it is toxic, and the examples that voted."""
        slope, shift = calibration
        for at in range(0, len(texts), TEXTS):
            part = texts[at:at + TEXTS]
            for (ids, _), (places, cosines) in zip(part, self.nearest(part)):
                if not len(ids) or not len(places):
                    yield self.score_without_terms, []
                    continue
                score = chance(slope * log_odds(self.share(places, cosines, self.votes[places])) + shift)
                yield round(float(score), 6), self.evidence[places].tolist()

    def shares_without_own(self, texts: list[tuple[np.ndarray, np.ndarray]], labels: list[int], weights: list[float]) -> Iterator[float]:
        """For each example the toxic share of the votes of all others, also of its
        copies; NaN for those that nobody votes on."""
        for at in range(0, len(texts), TEXTS):
            part = texts[at:at + TEXTS]
            own = [self.places.get(self.key(*x)) for x in part]
            alone = [p if p is not None and self.votes[p, 1] <= w * (1 + 1e-9) else None for p, w in zip(own, weights[at:at + TEXTS])]
            for i, (places, cosines) in enumerate(self.nearest(part, alone)):
                votes = self.votes[places]
                votes[places == own[i]] -= [weights[at + i] * labels[at + i], weights[at + i]]
                yield float(self.share(places, cosines, votes)) if len(places) else float("nan")


def log_odds(share):
    share = np.clip(share, 1e-6, 1 - 1e-6)
    return np.log(share / (1 - share))


def chance(odds):
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def fit_calibration(shares: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift of the log-odds of ``shares`` that fit the labels best.  Labels
    count as a little less than certain, so that classes that do not overlap still have
    a fit.  With one class, or where more votes do not mean more toxic texts, shares
    stay as they are."""
    toxic, clean = (int((labels == y).sum()) for y in (1, 0))
    if not toxic or not clean:
        return 1.0, 0.0
    wanted = np.where(labels == 1, (toxic + 1) / (toxic + 2), 1 / (clean + 2))
    inputs, fitted = np.stack([log_odds(shares), np.ones(len(shares))], axis=1), np.array([1.0, 0.0])

    def loss(x):
        odds = inputs @ x
        return (weights * (np.logaddexp(0, odds) - wanted * odds)).sum()

    for _ in range(CALIBRATION_STEPS):
        found = chance(inputs @ fitted)
        slope = inputs.T @ (weights * (found - wanted))
        bend = (inputs * (weights * found * (1 - found))[:, None]).T @ inputs + 1e-9 * weights.sum() * np.eye(2)
        step, part = np.linalg.solve(bend, slope), 1.0
        while part > LEAST_STEP and loss(fitted - part * step) > loss(fitted):
            part /= 2
        if part <= LEAST_STEP or np.abs(step).max() < LEAST_STEP:
            break
        fitted = fitted - part * step
    return (float(fitted[0]), float(fitted[1])) if fitted[0] > 0 else (1.0, 0.0)


def _term_counts(places: dict[str, int]):
    words = WordLists(lambda new: [[places[t] for t in terms(w) if t in places] for w in new])

    def count(texts: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        found, sizes = words.joined([letter_words(t) for t in texts])
        ends = np.cumsum(sizes)
        for end, size in zip(ends, sizes):
            yield np.unique(found[end - size:end], return_counts=True)
    return count


def document_counts(documents: DataFrame, vocabulary: Broadcast) -> np.ndarray:
    """In how many of ``documents(text)`` each term appears; last, how many there
    are."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = vocabulary.value.counter()
        held = np.zeros(len(vocabulary.value.names) + 1, np.int64)
        for batch in batches:
            for _, texts in text_slices(batch):
                held[-1] += len(texts)
                for ids, _ in terms_of(texts):
                    held[ids] += 1
        found = np.flatnonzero(held)
        for at in range(0, len(found), 100_000):
            part = found[at:at + 100_000]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(held[part])], names=["place", "n"])

    rows = (documents.select(F.col("text").cast("string").alias("text")).mapInArrow(count, "place long, n long")
            .groupBy("place").agg(F.sum("n").alias("n")).toArrow())
    counts = np.zeros(len(vocabulary.value.names) + 1, np.int64)
    counts[rows["place"].to_numpy()] = rows["n"].to_numpy()
    return counts


def label_ratio(toxic: np.ndarray, clean: np.ndarray, n_toxic: int, n_clean: int) -> np.ndarray:
    """Log-likelihood ratio of each term with the label, from the numbers of toxic
    and clean examples that hold it."""
    if not n_toxic or not n_clean:
        return np.zeros(len(toxic))
    expected = (toxic + clean) / (n_toxic + n_clean)
    part = lambda n, total: n * np.log(np.maximum(n, 1) / (total * expected))
    return np.maximum(2 * (part(toxic, n_toxic) + part(clean, n_clean)), 0)


def fit_examples(labelled: DataFrame, documents: DataFrame | None = None) -> tuple[Broadcast, Broadcast, tuple[float, float]]:
    """Terms, index and calibration of ``labelled(doc_id, text, toxic, weight)``, of at most
    about ``FIT_TEXTS`` texts of each class; each votes for the texts that it stands
    for.  Document frequencies come from ``documents``, or else from the examples.
    Null texts are empty."""
    known = labelled.select("doc_id", F.col("toxic").cast("int").alias("toxic"), "text", "weight")
    sample = storage.written(known.coalesce(12), "examples")
    totals = {r.toxic: r for r in sample.groupBy("toxic").agg(F.count("*").alias("n"), F.max("weight").alias("weight")).collect()}
    n1, n0 = (totals[y].n if y in totals else 0 for y in (1, 0))
    w1, w0 = (float(totals[y].weight) if y in totals else 1.0 for y in (1, 0))
    prior = w1 * n1 / max(w1 * n1 + w0 * n0, 1)
    counted = (sample.mapInArrow(_count_terms, "term string, toxic long, clean long")
               .groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).toArrow().sort_by("term"))
    vocabulary = labelled.sparkSession.sparkContext.broadcast(Vocabulary(counted["term"]))
    held = document_counts(sample if documents is None else documents, vocabulary)
    ratio = label_ratio(counted["toxic"].to_numpy(), counted["clean"].to_numpy(), n1, n0)
    weights = np.log(1 + held[-1] / np.maximum(held[:-1], 1)) * np.sqrt(1 + ratio)

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = vocabulary.value.counter()
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = list(terms_of(texts))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), rows.column("toxic"), rows.column("weight"),
                     pa.array([ids for ids, _ in found], pa.list_(pa.int32())),
                     pa.array([n.astype(np.int32) for _, n in found], pa.list_(pa.int32()))],
                    names=["doc_id", "toxic", "weight", "terms", "counts"])

    rows = sample.mapInArrow(vectors, "doc_id long, toxic int, weight double, terms array<int>, counts array<int>").toArrow()
    columns = [rows[c].to_pylist() for c in ("doc_id", "toxic", "weight")]
    lists = [[x.values.to_numpy() for x in rows[c]] for c in ("terms", "counts")]
    index = labelled.sparkSession.sparkContext.broadcast(ExampleIndex(weights, list(zip(*columns, *lists)), prior))

    def votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = vocabulary.value.counter()
        for batch in batches:
            for rows, texts in text_slices(batch):
                shares = index.value.shares_without_own(list(terms_of(texts)), rows["toxic"].to_pylist(), rows["weight"].to_pylist())
                yield pa.RecordBatch.from_arrays([pa.array(list(shares), pa.float64()), rows["toxic"], rows["weight"]],
                                                 names=["share", "toxic", "weight"])

    found = sample.mapInArrow(votes, "share double, toxic int, weight double").where("not isnan(share)").toArrow()
    return vocabulary, index, fit_calibration(*(found[c].to_numpy() for c in ("share", "toxic", "weight")))


def score_texts(documents: DataFrame, fitted: tuple[Broadcast, Broadcast, tuple[float, float]]) -> DataFrame:
    """``doc_id, score, evidence`` for each row of ``documents(doc_id, text)``.

    ``score`` is the chance of a toxic text, from 0 to 1; ``evidence`` lists the examples that voted.
    Texts without any term of the examples, also empty and null ones, get the toxic
    share of the examples without one.
    """
    vocabulary, index, calibration = fitted

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms_of = vocabulary.value.counter()
        for batch in batches:
            for rows, texts in text_slices(batch):
                found = list(index.value.scores(list(terms_of(texts)), calibration))
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array([s for s, _ in found], pa.float64()),
                     pa.array([e for _, e in found], pa.list_(pa.int64()))], names=["doc_id", "score", "evidence"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(score, "doc_id long, score double, evidence array<long>")


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """A bounded sample of the labelled documents, chosen before their texts are
    read."""
    chosen = labelled_sample(labels.select("doc_id", "toxic").where("toxic in (0, 1)"), "toxic", "doc_id", FIT_TEXTS)
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def score_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from two thirds of the labels."""
    documents = storage.read(spark, folder, "documents")
    labels = storage.read(spark, folder, "labels").where(~held_out(3, 1))
    scored = score_texts(documents, fit_examples(labelled_texts(documents, labels), documents))
    return scored.select("doc_id", held_out(3, 1).alias("held_out"), "score",
                         (F.col("score") >= DECISION).cast("int").alias("predicted"), "evidence")
