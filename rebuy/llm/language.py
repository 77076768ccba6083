"""Language of a text by unigram pieces, with all segmentations summed.

Each language has a probability for every piece of a fixed public vocabulary.  A
word's probability is the sum over all ways to cut it into pieces, found by a
forward pass; a text's is the product over its words.  The probabilities are
fitted by expectation maximisation: each piece of a word counts by its share in
the word's segmentations.
"""

from __future__ import annotations

import os
import uuid
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage
from rebuy.llm.sampling import labelled_sample
from rebuy.llm.texts import WordRows, kept_in_worker, letter_words, text_slices

#: Pieces of more characters are left out of the vocabulary.
PIECE_CHARS = 8
#: Longer words are scored in parts of this many characters.
WORD_CHARS = 24
#: Labelled texts of each language that a fit uses at most.
FIT_TEXTS = 1000
#: Rounds of expectation maximisation.
FIT_ROUNDS = 3
#: Least probability of a piece, and that of a character without one.
FLOOR = 1e-7
UNKNOWN = "und"
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class Vocabulary:
    """Finds pieces in many words at once, by hashes of their characters."""

    def __init__(self, pieces: list[str]):
        kept = sorted({p.lower() for p in pieces if 0 < len(p) <= PIECE_CHARS and p.replace("▁", "a", 1).isalpha()})
        self.size = len(kept) + 1  # the last stands for unknown characters
        self.by_length = []
        for length in range(1, PIECE_CHARS + 1):
            ids = np.array([i for i, p in enumerate(kept) if len(p) == length], np.int32)
            marks = self._hashes(np.array([[ord(c) for c in kept[i]] for i in ids], np.uint64).reshape(-1, length))[length - 1][:, 0]
            order = np.argsort(marks)
            seen = np.zeros(1 << 18, bool)
            seen[marks >> np.uint64(46)] = True
            self.by_length.append((marks[order], ids[order], seen))

    @staticmethod
    def _hashes(chars: np.ndarray) -> list[np.ndarray]:
        """For each length the hashes of all stretches, by row and start."""
        found = [(chars + np.uint64(1)) * _FACTOR]
        for length in range(2, min(PIECE_CHARS, chars.shape[1]) + 1):
            longer = found[-1][:, :-1] ^ (found[-1][:, :-1] >> np.uint64(29))
            found.append((longer + chars[:, length - 1:]) * _FACTOR)
        return found

    def pieces_in(self, chars: np.ndarray) -> list[np.ndarray]:
        """For each length the piece at each row and start, or -1."""
        found = []
        for (marks, ids, seen), hashes in zip(self.by_length, self._hashes(chars)):
            places = np.full(hashes.shape, -1, np.int32)
            maybe = seen[hashes >> np.uint64(46)]
            wanted = hashes[maybe]
            at = np.minimum(np.searchsorted(marks, wanted), max(len(marks) - 1, 0))
            places[maybe] = np.where(marks[at] == wanted, ids[at], -1) if len(marks) else -1
            found.append(places)
        found[0] = np.where(found[0] < 0, self.size - 1, found[0])
        return found


@lru_cache(maxsize=2)
def vocabulary(model_file: str) -> Vocabulary:
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=model_file)
    return Vocabulary([model.id_to_piece(i) for i in range(model.get_piece_size()) if not model.is_byte(i)])


def _by_length(words: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and characters of the marked words, for each length."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    for length in np.unique(lengths):
        places = np.flatnonzero(lengths == length)
        joined = "".join("▁" + words[i] for i in places).encode("utf-32-le", "surrogatepass")
        yield places, np.frombuffer(joined, "<u4").reshape(len(places), length + 1).astype(np.uint64)


def _forward(pieces: list[np.ndarray], chances: np.ndarray) -> np.ndarray:
    """Summed probability of the segmentations of each beginning of each word:
    by word, length of the beginning and column of ``chances``."""
    n, chars = pieces[0].shape
    sums = np.zeros((chars + 1, n, chances.shape[1]))
    sums[0] = 1
    for end in range(1, chars + 1):
        for length in range(1, min(len(pieces), end) + 1):
            sums[end] += sums[end - length] * chances[pieces[length - 1][:, end - length]]
    return sums


def fit_pieces(texts: list[bytes], pieces: Vocabulary) -> np.ndarray:
    """Probability of each piece in the language of ``texts``."""
    counts = Counter(w for t in texts for w in letter_words(t))
    uses = Counter()
    for word, n in counts.items():
        for part in word_parts(word):
            uses[part] += n
    words = list(uses)
    weights = np.array([uses[w] for w in words], float)
    found = [(weights[places], pieces.pieces_in(chars)) for places, chars in _by_length(words)]
    chances = np.full((pieces.size + 1, 1), 1 / pieces.size)
    for _ in range(FIT_ROUNDS):
        expected = np.full(pieces.size, FLOOR)
        chances[-1] = 0  # no piece
        for weight, inside in found:
            chars = inside[0].shape[1]
            before = _forward(inside, chances)[:, :, 0]
            after = np.zeros_like(before)
            after[chars] = 1
            for start in range(chars - 1, -1, -1):
                for length in range(1, min(len(inside), chars - start) + 1):
                    piece = inside[length - 1][:, start]
                    onward = chances[piece, 0] * after[start + length]
                    after[start] += onward
            for start in range(chars):
                for length in range(1, min(len(inside), chars - start) + 1):
                    piece = inside[length - 1][:, start]
                    share = before[start] * chances[piece, 0] * after[start + length] / before[chars]
                    known = piece >= 0
                    expected += np.bincount(piece[known], (weight * share)[known], pieces.size)
        chances[:-1, 0] = np.maximum(expected / expected.sum(), FLOOR)
    return chances[:-1, 0]


def word_parts(word: bytes) -> list[str]:
    """The letters of a word, in lower case, in parts of bounded length."""
    text = "".join(filter(str.isalpha, word.decode("utf-8", "replace").lower()))
    return [text[i:i + WORD_CHARS] for i in range(0, len(text), WORD_CHARS)]


@dataclass
class LanguageModel:
    """Piece probabilities by language; the last row is for no piece."""

    languages: list[str]
    chances: np.ndarray
    vocabulary_file: str
    mark: str = field(default_factory=lambda: uuid.uuid4().hex)

    def word_scores(self, words: list[bytes]) -> np.ndarray:
        """For each word its log-probability by language, then its letters."""
        pieces, parts, owners = vocabulary(self.vocabulary_file), [], []
        for i, word in enumerate(words):
            for part in word_parts(word):
                parts.append(part)
                owners.append(i)
        rows = np.zeros((len(words), len(self.languages) + 1))
        for places, chars in _by_length(parts):
            sums = _forward(pieces.pieces_in(chars), self.chances)[-1]
            scores = np.concatenate([np.log(np.maximum(sums, 1e-300)), np.full((len(places), 1), chars.shape[1] - 1)], axis=1)
            np.add.at(rows, np.array(owners)[places], scores)
        return rows


def fit_language_model(labelled: DataFrame, vocabulary_file: str) -> LanguageModel:
    """Fit from ``labelled(doc_id, text, lang)``; at most about ``FIT_TEXTS``
    texts of each language are used, each language in a task of its own.  Rows
    with a null text or language are ignored."""
    def fit(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        chances = fit_pieces([t.encode() for t in rows["text"]], vocabulary(vocabulary_file))
        return pd.DataFrame({"lang": [key[0]], "chances": [chances.astype(np.float32)]})

    known = labelled.select("doc_id", "lang", "text").where("lang is not null and text is not null")
    rows = (labelled_sample(known, "lang", "doc_id", FIT_TEXTS).select("lang", "text")
            .groupBy("lang").applyInPandas(fit, "lang string, chances array<float>").orderBy("lang").collect())
    if not rows:
        return LanguageModel([], np.zeros((vocabulary(vocabulary_file).size + 1, 0)), vocabulary_file)
    chances = np.array([r.chances for r in rows], float).T
    return LanguageModel([r.lang for r in rows], np.concatenate([chances, np.zeros((1, len(rows)))]), vocabulary_file)


def _predictions(model: LanguageModel, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[str], list[float]]]:
    """Rows with their languages and scores."""
    n = len(model.languages)
    memo = kept_in_worker(model.mark, lambda: WordRows(model.word_scores, np.float64, n + 1))
    for batch in batches:
        for rows, texts in text_slices(batch):
            names, scores = [], []
            for places in memo.of([letter_words(t) for t in texts]):
                total = memo.rows.data[places].sum(axis=0)
                if not n or not total[n]:
                    names.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                best = int(np.argmax(total[:n]))
                names.append(model.languages[best])
                scores.append(float(1 / np.exp(total[:n] - total[best]).sum()))
            yield rows, names, scores


def predict_language(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for each row of ``documents(doc_id, text)``.

    ``score`` is the probability of the language among those learned, each taken
    as equally likely beforehand.  Texts without a letter, and nulls, are ``und``
    with score 0, as is everything when no language was learned.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, names, scores in _predictions(shared.value, batches):
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=["doc_id", "lang_pred", "score"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def keep_clear_language(documents: DataFrame, model: LanguageModel, min_score: float) -> DataFrame:
    """The rows of ``documents(text)``, with all their columns, whose language has at
    least this score.  Texts without a letter, and nulls, go.  When no language was
    learned, all others stay."""
    if not model.languages:
        return documents.where(F.col("text").rlike(r"\p{L}"))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, names, scores in _predictions(shared.value, batches):
            yield rows.filter(pa.array([name != UNKNOWN and score >= min_score for name, score in zip(names, scores)], pa.bool_()))

    return documents.mapInArrow(keep, documents.schema)


def held_out(folds: int, fold: int):
    """Rows kept from fits: the checksum of the id, as text, falls in ``fold``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold


def piece_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def identify_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from four fifths of them."""
    documents = storage.read(spark, folder, "documents")
    model = fit_language_model(documents.where(~held_out(5, 0)), piece_file())
    return predict_language(documents, model).select("doc_id", held_out(5, 0).alias("held_out"), "lang_pred", "score")
