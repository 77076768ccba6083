"""SentencePiece ids of whole texts, and back.

Words are encoded once each.  New words are sorted, so words that share a
beginning follow each other, and a forward pass over the letters keeps its states
for that beginning: a depth-first walk of the trie of words.  The state after
each letter is the last piece of the best segmentation up to there.

The model's pieces come with merge ranks rather than probabilities, so the best
segmentation is the one that the merges make.  A segmentation is that one exactly
when each two neighbouring pieces are what merging their letters makes, which
gives the forward pass its transitions: a pair of pieces is allowed or not, and
one last piece is allowed at each letter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage
from rebuy.llm.language import piece_file
from rebuy.llm.texts import WIDE_SLICE_BYTES, WordLists, list_column, text_slices

#: Pairs of pieces whose merging a worker remembers.
MEMO_PAIRS = 1_000_000
_SPACE_MARK = "▁".encode()
#: Stands before each word; no UTF-8 text holds this byte.
_CUT = b"\xff"


class PieceModel:
    """Pieces and merge ranks of a model file, with a space for its space mark."""

    def __init__(self, model_file: str):
        import sentencepiece

        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        size = model.get_piece_size()
        plain = [i for i in range(size) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i))]
        self.ids = {model.id_to_piece(i).replace("▁", " "): i for i in plain}
        self.ranks = {piece: -model.get_score(i) for piece, i in self.ids.items()}
        self.longest = max(map(len, self.ids))
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.bytes = [b""] * size
        for piece, i in self.ids.items():
            self.bytes[i] = piece.encode()
        for b, i in enumerate(self.byte_ids):
            self.bytes[i] = bytes([b])
        self.edges: tuple[dict, dict] = ({}, {})
        self.allowed: dict[tuple[str, str], bool] = {}
        self.words = WordLists(self.encode_words)

    def halves(self, piece: str) -> tuple[str, str] | None:
        """The two parts whose merge makes the piece; None for one letter."""
        parts = list(piece)
        while len(parts) > 2:
            _, at = min((self.ranks.get(a + b, np.inf), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        return (parts[0], parts[1]) if len(parts) == 2 else None

    def edge(self, piece: str, side: int) -> list[tuple[str, float]]:
        """The parts that stand at one end of a piece while it is merged (side 0:
        its start, 1: its end), each with the rank of the merge that takes it."""
        found = self.edges[side].get(piece)
        if found is None:
            found, part, until = [], piece, np.inf
            while True:
                found.append((part, until))
                if not (halves := self.halves(part)):
                    break
                part, until = halves[side], self.ranks[part]
            self.edges[side][piece] = found
        return found

    def follows(self, left: str, right: str) -> bool:
        """Whether merging the letters of both keeps them apart: no part at the
        end of ``left`` merges with one at the start of ``right`` before another
        merge takes either.  Of equal ranks the left merge comes first."""
        pair = (left, right)
        found = self.allowed.get(pair)
        if found is None:
            if len(self.allowed) >= MEMO_PAIRS:
                self.allowed.clear()
            ranks, starts = self.ranks, self.edge(right, 0)
            found = self.allowed[pair] = not any(
                (rank := ranks.get(a + b)) is not None and rank < left_until and rank <= right_until
                for a, left_until in self.edge(left, 1) for b, right_until in starts)
        return found

    def encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Ids of each word."""
        order = sorted(range(len(words)), key=words.__getitem__)
        found, before, starts = [[]] * len(words), "", [0]
        for place in order:
            word = words[place].decode()
            shared = 0
            for a, b in zip(before, word):
                if a != b:
                    break
                shared += 1
            del starts[shared + 1:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - self.longest), end):
                    piece = word[start:end]
                    if ((piece in self.ids or start == end - 1)
                            and (not start or self.follows(word[starts[start]:start], piece))):
                        starts.append(start)
                        break
            end, parts = len(word), []
            while end:
                piece = word[starts[end]:end]
                parts.append([self.ids[piece]] if piece in self.ids else [self.byte_ids[b] for b in piece.encode()])
                end = starts[end]
            found[place] = [i for part in reversed(parts) for i in part]
            before = word
        return found

    def decode(self, ids: list[int]) -> bytes:
        """The text of ids; the space that encoding puts first is dropped."""
        return b"".join(map(self.bytes.__getitem__, ids))[1:]


@lru_cache(maxsize=2)
def piece_model(model_file: str) -> PieceModel:
    return PieceModel(model_file)


def marked_words(text: bytes) -> bytes:
    """Words with the spaces before them, and line ends, with ``_CUT`` between
    them; no piece spans two."""
    if not text:
        return b""
    text = b" " + text.replace(_SPACE_MARK, b" ")
    spaced = re.sub(rb" +", _CUT + rb"\g<0>", text) if b"  " in text else text.replace(b" ", _CUT + b" ")
    return spaced.replace(b"\n", _CUT + b"\n" + _CUT)


def encode_pieces(documents: DataFrame, model_file: str) -> DataFrame:
    """``doc_id, n_pieces, ids, restored`` for each row of
    ``documents(doc_id, text)``.

    ``ids`` are those that the SentencePiece library gives for the model file;
    ``restored`` tells whether decoding them gives the text again (a text that
    holds the model's own space mark gets a space there).  Null and empty texts
    have no ids; other columns are ignored.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = piece_model(model_file)
        for batch in batches:
            for rows, texts in text_slices(batch, limit=WIDE_SLICE_BYTES):
                ids, sizes = model.words.joined_split([marked_words(t) for t in texts], _CUT)
                ends = np.cumsum(sizes)
                restored = [model.decode(ids[end - size:end].tolist()) == t for t, end, size in zip(texts, ends, sizes)]
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(sizes), list_column(ids, sizes), pa.array(restored)],
                    names=["doc_id", "n_pieces", "ids", "restored"])

    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(encode, "doc_id long, n_pieces long, ids array<int>, restored boolean")


def encode_corpus(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document."""
    return encode_pieces(storage.read(spark, folder, "documents"), piece_file())
