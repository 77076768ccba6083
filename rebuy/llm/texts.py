"""Helpers for tasks that read long text columns as Arrow batches.

Texts are taken as UTF-8 bytes straight from the Arrow buffer.  Most words of a
corpus repeat, so results that depend on one word only are kept per word in the
Python worker and looked up afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text handled together; a longer text is handled alone.
SLICE_BYTES = 2_000_000
#: The same where distinct words are gathered first, which pays off with more text.
WIDE_SLICE_BYTES = 8_000_000
#: Distinct words a worker remembers before it starts afresh, and the bytes that they
#: and their rows take, about: text without spaces is one long word.
MEMO_WORDS, MEMO_BYTES = 600_000, 120_000_000
_WORD_BYTES = 100


def raw_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Each text as UTF-8 bytes; null is empty."""
    for chunk in column.chunks if isinstance(column, pa.ChunkedArray) else [column]:
        wide = chunk.cast(pa.large_binary())
        offsets = np.frombuffer(wide.buffers()[1], np.int64)[wide.offset:wide.offset + len(wide) + 1]
        data = memoryview(wide.buffers()[2] or b"")
        valid = chunk.is_valid().to_numpy(zero_copy_only=False)
        for i in range(len(wide)):
            yield bytes(data[offsets[i]:offsets[i + 1]]) if valid[i] else b""


def text_slices(batch: pa.RecordBatch, name: str = "text",
                limit: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """The batch in consecutive parts of bounded text size."""
    start, size, texts = 0, 0, []
    for i, text in enumerate(raw_texts(batch.column(name))):
        if texts and size + len(text) > limit:
            yield batch.slice(start, i - start), texts
            start, size, texts = i, 0, []
        texts.append(text)
        size += len(text)
    if texts:
        yield batch.slice(start), texts


class Growing:
    """A numpy array that takes more rows at its end."""

    def __init__(self, dtype, width: int | None = None):
        self.n, self.data = 0, np.zeros((1024,) if width is None else (1024, width), dtype)

    def extend(self, rows: np.ndarray) -> None:
        need = self.n + len(rows)
        if need > len(self.data):
            data = np.zeros((max(need, 2 * len(self.data)), *self.data.shape[1:]), self.data.dtype)
            data[:self.n] = self.data[:self.n]
            self.data = data
        self.data[self.n:need] = rows
        self.n = need


class _Places(dict):
    """Numbers words as they are looked up; ``new`` holds those not seen before."""

    def __init__(self):
        self.new: list[bytes] = []

    def __missing__(self, word: bytes) -> int:
        self.new.append(word)
        place = self[word] = len(self)
        return place


class WordRows:
    """One row of numbers for each distinct word, made in bulk by ``make``.

    A Python worker outlives its tasks, so only the rows used last stay: using others
    clears them."""

    last_used: WordRows | None = None

    def __init__(self, make: Callable[[list[bytes]], np.ndarray], dtype, width: int | None = None,
                 clear: Callable[[], None] = lambda: None, most: int = MEMO_WORDS):
        self.make, self.dtype, self.width, self.clear, self.most = make, dtype, width, clear, most
        self.reset()

    def reset(self) -> None:
        self.places, self.rows, self.size = _Places(), Growing(self.dtype, self.width), 0
        self.clear()

    def of(self, texts: list[list[bytes]]) -> list[np.ndarray]:
        """For each list of words the places of their rows."""
        if WordRows.last_used is not self:
            if WordRows.last_used is not None:
                WordRows.last_used.reset()
            WordRows.last_used = self
        if len(self.places) > self.most or self.size > MEMO_BYTES:
            self.reset()
        get = self.places.__getitem__
        found = [np.fromiter(map(get, words), np.int32, len(words)) for words in texts]
        if self.places.new:
            try:
                rows = self.make(self.places.new)
                self.rows.extend(rows)
            except BaseException:
                self.reset()  # the places have no rows
                raise
            self.size += rows.nbytes + sum(map(len, self.places.new)) + _WORD_BYTES * len(self.places.new)
            self.places.new = []
        return found


class WordLists:
    """A list of numbers for each distinct word, made in bulk by ``make``."""

    def __init__(self, make: Callable[[list[bytes]], list[list[int]]]):
        self.ends = WordRows(self._make, np.int64, 2, self._clear)
        self.lists = make

    def _clear(self) -> None:
        self.values = Growing(np.int32)

    def numbers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The lists of ``words`` one after another, and the length of each."""
        lists = self.lists(words)
        sizes = np.fromiter(map(len, lists), np.int64, len(lists))
        return np.fromiter((x for one in lists for x in one), np.int32, int(sizes.sum())), sizes

    def _make(self, words: list[bytes]) -> np.ndarray:
        values, sizes = self.numbers(words)
        ends = self.values.n + np.cumsum(sizes)
        self.values.extend(values)
        self.ends.size += values.nbytes
        return np.stack([ends - sizes, sizes], axis=1)

    def joined(self, texts: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
        """The lists of all words of all texts one after another, and the
        length of each text's part."""
        places = self.ends.of(texts)
        joined = np.concatenate(places) if places else np.zeros(0, np.int32)
        return self._lists_at(joined, np.array([len(x) for x in places], np.int64))

    def joined_split(self, texts: list[bytes], cut: bytes) -> tuple[np.ndarray, np.ndarray]:
        """As ``joined``, with the texts cut into words at ``cut`` here: each
        distinct word is looked up once."""
        words = pc.split_pattern(pa.array(texts, pa.large_binary()), pattern=cut)
        coded = words.flatten().dictionary_encode()
        places, = self.ends.of([coded.dictionary.to_pylist()])
        return self._lists_at(places[coded.indices.to_numpy()], np.diff(words.offsets.to_numpy()))

    def _lists_at(self, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        spans = self.ends.rows.data[places]
        starts, sizes = spans[:, 0], spans[:, 1]
        before = np.cumsum(sizes) - sizes
        total = int(sizes.sum())
        joined = self.values.data[np.repeat(starts - before, sizes) + np.arange(total)]
        bounds = np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)
        sums = np.concatenate([[0], np.cumsum(sizes)])
        return joined, np.diff(sums[bounds])


def list_column(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """An Arrow column of lists from their joined values."""
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


_kept: dict[object, object] = {}


def kept_in_worker(key: object, make: Callable[[], object]):
    """What ``make`` returns, kept in this Python worker until another key is
    asked for: results by word outlive one task."""
    if key not in _kept:
        _kept.clear()
        _kept[key] = make()
    return _kept[key]


#: Lowers A-Z and turns every other ASCII character that is no letter into a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def letter_words(text: bytes) -> list[bytes]:
    """Words between ASCII characters that are no letters, with A-Z lowered."""
    return text.translate(LETTERS).split()
