"""Token files: whole documents as token ids in Parquet.

A file set holds one row per document in ascending ``doc_id`` order, spread over
range partitions.  Ids are a list column with dictionary pages; the numbers
beside it are delta-encoded.  Row groups are small and pages indexed, so a reader
can fetch the counts alone, or the ids of a few documents, without the rest.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rebuy.llm import storage
from rebuy.llm.texts import WIDE_SLICE_BYTES, WordLists, list_column, text_slices
from rebuy.session import shuffle_partitions

FILE_SCHEMA = "doc_id long, part int, before long, n_tokens long, ids array<int>"

#: Settings of the file format: 16 MB row groups, pages of 64 kB, dictionary
#: pages for ids only (the other columns are then delta-encoded).
FILE_OPTIONS = {
    "compression": "zstd", "parquet.writer.version": "v2", "parquet.block.size": str(16 << 20),
    "parquet.page.size": str(64 << 10), "parquet.enable.dictionary": "true",
    "parquet.enable.dictionary#doc_id": "false", "parquet.enable.dictionary#before": "false",
    "parquet.enable.dictionary#n_tokens": "false",
}


#: Words that the tokenizer gets as one string, and the control character between them.
JOINED_WORDS, BETWEEN = 500, "\x01"


class WordIds(WordLists):
    """Token ids of each distinct word."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.between = self._ids([BETWEEN])[0]
        super().__init__(lambda words: self._ids([w.decode() for w in words]))

    def _ids(self, texts: list[str]) -> list[list[int]]:
        return [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def numbers(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Many words are encoded as one string and cut at the ids between them.  Where
        these are not as many as expected, a word holds one itself, and the words are
        encoded one by one."""
        parts = [words[i:i + JOINED_WORDS] for i in range(0, len(words), JOINED_WORDS)]
        values, sizes = [np.zeros(0, np.int32)], [np.zeros(0, np.int64)]
        joint = f" {BETWEEN} ".encode()
        for part, ids in zip(parts, self._ids([joint.join(part).decode() for part in parts])):
            ids = np.array(ids, np.int32)
            cuts = np.flatnonzero(ids == self.between[0])
            if len(self.between) == 1 and len(cuts) == len(part) - 1:
                found = np.delete(ids, cuts), np.diff(cuts, prepend=-1, append=len(ids)) - 1
            else:
                found = super().numbers(part)
            values.append(found[0])
            sizes.append(found[1])
        return np.concatenate(values), np.concatenate(sizes)


@lru_cache(maxsize=2)
def _word_ids(tokenizer_file: str) -> WordIds:
    return WordIds(tokenizer_file)


#: Lowers A-Z and turns a line end into a space.
_LOWER = bytes(c + 32 if 65 <= c <= 90 else 32 if c == 10 else c for c in range(256))
_MARK_AFTER_LETTER = r"([a-z])([!-/:-@\[-`{-~])"


def _spaced(texts: list[bytes]) -> list[bytes]:
    """The texts in lower case, with a space between a letter and a mark after it, so
    that a word is encoded once for all marks.  Texts that may hold a special token
    only lose their line ends."""
    special = {i: t.replace(b"\n", b" ") for i, t in enumerate(texts) if b"<|" in t}
    plain = pa.array([b"" if i in special else t.translate(_LOWER) for i, t in enumerate(texts)], pa.large_binary())
    spaced = pc.replace_substring_regex(plain.cast(pa.large_string()), _MARK_AFTER_LETTER, r"\1 \2")
    return [special.get(i, t) for i, t in enumerate(spaced.cast(pa.large_binary()).to_pylist())]


def _encoder(tokenizer_file: str, end_id: int):
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, part, before = _word_ids(tokenizer_file), TaskContext.get().partitionId(), 0
        for batch in batches:
            for rows, texts in text_slices(batch, limit=WIDE_SLICE_BYTES):
                ids, sizes = words.joined_split(_spaced(texts), b" ")
                ends = np.cumsum(sizes)
                ids = np.insert(ids, ends, end_id)
                sizes = sizes + 1
                starts = before + np.cumsum(sizes) - sizes
                before += int(sizes.sum())
                yield pa.RecordBatch.from_arrays(
                    [rows.column("doc_id"), pa.array(np.full(len(sizes), part, np.int32)), pa.array(starts),
                     pa.array(sizes), list_column(ids, sizes)],
                    names=["doc_id", "part", "before", "n_tokens", "ids"])
    return encode


def write_token_files(documents: DataFrame, path: str, tokenizer_file: str, end_id: int) -> None:
    """Encode every whole text and write the ids, each document closed by
    ``end_id``.

    The tokenizer must lower-case, drop white space and treat the parts around it on
    their own, and never join a letter and an ASCII mark after it: then equal words
    are encoded once.  Its special tokens begin with ``<|``.  Null and empty texts give the end id alone; other columns
    of ``documents`` are ignored; repeated ids stay repeated rows.
    """
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    parts = shuffle_partitions(documents.sparkSession)
    (rows.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
     .mapInArrow(_encoder(tokenizer_file, end_id), FILE_SCHEMA)
     .write.options(**FILE_OPTIONS).parquet(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Documents with their ids and ``start``, the number of ids of all
    documents before them.  Only the columns asked for are read."""
    rows = spark.read.schema(FILE_SCHEMA).parquet(path)
    totals = rows.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    # One row for each range partition.
    order = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("total").over(order), F.lit(0)).alias("offset"))
    return (rows.join(F.broadcast(offsets), "part")
            .select("doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids"))


def _checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = batch.column("ids")
        offsets = ids.offsets.to_numpy()
        data = ids.values.to_numpy(zero_copy_only=False).astype("<u4", copy=False)
        sums = [zlib.crc32(data[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("start"), batch.column("n_tokens"), pa.array(sums, pa.int64())],
            names=["doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_digest(token_rows: DataFrame) -> DataFrame:
    """Position, length and checksum of each document's ids (as little-endian
    unsigned 32-bit integers)."""
    return token_rows.mapInArrow(_checksums, "doc_id long, start long, n_tokens long, ids_crc32 long")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write the corpus as token files and return their digest."""
    path = storage.fresh_path(spark, "token-files")
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_token_files(storage.read(spark, folder, "documents"), path, tokenizer_file, end_id=1)
    return token_file_digest(read_token_files(spark, path))
