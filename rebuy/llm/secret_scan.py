"""Secrets in text: passwords and tokens that are assigned, access keys, long
hexadecimal strings, and tokens that carry their own checksum.

An Aho-Corasick automaton finds the keywords in one pass; each rule's expression
is tried only where one of its keywords begins.  Hexadecimal strings have no
keyword and are found by their length.  Tokens whose last six characters encode
the CRC-32 of the rest count only if that checksum is right, so lookalikes are
not reported.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage

#: Kinds in the order in which they are listed at one start.
KINDS = ("assign", "access", "hex", "checked")

_ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{24,}")
_CHECKED = re.compile(r"(?:gh[pousr]|npm)_([0-9A-Za-z]{30})([0-9A-Za-z]{6})(?![0-9A-Za-z])")

#: Lower-case keyword, kind, and whether the keyword opens the expression.
_KEYWORDS = {
    "password": "assign", "passwd": "assign", "secret": "assign", "token": "assign", "apikey": "assign",
    "api_key": "assign", "akia": "access", "ghp_": "checked", "gho_": "checked", "ghu_": "checked",
    "ghs_": "checked", "ghr_": "checked", "npm_": "checked",
}
_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"
_ASCII_LOWER = {ord(c): c.lower() for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"}


@lru_cache(maxsize=1)
def _automaton():
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for word, kind in _KEYWORDS.items():
        automaton.add_word(word, (len(word), kind))
    automaton.make_automaton()
    return automaton


def token_checksum(body: str) -> str:
    """The six base-62 digits of the CRC-32 that close such a token."""
    value, digits = zlib.crc32(body.encode()), ""
    for _ in range(6):
        value, digit = divmod(value, 62)
        digits = _DIGITS[digit] + digits
    return digits


def secret_spans(text: str) -> list[tuple[str, int, int]]:
    """``(kind, start, end)`` in code points, by start and kind.

    Spans of a kind do not overlap.  What matches an expression but fails its
    length or checksum is skipped as a whole.
    """
    lowered = text.lower()
    if len(lowered) != len(text):
        lowered = text.translate(_ASCII_LOWER)
    found = [("hex", *m.span()) for m in _HEX.finditer(text)]
    ends = dict.fromkeys(KINDS, 0)
    hits = sorted((end - length + 1, kind) for end, (length, kind) in _automaton().iter(lowered))
    for start, kind in hits:
        if start < ends[kind]:
            continue
        if kind == "assign" and (m := _ASSIGN.match(text, start)):
            ends[kind] = m.end()
            good = m.end(1) - m.start(1) >= 6
        elif kind == "access" and (m := _ACCESS.match(text, start)):
            ends[kind] = m.end()
            good = m.end() - start >= 20
        elif kind == "checked" and (m := _CHECKED.match(text, start)):
            ends[kind] = m.end()
            good = token_checksum(m[1]) == m[2]
        else:
            continue
        if good:
            found.append((kind, start, m.end()))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def redacted(text: str, spans: list[tuple[str, int, int]]) -> str:
    """``text`` with each stretch of spans replaced by ``[secret]``."""
    parts, done = [], 0
    for _, start, end in sorted(spans, key=lambda x: x[1]):
        if start >= done:
            parts += [text[done:start], "[secret]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        spans, texts = [], []
        for value in batch.column("text"):
            text = value.as_py()
            found = secret_spans(text) if text else []
            spans.append([{"kind": k, "start": a, "end": b} for k, a, b in found])
            texts.append(redacted(text, found) if found else text)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(spans, _SPANS), pa.array(texts, pa.string())],
                                         names=["doc_id", "spans", "redacted"])


def scan_secrets(documents: DataFrame) -> DataFrame:
    """``doc_id, spans, redacted`` for each row of ``documents(doc_id, text)``:
    the secrets found and the text without them.

    Null and empty texts have no spans and stay as they are; other columns are
    ignored; repeated rows give repeated results.
    """
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        _scan, "doc_id long, spans array<struct<kind:string,start:int,end:int>>, redacted string")


def redact_documents(documents: DataFrame) -> DataFrame:
    """``documents`` with secrets blanked out of ``text``, and ``n_chars``, if
    there, counted again where that changed the text.  All rows and columns
    stay."""
    def redact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, sizes = [], batch.column("n_chars").to_pylist() if "n_chars" in batch.schema.names else None
            for i, value in enumerate(batch.column("text")):
                text = value.as_py()
                if text and (found := secret_spans(text)):
                    text = redacted(text, found)
                    if sizes:
                        sizes[i] = len(text)
                texts.append(text)
            for name, values in (("text", texts), ("n_chars", sizes)):
                if values is not None:
                    at = batch.schema.get_field_index(name)
                    batch = batch.set_column(at, name, pa.array(values, batch.schema.field(at).type))
            yield batch

    return documents.mapInArrow(redact, documents.schema)


def span_digest(spans, kinds: tuple[str, ...] | None = None):
    """Spans as ``kind:start:end``, comma-joined, in their order; with
    ``kinds``, only those."""
    if kinds:
        spans = F.filter(spans, lambda x: x.kind.isin(*kinds))
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x.kind, x.start, x.end)), ",")


def span_count(spans, kind: str):
    return F.size(F.filter(spans, lambda x: x.kind == kind)).cast("long")


def find_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of the whole corpus, as counts and digests."""
    spans = F.col("spans")
    return scan_secrets(storage.read(spark, folder, "documents")).select(
        "doc_id", *(span_count(spans, k).alias(f"n_{k}") for k in KINDS[:3]),
        F.sha2(span_digest(spans, KINDS[:3]), 256).alias("base_sha256"), span_digest(spans).alias("spans"),
        span_count(spans, "checked").alias("n_checked"))
