"""Personal data in text: e-mail and IP addresses, card and phone numbers.

Plain patterns find the usual forms.  A semi-Markov conditional random field finds
others, such as phone numbers without a country code: it scores whole candidate
segments by features of their shape, and one pass over a stretch of digits and
marks chooses boundaries and kinds together.  Segments have a bounded number of
parts, so the work grows with the text's length.  The field learns from what the
patterns find; its segments are added where it is sure of them.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import accumulate
from math import exp, log

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rebuy.llm import storage
from rebuy.llm.secret_scan import span_count, span_digest

KINDS = ("email", "ip", "card", "phone")
#: Documents that a fit reads at most, about, and its passes over their stretches.
FIT_TEXTS, FIT_ROUNDS, FIT_STEP = 3000, 8, 0.3
#: Parts of a segment at most, and how sure the field must be of one.
SEGMENT_PARTS, SURE = 14, 0.95

_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile("[0-9]")
#: Stretches that may hold personal data, and their parts.
_STRETCH = re.compile(r"(?<![^\W_])[+(]?[0-9][0-9 ().+/-]{5,}[0-9](?![^\W_])")
_PART = re.compile(r"[0-9]+|[^0-9]")

Span = tuple[str, int, int]


def passes_luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _digits(text: str) -> str:
    return "".join(_DIGIT.findall(text))


def is_ip(text: str) -> bool:
    parts = [p.lstrip("0") for p in text.split(".")]
    return len(parts) == 4 and all(len(p) <= 3 and int(p or 0) <= 255 for p in parts)


def pattern_spans(text: str) -> list[Span]:
    """Spans of the plain patterns, by kind and start; those of a kind do not
    overlap, and what fails its check is skipped as a whole."""
    found, done, at = [], 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            found.append(("email", start, domain.end()))
        done = domain.end() if domain else at + 1
        at = text.find("@", done)
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if is_ip(m[0])]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 16 and 16 <= len(digits := _digits(m[0])) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 8 <= len(_digits(m[0])) <= 15]
    return found


def features(text: str) -> tuple[str, ...]:
    """What the shape of a whole segment tells."""
    groups = [len(g) for g in re.findall("[0-9]+", text)]
    marks = "".join(sorted({c for c in text if not c.isdigit()}))
    n = sum(groups)
    checks = ("luhn " if 13 <= n <= 19 and passes_luhn(_digits(text)) else "") + ("ip" if set(marks) == {"."} and is_ip(text) else "")
    return ("any", f"digits {min(n, 20)}", f"marks {marks}", f"checks {checks} {n >= 13}", f"last groups {groups[-2:]}",
            f"groups {min(len(groups), 6)}", f"ends {text[0].isdigit()} {text[-1].isdigit()}")


Weights = dict[tuple[str, str], float]


def _add_logs(values: list[float]) -> float:
    top = max(values)
    return top + log(sum(exp(v - top) for v in values))


def segment_chances(parts: list[str], weights: Weights) -> dict[tuple[int, int, str], float]:
    """Probability of each segment of some kind, given all parts.  Parts outside
    of segments score nothing."""
    n, scores = len(parts), {}
    for start in range(n):
        if parts[start] in " )./-":
            continue
        for end in range(start + 1, min(n, start + SEGMENT_PARTS) + 1):
            if parts[end - 1].isdigit():
                told = features("".join(parts[start:end]))
                for kind in KINDS[1:]:
                    scores[start, end, kind] = sum(weights.get((kind, f), 0.0) for f in told)
    into, out = defaultdict(list), defaultdict(list)
    for (start, end, _), score in scores.items():
        into[end].append((start, score))
        out[start].append((end, score))
    before, after = [0.0] * (n + 1), [0.0] * (n + 1)
    for i in range(1, n + 1):
        before[i] = _add_logs([before[i - 1], *(before[j] + s for j, s in into[i])])
    for i in range(n - 1, -1, -1):
        after[i] = _add_logs([after[i + 1], *(after[j] + s for j, s in out[i])])
    return {(a, b, kind): exp(before[a] + s + after[b] - before[n]) for (a, b, kind), s in scores.items()}


def fit_segments(stretches: list[tuple[str, list[Span]]]) -> Weights:
    """Weights that make the given spans of each stretch likely, by gradient
    steps on the log-likelihood."""
    weights: Weights = defaultdict(float)
    for _ in range(FIT_ROUNDS):
        for text, spans in stretches:
            parts = _PART.findall(text)
            ends = dict(zip([0, *accumulate(map(len, parts))], range(len(parts) + 1)))
            true = {(ends[a], ends[b], kind) for kind, a, b in spans if a in ends and b in ends}
            for segment, chance in segment_chances(parts, weights).items():
                step = FIT_STEP * ((segment in true) - chance)
                if abs(step) > 1e-3:
                    for f in features("".join(parts[segment[0]:segment[1]])):
                        weights[segment[2], f] += step
    return dict(weights)


def found_stretches(text: str, spans: list[Span]) -> Iterator[tuple[int, str, list[Span]]]:
    """Start and text of each stretch, with the spans inside it."""
    for m in _STRETCH.finditer(text):
        yield m.start(), m[0], [(k, a - m.start(), b - m.start()) for k, a, b in spans if m.start() <= a and b <= m.end()]


def personal_spans(text: str, weights: Weights) -> list[Span]:
    """Spans of the patterns and, where they found nothing, of the field; by kind
    as listed, then by start."""
    spans = pattern_spans(text)
    added = []
    for at, stretch, inside in found_stretches(text, spans) if _DIGIT.search(text) else ():
        covered = sum(len(_digits(stretch[a:b])) for _, a, b in inside)
        if len(_digits(stretch)) - covered < 7:
            continue
        parts = _PART.findall(stretch)
        starts = list(accumulate(map(len, parts), initial=at))
        for (a, b, kind), chance in segment_chances(parts, weights).items():
            if chance >= SURE and not any(x < starts[b] and starts[a] < y for _, x, y in spans):
                added.append((kind, starts[a], starts[b]))
    return sorted(spans + added, key=lambda x: (KINDS.index(x[0]), x[1]))


_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))


def _as_rows(spans: list[Span]) -> list[dict]:
    return [{"kind": k, "start": a, "end": b} for k, a, b in spans]


def fit_from_patterns(documents: DataFrame) -> Weights:
    """Fit the field on a bounded sample of ``documents(doc_id, text)``."""
    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(s, _as_rows(inside)) for x in batch.column("text") for text in [x.as_py() or ""]
                     for _, s, inside in found_stretches(text, pattern_spans(text)) if len(s) <= 80]
            yield pa.RecordBatch.from_arrays([pa.array([s for s, _ in found], pa.string()), pa.array([x for _, x in found], _SPANS)],
                                             names=["stretch", "spans"])

    steps = 1 << 30
    share = max(1.0, documents.count() / FIT_TEXTS)
    sample = documents.where(F.pmod(F.xxhash64("doc_id", F.lit("fit")), F.lit(steps)) * share < steps)
    rows = sample.select(F.col("text").cast("string").alias("text")).mapInArrow(
        stretches, "stretch string, spans array<struct<kind:string,start:int,end:int>>").collect()
    return fit_segments(sorted((r.stretch, [tuple(s) for s in r.spans]) for r in rows))


def scan_personal_data(documents: DataFrame, weights: Weights) -> DataFrame:
    """``doc_id, base, spans`` for each row of ``documents(doc_id, text)``: what
    the patterns find, and all that is found, as kind, start and end in code
    points.  Null and empty texts have no spans; other columns are ignored."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [x.as_py() or "" for x in batch.column("text")]
            found = [personal_spans(t, weights) for t in texts]
            base = [pattern_spans(t) if f else [] for t, f in zip(texts, found)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([_as_rows(s) for s in x], _SPANS) for x in (base, found))],
                names=["doc_id", "base", "spans"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    rows = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return rows.mapInArrow(scan, f"doc_id long, base {spans}, spans {spans}")


def find_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data of the whole corpus, as counts and digests."""
    documents = storage.read(spark, folder, "documents")
    base = F.col("base")
    return scan_personal_data(documents, fit_from_patterns(documents)).select(
        "doc_id", *(span_count(base, k).alias(f"n_{k}") for k in KINDS),
        F.sha2(span_digest(base), 256).alias("base_sha256"), span_digest(F.col("spans")).alias("spans"))
