"""From raw documents to token ids, in stages that each keep what the next needs.

Documents without a clear language are dropped, near copies are reduced to one,
documents that repeat a benchmark are dropped, secrets are blanked out of the
texts, and the rest is encoded.  Each stage is written before the next one reads
it, so a lost executor costs at most one stage's tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rebuy.llm import decontaminate, language, near_copies, pieces, secret_scan, storage

#: A language needs this much of the probability of all languages learned.
MIN_LANGUAGE_SCORE = 0.5


def with_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents whose text shows no language: those without letters, and
    those that no language explains better than all others together.  Without any
    labelled language only the former go."""
    return language.keep_clear_language(docs, language.fit_language_model(docs, language.piece_file()), MIN_LANGUAGE_SCORE)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the first document of each group of near copies.  Rows without a doc_id
    cannot be told apart and stay."""
    return docs.join(near_copies.near_copy_groups(docs).where("not kept").select("doc_id"), "doc_id", "left_anti")


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drops documents that hold a passage of the benchmark, but for rows without a
    doc_id."""
    found = decontaminate.contaminated_documents(docs, storage.read(spark, folder, "benchmark"))
    return docs.join(found.where("contaminated").select("doc_id"), "doc_id", "left_anti")


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Blanks secrets out of the texts; all documents stay."""
    return secret_scan.redact_documents(docs)


def as_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """SentencePiece ids of each document."""
    return pieces.encode_pieces(docs, pieces.piece_file())


STAGES = [
    ("language", with_language),
    ("near copies", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("pieces", as_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over ``documents``, each written and read again."""
    docs = storage.read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = storage.written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
