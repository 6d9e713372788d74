"""From raw documents to packed training sequences, one stage after another.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the one before kept.  All but the last return the columns
of ``documents``.  :func:`run` writes each stage's result to the shared folder and reads it again, so
that a stage is computed once and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stagewise.llm import language_id, line_templates, near_duplicates, packing, repeated_passages
from stagewise.llm.tables import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents without a letter or in no known language."""
    return language_id.without_unknown_languages(docs)


def drop_recurring_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut lines that recur across documents out of all but the first."""
    return line_templates.without_recurring_lines(docs).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return near_duplicates.without_near_duplicates(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Cut long passages out of documents if a document with a smaller id has them too."""
    return repeated_passages.without_repeated_passages(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_recurring_lines),
    ("near_duplicates", drop_near_duplicates),
    ("passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of ``base_dir``."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir))
    return docs
