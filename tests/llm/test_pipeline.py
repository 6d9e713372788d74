"""The corpus pipeline on small tables: each stage's decision takes effect, and clean documents stay."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_keep_clean_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    extra = spark.createDataFrame([(10_001, None, None, None, None), (10_002, "12 34", "en", "made up", 5)], docs.schema)
    docs, columns = docs.union(extra), docs.columns
    before = docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, sf0001).cache()
        assert docs.columns == columns
        assert docs.where("doc_id > 10000").count() == 0, name
    assert 0.7 * before < docs.count() < before
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, sf0001)
    assert packed.select("doc_id").distinct().count() == docs.count()


def test_documents_without_labels_stay(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, sf0001)
    assert kept.count() == docs.where(r"text rlike '\\p{L}'").count() > 150


def test_an_empty_table_passes_all_stages(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, sf0001)
        assert docs.count() == 0


def test_many_languages_stay(spark):
    """Forty invented languages of the same letters, each with words of its own."""
    random, rows = np.random.default_rng(11), []
    for language in range(40):
        words = ["".join(random.choice(list("abcdefghijklmnoprstuvz"), random.integers(2, 9))) for _ in range(60)]
        rows += [(language * 100 + k, " ".join(random.choice(words, 150)), f"l{language:02}", "made up", 0) for k in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    assert corpus_pipeline.keep_known_languages(spark, docs, "").count() >= 0.99 * len(rows)
