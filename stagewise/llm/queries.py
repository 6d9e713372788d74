"""The text operators applied, with production parameters, to whole tables: functions of (spark, base_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stagewise.llm import (
    language_id,
    line_templates,
    near_duplicates,
    packing,
    perplexity,
    quality_rules,
    repeated_passages,
    source_mixing,
    unigram_pieces,
    vector_search,
    web_archive,
)
from stagewise.llm.tables import shared_folder

#: One vector in so many is a query of the search.
QUERY_STEP = 20
#: Weights of the sources in a mix, in turn.
MIX_WEIGHTS = (5, 2, 1)


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document; a third of the documents is kept from training."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text", "lang")
    model = language_id.fit_language_model(docs.where(~language_id.held_out()))
    found = language_id.identify_languages(docs, model)
    return found.select("doc_id", language_id.held_out().alias("held_out"), "lang_pred", "score")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's fingerprint and near-duplicate group."""
    return near_duplicates.near_duplicate_groups(_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """All pages written to web archives and read back: payload sizes and digests, and which page each revisits."""
    path = shared_folder(spark)
    web_archive.write_archives(_table(spark, base_dir, "pages"), path)
    return web_archive.read_archives(spark, path)


def document_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document as the ids of its most likely vocabulary pieces."""
    trie = unigram_pieces.load_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return unigram_pieces.encode_texts(_table(spark, base_dir, "documents"), trie)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents as token pieces in sequences of a training batch."""
    return packing.pack_documents(_table(spark, base_dir, "documents"))


def vector_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The best matches among all vectors for one vector in ``QUERY_STEP``."""
    vectors = _table(spark, base_dir, "embeddings")
    return vector_search.nearest_vectors(vectors.where(F.col("vec_id") % QUERY_STEP == 0), vectors)


def document_perplexity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's perplexity under a model of the trusted documents, and whether its language's threshold keeps it."""
    return perplexity.judge_perplexity(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's rule counts and quality verdict."""
    docs = _table(spark, base_dir, "documents")
    return quality_rules.judge_quality(docs, quality_rules.fit_quality_model(docs, _table(spark, base_dir, "labels")))


def document_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats passages of documents with smaller ids, and a digest of the rest."""
    return repeated_passages.passage_digests(_table(spark, base_dir, "documents"))


def document_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text without recurring lines."""
    docs = _table(spark, base_dir, "documents").select("doc_id", "text")
    return line_templates.without_recurring_lines(docs)


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document a mix of the sources by weight takes."""
    docs = _table(spark, base_dir, "documents")
    plan = source_mixing.plan_mix(docs, source_mixing.cycled_weights(docs, MIX_WEIGHTS))
    return source_mixing.mixed_words(plan, source_mixing.deal_to_shards(plan))
