"""The corpus jobs as functions of a session and a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.llm import (conversation_trie, decontamination, html_text, language_model, lexical_search, mixing, packing,
                           personal_data, quality_model, quality_rules, sharding, similarity)
from tidewater.session import table


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """E-mail and IP addresses, card and phone numbers in every document."""
    return personal_data.document_personal_data(table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's shard of 16, its place there, and its shard if there were 17."""
    return sharding.document_shards(table(spark, data_dir, "documents"))


def document_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's log probability under a subword lattice learned from the others."""
    return language_model.document_scores(table(spark, data_dir, "documents"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document stands in benchmark items, and in which."""
    return decontamination.benchmark_overlap(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The chance that each document is of good quality."""
    return quality_model.document_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a 4-gram Jaccard similarity of 0.85 or more."""
    return similarity.document_groups(table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.page_texts(table(spark, data_dir, "pages"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents pass the quality rules, with the counts behind it."""
    return quality_rules.quality_verdicts(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of sources with weights 5, 2, 1 takes."""
    return mixing.mixed_words(table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's place in training sequences of 2,048 tokens."""
    return packing.packed_documents(table(spark, data_dir, "documents"))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of conversations whose groups of 20 share first turns."""
    return conversation_trie.forked_trie(table(spark, data_dir, "conversations"))


def item_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return lexical_search.ranked_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
