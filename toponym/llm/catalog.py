"""The document operators applied to a folder of tables.

Each function takes ``(spark, tables_dir)`` and returns its result for the whole
table: ``documents``, or ``pages`` for the text of web pages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from toponym.llm import (
    decontamination,
    jaccard_join,
    language_id,
    license_scan,
    page_text,
    quality_classifier,
    quality_rules,
    secret_scan,
    source_mixing,
    token_counts,
    toxicity,
)
from toponym.sources.tables import read_table


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The article of every web page."""
    return page_text.extract_pages(read_table(spark, tables_dir, "pages", "page_id", "url", "html"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document; a fourth of them, ``held_out``, is never learned from."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    held_out = language_id.fold("doc_id", 4) == 2
    model = language_id.train_language_model(documents.where(~held_out))
    return language_id.predict_languages(documents, model).withColumn("held_out", held_out)


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size of each document's shingle set, and its component of near-duplicates."""
    return jaccard_join.jaccard_components(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of the sources by target weights takes."""
    return source_mixing.mix_sources(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or with other parameters."""
    return decontamination.find_leaks(read_table(spark, tables_dir, "documents", "doc_id", "text"), read_table(spark, tables_dir, "benchmark"))


def line_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every line of every document, from one encoding of the document."""
    return token_counts.section_tokens(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned quality score per document; labels of a fifth of them, ``held_out``, are never learned from."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = language_id.fold("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels", "doc_id", "quality").where(~held_out)
    model = quality_classifier.train_quality_model(documents, labels)
    return quality_classifier.score_quality(documents, model).withColumn("held_out", held_out)


def secret_findings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Possible credentials in the documents, with the forest's verdict on each."""
    return secret_scan.scan_secrets(read_table(spark, tables_dir, "documents", "doc_id", "text", "source"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licence notices in the documents."""
    return license_scan.scan_licenses(read_table(spark, tables_dir, "documents", "doc_id", "text"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures of each document's text, and whether the quality rules keep it."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text", "lang")
    return quality_rules.quality_measures(documents, quality_rules.language_references(documents))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A learned toxicity score per document; labels of a fifth of them, ``held_out``, are never learned from."""
    documents = read_table(spark, tables_dir, "documents", "doc_id", "text")
    held_out = language_id.fold("doc_id", 5) == 0
    labels = read_table(spark, tables_dir, "labels", "doc_id", "toxic").where(~held_out)
    model = toxicity.train_toxicity_model(documents, labels)
    return toxicity.score_toxicity(documents, model).withColumn("held_out", held_out)
