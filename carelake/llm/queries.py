"""Ready-to-run corpus jobs; each reads its tables from a folder and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carelake.llm import (
    decontaminate,
    language,
    main_text,
    near_duplicates,
    near_vectors,
    pieces,
    quality,
    repeats,
    top_matches,
    toxicity,
)


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Classes of documents that share most of their five-word shingles."""
    return near_duplicates.near_duplicate_classes(table(spark, root, "documents"))


def text_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents."""
    return quality.document_quality(table(spark, root, "documents"), table(spark, root, "labels"))


def text_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity scores of all documents."""
    return toxicity.document_toxicity(table(spark, root, "documents"), table(spark, root, "labels"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document comes from benchmark passages."""
    found = decontaminate.benchmark_overlap(table(spark, root, "documents"), table(spark, root, "benchmark"))
    return found.drop("items")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five best matches of every fiftieth vector."""
    return top_matches.nearest_of_every_fiftieth(table(spark, root, "embeddings"))


def text_language(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document."""
    return language.document_languages(table(spark, root, "documents"))


def page_articles(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    return main_text.page_texts(table(spark, root, "pages"))


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """The SentencePiece tokens of every document."""
    return pieces.encoded_documents(table(spark, root, "documents"), pieces.Pieces.load())


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """How much of each document repeats passages of documents with smaller ids."""
    found = repeats.without_repeats(table(spark, root, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return near_vectors.near_vectors(table(spark, root, "embeddings"))
