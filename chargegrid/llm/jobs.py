"""Jobs over landed tables: each takes ``(spark, data_dir)`` and returns its whole result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from chargegrid.llm import (
    decontamination,
    fill_in_middle,
    filter_audit,
    languages,
    licenses,
    lines,
    near_copies,
    packing,
    page_text,
    repeats,
    sharding,
    token_files,
    vectors,
)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of 4096 tokens."""
    return packing.pack_documents(_table(spark, data_dir, "documents"))


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents, written as a token store and read back."""
    return token_files.tokenize_documents(_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in 40 shards that can grow."""
    return sharding.shard_documents(_table(spark, data_dir, "documents"), 40)


def near_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with their group of near copies, by runs of four words."""
    return near_copies.near_copies(_table(spark, data_dir, "documents"), size=4, similarity_pct=80)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items and the shared passages."""
    return decontamination.find_leaks(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of all documents, from a model fitted on three quarters of them."""
    return languages.identify_languages(_table(spark, data_dir, "documents"))


def license_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences that each document states."""
    return licenses.scan_licenses(_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages to remove from documents because an earlier place has them."""
    return repeats.repeated_passages(_table(spark, data_dir, "documents"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """All vectors with their links to near copies and their group."""
    return vectors.near_vectors(_table(spark, data_dir, "embeddings"))


def near_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All lines of documents with their links to lines of nearly the same words and their group."""
    return lines.similar_lines(_table(spark, data_dir, "documents"))


def middle_filling_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents cut and rearranged for filling in the middle, as digests of the results."""
    return fill_in_middle.fill_in_middle(_table(spark, data_dir, "documents"), seed=7, with_text=False)


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """What five quality filters remove from all documents, in every order."""
    return filter_audit.audit_filters(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of all web pages."""
    return page_text.extract_text(_table(spark, data_dir, "pages"))
