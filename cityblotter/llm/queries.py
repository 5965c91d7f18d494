"""The corpus operators applied to whole tables with production settings; each takes (spark, tables_root)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cityblotter.llm.licenses import scan_licenses
from cityblotter.llm.main_text import extract_main_text
from cityblotter.llm.mixing import mix_sources
from cityblotter.llm.near_vectors import near_vectors
from cityblotter.llm.packing import pack_documents
from cityblotter.llm.repeated_text import find_repeated_text
from cityblotter.llm.repetition import repetition_rules
from cityblotter.llm.secret_scan import scan_secrets, summarize_secrets
from cityblotter.llm.shingle_join import shingle_components
from cityblotter.llm.tokens import token_prefixes, with_token_budget
from cityblotter.llm.toxicity import score_severity, train_severity


def near_copy_groups(spark: SparkSession, tables_root: str) -> DataFrame:
    """Components of documents whose five-word shingle sets are at least 75% alike."""
    return shingle_components(spark, spark.read.parquet(f"{tables_root}/documents.parquet"))


def repeated_text_removed(spark: SparkSession, tables_root: str) -> DataFrame:
    """Documents without the 50-byte strings that documents of smaller id hold too, as counts and a digest."""
    found = find_repeated_text(spark, spark.read.parquet(f"{tables_root}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, tables_root: str) -> DataFrame:
    """All documents' tokens laid into training sequences of 2048."""
    return pack_documents(spark, spark.read.parquet(f"{tables_root}/documents.parquet"))


def token_counts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Exact token counts of all documents, and which of them pass a budget of 2048."""
    return with_token_budget(token_prefixes(spark.read.parquet(f"{tables_root}/documents.parquet")))


def repetition_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Repetition measures of all documents and whether their quality suffices."""
    return repetition_rules(spark.read.parquet(f"{tables_root}/documents.parquet"))


def source_mixture(spark: SparkSession, tables_root: str) -> DataFrame:
    """How many words a training mixture takes from each document, by source weights."""
    mixed = mix_sources(spark, spark.read.parquet(f"{tables_root}/documents.parquet"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("epochs") * F.col("size")).alias("taken"), "source")


def near_duplicate_vectors(spark: SparkSession, tables_root: str) -> DataFrame:
    """Vectors with a cosine of 0.95 or more to others: their links and components."""
    return near_vectors(spark, spark.read.parquet(f"{tables_root}/embeddings.parquet"))


def toxicity_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Expected severity of abuse in every document, from a model fitted on the labelled ones."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    model = train_severity(docs, spark.read.parquet(f"{tables_root}/labels.parquet"))
    return score_severity(spark, docs, model)


def license_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Licences that documents name."""
    return scan_licenses(spark.read.parquet(f"{tables_root}/documents.parquet"))


def page_texts(spark: SparkSession, tables_root: str) -> DataFrame:
    """Main text of all web pages."""
    return extract_main_text(spark.read.parquet(f"{tables_root}/pages.parquet"))


def secret_report(spark: SparkSession, tables_root: str) -> DataFrame:
    """Where documents hold keys, tokens and passwords."""
    return summarize_secrets(scan_secrets(spark.read.parquet(f"{tables_root}/documents.parquet")))
