"""From raw documents to packed training sequences: each stage works on what the one before it kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityblotter.llm.mixing import take_mixture
from cityblotter.llm.packing import pack_documents
from cityblotter.llm.repeated_text import remove_repeated_text
from cityblotter.llm.shingle_join import drop_near_copies
from cityblotter.llm.toxicity import drop_toxic, train_severity
from cityblotter.session import scratch_path


def toxicity(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Drop documents that are likely toxic."""
    return drop_toxic(spark, docs, train_severity(docs, spark.read.parquet(f"{tables_root}/labels.parquet")))


def near_copies(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(spark, docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Cut passages out of all documents but the first that hold them."""
    return remove_repeated_text(spark, docs)


def mixture(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Take documents so that every source has its share of words."""
    return take_mixture(spark, docs)


def packing(spark: SparkSession, docs: DataFrame, tables_root: str) -> DataFrame:
    """Lay the documents' tokens into training sequences."""
    return pack_documents(spark, docs)


STAGES = [("toxicity", toxicity), ("near copies", near_copies), ("repeated passages", repeated_passages),
          ("mixture", mixture), ("packing", packing)]


def run(spark: SparkSession, tables_root: str) -> DataFrame:
    """Apply all stages to the documents table; each result is written once and read again by the next stage."""
    docs = spark.read.parquet(f"{tables_root}/documents.parquet")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_root).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
