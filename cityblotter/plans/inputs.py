"""Shared inputs of the report jobs, read from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cityblotter.plans import staging, star
from cityblotter.sources.tables import read_table


def fire_landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "fire_calls")


def crime_landed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "crime_offenses")


def neighborhoods(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "neighborhoods")


def incidents(spark: SparkSession, root: str) -> DataFrame:
    """The wide incident table (one row per incident and containing polygon)."""
    return star.all_incidents(fire_landed(spark, root), crime_landed(spark, root), neighborhoods(spark, root))


def staged(spark: SparkSession, root: str) -> DataFrame:
    """Both staged feeds conformed, one row per staged incident."""
    return star.staged_incidents(fire_landed(spark, root), crime_landed(spark, root))


def staged_fire(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_fire(fire_landed(spark, root))


def staged_crime(spark: SparkSession, root: str) -> DataFrame:
    return staging.stage_crime(crime_landed(spark, root))


def offenses(spark: SparkSession, root: str) -> DataFrame:
    """One repaired, typed row per distinct non-NULL offense id."""
    return staging.offenses(crime_landed(spark, root))
