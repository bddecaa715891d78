"""Queries over raw landed CSV lines: parsing, validation and quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orchard.schema import FeatureGroup
from orchard.session import run_folder
from orchard.sources import csv_lines
from orchard.sources.tables import read_table


GROUP = "customer-profile-v1"


def _lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "landing_lines")


def landing_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw customer lines parsed into typed rows by position; bad integers become null."""
    return csv_lines.parse_customer_lines(_lines(spark, root))


def request_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Raw request lines parsed into one customer id per line."""
    return csv_lines.parse_request_lines(_lines(spark, root))


def _group(spark: SparkSession, root: str) -> FeatureGroup:
    return FeatureGroup.from_defs(read_table(spark, root, "feature_defs"), GROUP)


def ingest_conformed(spark: SparkSession, root: str) -> DataFrame:
    """Customer lines that conform to the declared types, typed as the store declares."""
    group = _group(spark, root)
    return csv_lines.conformed_rows(csv_lines.validate_customer_lines(_lines(spark, root), group), group)


def quarantine_summary(spark: SparkSession, root: str) -> DataFrame:
    """Customer data lines per landed file that were accepted or rejected, by reason: a
    per-file view of what validation kept out of the log."""
    return csv_lines.validation_summary(csv_lines.validate_customer_lines(_lines(spark, root), _group(spark, root)))


def ingest_rejected(spark: SparkSession, root: str) -> DataFrame:
    """Customer lines that fail validation, written to a quarantine table with the first
    rule broken, and read back."""
    rejected = csv_lines.rejected_rows(csv_lines.validate_customer_lines(_lines(spark, root), _group(spark, root)))
    path = run_folder(spark, "quarantine")
    rejected.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
