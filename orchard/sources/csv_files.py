"""Readers for landed CSV files read directly with Spark's CSV source.

Fields bind to the declared schema by position (header names are ignored), short rows
are padded with nulls, extra fields are dropped, and a field that does not parse as its
declared type (``1.5``, ``oops`` or `` 3`` for an integer) becomes null while the row is
kept. For line-level validation with a reason per rejected line, see ``csv_lines``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from orchard.schema import LANDING_SCHEMA, RAW_SCHEMA


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType = RAW_SCHEMA) -> DataFrame:
    """A CSV file or folder with a header line, typed by position under ``schema``."""
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("enforceSchema", True)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def scan_csv_requests(spark: SparkSession, path: str, key: str = "customer_id") -> DataFrame:
    """Ids to score: one header line, comma separated, ``"`` quotes, backslash escapes."""
    return (
        spark.read.schema(T.StructType([T.StructField(key, T.StringType())]))
        .option("header", True)
        .option("sep", ",")
        .option("quote", '"')
        .option("escape", "\\")
        .csv(path)
    )


def landed_from_csv(spark: SparkSession, path: str, batch_id: int, landed_at: str) -> DataFrame:
    """Raw rows of one landed CSV batch with its batch id, arrival time (ISO-8601 UTC
    text, given by the caller) and source file, in the landing layout."""
    raw = scan_csv_typed(spark, path)
    stamped = raw.select(
        *raw.columns,
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.to_timestamp(F.lit(landed_at.replace("Z", "+00:00"))).alias("landed_at"),
        F.input_file_name().alias("source_file"),
    )
    return stamped.select(*[f.name for f in LANDING_SCHEMA.fields])
