"""Named tables stored as Parquet under one folder."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``; the schema comes from the Parquet footer."""
    return scan_parquet(spark, f"{root.rstrip('/')}/{name}.parquet")


def scan_parquet(spark: SparkSession, path: str, schema=None) -> DataFrame:
    """Read a Parquet file or folder, under ``schema`` when one is given."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_if_exists(spark: SparkSession, path: str, schema) -> DataFrame | None:
    """A Parquet table, or None where nothing was written yet; any other failure is raised."""
    try:
        return scan_parquet(spark, path, schema)
    except AnalysisException as e:
        if e.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
