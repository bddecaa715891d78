"""From landed files to predictions, run after run."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from orchard.plans import landed_files
from orchard.schema import RAW_FIELDS
from orchard.sources.tables import read_table

LINES = "source_file string, feed string, line_no long, line string"


def _file(spark, name, feed, *lines):
    return spark.createDataFrame([(name, feed, i, line) for i, line in enumerate(["header", *lines], 1)], LINES)


def _customer(key, income, target):
    """A made-up customer line whose class follows the income."""
    given = {"customer_id": key, "annual_income": income, "target": target}
    return ",".join(str(given.get(name, "")) for name, _ in RAW_FIELDS)


def _found(df):
    return sorted((r.source_file, r.line_no, r.customer_id, r.prediction) for r in df.collect())


def test_every_request_line_of_a_customer_is_scored(spark, sf):
    lines = read_table(spark, sf, "landing_lines")
    known = landed_files.parse_customer_lines(lines).select("customer_id").distinct()
    expected = landed_files.parse_request_lines(lines).join(known, "customer_id").select("source_file", "line_no", "customer_id")
    found = landed_files.landed_files_to_predictions(spark, sf)
    assert found.drop("prediction").exceptAll(expected).count() == 0 and found.count() == expected.count() > 0
    assert found.groupBy("customer_id").agg(F.countDistinct("prediction").alias("n")).where("n > 1").count() == 0
