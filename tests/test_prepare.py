"""Imputation, stamping and time partitions."""

from __future__ import annotations

from pyspark.sql import functions as F

from orchard.operators import prepare
from tests.compare import utc


def test_imputation_of_each_kind(spark):
    df = spark.createDataFrame(
        [(None, float("nan"), None, "", None), (3, 1.5, "x", " ", True)],
        "i int, d double, s string, e string, b boolean",
    )
    out = prepare.impute_string(prepare.impute_numeric(df), "N/A").collect()
    assert (out[0].i, out[0].d, out[0].s, out[0].e, out[0].b) == (0, 0.0, "N/A", "", None)
    assert (out[1].i, out[1].s, out[1].e) == (3, "x", " ")
    assert dict(prepare.impute_numeric(df).dtypes)["i"] == "int"


def test_partitions_and_event_text_ignore_the_session_time_zone(spark):
    df = spark.createDataFrame([(utc(2024, 1, 1, 2, 3, 4, 5999),)], "t timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        parts = prepare.derive_time_partitions(df, "t").first()
        text = prepare.stamp_event_time(df, F.col("t")).first().created_time
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (parts.year, parts.month, parts.day, parts.hour) == (2024, "01", "01", "02")
    assert text == "2024-01-01T02:03:04.005Z"


def test_text_event_time_partitions(spark):
    df = spark.createDataFrame([("2024-03-05T10:00:00Z",), ("2024-12-31T23:59:59.999Z",)], "created_time string")
    got = [(r.year, r.month, r.day, r.hour) for r in prepare.derive_time_partitions(df, "created_time").collect()]
    assert got == [(2024, "03", "05", "10"), (2024, "12", "31", "23")]


def test_audit_columns_truncate_toward_the_past(spark):
    df = spark.createDataFrame([(utc(1969, 12, 31, 23, 59, 59, 999500),), (utc(2024, 1, 1, 0, 0, 0, 1999),)], "t timestamp")
    rows = prepare.stamp_audit_columns(df, F.col("t")).collect()
    assert [(r.api_invocation_time, r.write_time, r.is_deleted) for r in rows] == [(-1, -1, False), (1704067200001, 1704067200001, False)]


def test_label_filter_reads_text_as_a_number(spark):
    df = spark.createDataFrame([("1",), ("1.0",), ("0",), ("N/A",), (None,), (" 1",)], "target string")
    got = sorted(r.target for r in prepare.filter_label(df, 1).collect())
    # surrounding blanks are read as a number too, as a numeric cast does
    assert got == [" 1", "1", "1.0"]


def test_select_features_drops_non_features_in_order(spark):
    df = spark.createDataFrame([], "customer_id string, age int, target string, b int, created_time string, year int, version_rank int")
    assert prepare.select_features(df).columns == ["age", "b"]


def test_only_decimal_numbers_are_labels(spark):
    texts = ["1", "1.0", " 1", "1e0", "1d", "1f", "0x1p0", "1\n2", "", None]
    df = spark.createDataFrame([(t,) for t in texts], "target string")
    assert [r.target for r in prepare.filter_label(df, 1).collect()] == ["1", "1.0", " 1", "1e0"]
