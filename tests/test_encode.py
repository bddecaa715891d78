"""Vocabularies, indices, one-hot vectors and indicator columns, including parity with
MLlib's StringIndexer and OneHotEncoder."""

from __future__ import annotations

import pytest
from pyspark.ml.feature import OneHotEncoder, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from orchard.operators import encode
from orchard.schema import FeatureGroup, Indicator
from orchard.sources.tables import read_table


def _letters(spark, values):
    return spark.createDataFrame([(v,) for v in values], "c string")


def test_vocabulary_orders_by_count_then_label(spark):
    vocab = encode.fit_vocabulary(_letters(spark, list("cccbbaaz")), ["c"])
    assert [(r.label, r.idx) for r in vocab.orderBy("idx").collect()] == [("c", 0), ("a", 1), ("b", 2), ("z", 3)]


def test_index_and_one_hot_of_unseen_and_null(spark):
    df = _letters(spark, list("cccbbaaz"))
    labels = encode.fit_vocabulary(df, ["c"], None)
    probe = _letters(spark, ["a", "q", None])
    idx = {r.c: r.c_idx for r in encode.index_categories(probe, labels, ["c"], keep=["c"]).collect()}
    assert idx == {"a": 1.0, "q": 4.0, None: 4.0}
    vecs = {r.c: r.c_vec for r in encode.one_hot_vectors(probe, labels, ["c"], keep=["c"]).collect()}
    assert vecs == {"a": [0.0, 1.0, 0.0, 0.0], "q": [0.0] * 4, None: [0.0] * 4}


def test_a_column_may_have_any_number_of_labels(spark):
    df = spark.range(20_000).select(F.format_string("%05d", "id").alias("c"))
    vocab = encode.fit_vocabulary(df, ["c"])
    indexed = encode.index_categories(df, vocab, ["c"], keep=["c"])
    assert indexed.where(F.col("c").cast("double") == F.col("c_idx")).count() == 20_000
    long = encode.indicator_columns_long(df.where("c in ('00007', '19999')"), encode.kept_labels(vocab), ["c"], keep=["c"])
    assert long.agg(F.count(F.lit(1)), F.sum("value")).first()[:] == (2 * 19_999, 1)


def test_indicators_of_baseline_unseen_and_null_are_all_zero(spark):
    df = _letters(spark, ["z", "q", None, "c"])
    out = encode.indicator_columns(df, {"c": ["c", "a", "b"]})
    assert out.columns == ["c_c", "c_a", "c_b"]
    assert [tuple(r) for r in out.collect()] == [(0, 0, 0), (0, 0, 0), (0, 0, 0), (1, 0, 0)]


def test_one_label_gives_no_indicator_column(spark):
    df = _letters(spark, ["x", "x"])
    vocab = encode.collect_vocabulary(encode.fit_vocabulary(df, ["c"]), ["c"])
    out = encode.indicator_columns(df, {c: labels[:-1] for c, labels in vocab.items()})
    assert out.columns == []


@pytest.mark.parametrize("labels", [["a b", "a_b"], ["Male", "male"]])
def test_indicator_name_collision_raises(spark, labels):
    with pytest.raises(ValueError, match="collision"):
        encode.indicator_columns(_letters(spark, labels), {"c": labels})


def test_kept_labels_flag_collisions(spark):
    df = spark.createDataFrame([("Male",), ("male",), ("Male",), ("x",)], "gender string")
    kept = encode.kept_labels(encode.fit_vocabulary(df, ["gender"]))
    rows = {r.label: (r.column_name, r.collides) for r in kept.collect()}
    assert rows == {"Male": ("gender_male", True), "male": ("gender_male", True)}


def test_declared_label_that_is_null_matches_nothing(spark):
    group = FeatureGroup("g", (), (Indicator("c_x", "c", None), Indicator("c_a", "c", "a")))
    df = _letters(spark, [None, "a"])
    out = df.select(*encode.declared_indicators(df, group)).collect()
    assert [tuple(r) for r in out] == [(0, 0), (0, 1)]


def test_parity_with_mllib_indexer_and_encoder(spark, sf):
    landing = read_table(spark, sf, "customer_landing").select("customer_id", "region").fillna("N/A", ["region"])
    vocab = encode.fit_vocabulary(landing, ["region"])
    indexer = StringIndexer(inputCol="region", outputCol="region_idx", handleInvalid="keep").fit(landing)
    assert indexer.labels == encode.collect_vocabulary(vocab, ["region"])["region"]
    enc = OneHotEncoder(inputCol="region_idx", outputCol="v").fit(indexer.transform(landing))
    ml = enc.transform(indexer.transform(landing)).select(vector_to_array("v").alias("v"))
    ours = encode.one_hot_vectors(landing, vocab, ["region"]).select(F.col("region_vec").alias("v"))
    assert ml.exceptAll(ours).count() == 0 and ours.exceptAll(ml).count() == 0


def test_each_feature_indicators_sum_to_zero_or_one(spark, sf):
    landing = read_table(spark, sf, "customer_landing")
    kept = encode.kept_labels(encode.fit_vocabulary(landing))
    rows = landing.withColumn("_row", F.monotonically_increasing_id())
    long = encode.indicator_columns_long(rows, kept, ("gender", "region"), keep=["_row"])
    sums = long.groupBy("_row", "feature").agg(F.sum("value").alias("s"))
    assert sums.where(~F.col("s").isin(0, 1)).count() == 0
