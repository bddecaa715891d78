"""Row numbers from range partitions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from orchard.operators.encode import fit_vocabulary, kept_labels
from orchard.operators.ranks import numbered


@pytest.fixture()
def many_partitions(spark):
    """Keeps small partitions apart, so that every group spans several of them."""
    changed = {"spark.sql.shuffle.partitions": "7", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name) for name in changed}
    for name, value in changed.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_numbers_follow_the_order_within_each_group(spark, many_partitions):
    rows = [(g, v) for g, size in (("a", 1), ("b", 500), ("c", 40)) for v in range(size)]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, "g string, v int")
    assert {(r.g, r.v): r.at for r in numbered(df, [F.desc("v")], "at", "g").collect()} == {
        (g, v): {"a": 1, "b": 500, "c": 40}[g] - 1 - v for g, v in rows
    }
    assert [r.v for r in numbered(df.where("g = 'b'"), [F.col("v")], "at").orderBy("at").collect()] == list(range(500))
    assert numbered(df.where("false"), [F.col("v")], "at", "g").collect() == []


def test_tied_labels_of_one_column_are_ranked_in_several_tasks(spark, many_partitions):
    labels = [f"label {i}" for i in range(300)] + ["common"] * 3
    vocab = fit_vocabulary(spark.createDataFrame([(x, "only") for x in labels], "big string, small string"), ["big", "small"])
    expected = ["common", *sorted(labels[:300])]
    assert [r.label for r in vocab.where("feature = 'big'").orderBy("idx").collect()] == expected
    assert [tuple(r) for r in vocab.where("feature = 'small'").collect()] == [("small", "only", 303, 0)]
    assert {r.label for r in kept_labels(vocab).collect()} == set(expected[:-1])
