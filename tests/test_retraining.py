"""Retraining by cutoff, comparison of feature groups and scoring of request files."""

from __future__ import annotations

import math

import pytest

from orchard.operators import versions
from orchard.plans import group_comparison
from orchard.sources.csv_lines import parse_request_lines


@pytest.fixture(scope="module")
def small(data_dir):
    return f"{data_dir}/sf0.001"


def test_groups_are_compared_on_the_newest_record_of_each_customer(spark, scratch_dir):
    """Made-up customers whose class shows in their colour only; the second group declares it."""
    rows = [(f"c{i}", i % 50, "red" if i % 3 else "blue", "1" if i % 3 else "0", t) for i in range(150) for t in (1, 2)]
    rows += [(f"c{i}", None, None, "0", 0) for i in range(150)] + [(None, 1, "red", "1", 3), ("x", 1, "red", None, 3)]
    landing = spark.createDataFrame(rows, "customer_id string, size int, colour string, target string, landed_at int")
    declared = [("plain", 1, "customer_id", "record_id", "customer_id", None), ("plain", 2, "size", "measure", "size", None)]
    declared += [("coloured", p, n, r, s, v) for _, p, n, r, s, v in declared] + [("coloured", 3, "colour_red", "indicator", "colour", "red")]
    defs = spark.createDataFrame(declared, "group_name string, position int, feature_name string, role string, source_column string, label string")
    found = {r.group_name: r for r in group_comparison.compare_groups(spark, landing, defs, scratch_dir).collect()}
    assert {(r.features, r.train_rows, r.test_rows) for r in found.values()} == {(1, 120, 30), (2, 120, 30)}
    assert found["coloured"].accuracy == 1.0 > found["plain"].accuracy
