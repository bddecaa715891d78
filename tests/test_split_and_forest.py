"""The exact stratified split and the forest model's invariants."""

from __future__ import annotations

import hashlib
import math
from concurrent.futures import ThreadPoolExecutor
from fractions import Fraction
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from orchard.operators import  versions
from orchard.plans import training
from orchard.plans.training import fit_on_train, labelled, split_snapshot
from orchard.sources.commits import commit_record
from orchard.sources.tables import read_table


def class_quotas(counts: dict[str, int], test_size: float) -> dict[str, int]:
    """A plain reading of the quotas: proportional floors, leftovers to the largest remainders."""
    n = sum(counts.values())
    t = math.ceil(Fraction(str(test_size)) * n)
    if not n:
        return {c: 0 for c in counts}
    base = {c: (t * k) // n for c, k in counts.items()}
    rem = {c: (t * k) % n for c, k in counts.items()}
    leftover = t - sum(base.values())
    for c in sorted(counts, key=lambda c: (-rem[c], c))[:leftover]:
        base[c] += 1
    return base


def test_quotas_follow_largest_remainders():
    assert class_quotas({"0": 760, "1": 740}, 0.2) == {"0": 152, "1": 148}
    assert class_quotas({"a": 1, "b": 1, "c": 1}, 0.2) == {"a": 1, "b": 0, "c": 0}
    assert sum(class_quotas({"a": 7, "b": 5}, 0.2).values()) == math.ceil(0.2 * 12)


def test_split_matches_a_direct_ranking(spark, sf):
    snap = labelled(versions.latest_snapshot(read_table(spark, sf, "feature_log")))
    rows = snap.select("customer_id", "target").collect()
    counts = {}
    for r in rows:
        counts[r.target] = counts.get(r.target, 0) + 1
    quotas = class_quotas(counts, 0.2)
    want = set()
    for c, q in quotas.items():
        keys = sorted((hashlib.md5(f"42:{r.customer_id}".encode()).hexdigest(), r.customer_id) for r in rows if r.target == c)
        want |= {k for _, k in keys[:q]}
    split = split_snapshot(versions.latest_snapshot(read_table(spark, sf, "feature_log")))
    got = {r.customer_id for r in split.where(F.col("split") == "test").collect()}
    assert got == want
    assert split.count() == len(rows) == split.select("customer_id").distinct().count()


@pytest.fixture(scope="module")
def trained(spark, sf):
    snap = versions.latest_snapshot(read_table(spark, sf, "feature_log"))
    split = split_snapshot(snap).cache()
    return split, fit_on_train(split)


def test_scoring_needs_a_version_or_a_champion(spark, scratch_dir):
    from orchard.plans.training import ModelRegistry

    registry = ModelRegistry(spark, f"{scratch_dir}/registry")
    with pytest.raises(LookupError, match="champion"):
        registry.resolve("m")
    registry.register("m", "r1", "e", 0.8, "/models/r1")
    registry.register("m", "r2", "e", 0.9, "/models/r2")
    assert registry.resolve("m") == "/models/r2"
    assert registry.resolve("m", 1) == "/models/r1"
    with pytest.raises(LookupError, match="version 3"):
        registry.resolve("m", 3)


def test_quotas_are_exact_and_proportional():
    from hypothesis import given, strategies as st

    @given(st.dictionaries(st.sampled_from(list("abcdef")), st.integers(1, 10_000), min_size=1))
    def check(counts):
        quotas = class_quotas(counts, 0.2)
        n = sum(counts.values())
        assert sum(quotas.values()) == math.ceil(n / 5)
        for c, k in counts.items():
            exact = math.ceil(n / 5) * k / n
            assert math.floor(exact) <= quotas[c] <= math.floor(exact) + 1 and quotas[c] <= k

    check()


def test_scoring_trains_only_where_the_log_has_no_run(spark, scratch_dir, monkeypatch):
    runs = []

    def train(spark, log, cutoff, run_id, work, log_state):
        runs.append(f"/models/{len(runs)}")
        commit_record(spark, f"{work}/runs", run_id, {"started_at": str(len(runs)), "model_path": runs[-1], "log_state": log_state})
        return SimpleNamespace(model_path=runs[-1])

    monkeypatch.setattr(training, "run_training", train)
    log = f"{scratch_dir}/feature_log.parquet"
    spark.range(3).write.parquet(log)
    for _ in range(2):
        assert training.trained_model(spark, scratch_dir) == "/models/0"
    spark.range(2).write.mode("append").parquet(log)
    assert training.trained_model(spark, scratch_dir) == "/models/1"
    assert training.trained_model(spark, scratch_dir) == "/models/1"
    assert len(runs) == 2


def test_runs_that_register_at_once_get_different_versions(spark, scratch_dir):
    registry = training.ModelRegistry(spark, f"{scratch_dir}/registry")
    with ThreadPoolExecutor(6) as jobs:
        given = list(jobs.map(lambda i: registry.register("a/b", f"r{i}", "e", 0.8, f"/models/r{i}"), range(6)))
    assert sorted(given) == [1, 2, 3, 4, 5, 6]
    assert registry.register("a/b", "r3", "e", 0.8, "/models/r3") == given[3]
    assert registry.versions("a/b").count() == 6
    assert registry.resolve("a/b", given[2]) == "/models/r2"
