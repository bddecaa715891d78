"""Erasure of deleted customers: all of theirs goes, nothing else does."""

from __future__ import annotations

import pytest

from orchard.operators import versions
from orchard.plans import purge
from orchard.sources.commits import read_records
from orchard.sources.feature_log import read_feature_log
from orchard.sources.tables import read_table

SCHEMA = "customer_id string, v int, created_time string, write_time long, is_deleted boolean, year int, month string, day string, hour string"


def _rows(spark, *rows):
    """Made-up versions: an id, the write time and the delete flag."""
    return spark.createDataFrame([(k, w, "2024-03-03T01:10:00.000Z", w, d, 2024, "03", "03", "01") for k, w, d in rows], SCHEMA)


@pytest.fixture()
def log(spark):
    return _rows(
        spark,
        ("gone", 1, False), ("gone", 1, False), ("gone", 2, True),
        ("back", 1, False), ("back", 2, True), ("back", 3, False), ("back", 3, False),
        ("unknown", 1, False), ("unknown", 2, None), ("N/A", 1, False), ("N/A", 2, True), (None, 1, True), ("GONE", 1, False),
    )


def _kept(df):
    return sorted((r.customer_id or "", r.v, r.is_deleted is None, bool(r.is_deleted)) for r in df.collect())


def test_only_customers_whose_newest_version_is_a_tombstone_go(spark, log, scratch_dir):
    scores = spark.createDataFrame([("r1", "gone", 1.0), ("r1", "back", 1.0), ("r1", "back", 1.0), ("r2", "gone", 0.0), ("r2", None, 0.0)], "run string, customer_id string, prediction double")
    purge.purge_deleted(spark, log, {"scores": (scores, "run")}, scratch_dir)
    left = read_feature_log(spark, f"{scratch_dir}/feature_log", log.schema)
    assert _kept(left) == _kept(log.where("customer_id is null or customer_id <> 'gone'"))
    files = spark.read.schema(scores.schema).parquet(f"{scratch_dir}/scores")
    assert sorted((r.run, r.customer_id or "") for r in files.collect()) == [("r1", "back"), ("r1", "back"), ("r2", "")]
    assert read_records(spark, f"{scratch_dir}/purge") == [{"customers": 1, "tables": ["feature_log", "scores"]}]
    assert purge.deleted_customers(left).count() == 0


def test_a_purge_that_stopped_can_be_run_again(spark, log, scratch_dir, monkeypatch):
    def stop(*args):
        raise KeyboardInterrupt

    scores = {"scores": (spark.createDataFrame([("r1", "gone")], "run string, customer_id string"), "run")}
    with monkeypatch.context() as stopped:
        stopped.setattr(purge, "write_run_partitions", stop)
        with pytest.raises(KeyboardInterrupt):
            purge.purge_deleted(spark, log, scores, scratch_dir)
    assert read_records(spark, f"{scratch_dir}/purge") == []
    purge.purge_deleted(spark, log, scores, scratch_dir)
    assert read_feature_log(spark, f"{scratch_dir}/feature_log", log.schema).count() == log.count() - 3


def test_the_current_snapshot_is_the_same_after_a_purge(spark, sf):
    log = read_table(spark, sf, "feature_log")
    purged = purge.purge_deleted_customers(spark, sf)
    before, after = versions.latest_snapshot(log), versions.latest_snapshot(purged)
    assert before.exceptAll(after).count() == after.exceptAll(before).count() == 0
    assert purged.count() < log.count()
