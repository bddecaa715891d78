"""Compaction of the feature log: nothing lost or repeated, whenever it stops."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from orchard.sources import feature_log
from orchard.sources.commits import commit_record, read_records
from orchard.sources.feature_log import append_feature_log, compact_feature_log, read_feature_log

SCHEMA = "customer_id string, v int, created_time string, year int, month string, day string, hour string"


def versions(spark, *rows):
    """Made-up versions: an id, a value and the hour of 3 March 2024."""
    return spark.createDataFrame([(k, v, f"2024-03-03T{h}:10:00.000Z", 2024, "03", "03", h) for k, v, h in rows], SCHEMA)


def contents(df):
    return Counter((r.customer_id, r.v, r.month, r.hour) for r in df.collect())


@pytest.fixture()
def log(spark, scratch_dir):
    batches = [[("a", 1, "01"), ("b", None, "01")], [("a", 1, "01"), ("c", 2, "02")], [(None, 3, "02"), ("a", 2, "01"), ("a", 2, "01")]]
    for i, rows in enumerate(batches):
        append_feature_log(versions(spark, *rows), scratch_dir, f"batch-{i}")
    return scratch_dir


ONCE = Counter([("a", 1, "03", "01"), ("b", None, "03", "01"), ("c", 2, "03", "02"), (None, 3, "03", "02"), ("a", 2, "03", "01")])


def test_every_different_row_stays_once_in_fewer_files(spark, log):
    schema = versions(spark).schema
    before = len(read_feature_log(spark, log, schema).inputFiles())
    assert compact_feature_log(spark, log, schema) == 5
    after = read_feature_log(spark, log, schema)
    assert contents(after) == ONCE
    assert len({f for f in after.select("_metadata.file_path").distinct().collect()}) == 2 < before
    assert compact_feature_log(spark, log, schema) == 0


def test_files_of_few_rows_take_few_bytes(log):
    files = list(Path(log).rglob("*.parquet"))
    assert files and max(file.stat().st_size for file in files) < 20_000


def test_only_hours_written_since_are_merged_again(spark, log):
    schema = versions(spark).schema
    compact_feature_log(spark, log, schema)
    append_feature_log(versions(spark, ("c", 2, "02"), ("d", 4, "02")), log, "batch-3")
    assert compact_feature_log(spark, log, schema) == 2
    assert contents(read_feature_log(spark, log, schema)) == ONCE + Counter([("d", 4, "03", "02")])


def test_a_retried_append_stays_replaced(spark, log):
    schema = versions(spark).schema
    compact_feature_log(spark, log, schema)
    append_feature_log(versions(spark, ("a", 1, "01"), ("b", None, "01")), log, "batch-0")
    assert contents(read_feature_log(spark, log, schema)) == ONCE


def test_a_compaction_stopped_before_its_record_has_no_effect(spark, log, monkeypatch):
    schema = versions(spark).schema
    before = contents(read_feature_log(spark, log, schema))

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as stopped:
        stopped.setattr(feature_log, "commit_record", stop)
        with pytest.raises(KeyboardInterrupt):
            compact_feature_log(spark, log, schema)
    assert contents(read_feature_log(spark, log, schema)) == before
    compact_feature_log(spark, log, schema)
    assert contents(read_feature_log(spark, log, schema)) == ONCE


def test_of_two_compactions_at_once_one_fails(spark, log, monkeypatch):
    schema = versions(spark).schema
    monkeypatch.setattr(feature_log, "commit_record", lambda *args: commit_record(*args) and commit_record(*args))
    with pytest.raises(RuntimeError):
        compact_feature_log(spark, log, schema)
    assert contents(read_feature_log(spark, log, schema)) == ONCE


def test_a_record_is_written_by_one_job_only(spark, scratch_dir):
    with ThreadPoolExecutor(8) as jobs:
        written = list(jobs.map(lambda i: commit_record(spark, f"{scratch_dir}/r", "1", {"job": i}), range(8)))
    assert read_records(spark, f"{scratch_dir}/r") == [{"job": written.index(True)}]
    assert sum(written) == 1
