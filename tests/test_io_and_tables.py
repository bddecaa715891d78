"""The partitioned log, per-run folders, the current table and the streaming jobs."""

from __future__ import annotations

import glob
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from orchard.operators import versions
from orchard.plans.current_table import CurrentTable, outgrown
from orchard.plans.feature_engineering import DEFAULT_GROUP, encode_landing
from orchard.schema import FeatureGroup
from orchard.sources.feature_log import (
    append_feature_log,
    export_snapshot,
    read_feature_log,
    write_predictions,
    write_run_partitions,
)
from orchard.sources.tables import read_table
from orchard.streaming import current_snapshot, feature_ingest

LOG = "customer_id string, v int, created_time string, write_time long, is_deleted boolean, year int, month string, day string, hour string"


def _rows(spark, rows):
    return spark.createDataFrame(rows, LOG)


def test_two_appends_in_march_keep_text_partitions(spark, scratch_dir):
    a = _rows(spark, [("a", 1, "2024-03-05T10:00:00.000Z", 1, False, 2024, "03", "05", "10")])
    b = _rows(spark, [("b", 2, "2024-03-06T11:00:00.000Z", 2, False, 2024, "03", "06", "11")])
    append_feature_log(a, scratch_dir)
    append_feature_log(b, scratch_dir)
    back = read_feature_log(spark, scratch_dir, a.schema)
    assert back.columns == a.columns and dict(back.dtypes)["month"] == "string"
    assert sorted((r.customer_id, r.month) for r in back.collect()) == [("a", "03"), ("b", "03")]


def test_export_refuses_an_existing_run_and_predictions_replace_only_their_run(spark, scratch_dir):
    df = spark.createDataFrame([("a", 1.0)], "customer_id string, prediction double")
    export_snapshot(df, f"{scratch_dir}/snap", "run1")
    with pytest.raises(AnalysisException):
        export_snapshot(df, f"{scratch_dir}/snap", "run1")
    write_predictions(df, "customer_id", f"{scratch_dir}/pred", "run1")
    write_predictions(df, "customer_id", f"{scratch_dir}/pred", "run2")
    write_predictions(df.withColumn("prediction", F.lit(0.0)), "customer_id", f"{scratch_dir}/pred", "run1")
    assert spark.read.parquet(f"{scratch_dir}/pred/run1").first().prediction == 0.0
    assert spark.read.parquet(f"{scratch_dir}/pred/run2").first().prediction == 1.0


def test_writing_a_run_twice_leaves_one_copy(spark, scratch_dir):
    df = spark.createDataFrame([("r1", "a", 1.0), ("r2", "b", 0.0)], "run_id string, customer_id string, prediction double")
    write_run_partitions(df, scratch_dir)
    write_run_partitions(df.where(F.col("run_id") == "r1"), scratch_dir)
    back = spark.read.schema("customer_id string, prediction double, run_id string").parquet(scratch_dir)
    assert sorted(r.run_id for r in back.collect()) == ["r1", "r2"]


def test_current_table_is_order_independent_and_replay_safe(spark, scratch_dir):
    batches = [
        _rows(spark, [("a", 1, "2024-01-01T00:00:00.000Z", 1, False, 2024, "01", "01", "00")]),
        _rows(spark, [("a", 2, "2024-02-01T00:00:00.000Z", 2, True, 2024, "02", "01", "00"),
                      ("b", 1, "2024-02-01T00:00:00.000Z", 2, False, 2024, "02", "01", "00")]),
        _rows(spark, [("b", 2, "2024-03-01T00:00:00.000Z", 3, False, 2024, "03", "01", "00")]),
    ]
    results = []
    for i, order in enumerate([(0, 1, 2), (2, 1, 0), (1, 2, 0, 0, 1)]):
        table = CurrentTable(spark, f"{scratch_dir}/t{i}", batches[0].schema)
        for j in order:
            table.merge(batches[j])
        results.append(sorted((r.customer_id, r.v) for r in table.live().collect()))
    assert results == [[("b", 2)]] * 3


def test_streaming_ingest_resumes_without_loss_or_repeats(spark, sf, scratch_dir):
    landing = read_table(spark, sf, "customer_landing")
    group = FeatureGroup.from_defs(read_table(spark, sf, "feature_defs"), DEFAULT_GROUP)
    ids = [r[0] for r in landing.select("batch_id").distinct().orderBy("batch_id").collect()]
    args = (f"{scratch_dir}/landing", group, f"{scratch_dir}/log", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    landing.where(F.col("batch_id") == ids[0]).write.parquet(f"{scratch_dir}/landing/0")
    first = feature_ingest.ingest_available(spark, *args).count()
    landing.where(F.col("batch_id") != ids[0]).write.parquet(f"{scratch_dir}/landing/1")
    feature_ingest.ingest_available(spark, *args)
    log = feature_ingest.ingest_available(spark, *args)
    expected = encode_landing(landing, group)
    assert 0 < first < log.count()
    assert log.exceptAll(expected).count() == 0 and expected.exceptAll(log).count() == 0
    assert spark.read.parquet(f"{scratch_dir}/q").count() == landing.where(F.col("customer_id").isNull()).count()


def test_streaming_snapshot_ignores_arrival_order(spark, sf, scratch_dir):
    log = read_table(spark, sf, "feature_log")
    late_first = log.where(F.col("created_time") > "2024-07").repartition(2)
    early_later = log.where(F.col("created_time") <= "2024-07").repartition(2)
    late_first.write.parquet(f"{scratch_dir}/log/0")
    early_later.write.parquet(f"{scratch_dir}/log/1")
    query, table = current_snapshot.start_current_snapshot(
        spark, f"{scratch_dir}/log", log.schema, f"{scratch_dir}/table", f"{scratch_dir}/ck", files_per_trigger=2
    )
    query.awaitTermination()
    want = versions.latest_snapshot(log)
    got = table.live()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_as_of_cutoff_prunes_hour_partitions(spark, sf, scratch_dir):
    log = read_table(spark, sf, "feature_log")
    append_feature_log(log, scratch_dir)
    stored = read_feature_log(spark, scratch_dir, log.schema)
    cutoff = "2024-06-30T23:59:59.999Z"
    snap = versions.snapshot_as_of(stored, cutoff, hourly=True)
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "PartitionFilters: []" not in plan
    want = versions.snapshot_as_of(log, cutoff)
    assert snap.exceptAll(want).count() == 0 and want.exceptAll(snap).count() == 0


def test_a_few_ids_are_looked_up_in_the_files(spark, scratch_dir):
    rows = spark.range(200_000).select(
        F.concat(F.lit("c"), "id").alias("customer_id"), F.col("id").cast("int").alias("v"), F.lit("2024-03-05T10:00:00.000Z").alias("created_time"),
        F.lit(1).cast("long").alias("write_time"), F.lit(False).alias("is_deleted"), F.lit(2024).alias("year"),
        F.lit("03").alias("month"), F.lit("05").alias("day"), F.lit("10").alias("hour"),
    )
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop.set("parquet.block.size", "100000")  # many row groups in a small file
    try:
        append_feature_log(rows.orderBy(F.rand(1)), scratch_dir)
    finally:
        hadoop.unset("parquet.block.size")
    requests = spark.createDataFrame([("c17",), ("c17",), ("c150000",), ("C17",), ("x",), (None,)], "customer_id string")
    found = versions.restrict_to_requested(read_feature_log(spark, scratch_dir, rows.schema), requests)
    assert sorted(r.v for r in found.collect()) == [17, 150_000]
    scan = found._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() < 200_000 / 4


def test_streaming_snapshot_restarts_from_its_checkpoint(spark, sf, scratch_dir):
    log = read_table(spark, sf, "feature_log")
    args = (f"{scratch_dir}/log", log.schema, f"{scratch_dir}/table", f"{scratch_dir}/ck")
    log.where(F.col("created_time") > "2024-10").write.parquet(f"{scratch_dir}/log/0")
    query, _ = current_snapshot.start_current_snapshot(spark, *args)
    query.awaitTermination()
    log.where(F.col("created_time") <= "2024-10").write.parquet(f"{scratch_dir}/log/1")
    query, table = current_snapshot.start_current_snapshot(spark, *args)
    query.awaitTermination()
    want = versions.latest_snapshot(log)
    got = table.live()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_current_table_merges_an_empty_batch(spark, scratch_dir):
    empty = _rows(spark, [])
    table = CurrentTable(spark, f"{scratch_dir}/t", empty.schema)
    table.merge(empty)
    assert table.live().count() == 0
    table.merge(_rows(spark, [("a", 1, "2024-01-01T00:00:00.000Z", 1, False, 2024, "01", "01", "00")]))
    table.merge(empty)
    assert [r.customer_id for r in table.live().collect()] == ["a"]
    again = CurrentTable(spark, f"{scratch_dir}/t", empty.schema)
    assert [r.customer_id for r in again.live().collect()] == ["a"]


def test_streaming_log_never_shows_files_of_an_unfinished_batch(spark, sf, scratch_dir):
    landing = read_table(spark, sf, "customer_landing")
    group = FeatureGroup.from_defs(read_table(spark, sf, "feature_defs"), DEFAULT_GROUP)
    args = (f"{scratch_dir}/landing", group, f"{scratch_dir}/log", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    landing.write.parquet(f"{scratch_dir}/landing/0")
    committed = feature_ingest.ingest_available(spark, *args).count()
    # a copy of an append where an interrupted job leaves its files: in the writer's staging folder
    append = glob.glob(f"{scratch_dir}/log/append_id=*")[0]
    shutil.copytree(append, f"{scratch_dir}/log/.spark-staging-left-behind/append_id=unfinished")
    assert feature_ingest.ingest_available(spark, *args).count() == committed


def test_batch_and_streaming_appends_share_one_log(spark, sf, scratch_dir):
    landing = read_table(spark, sf, "customer_landing")
    group = FeatureGroup.from_defs(read_table(spark, sf, "feature_defs"), DEFAULT_GROUP)
    args = (f"{scratch_dir}/landing", group, f"{scratch_dir}/log", f"{scratch_dir}/q", f"{scratch_dir}/ck")
    batch = encode_landing(landing.where("batch_id % 2 = 0"), group)
    append_feature_log(batch, f"{scratch_dir}/log", "first")
    landing.where("batch_id % 2 = 1").write.parquet(f"{scratch_dir}/landing/0")
    whole = batch.count() + encode_landing(landing.where("batch_id % 2 = 1"), group).count()
    assert feature_ingest.ingest_available(spark, *args).count() == whole
    append_feature_log(batch, f"{scratch_dir}/log", "first")  # a retried append
    assert read_feature_log(spark, f"{scratch_dir}/log", group.log_schema).count() == whole
    append_feature_log(batch, f"{scratch_dir}/log")
    assert read_feature_log(spark, f"{scratch_dir}/log", group.log_schema).count() == whole + batch.count()


def test_reopened_table_goes_on_from_its_last_merge(spark, sf, scratch_dir):
    log = read_table(spark, sf, "feature_log")
    assert CurrentTable(spark, f"{scratch_dir}/t", log.schema).merge(log) == 1
    again = CurrentTable(spark, f"{scratch_dir}/t", log.schema)
    assert again.merge(log.limit(3)) == 2
    want = versions.latest_snapshot(log)
    assert again.live().exceptAll(want).count() == 0 and want.exceptAll(again.live()).count() == 0


def test_a_read_error_stops_a_merge(spark, sf, scratch_dir):
    log = read_table(spark, sf, "feature_log").limit(10)
    CurrentTable(spark, f"{scratch_dir}/t", log.schema).merge(log)
    for file in glob.glob(f"{scratch_dir}/t/_commits/*.json"):
        with open(file, "wb") as damaged:  # made up: a file that storage returns cut short
            damaged.write(b'{"seq": 1, "fol')
    with pytest.raises(Exception, match="checksum|Checksum|Unterminated"):
        CurrentTable(spark, f"{scratch_dir}/t", log.schema).merge(log)


def _version(i: int, write: int, deleted: bool = False) -> tuple:
    return (f"c{i}", write, "2024-01-01T00:00:00.000Z", write, deleted, 2024, "01", "01", "00")


def test_small_merges_leave_large_folders_alone(spark, scratch_dir):
    base = _rows(spark, [_version(i, 1) for i in range(100)])
    table = CurrentTable(spark, scratch_dir, base.schema)
    table.merge(base)
    first = table._current()["folders"][0]
    for write in range(2, 9):
        table.merge(_rows(spark, [_version(write, write, deleted=write % 2 == 0), _version(0, write)]))
        now = table._current()
        assert now["folders"][0] == first and sum(now["rows"][1:]) <= 2 * write
        assert len(now["folders"]) <= 4
    expected = {f"c{i}": i if i in (3, 5, 7) else 1 for i in range(100) if i not in (2, 4, 6, 8)} | {"c0": 8}
    assert {r.customer_id: r.v for r in table.live().collect()} == expected


def test_folders_stay_few_and_rows_are_seldom_written_again():
    sizes, written = [], 0
    for _ in range(1000):
        again = outgrown(sizes)
        size = 1 + sum(sizes[len(sizes) - again:])
        sizes, written = [*sizes[: len(sizes) - again], size], written + size
        assert len(sizes) <= 12
    assert sum(sizes) == 1000 and written < 12_000


def test_of_two_merges_at_once_none_is_lost(spark, scratch_dir):
    batches = [_rows(spark, [_version(i, i)]) for i in range(4)]
    with ThreadPoolExecutor(4) as jobs:
        done = list(jobs.map(lambda b: CurrentTable(spark, scratch_dir, b.schema).merge(b), batches))
    assert sorted(done) == [1, 2, 3, 4]
    assert CurrentTable(spark, scratch_dir, batches[0].schema).live().count() == 4


def test_cutoffs_ignore_partitions_that_disagree_with_the_event_time(spark, sf):
    row = read_table(spark, sf, "feature_log").where("created_time < '2024-06'").limit(1)
    odd = row.withColumn("month", F.lit("12"))
    assert versions.filter_as_of(odd, "2024-06-30T23:59:59.999Z").count() == 1
