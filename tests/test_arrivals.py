"""Landing a table's rows as files that arrive one after another."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from orchard.plans.arrivals import land, land_by_quarter


def test_arrivals_are_landed_apart_in_order_and_in_one_pass(spark, scratch_dir):
    batches = [*range(40), None]
    rows = [(batch, 7 * (0 if batch is None else 50 - batch) + again, "x") for batch in batches for again in (0, 0, 1)]
    table = spark.createDataFrame(rows, "batch long, at long, note string")
    spark.sparkContext.setJobGroup("landing", "landing")
    try:
        land(table, "batch", "at", scratch_dir)
        jobs = spark.sparkContext.statusTracker().getJobIdsForGroup("landing")
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) < len(batches)

    files = sorted(Path(scratch_dir).rglob("*.parquet"), key=lambda file: file.stat().st_mtime_ns)
    landed = [spark.read.schema(table.schema).parquet(str(file)).collect() for file in files]
    assert Counter(tuple(row) for part in landed for row in part) == Counter(rows)
    assert all(len({row["batch"] for row in part}) == 1 for part in landed)
    assert [part[0]["batch"] for part in landed] == batches[::-1]


def test_a_large_quarter_of_the_log_is_landed_in_many_files(spark, scratch_dir):
    quarter = 90 * 86_400_000
    rows = spark.range(0, 60_000, 1, 4).selectExpr("uuid() as customer_id", f"id % 2 * {quarter} as write_time").localCheckpoint()
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "100KB")
    try:
        land_by_quarter(rows, f"{scratch_dir}/log")
    finally:
        spark.conf.set(size, before)
    for folder, written in (("00000", quarter), ("00001", 0)):
        landed = spark.read.parquet(f"{scratch_dir}/log/{folder}")
        assert landed.exceptAll(rows.where(F.col("write_time") == written)).isEmpty() and landed.count() == 30_000
        assert landed.groupBy(F.input_file_name()).count().agg(F.max("count")).first()[0] < 10_000
