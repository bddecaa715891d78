"""The feature log (offline store) and the per-run folders written from it.

The log is an append-only Parquet folder. Every append has a folder of its own, named by
its id, partitioned by the UTC ``year``, ``month``, ``day`` and ``hour`` of each version's
event time. Batch and streaming jobs share the log: an append appears when its job commits,
and one that is run again under the same id replaces itself.
Appends leave small files. A compaction merges them hour by hour into a folder of its own and
then commits one record that names the folders it replaces, so readers see either the old files
or the new ones. A compaction that is stopped before has no effect. Replaced folders stay on
disk until whoever runs the log removes them.

The log is always read under the group's declared schema: without it Parquet partition
discovery would turn ``month='03'`` into the integer 3 and drop columns missing from
older files.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from orchard.functions.time import utc_partition_values
from orchard.schema import EVENT_TIME, KEY, PARTITIONS, FeatureGroup
from orchard.sources.commits import commit_record, read_records

APPEND_ID = "append_id"
FOLDER = "append_folder"
#: Sizes that a Bloom filter may take, each half of the one before, from 1 MB down to 256 bytes.
BLOOM_SIZES = 13
#: Records of finished compactions, in a folder that Spark's readers skip, and how their appends are named.
COMPACTIONS, COMPACTED = "_compactions", "compacted-"


def append_once(df: DataFrame, path: str, append_id: str | None = None, partitions: tuple[str, ...] = (), lookup: str | None = None) -> None:
    """Append rows under an id; the same rows appended again under that id change nothing.

    Files are sorted by the ``lookup`` column and carry Bloom filters of it, so that a search
    for a few of its values skips most of what they hold. Each filter is as large as its file's
    values need: at the fixed default of 1 MB the filters of many small files outweigh all rows.
    """
    rows = df.withColumn(APPEND_ID, F.lit(append_id or uuid.uuid4().hex))
    if lookup:
        rows = rows.sortWithinPartitions(APPEND_ID, *partitions, lookup)
    writer = rows.write.partitionBy(APPEND_ID, *partitions).mode("overwrite").option("partitionOverwriteMode", "dynamic")
    if lookup:
        writer = (
            writer.option(f"parquet.bloom.filter.enabled#{lookup}", "true")
            .option("parquet.bloom.filter.adaptive.enabled", "true")
            .option(f"parquet.bloom.filter.candidates.number#{lookup}", str(BLOOM_SIZES))
        )
    writer.parquet(path)


def append_feature_log(df: DataFrame, path: str, append_id: str | None = None) -> None:
    """Append log rows, partitioned by the hour that their event time names.

    The rebalance hint lets adaptive execution split a large hour over several tasks and
    merge small hours, instead of one task per hour (a normal batch is a single hour).
    """
    hours = utc_partition_values(F.try_to_timestamp(F.col(EVENT_TIME)))
    append_once(df.withColumns(hours).hint("rebalance", *PARTITIONS), path, append_id, tuple(PARTITIONS), KEY)


def _visible(spark: SparkSession, path: str, schema: T.StructType) -> tuple[DataFrame, int]:
    """The log's rows with the folder that each lies in, and the number of compactions so far."""
    records = read_records(spark, f"{path}/{COMPACTIONS}")
    rows = spark.read.schema(T.StructType([*schema.fields, T.StructField(APPEND_ID, T.StringType())])).parquet(path)
    folder = F.concat_ws("/", APPEND_ID, *PARTITIONS)
    unfinished = F.col(APPEND_ID).startswith(COMPACTED) & ~F.col(APPEND_ID).isin([r["added"] for r in records])
    replaced = folder.isin([old for r in records for old in r["replaced"]])
    return rows.where(~unfinished & ~replaced).withColumn(FOLDER, folder), len(records)


def read_feature_log(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every version in the log, typed and ordered as declared. Replaced folders are not even listed for reading."""
    return _visible(spark, path, schema)[0].select(*[f.name for f in schema.fields])


def compact_feature_log(spark: SparkSession, path: str, schema: T.StructType) -> int:
    """Merge the files of every hour written since the last compaction; the number of folders replaced.

    Rows that are equal in every column stay once. Hours that are compact already are not
    read. Appends may go on meanwhile; of two compactions at once, the second fails and
    changes nothing.
    """
    rows, done = _visible(spark, path, schema)
    fresh = ~F.col(APPEND_ID).startswith(COMPACTED)
    hours = rows.groupBy(*PARTITIONS).agg(F.collect_set(FOLDER).alias("folders"), F.max(fresh).alias("fresh")).where("fresh")
    replaced = [folder for row in hours.select("folders").collect() for folder in row.folders]
    if not replaced:
        return 0
    added = f"{COMPACTED}{uuid.uuid4().hex}"
    merged = rows.where(F.col(FOLDER).isin(replaced)).select(*[f.name for f in schema.fields]).distinct()
    append_once(merged.hint("rebalance", *PARTITIONS), path, added, tuple(PARTITIONS), KEY)
    if not commit_record(spark, f"{path}/{COMPACTIONS}", f"{done:08d}", {"added": added, "replaced": replaced}):
        raise RuntimeError(f"another compaction of {path} ended first; this one changed nothing")
    return len(replaced)


def read_group_log(spark: SparkSession, path: str, group: FeatureGroup) -> DataFrame:
    return read_feature_log(spark, path, group.log_schema)


def export_snapshot(df: DataFrame, root: str, run_id: str) -> str:
    """Write a result under ``<root>/<run_id>``; fails if that run's folder exists."""
    path = f"{root.rstrip('/')}/{run_id}"
    df.write.mode("errorifexists").parquet(path)
    return path


def write_run_partitions(df: DataFrame, root: str, run_col: str = "run_id") -> None:
    """Write rows into one folder per run, replacing only the runs present in ``df``.

    Dynamic partition overwrite rewrites exactly the ``<run_col>=<id>`` folders written
    by this job and leaves every other run untouched, in one distributed write. The
    rebalance hint keeps a very large run from landing in a single task.
    """
    (
        df.hint("rebalance", run_col)
        .write.partitionBy(run_col)
        .mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .parquet(root)
    )


def write_predictions(df: DataFrame, key: str, root: str, run_id: str | None = None) -> str:
    """Write one run's ``(key, prediction)`` rows to its own folder, replacing that run only."""
    path = f"{root.rstrip('/')}/{run_id or 'default_run'}"
    df.select(key, F.col("prediction").cast("double")).write.mode("overwrite").parquet(path)
    return path
