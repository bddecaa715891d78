"""Erasure of deleted customers from the feature log and from stored predictions.

A tombstone hides a customer but leaves all earlier versions in the log's files. A purge
writes clean copies of the log and of the prediction tables below a new folder, and last a
record that says they are complete. The tables in use aren't touched: a purge that stops half
way loses nothing and can be run again with the same folder. Once the record is there, whoever
runs the log points its jobs to the new folder and removes the old one, and with it the last
files that hold the deleted customers.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.operators import versions
from orchard.plans.sql import LOG_COLUMNS_SQL, ranked_log_sql
from orchard.schema import DELETED, KEY, PARTITIONS
from orchard.session import run_folder
from orchard.sources.commits import commit_record
from orchard.sources.feature_log import append_once, read_feature_log, write_run_partitions
from orchard.sources.tables import read_table

MISSING_ID = "N/A"

PURGED_LOG_SQL = f"""
    SELECT {LOG_COLUMNS_SQL} FROM feature_log WHERE customer_id IS NULL OR customer_id NOT IN (
        SELECT customer_id FROM ({ranked_log_sql()}) ranked
        WHERE rn = 1 AND is_deleted AND customer_id IS NOT NULL AND customer_id <> '{MISSING_ID}'
    )"""


def deleted_customers(log: DataFrame, key: str = KEY) -> DataFrame:
    """Ids whose newest version is a tombstone. Missing ids stand for no customer and are never among them."""
    return versions.latest_versions(log.where(F.col(key) != MISSING_ID), key).where(DELETED).select(key)


def purge_deleted(spark: SparkSession, log: DataFrame, predictions: Mapping[str, tuple[DataFrame, str]], target: str, key: str = KEY) -> None:
    """Write the log and the prediction tables without deleted customers below ``target``.

    ``predictions`` gives each table's rows and its column of run ids by name. All other rows
    stay as they are: repeated rows, older versions, and tombstones of customers who came back.
    """
    deleted = deleted_customers(log, key).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        kept = log.join(deleted, key, "left_anti").select(*log.columns)
        append_once(kept.hint("rebalance", *PARTITIONS), f"{target}/feature_log", "purged", tuple(PARTITIONS), key)
        for name, (rows, run_col) in predictions.items():
            write_run_partitions(rows.join(deleted, key, "left_anti"), f"{target}/{name}", run_col)
        commit_record(spark, f"{target}/purge", "complete", {"customers": deleted.count(), "tables": ["feature_log", *predictions]})
    finally:
        deleted.unpersist()


def purge_deleted_customers(spark: SparkSession, root: str) -> DataFrame:
    """The log after a purge of it, of the held-out predictions and of the scoring runs."""
    log, target = read_table(spark, root, "feature_log"), run_folder(spark, "purge")
    runs = {"holdout_scores": "run_id", "scoring_results": "scoring_run_id"}
    purge_deleted(spark, log, {name: (read_table(spark, root, name), run_col) for name, run_col in runs.items()}, target)
    return read_feature_log(spark, f"{target}/feature_log", log.schema)
