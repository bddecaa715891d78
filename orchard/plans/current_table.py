"""A current-state feature table keyed by customer, maintained by merging log batches.

The table keeps, for every key, its first-ranked version in the log's version order,
tombstones included. Merging a batch takes the top-1 per key over the current state
and the batch, which is associative, commutative and idempotent: batches can be merged
in any order, and replaying a batch leaves the table unchanged. Readers see only live
keys, so a key whose latest version is a tombstone (or has a null flag) is absent;
keeping the tombstone row in the state is what stops an older live version merged
later from bringing the key back.

Storage is a few plain Parquet folders, large ones first. A merge writes its batch as a new
folder, and with it the last folders that together have outgrown the one before them. A row
is thus written again only when its folder has about doubled: merges write in proportion to
their batches, and the number of folders grows with the logarithm of the table's size. Readers
take the top-1 per key over all folders. Which folders make up the table is a small record that
each merge adds in one step, so readers never see a half-written state, a merge that dies changes
nothing, and of two merges at once the later one starts again. Replaced folders stay on disk,
where earlier readers may still use them, until whoever runs the table removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.operators import versions
from orchard.schema import DELETED, KEY, WRITE_TIME
from orchard.session import run_folder
from orchard.sources.commits import commit_record, newest_record
from orchard.sources.tables import read_table


def outgrown(sizes: list[int]) -> int:
    """How many of the last folders to write again: those from the first that is no larger than all after it."""
    first, after = len(sizes), 0
    for i in range(len(sizes) - 1, -1, -1):
        if i < len(sizes) - 1 and sizes[i] <= after:
            first = i
        after += sizes[i]
    return len(sizes) - first


class CurrentTable:
    """Latest version per key, kept under ``path``."""

    def __init__(self, spark: SparkSession, path: str, schema, key: str = KEY):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.key = key

    def _current(self) -> dict:
        """The number of merges so far, and the table's folders with their numbers of rows."""
        return newest_record(self.spark, f"{self.path}/_commits") or {"seq": 0, "folders": [], "rows": []}

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{folder}" for folder in folders])

    def state(self) -> DataFrame:
        """Every key's latest version, tombstones included."""
        folders = self._current()["folders"]
        rows = self._read(folders)
        return versions.latest_versions(rows, self.key) if len(folders) > 1 else rows

    def live(self) -> DataFrame:
        """The table as readers see it: live keys only."""
        return self.state().where(F.col(DELETED) == F.lit(False))

    def merge(self, batch: DataFrame) -> int:
        """Upsert a batch of versions (and deletes); returns the number of merges so far. An empty batch isn't one."""
        rows = batch.select(*self.schema.fieldNames())
        while True:
            now = self._current()
            kept = len(now["folders"]) - outgrown(now["rows"])
            again = now["folders"][kept:]
            folder = f"state-{now['seq'] + 1:09d}-{uuid.uuid4().hex[:8]}"
            merged = versions.latest_versions(self._read(again).unionByName(rows) if again else rows, self.key)
            merged.write.mode("errorifexists").parquet(f"{self.path}/{folder}")
            size = self._read([folder]).count()
            if not size:
                return now["seq"]
            record = {"seq": now["seq"] + 1, "folders": [*now["folders"][:kept], folder], "rows": [*now["rows"][:kept], size]}
            if commit_record(self.spark, f"{self.path}/_commits", f"{record['seq']:09d}", record):
                return record["seq"]


def write_quarter(time_col: str = WRITE_TIME):
    """Merge rounds: the calendar quarter of each version's write time."""
    ts = F.timestamp_millis(F.col(time_col))
    return F.concat(F.year(ts).cast("string"), F.lit("-Q"), F.quarter(ts).cast("string"))


def current_table_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The log merged into a new current table round by round, newest write quarter
    first (out of order on purpose), with the first round then replayed; returns the
    live rows."""
    log = read_table(spark, root, "feature_log")
    table = CurrentTable(spark, run_folder(spark, "current_table"), log.schema)
    rounds = log.select(write_quarter().alias("_round")).distinct().orderBy(F.desc("_round")).collect()
    tagged = log.withColumn("_round", write_quarter())
    for r in rounds:
        table.merge(tagged.where(F.col("_round") == r["_round"]).drop("_round"))
    if rounds:
        table.merge(tagged.where(F.col("_round") == rounds[0]["_round"]).drop("_round"))
    return table.live()
