"""Replay of quarantined customer lines after a validation rule was relaxed.

The table of ingested lines is its own ledger: a replay adds only lines that it doesn't hold
yet, in one append that appears as a whole. However often a replay is stopped or repeated,
each line enters once. The quarantine is never rewritten; what is still in it are its lines
that the table lacks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from orchard.plans.ingest_queries import GROUP
from orchard.schema import FeatureGroup
from orchard.session import run_folder
from orchard.sources import csv_lines
from orchard.sources.feature_log import append_once
from orchard.sources.tables import read_table

LINE = ["source_file", "line_no"]
#: Rules that a replay may drop: the values that break them read as null.
RELAXED = ("bad_integer",)


class LineStore:
    """Ingested and quarantined customer lines below one folder."""

    def __init__(self, spark: SparkSession, path: str, group: FeatureGroup):
        self.spark, self.path, self.group = spark, path, group
        rows = csv_lines.conformed_rows(csv_lines.validate_customer_lines(spark.createDataFrame([], "source_file string, feed string, line_no long, line string"), group), group)
        self.schema = T.StructType([*rows.schema.fields, T.StructField("replayed", T.BooleanType())])

    def ingest(self, lines: DataFrame, ingest_id: str) -> None:
        """Add the lines that conform and quarantine the others; repeating it under its id changes nothing."""
        validated = csv_lines.validate_customer_lines(lines, self.group)
        append_once(csv_lines.rejected_rows(validated), f"{self.path}/quarantine", ingest_id)
        append_once(csv_lines.conformed_rows(validated, self.group).withColumn("replayed", F.lit(False)), f"{self.path}/lines", ingest_id)

    def ingested(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(f"{self.path}/lines").select(*self.schema.names)

    def quarantined(self) -> DataFrame:
        """Rejected lines that no replay has brought in."""
        rejected = self.spark.read.schema("source_file string, line_no long, line string, reason string").parquet(f"{self.path}/quarantine")
        return rejected.select(*LINE, "line", "reason").join(self.ingested().select(*LINE), LINE, "left_anti")

    def replay(self, relaxed: Sequence[str] = RELAXED) -> None:
        """Bring in the quarantined lines that break none but the ``relaxed`` rules."""
        lines = self.quarantined().drop("reason").withColumn("feed", F.lit("customers"))
        passing = csv_lines.validate_customer_lines(lines, self.group).where(F.col("reason").isNull() | F.col("reason").isin(*relaxed))
        rows = csv_lines.conformed_rows(passing.withColumn("reason", F.lit(None)), self.group)
        append_once(rows.withColumn("replayed", F.lit(True)), f"{self.path}/lines")


def replay_rejected_lines(spark: SparkSession, root: str) -> DataFrame:
    """All customer lines ingested, then the quarantine replayed twice with bad integers read as null."""
    group = FeatureGroup.from_defs(read_table(spark, root, "feature_defs"), GROUP)
    store = LineStore(spark, run_folder(spark, "line_store"), group)
    store.ingest(read_table(spark, root, "landing_lines"), "landing")
    store.replay()
    store.replay()
    return store.ingested()
