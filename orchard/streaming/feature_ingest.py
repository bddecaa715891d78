"""Continuous feature ingestion: landed batches to encoded versions in the feature log.

Landed Parquet files are read as a stream. Each micro-batch is encoded exactly as the
batch job does (``encode_landing``) and appended to the feature log that batch jobs write
too, while rows without an id go to a quarantine table. Each append is named by the query
and the micro-batch: the checkpoint records which files a micro-batch consumed, committed
ones are skipped after a restart, and an interrupted one is redone and replaces itself.

Run with ``available_now=True`` it ingests everything that has landed and stops (a
resumable batch job); without it, it keeps running and picks up files as they land.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import Future
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orchard.plans.feature_engineering import encode_landing, quarantined
from orchard.schema import LANDING_SCHEMA, FeatureGroup
from orchard.sources.feature_log import append_feature_log, append_once, read_group_log


@dataclass
class IngestQueries:
    log: StreamingQuery
    quarantine: StreamingQuery

    def await_termination(self) -> None:
        self.log.awaitTermination()
        self.quarantine.awaitTermination()

    def stop(self) -> None:
        self.log.stop()
        self.quarantine.stop()


def landing_stream(spark: SparkSession, landing_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """Landed raw rows as a stream, oldest files first."""
    reader = spark.readStream.schema(LANDING_SCHEMA).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(landing_dir)


def start_feature_ingest(
    spark: SparkSession,
    landing_dir: str,
    group: FeatureGroup,
    log_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
) -> IngestQueries:
    """Start the ingest: one sink for log versions, one for quarantined rows."""
    src = landing_stream(spark, landing_dir, files_per_trigger)

    def start(df: DataFrame, append: Callable[[DataFrame, str, str], None], path: str, name: str) -> StreamingQuery:
        query_id: Future[str] = Future()  # kept in the checkpoint, so the same after a restart

        def write(batch: DataFrame, number: int) -> None:
            append(batch, path, f"{query_id.result()}-{number}")

        writer = df.writeStream.option("checkpointLocation", f"{checkpoint_dir}/{name}").foreachBatch(write)
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
        query = writer.start()
        query_id.set_result(query.id)
        return query

    log_q = start(encode_landing(src, group), append_feature_log, log_path, "log")
    quarantine_q = start(quarantined(src), append_once, quarantine_path, "quarantine")
    return IngestQueries(log_q, quarantine_q)


def ingest_available(
    spark: SparkSession,
    landing_dir: str,
    group: FeatureGroup,
    log_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
) -> DataFrame:
    """Ingest everything landed so far (resuming from the checkpoint) and return the log."""
    start_feature_ingest(spark, landing_dir, group, log_path, quarantine_path, checkpoint_dir).await_termination()
    return read_group_log(spark, log_path, group)
