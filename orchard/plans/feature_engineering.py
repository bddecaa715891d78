"""Feature engineering: landed raw customer rows to encoded, stamped versions appended
to the time-partitioned feature log.

Every landed row with a customer id becomes one log version (repeats stay repeated, ids
are kept exactly). Null measures become 0 and the label stays as given. Each declared
indicator is 1 when the source value equals its label exactly, so null, unseen,
baseline and differently cased or spaced values all give 0 and the log's columns are
always the group's declared columns, whatever a batch contains. Event time is the
batch's arrival time as UTC text with milliseconds; ingestion times are that instant (or
a given later instant, for backfills) in epoch milliseconds; partitions follow event time.
Rows without an id go to a quarantine table instead.

The whole run is one narrow projection and one partitioned append: no shuffle beyond the
rebalance that sizes the output files.

Command line::

    python -m orchard.plans.feature_engineering (--landing PATH | --csv PATH --landed-at ISO \\
        [--batch-id N]) --defs PATH --log PATH --quarantine PATH --run-id ID \\
        [--group customer-profile-v1] [--write-time ISO]
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from orchard.functions.time import epoch_millis, utc_iso_millis, utc_partition_values
from orchard.operators.encode import declared_indicators
from orchard.schema import (
    CATEGORICALS,
    DELETED,
    EVENT_TIME,
    INVOCATION_TIME,
    KEY,
    LABEL,
    LANDING_SCHEMA,
    LOG_V1_FEATURES,
    WRITE_TIME,
    FeatureGroup,
)
from orchard.session import build_session, run_folder
from orchard.sources.csv_files import landed_from_csv
from orchard.sources.feature_log import append_feature_log, append_once, read_feature_log, read_group_log
from orchard.sources.tables import read_table

DEFAULT_GROUP = "customer-profile-v1"


def iso_to_epoch_millis(text: str) -> int:
    """Epoch milliseconds of ISO-8601 UTC text such as ``2025-02-01T00:00:00.000Z``."""
    return int(datetime.fromisoformat(text.replace("Z", "+00:00")).timestamp() * 1000)


def conform_landing(landing: DataFrame) -> DataFrame:
    """Landed rows under the declared landing schema: its columns, in its order and types."""
    return landing.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LANDING_SCHEMA.fields])


def encode_landing(
    landing: DataFrame, group: FeatureGroup, time_col: str = "landed_at", write_millis: int | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Log rows, in the group's column order and then the columns to ``keep``, for every landed row with a customer id."""
    at = F.col(time_col)
    written: Column = F.lit(write_millis).cast("long") if write_millis is not None else epoch_millis(at)
    accepted = landing.where(F.col(KEY).isNotNull())
    measures = [F.coalesce(F.col(m), F.lit(0)).cast("int").alias(m) for m in group.measures]
    parts = utc_partition_values(at)
    rows = accepted.select(
        F.col(KEY),
        F.col(LABEL),
        *measures,
        *declared_indicators(accepted, group),
        utc_iso_millis(at).alias(EVENT_TIME),
        written.alias(INVOCATION_TIME),
        written.alias(WRITE_TIME),
        F.lit(False).alias(DELETED),
        *[v.alias(k) for k, v in parts.items()],
        *keep,
    )
    return rows.select(*group.log_columns, *keep)


def quarantined(landing: DataFrame) -> DataFrame:
    """Landed rows that cannot become versions: no customer id."""
    return landing.where(F.col(KEY).isNull()).withColumn("reason", F.lit("missing_id"))


def batch_cutoffs(landing: DataFrame, batch_col: str = "batch_id", time_col: str = "landed_at") -> DataFrame:
    """Each batch's event time, the cutoff a training run takes after ingesting it."""
    return landing.groupBy(batch_col).agg(utc_iso_millis(F.min(time_col)).alias(EVENT_TIME))


@dataclass
class FeatureRun:
    run_id: str
    log_path: str
    quarantine_path: str
    cutoffs: DataFrame


def run_feature_engineering(
    spark: SparkSession,
    landing: DataFrame,
    defs: DataFrame,
    log_path: str,
    quarantine_path: str,
    run_id: str,
    group_name: str = DEFAULT_GROUP,
    write_time: str | None = None,
) -> FeatureRun:
    """Encode landed rows, quarantine those without an id and append the rest to the log.

    ``write_time`` (ISO text) stamps every version with one later ingestion time, as a
    backfill does; by default each batch is stamped with its own arrival time. A run that is
    repeated under its id replaces its own rows; those of other runs are never rewritten.
    """
    group = FeatureGroup.from_defs(defs, group_name)
    landing = conform_landing(landing)
    millis = iso_to_epoch_millis(write_time) if write_time else None
    append_feature_log(encode_landing(landing, group, write_millis=millis), log_path, run_id)
    append_once(quarantined(landing).withColumn("run_id", F.lit(run_id)), quarantine_path, run_id)
    return FeatureRun(run_id, log_path, quarantine_path, batch_cutoffs(landing))


# --- named queries --------------------------------------------------------------------

_UTC = "(landed_at AT TIME ZONE 'UTC')"


def _encoded_landing_sql(write_millis: str) -> str:
    indicators = ", ".join(
        f"CASE WHEN (SELECT source_column FROM feature_defs d WHERE d.group_name = '{DEFAULT_GROUP}' "
        f"AND d.feature_name = '{name}') IS NOT NULL AND {_SOURCE[name]} = (SELECT label FROM feature_defs d "
        f"WHERE d.group_name = '{DEFAULT_GROUP}' AND d.feature_name = '{name}') THEN 1 ELSE 0 END AS {name}"
        for name in LOG_V1_FEATURES[5:]
    )
    measures = ", ".join(f"CAST(coalesce({m}, 0) AS INTEGER) AS {m}" for m in LOG_V1_FEATURES[:5])
    return (
        f"SELECT customer_id, target, {measures}, {indicators}, "
        f"strftime({_UTC}, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS created_time, "
        f"{write_millis} AS api_invocation_time, {write_millis} AS write_time, false AS is_deleted, "
        f"CAST(year({_UTC}) AS INTEGER) AS year, lpad(CAST(month({_UTC}) AS VARCHAR), 2, '0') AS month, "
        f"lpad(CAST(day({_UTC}) AS VARCHAR), 2, '0') AS day, lpad(CAST(hour({_UTC}) AS VARCHAR), 2, '0') AS hour "
        "FROM customer_landing WHERE customer_id IS NOT NULL"
    )


# Source column of each declared v1 indicator, read off its name.
_SOURCE = {
    name: next(c for c in CATEGORICALS if name.startswith(c + "_")) for name in LOG_V1_FEATURES[5:]
}


def _run_and_read(spark: SparkSession, root: str, job: str, write_time: str | None = None) -> DataFrame:
    landing = read_table(spark, root, "customer_landing")
    defs = read_table(spark, root, "feature_defs")
    folder = run_folder(spark, job)
    run = run_feature_engineering(
        spark, landing, defs, f"{folder}/log", f"{folder}/quarantine", folder.rsplit("/", 1)[-1], write_time=write_time
    )
    return read_group_log(spark, run.log_path, FeatureGroup.from_defs(defs, DEFAULT_GROUP))


FEATURE_ENGINEERING_JOB_SQL = _encoded_landing_sql("epoch_us(landed_at) // 1000")


def feature_engineering_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed batch encoded, stamped and appended to a new log, read back."""
    return _run_and_read(spark, root, "feature_engineering")


BACKFILL_AT = "2025-02-01T00:00:00.000Z"
BACKFILL_BATCH_APPEND_SQL = _encoded_landing_sql(f"CAST({iso_to_epoch_millis(BACKFILL_AT)} AS BIGINT)")


def backfill_batch_append(spark: SparkSession, root: str, at: str = BACKFILL_AT) -> DataFrame:
    """Historical batches loaded with their own event time but one later ingestion time."""
    return _run_and_read(spark, root, "backfill", write_time=at)


def append_feature_log_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """The log's rows appended as one batch to an empty partitioned log and read back
    under the declared schema: ``month='03'`` stays text, ``year`` stays int."""
    log = read_table(spark, root, "feature_log")
    path = f"{run_folder(spark, 'append')}/log"
    append_feature_log(log, path)
    return read_feature_log(spark, path, log.schema)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    source = parser.add_mutually_exclusive_group(required=True)
    source.add_argument("--landing", help="Parquet folder of landed raw rows (with batch_id, landed_at)")
    source.add_argument("--csv", help="one landed CSV batch with a header line")
    parser.add_argument("--batch-id", type=int, default=0, help="batch id of the CSV batch")
    parser.add_argument("--landed-at", default=None, help="arrival time of the CSV batch, ISO-8601 UTC")
    parser.add_argument("--defs", required=True, help="Parquet folder of feature group declarations")
    parser.add_argument("--log", required=True, help="feature log folder to append to")
    parser.add_argument("--quarantine", required=True, help="folder for rows without an id")
    parser.add_argument("--run-id", required=True)
    parser.add_argument("--group", default=DEFAULT_GROUP)
    parser.add_argument("--write-time", default=None, help="ISO time stamped as ingestion time (backfills)")
    args = parser.parse_args(argv)
    spark = build_session("feature-engineering")
    if args.csv and not args.landed_at:
        parser.error("--csv needs --landed-at")
    landing = (
        landed_from_csv(spark, args.csv, args.batch_id, args.landed_at) if args.csv else spark.read.parquet(args.landing)
    )
    run = run_feature_engineering(
        spark,
        landing,
        spark.read.parquet(args.defs),
        args.log,
        args.quarantine,
        args.run_id,
        args.group,
        args.write_time,
    )
    for row in run.cutoffs.orderBy("batch_id").collect():
        print(f"batch {row.batch_id}: cutoff {row[EVENT_TIME]}")


if __name__ == "__main__":
    main()
