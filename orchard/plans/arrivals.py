"""Jobs over files that arrive one after another.

Each lands the rows of a table, unchanged, as files in the order in which they came (a
folder for each landing batch, request file or quarter of writes) and runs the streaming
job over that folder until nothing is left.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.operators import forest
from orchard.operators.ranks import numbered
from orchard.plans.current_table import CurrentTable, write_quarter
from orchard.plans.feature_engineering import DEFAULT_GROUP
from orchard.plans.training import MODEL_NAME, ModelRegistry, champion_registry
from orchard.schema import KEY, FeatureGroup
from orchard.session import run_folder
from orchard.sources.feature_log import read_group_log
from orchard.sources.tables import read_table
from orchard.streaming import current_snapshot, feature_ingest, scoring

ARRIVAL = "arrival_number"


def land(rows: DataFrame, by: str, time: str, folder: str) -> None:
    """Write the rows of each ``by`` as a folder of their own, the one with the earliest ``time`` first.

    All folders come from one pass over the rows. Their files then get modification times in
    the order of arrival, a millisecond apart, which is the order in which a stream reads them.
    """
    spark, landed = rows.sparkSession, f"{folder}/{uuid.uuid4().hex}"
    first = rows.groupBy(F.col(by).alias("_by")).agg(F.min(time).alias("_first"))
    arrivals = numbered(first, [F.col("_first"), F.col("_by")], ARRIVAL).select("_by", ARRIVAL)
    placed = rows.join(F.broadcast(arrivals), F.col(by).eqNullSafe(F.col("_by"))).select(*rows.columns, ARRIVAL)
    placed.hint("rebalance", ARRIVAL).write.partitionBy(ARRIVAL).parquet(landed)
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    files = hadoop.Path(landed).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    written = files.listFiles(hadoop.Path(landed), True)
    times = {}
    while written.hasNext():
        file = written.next()
        path = file.getPath()
        if path.getParent().getName().startswith(f"{ARRIVAL}="):
            times[path] = (int(path.getParent().getName().split("=")[1]), file.getModificationTime())
    begin = min((modified for _, modified in times.values()), default=0)
    for path, (number, _) in times.items():
        files.setTimes(path, begin + number, -1)


def streaming_feature_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed batches ingested continuously, one arrival folder per batch in arrival
    order, into a new partitioned log; returns the log."""
    landing = read_table(spark, root, "customer_landing")
    group = FeatureGroup.from_defs(read_table(spark, root, "feature_defs"), DEFAULT_GROUP)
    work = run_folder(spark, "streaming_ingest")
    land(landing, "batch_id", "landed_at", f"{work}/landing")
    return feature_ingest.ingest_available(
        spark, f"{work}/landing", group, f"{work}/log", f"{work}/quarantine", f"{work}/checkpoint"
    )


def resume_feature_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Landed batches ingested with a stop and two restarts from one checkpoint (half the
    batches, then the rest, then nothing new); returns the log, which holds every landed
    row with an id exactly once."""
    landing = read_table(spark, root, "customer_landing")
    group = FeatureGroup.from_defs(read_table(spark, root, "feature_defs"), DEFAULT_GROUP)
    work = run_folder(spark, "resume_ingest")
    middle = landing.agg(F.percentile_approx("batch_id", 0.5)).first()[0]
    args = (f"{work}/landing", group, f"{work}/log", f"{work}/quarantine", f"{work}/checkpoint")
    early = F.coalesce(F.col("batch_id") <= middle, F.lit(False))
    for part in (early, ~early):
        land(landing.where(part), "batch_id", "landed_at", f"{work}/landing")
        feature_ingest.ingest_available(spark, *args)
    feature_ingest.ingest_available(spark, *args)
    return read_group_log(spark, f"{work}/log", group)


def land_by_quarter(log: DataFrame, folder: str) -> None:
    """Write the log's versions by the quarter that wrote them, the newest first.

    A quarter takes as many files as its size asks for, because whoever reads a file ranks all its rows at once.
    """
    staged = log.withColumn("_round", write_quarter())
    rounds = [r[0] for r in staged.select("_round").distinct().orderBy(F.desc("_round")).collect()]
    for i, r in enumerate(rounds):
        staged.where(F.col("_round") == r).drop("_round").hint("rebalance", KEY).write.parquet(f"{folder}/{i:05d}")


def streaming_current_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Log versions streamed newest write quarter first into a continuously maintained
    current table; returns its live rows."""
    log = read_table(spark, root, "feature_log")
    work = run_folder(spark, "streaming_snapshot")
    land_by_quarter(log, f"{work}/log")
    query, table = current_snapshot.start_current_snapshot(
        spark, f"{work}/log", log.schema, f"{work}/table", f"{work}/checkpoint", files_per_trigger=3
    )
    query.awaitTermination()
    return table.live()


def streaming_scoring(spark: SparkSession, root: str) -> DataFrame:
    """Requests arrive file by file; each micro-batch is scored against the live rows of
    a current table maintained from the log."""
    requests = read_table(spark, root, "score_requests")
    log = read_table(spark, root, "feature_log")
    model = forest.load_model(spark, ModelRegistry(spark, champion_registry(spark, root)).resolve(MODEL_NAME))
    work = run_folder(spark, "streaming_scoring")
    land(requests, "request_file", "requested_at", f"{work}/requests")
    table = CurrentTable(spark, f"{work}/table", log.schema)
    table.merge(log)
    query = scoring.start_scoring(
        spark, f"{work}/requests", requests.schema, table.live, model, f"{work}/predictions", f"{work}/checkpoint"
    )
    query.awaitTermination()
    return scoring.read_predictions(spark, f"{work}/predictions")
