"""The whole workflow when files land: ingest customers, retrain, score the requests.

Every call takes up what landed since the last one. Which files belong to an ingestion, and the
time its versions are stamped with, are recorded before it starts; one that was stopped is done
again from that record and replaces what it wrote. Request files count as scored once a record
names them and the folder of their predictions, so a run that stops before leaves them to the next.

The log also keeps each version's file and line, because these, not the time of ingestion, say
which version of a customer is the current one.
"""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window, functions as F, types as T

from orchard.operators import forest
from orchard.plans.feature_engineering import DEFAULT_GROUP, encode_landing, quarantined
from orchard.plans.scoring import enrich
from orchard.plans.training import MODEL_NAME, ModelRegistry, run_training, written
from orchard.schema import EVENT_TIME, KEY, FeatureGroup
from orchard.session import run_folder
from orchard.sources.commits import commit_record, read_records
from orchard.sources.csv_lines import parse_customer_lines, parse_request_lines
from orchard.sources.feature_log import append_feature_log, append_once, export_snapshot, read_feature_log
from orchard.sources.tables import read_table

LINE = ("source_file", "line_no")
PREDICTIONS = "source_file string, line_no long, customer_id string, prediction double"


class LandedFiles:
    """Log, quarantine, models, predictions and records of one workflow, below one folder."""

    def __init__(self, spark: SparkSession, work: str, group: FeatureGroup):
        self.spark, self.work, self.group = spark, work, group
        self.log_schema = T.StructType([*group.log_schema.fields, T.StructField("source_file", T.StringType()), T.StructField("line_no", T.LongType())])

    def _since(self, lines: DataFrame, feed: str, records: str) -> list[str]:
        """Files of a feed that no record names yet."""
        known = {file for record in read_records(self.spark, f"{self.work}/{records}") for file in record["files"]}
        found = lines.where(F.col("feed") == feed).select("source_file").distinct().collect()
        return sorted({row.source_file for row in found} - known)

    def _of(self, lines: DataFrame, files: list[str]) -> DataFrame:
        return lines.join(F.broadcast(self.spark.createDataFrame([(file,) for file in files], "source_file string")), "source_file", "left_semi")

    def ingest(self, lines: DataFrame) -> int:
        """Append the customer lines of new files to the log and quarantine those without an id; the number of files."""
        started = read_records(self.spark, f"{self.work}/ingestions")
        open_ones = started[len(read_records(self.spark, f"{self.work}/ingested")):]
        files = self._since(lines, "customers", "ingestions")
        if files:
            plan = {"id": f"{len(started):09d}", "landed_at": datetime.now(UTC).isoformat(), "files": files}
            if not commit_record(self.spark, f"{self.work}/ingestions", plan["id"], plan):
                raise RuntimeError(f"another run is ingesting into {self.work}")
            open_ones.append(plan)
        for plan in open_ones:
            rows = parse_customer_lines(self._of(lines, plan["files"])).withColumn("landed_at", F.lit(datetime.fromisoformat(plan["landed_at"])))
            append_feature_log(encode_landing(rows, self.group, keep=LINE), f"{self.work}/log", plan["id"])
            append_once(quarantined(rows), f"{self.work}/quarantine", plan["id"])
            commit_record(self.spark, f"{self.work}/ingested", plan["id"], {"id": plan["id"]})
        return sum(len(plan["files"]) for plan in open_ones)

    def current(self) -> DataFrame:
        """Each customer's version from the last line of the last file that has one."""
        newest = Window.partitionBy(KEY).orderBy(*[F.desc(c) for c in LINE])
        rows = read_feature_log(self.spark, f"{self.work}/log", self.log_schema)
        return rows.withColumn("_rn", F.row_number().over(newest)).where("_rn = 1").drop("_rn", *LINE)

    def run(self, lines: DataFrame) -> DataFrame:
        """Take up all new files; the predictions for the requests among them.

        New customers lead to a new model, and the run fails if that isn't accurate enough to be
        promoted. Their files stay ingested; the requests wait for the next run.
        """
        run_id = uuid.uuid4().hex
        ingested = self.ingest(lines)
        requested = self._since(lines, "requests", "scored")
        if not ingested and not requested:
            return self.spark.createDataFrame([], PREDICTIONS)
        customers = written(self.spark, self.current(), "current_customers")
        if ingested or ModelRegistry(self.spark, f"{self.work}/registry").versions(MODEL_NAME).isEmpty():
            newest = customers.agg(F.max(EVENT_TIME)).first()[0] or ""
            trained = run_training(self.spark, customers, newest, run_id, self.work, features=self.group.features)
            if trained.version is None:
                raise RuntimeError(f"run {run_id} wasn't promoted: its accuracy is {trained.accuracy}")
        model = forest.load_model(self.spark, ModelRegistry(self.spark, f"{self.work}/registry").resolve(MODEL_NAME))
        requests = parse_request_lines(self._of(lines, requested)).where(F.col(KEY).isNotNull())
        scored = forest.batch_score(model, enrich(customers, requests.select(KEY).distinct()), KEY)
        path = export_snapshot(requests.join(scored, KEY).select(*LINE, KEY, "prediction"), f"{self.work}/predictions", run_id)
        commit_record(self.spark, f"{self.work}/scored", run_id, {"files": requested, "predictions": path})
        return self.spark.read.schema(PREDICTIONS).parquet(path)


def landed_files_to_predictions(spark: SparkSession, root: str) -> DataFrame:
    """All landed files taken up by a new workflow: the predictions for its request lines."""
    group = FeatureGroup.from_defs(read_table(spark, root, "feature_defs"), DEFAULT_GROUP)
    return LandedFiles(spark, run_folder(spark, "landed_files"), group).run(read_table(spark, root, "landing_lines"))
