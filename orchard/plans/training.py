"""Training: as-of snapshot, exact stratified split, forest fit on the training rows,
held-out evaluation, metric logging and promotion to a new model version.

The flow of one run, all on Spark:

1. the as-of snapshot of the log is exported under the run's folder (reproducibility);
2. labelled keys (target ``0`` or ``1``) are split 80/20 with exact class proportions;
3. a 100-tree forest (seed 42) is fitted on the training rows only and saved with its
   input signature and an example row;
4. the test rows are scored, their predictions are kept with the run, and 13 metric rows
   made from these are appended to the run metrics table;
5. when accuracy is strictly above 0.75 the run becomes the next version of the model
   and the champion.

Command line::

    python -m orchard.plans.training --log PATH --work PATH --cutoff ISO --run-id ID
"""

from __future__ import annotations

import argparse
import hashlib
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime
from urllib.parse import quote

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.operators import evaluate, forest, registry, versions
from orchard.operators.importance import shuffled_accuracy
from orchard.operators.split import stratified_split
from orchard.schema import KEY, LABEL, LOG_V1_FEATURES, FeatureGroup
from orchard.session import build_session, checkpoint_root, run_folder
from orchard.sources.commits import commit_record, read_records
from orchard.sources.feature_log import APPEND_ID, append_once, export_snapshot, read_group_log
from orchard.sources.tables import read_table

TRAINING_CUTOFF = "2024-09-30T23:59:59.999Z"
CLASSES = ("0", "1")
MODEL_NAME = "customer-classifier"
THRESHOLD = 0.75


def labelled(snapshot: DataFrame, label: str = LABEL) -> DataFrame:
    """Snapshot rows usable for training: a known class label."""
    return snapshot.where(F.col(label).isin(*CLASSES))


def split_snapshot(snapshot: DataFrame) -> DataFrame:
    """Labelled snapshot rows with ``split`` = ``train`` or ``test`` (80/20, seed 42)."""
    return stratified_split(labelled(snapshot), KEY, LABEL, test_size=0.2, seed=42)


def fit_on_train(split: DataFrame, features=LOG_V1_FEATURES) -> forest.ForestModel:
    return forest.train_forest(split.where(F.col("split") == "train"), list(features), LABEL)


VERSION_COLUMNS = "model_name string, version int, run_id string, experiment string, accuracy double, model_path string, log_state string"


class ModelRegistry:
    """Model versions, a small record each, under one folder.

    A run gets the next version by writing the record that bears its number, which only one
    run can do, so runs that register at once get different versions. The champion of a
    model is its highest version. ``log_state`` tells which files the feature log had when
    the version was trained, or is null.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def _records(self, model_name: str) -> list[dict]:
        return read_records(self.spark, f"{self.path}/{quote(model_name, safe='')}")

    def versions(self, model_name: str) -> DataFrame:
        columns = [c.split()[0] for c in VERSION_COLUMNS.split(", ")]
        return self.spark.createDataFrame([tuple(r[c] for c in columns) for r in self._records(model_name)], VERSION_COLUMNS)

    def register(
        self, model_name: str, run_id: str, experiment: str, accuracy: float | None, model_path: str, log_state: str | None = None
    ) -> int:
        """The run's version, which is a new one unless the run has one already."""
        while True:
            known = self._records(model_name)
            for record in known:
                if record["run_id"] == run_id:
                    return record["version"]
            version = max((r["version"] for r in known), default=0) + 1
            record = {
                "model_name": model_name, "version": version, "run_id": run_id, "experiment": experiment,
                "accuracy": accuracy, "model_path": model_path, "log_state": log_state,
            }
            if commit_record(self.spark, f"{self.path}/{quote(model_name, safe='')}", f"{version:09d}", record):
                return version

    def restore(self, model_name: str, version: int) -> int:
        """Make an earlier version the champion again, under the next number, which is returned."""
        while True:
            known = self._records(model_name)
            record = next((r for r in known if r["version"] == version), None)
            if record is None:
                raise LookupError(f"model {model_name!r} has no version {version}")
            newest = max(r["version"] for r in known) + 1
            if commit_record(self.spark, f"{self.path}/{quote(model_name, safe='')}", f"{newest:09d}", record | {"version": newest}):
                return newest

    def resolve(self, model_name: str, version: int | None = None) -> str:
        """The model path of a given version, else of the champion; raises if neither exists."""
        found = [r for r in self._records(model_name) if version in (None, r["version"])]
        if not found:
            wanted = f"version {version}" if version is not None else "a champion"
            raise LookupError(f"model {model_name!r} has no {wanted}")
        return max(found, key=lambda r: r["version"])["model_path"]


@dataclass
class TrainingRun:
    """``accuracy`` and ``model_path`` are None where a class had too few rows to train on."""

    run_id: str
    snapshot_path: str
    model_path: str | None
    metrics_path: str
    accuracy: float | None
    version: int | None
    train_rows: int
    test_rows: int


def run_training(
    spark: SparkSession,
    log: DataFrame,
    cutoff: str,
    run_id: str,
    work: str,
    model_name: str = MODEL_NAME,
    experiment: str = "default",
    threshold: float = THRESHOLD,
    features: Sequence[str] = LOG_V1_FEATURES,
    hourly: bool = False,
    log_state: str | None = None,
) -> TrainingRun:
    """Train, evaluate, log and (when accurate enough) register one run.

    ``hourly`` says that the log was written by ``append_feature_log``, so that the cutoff
    may skip whole hour partitions. ``log_state`` is noted with a registered version.
    """
    started_at = datetime.now(UTC)
    metrics_path = f"{work}/run_metrics"
    snapshot_path = export_snapshot(versions.snapshot_as_of(log, cutoff, hourly=hourly), f"{work}/snapshots", run_id)
    snapshot = spark.read.parquet(snapshot_path)
    classes = [r["count"] for r in labelled(snapshot).groupBy(LABEL).count().collect()]
    test_rows = -(-sum(classes) // 5)
    if len(classes) < 2 or min(classes) < 2:
        return TrainingRun(run_id, snapshot_path, None, metrics_path, None, None, sum(classes) - test_rows, test_rows)
    split = split_snapshot(snapshot).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fit_on_train(split, features)
        model_path = f"{work}/models/{run_id}"
        forest.save_model(model, model_path, example=split.where(F.col("split") == "train"))
        test = split.where(F.col("split") == "test")
        scored = forest.predict(model, test).select(
            F.lit(run_id).alias("run_id"), KEY, LABEL, F.col(forest.PREDICTED_LABEL).alias("prediction")
        )
        # Each metric reads the predictions; without the written ones each would run the forest again.
        predictions = spark.read.parquet(export_snapshot(scored, f"{work}/holdout_predictions", run_id))
        metrics = evaluate.metrics_table(predictions).withColumns(
            {
                "experiment": F.lit(experiment),
                "model_name": F.lit(model_name),
                "started_at": F.lit(started_at),
                "step": F.lit(0).cast("long"),
                "logged_at": F.current_timestamp(),
            }
        )
        append_once(metrics, metrics_path, run_id)
    finally:
        split.unpersist()
    acc = float(logged_metrics(spark, metrics_path, run_id).where("metric = 'accuracy'").select("value").first()[0])
    version = None
    passed = registry.promotion_gate(spark.createDataFrame([(run_id, acc)], "run_id string, accuracy double"), threshold)
    if passed.count():
        version = ModelRegistry(spark, f"{work}/registry").register(model_name, run_id, experiment, acc, model_path, log_state)
    run = {"run_id": run_id, "started_at": started_at.isoformat(), "accuracy": acc, "model_path": model_path, "version": version, "log_state": log_state}
    commit_record(spark, f"{work}/runs", run_id, run)
    return TrainingRun(run_id, snapshot_path, model_path, metrics_path, acc, version, sum(classes) - test_rows, test_rows)


def logged_metrics(spark: SparkSession, path: str, append_id: str) -> DataFrame:
    """run_id, metric and value of what was appended to a metrics table under an id."""
    rows = spark.read.schema(f"run_id string, metric string, value double, {APPEND_ID} string").parquet(path)
    return rows.where(F.col(APPEND_ID) == append_id).select("run_id", "metric", "value")


# --- named queries --------------------------------------------------------------------

def training_folder(spark: SparkSession, root: str) -> str:
    """The runs, metrics and model versions of one folder of tables."""
    return f"{checkpoint_root(spark)}/orchard/training/{hashlib.sha256(root.encode()).hexdigest()[:16]}"


def state_of(log: DataFrame) -> str:
    """Another text whenever files of a table come, go or change; no row is read."""
    files = log.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return ":".join(map(str, files.agg(F.count(F.lit(1)), F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()))


def train_model(spark: SparkSession, root: str, cutoff: str = TRAINING_CUTOFF) -> TrainingRun:
    """A new training run on a folder of tables, registered in that folder's registry."""
    log = read_table(spark, root, "feature_log")
    return run_training(spark, log, cutoff, uuid.uuid4().hex, training_folder(spark, root), log_state=state_of(log))


def trained_model(spark: SparkSession, root: str) -> str:
    """The model of the newest run on the log as it is, promoted or not; trains only where there is no such run."""
    state = state_of(read_table(spark, root, "feature_log"))
    runs = [r for r in read_records(spark, f"{training_folder(spark, root)}/runs") if r["log_state"] == state]
    return max(runs, key=lambda r: r["started_at"])["model_path"] if runs else train_model(spark, root).model_path


def champion_registry(spark: SparkSession, root: str) -> str:
    """The registry of a folder of tables, once a run on the log as it is had its chance to win."""
    trained_model(spark, root)
    return f"{training_folder(spark, root)}/registry"


def training_job(spark: SparkSession, root: str) -> DataFrame:
    """One training run on the as-of snapshot; returns its 13 logged metrics."""
    run = train_model(spark, root)
    return logged_metrics(spark, run.metrics_path, run.run_id).select("metric", "value")


def training_snapshot_export(spark: SparkSession, root: str, cutoff: str = TRAINING_CUTOFF) -> DataFrame:
    """The as-of snapshot exported under a new per-run folder and read back."""
    snap = versions.snapshot_as_of(read_table(spark, root, "feature_log"), cutoff)
    path = export_snapshot(snap, f"{checkpoint_root(spark)}/orchard/snapshots", uuid.uuid4().hex)
    return spark.read.parquet(path)


def written(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to a new folder under the shared work folder and read back.

    The split reads its input several times (class counts, boundary buckets, both sides
    of the boundary); reading a written snapshot avoids re-ranking the log each time and
    cuts the lineage a lost executor would otherwise replay.
    """
    path = run_folder(spark, job)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def stratified_split_current(spark: SparkSession, root: str) -> DataFrame:
    """Labelled current snapshot split 80/20 with exact class proportions."""
    snap = written(spark, labelled(versions.latest_snapshot(read_table(spark, root, "feature_log"))), "snapshot")
    return split_snapshot(snap).select(KEY, LABEL, "split")


def _current_split_model(spark: SparkSession, root: str) -> tuple[DataFrame, forest.ForestModel]:
    snap = written(spark, labelled(versions.latest_snapshot(read_table(spark, root, "feature_log"))), "snapshot")
    split = written(spark, split_snapshot(snap), "current_split")
    return split, fit_on_train(split)


def train_forest(spark: SparkSession, root: str) -> DataFrame:
    """Fit the 100-tree forest on the training split of the current snapshot; returns the
    importance of each input feature."""
    _, model = _current_split_model(spark, root)
    return spark.createDataFrame(forest.feature_importances(model), "feature string, importance double")


def feature_importance(spark: SparkSession, root: str, group: str = "customer-profile-v1") -> DataFrame:
    """What each customer attribute adds to the held-out accuracy of a forest trained as of the training cutoff.

    An attribute's features are shuffled together; accuracy and importance are null where a
    class has too few rows to train on.
    """
    declared = read_table(spark, root, "feature_defs").where((F.col("group_name") == group) & F.col("role").isin("measure", "indicator"))
    attributes: dict[str, list[str]] = {}
    for d in declared.dropDuplicates(["feature_name"]).orderBy("position").collect():
        attributes.setdefault(d.source_column, []).append(d.feature_name)
    snap = written(spark, labelled(versions.snapshot_as_of(read_table(spark, root, "feature_log"), TRAINING_CUTOFF)), "snapshot")
    classes = [r["count"] for r in snap.groupBy(LABEL).count().collect()]
    found: dict[str | None, float] = {}
    if len(classes) == 2 and min(classes) > 1:
        split = written(spark, split_snapshot(snap), "importance_split")
        model = fit_on_train(split, [name for names in attributes.values() for name in names])
        found = shuffled_accuracy(model, split.where(F.col("split") == "test"), attributes, KEY)
    accuracy = found.get(None)
    rows = [
        (name, len(names), -(-sum(classes) // 5), accuracy, accuracy - found[name] if found else None)
        for name, names in attributes.items()
    ]
    return spark.createDataFrame(rows, "source_column string, features long, test_rows long, accuracy double, importance double")


def predict_holdout(spark: SparkSession, root: str) -> DataFrame:
    """The held-out test rows predicted by the forest fitted on the training rows."""
    split, model = _current_split_model(spark, root)
    test = split.where(F.col("split") == "test")
    return forest.predict(model, test).select(KEY, LABEL, F.col(forest.PREDICTED_LABEL).alias("prediction"))


def model_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """Save the fitted forest with its signature and an example row, reload it and score
    the held-out rows with both: ``(customer_id, prediction, reloaded_prediction)``."""
    split, model = _current_split_model(spark, root)
    path = run_folder(spark, "model_roundtrip")
    forest.save_model(model, path, example=split)
    reloaded = forest.load_model(spark, path)
    test = split.where(F.col("split") == "test")
    before = forest.batch_score(model, test, KEY)
    after = forest.batch_score(reloaded, test, KEY).withColumnRenamed("prediction", "reloaded_prediction")
    return before.join(after, KEY)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.split("\n\n")[0])
    parser.add_argument("--log", required=True, help="feature log folder")
    parser.add_argument("--defs", required=True, help="Parquet folder of feature group declarations")
    parser.add_argument("--group", default="customer-profile-v1")
    parser.add_argument("--work", required=True, help="folder for snapshots, models, metrics, registry")
    parser.add_argument("--cutoff", required=True, help="event-time cutoff, ISO text")
    parser.add_argument("--run-id", required=True)
    parser.add_argument("--model-name", default=MODEL_NAME)
    args = parser.parse_args(argv)
    spark = build_session("training")
    group = FeatureGroup.from_defs(spark.read.parquet(args.defs), args.group)
    log = read_group_log(spark, args.log, group)
    run = run_training(spark, log, args.cutoff, args.run_id, args.work, args.model_name, features=group.features, hourly=True)
    print(f"run {run.run_id}: accuracy {run.accuracy}; version {run.version}")


if __name__ == "__main__":
    main()
