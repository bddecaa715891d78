"""Queries over training runs: held-out evaluation, logged metrics, the promotion gate,
model versions and per-run prediction folders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.functions.parse import decimal_number
from orchard.operators import evaluate, registry
from orchard.plans.training import logged_metrics, training_folder
from orchard.session import run_folder
from orchard.sources.feature_log import append_once, write_run_partitions
from orchard.sources.tables import read_table

THRESHOLD = 0.75
#: Ids under which rows derived from whole tables are appended, so that they are there once.
HOLDOUT_APPEND, LOGGED_APPEND = "holdout-scores", "logged-runs"


def _holdout(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "holdout_scores")


def _run_metrics(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "run_metrics")


_SCORED = "SELECT * FROM holdout_scores WHERE target IS NOT NULL AND prediction IS NOT NULL"

ACCURACY_SQL = f"SELECT run_id, avg(CASE WHEN target = prediction THEN 1.0 ELSE 0.0 END)::DOUBLE AS accuracy FROM ({_SCORED}) s GROUP BY run_id"


def accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Each run's share of held-out rows predicted correctly."""
    return evaluate.accuracy(_holdout(spark, root))


CONFUSION_MATRIX_SQL = f"SELECT run_id, target, prediction, count(*) AS rows FROM ({_SCORED}) s GROUP BY ALL"


def confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    """Held-out rows per run, true class and predicted class."""
    return evaluate.confusion_matrix(_holdout(spark, root))


CLASS_REPORT_SQL = f"""
WITH s AS ({_SCORED}),
classes AS (SELECT DISTINCT run_id, target AS class_label FROM s UNION SELECT DISTINCT run_id, prediction FROM s),
counts AS (
  SELECT c.run_id, c.class_label,
         (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.target = c.class_label) AS support,
         (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.prediction = c.class_label) AS predicted,
         (SELECT count(*) FROM s WHERE s.run_id = c.run_id AND s.target = c.class_label AND s.prediction = c.class_label) AS tp
  FROM classes c
),
pr AS (
  SELECT run_id, class_label, support,
         CASE WHEN predicted = 0 THEN 0.0 ELSE tp::DOUBLE / predicted END AS precision,
         CASE WHEN support = 0 THEN 0.0 ELSE tp::DOUBLE / support END AS recall
  FROM counts
)
SELECT run_id, class_label, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1_score,
       support
FROM pr
"""


def class_report(spark: SparkSession, root: str) -> DataFrame:
    """Precision, recall, F1 and support per run and class."""
    return evaluate.class_report(_holdout(spark, root))


REPORT_AVERAGES_SQL = f"""
WITH r AS ({CLASS_REPORT_SQL})
SELECT run_id, 'macro avg' AS average, avg(precision) AS precision, avg(recall) AS recall, avg(f1_score) AS f1_score
FROM r GROUP BY run_id
UNION ALL
SELECT run_id, 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
       sum(f1_score * support) / sum(support)
FROM r GROUP BY run_id
"""


def report_averages(spark: SparkSession, root: str) -> DataFrame:
    """Macro and support-weighted averages of each run's per-class metrics."""
    return evaluate.report_averages(evaluate.class_report(_holdout(spark, root)))


METRICS_TABLE_SQL = f"""
WITH r AS ({CLASS_REPORT_SQL}),
a AS ({REPORT_AVERAGES_SQL}),
per_class AS (
  SELECT run_id, class_label AS name, precision, recall, f1_score FROM r
  UNION ALL SELECT run_id, average, precision, recall, f1_score FROM a
)
SELECT run_id, 'accuracy' AS metric, accuracy AS value FROM ({ACCURACY_SQL}) acc
UNION ALL SELECT run_id, name || '_precision', precision FROM per_class
UNION ALL SELECT run_id, name || '_recall', recall FROM per_class
UNION ALL SELECT run_id, name || '_f1-score', f1_score FROM per_class
"""


def metrics_table(spark: SparkSession, root: str) -> DataFrame:
    """Each run's held-out evaluation as named metric rows, appended to the metrics table
    that training writes to and read back. A repeated call replaces its own rows."""
    path = f"{training_folder(spark, root)}/run_metrics"
    append_once(evaluate.metrics_table(_holdout(spark, root)), path, HOLDOUT_APPEND)
    return logged_metrics(spark, path, HOLDOUT_APPEND)


_RUN_ACCURACY = """
SELECT run_id, experiment, model_name, started_at, value AS accuracy FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY step DESC, logged_at DESC) AS rn
  FROM run_metrics WHERE metric = 'accuracy'
) latest WHERE rn = 1 AND value IS NOT NULL AND NOT isnan(value)
"""

PROMOTION_GATE_SQL = f"SELECT run_id, accuracy FROM ({_RUN_ACCURACY}) a WHERE accuracy > {THRESHOLD}"


def promotion_gate(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Runs whose latest accuracy is strictly above the threshold."""
    acc = registry.run_accuracy(_run_metrics(spark, root))
    return registry.promotion_gate(acc, threshold).select("run_id", "accuracy")


MODEL_REGISTRATION_JOB_SQL = f"""
WITH passed AS (SELECT * FROM ({_RUN_ACCURACY}) a WHERE accuracy > {THRESHOLD}),
v AS (SELECT *, CAST(row_number() OVER (PARTITION BY model_name ORDER BY started_at, run_id) AS INTEGER) AS version,
             count(*) OVER (PARTITION BY model_name) AS n FROM passed)
SELECT model_name, version, run_id, experiment, accuracy, version = n AS is_champion FROM v
"""


def model_registration_job(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Register passing runs as model versions, champion newest. The version table is kept
    beside the trained models; a repeated call replaces it."""
    acc = registry.run_accuracy(_run_metrics(spark, root))
    table = registry.champion_versions(registry.promotion_gate(acc, threshold))
    path = f"{training_folder(spark, root)}/model_versions"
    append_once(table, path, LOGGED_APPEND)
    return spark.read.parquet(path).select(*table.columns)


CHAMPION_HISTORY_SQL = f"""
WITH v AS ({MODEL_REGISTRATION_JOB_SQL})
SELECT model_name, version, run_id, accuracy,
       lag(run_id) OVER (PARTITION BY model_name ORDER BY version) AS replaced_run_id,
       lag(accuracy) OVER (PARTITION BY model_name ORDER BY version) AS replaced_accuracy
FROM v
"""


def champion_history(spark: SparkSession, root: str, threshold: float = THRESHOLD) -> DataFrame:
    """Each promotion of a model version to champion, with the version it replaced."""
    acc = registry.run_accuracy(_run_metrics(spark, root))
    return registry.champion_history(registry.champion_versions(registry.promotion_gate(acc, threshold)))


BEST_RUNS_PER_EXPERIMENT_SQL = f"""
SELECT experiment, rank, run_id, accuracy FROM (
  SELECT experiment, run_id, accuracy,
         CAST(row_number() OVER (PARTITION BY experiment ORDER BY accuracy DESC, run_id ASC) AS INTEGER) AS rank
  FROM ({_RUN_ACCURACY}) a
) r WHERE rank <= 3
"""


def best_runs_per_experiment(spark: SparkSession, root: str, top: int = 3) -> DataFrame:
    """Each experiment's three most accurate runs."""
    return registry.best_runs(registry.run_accuracy(_run_metrics(spark, root)), top)


WRITE_PREDICTIONS_SQL = "SELECT run_id, customer_id, TRY_CAST(prediction AS DOUBLE) AS prediction FROM holdout_scores"


def write_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Each run's predictions written into its own folder (replacing only that run),
    then read back as ``(run_id, customer_id, prediction double)``."""
    preds = _holdout(spark, root).select(
        "run_id", "customer_id", decimal_number(F.col("prediction")).alias("prediction")
    )
    path = run_folder(spark, "predictions")
    write_run_partitions(preds, path)
    return spark.read.schema("customer_id string, prediction double, run_id string").parquet(path).select(
        "run_id", "customer_id", "prediction"
    )
