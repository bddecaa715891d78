"""Run accuracy, the promotion gate and model versions, derived from logged run metrics.

A run's accuracy is its ``accuracy`` metric at the greatest step, ties to the latest
``logged_at``. Runs without one, or whose value is null or NaN, never pass. The gate is
strict: ``accuracy > threshold``. Passing runs of a model get versions 1, 2, ... in run
start order, and the champion is always the newest version, even when an older one
scored higher.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

RUN_ATTRIBUTES = ("experiment", "model_name", "started_at")


def run_accuracy(metrics: DataFrame, metric: str = "accuracy") -> DataFrame:
    """``(run_id, experiment, model_name, started_at, accuracy)`` for runs with a usable accuracy."""
    latest = (
        metrics.where(F.col("metric") == metric)
        .groupBy("run_id")
        .agg(
            F.max(
                F.struct(
                    "step", "logged_at", F.col("value").alias("accuracy"), *[F.col(c) for c in RUN_ATTRIBUTES]
                )
            ).alias("_m")
        )
    )
    return latest.select("run_id", *[F.col(f"_m.{c}").alias(c) for c in RUN_ATTRIBUTES], F.col("_m.accuracy").alias("accuracy")).where(
        F.col("accuracy").isNotNull() & ~F.isnan("accuracy")
    )


def promotion_gate(accuracies: DataFrame, threshold: float = 0.75) -> DataFrame:
    """Runs whose accuracy is strictly above the threshold (NaN never passes)."""
    return accuracies.where(
        F.col("accuracy").isNotNull() & ~F.isnan("accuracy") & (F.col("accuracy") > F.lit(threshold))
    )


def champion_versions(passed: DataFrame) -> DataFrame:
    """Versions per model name in ``started_at``, ``run_id`` order; the newest is champion."""
    by_model = Window.partitionBy("model_name")
    order = by_model.orderBy("started_at", "run_id")
    versioned = passed.withColumn("version", F.row_number().over(order))
    return versioned.select(
        "model_name",
        "version",
        "run_id",
        "experiment",
        "accuracy",
        (F.col("version") == F.count(F.lit(1)).over(by_model)).alias("is_champion"),
    )


def best_runs(accuracies: DataFrame, top: int = 3, group: str = "experiment") -> DataFrame:
    """Each group's runs by accuracy descending, ties by run id; the first ``top``."""
    w = Window.partitionBy(group).orderBy(F.desc("accuracy"), F.asc("run_id"))
    return (
        accuracies.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select(group, "rank", "run_id", "accuracy")
    )


def champion_history(versions: DataFrame) -> DataFrame:
    """Every change of champion per model: each version replaced the one before it, so
    each row names the new champion, the run it replaced and both accuracies."""
    order = Window.partitionBy("model_name").orderBy("version")
    return versions.select(
        "model_name",
        "version",
        "run_id",
        "accuracy",
        F.lag("run_id").over(order).alias("replaced_run_id"),
        F.lag("accuracy").over(order).alias("replaced_accuracy"),
    )
