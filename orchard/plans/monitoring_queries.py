"""Queries that watch the models in use: drift of their predictions and later outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orchard.operators import versions
from orchard.plans.log_queries import LATEST_SNAPSHOT_SQL, TRAINING_SNAPSHOT_SQL
from orchard.plans.training import CLASSES, TRAINING_CUTOFF, labelled
from orchard.schema import KEY, LABEL, WRITE_TIME
from orchard.sources.tables import read_table

PREDICTION_DRIFT_SQL = f"""
WITH latest AS (SELECT scoring_run_id FROM scoring_results ORDER BY scored_at DESC, scoring_run_id DESC LIMIT 1),
p AS (SELECT CAST(CAST(prediction AS INTEGER) AS VARCHAR) AS class, count(*) AS n FROM scoring_results
      WHERE scoring_run_id IN (SELECT scoring_run_id FROM latest) AND prediction IN (0, 1) GROUP BY 1),
t AS (SELECT target AS class, count(*) AS n FROM ({TRAINING_SNAPSHOT_SQL}) s WHERE target IN ('0', '1') GROUP BY 1),
c AS (SELECT c.class, coalesce(p.n, 0) AS predicted, coalesce(t.n, 0) AS trained
      FROM (VALUES ('0'), ('1')) c(class) LEFT JOIN p USING (class) LEFT JOIN t USING (class)),
s AS (SELECT *, coalesce(predicted / nullif(sum(predicted) OVER (), 0), 0) AS predicted_share,
             coalesce(trained / nullif(sum(trained) OVER (), 0), 0) AS trained_share FROM c)
SELECT class, predicted, predicted_share, trained, trained_share, predicted_share - trained_share AS shift FROM s
"""


def prediction_drift(spark: SparkSession, root: str, cutoff: str = TRAINING_CUTOFF) -> DataFrame:
    """The class mix of the latest scoring run against that of the training snapshot."""
    results = read_table(spark, root, "scoring_results")
    latest = results.agg(F.max(F.struct("scored_at", "scoring_run_id")).alias("m")).select("m.scoring_run_id")
    predicted = results.join(F.broadcast(latest), "scoring_run_id").where(F.col("prediction").isin(0.0, 1.0))
    trained = labelled(versions.snapshot_as_of(read_table(spark, root, "feature_log"), cutoff))

    def counted(df: DataFrame, label, predicted: int, trained: int) -> DataFrame:
        return df.select(label.alias("class"), F.lit(predicted).alias("predicted"), F.lit(trained).alias("trained"))

    classes = spark.createDataFrame([(c,) for c in CLASSES], "class string")  # a class without rows is shown too
    rows = (
        counted(predicted, F.col("prediction").cast("int").cast("string"), 1, 0)
        .union(counted(trained, F.col(LABEL), 0, 1))
        .union(counted(classes, F.col("class"), 0, 0))
        .groupBy("class")
        .agg(F.sum("predicted").alias("predicted"), F.sum("trained").alias("trained"))
    )

    def share(name: str):
        total = F.sum(name).over(Window.partitionBy())
        return F.when(total > 0, F.col(name) / total).otherwise(0.0)

    shares = rows.withColumns({"predicted_share": share("predicted"), "trained_share": share("trained")})
    shift = (F.col("predicted_share") - F.col("trained_share")).alias("shift")
    return shares.select("class", "predicted", "predicted_share", "trained", "trained_share", shift)


SCORING_OUTCOMES_SQL = f"""
SELECT r.scoring_run_id,
       count(*) FILTER (r.prediction IN (0, 1)) AS scored,
       count(*) FILTER (r.prediction IN (0, 1) AND s.customer_id IS NOT NULL) AS confirmed,
       avg(CASE WHEN r.prediction = CAST(s.target AS DOUBLE) THEN 1.0 ELSE 0.0 END)
         FILTER (r.prediction IN (0, 1) AND s.customer_id IS NOT NULL) AS accuracy
FROM scoring_results r
LEFT JOIN (SELECT customer_id, target, write_time FROM ({LATEST_SNAPSHOT_SQL}) l WHERE target IN ('0', '1')) s
  ON s.customer_id = r.customer_id AND s.write_time * 1000 > epoch_us(r.scored_at)
GROUP BY r.scoring_run_id
"""


def scoring_outcomes(spark: SparkSession, root: str) -> DataFrame:
    """Each past scoring run's accuracy on the labels that were recorded after it scored."""
    results = read_table(spark, root, "scoring_results")
    known = labelled(versions.latest_snapshot(read_table(spark, root, "feature_log"))).select(
        KEY, F.col(LABEL).cast("double").alias("_target"), F.timestamp_millis(WRITE_TIME).alias("_written")
    )
    usable = F.col("prediction").isin(0.0, 1.0)
    confirmed = usable & (F.col("_written") > F.col("scored_at"))
    right = F.when(confirmed, (F.col("prediction") == F.col("_target")).cast("double"))
    return results.join(known, KEY, "left").groupBy("scoring_run_id").agg(
        F.count_if(usable).alias("scored"), F.count_if(confirmed).alias("confirmed"), F.avg(right).alias("accuracy")
    )
