"""The classifier trained on each declared feature group over the same customers.

The newest record of every customer is split once and written. Each group is then encoded
from that table by its declaration, so a further group needs nothing but its declaration,
and the groups' accuracies differ by their features only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window, functions as F

from orchard.operators import evaluate, forest
from orchard.operators.encode import equals_label
from orchard.operators.split import stratified_split
from orchard.plans.training import labelled
from orchard.schema import KEY, LABEL
from orchard.session import run_folder
from orchard.sources.tables import read_table


def newest_records(landing: DataFrame, key: str = KEY, time_col: str = "landed_at") -> DataFrame:
    """The record of each customer that landed last; of several, the greatest row in column order."""
    order = [F.col(c).desc_nulls_last() for c in (time_col, *landing.columns)]
    ranked = landing.where(F.col(key).isNotNull()).withColumn("_rn", F.row_number().over(Window.partitionBy(key).orderBy(*order)))
    return ranked.where("_rn = 1").drop("_rn")


def encoded(records: DataFrame, declared: list) -> DataFrame:
    """Key, label, split and the declared features: measures with null as 0, indicators of exact labels."""
    features = [
        (F.coalesce(F.col(d.source_column), F.lit(0)) if d.role == "measure" else equals_label(F.col(d.source_column), d.label)).alias(d.feature_name)
        for d in declared
    ]
    return records.select(F.col(KEY).alias("_key"), F.col(LABEL).alias("_label"), F.col("split").alias("_split"), *features)


def compare_groups(spark: SparkSession, landing: DataFrame, defs: DataFrame, work: str) -> DataFrame:
    """group_name, features, train_rows, test_rows and accuracy of every declared group; models are saved below ``work``."""
    labelled(newest_records(landing)).write.parquet(f"{work}/records")
    stratified_split(spark.read.parquet(f"{work}/records"), KEY, LABEL).write.parquet(f"{work}/split")
    split = spark.read.parquet(f"{work}/split")
    groups: dict[str, list] = {}
    for d in defs.dropDuplicates(["group_name", "feature_name"]).orderBy("group_name", "position").collect():
        groups.setdefault(d.group_name, []).extend([d] if d.role in ("measure", "indicator") else [])
    rows = []
    for name, declared in groups.items():
        records = encoded(split, declared)
        train, test = (records.where(F.col("_split") == part) for part in ("train", "test"))
        model = forest.train_forest(train, [d.feature_name for d in declared], "_label")
        forest.save_model(model, f"{work}/models/{name}", example=train)
        scored = forest.predict(model, test).select(F.lit(name).alias("run_id"), F.col("_label").alias("target"), F.col(forest.PREDICTED_LABEL).alias("prediction"))
        accuracy = evaluate.accuracy(scored).first().accuracy
        rows.append((name, len(declared), train.count(), test.count(), accuracy))
    return spark.createDataFrame(rows, "group_name string, features int, train_rows long, test_rows long, accuracy double")


def feature_group_comparison(spark: SparkSession, root: str) -> DataFrame:
    """Held-out accuracy of each declared feature group on the landed customers."""
    landing, defs = read_table(spark, root, "customer_landing"), read_table(spark, root, "feature_defs")
    return compare_groups(spark, landing, defs, run_folder(spark, "group_comparison"))
