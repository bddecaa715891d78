"""Continuous scoring of arriving requests against current live features.

Requests are read as a stream. Each micro-batch reads the live features as they are at
that moment (from a function, typically ``CurrentTable.live`` of a continuously
maintained table), inner-joins them to the request rows, scores them with the model and
writes the predictions to a folder named after the micro-batch id. A micro-batch that is
replayed after a failure rewrites its own folder, so every request row is scored exactly
once in the output even though the sink itself is called at least once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orchard.operators import forest
from orchard.schema import KEY


def start_scoring(
    spark: SparkSession,
    requests_dir: str,
    request_schema: StructType,
    live_features: Callable[[], DataFrame],
    model: forest.ForestModel,
    out_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = None,
    key: str = KEY,
) -> StreamingQuery:
    """Start scoring request files arriving under ``requests_dir``."""
    reader = spark.readStream.schema(request_schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    requests = reader.parquet(requests_dir).select(key).where(F.col(key).isNotNull())

    def score(batch: DataFrame, batch_id: int) -> None:
        enriched = batch.join(live_features(), key, "inner")
        scored = forest.batch_score(model, enriched, key)
        scored.write.mode("overwrite").parquet(f"{out_path}/batch={batch_id}")

    writer = requests.writeStream.option("checkpointLocation", checkpoint_dir).foreachBatch(score)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_predictions(spark: SparkSession, out_path: str, key: str = KEY) -> DataFrame:
    """All predictions written so far, as ``(key, prediction)``."""
    return spark.read.schema(f"{key} string, prediction double, batch long").parquet(out_path).select(key, "prediction")
