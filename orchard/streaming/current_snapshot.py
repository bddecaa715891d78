"""A continuously maintained current snapshot of the feature log.

Log versions arrive as a stream, possibly late and out of order, and every micro-batch is
merged into a ``CurrentTable``. Because that merge keeps the first-ranked version per key,
replaying a micro-batch after a failure changes nothing, the final table does not depend
on arrival order, and the stream itself needs no state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orchard.plans.current_table import CurrentTable


def start_current_snapshot(
    spark: SparkSession,
    log_dir: str,
    schema: StructType,
    table_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    files_per_trigger: int | None = 1,
) -> tuple[StreamingQuery, CurrentTable]:
    """Start maintaining the current table from log files arriving under ``log_dir``."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    table = CurrentTable(spark, table_path, schema)

    def merge(batch: DataFrame, _batch_id: int) -> None:
        table.merge(batch)

    writer = (
        reader.parquet(log_dir)
        .writeStream
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(merge)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start(), table
