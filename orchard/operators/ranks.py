"""Row numbers over a whole table, without a task that holds it or a group of it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from orchard.session import checkpoint_root


def numbered(df: DataFrame, order: list[Column], name: str, group: str | None = None) -> DataFrame:
    """``df`` with ``name``: each row's 0-based place in ``order``, counted within ``group`` if given.

    The rows are sorted into range partitions and written to the checkpoint folder, so that
    places stay the same if an executor is lost. Running totals of the partitions' sizes, one
    row per partition and group, turn places in a partition into row numbers. There must
    be few groups, and none may be null; rows that tie in ``order`` get numbers in any order.
    """
    checkpoint_root(df.sparkSession)
    order = [*([F.col(group)] if group else []), *order]
    placed = df.repartitionByRange(*order).sortWithinPartitions(*order)
    placed = placed.withColumn("_at", F.monotonically_increasing_id()).checkpoint()
    placed = placed.withColumns({"_part": F.shiftright("_at", 33), "_group": F.col(group) if group else F.lit(0)})
    parts = placed.groupBy("_group", "_part").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_group", "_part", (F.coalesce(F.sum("_size").over(earlier), F.lit(0)) - F.col("_first")).alias("_shift"))
    return placed.join(F.broadcast(starts), ["_group", "_part"]).select(*df.columns, (F.col("_at") + F.col("_shift")).alias(name))
