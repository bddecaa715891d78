"""Profiles of raw landings and of the feature log: counts, nulls, duplicates,
distributions and partition inventories.

Wide profiles are computed as one aggregation producing one row (or one row per group)
and then unpivoted, so each needs a single scan and a shuffle of one partial row per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window, functions as F

from orchard.operators.encode import category_pairs
from orchard.schema import CATEGORICALS, DELETED, EVENT_TIME, KEY, MEASURES, PARTITIONS, WRITE_TIME


def _stack(pairs: Sequence[tuple[str, str]]) -> str:
    """SQL ``stack`` over ``(name literal, struct column)`` pairs."""
    args = ", ".join(f"'{name}', `{col}`" for name, col in pairs)
    return f"stack({len(pairs)}, {args})"


def class_counts(df: DataFrame, label: str = "target") -> DataFrame:
    """Rows per exact label text, null being its own class."""
    return df.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))


def distinct_values(df: DataFrame, columns: Sequence[str] = CATEGORICALS) -> DataFrame:
    """``(feature, value)`` for every distinct value of each column, null included."""
    return category_pairs(df, columns, null_label=None).select("feature", F.col("label").alias("value")).distinct()


def feature_statistics(df: DataFrame, columns: Sequence[str] = MEASURES) -> DataFrame:
    """Per measure: non-null and null counts, min, max, mean and sample standard deviation."""
    aggs = []
    for c in columns:
        x = F.col(c)
        aggs.append(
            F.struct(
                F.count(x).alias("non_null"),
                F.count_if(x.isNull()).alias("nulls"),
                F.min(x).cast("long").alias("min"),
                F.max(x).cast("long").alias("max"),
                F.avg(x).cast("double").alias("mean"),
                F.stddev_samp(x).cast("double").alias("stddev"),
            ).alias(c)
        )
    one_row = df.agg(*aggs)
    return one_row.selectExpr(f"{_stack([(c, c) for c in columns])} as (feature, s)").select("feature", "s.*")


def feature_quantiles(df: DataFrame, columns: Sequence[str] = MEASURES, quantiles: Sequence[float] = (0.01, 0.25, 0.5, 0.75, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each measure from mergeable sketches (rank error about
    ``n / accuracy``), in one aggregation."""
    one_row = df.agg(
        *[F.percentile_approx(F.col(c), list(quantiles), accuracy).alias(c) for c in columns]
    )
    q = F.array(*[F.lit(float(x)) for x in quantiles])
    long = one_row.selectExpr(f"{_stack([(c, c) for c in columns])} as (feature, vals)")
    return long.select(
        "feature", F.inline(F.arrays_zip(q.alias("quantile"), F.col("vals").alias("value")))
    ).select("feature", F.col("quantile").cast("double"), F.col("value").cast("double"))


def null_profile(df: DataFrame, columns: Sequence[str], batch_col: str = "batch_id") -> DataFrame:
    """Per batch and column: rows in the batch and rows where the column is null."""
    aggs = [F.count(F.lit(1)).alias("_rows")] + [F.count_if(F.col(c).isNull()).alias(c) for c in columns]
    per_batch = df.groupBy(batch_col).agg(*aggs)
    return per_batch.selectExpr(
        batch_col, "_rows as rows", f"{_stack([(c, c) for c in columns])} as (column_name, nulls)"
    ).select(batch_col, "column_name", F.col("rows").cast("long"), F.col("nulls").cast("long"))


def target_rate_by_category(df: DataFrame, columns: Sequence[str] = CATEGORICALS, label: str = "target", positive: str = "1", classes: Sequence[str] = ("0", "1")) -> DataFrame:
    """Per column and exact value: rows, positives and the positive rate, over labelled rows."""
    labelled = df.where(F.col(label).isin(*classes)).withColumn("_pos", (F.col(label) == positive).cast("long"))
    pairs = category_pairs(labelled, columns, keep=["_pos"])
    agg = pairs.groupBy("feature", "label").agg(F.count(F.lit(1)).alias("rows"), F.sum("_pos").alias("positives"))
    return agg.select(
        "feature", "label", "rows", F.col("positives").cast("long"), (F.col("positives") / F.col("rows")).alias("positive_rate")
    )


def repeat_counts(df: DataFrame, group_cols: Sequence[str], where=None) -> DataFrame:
    """Per group: ``rows`` and ``distinct_rows`` (rows after removing exact repeats, nulls
    equal). Exact repeats collapse in a first aggregation over all columns."""
    src = df if where is None else df.where(where)
    per_row = src.groupBy(*src.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return per_row.groupBy(*group_cols).agg(
        F.sum("_copies").cast("long").alias("rows"), F.count(F.lit(1)).cast("long").alias("distinct_rows")
    )


def duplicate_keys_in_batch(df: DataFrame, key: str = KEY, batch_col: str = "batch_id") -> DataFrame:
    """Non-null keys sent more than once within a batch, and whether the copies conflict."""
    counts = repeat_counts(df, [batch_col, key], where=F.col(key).isNotNull())
    return counts.where(F.col("rows") > 1).select(
        batch_col, key, "rows", "distinct_rows", (F.col("distinct_rows") > 1).alias("conflicting")
    )


def duplicate_appends(log: DataFrame, batch_col: str = WRITE_TIME) -> DataFrame:
    """Write batches (rows sharing a write time) that contain exact repeated rows."""
    counts = repeat_counts(log, [batch_col])
    return counts.where(F.col("rows") != F.col("distinct_rows"))


def batch_summary(df: DataFrame, key: str = KEY, batch_col: str = "batch_id", time_col: str = "landed_at") -> DataFrame:
    """Per landing batch: earliest arrival, rows, null and distinct ids, repeated rows, and
    ``late`` when a batch with a larger id arrived earlier.

    Everything comes from the distinct rows with their copy counts (one aggregation over
    all columns, partial per task), aggregated once more per batch. Lateness compares each
    batch's arrival with the earliest arrival among larger batch ids (``later_minimum``).
    """
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_batch = per_row.groupBy(batch_col).agg(
        F.min(time_col).alias(time_col),
        F.sum("_copies").cast("long").alias("rows"),
        F.sum(F.when(F.col(key).isNull(), F.col("_copies")).otherwise(0)).cast("long").alias("null_ids"),
        F.count_distinct(F.col(key)).cast("long").alias("distinct_ids"),
        F.count(F.lit(1)).cast("long").alias("_distinct_rows"),
    )
    earliest_later = later_minimum(per_batch, batch_col, time_col)
    return per_batch.join(earliest_later, batch_col).select(
        batch_col,
        time_col,
        "rows",
        "null_ids",
        "distinct_ids",
        (F.col("rows") - F.col("_distinct_rows")).alias("repeated_rows"),
        F.coalesce(F.col("_later_min") < F.col(time_col), F.lit(False)).alias("late"),
    )


def later_minimum(df: DataFrame, order_col: str, value_col: str, partitions: int | None = None) -> DataFrame:
    """``(order_col, _later_min)``: the least ``value_col`` among rows with a larger
    ``order_col``, for every row, without gathering all rows in one task.

    Rows are range-partitioned on ``order_col`` so each partition holds a contiguous run.
    Inside a partition a window gives the minimum over its later rows; across partitions a
    summary of one row per partition (a bounded number) gives the minimum over all later
    partitions. The answer is the smaller of the two.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = df.select(order_col, value_col).repartitionByRange(n, order_col).withColumn("_pid", F.spark_partition_id())
    inside = Window.partitionBy("_pid").orderBy(F.col(order_col).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = placed.withColumn("_local", F.min(value_col).over(inside))
    summary = placed.groupBy("_pid").agg(F.min(value_col).alias("_pmin"))
    after = Window.orderBy(F.col("_pid").desc()).rowsBetween(Window.unboundedPreceding, -1)
    beyond = summary.select("_pid", F.min("_pmin").over(after).alias("_beyond"))
    return local.join(F.broadcast(beyond), "_pid", "left").select(
        order_col, F.least(F.col("_local"), F.col("_beyond")).alias("_later_min")
    )


def partition_inventory(log: DataFrame, key: str = KEY) -> DataFrame:
    """Per hour partition: rows, distinct keys, tombstones and the write-time range."""
    return log.groupBy(*PARTITIONS).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(key).alias("customers"),
        F.count_if(F.col(DELETED)).alias("tombstones"),
        F.min(WRITE_TIME).alias("min_write_time"),
        F.max(WRITE_TIME).alias("max_write_time"),
    )


def approx_distinct_per_day(log: DataFrame, key: str = KEY, time_col: str = EVENT_TIME, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct keys per event day (HyperLogLog++ sketches, mergeable per task)."""
    return log.groupBy(F.substring(time_col, 1, 10).alias("day")).agg(
        F.approx_count_distinct(key, rsd).cast("double").alias("customers")
    )


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None) -> DataFrame:
    """The first ``n`` rows in a stated order; the whole row breaks ties so the result
    repeats. Planned as a per-task top-n and a merge, not a global sort."""
    first = [F.col(c).asc_nulls_first() for c in (order_by or [])]
    rest = [F.col(c).asc_nulls_first() for c in df.columns]
    return df.orderBy(*first, *rest).limit(n)


def class_balance(snapshot: DataFrame, label: str = "target", time_col: str = EVENT_TIME) -> DataFrame:
    """Live keys per event month of their current version and label."""
    return snapshot.groupBy(F.substring(time_col, 1, 7).alias("month"), F.col(label)).agg(
        F.count(F.lit(1)).alias("customers")
    )
