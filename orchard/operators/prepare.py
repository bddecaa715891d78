"""Row-wise preparation of raw records and log rows: imputation, stamping, partitions,
feature projection and the simple filters. All are narrow projections or filters."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, functions as F, types as T

from orchard.functions.parse import decimal_number
from orchard.functions.time import epoch_millis, utc_iso_millis, utc_partition_values
from orchard.schema import DELETED, EVENT_TIME, INVOCATION_TIME, NON_FEATURES, PARTITIONS, WRITE_TIME

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _columns_of(df: DataFrame, kinds: tuple, subset: Iterable[str] | None, exclude: Iterable[str]) -> list[str]:
    skip = set(exclude)
    wanted = None if subset is None else set(subset)
    return [
        f.name
        for f in df.schema.fields
        if isinstance(f.dataType, kinds) and f.name not in skip and (wanted is None or f.name in wanted)
    ]


def impute_numeric(df: DataFrame, value: int = 0, subset: Iterable[str] | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """Replace null (and NaN) in numeric columns with ``value``; integer columns stay integer."""
    cols = _columns_of(df, _NUMERIC, subset, exclude)
    return df.fillna(value, subset=cols) if cols else df


def impute_string(df: DataFrame, value: str = "N/A", subset: Iterable[str] | None = None, exclude: Iterable[str] = ()) -> DataFrame:
    """Replace null in string columns with ``value``. Empty and blank strings are kept."""
    cols = _columns_of(df, (T.StringType,), subset, exclude)
    return df.fillna(value, subset=cols) if cols else df


def stamp_event_time(df: DataFrame, at: Column | str, name: str = EVENT_TIME) -> DataFrame:
    """Add the event time as fixed-width UTC ISO-8601 text with milliseconds.

    ``at`` is a timestamp column (such as a batch's arrival time) or ready-made text
    shared by the whole batch.
    """
    value = F.lit(at) if isinstance(at, str) else utc_iso_millis(at)
    return df.withColumn(name, value)


def stamp_audit_columns(df: DataFrame, at: Column | int, keep_deleted: bool = True) -> DataFrame:
    """Add equal ``api_invocation_time`` and ``write_time`` (epoch ms) and ``is_deleted``.

    ``at`` is a timestamp column or epoch milliseconds. A caller-supplied ``is_deleted``
    column (a tombstone batch) is kept; otherwise the flag is false.
    """
    millis = F.lit(at).cast("long") if isinstance(at, int) else epoch_millis(at)
    flag = F.col(DELETED).cast("boolean") if keep_deleted and DELETED in df.columns else F.lit(False)
    return df.withColumns({INVOCATION_TIME: millis, WRITE_TIME: millis, DELETED: flag})


def derive_time_partitions(df: DataFrame, time_col: str) -> DataFrame:
    """Add ``year`` (int) and zero-padded ``month``, ``day``, ``hour`` of the UTC instant.

    Text event times are parsed as ISO-8601 instants; the session time zone never
    changes the values.
    """
    ts = F.col(time_col)
    if isinstance(df.schema[time_col].dataType, T.StringType):
        ts = F.try_to_timestamp(ts)
    return df.withColumns(utc_partition_values(ts))


def select_features(df: DataFrame, non_features: Iterable[str] = NON_FEATURES) -> DataFrame:
    """Keep only the model's feature columns, in table order; absent names are ignored."""
    skip = set(non_features)
    return df.select(*[c for c in df.columns if c not in skip])


def filter_as_of(log: DataFrame, cutoff: str, time_col: str = EVENT_TIME, hourly: bool = False) -> DataFrame:
    """Versions whose event-time text is at or before ``cutoff``, compared as text.

    The comparison is a plain string predicate, so it reaches the Parquet scan as a
    pushed filter. ``hourly`` says that the log's hour partitions were derived from the
    event time, as ``append_feature_log`` does. A second predicate on them then lets a scan
    skip whole folders: text order keeps prefixes in order, so any version at or before the
    cutoff lies in an hour partition at or before the cutoff's hour.
    """
    kept = log.where(F.col(time_col) <= F.lit(cutoff))
    if hourly and len(cutoff) >= 13:
        kept = kept.where(partition_hour_text() <= F.lit(cutoff[:13]))
    return kept


def partition_hour_text() -> Column:
    """``yyyy-MM-ddTHH`` spelled from the ``year``, ``month``, ``day``, ``hour`` partitions."""
    return F.concat(
        F.lpad(F.col("year").cast("string"), 4, "0"), F.lit("-"), F.col("month"), F.lit("-"), F.col("day"), F.lit("T"), F.col("hour")
    )


def filter_label(df: DataFrame, value, label: str = "target") -> DataFrame:
    """Rows whose text label, read as a number, equals ``value``; other text never matches."""
    return df.where(decimal_number(F.col(label)) == F.lit(float(value)))
