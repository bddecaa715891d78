"""Time expressions that give the same text in every session time zone.

Event times are stored as UTC text and partitions are UTC calendar parts. Spark's
``date_format`` and ``hour`` render in the session time zone, so these expressions work
from epoch microseconds instead, which carry no zone.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_MICROS_PER_DAY = 86_400_000_000


def _floor_div(x: Column, d: int) -> Column:
    return (x - F.pmod(x, F.lit(d))).cast("long") / F.lit(d)


def _utc_day_and_millis(ts: Column) -> tuple[Column, Column]:
    micros = F.unix_micros(ts)
    day = F.date_from_unix_date(_floor_div(micros, _MICROS_PER_DAY).cast("int"))
    millis_of_day = (F.pmod(micros, F.lit(_MICROS_PER_DAY)) / F.lit(1000)).cast("long")
    return day, millis_of_day


def _pad2(x: Column) -> Column:
    return F.lpad(x.cast("string"), 2, "0")


def utc_iso_millis(ts: Column) -> Column:
    """``yyyy-MM-dd'T'HH:mm:ss.SSS'Z'`` in UTC, truncated (not rounded) to milliseconds."""
    day, ms = _utc_day_and_millis(ts)
    hour = (ms / 3_600_000).cast("int")
    minute = (F.pmod(ms, F.lit(3_600_000)) / 60_000).cast("int")
    second = (F.pmod(ms, F.lit(60_000)) / 1000).cast("int")
    milli = F.pmod(ms, F.lit(1000)).cast("int")
    return F.when(
        ts.isNotNull(),
        F.concat(
            day.cast("string"),
            F.lit("T"),
            _pad2(hour),
            F.lit(":"),
            _pad2(minute),
            F.lit(":"),
            _pad2(second),
            F.lit("."),
            F.lpad(milli.cast("string"), 3, "0"),
            F.lit("Z"),
        ),
    )


def epoch_millis(ts: Column) -> Column:
    """Epoch milliseconds, truncated toward the past."""
    return F.unix_millis(ts)


def utc_partition_values(ts: Column) -> dict[str, Column]:
    """``year`` as int and two-character ``month``, ``day``, ``hour`` of an instant in UTC."""
    day, ms = _utc_day_and_millis(ts)
    return {
        "year": F.year(day).cast("int"),
        "month": _pad2(F.month(day)),
        "day": _pad2(F.dayofmonth(day)),
        "hour": _pad2((ms / 3_600_000).cast("int")),
    }
