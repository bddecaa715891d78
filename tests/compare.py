"""Order-insensitive comparison of a Spark result with rows from DuckDB or Python."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import numpy as np
import pandas as pd


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT or v is pd.NA:
        return (0, "")
    if isinstance(v, float):
        return (0, "") if math.isnan(v) else (2, round(v, 9))
    if isinstance(v, bool):
        return (5, int(v))
    if isinstance(v, int):
        return (2, float(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return (3, repr([_norm(x) for x in v]))
    if isinstance(v, (pd.Timestamp, datetime)):
        ts = pd.Timestamp(v)
        ts = ts.tz_localize("UTC") if ts.tzinfo is None else ts.tz_convert("UTC")
        return (4, ts.isoformat())
    return (6, str(v))


def normalised(df: pd.DataFrame) -> list:
    return sorted(tuple(_norm(v) for v in r) for r in df.itertuples(index=False, name=None))


def assert_same_rows(spark_df, expected: pd.DataFrame) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns)
    g, e = normalised(got), normalised(expected)
    assert len(g) == len(e), f"{len(g)} rows, expected {len(e)}"
    if g != e:
        missing = [r for r in e if r not in set(g)][:3]
        extra = [r for r in g if r not in set(e)][:3]
        raise AssertionError(f"rows differ; missing {missing}; unexpected {extra}")


def utc(*args) -> datetime:
    return datetime(*args, tzinfo=timezone.utc)
