"""Approximate profiles stay within their stated error; exact ones agree with pandas."""

from __future__ import annotations

import math

import pandas as pd

from orchard.operators import profile
from orchard.sources.tables import read_table


def test_distinct_customers_per_day_within_five_percent(spark, sf):
    log = read_table(spark, sf, "feature_log")
    est = {r.day: r.customers for r in profile.approx_distinct_per_day(log).collect()}
    pdf = log.select("customer_id", "created_time").toPandas()
    exact = pdf.assign(day=pdf.created_time.str[:10]).groupby("day").customer_id.nunique()
    assert set(est) == set(exact.index)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_quantiles_within_their_rank_band(spark, sf):
    landing = read_table(spark, sf, "customer_landing")
    got = profile.feature_quantiles(landing).collect()
    pdf = landing.toPandas()
    for r in got:
        values = sorted(pdf[r.feature].dropna().astype(int))
        n = len(values)
        target = math.ceil(r.quantile * n)
        lo = values[max(0, math.floor(target - 0.01 * n) - 1)]
        hi = values[min(n - 1, math.ceil(target + 0.01 * n) - 1)]
        assert lo <= r.value <= hi


def test_duplicate_keys_in_batch(spark):
    df = spark.createDataFrame(
        [(1, "a", 1), (1, "a", 1), (1, "b", 1), (1, "b", 2), (2, "a", 1), (1, None, 1), (1, None, 1)],
        "batch_id long, customer_id string, x int",
    )
    got = {(r.batch_id, r.customer_id): (r.rows, r.distinct_rows, r.conflicting) for r in profile.duplicate_keys_in_batch(df).collect()}
    assert got == {(1, "a"): (2, 1, False), (1, "b"): (2, 2, True)}


def test_feature_statistics_agree_with_pandas(spark, sf):
    landing = read_table(spark, sf, "customer_landing")
    pdf = landing.toPandas()
    for r in profile.feature_statistics(landing).collect():
        s = pd.to_numeric(pdf[r.feature]).dropna()
        assert (r.non_null, r.min, r.max) == (len(s), s.min(), s.max())
        assert math.isclose(r.mean, s.mean()) and math.isclose(r.stddev, s.std(ddof=1))


def test_later_minimum_matches_a_direct_scan(spark):
    import random

    rng = random.Random(7)
    rows = [(i, rng.randint(0, 50)) for i in range(200)]
    df = spark.createDataFrame(rows, "batch long, at long")
    got = {r.batch: r._later_min for r in profile.later_minimum(df, "batch", "at", partitions=6).collect()}
    for i, _ in rows:
        later = [a for j, a in rows if j > i]
        assert got[i] == (min(later) if later else None)
