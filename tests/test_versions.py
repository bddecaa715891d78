"""Version ranking, snapshots, enrichment and their plans."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from orchard.operators import versions
from orchard.sources.tables import read_table

SCHEMA = "customer_id string, seq int, created_time string, write_time long, is_deleted boolean"


def _log(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def _keys(df):
    return sorted(r.customer_id for r in df.select("customer_id").collect())


def test_tied_versions_pick_the_same_winner_under_any_partitioning(spark):
    rows = [("a", i, "2024-01-01T00:00:00.000Z", 100, False) for i in range(20)]
    base = _log(spark, rows)
    winners = set()
    for n in (1, 3, 7):
        shuffled = base.repartition(n).orderBy(F.rand(n))
        winners.add(versions.latest_versions(shuffled).first().seq)
    assert winners == {19}


def test_delete_flag_is_tested_after_ranking(spark):
    log = _log(
        spark,
        [
            ("live_then_deleted", 1, "2024-01-01T00:00:00.000Z", 1, False),
            ("live_then_deleted", 2, "2024-01-02T00:00:00.000Z", 2, True),
            ("deleted_then_live", 1, "2024-01-01T00:00:00.000Z", 1, True),
            ("deleted_then_live", 2, "2024-01-02T00:00:00.000Z", 2, False),
            ("newest_flag_null", 1, "2024-01-01T00:00:00.000Z", 1, False),
            ("newest_flag_null", 2, "2024-01-02T00:00:00.000Z", 2, None),
        ],
    )
    assert _keys(versions.latest_snapshot(log)) == ["deleted_then_live"]


def test_as_of_cutoff_is_inclusive_and_applied_before_ranking(spark):
    cutoff = "2024-06-30T23:59:59.999Z"
    log = _log(
        spark,
        [
            ("a", 1, cutoff, 1, False),
            ("a", 2, "2024-07-01T00:00:00.000Z", 2, True),
            ("b", 1, "2024-06-30T23:59:59Z", 1, False),  # no milliseconds: sorts after the cutoff
        ],
    )
    snap = versions.snapshot_as_of(log, cutoff)
    assert [(r.customer_id, r.seq) for r in snap.collect()] == [("a", 1)]


def test_write_order_beats_event_order(spark):
    log = _log(spark, [("a", 1, "2024-05-01T00:00:00.000Z", 9, False), ("a", 2, "2024-09-01T00:00:00.000Z", 5, False)])
    assert versions.latest_snapshot(log).first().seq == 1


def test_enrichment_is_an_inner_join_not_a_semi_join(spark):
    log = _log(
        spark,
        [
            ("a", 1, "2024-01-01T00:00:00.000Z", 1, False),
            ("gone", 1, "2024-01-01T00:00:00.000Z", 1, True),
        ],
    )
    requests = spark.createDataFrame([("a",), ("a",), ("unknown",), (None,), ("gone",)], "customer_id string")
    out = versions.enrich_requests(versions.latest_snapshot(log), requests)
    assert _keys(out) == ["a", "a"]
    reasons = {r.reason: r.customer_id for r in versions.unscorable_requests(log, requests).collect()}
    assert reasons == {"null_id": None, "not_live": "gone", "unknown_id": "unknown"}


def test_snapshot_ignores_input_order_and_partitioning(spark, sf):
    log = read_table(spark, sf, "feature_log")
    a = versions.latest_snapshot(log).exceptAll(versions.latest_snapshot(log.repartition(13).orderBy(F.rand(7))))
    assert a.count() == 0


def test_appending_after_the_cutoff_leaves_the_snapshot_unchanged(spark, sf):
    cutoff = "2024-06-30T23:59:59.999Z"
    log = read_table(spark, sf, "feature_log")
    later = log.where(F.col("created_time") > cutoff).withColumn("write_time", F.col("write_time") + 10**9)
    before = versions.snapshot_as_of(log, cutoff)
    after = versions.snapshot_as_of(log.unionByName(later).unionByName(later), cutoff)
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0


def test_snapshot_plans_a_group_limit_on_both_sides_of_one_shuffle(spark, sf):
    plan = versions.latest_snapshot(read_table(spark, sf, "feature_log"))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2
    assert plan.count("Exchange") == 1
    assert "Python" not in plan


def test_as_of_filter_reaches_the_scan(spark, sf):
    snap = versions.snapshot_as_of(read_table(spark, sf, "feature_log"), "2024-06-30T23:59:59.999Z")
    plan = snap._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(created_time), LessThanOrEqual(created_time" in plan


def test_live_counts_match_separate_snapshots(spark):
    log = _log(
        spark,
        [
            ("a", 1, "2024-01-10T00:00:00.000Z", 1, False),
            ("a", 2, "2024-03-10T00:00:00.000Z", 2, True),
            ("b", 1, "2024-02-10T00:00:00.000Z", 3, False),
            ("b", 2, "2024-01-05T00:00:00.000Z", 4, True),  # backfilled tombstone: newest write
            ("c", 1, "2024-12-31T23:59:59.999Z", 5, False),
        ],
    )
    cutoffs = versions.month_end_cutoffs(2024)
    got = {r.period: r.live_customers for r in versions.live_count_by_cutoffs(log, cutoffs).collect()}
    want = {p: versions.snapshot_as_of(log, c).count() for p, c in cutoffs}
    assert got == want


def test_snapshot_changes(spark):
    log = _log(
        spark,
        [
            ("added", 1, "2024-08-01T00:00:00.000Z", 1, False),
            ("removed", 1, "2024-01-01T00:00:00.000Z", 1, False),
            ("removed", 2, "2024-08-01T00:00:00.000Z", 2, True),
            ("updated", 1, "2024-01-01T00:00:00.000Z", 1, False),
            ("updated", 2, "2024-08-01T00:00:00.000Z", 2, False),
            ("same", 1, "2024-01-01T00:00:00.000Z", 1, False),
        ],
    )
    a, b = "2024-06-30T23:59:59.999Z", "2024-09-30T23:59:59.999Z"
    out = dict((r.customer_id, r.change) for r in versions.snapshot_changes(log, a, b).collect())
    assert out == {"added": "added", "removed": "removed", "updated": "updated"}


def test_ranking_spreads_a_hot_key_and_matches_a_window(spark):
    from pyspark.sql import Window

    # made-up log: one key holds a third of the rows, with ties on write time
    rows = [("hot", i, "2024-01-01T00:00:00.000Z", i % 50, i % 7 == 0) for i in range(600)]
    rows += [(f"k{i % 40}", i, "2024-02-01T00:00:00.000Z", i % 9, False) for i in range(1200)]
    rows += [(None, 1, "2024-02-01T00:00:00.000Z", 1, False), (None, 2, "2024-02-01T00:00:00.000Z", 1, False)]
    log = _log(spark, rows).repartition(5)
    w = Window.partitionBy("customer_id").orderBy(*versions.version_order(log.columns))
    plain = log.withColumn("version_rank", F.row_number().over(w))
    for reuse in ("true", "false"):
        spark.conf.set("spark.sql.exchange.reuse", reuse)
        try:
            ranked = versions.rank_versions(log)
            assert ranked.exceptAll(plain).count() == 0 and plain.exceptAll(ranked).count() == 0
        finally:
            spark.conf.unset("spark.sql.exchange.reuse")


def test_multi_cutoff_states_limit_each_key_and_cutoff_before_the_shuffle(spark, sf):
    log = read_table(spark, sf, "feature_log")
    states = versions.states_at_cutoffs(log, [c for _, c in versions.month_end_cutoffs(2024)])
    plan = states._jdf.queryExecution().executedPlan().toString()
    assert plan.count("WindowGroupLimit") == 2 and "Python" not in plan


def test_small_request_lists_filter_the_log_before_ranking(spark, sf):
    log = read_table(spark, sf, "feature_log")
    requests = read_table(spark, sf, "score_requests")
    enriched = versions.enrich_from_log(log, requests)
    plan = enriched._jdf.queryExecution().executedPlan().toString()
    assert "LeftSemi" in plan and "BroadcastExchange" in plan
    wide = versions.enrich_from_log(log, requests, broadcast_ids=10)
    assert "LeftSemi" not in wide._jdf.queryExecution().executedPlan().toString()
    assert enriched.exceptAll(wide).count() == 0 and wide.exceptAll(enriched).count() == 0


def test_requests_get_what_was_live_at_their_time(spark):
    """Made-up writes and requests at few instants, so that ties, tombstones and repeats abound."""
    rng = random.Random(5)
    rows = [
        (rng.choice(["hot", "hot", "a", "b", "c"]), i, f"2024-01-0{rng.randint(1, 3)}", rng.choice([None, *range(0, 60, 3)]), rng.choice([True, False, False, None]))
        for i in range(400)
    ]
    asked = [(rng.choice(["hot", "hot", "a", "b", "A", "new", None]), f"f{i % 7}", rng.choice([None, *range(70)])) for i in range(300)]
    requests = spark.createDataFrame(asked, "customer_id string, seq string, at long").withColumn("at", F.timestamp_millis("at"))
    expected = Counter()
    for key, name, at in asked:
        known = [r for r in rows if r[0] == key and None not in (r[3], at) and r[3] <= at]
        first = max(known, key=lambda r: (r[3], r[2], r[1]), default=None)
        if first and first[4] is False:
            expected[(name, at, *first)] += 1
    for bound in (0, 1000):
        found = versions.features_at(_log(spark, rows), requests, "at", block_ms=7, broadcast_ids=bound)
        assert found.columns == ["seq", "at", "customer_id", "seq", "created_time", "write_time", "is_deleted"]
        found = found.toDF("name", "at", *[f.split()[0] for f in SCHEMA.split(", ")]).withColumn("at", F.unix_millis("at"))
        assert Counter(map(tuple, found.collect())) == expected


def test_a_key_with_most_requests_spans_several_tasks(spark):
    log = spark.range(2000).select(
        F.lit("N/A").alias("customer_id"), F.col("id").cast("int").alias("seq"), F.lit("2024").alias("created_time"),
        (F.col("id") * 86_400_000).alias("write_time"), F.lit(False).alias("is_deleted"),
    )
    requests = spark.range(2000).select(F.lit("N/A").alias("customer_id"), F.timestamp_millis(F.col("id") * 86_400_000 + 5).alias("at"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = versions.features_at(log, requests, "at", broadcast_ids=0).groupBy(F.spark_partition_id()).count().collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(r["count"] for r in found) == 2000 and len(found) > 1
