"""Quarantined lines enter once after a rule is relaxed."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orchard.plans import ingest_queries, quarantine_replay
from orchard.schema import FeatureGroup
from orchard.sources import csv_lines
from orchard.sources.tables import read_table


def test_each_line_enters_once_however_often_replays_run(spark, sf, scratch_dir):
    """Made-up lines: one that conforms, two with bad integers, one without an id, one too short."""
    lines = ["id,...", "a,1,m,2,3,n,s,4,e,5,6,1", "b,x,m,2,3,n,s,4,e,5,6,1", "c,1,m,2,1.5,n,s,,e,5,6,1", ",1,m,2,3,n,s,4,e,5,6,1", "d,x"]
    table = spark.createDataFrame([("f", "customers", i, t) for i, t in enumerate(lines, 1)], "source_file string, feed string, line_no long, line string")
    group = FeatureGroup.from_defs(read_table(spark, sf, "feature_defs"), ingest_queries.GROUP)
    store = quarantine_replay.LineStore(spark, scratch_dir, group)
    for _ in range(2):
        store.ingest(table, "first")
    assert store.quarantined().count() == 4
    for _ in range(3):
        store.replay()
        found = [(r.customer_id, r.age, r.spending_score, r.replayed) for r in store.ingested().orderBy("line_no").collect()]
        assert found == [("a", 1, 3, False), ("b", None, 3, True), ("c", 1, None, True)]
        assert Counter(r.reason for r in store.quarantined().collect()) == {"missing_id": 1, "field_count": 1}
    store.ingest(table, "first")
    assert store.ingested().count() == 3


def test_replayed_lines_are_those_with_bad_integers_only(spark, sf):
    validated = csv_lines.validate_customer_lines(read_table(spark, sf, "landing_lines"), FeatureGroup.from_defs(read_table(spark, sf, "feature_defs"), ingest_queries.GROUP))
    expected = validated.where("reason is null or reason = 'bad_integer'").select("source_file", "line_no", F.col("reason").isNotNull().alias("replayed"))
    found = quarantine_replay.replay_rejected_lines(spark, sf).select("source_file", "line_no", "replayed")
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, expected.collect()))
