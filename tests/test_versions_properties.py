"""Version logic against a plain-Python reading on generated logs with ties, nulls,
exact repeats and tombstones."""

from __future__ import annotations

from functools import cmp_to_key

from hypothesis import given, settings, strategies as st

from orchard.operators import versions

COLS = ["customer_id", "v", "created_time", "write_time", "is_deleted"]
SCHEMA = "customer_id string, v int, created_time string, write_time long, is_deleted boolean"
TIMES = ["2024-01-05T00:00:00.000Z", "2024-01-31T23:59:59.999Z", "2024-01-31T23:59:59Z", "2024-02-10T08:00:00.000Z", "2024-03-01T00:00:00.000Z"]
CUTOFFS = [("2024-01", "2024-01-31T23:59:59.999Z"), ("2024-02", "2024-02-29T23:59:59.999Z"), ("2024-03", "2024-03-31T23:59:59.999Z")]

rows = st.lists(
    st.tuples(
        st.sampled_from(["a", "b", "c", "N/A"]),
        st.one_of(st.none(), st.integers(0, 3)),
        st.sampled_from(TIMES),
        st.one_of(st.none(), st.integers(1, 3)),
        st.one_of(st.none(), st.booleans()),
    ),
    min_size=1,
    max_size=40,
)


def _cmp_desc(a, b):
    """Newest first: write time, event time, then the whole row; nulls lowest."""
    ka = [a[3], a[2], *a]
    kb = [b[3], b[2], *b]
    for x, y in zip(ka, kb):
        if x == y:
            continue
        if x is None:
            return 1
        if y is None:
            return -1
        return -1 if x > y else 1
    return 0


def py_ranked(log):
    out = []
    for key in {r[0] for r in log}:
        ordered = sorted([r for r in log if r[0] == key], key=cmp_to_key(_cmp_desc))
        out += [(*r, i + 1) for i, r in enumerate(ordered)]
    return sorted(out, key=repr)


def py_live(log):
    return sorted([r[:-1] for r in py_ranked(log) if r[-1] == 1 and r[4] is False], key=repr)


@settings(max_examples=12, deadline=None)
@given(rows)
def test_generated_logs(spark, log):
    df = spark.createDataFrame(log, SCHEMA).repartition(3)
    got = sorted([tuple(r) for r in versions.latest_snapshot(df).collect()], key=repr)
    assert got == py_live(log)
    ranked = sorted([tuple(r) for r in versions.rank_versions(df).collect()], key=repr)
    assert ranked == py_ranked(log)
    cutoff = CUTOFFS[0][1]
    as_of = sorted([tuple(r) for r in versions.snapshot_as_of(df, cutoff).collect()], key=repr)
    assert as_of == py_live([r for r in log if r[2] <= cutoff])
    counts = {r.period: r.live_customers for r in versions.live_count_by_cutoffs(df, CUTOFFS).collect()}
    assert counts == {p: len(py_live([r for r in log if r[2] <= c])) for p, c in CUTOFFS}
