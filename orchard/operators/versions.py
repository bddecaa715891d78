"""Versions of each key in the feature log: ranking, current and as-of snapshots,
enrichment of request lists and per-key history.

Version order. A key's versions are ordered newest first by ``write_time``, then by
event-time text, then by the whole row in table order, descending, with nulls lowest and
false before true. The last step makes ties (a key repeated inside one batch) resolve
the same way under any partitioning; exact repeats are interchangeable.

Liveness. A key is live when its first-ranked version has ``is_deleted`` false. The flag
is tested after ranking, so a newest tombstone (or null flag) hides the key and an older
live version never shows through. An as-of snapshot applies its event-time cutoff
before ranking, so later versions and later tombstones are invisible.

Plans. The top-1 per key is a ``row_number() == 1`` filter, which Spark plans as a
``WindowGroupLimit`` on both sides of the shuffle: each map task keeps one row per key
before the exchange, so a key holding a large share of the log (the imputed ``N/A`` key)
costs one row per task, not one task for all of its rows. Per-key summaries join that
top-1 to an ordinary aggregation; both are partitioned by key, so the join adds no
shuffle. Snapshots at several cutoffs take the top-1 per key and cutoff the same way
and then combine at most one row per key and cutoff.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from orchard.operators.prepare import filter_as_of
from orchard.schema import DELETED, EVENT_TIME, KEY, WRITE_TIME

RANK = "version_rank"


def version_order(columns: Sequence[str], write_col: str = WRITE_TIME, time_col: str = EVENT_TIME) -> list[Column]:
    """Sort expressions, newest version first."""
    order = [F.col(write_col).desc_nulls_last(), F.col(time_col).desc_nulls_last()]
    return order + [F.col(c).desc_nulls_last() for c in columns]


def latest_struct(columns: Sequence[str], write_col: str = WRITE_TIME, time_col: str = EVENT_TIME) -> Column:
    """A struct whose maximum is the first-ranked version (struct order puts nulls lowest)."""
    return F.struct(
        F.col(write_col).alias("_w"),
        F.col(time_col).alias("_t"),
        *[F.col(c).alias(f"_c{i}") for i, c in enumerate(columns)],
    )


def latest_fields(struct_col: Column, columns: Sequence[str]) -> list[Column]:
    """Unpack a ``latest_struct`` value back into the log's columns."""
    return [struct_col.getField(f"_c{i}").alias(c) for i, c in enumerate(columns)]


def rank_versions(log: DataFrame, key: str = KEY, name: str = RANK) -> DataFrame:
    """Every version with its 1-based position among its key's versions, newest first.

    Rows are counted per key and write time, and a running sum over a key's write times
    gives the versions before each write. Only the rows of one write of one key are then
    ranked together, so a key with a large share of the log is spread over its writes.
    """
    write = Window.partitionBy(key).orderBy(F.col(WRITE_TIME).desc_nulls_last())
    writes = log.groupBy(key, WRITE_TIME).agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(key).alias("_key"),
        F.col(WRITE_TIME).alias("_write"),
        F.coalesce(F.sum("_n").over(write.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
    )
    placed = log.join(writes, log[key].eqNullSafe(writes["_key"]) & log[WRITE_TIME].eqNullSafe(writes["_write"]))
    within = Window.partitionBy(key, WRITE_TIME).orderBy(*version_order(log.columns))
    return placed.select(*[log[c] for c in log.columns], (F.row_number().over(within) + F.col("_before")).cast("int").alias(name))


def latest_versions(log: DataFrame, key: str = KEY) -> DataFrame:
    """The first-ranked version of every key, tombstones included."""
    w = Window.partitionBy(key).orderBy(*version_order(log.columns))
    return log.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def latest_snapshot(log: DataFrame, key: str = KEY) -> DataFrame:
    """One row per live key: its first-ranked version, whose delete flag is false."""
    w = Window.partitionBy(key).orderBy(*version_order(log.columns))
    return (
        log.withColumn("_rn", F.row_number().over(w))
        .where((F.col("_rn") == 1) & (F.col(DELETED) == F.lit(False)))
        .drop("_rn")
    )


def snapshot_as_of(log: DataFrame, cutoff: str, key: str = KEY, time_col: str = EVENT_TIME, hourly: bool = False) -> DataFrame:
    """The live snapshot as it stood at an event-time cutoff (inclusive, compared as text).

    ``hourly`` as in ``filter_as_of``.
    """
    return latest_snapshot(filter_as_of(log, cutoff, time_col, hourly), key)


BROADCAST_IDS = 1_000_000


def restrict_to_requested(log: DataFrame, requests: DataFrame, key: str = KEY, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """The log's versions of requested keys only, when that filter is cheap.

    Ranking is per key, so dropping other keys' versions before ranking changes nothing.
    The distinct requested ids are counted first (stopping past ``broadcast_ids``); only
    when they fit that bound are they broadcast into a semi join, so just the requested
    keys' versions are shuffled and ranked. Larger request lists leave the log whole. As many
    ids as the session pushes down to Parquet one by one are looked up in the files instead,
    which skips all row groups whose statistics or Bloom filters rule them out.
    """
    ids = requests.select(key).where(F.col(key).isNotNull()).distinct()
    found = ids.limit(broadcast_ids + 1).count()
    if found <= min(broadcast_ids, int(log.sparkSession.conf.get("spark.sql.parquet.pushdown.inFilterThreshold"))):
        return log.where(F.col(key).isin([row[0] for row in ids.collect()]))
    if found <= broadcast_ids:
        return log.join(F.broadcast(ids), key, "left_semi")
    return log


def enrich_requests(snapshot: DataFrame, requests: DataFrame, key: str = KEY) -> DataFrame:
    """One feature row per request row whose id is a live key (an inner join, not a semi
    join: an id requested twice gives two rows). Null, unknown and hidden ids give none."""
    wanted = requests.select(key).where(F.col(key).isNotNull())
    return snapshot.join(wanted, key, "inner").select(*snapshot.columns)


def enrich_from_log(log: DataFrame, requests: DataFrame, key: str = KEY, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """Requests enriched with the current live snapshot of the log."""
    snapshot = latest_snapshot(restrict_to_requested(log, requests, key, broadcast_ids), key)
    return enrich_requests(snapshot, requests, key)


def features_at(
    log: DataFrame, requests: DataFrame, at: str = "requested_at", key: str = KEY, block_ms: int = 86_400_000, broadcast_ids: int = BROADCAST_IDS
) -> DataFrame:
    """Each request's columns (but the key) and the version of its key that was live at the time in ``at``.

    Only versions written by then take part, tombstones included; null ids, null times and
    keys unknown or hidden at the time give no row, repeated requests repeated rows.

    Of the versions that one write holds of a key only the first-ranked can ever answer, so
    the writes and the requests of a key merge into one timeline of bare instants. Timelines
    are cut into blocks of ``block_ms``: a key with a large share of the rows is spread over
    its blocks, and only the last write of each block is carried over to the next ones.
    """
    asked = requests.where(F.col(key).isNotNull() & F.col(at).isNotNull()).withColumn("_at", F.unix_millis(at))
    log = restrict_to_requested(log.where(F.col(WRITE_TIME).isNotNull()), requests, key, broadcast_ids)
    writes = log.select(key, F.col(WRITE_TIME).alias("_time"), F.col(WRITE_TIME).alias("_write")).distinct()
    instants = asked.select(key, F.col("_at").alias("_time"), F.lit(None).cast("long").alias("_write")).distinct()
    timeline = writes.union(instants).withColumn("_block", F.floor(F.col("_time") / block_ms))
    so_far = (Window.unboundedPreceding, Window.currentRow)
    in_block = Window.partitionBy(key, "_block").orderBy("_time", F.col("_write").asc_nulls_last()).rowsBetween(*so_far)
    earlier = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    carried = timeline.groupBy(key, "_block").agg(F.max("_write").alias("_last")).select(key, "_block", F.max("_last").over(earlier).alias("_carried"))
    answers = (
        timeline.withColumn("_seen", F.max("_write").over(in_block)).where(F.col("_write").isNull()).join(carried, [key, "_block"])
        .select(key, F.col("_time").alias("_at"), F.coalesce("_seen", "_carried").alias("_as_of"))
    )
    first = Window.partitionBy(key, WRITE_TIME).orderBy(*version_order(log.columns))
    versions = log.withColumn("_rn", F.row_number().over(first)).where((F.col("_rn") == 1) & (F.col(DELETED) == F.lit(False)))
    answered = asked.join(answers, [key, "_at"]).select(F.col(key).alias("_key"), "_as_of", *[F.col(c).alias(f"_r{i}") for i, c in enumerate(requests.columns) if c != key])
    return answered.join(versions, (F.col("_key") == F.col(key)) & (F.col("_as_of") == F.col(WRITE_TIME))).select(
        *[F.col(f"_r{i}").alias(c) for i, c in enumerate(requests.columns) if c != key], *log.columns
    )


def key_states(log: DataFrame, key: str = KEY) -> DataFrame:
    """``(key, live)`` for every key in the log, from its first-ranked version."""
    latest = latest_versions(log, key)
    return latest.select(key, F.coalesce(F.col(DELETED) == F.lit(False), F.lit(False)).alias("live"))


def unscorable_requests(log: DataFrame, requests: DataFrame, key: str = KEY, broadcast_ids: int = BROADCAST_IDS) -> DataFrame:
    """Request rows that get no features, with ``reason`` ``null_id``, ``unknown_id`` or
    ``not_live``. Ids are compared exactly."""
    states = key_states(restrict_to_requested(log, requests, key, broadcast_ids), key)
    joined = requests.join(states, key, "left")
    reason = (
        F.when(F.col(key).isNull(), F.lit("null_id"))
        .when(F.col("live").isNull(), F.lit("unknown_id"))
        .when(~F.col("live"), F.lit("not_live"))
    )
    return joined.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(*requests.columns, "reason")


def cutoff_tag(cutoffs: Sequence[str | None], time_col: str = EVENT_TIME) -> Column:
    """Index of the first of the ascending ``cutoffs`` a version's event time falls under
    (null when it is after the last one). A last cutoff of ``None`` takes every version."""
    tag = F.lit(None).cast("int")
    for i in reversed(range(len(cutoffs))):
        under = F.lit(True) if cutoffs[i] is None else F.col(time_col) <= F.lit(cutoffs[i])
        tag = F.when(under, F.lit(i)).otherwise(tag)
    return tag


def states_at_cutoffs(
    log: DataFrame,
    cutoffs: Sequence[str | None],
    key: str = KEY,
    time_col: str = EVENT_TIME,
    carry: Sequence[str] | None = None,
) -> DataFrame:
    """``(key, _tag, _next, _state)``: a key's first-ranked version as of cutoff ``_tag``,
    which stays its state up to (not including) cutoff ``_next``. ``_state`` holds the
    write time, the event time and the ``carry`` columns (all columns by default).

    Each version is tagged with the first cutoff it falls under; the top-1 per
    ``(key, tag)`` is a ``WindowGroupLimit`` (one row per key and tag leaves each map task,
    so a hot key shrinks before the shuffle) which applies the full version order. A
    running maximum over the key's few tags then gives its state at every later cutoff;
    versions of different tags always differ in event-time text, so write time and event
    time alone order them there.
    """
    cols = log.columns
    carried = list(cols if carry is None else carry)
    tagged = log.withColumn("_tag", cutoff_tag(cutoffs, time_col)).where(F.col("_tag").isNotNull())
    per_tag = Window.partitionBy(key, "_tag").orderBy(*version_order(cols))
    tops = tagged.withColumn("_rn", F.row_number().over(per_tag)).where(F.col("_rn") == 1)
    by_key = Window.partitionBy(key).orderBy("_tag")
    state = F.struct(
        F.col(WRITE_TIME).alias("_w"), F.col(time_col).alias("_t"), *[F.col(c).alias(f"_c{i}") for i, c in enumerate(carried)]
    )
    return tops.select(
        key,
        "_tag",
        F.coalesce(F.lead("_tag").over(by_key), F.lit(len(cutoffs))).alias("_next"),
        F.max(state).over(by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_state"),
    )


def _is_live(state: Column, carried: Sequence[str]) -> Column:
    """Whether a ``states_at_cutoffs`` state is live (its delete flag is false)."""
    return F.coalesce(state.getField(f"_c{list(carried).index(DELETED)}") == F.lit(False), F.lit(False))


def snapshot_changes(log: DataFrame, cutoff_a: str, cutoff_b: str, key: str = KEY, time_col: str = EVENT_TIME) -> DataFrame:
    """Keys ``added``, ``removed`` or ``updated`` between the as-of snapshots at two cutoffs.

    Both snapshots come from one pass: the key's state at each cutoff (``states_at_cutoffs``)
    is compared column by column, null-safe.
    """
    cols = log.columns
    ordered = sorted({cutoff_a, cutoff_b})
    ia, ib = ordered.index(cutoff_a), ordered.index(cutoff_b)

    def state_at(i: int) -> Column:
        return F.max(F.when((F.col("_tag") <= i) & (F.col("_next") > i), F.col("_state")))

    states = states_at_cutoffs(log, ordered, key, time_col).groupBy(key).agg(
        state_at(ia).alias("_a"), state_at(ib).alias("_b")
    )
    live_a, live_b = _is_live(F.col("_a"), cols), _is_live(F.col("_b"), cols)
    differs = F.lit(False)
    for i in range(len(cols)):
        differs = differs | ~F.col("_a").getField(f"_c{i}").eqNullSafe(F.col("_b").getField(f"_c{i}"))
    change = (
        F.when(live_b & ~live_a, F.lit("added"))
        .when(live_a & ~live_b, F.lit("removed"))
        .when(live_a & live_b & differs, F.lit("updated"))
    )
    return states.select(key, change.alias("change")).where(F.col("change").isNotNull())


def month_end_cutoffs(year: int) -> list[tuple[str, str]]:
    """``(yyyy-MM, last millisecond of the month as ISO text)`` for the 12 months of a year."""
    import calendar

    return [
        (f"{year}-{m:02d}", f"{year}-{m:02d}-{calendar.monthrange(year, m)[1]:02d}T23:59:59.999Z")
        for m in range(1, 13)
    ]


def live_count_by_cutoffs(log: DataFrame, cutoffs: Sequence[tuple[str, str]], key: str = KEY, time_col: str = EVENT_TIME) -> DataFrame:
    """``(period, live_customers)``: keys live in the as-of snapshot at each ascending cutoff,
    in one pass over the log (``states_at_cutoffs``) instead of one snapshot per cutoff.
    Each live state is counted over the cutoffs it spans."""
    states = states_at_cutoffs(log, [c for _, c in cutoffs], key, time_col, carry=[DELETED])
    spans = states.where(_is_live(F.col("_state"), [DELETED])).select(
        F.explode(F.sequence(F.col("_tag"), F.col("_next") - 1)).alias("_i")
    )
    counts = spans.groupBy("_i").agg(F.count(F.lit(1)).alias("live_customers"))
    periods = log.sparkSession.createDataFrame([(i, p) for i, (p, _) in enumerate(cutoffs)], "_i int, period string")
    return periods.join(counts, "_i", "left").select(
        "period", F.coalesce("live_customers", F.lit(0)).cast("long").alias("live_customers")
    )


def version_history(log: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: versions, distinct write times, event-time range, tombstones and liveness.

    The counts are one aggregation by key; liveness comes from the first-ranked version
    (``WindowGroupLimit``); both are partitioned by key, so the join adds no shuffle.
    """
    counts = log.groupBy(key).agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct(WRITE_TIME).alias("distinct_write_times"),
        F.min(EVENT_TIME).alias("first_created_time"),
        F.max(EVENT_TIME).alias("last_created_time"),
        F.count_if(F.col(DELETED)).alias("tombstones"),
    )
    return counts.join(key_states(log, key), key).select(
        key, "versions", "distinct_write_times", "first_created_time", "last_created_time", "tombstones", "live"
    )


def late_writes(log: DataFrame, key: str = KEY) -> DataFrame:
    """Keys whose first-ranked (newest written) version is not their newest event."""
    latest = latest_versions(log, key).select(key, F.col(EVENT_TIME).alias("latest_written_created_time"))
    newest = log.groupBy(key).agg(F.max(EVENT_TIME).alias("max_created_time"))
    return latest.join(newest, key).where(F.col("latest_written_created_time") < F.col("max_created_time"))


def feature_drift(log: DataFrame, cutoff: str, features: Sequence[str], key: str = KEY, time_col: str = EVENT_TIME) -> DataFrame:
    """Each feature's mean over the live snapshot as of ``cutoff`` and over the current
    live snapshot, and the shift between them.

    Both snapshots come from one pass (``states_at_cutoffs`` with the cutoff and no
    cutoff) and all means from one aggregation, unpivoted to one row per feature.
    """
    cols = log.columns
    states = states_at_cutoffs(log, [cutoff, None], key, time_col)
    live = _is_live(F.col("_state"), cols)

    def in_snapshot(i: int) -> Column:
        return live & (F.col("_tag") <= i) & (F.col("_next") > i)

    aggs = []
    for f in features:
        value = F.col("_state").getField(f"_c{cols.index(f)}").cast("double")
        aggs.append(
            F.struct(
                F.avg(F.when(in_snapshot(0), value)).alias("snapshot_mean"),
                F.avg(F.when(in_snapshot(1), value)).alias("current_mean"),
            ).alias(f)
        )
    one_row = states.agg(*aggs)
    stacked = ", ".join(f"'{f}', `{f}`" for f in features)
    long = one_row.selectExpr(f"stack({len(features)}, {stacked}) as (feature, m)")
    return long.select(
        "feature",
        F.col("m.snapshot_mean").alias("snapshot_mean"),
        F.col("m.current_mean").alias("current_mean"),
        (F.col("m.current_mean") - F.col("m.snapshot_mean")).alias("shift"),
    )
