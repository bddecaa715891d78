"""Queries over the feature log: snapshots, enrichment, history and partition profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.operators import profile, versions
from orchard.operators import prepare
from orchard.plans.sql import LOG_COLUMNS_SQL, live_snapshot_sql, ranked_log_sql, version_order_sql
from orchard.schema import KEY, LOG_V1_FEATURES
from orchard.sources.tables import read_table

MID_YEAR = "2024-06-30T23:59:59.999Z"
THIRD_QUARTER_END = "2024-09-30T23:59:59.999Z"
PREVIEW_ROWS = 5


def _log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feature_log")


# --- snapshots ------------------------------------------------------------------------

LATEST_SNAPSHOT_SQL = live_snapshot_sql()


def latest_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """Current live version of every customer; a newest tombstone hides the customer."""
    return versions.latest_snapshot(_log(spark, root))


SNAPSHOT_AS_OF_SQL = live_snapshot_sql(f"created_time <= '{MID_YEAR}'")


def snapshot_as_of(spark: SparkSession, root: str, cutoff: str = MID_YEAR) -> DataFrame:
    """Live version of every customer as it stood at an event-time cutoff."""
    return versions.snapshot_as_of(_log(spark, root), cutoff)


RANK_VERSIONS_SQL = (
    f"SELECT {LOG_COLUMNS_SQL}, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY {version_order_sql()}) AS INTEGER) "
    "AS version_rank FROM feature_log"
)


def rank_versions(spark: SparkSession, root: str) -> DataFrame:
    """Every version numbered within its customer, newest write first."""
    return versions.rank_versions(_log(spark, root))


FILTER_AS_OF_SQL = f"SELECT * FROM feature_log WHERE created_time <= '{MID_YEAR}'"


def filter_as_of(spark: SparkSession, root: str, cutoff: str = MID_YEAR) -> DataFrame:
    """Versions whose event-time text is at or before the cutoff."""
    return prepare.filter_as_of(_log(spark, root), cutoff)


SELECT_FEATURES_SQL = f"SELECT {', '.join(LOG_V1_FEATURES)} FROM feature_log"


def select_features(spark: SparkSession, root: str) -> DataFrame:
    """Log rows projected onto the model's feature columns."""
    return prepare.select_features(_log(spark, root))


SNAPSHOT_CLASS_COUNTS_SQL = (
    f"SELECT target, count(*) AS customers FROM ({live_snapshot_sql(f'created_time <= {THIRD_QUARTER_END!r}')}) s "
    "GROUP BY target"
)


def snapshot_class_counts(spark: SparkSession, root: str, cutoff: str = THIRD_QUARTER_END) -> DataFrame:
    """Classes among the customers live in the as-of training snapshot."""
    snap = versions.snapshot_as_of(_log(spark, root), cutoff)
    return snap.groupBy("target").agg(F.count(F.lit(1)).alias("customers"))


CLASS_BALANCE_OVER_TIME_SQL = (
    f"SELECT substr(created_time, 1, 7) AS month, target, count(*) AS customers FROM ({LATEST_SNAPSHOT_SQL}) s "
    "GROUP BY 1, 2"
)


def class_balance_over_time(spark: SparkSession, root: str) -> DataFrame:
    """Class mix of live customers by the month of their current version."""
    return profile.class_balance(versions.latest_snapshot(_log(spark, root)))


# --- enrichment -----------------------------------------------------------------------

ENRICH_REQUESTS_SQL = (
    f"SELECT {', '.join('s.' + c for c in LOG_COLUMNS_SQL.split(', '))} "
    f"FROM ({LATEST_SNAPSHOT_SQL}) s JOIN score_requests r ON r.customer_id = s.customer_id"
)


def enrich_requests(spark: SparkSession, root: str) -> DataFrame:
    """One current live feature row per request row whose id is a live customer."""
    return versions.enrich_from_log(_log(spark, root), read_table(spark, root, "score_requests"))


POINT_IN_TIME_FEATURES_SQL = f"""
WITH asked AS (SELECT row_number() OVER () AS request, * FROM score_requests WHERE customer_id IS NOT NULL),
known AS (
  SELECT request, request_file, requested_at, l.*, row_number() OVER (PARTITION BY request ORDER BY {version_order_sql("l.")}) AS rn
  FROM asked JOIN feature_log l ON l.customer_id = asked.customer_id AND l.write_time * 1000 <= epoch_us(requested_at)
)
SELECT request_file, requested_at, {LOG_COLUMNS_SQL} FROM known WHERE rn = 1 AND is_deleted = false
"""


def point_in_time_features(spark: SparkSession, root: str) -> DataFrame:
    """Every request with the features that the log held at the moment of the request."""
    requests = read_table(spark, root, "score_requests").select("request_file", "requested_at", KEY)
    return versions.features_at(_log(spark, root), requests)


UNSCORABLE_REQUESTS_SQL = f"""
WITH states AS (
  SELECT customer_id, coalesce(is_deleted = false, false) AS live FROM ({ranked_log_sql()}) ranked WHERE rn = 1
)
SELECT r.request_file, r.customer_id, r.requested_at,
       CASE WHEN r.customer_id IS NULL THEN 'null_id'
            WHEN s.customer_id IS NULL THEN 'unknown_id'
            ELSE 'not_live' END AS reason
FROM score_requests r LEFT JOIN states s ON r.customer_id = s.customer_id
WHERE r.customer_id IS NULL OR s.customer_id IS NULL OR NOT s.live
"""


def unscorable_requests(spark: SparkSession, root: str) -> DataFrame:
    """Requests that cannot be enriched: null id, unknown id or hidden customer."""
    return versions.unscorable_requests(_log(spark, root), read_table(spark, root, "score_requests"))


# --- change and history ---------------------------------------------------------------

_DIFFERS = " OR ".join(f"a.{c} IS DISTINCT FROM b.{c}" for c in LOG_COLUMNS_SQL.split(", "))
SNAPSHOT_CHANGES_SQL = f"""
WITH a AS ({live_snapshot_sql(f"created_time <= '{MID_YEAR}'")}),
     b AS ({live_snapshot_sql(f"created_time <= '{THIRD_QUARTER_END}'")})
SELECT coalesce(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN a.customer_id IS NULL THEN 'added'
            WHEN b.customer_id IS NULL THEN 'removed'
            ELSE 'updated' END AS change
FROM a FULL OUTER JOIN b ON a.customer_id = b.customer_id
WHERE a.customer_id IS NULL OR b.customer_id IS NULL OR ({_DIFFERS})
"""


def snapshot_changes(spark: SparkSession, root: str, cutoff_a: str = MID_YEAR, cutoff_b: str = THIRD_QUARTER_END) -> DataFrame:
    """Customers added, removed or updated between two as-of snapshots."""
    return versions.snapshot_changes(_log(spark, root), cutoff_a, cutoff_b)


_MONTH_ENDS = versions.month_end_cutoffs(2024)
LIVE_COUNT_BY_MONTH_SQL = f"""
WITH cutoffs AS (SELECT * FROM (VALUES {", ".join(f"('{m}', '{c}')" for m, c in _MONTH_ENDS)}) v(month, cutoff)),
ranked AS (
  SELECT c.month, f.customer_id, f.is_deleted,
         row_number() OVER (PARTITION BY c.month, f.customer_id ORDER BY {version_order_sql("f.")}) AS rn
  FROM cutoffs c JOIN feature_log f ON f.created_time <= c.cutoff
)
SELECT c.month, count(r.customer_id) AS live_customers
FROM cutoffs c LEFT JOIN ranked r ON r.month = c.month AND r.rn = 1 AND r.is_deleted = false
GROUP BY c.month
"""


def live_count_by_month(spark: SparkSession, root: str, year: int = 2024) -> DataFrame:
    """Customers live at each month end of the year, from as-of snapshots of the log."""
    counts = versions.live_count_by_cutoffs(_log(spark, root), versions.month_end_cutoffs(year))
    return counts.withColumnRenamed("period", "month")


VERSION_HISTORY_SQL = f"""
WITH latest AS (SELECT customer_id, is_deleted FROM ({ranked_log_sql()}) ranked WHERE rn = 1),
agg AS (
  SELECT customer_id, count(*) AS versions, count(DISTINCT write_time) AS distinct_write_times,
         min(created_time) AS first_created_time, max(created_time) AS last_created_time,
         count(*) FILTER (WHERE is_deleted) AS tombstones
  FROM feature_log GROUP BY customer_id
)
SELECT a.customer_id, a.versions, a.distinct_write_times, a.first_created_time, a.last_created_time,
       a.tombstones, coalesce(l.is_deleted = false, false) AS live
FROM agg a JOIN latest l ON l.customer_id = a.customer_id
"""


def version_history(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: versions, distinct writes, event-time range, tombstones, liveness."""
    return versions.version_history(_log(spark, root))


LATE_WRITES_SQL = f"""
WITH latest AS (SELECT customer_id, created_time FROM ({ranked_log_sql()}) ranked WHERE rn = 1),
newest AS (SELECT customer_id, max(created_time) AS max_created_time FROM feature_log GROUP BY customer_id)
SELECT l.customer_id, l.created_time AS latest_written_created_time, n.max_created_time
FROM latest l JOIN newest n ON n.customer_id = l.customer_id
WHERE l.created_time < n.max_created_time
"""


def late_writes(spark: SparkSession, root: str) -> DataFrame:
    """Customers whose newest write is not their newest event (backfills, late writes)."""
    return versions.late_writes(_log(spark, root))


# --- profiles -------------------------------------------------------------------------

PARTITION_INVENTORY_SQL = """
SELECT year, month, day, hour, count(*) AS rows, count(DISTINCT customer_id) AS customers,
       count(*) FILTER (WHERE is_deleted) AS tombstones,
       min(write_time) AS min_write_time, max(write_time) AS max_write_time
FROM feature_log GROUP BY year, month, day, hour
"""


def partition_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Rows, customers, tombstones and write-time range per hour partition."""
    return profile.partition_inventory(_log(spark, root))


DUPLICATE_APPENDS_SQL = f"""
SELECT write_time, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows
FROM (SELECT {LOG_COLUMNS_SQL}, count(*) AS n FROM feature_log GROUP BY ALL) per_row
GROUP BY write_time HAVING sum(n) <> count(*)
"""


def duplicate_appends(spark: SparkSession, root: str) -> DataFrame:
    """Write batches appended more than once, leaving exact repeated rows."""
    return profile.duplicate_appends(_log(spark, root))


def approx_distinct_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers written per event day (relative error about 1%)."""
    return profile.approx_distinct_per_day(_log(spark, root))


PREVIEW_SQL = (
    f"SELECT * FROM feature_log ORDER BY write_time ASC NULLS FIRST, customer_id ASC NULLS FIRST, "
    f"{', '.join(c + ' ASC NULLS FIRST' for c in LOG_COLUMNS_SQL.split(', '))} LIMIT {PREVIEW_ROWS}"
)


def preview(spark: SparkSession, root: str, n: int = PREVIEW_ROWS) -> DataFrame:
    """A repeatable first few versions: oldest write first, then key, then the whole row."""
    return profile.preview(_log(spark, root), n, order_by=["write_time", KEY])


# --- exports --------------------------------------------------------------------------

ALL_LOG_ROWS_SQL = f"SELECT {LOG_COLUMNS_SQL} FROM feature_log"
TRAINING_SNAPSHOT_SQL = live_snapshot_sql(f"created_time <= '{THIRD_QUARTER_END}'")


# --- drift ----------------------------------------------------------------------------

_TRAINING_SNAPSHOT = live_snapshot_sql(f"created_time <= '{THIRD_QUARTER_END}'")
FEATURE_DRIFT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{f}' AS feature, (SELECT avg({f}::DOUBLE) FROM ({_TRAINING_SNAPSHOT}) a) AS snapshot_mean, "
    f"(SELECT avg({f}::DOUBLE) FROM ({LATEST_SNAPSHOT_SQL}) b) AS current_mean, "
    f"(SELECT avg({f}::DOUBLE) FROM ({LATEST_SNAPSHOT_SQL}) b) - (SELECT avg({f}::DOUBLE) FROM ({_TRAINING_SNAPSHOT}) a) AS shift"
    for f in LOG_V1_FEATURES
)


def feature_drift(spark: SparkSession, root: str, cutoff: str = THIRD_QUARTER_END) -> DataFrame:
    """How far each model feature's mean has moved since the training snapshot: its mean
    over customers live as of the training cutoff against its mean over customers live now."""
    return versions.feature_drift(_log(spark, root), cutoff, LOG_V1_FEATURES)
