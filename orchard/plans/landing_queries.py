"""Queries over landed raw customer records: preparation steps, encodings and profiles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from orchard.operators import encode, prepare, profile
from orchard.schema import CATEGORICALS, MEASURES, RAW_COLUMNS
from orchard.session import run_folder
from orchard.sources.tables import read_table

_LANDING_COLS = (*RAW_COLUMNS, "batch_id", "landed_at", "source_file")
_STRING_COLS = ("customer_id", "gender", "region", "marital_status", "employment_status", "online_shopping_frequency", "target", "source_file")


def _landing(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "customer_landing")


def _union_per_column(template: str, columns=CATEGORICALS) -> str:
    return "\nUNION ALL\n".join(template.format(c=c) for c in columns)


# --- row-wise preparation -------------------------------------------------------------

IMPUTE_NUMERIC_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 0) AS {c}" if c in MEASURES else c for c in _LANDING_COLS
) + " FROM customer_landing"


def impute_numeric(spark: SparkSession, root: str) -> DataFrame:
    """Missing measures become 0; identifiers and times are left alone."""
    return prepare.impute_numeric(_landing(spark, root), 0, subset=MEASURES)


IMPUTE_STRING_SQL = "SELECT " + ", ".join(
    f"coalesce({c}, 'N/A') AS {c}" if c in _STRING_COLS else c for c in _LANDING_COLS
) + " FROM customer_landing"


def impute_string(spark: SparkSession, root: str) -> DataFrame:
    """Missing text (key and label included) becomes 'N/A'; empty strings stay."""
    return prepare.impute_string(_landing(spark, root), "N/A")


_UTC = "(landed_at AT TIME ZONE 'UTC')"
STAMP_EVENT_TIME_SQL = f"SELECT *, strftime({_UTC}, '%Y-%m-%dT%H:%M:%S.%g') || 'Z' AS created_time FROM customer_landing"


def stamp_event_time(spark: SparkSession, root: str) -> DataFrame:
    """Each row stamped with its batch's arrival time as UTC ISO-8601 text."""
    return prepare.stamp_event_time(_landing(spark, root), F.col("landed_at"))


STAMP_AUDIT_COLUMNS_SQL = (
    "SELECT *, epoch_us(landed_at) // 1000 AS api_invocation_time, epoch_us(landed_at) // 1000 AS write_time, "
    "false AS is_deleted FROM customer_landing"
)


def stamp_audit_columns(spark: SparkSession, root: str) -> DataFrame:
    """Equal invocation and write times (arrival, epoch ms) and a false delete flag."""
    return prepare.stamp_audit_columns(_landing(spark, root), F.col("landed_at"), keep_deleted=False)


DERIVE_TIME_PARTITIONS_SQL = (
    f"SELECT *, CAST(year({_UTC}) AS INTEGER) AS year, lpad(CAST(month({_UTC}) AS VARCHAR), 2, '0') AS month, "
    f"lpad(CAST(day({_UTC}) AS VARCHAR), 2, '0') AS day, lpad(CAST(hour({_UTC}) AS VARCHAR), 2, '0') AS hour "
    "FROM customer_landing"
)


def derive_time_partitions(spark: SparkSession, root: str) -> DataFrame:
    """UTC year, month, day and hour of each row's arrival time."""
    return prepare.derive_time_partitions(_landing(spark, root), "landed_at")


FILTER_LABEL_SQL = "SELECT * FROM customer_landing WHERE TRY_CAST(target AS DOUBLE) = 1"


def filter_label(spark: SparkSession, root: str, value: int = 1) -> DataFrame:
    """Rows of one class, reading the text label as a number."""
    return prepare.filter_label(_landing(spark, root), value)


# --- profiles -------------------------------------------------------------------------

CLASS_COUNTS_SQL = "SELECT target, count(*) AS rows FROM customer_landing GROUP BY target"


def class_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows per exact class label, null included."""
    return profile.class_counts(_landing(spark, root))


DISTINCT_VALUES_SQL = _union_per_column("SELECT DISTINCT '{c}' AS feature, {c} AS value FROM customer_landing")


def distinct_values(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct value of each categorical column, null included."""
    return profile.distinct_values(_landing(spark, root))


FEATURE_STATISTICS_SQL = _union_per_column(
    "SELECT '{c}' AS feature, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    "CAST(min({c}) AS BIGINT) AS min, CAST(max({c}) AS BIGINT) AS max, avg({c}) AS mean, "
    "stddev_samp({c}) AS stddev FROM customer_landing",
    MEASURES,
)


def feature_statistics(spark: SparkSession, root: str) -> DataFrame:
    """Counts, extremes, mean and sample standard deviation of each measure."""
    return profile.feature_statistics(_landing(spark, root))


def feature_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate percentiles of each measure (rank error about n / 10,000)."""
    return profile.feature_quantiles(_landing(spark, root))


NULL_PROFILE_SQL = _union_per_column(
    "SELECT batch_id, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls "
    "FROM customer_landing GROUP BY batch_id",
    RAW_COLUMNS,
)


def null_profile(spark: SparkSession, root: str) -> DataFrame:
    """Nulls per landing batch and raw column."""
    return profile.null_profile(_landing(spark, root), RAW_COLUMNS)


_ALL_LANDING = ", ".join(_LANDING_COLS)
BATCH_SUMMARY_SQL = f"""
WITH per_batch AS (
  SELECT batch_id, min(landed_at) AS landed_at, count(*) AS rows,
         count(*) - count(customer_id) AS null_ids, count(DISTINCT customer_id) AS distinct_ids
  FROM customer_landing GROUP BY batch_id
),
distinct_rows AS (SELECT batch_id, count(*) AS n FROM (SELECT DISTINCT {_ALL_LANDING} FROM customer_landing) d GROUP BY batch_id)
SELECT p.batch_id, p.landed_at, p.rows, p.null_ids, p.distinct_ids, p.rows - d.n AS repeated_rows,
       EXISTS (SELECT 1 FROM per_batch q WHERE q.batch_id > p.batch_id AND q.landed_at < p.landed_at) AS late
FROM per_batch p JOIN distinct_rows d ON d.batch_id = p.batch_id
"""


def batch_summary(spark: SparkSession, root: str) -> DataFrame:
    """Size, missing and distinct ids, repeated rows and lateness of each landing batch."""
    return profile.batch_summary(_landing(spark, root))


DUPLICATE_KEYS_IN_BATCH_SQL = f"""
SELECT batch_id, customer_id, CAST(sum(n) AS BIGINT) AS rows, count(*) AS distinct_rows, count(*) > 1 AS conflicting
FROM (SELECT {_ALL_LANDING}, count(*) AS n FROM customer_landing WHERE customer_id IS NOT NULL GROUP BY ALL) per_row
GROUP BY batch_id, customer_id HAVING sum(n) > 1
"""


def duplicate_keys_in_batch(spark: SparkSession, root: str) -> DataFrame:
    """Ids sent more than once within a batch and whether the copies conflict."""
    return profile.duplicate_keys_in_batch(_landing(spark, root))


TARGET_RATE_BY_CATEGORY_SQL = f"""
SELECT feature, label, count(*) AS rows, count(*) FILTER (WHERE target = '1') AS positives,
       count(*) FILTER (WHERE target = '1') / count(*) AS positive_rate
FROM ({_union_per_column("SELECT '{c}' AS feature, coalesce({c}, 'N/A') AS label, target FROM customer_landing WHERE target IN ('0', '1')")}) p
GROUP BY feature, label
"""


def target_rate_by_category(spark: SparkSession, root: str) -> DataFrame:
    """Positive-class rate for every value of every categorical column."""
    return profile.target_rate_by_category(_landing(spark, root))


# --- encodings ------------------------------------------------------------------------

_PAIRS_ALL = _union_per_column("SELECT '{c}' AS feature, coalesce({c}, 'N/A') AS label FROM customer_landing")
_VOCAB_SQL = (
    "SELECT feature, label, n, CAST(row_number() OVER (PARTITION BY feature ORDER BY n DESC, label ASC) - 1 AS INTEGER) AS idx "
    "FROM (SELECT feature, label, count(*) AS n FROM ({pairs}) p GROUP BY feature, label) c"
)
FIT_VOCABULARY_SQL = _VOCAB_SQL.format(pairs=_PAIRS_ALL)


def fit_vocabulary(spark: SparkSession, root: str) -> DataFrame:
    """Ordered label vocabulary of every categorical column, most frequent first."""
    return encode.fit_vocabulary(_landing(spark, root))


KEPT_LABELS_SQL = f"""
WITH v AS ({FIT_VOCABULARY_SQL}),
kept AS (
  SELECT feature, label, idx, lower(replace(feature || '_' || label, ' ', '_')) AS column_name
  FROM v WHERE idx < (SELECT max(idx) FROM v w WHERE w.feature = v.feature)
)
SELECT feature, label, idx, column_name,
       count(*) OVER (PARTITION BY feature, column_name) > 1 AS collides
FROM kept
"""


def kept_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels that get an indicator column (all but each column's rarest), with names
    and name collisions."""
    return encode.kept_labels(encode.fit_vocabulary(_landing(spark, root)))


def _first_batch_vocab(landing: DataFrame, null_label: str | None) -> DataFrame:
    """The first batch's vocabulary, written once because every encoded column reads it."""
    path = run_folder(landing.sparkSession, "vocabulary")
    encode.fit_vocabulary(encode.first_batch(landing), CATEGORICALS, null_label).write.parquet(path)
    return landing.sparkSession.read.parquet(path)


_FIRST_BATCH = "SELECT * FROM customer_landing WHERE batch_id = (SELECT min(batch_id) FROM customer_landing)"
_FIRST_VOCAB_NON_NULL = _VOCAB_SQL.format(
    pairs=_union_per_column(f"SELECT '{{c}}' AS feature, {{c}} AS label FROM ({_FIRST_BATCH}) b WHERE {{c}} IS NOT NULL")
)
INDEX_CATEGORIES_SQL = (
    f"WITH v AS ({_FIRST_VOCAB_NON_NULL}), k AS (SELECT feature, count(*) AS k FROM v GROUP BY feature) "
    "SELECT l.customer_id, l.batch_id, "
    + ", ".join(
        f"CAST(coalesce((SELECT idx FROM v WHERE v.feature = '{c}' AND v.label = l.{c}), "
        f"(SELECT k FROM k WHERE k.feature = '{c}'), 0) AS DOUBLE) AS {c}_idx"
        for c in CATEGORICALS
    )
    + " FROM customer_landing l"
)


def index_categories(spark: SparkSession, root: str) -> DataFrame:
    """Vocabulary index of each category (vocabulary of the first batch); null and unseen
    values map to one extra index."""
    landing = _landing(spark, root)
    return encode.index_categories(landing, _first_batch_vocab(landing, None), keep=["customer_id", "batch_id"])


def one_hot_vectors(spark: SparkSession, root: str) -> DataFrame:
    """One-hot vector of each category whose dropped last slot stands for null and unseen."""
    landing = _landing(spark, root)
    return encode.one_hot_vectors(landing, _first_batch_vocab(landing, None), keep=["customer_id", "batch_id"])


_FIRST_VOCAB_NA = _VOCAB_SQL.format(
    pairs=_union_per_column(f"SELECT '{{c}}' AS feature, coalesce({{c}}, 'N/A') AS label FROM ({_FIRST_BATCH}) b")
)
INDICATOR_COLUMNS_LONG_SQL = f"""
WITH v AS ({_FIRST_VOCAB_NA}),
kept AS (SELECT feature, label FROM v WHERE idx < (SELECT max(idx) FROM v w WHERE w.feature = v.feature)),
pairs AS ({_union_per_column("SELECT customer_id, batch_id, '{c}' AS feature, coalesce({c}, 'N/A') AS value FROM customer_landing")})
SELECT p.customer_id, p.batch_id, k.feature, k.label,
       lower(replace(k.feature || '_' || k.label, ' ', '_')) AS column_name,
       CAST(p.value = k.label AS INTEGER) AS value
FROM pairs p JOIN kept k ON k.feature = p.feature
"""


def indicator_columns_long(spark: SparkSession, root: str) -> DataFrame:
    """0/1 indicators of each row's categories for the kept labels, in long form."""
    landing = _landing(spark, root)
    kept = encode.kept_labels(_first_batch_vocab(landing, "N/A"))
    return encode.indicator_columns_long(landing, kept, keep=["customer_id", "batch_id"])


_DECLARED = "SELECT DISTINCT source_column AS feature, label FROM feature_defs WHERE group_name = 'customer-profile-v1' AND role = 'indicator'"
VOCABULARY_DRIFT_SQL = f"""
WITH observed AS (SELECT feature, label, count(*) AS rows FROM ({_PAIRS_ALL}) p GROUP BY feature, label),
declared AS ({_DECLARED})
SELECT coalesce(o.feature, d.feature) AS feature, coalesce(o.label, d.label) AS label,
       CASE WHEN d.feature IS NULL THEN 'undeclared' WHEN o.feature IS NULL THEN 'declared_unseen' ELSE 'declared_seen' END AS status,
       coalesce(o.rows, 0) AS rows
FROM observed o FULL OUTER JOIN declared d ON o.feature = d.feature AND o.label = d.label
"""


def vocabulary_drift(spark: SparkSession, root: str, group: str = "customer-profile-v1") -> DataFrame:
    """Observed categories against the labels the feature group declares."""
    defs = read_table(spark, root, "feature_defs")
    declared = defs.where((F.col("group_name") == group) & (F.col("role") == "indicator")).select("source_column", "label")
    return encode.vocabulary_drift(_landing(spark, root), declared)
