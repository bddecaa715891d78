"""Column layouts of the raw customer records and of the feature log.

The raw record and the audit columns are fixed by the data model. The feature
columns of a log come from a declared feature group (see ``FeatureGroup``), which is
read from a ``feature_defs`` table rather than written here.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, functions as F, types as T

KEY = "customer_id"
LABEL = "target"
EVENT_TIME = "created_time"
INVOCATION_TIME = "api_invocation_time"
WRITE_TIME = "write_time"
DELETED = "is_deleted"
PARTITIONS = ("year", "month", "day", "hour")
AUDIT = (INVOCATION_TIME, WRITE_TIME, DELETED)

# Raw customer record, in CSV field order.
MEASURES = ("age", "annual_income", "spending_score", "num_of_children", "credit_score")
CATEGORICALS = ("gender", "region", "marital_status", "employment_status", "online_shopping_frequency")
RAW_FIELDS = (
    ("customer_id", T.StringType()),
    ("age", T.IntegerType()),
    ("gender", T.StringType()),
    ("annual_income", T.IntegerType()),
    ("spending_score", T.IntegerType()),
    ("region", T.StringType()),
    ("marital_status", T.StringType()),
    ("num_of_children", T.IntegerType()),
    ("employment_status", T.StringType()),
    ("credit_score", T.IntegerType()),
    ("online_shopping_frequency", T.StringType()),
    ("target", T.StringType()),
)
RAW_COLUMNS = tuple(name for name, _ in RAW_FIELDS)
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

# Landed records carry their batch, arrival time and file next to the raw fields.
LANDING_SCHEMA = T.StructType(
    list(RAW_SCHEMA.fields)
    + [
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("landed_at", T.TimestampType(), True),
        T.StructField("source_file", T.StringType(), True),
    ]
)

# Never used as model inputs, whatever else a log or snapshot carries.
NON_FEATURES = (KEY, LABEL, EVENT_TIME, *AUDIT, *PARTITIONS, "row_num", "version_rank")

# Column order of a log written for group customer-profile-v1: key, label, the declared
# measures and indicators in declared order, event time, audit columns, partitions.
LOG_V1_COLUMNS = (
    "customer_id", "target",
    "age", "annual_income", "spending_score", "num_of_children", "credit_score",
    "gender_male", "region_north", "region_east", "region_west",
    "marital_status_widowed", "marital_status_single", "marital_status_married",
    "employment_status_unemployed", "employment_status_student", "employment_status_employed",
    "online_shopping_frequency_18", "online_shopping_frequency_19", "online_shopping_frequency_5",
    "online_shopping_frequency_4", "online_shopping_frequency_17", "online_shopping_frequency_0",
    "online_shopping_frequency_7", "online_shopping_frequency_14", "online_shopping_frequency_15",
    "online_shopping_frequency_16", "online_shopping_frequency_3", "online_shopping_frequency_9",
    "online_shopping_frequency_13", "online_shopping_frequency_10", "online_shopping_frequency_1",
    "online_shopping_frequency_2", "online_shopping_frequency_12", "online_shopping_frequency_6",
    "online_shopping_frequency_11",
    "created_time", "api_invocation_time", "write_time", "is_deleted",
    "year", "month", "day", "hour",
)
LOG_V1_FEATURES = LOG_V1_COLUMNS[2:36]

STORE_TYPES = {"String": T.StringType(), "Integral": T.IntegerType()}


@dataclass(frozen=True)
class Indicator:
    name: str
    source_column: str
    label: str


@dataclass(frozen=True)
class FeatureGroup:
    """A declared feature group: record key, label, event time and typed features."""

    name: str
    columns: tuple[tuple[str, str, str], ...]  # (feature_name, feature_type, role) in declared order
    indicators: tuple[Indicator, ...]

    @property
    def measures(self) -> tuple[str, ...]:
        return tuple(n for n, _, role in self.columns if role == "measure")

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(n for n, _, role in self.columns if role in ("measure", "indicator"))

    @property
    def log_columns(self) -> tuple[str, ...]:
        """Column order of the feature log: key, label, features, event time, audit, partitions."""
        return (KEY, LABEL, *self.features, EVENT_TIME, *AUDIT, *PARTITIONS)

    @property
    def log_schema(self) -> T.StructType:
        types = {n: STORE_TYPES[t] for n, t, _ in self.columns}
        fields = [T.StructField(KEY, T.StringType()), T.StructField(LABEL, T.StringType())]
        fields += [T.StructField(n, types[n]) for n in self.features]
        fields += [
            T.StructField(EVENT_TIME, T.StringType()),
            T.StructField(INVOCATION_TIME, T.LongType()),
            T.StructField(WRITE_TIME, T.LongType()),
            T.StructField(DELETED, T.BooleanType()),
            T.StructField("year", T.IntegerType()),
            T.StructField("month", T.StringType()),
            T.StructField("day", T.StringType()),
            T.StructField("hour", T.StringType()),
        ]
        return T.StructType(fields)

    @classmethod
    def from_defs(cls, defs: DataFrame, name: str) -> "FeatureGroup":
        """Load one group's declaration: a schema, a row for each column of a table."""
        rows = (
            defs.where(F.col("group_name") == name)
            .select("position", "feature_name", "feature_type", "role", "source_column", "label")
            .dropDuplicates(["feature_name"])
            .orderBy("position")
            .collect()
        )
        if not rows:
            raise ValueError(f"feature group {name!r} is not declared")
        columns = tuple((r.feature_name, r.feature_type, r.role) for r in rows)
        indicators = tuple(
            Indicator(r.feature_name, r.source_column, r.label) for r in rows if r.role == "indicator"
        )
        return cls(name, columns, indicators)
