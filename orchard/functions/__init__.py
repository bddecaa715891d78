"""Column expressions shared by the operators. All are built-in Spark expressions."""

from orchard.functions.names import indicator_name
from orchard.functions.parse import strict_int
from orchard.functions.time import epoch_millis, utc_iso_millis, utc_partition_values

__all__ = ["epoch_millis", "indicator_name", "strict_int", "utc_iso_millis", "utc_partition_values"]
