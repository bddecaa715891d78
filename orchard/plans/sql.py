"""Building blocks for the SQL statements that state what the queries return.

The statements are plain SQL over views named like the tables. The version order is
spelled out column by column: newest write first, then event-time text, then the whole
row in table order, all descending with nulls lowest.
"""

from __future__ import annotations

from orchard.schema import LOG_V1_COLUMNS

LOG_COLUMNS_SQL = ", ".join(LOG_V1_COLUMNS)


def version_order_sql(prefix: str = "") -> str:
    cols = ["write_time", "created_time", *LOG_V1_COLUMNS]
    return ", ".join(f"{prefix}{c} DESC NULLS LAST" for c in cols)


def ranked_log_sql(where: str = "") -> str:
    """Every log row with ``rn``, its position among its key's versions."""
    clause = f"WHERE {where}" if where else ""
    return (
        f"SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY {version_order_sql()}) AS rn "
        f"FROM feature_log {clause}"
    )


def live_snapshot_sql(where: str = "") -> str:
    """The live snapshot: first-ranked versions whose delete flag is false."""
    return f"SELECT {LOG_COLUMNS_SQL} FROM ({ranked_log_sql(where)}) ranked WHERE rn = 1 AND is_deleted = false"
