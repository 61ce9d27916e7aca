"""DuckDB SQL fragments for replaying change logs, shared by the ``*_sql`` modules."""

from collections.abc import Callable

POSITION = "__tx_commit_ts, __tx_lsn, __m_ord, __m_op"
LOG_ORDER = f"{POSITION}, __m_send_ts"
ENVELOPE = f"{LOG_ORDER}, __m_lsn, __m_size, __m_wal_end, __tx_id"
COMMIT_DATE = "CAST(__tx_commit_ts AT TIME ZONE 'UTC' AS DATE)"
LOG_NAMES = ("user_log", "loan_log", "repayment_log")
COMMON_COLUMNS = ["id", "created_at", "updated_at"]
PAYLOAD_COLUMNS = {
    "user_log": [
        *COMMON_COLUMNS,
        "username",
        "email",
        "password",
        "last_login",
        "is_active",
    ],
    "loan_log": [
        *COMMON_COLUMNS,
        *("user_id", "product_id", "interest_rate", "amount", "interest", "duration"),
        *("first_due_date", "last_due_date", "is_paid_off"),
    ],
    "repayment_log": [*COMMON_COLUMNS, "loan_id", "amount"],
}


def utc_literal(timestamp: str) -> str:
    """Format a UTC timestamp as a SQL literal."""
    return f"(TIMESTAMP '{timestamp}' AT TIME ZONE 'UTC')"


SNAPSHOT_TS = utc_literal("2024-02-01 07:00:00")
LAST_MIDNIGHT = utc_literal("2024-02-01")


def deduplicate_changes(log: str) -> str:
    return f"""(SELECT * FROM {log} QUALIFY row_number() OVER (
        PARTITION BY __tx_lsn, __m_ord, __m_op ORDER BY {LOG_ORDER}) = 1)"""


def filter_after_last_truncate(log: str) -> str:
    return f"""(SELECT * FROM {log} QUALIFY count_if(__m_op = 'T') OVER (
        ORDER BY {LOG_ORDER} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) = 0)"""


def latest_per_key(log: str, *keys: str) -> str:
    keys_not_null = " AND ".join(f"{key} IS NOT NULL" for key in keys)
    return f"""(SELECT * FROM {log} WHERE __m_op != 'T' AND {keys_not_null} QUALIFY row_number() OVER (
        PARTITION BY {", ".join(keys)} ORDER BY ({LOG_ORDER}) DESC) = 1)"""


def replay_sql(
    log: str, condition: str = "true", keys: tuple[str, ...] = ("id",)
) -> str:
    """Build a subquery for the table state after replaying the changes matching ``condition``."""
    latest_changes = latest_per_key(
        filter_after_last_truncate(f"(SELECT * FROM {log} WHERE {condition})"), *keys
    )
    return f"(SELECT * EXCLUDE ({ENVELOPE}) FROM {latest_changes} WHERE __m_op IN ('I', 'U'))"


def snapshot_sql(log: str, as_of: str, keys: tuple[str, ...] = ("id",)) -> str:
    return replay_sql(log, f"__tx_commit_ts <= {as_of}", keys)


def union_per_log(build_query: Callable[[str], str]) -> str:
    """Build a UNION ALL of a query over each of the three logs, adding a ``log_name`` column."""
    queries = (
        f"SELECT '{log}' AS log_name, * FROM ({build_query(log)})" for log in LOG_NAMES
    )
    return " UNION ALL ".join(queries)


def differing_columns(left: str, right: str, columns: list[str]) -> str:
    """Build an expression listing the columns that differ between two joined rows."""
    case_exprs = (
        f"CASE WHEN {left}.{name} IS DISTINCT FROM {right}.{name} THEN '{name}' END"
        for name in columns
    )
    return f"list_filter([{', '.join(case_exprs)}], lambda name: name IS NOT NULL)"
