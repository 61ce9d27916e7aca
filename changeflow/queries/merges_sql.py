"""DuckDB reference SQL for the ``merges`` queries."""

from changeflow.queries.replay_sql import (
    SNAPSHOT_TS,
    ENVELOPE,
    LAST_MIDNIGHT,
    utc_literal,
    replay_sql,
    snapshot_sql,
)


def _change_counts_between(log: str, start_ts: str, end_ts: str) -> str:
    return f"""
    SELECT count(*) FILTER (old.id IS NULL) AS inserted,
           count(*) FILTER (new.id IS NULL) AS deleted,
           count(*) FILTER (old.id = new.id AND old IS DISTINCT FROM new) AS updated,
           count(new.id) AS row_count
    FROM {snapshot_sql(log, start_ts)} old FULL JOIN {snapshot_sql(log, end_ts)} new ON old.id = new.id
    """


MAIN_TABLE_WRITE = """
SELECT *, CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS partition_date FROM loans
"""

CDC_MERGE = f"SELECT * FROM {snapshot_sql('loan_log', utc_literal('2024-01-24'))}"

CDC_MERGE_COMPOSITE_KEY = f"SELECT * FROM {snapshot_sql('loan_log', utc_literal('2024-01-29'), ('user_id', 'id'))}"

CDC_MERGE_LITERAL = f"""
WITH main AS {snapshot_sql("loan_log", utc_literal("2024-01-04"))},
slice AS (
    SELECT * FROM loan_log
    WHERE __tx_commit_ts > {utc_literal("2024-01-04")} AND __tx_commit_ts <= {LAST_MIDNIGHT}),
newest AS (
    SELECT * FROM slice
    WHERE __m_op IN ('I', 'U', 'D') AND id IS NOT NULL
      AND __tx_commit_ts > ALL (SELECT __tx_commit_ts FROM slice WHERE __m_op = 'T')
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY (__tx_commit_ts, __tx_id, __m_ord, __tx_lsn, __m_op, __m_send_ts) DESC) = 1)
SELECT * FROM main WHERE id NOT IN (SELECT id FROM newest WHERE __m_op != 'I')
UNION ALL
SELECT * EXCLUDE ({ENVELOPE}) FROM newest WHERE __m_op = 'U' OR id NOT IN (SELECT id FROM main)
"""

MERGE_WITH_LOOKBACK = f"""
WITH runs AS (
    SELECT {LAST_MIDNIGHT} - to_hours(24 * days_back) AS cutoff FROM range(400) AS t(days_back)),
merged AS (
    SELECT * FROM loan_log WHERE EXISTS (
        SELECT 1 FROM runs
        WHERE __m_send_ts <= cutoff + INTERVAL 7 HOUR
          AND __tx_commit_ts > cutoff - INTERVAL 48 HOUR AND __tx_commit_ts <= cutoff))
SELECT * FROM {replay_sql("merged")}
"""

_WEEKLY_CUTOFFS = [
    "0001-01-01",
    "2024-01-08",
    "2024-01-15",
    "2024-01-22",
    "2024-01-29",
    "2024-02-05",
]
MERGE_BACKFILL = " UNION ALL ".join(f"""
    SELECT {utc_literal(cutoff)} AS cutoff_ts, *, (
        SELECT CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2))
        FROM {snapshot_sql("repayment_log", utc_literal(cutoff))}) AS total_amount
    FROM ({_change_counts_between("repayment_log", utc_literal(previous_cutoff), utc_literal(cutoff))})
    """ for previous_cutoff, cutoff in zip(_WEEKLY_CUTOFFS, _WEEKLY_CUTOFFS[1:]))

_MERGE_COUNTS = " UNION ALL ".join(
    f"SELECT 'public' AS schema_name, '{table}' AS table_name, * FROM ("
    + _change_counts_between(
        f"{table}_log",
        f"(SELECT reached FROM active WHERE schema_name = 'public' AND table_name = '{table}')",
        LAST_MIDNIGHT,
    )
    + ")"
    for table in ("user", "loan", "repayment")
)
INCREMENTAL_MERGE = f"""
WITH active AS (
    SELECT schema_name, table_name, coalesce(last_cutoff_ts, {utc_literal("1970-01-01")}) AS reached,
           EXISTS (SELECT 1 FROM catalog_columns c
                   WHERE in_primary_key AND c.table_catalog = r.db_name
                     AND c.table_schema = r.schema_name AND c.table_name = r.table_name) AS has_key
    FROM merge_registry r WHERE is_active AND db_name = 'lending'),
counts AS ({_MERGE_COUNTS})
SELECT a.schema_name, a.table_name,
       CASE WHEN NOT has_key THEN 'no_key' WHEN reached >= {LAST_MIDNIGHT} THEN 'up_to_date'
            WHEN row_count IS NULL THEN 'no_log' ELSE 'merged' END AS status,
       if(status = 'merged', {LAST_MIDNIGHT}, reached) AS cutoff_ts,
       inserted, deleted, updated, row_count
FROM active a LEFT JOIN counts c ON (c.schema_name, c.table_name) = (a.schema_name, a.table_name)
    AND has_key AND reached < {LAST_MIDNIGHT}
"""

SNAPSHOT_BOOTSTRAP = f"""
SELECT 'current' AS version, {SNAPSHOT_TS} AS cutoff_ts, * FROM loans
UNION ALL
SELECT 'previous', {utc_literal("2024-01-15")}, * FROM {snapshot_sql("loan_log", utc_literal("2024-01-15"))}
"""

SNAPSHOT_CATCH_UP = f"""
WITH later AS (SELECT * FROM loan_log WHERE __tx_commit_ts > {SNAPSHOT_TS})
SELECT * FROM loans
WHERE id NOT IN (SELECT id FROM later WHERE id IS NOT NULL)
  AND NOT EXISTS (SELECT 1 FROM later WHERE __m_op = 'T')
UNION ALL
SELECT * FROM {replay_sql("later")}
"""
