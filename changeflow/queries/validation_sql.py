"""DuckDB SQL equivalents of the queries in ``validation``."""

from changeflow.queries.replay_sql import (
    SNAPSHOT_TS,
    LAST_MIDNIGHT,
    PAYLOAD_COLUMNS,
    differing_columns,
    snapshot_sql,
)

_SNAPSHOT_TABLES = {"user": "app_users", "loan": "loans", "repayment": "repayments"}


def _numeric_form(column: str) -> str:
    if column in ("username", "email", "password"):
        return f"length({column})"
    if column.endswith(("_at", "_date", "_login")):
        return f"floor(epoch({column}))"
    return column


def _column_totals(table: str, relation: str) -> str:
    """Build SQL for each column's counts and the sum of its numeric form, in hundredths."""
    return " UNION ALL ".join(
        f"""SELECT '{column}' AS column_name, count({column}) AS value_count, count(*) AS row_count,
            sum(CAST(CAST({_numeric_form(column)} AS DECIMAL(30,2)) * 100 AS HUGEINT)) AS cents
        FROM {relation}"""
        for column in PAYLOAD_COLUMNS[f"{table}_log"]
    )


def _round_half_even(alias: str, scale: int) -> str:
    """Build SQL for the average times ``10 ** scale``, rounded half to even using integer math."""
    numerator = f"(abs({alias}.cents) * {10**scale})"
    denominator = f"({alias}.value_count * 100)"
    rounds_up = f"2 * ({numerator} % {denominator}) + {numerator} // {denominator} % 2 > {denominator}"
    return f"sign({alias}.cents) * ({numerator} // {denominator} + CAST({rounds_up} AS INT))"


COLUMN_FINGERPRINT = " UNION ALL ".join(
    f"""SELECT '{snapshot_table}' AS table_name, column_name, value_count,
        cents / 100 / value_count AS average
    FROM ({_column_totals(table, snapshot_table)})"""
    for table, snapshot_table in _SNAPSHOT_TABLES.items()
)

_ACTIVE_TABLES = """
SELECT * FROM merge_registry WHERE is_active AND db_name = 'lending' AND schema_name = 'public'
"""
_MATCHED_SCALE = " ".join(
    f"WHEN {_round_half_even('s', scale)} = {_round_half_even('l', scale)} THEN {scale}"
    for scale in (4, 3, 2, 1, 0)
)
RECONCILE = " UNION ALL ".join(f"""(
    WITH replica AS {snapshot_sql(f"{table}_log", SNAPSHOT_TS)}
    SELECT table_name, column_name, s.cents / 100 / s.value_count AS source_avg,
           l.cents / 100 / l.value_count AS log_avg, CASE {_MATCHED_SCALE} END AS matched_scale,
           matched_scale IS NOT NULL OR s.value_count + l.value_count = 0 AS is_match,
           s.row_count AS source_rows, l.row_count AS log_rows
    FROM ({_column_totals(table, snapshot_table)}) s JOIN ({_column_totals(table, "replica")}) l USING (column_name)
    JOIN ({_ACTIVE_TABLES}) ON table_name = '{table}' AND list_contains(validate_cols, column_name)
    WHERE s.row_count > 0)""" for table, snapshot_table in _SNAPSHOT_TABLES.items())

_MAIN_ROWS = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS main_rows FROM "
    + snapshot_sql(
        f"{table}_log", f"(SELECT cutoff_ts FROM cutoffs WHERE table_name = '{table}')"
    )
    for table in _SNAPSHOT_TABLES
)
DAILY_MERGE_AND_VALIDATE = f"""
WITH cutoffs AS (
    SELECT table_name, greatest(last_cutoff_ts, {LAST_MIDNIGHT}) AS cutoff_ts FROM ({_ACTIVE_TABLES})),
failures AS (
    SELECT table_name, list_sort(list(column_name)) AS names
    FROM ({RECONCILE}) WHERE NOT is_match GROUP BY table_name)
SELECT table_name, cutoff_ts, main_rows, coalesce(names, []) AS mismatched_columns,
       NOT EXISTS (SELECT 1 FROM failures) AS run_ok
FROM cutoffs JOIN ({_MAIN_ROWS}) USING (table_name) LEFT JOIN failures USING (table_name)
"""

REPLICA_ROW_DIFF = f"""
SELECT coalesce(s.id, r.id) AS id,
       CASE WHEN r.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra' ELSE 'different' END
           AS issue,
       if(s.id = r.id, {differing_columns("s", "r", PAYLOAD_COLUMNS["loan_log"])}, []) AS differing_columns
FROM loans s FULL JOIN {snapshot_sql("loan_log", SNAPSHOT_TS)} r ON s.id = r.id
WHERE issue != 'different' OR len(differing_columns) > 0
"""

_USER_COLUMNS = """(SELECT * FROM catalog_columns
    WHERE table_type != 'VIEW' AND table_schema NOT IN ('pg_catalog', 'information_schema'))"""

TABLE_SPEC_DEFAULTS = f"""
SELECT table_catalog, table_schema, table_name,
       first(column_name ORDER BY ordinal_position, column_name)
           FILTER (NOT in_primary_key AND data_type = 'timestamp with time zone') AS partition_col,
       list(column_name ORDER BY ordinal_position, column_name) FILTER (in_primary_key)
           AS cluster_cols,
       coalesce(list(column_name ORDER BY ordinal_position, column_name)
           FILTER (NOT in_primary_key), [])[1:3] AS validate_cols,
       NOT bool_or(in_primary_key) AS is_keyless
FROM {_USER_COLUMNS} GROUP BY table_catalog, table_schema, table_name
"""

REGISTRY_AUDIT = f"""
WITH known AS (
    SELECT table_catalog AS db_name, table_schema AS schema_name, table_name,
           list(column_name) AS names, bool_or(in_primary_key) AS has_key
    FROM {_USER_COLUMNS} GROUP BY ALL),
matched AS (
    SELECT * FROM merge_registry FULL JOIN known USING (db_name, schema_name, table_name)),
named AS (
    SELECT *, unnest(list_concat([partition_col], cluster_cols, validate_cols)) AS name
    FROM matched)
SELECT db_name, schema_name, table_name,
       CASE WHEN id IS NULL THEN 'unregistered' WHEN names IS NULL THEN 'missing_table'
            ELSE 'no_key' END AS issue,
       CAST([] AS VARCHAR[]) AS column_names
FROM matched WHERE id IS NULL OR (is_active AND has_key IS NOT TRUE)
UNION ALL
SELECT db_name, schema_name, table_name, 'unknown_columns', list_sort(list(DISTINCT name))
FROM named WHERE is_active AND NOT list_contains(names, name) GROUP BY ALL
"""
