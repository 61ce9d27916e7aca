"""DuckDB reference SQL for the ``logs`` queries."""

from changeflow.queries.replay_sql import (
    COMMIT_DATE,
    ENVELOPE,
    LOG_ORDER,
    PAYLOAD_COLUMNS,
    POSITION,
    filter_after_last_truncate,
    utc_literal,
    differing_columns,
    deduplicate_changes,
    latest_per_key,
    union_per_log,
    snapshot_sql,
)

LOG_TABLE_APPEND = f"SELECT *, {COMMIT_DATE} AS __tx_commit_date FROM loan_log"

CUTOFF_SLICE = f"""
SELECT __m_op, __tx_commit_ts, * EXCLUDE ({ENVELOPE}) FROM loan_log
WHERE __m_op IN ('I', 'U', 'D')
  AND __tx_commit_ts > {utc_literal("2024-01-22")} AND __tx_commit_ts <= {utc_literal("2024-01-25")}
"""

CHANGE_PAYLOAD = f"""
SELECT __m_op, __tx_commit_ts, * EXCLUDE ({ENVELOPE}) FROM repayment_log
WHERE __m_op IN ('I', 'U', 'D')
"""

TRUNCATE_BARRIER = union_per_log(
    lambda log: f"SELECT {POSITION}, id FROM {filter_after_last_truncate(log)}"
)

LATEST_CHANGE_PER_KEY = f"SELECT * FROM {latest_per_key('user_log', 'id')}"

SNAPSHOT_AS_OF = (
    f"SELECT * FROM {snapshot_sql('repayment_log', utc_literal('2024-01-24'))}"
)

ORDERED_REPLAY = (
    f"SELECT row_number() OVER (ORDER BY {LOG_ORDER}) AS replay_no, * FROM loan_log"
)

LOG_COMPACTION = f"""
WITH changes AS {deduplicate_changes("loan_log")},
     old AS (SELECT * FROM changes WHERE __tx_commit_ts <= {utc_literal("2024-01-22")})
SELECT * FROM {latest_per_key(filter_after_last_truncate("old"), "id")} WHERE __m_op IN ('I', 'U')
UNION ALL
SELECT * FROM changes WHERE __tx_commit_ts > {utc_literal("2024-01-22")}
"""

ROW_VERSION_HISTORY = f"""
WITH ended AS (
    SELECT *, least(
        lead(__tx_commit_ts) OVER (PARTITION BY id ORDER BY {POSITION}),
        min(__tx_commit_ts) FILTER (__m_op = 'T') OVER (
            ORDER BY {POSITION} ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)) AS valid_to
    FROM {deduplicate_changes("loan_log")})
SELECT * EXCLUDE ({ENVELOPE}, valid_to),
       row_number() OVER (PARTITION BY id ORDER BY {POSITION}) AS version_no,
       __tx_commit_ts AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM ended WHERE __m_op IN ('I', 'U') AND id IS NOT NULL
"""

UPDATE_COLUMN_DIFF = f"""
WITH changes AS {deduplicate_changes("loan_log")}
SELECT u.__tx_lsn, u.__m_ord, b.id AS old_id, u.id AS new_id,
       CASE WHEN b.__m_op = 'B' THEN {differing_columns("b", "u", PAYLOAD_COLUMNS["loan_log"])} END
           AS changed_columns
FROM changes u
LEFT JOIN changes b ON b.__m_op = 'B' AND b.__tx_lsn = u.__tx_lsn AND b.__m_ord = u.__m_ord
WHERE u.__m_op = 'U'
"""

KEY_CHANGE_LINEAGE = f"""
WITH RECURSIVE changes AS {deduplicate_changes("loan_log")},
renumberings AS (
    SELECT u.__tx_lsn, u.__m_ord, b.id AS old_id, u.id AS new_id,
           row_number() OVER (ORDER BY u.__tx_commit_ts, u.__tx_lsn, u.__m_ord) AS n
    FROM changes u JOIN changes b USING (__tx_lsn, __m_ord)
    WHERE u.__m_op = 'U' AND b.__m_op = 'B' AND b.id != u.id),
successors AS (
    SELECT r.n, min(s.n) AS next, arg_min(s.new_id, s.n) AS next_id
    FROM renumberings r JOIN renumberings s ON s.old_id = r.new_id AND s.n > r.n GROUP BY r.n),
walks AS (
    SELECT n, n AS reached, new_id AS id, 1 AS hops FROM renumberings
    UNION ALL
    SELECT w.n, s.next, s.next_id, w.hops + 1 FROM walks w JOIN successors s ON s.n = w.reached)
SELECT __tx_lsn, __m_ord, old_id, new_id, arg_max(id, hops) AS final_id, max(hops) AS hops
FROM renumberings JOIN walks USING (n) GROUP BY ALL
"""

LOST_CHANGE_AUDIT = union_per_log(lambda log: f"""
WITH changes AS (
    SELECT {POSITION}, id, struct_pack({", ".join(PAYLOAD_COLUMNS[log])}) AS image,
           count_if(__m_op = 'T') OVER (ORDER BY {POSITION}) AS truncates
    FROM {deduplicate_changes(log)}),
checked AS (
    SELECT *, coalesce(lag(__m_op) OVER of_row IN ('I', 'U'), false) AS is_live,
           lag(image) OVER of_row AS live_image
    FROM changes WHERE __m_op != 'T' AND id IS NOT NULL
    WINDOW of_row AS (PARTITION BY id, truncates ORDER BY {POSITION}))
SELECT __tx_lsn, __m_ord, __m_op, id,
       CASE WHEN __m_op IN ('I', 'U') THEN if(is_live, 'already_present', NULL)
            WHEN NOT is_live THEN 'missing_row'
            WHEN image IS DISTINCT FROM live_image THEN 'stale_image' END AS problem
FROM checked WHERE problem IS NOT NULL
""")

LATE_CHANGE_AUDIT = union_per_log(lambda log: f"""
WITH dated AS (
    SELECT *, (epoch_us(__tx_commit_ts) + 86399999999) // 86400000000 * 86400000000 AS cutoff_us
    FROM {deduplicate_changes(log)})
SELECT __tx_lsn, __m_ord, __m_op, id, __m_send_ts,
       make_timestamp(cutoff_us) AT TIME ZONE 'UTC' AS cutoff_ts,
       CAST(ceil((epoch_us(__m_send_ts) - cutoff_us - 25200000000) / 86400e6) AS INT)
           AS lookback_days
FROM dated WHERE lookback_days > 0
""")

ORPHANS_AS_OF = f"""
WITH users AS {snapshot_sql("user_log", utc_literal("2024-01-28"))},
     live_loans AS {snapshot_sql("loan_log", utc_literal("2024-01-28"))},
     payments AS {snapshot_sql("repayment_log", utc_literal("2024-01-28"))}
SELECT 'loan' AS child_table, id, user_id AS missing_id FROM live_loans
WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users)
UNION ALL
SELECT 'repayment', id, loan_id FROM payments
WHERE loan_id IS NOT NULL AND loan_id NOT IN (SELECT id FROM live_loans)
"""

TRANSACTION_SUMMARY = f"""
SELECT __tx_lsn, min(__tx_commit_ts) AS commit_ts, list_sort(list(DISTINCT log_name)) AS log_names,
       count(*) FILTER (__m_op = 'I') AS inserts, count(*) FILTER (__m_op = 'U') AS updates,
       count(*) FILTER (__m_op = 'D') AS deletes, count(*) FILTER (__m_op = 'T') AS truncates,
       max(__m_send_ts) AS delivered_ts
FROM ({union_per_log(lambda log: f"SELECT {LOG_ORDER} FROM {deduplicate_changes(log)}")})
GROUP BY __tx_lsn
"""

_FREQUENT_KEYS = """
SELECT '{log}' AS log_name, {key} AS key_value, count(*) AS estimated_rows,
       (SELECT count({key}) FROM {log}) AS log_rows
FROM {log} WHERE {key} IS NOT NULL GROUP BY {key}
HAVING count(*) * 100 >= (SELECT count({key}) FROM {log})
"""
HOT_KEYS = "UNION ALL".join(
    _FREQUENT_KEYS.format(log=log, key=key)
    for log, key in (
        ("user_log", "id"),
        ("loan_log", "user_id"),
        ("repayment_log", "loan_id"),
    )
)
