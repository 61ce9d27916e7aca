"""DuckDB reference SQL for the final results of the ``streams`` queries."""

from changeflow.queries.lines_sql import TABLE_ROUTING
from changeflow.queries.replay_sql import deduplicate_changes, union_per_log, replay_sql

STREAM_MERGE = f"SELECT * FROM {replay_sql('loan_log')}"

STREAM_LOAN_BALANCES = f"""
SELECT l.id AS loan_id,
       CAST(coalesce(l.amount, 0) + coalesce(l.interest, 0) AS DECIMAL(20,2)) AS total_amount,
       CAST(coalesce(sum(r.amount), 0) AS DECIMAL(20,2)) AS paid_amount,
       CAST(total_amount - paid_amount AS DECIMAL(20,2)) AS outstanding_amount
FROM {replay_sql("loan_log")} l LEFT JOIN {replay_sql("repayment_log")} r ON r.loan_id = l.id
WHERE NOT l.is_paid_off GROUP BY l.id, l.amount, l.interest
"""

STREAM_REPLAY_DEDUP = union_per_log(lambda log: f"""
SELECT __tx_lsn, __m_ord, __m_op, __tx_commit_ts, __tx_id, id, updated_at FROM {deduplicate_changes(log)}
""")

STREAM_IDLE_GAPS = """
SELECT source, lag(send_time) OVER (PARTITION BY source ORDER BY send_time) AS silent_from,
       send_time AS silent_until,
       (epoch_us(silent_until) - epoch_us(silent_from)) / 1e6 AS gap_seconds
FROM wal_frames QUALIFY gap_seconds > 60
"""

STREAM_FILE_SILENCES = f"""
WITH arrivals AS (
    SELECT split_part(table_fqn, '.', 1) AS db_name, arrived_at, count(DISTINCT file_name) AS files
    FROM change_lines JOIN ({TABLE_ROUTING}) USING (file_name) WHERE is_routable GROUP BY ALL)
SELECT db_name, lag(arrived_at) OVER (PARTITION BY db_name ORDER BY arrived_at) AS silent_from,
       arrived_at AS silent_until, files AS files_after
FROM arrivals QUALIFY epoch_us(silent_until) - epoch_us(silent_from) > 600000000
"""

STREAM_SILENCE_WARNINGS = r"""
WITH seen AS (
    SELECT 'frames' AS feed, source, send_time AS last_seen, 60 AS step FROM wal_frames
    UNION
    SELECT 'files', split_part(file_name[43:], '.', 1), arrived_at, 600 FROM change_lines
    WHERE regexp_full_match(file_name, '\d{20}-\d{20}-[^.]+\.[^.]+\.[^.]+\.json')
), silences AS (
    SELECT *, least(lead(last_seen) OVER (PARTITION BY feed, source ORDER BY last_seen),
                    TIMESTAMPTZ '2024-02-02 00:00:00+00') AS ended
    FROM seen
)
SELECT feed, source, last_seen + to_seconds(silent_seconds) AS warned_at, last_seen, silent_seconds
FROM (
    SELECT *, unnest(range(step, epoch(ended - last_seen)::BIGINT + step, step)) AS silent_seconds
    FROM silences
)
WHERE warned_at < ended
"""
