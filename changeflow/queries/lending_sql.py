"""DuckDB reference SQL for the ``lending`` queries."""

from changeflow.queries.replay_sql import (
    SNAPSHOT_TS,
    LOG_ORDER,
    utc_literal,
    snapshot_sql,
)

ELIGIBLE_USERS = """
SELECT id, username, last_login FROM app_users WHERE is_active AND last_login IS NOT NULL
"""

RANDOM_K_SAMPLE = """
SELECT CAST(row_number() OVER (ORDER BY md5('42:' || id), id) AS INT) AS pick_no, id, username
FROM app_users WHERE is_active QUALIFY pick_no <= 5
"""

KEYED_UPDATE = f"""
WITH listed AS (
    SELECT id, bool_or(is_active) AS logs_in, bool_or(NOT is_active) AS closes
    FROM user_log WHERE __m_op = 'U' AND __tx_commit_ts > {SNAPSHOT_TS} GROUP BY id)
SELECT u.* REPLACE (
    if(logs_in OR closes, {utc_literal("2024-02-05")}, updated_at) AS updated_at,
    if(logs_in, {utc_literal("2024-02-05")}, last_login) AS last_login,
    if(closes, false, is_active) AS is_active)
FROM app_users u LEFT JOIN listed USING (id)
"""

_PAID_PER_LOAN = "(SELECT loan_id AS id, sum(amount) AS paid FROM {} GROUP BY loan_id)"

LOAN_OUTSTANDING = f"""
SELECT id AS loan_id, CAST(amount + interest AS DECIMAL(20,2)) AS total_amount,
       CAST(coalesce(paid, 0) AS DECIMAL(20,2)) AS paid_amount,
       CAST(total_amount - paid_amount AS DECIMAL(20,2)) AS outstanding_amount
FROM loans LEFT JOIN {_PAID_PER_LOAN.format("repayments")} USING (id)
WHERE NOT is_paid_off AND created_at <= {utc_literal("2024-02-01 06:00:00")}
"""

LOAN_SETTLE = f"""
SELECT * REPLACE (is_paid_off OR newly_settled AS is_paid_off,
                  if(newly_settled, {SNAPSHOT_TS}, updated_at) AS updated_at)
FROM (SELECT loans.*, coalesce(NOT is_paid_off AND paid = amount + interest, false) AS newly_settled
      FROM loans LEFT JOIN {_PAID_PER_LOAN.format("repayments")} USING (id))
"""

LOAN_TERMS = """
SELECT id,
       TRY_CAST(round(CAST(amount AS DECIMAL(34,2)) * interest_rate * 0.01, 2) AS DECIMAL(10,2))
           AS expected_interest,
       CASE WHEN duration BETWEEN DATE '0001-01-01' - first_due_date
                              AND DATE '9999-12-31' - first_due_date
            THEN first_due_date + CAST(duration AS INT) END AS expected_last_due_date,
       coalesce(interest = expected_interest, false) AS interest_ok,
       coalesce(last_due_date = expected_last_due_date, false) AS due_date_ok
FROM loans
"""

PORTFOLIO_AS_OF = f"""
SELECT is_paid_off, count(*) AS loan_count,
       CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS total_amount
FROM {snapshot_sql("loan_log", utc_literal("2024-01-17"))} GROUP BY is_paid_off
"""

PORTFOLIO_DAILY = " UNION ALL ".join(
    f"""
    SELECT {cutoff} AS cutoff_ts, product_id, count(*) AS open_loans,
           CAST(coalesce(sum(amount), 0) AS DECIMAL(20,2)) AS open_amount
    FROM {snapshot_sql("loan_log", cutoff)} WHERE NOT is_paid_off GROUP BY product_id
    """
    for cutoff in (
        f"{utc_literal('2024-01-02')} + INTERVAL {24 * day} HOUR" for day in range(35)
    )
)

OUTSTANDING_AS_OF = f"""
SELECT l.user_id, any_value(u.username) AS username, count(*) AS open_loans,
       CAST(sum(coalesce(l.amount, 0) + coalesce(l.interest, 0)) AS DECIMAL(20,2)) AS total_amount,
       CAST(coalesce(sum(paid), 0) AS DECIMAL(20,2)) AS paid_amount,
       CAST(total_amount - paid_amount AS DECIMAL(20,2)) AS outstanding_amount
FROM {snapshot_sql("loan_log", utc_literal("2024-01-25"))} l
LEFT JOIN {_PAID_PER_LOAN.format(snapshot_sql("repayment_log", utc_literal("2024-01-25")))} p ON p.id = l.id
LEFT JOIN {snapshot_sql("user_log", utc_literal("2024-01-25"))} u ON u.id = l.user_id
WHERE NOT l.is_paid_off AND l.created_at <= {utc_literal("2024-01-24 23:00:00")} AND l.user_id IS NOT NULL
GROUP BY l.user_id
"""

BORROWER_AT_ORIGINATION = f"""
WITH originations AS (
    SELECT id AS loan_id, __tx_commit_ts AS originated_ts, user_id
    FROM loan_log WHERE __m_op = 'I' AND id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY {LOG_ORDER}) = 1),
changes AS (
    SELECT id AS user_id, * FROM user_log WHERE __m_op != 'T'
    UNION ALL
    SELECT unnest((SELECT list(DISTINCT id) FROM user_log)), * FROM user_log WHERE __m_op = 'T'),
versions AS (
    SELECT * FROM changes QUALIFY row_number() OVER (
        PARTITION BY user_id, __tx_commit_ts ORDER BY ({LOG_ORDER}) DESC) = 1)
SELECT o.*, coalesce(__m_op IN ('I', 'U'), false) AS user_found,
       if(user_found, v.is_active, NULL) AS is_active,
       if(user_found, v.last_login, NULL) AS last_login,
       coalesce(user_found AND v.is_active AND v.last_login IS NOT NULL, false) AS was_eligible
FROM originations o
ASOF LEFT JOIN versions v ON v.user_id = o.user_id AND v.__tx_commit_ts <= o.originated_ts
"""
