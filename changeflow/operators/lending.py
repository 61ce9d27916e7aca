"""Business rules for the lending database's users, loans and repayments."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    expr,
    lit,
    md5,
    row_number,
    sequence,
    timestamp_micros,
    unix_micros,
    when,
    zeroifnull,
)

from changeflow.functions.columns import quoted
from changeflow.functions.times import MICROS_PER_DAY, date_from_days
from changeflow.model import COMMIT_TS, DAY, ENVELOPE_SCHEMA, LOG_ORDER, OP
from changeflow.operators.history import join_as_of, build_snapshot_ranges
from changeflow.operators.replay import first_per_key
from changeflow.runtime import materialize

MONEY_TYPE = "decimal(20,2)"
AMOUNT_COLUMNS = ("total_amount", "paid_amount", "outstanding_amount")
# Minimum age of a loan before it accepts repayments.
REPAYMENT_DELAY = timedelta(hours=1)


def sum_money(amount: str | Column) -> Column:
    """Sum monetary amounts exactly, returning 0 if there are none."""
    return zeroifnull(F.sum(amount)).cast(MONEY_TYPE)


def is_eligible_borrower() -> Column:
    """Return whether a user is active and has logged in at least once."""
    return expr("is_active <=> true AND last_login IS NOT NULL")


def filter_due_loans(loans: DataFrame, now: datetime) -> DataFrame:
    """Return the loans old enough to accept repayments."""
    return loans.where(col("created_at") <= now - REPAYMENT_DELAY)


def compute_open_balances(loans: DataFrame, repayments: DataFrame) -> DataFrame:
    """Return the borrower, creation time and ``AMOUNT_COLUMNS`` of each loan not marked paid off."""
    return (
        loans.where("NOT is_paid_off")
        .join(_sum_repayments_by_loan(repayments), "id", "left")
        .selectExpr(
            "id AS loan_id",
            "user_id",
            "created_at",
            f"CAST(zeroifnull(amount) + zeroifnull(interest) AS {MONEY_TYPE}) AS total_amount",
            f"CAST(zeroifnull(paid) AS {MONEY_TYPE}) AS paid_amount",
        )
        .withColumn(
            "outstanding_amount", expr("total_amount - paid_amount").cast(MONEY_TYPE)
        )
    )


def aggregate_debt_by_borrower(balances: DataFrame, users: DataFrame) -> DataFrame:
    """Sum open balances per borrower, adding the username if the user still exists."""
    return (
        balances.where("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            count("*").alias("open_loans"),
            *(sum_money(name).alias(name) for name in AMOUNT_COLUMNS),
        )
        .join(users.selectExpr("id AS user_id", "username"), "user_id", "left")
        .select("user_id", "username", "open_loans", *AMOUNT_COLUMNS)
    )


def settle_loans(loans: DataFrame, repayments: DataFrame, now: datetime) -> DataFrame:
    """Mark open loans as paid off and ``newly_settled`` if repayments exactly equal the total owed."""
    should_settle = expr(
        "coalesce(NOT is_paid_off AND paid = amount + interest, false)"
    )
    updates = {
        "is_paid_off": col("is_paid_off") | should_settle,
        "updated_at": when(should_settle, now).otherwise(col("updated_at")),
        "newly_settled": should_settle,
    }
    return (
        loans.join(_sum_repayments_by_loan(repayments), "id", "left")
        .withColumns(updates)
        .drop("paid")
    )


def validate_loan_terms(loans: DataFrame) -> DataFrame:
    """Recompute each loan's interest and last due date, and flag whether the stored values match."""
    interest = expr("try_cast(amount * interest_rate * 0.01BD AS decimal(10,2))")
    last_due = date_from_days(expr("try_add(duration, unix_date(first_due_date))"))
    return loans.select(
        "id",
        interest.alias("expected_interest"),
        last_due.alias("expected_last_due_date"),
        coalesce(col("interest") == interest, lit(False)).alias("interest_ok"),
        coalesce(col("last_due_date") == last_due, lit(False)).alias("due_date_ok"),
    )


def summarize_portfolio(loans: DataFrame) -> DataFrame:
    """Return the loan count and total amount by paid-off flag."""
    return loans.groupBy("is_paid_off").agg(
        count("*").alias("loan_count"), sum_money("amount").alias("total_amount")
    )


def summarize_daily_portfolio(
    loan_log: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Summarize open loans per product at each daily cutoff from ``start`` to ``end``.

    Loans open over the same cutoff range are pre-aggregated before the range is exploded.
    """
    range_totals = (
        build_snapshot_ranges(loan_log, ["id"], start, end, DAY)
        .where("NOT is_paid_off")
        .groupBy("product_id", "first_cutoff", "last_cutoff")
        .agg(count("*").alias("loans"), F.sum("amount").alias("amount"))
    )
    cutoff_ts = timestamp_micros(
        unix_micros(lit(start)) + col("cutoff") * MICROS_PER_DAY
    )
    return (
        range_totals.withColumn(
            "cutoff", explode(sequence("first_cutoff", "last_cutoff"))
        )
        .groupBy(cutoff_ts.alias("cutoff_ts"), "product_id")
        .agg(
            F.sum("loans").alias("open_loans"), sum_money("amount").alias("open_amount")
        )
    )


def join_borrowers_at_origination(
    loan_log: DataFrame, user_log: DataFrame
) -> DataFrame:
    """Join each loan's first insert to the borrower's state at that time, and flag eligibility."""
    inserts = loan_log.where(f"{OP} = 'I' AND id IS NOT NULL")
    originations = first_per_key(inserts, ["id"], LOG_ORDER).selectExpr(
        "id AS loan_id", f"{COMMIT_TS} AS originated_ts", "user_id"
    )
    joined = join_as_of(
        materialize(originations, "originations"),
        user_log.selectExpr(*ENVELOPE_SCHEMA.names, "id", "is_active", "last_login"),
        key="id",
        foreign_key="user_id",
        time="originated_ts",
        name="borrower",
    )
    return joined.selectExpr(
        *originations.columns,
        "borrower IS NOT NULL AS user_found",
        "borrower.is_active",
        "borrower.last_login",
    ).withColumn("was_eligible", is_eligible_borrower())


def draw_sample(df: DataFrame, key: str, size: int, seed: int) -> DataFrame:
    """Return a pseudorandom sample of ``size`` rows, numbered by ``pick_no``.

    Rows are ranked by a hash of the seed and key, so the sample is deterministic across retries
    and file layouts.
    """
    order_by = [md5(concat_ws(":", lit(str(seed)), quoted(key))), quoted(key)]
    sample = df.orderBy(*order_by).limit(size)
    return sample.select(
        row_number().over(Window.orderBy(*order_by)).alias("pick_no"), "*"
    )


def _sum_repayments_by_loan(repayments: DataFrame) -> DataFrame:
    return repayments.groupBy(col("loan_id").alias("id")).agg(
        F.sum("amount").alias("paid")
    )
