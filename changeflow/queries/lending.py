"""Business queries about users, loans and repayments."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from changeflow.model import COMMIT_TS, OP
from changeflow.operators import lending
from changeflow.operators.merge import update_rows_by_key
from changeflow.operators.payoff import score_payoff
from changeflow.operators.replay import rebuild_snapshot
from changeflow.queries.tables import (
    SNAPSHOT_TS,
    PRIMARY_KEY,
    create_scratch_table,
    read,
    read_logs,
    parse_utc,
)
from changeflow.sources.table import Layout


def eligible_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users eligible for a loan: those who are active and have logged in at least once."""
    users = read(spark, data_dir, "app_users")
    return users.where(lending.is_eligible_borrower()).select(
        "id", "username", "last_login"
    )


def random_k_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample five active users at random, using a fixed seed for reproducibility."""
    users = (
        read(spark, data_dir, "app_users").where("is_active").select("id", "username")
    )
    return lending.draw_sample(users, "id", size=5, seed=42)


def keyed_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update users by key to record the logins and deactivations since the snapshot."""
    now = parse_utc("2024-02-05")
    log = read(spark, data_dir, "user_log")
    updates = log.where((col(OP) == "U") & (col(COMMIT_TS) > SNAPSHOT_TS))
    logins = updates.where("is_active")
    deactivations = updates.where("NOT is_active")
    users = read(spark, data_dir, "app_users")
    users = update_rows_by_key(
        users, logins.select("id"), {"last_login": now, "updated_at": now}
    )
    users = update_rows_by_key(
        users, deactivations.select("id"), {"is_active": False, "updated_at": now}
    )
    return _write_and_read_back(users, "user")


def loan_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the outstanding balance of each open loan that is at least an hour old."""
    loans = lending.filter_due_loans(read(spark, data_dir, "loans"), SNAPSHOT_TS)
    balances = lending.compute_open_balances(loans, read(spark, data_dir, "repayments"))
    return balances.select("loan_id", *lending.AMOUNT_COLUMNS)


def loan_settle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all loans, marking as paid off those whose repayments equal principal plus interest."""
    repayments = read(spark, data_dir, "repayments")
    return _write_and_read_back(
        lending.settle_loans(read(spark, data_dir, "loans"), repayments, SNAPSHOT_TS),
        "loan",
    )


def loan_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each loan's stored interest and last due date against recomputed values."""
    return lending.validate_loan_terms(read(spark, data_dir, "loans"))


def loan_payoff_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict payoff probability for loans created since 2024-01-18, training on earlier loans."""
    loans = read(spark, data_dir, "loans")
    is_training = col("created_at") < parse_utc("2024-01-18")
    return score_payoff(
        loans.where(is_training), loans.where(~is_training).drop("is_paid_off")
    )


def portfolio_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute loan counts and total amounts as of 2024-01-17 from the change log."""
    return lending.summarize_portfolio(
        rebuild_snapshot(
            read(spark, data_dir, "loan_log"), PRIMARY_KEY, parse_utc("2024-01-17")
        )
    )


def portfolio_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize open loans by product as of each midnight."""
    log = read(spark, data_dir, "loan_log")
    return lending.summarize_daily_portfolio(
        log, parse_utc("2024-01-02"), parse_utc("2024-02-05")
    )


def outstanding_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each borrower's outstanding debt as of 2024-01-25 from the three change logs."""
    as_of = parse_utc("2024-01-25")
    snapshots = {
        name: rebuild_snapshot(log, PRIMARY_KEY, as_of)
        for name, log in read_logs(spark, data_dir).items()
    }
    loans = lending.filter_due_loans(snapshots["loan_log"], as_of)
    balances = lending.compute_open_balances(loans, snapshots["repayment_log"])
    return lending.aggregate_debt_by_borrower(balances, snapshots["user_log"])


def borrower_at_origination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each new loan to its borrower as of origination and flag the borrower's eligibility."""
    user_log = read(spark, data_dir, "user_log")
    return lending.join_borrowers_at_origination(
        read(spark, data_dir, "loan_log"), user_log
    )


def _write_and_read_back(df: DataFrame, label: str) -> DataFrame:
    table = create_scratch_table(df.sparkSession, label)
    return table.read(table.replace(df, Layout(cluster_columns=PRIMARY_KEY)))
