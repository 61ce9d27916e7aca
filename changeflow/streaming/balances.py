"""Incrementally maintain open loan balances from the loan and repayment change streams."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from changeflow.model import LOG_ORDER, DeliveryId
from changeflow.operators.lending import compute_open_balances
from changeflow.operators.merge import replace_rows_by_key
from changeflow.runtime import run_in_parallel, materialize, union_all
from changeflow.sources.table import Layout, Table
from changeflow.streaming.live_table import LiveTable
from changeflow.streaming.runner import start_batches

# Changes mostly affect recent rows, so a batch rewrites only a few creation-date partitions.
_LIVE_LAYOUT = Layout("created_at", ["id"])
_BALANCES_LAYOUT = Layout("created_at", ["loan_id"], key_columns=["loan_id"])
_PAID_LAYOUT = Layout(key_columns=["loan_id"])
_REQUIRED_COLUMNS = {
    "loan": ("id", "created_at", "user_id", "amount", "interest", "is_paid_off"),
    "repayment": ("id", "created_at", "loan_id", "amount"),
}


def start_balances(
    loan_changes: DataFrame,
    repayment_changes: DataFrame,
    balances: Table,
    checkpoint_dir: str,
    interval: timedelta | None = None,
) -> StreamingQuery:
    """Publish open balances after each micro-batch, regardless of change order or interleaving.

    Both streams are applied to live tables under ``checkpoint_dir``. A third table there holds
    repayment totals per loan. It is updated from the delta between live rows before and after each
    batch rather than from raw changes, so corrected amounts are retracted and duplicates count
    once. Unless a table was truncated, a batch reads and rewrites only files containing its keys.
    """
    spark = loan_changes.sparkSession
    streams = {"loan": loan_changes, "repayment": repayment_changes}
    live_tables = {
        name: LiveTable(Table(spark, f"{checkpoint_dir}/{name}"), ["id"], _LIVE_LAYOUT)
        for name in streams
    }
    paid_totals = Table(spark, f"{checkpoint_dir}/paid")

    def process_batch(batch_df: DataFrame, delivery: DeliveryId) -> None:
        if balances.has(delivery):
            return
        changes = {
            name: batch_df.where(f"{name} IS NOT NULL").select(f"{name}.*")
            for name in live_tables
        }
        run_in_parallel(
            spark,
            lambda name: live_tables[name].apply(changes[name], delivery),
            live_tables,
        )
        loans = live_tables["loan"]
        repayments = live_tables["repayment"]
        if balances.current() is None or any(
            table.was_reset() for table in live_tables.values()
        ):
            paid_totals.replace(_sum_by_loan(repayments.read()), _PAID_LAYOUT, delivery)
            balances.replace(
                compute_open_balances(loans.read(), paid_totals.read()),
                _BALANCES_LAYOUT,
                delivery,
            )
            return
        repayment_ids_df = materialize(
            changes["repayment"].select("id").distinct(), "changed-repayments"
        )
        retractions_df = repayments.read_previous(repayment_ids_df).withColumn(
            "amount", -col("amount")
        )
        deltas_df = materialize(
            _sum_by_loan(repayments.read(repayment_ids_df), retractions_df),
            "paid-shifts",
        )
        paid_totals.update(
            deltas_df.select("loan_id"),
            lambda df: _sum_by_loan(df, deltas_df),
            delivery,
        )

        affected_loans_df = (
            changes["loan"]
            .selectExpr("id AS loan_id")
            .union(deltas_df.select("loan_id"))
        )
        affected_loans_df = materialize(affected_loans_df.distinct(), "concerned-loans")
        updated_df = compute_open_balances(
            loans.read(affected_loans_df.toDF("id")),
            paid_totals.read_keys(affected_loans_df),
        )
        balances.update(
            affected_loans_df,
            lambda df: replace_rows_by_key(df, affected_loans_df, updated_df),
            delivery,
        )

    combined_df = union_all(
        stream.selectExpr(
            f"struct({', '.join([*LOG_ORDER, *_REQUIRED_COLUMNS[name]])}) AS {name}"
        )
        for name, stream in streams.items()
    )
    return start_batches(combined_df, checkpoint_dir, process_batch, interval)


def _sum_by_loan(*dfs: DataFrame) -> DataFrame:
    amounts_df = union_all(df.select("loan_id", "amount") for df in dfs).dropna(
        subset="loan_id"
    )
    return amounts_df.groupBy("loan_id").agg(
        F.sum("amount").cast("decimal(28,2)").alias("amount")
    )
