"""Tests for value-level logic: source text and sheet cell parsing, slugs and loan arithmetic."""

from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col
from pyspark.sql.types import DataType
from changeflow.functions.pg_types import parse_text, stored_type
from changeflow.operators import lending
from changeflow.operators.hierarchy import (
    explode_paths,
    resolve_path_names,
    compute_subtree_sizes,
)
from changeflow.operators.sheets import cell_value
from changeflow.queries.tables import LOAN_DDL, REPAYMENT_DDL
from tests.support import create_df, timestamp_at_hour, to_sorted_tuples

SOURCE_TEXTS = {
    "boolean": {"t": True, "f": False, "yes": None},
    "bigint": {"-7": -7, "1.5": None, " 1": None, "9223372036854775808": None},
    "double precision": {
        "1e3": 1000,
        "-Infinity": float("-inf"),
        "1d": None,
        "1e999": None,
    },
    "numeric(4,2)": {"-1.005": Decimal("-1.01"), "100": None, "NaN": None},
    "date": {"2024-02-29": date(2024, 2, 29), "2023-02-29": None, "2024": None},
    "timestamp with time zone": {
        "2024-01-01 00:00:00.123+05:30": datetime(
            2023, 12, 31, 18, 30, 0, 123_000, UTC
        ),
        "2024-01-01 00:00:00": None,
        "infinity": None,
    },
    "numeric(50,2)": {"1.50": "1.50"},
}
SHEET_CELLS = {
    "bigint": {" +12 ": 12, "1.5": None, " ": None, "１": None, "1\n": None},
    "date": {"45658": date(2025, 1, 1), "0": date(1899, 12, 30), "2958466": None},
    "double": {"-.5e1": -5, "12,50": None, "NaN": None, "1e999": None},
    "string": {" a\n": " a\n", "": None},
}


@pytest.mark.parametrize("dtype", SOURCE_TEXTS)
def test_source_text_is_parsed_strictly(spark, dtype):
    text_df = create_df(spark, [(text,) for text in SOURCE_TEXTS[dtype]], "text string")
    parsed_df = text_df.withColumn("value", parse_text(col("text"), stored_type(dtype)))
    assert dict(to_sorted_tuples(parsed_df)) == SOURCE_TEXTS[dtype]


@pytest.mark.parametrize("ddl", SHEET_CELLS)
def test_sheet_cells_are_parsed_strictly(spark, ddl):
    rows = [(cell, [cell]) for cell in SHEET_CELLS[ddl]]
    sheet_df = create_df(spark, rows, "cell string, cells array<string>")
    parsed_df = sheet_df.select(
        "cell", cell_value(0, DataType.fromDDL(ddl)).alias("value")
    )
    assert dict(to_sorted_tuples(parsed_df)) == SHEET_CELLS[ddl]


def test_paths_handle_missing_repeated_and_malformed_ancestors(spark):
    rows = [
        (1, "/", "Root"),
        (2, "/1/", None),
        (3, "/1/2/1/", "Loop"),
        (4, "//9//3/", "Lost"),
    ]
    folders_df = create_df(spark, rows, "id bigint, location string, name string")
    segments_df = explode_paths(folders_df.where("id IN (1, 4)"))
    assert to_sorted_tuples(segments_df) == [
        (1, 1, None),
        (4, 1, 9),
        (4, 2, None),
        (4, 3, 3),
    ]
    assert dict(to_sorted_tuples(resolve_path_names(folders_df))) == {
        1: None,
        2: ["Root", None],
        3: ["Root", None, "Root", "Loop"],
        4: [None, None, "Loop", "Lost"],
    }
    expected_sizes = [(1, 2, 2, 1), (2, 1, 0, 2), (3, 1, 1, 1), (4, 0, 0, 0)]
    assert to_sorted_tuples(compute_subtree_sizes(folders_df)) == expected_sizes


def test_loan_settlement_requires_exact_repayment_and_is_idempotent(spark):
    unpaid_loan = {
        "amount": Decimal(10),
        "interest": Decimal("0.10"),
        "is_paid_off": False,
    }
    zero_balance_loan = unpaid_loan | {
        "id": 4,
        "amount": Decimal(0),
        "interest": Decimal(0),
    }
    loans_df = create_df(
        spark,
        [*(unpaid_loan | {"id": loan_id} for loan_id in (1, 2, 3)), zero_balance_loan],
        LOAN_DDL,
    )
    repayments = [(1, "5.05"), (1, "5.05"), (2, "10.11"), (3, "10.09")]
    repayments_df = create_df(
        spark,
        [
            {"loan_id": loan_id, "amount": Decimal(amount)}
            for loan_id, amount in repayments
        ],
        REPAYMENT_DDL,
    )
    settled_df = lending.settle_loans(loans_df, repayments_df, timestamp_at_hour(7))
    assert to_sorted_tuples(settled_df.where("is_paid_off"), "id", "updated_at") == [
        (1, timestamp_at_hour(7))
    ]
    rerun_df = lending.settle_loans(
        settled_df.drop("newly_settled"), repayments_df, timestamp_at_hour(8)
    )
    assert rerun_df.where("newly_settled").isEmpty()


def test_loan_terms_round_half_away_from_zero_and_handle_overflow(spark):
    base_loan = {"first_due_date": date(2024, 1, 1), "amount": Decimal("-0.50")}
    rows = [
        base_loan
        | {"id": 1, "interest_rate": 5, "interest": Decimal("-0.03"), "duration": 60},
        base_loan | {"id": 2, "interest_rate": 2**63 - 1, "duration": 2**63 - 1},
    ]
    assert to_sorted_tuples(
        lending.validate_loan_terms(create_df(spark, rows, LOAN_DDL))
    ) == [
        (1, Decimal("-0.03"), date(2024, 3, 1), True, False),
        (2, None, None, False, False),
    ]
