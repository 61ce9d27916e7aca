"""Test batch job reports and persisted state after failures and reruns."""

from decimal import Decimal

import pytest

from changeflow.model import (
    READ_AT,
    TableName,
    UnknownTable,
)
from changeflow.operators.history import build_row_versions
from changeflow.operators.replay import compact_log, rebuild_snapshot
from changeflow.operators.sheets import CellRange
from changeflow.operators.validation import compute_column_totals, compare_totals
from changeflow.plans.registry import TableSpec
from changeflow.plans.sheet_loading import load_sheets
from changeflow.plans.validating import (
    DEFAULT_SETTLING_TIME,
    ValidationFailed,
    require_match,
    validate_logs,
)
from tests.support import (
    make_change,
    create_df,
    timestamp_at_hour,
    create_change_log_df,
    to_sorted_tuples,
)

ROW_SCHEMA = "id bigint, value string"
CHANGES = [
    *(make_change("I", 1, id=1, value="a"), make_change("I", 2, id=2, value="b")),
    *(
        make_change("I", 3, id=3, value="c"),
        make_change("U", 30, id=1, value="changed"),
    ),
    *(
        make_change("D", 31, id=2),
        make_change("U", 32, id=3, value="c"),
        make_change("I", 33, id=4, value="d"),
    ),
]


def make_table_spec(table: str, keys=("id",), **settings) -> TableSpec:
    return TableSpec(TableName("db", "public", table), keys, **settings)


def make_table_lookup(**tables):
    return {f"db.public.{name}": df for name, df in tables.items()}.get


def test_validation_skips_empty_sources_and_treats_missing_log_as_empty(spark):
    specs = [
        make_table_spec(name, validate_columns=["id"])
        for name in ("empty", "unlogged", "uncopied")
    ]
    read_source = make_table_lookup(
        empty=create_df(spark, [], ROW_SCHEMA),
        unlogged=create_df(spark, [(1, "a")], ROW_SCHEMA),
    )
    read_log = make_table_lookup(empty=create_change_log_df(spark, CHANGES))
    report_df = validate_logs(
        spark, specs[:2], read_source, read_log, timestamp_at_hour(9)
    )
    assert to_sorted_tuples(report_df, "table_name", "is_match", "log_rows") == [
        ("unlogged", False, 0)
    ]
    with pytest.raises(UnknownTable, match="uncopied"):
        validate_logs(spark, specs, read_source, read_log, timestamp_at_hour(9))


def test_validation_uses_live_source_read_time_and_data_types(spark):
    data_types = {
        "document": "jsonb",
        "clock": "time without time zone",
        "ratio": "double precision",
    }
    ddl = "id bigint, document string, clock string, ratio double"
    source_row = (
        1,
        '{"a": 1.50, "b": 2}',
        "01:02:03",
        float("nan"),
        timestamp_at_hour(5),
    )
    read_source = make_table_lookup(
        t=create_df(spark, [source_row], f"{ddl}, {READ_AT} timestamp")
    )
    log_payload = {"id": 1, "document": '{"a":1.5,"b":2}', "clock": "23:59:59"}
    log_df = create_change_log_df(
        spark, [make_change("I", 5, **log_payload), make_change("D", 6, id=1)], ddl
    )
    wait_calls = []

    def read_log(_: str):
        assert wait_calls == [timestamp_at_hour(5) + DEFAULT_SETTLING_TIME]
        return log_df

    specs = [
        make_table_spec("t", validate_columns=list(data_types), data_types=data_types)
    ]
    report_df = validate_logs(
        spark, specs, read_source, read_log, wait_until=wait_calls.append
    ).cache()
    assert to_sorted_tuples(
        report_df, "column_name", "as_of", "source_avg", "log_avg", "is_match"
    ) == [
        ("clock", timestamp_at_hour(5), 6, 141, False),
        ("document", timestamp_at_hour(5), 15, 15, True),
        ("ratio", timestamp_at_hour(5), None, None, True),
    ]
    with pytest.raises(ValidationFailed, match="2 column"):
        require_match(report_df)


def test_averages_match_at_highest_scale_with_equal_rounded_values(spark):
    cases = {
        "close": (["10.12341"], ["10.12344"], 4, True),
        "coarse": (["10.1"], ["10.4"], 0, True),
        "across_a_half": (["10.49"], ["10.51"], 1, True),
        "apart": (["10.4"], ["10.6"], None, False),
        "half_to_even": (["2", "3"], ["1.6"], 0, True),
        "negative_half": (["-2", "-3"], ["-1.6"], 0, True),
        "just_over_half": (["2.5", "2.5", "2.500000001"], ["1.6"], None, False),
        "one_null": ([], ["1"], None, False),
        "both_null": ([], [], None, True),
    }

    def create_input_df(side_index: int):
        columns = [
            [*map(Decimal, case[side_index]), None, None, None][:3]
            for case in cases.values()
        ]
        return create_df(
            spark, zip(*columns), ", ".join(f"{name} decimal(20,9)" for name in cases)
        )

    comparison_df = compare_totals(
        *(compute_column_totals(create_input_df(n), list(cases)) for n in (0, 1))
    )
    expected = sorted((name, *case[2:]) for name, case in cases.items())
    assert (
        to_sorted_tuples(comparison_df, "column_name", "matched_scale", "is_match")
        == expected
    )


@pytest.mark.parametrize("text", ["", "A:J", "J2:A9", "a2:j9"])
def test_rejects_malformed_cell_range(text):
    with pytest.raises(ValueError, match="expected a range"):
        CellRange.parse(text)
