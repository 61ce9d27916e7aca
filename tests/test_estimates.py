"""Test sketch error bounds and model accuracy on held-out data."""

from bisect import bisect_left, bisect_right
from collections import defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest

from changeflow.model import CHANGE_ID, MICROSECOND
from changeflow.operators.payoff import score_payoff
from changeflow.operators.workload import (
    estimate_changed_keys,
    forecast_volume,
    estimate_lag_percentiles,
    union_logs,
)
from changeflow.queries import lending, logs
from changeflow.queries.tables import LOAN_DDL, LOG_TABLES, parse_utc
from tests.support import (
    make_change,
    create_df,
    timestamp_at_hour,
    load,
    create_change_log_df,
    collect_rows,
    to_sorted_tuples,
)


@pytest.fixture(scope="module")
def rows_per_day(data_dir):
    grouped_rows = defaultdict(list)
    for log_name in LOG_TABLES.values():
        for row in load(data_dir, log_name):
            grouped_rows[log_name, row["__tx_commit_ts"].date()].append(row)
    return dict(grouped_rows)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(
    spark, data_dir, rows_per_day
):
    daily_stats = collect_rows(logs.lag_percentiles(spark, data_dir))
    assert len(daily_stats) == len(rows_per_day)
    for stats in daily_stats:
        rows = rows_per_day[stats["log_name"], stats["commit_date"]]
        lags = sorted(
            (row["__m_send_ts"] - row["__tx_commit_ts"]) // MICROSECOND for row in rows
        )
        assert (stats["row_count"], stats["max_lag_us"]) == (len(lags), lags[-1])
        for percentile in (50, 95, 99):
            lag = stats[f"p{percentile}_lag_us"]
            tolerance = 0.005 * len(lags) + 1
            min_rank = bisect_left(lags, lag) + 1
            max_rank = bisect_right(lags, lag)
            assert min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= percentile / 100 * len(lags)
                <= max_rank + tolerance
            )


def test_lag_percentiles_include_negative_lags_and_duplicates(spark):
    changes = [
        make_change("I", 1, sent=0),
        *[make_change("T", 2, sent=3)] * 3,
        make_change("D", 24, sent=26),
    ]
    percentiles_df = estimate_lag_percentiles(
        union_logs({"log": create_change_log_df(spark, changes)}), percents=[1, 50]
    )
    hour_us = 3_600_000_000
    assert to_sorted_tuples(
        percentiles_df, "row_count", "p1_lag_us", "p50_lag_us", "max_lag_us"
    ) == [
        (1, 2 * hour_us, 2 * hour_us, 2 * hour_us),
        (4, -hour_us, hour_us, hour_us),
    ]


def test_weekly_key_count_uses_calendar_days_and_skips_null_keys(spark):
    days_and_ids = [(0, 1), (0, 1), (0, 2), (3, None), (6, 3), (7, 3)]
    changes = [make_change("U", 24 * day, id=key) for day, key in days_and_ids] + [
        make_change("T", 1)
    ]
    key_counts_df = estimate_changed_keys(
        union_logs({"log": create_change_log_df(spark, changes)}, ["id"]), "id"
    )
    assert [row[2:] for row in to_sorted_tuples(key_counts_df)] == [
        (3, 2, 2),
        (1, 1, 3),
        (1, 1, 1),
    ]


def test_key_counts_of_small_logs_are_exact(spark, data_dir, rows_per_day):
    def get_ids(log_name, end_date, window_days: int) -> list[int]:
        daily_rows = (
            rows_per_day.get((log_name, end_date - timedelta(offset)), [])
            for offset in range(window_days)
        )
        row_changes = (
            row for rows in daily_rows for row in rows if row["__m_op"] != "T"
        )
        return [row["id"] for row in row_changes if row["id"] is not None]

    expected = sorted(
        (
            *group_key,
            len(get_ids(*group_key, 1)),
            len(set(get_ids(*group_key, 1))),
            len(set(get_ids(*group_key, 7))),
        )
        for group_key in rows_per_day
        if get_ids(*group_key, 1)
    )
    assert to_sorted_tuples(logs.changed_keys_estimate(spark, data_dir)) == expected


def test_large_key_counts_are_within_tolerance_and_ignore_duplicates(spark):
    def estimate_key_count(row_count: int) -> int:
        changes_df = spark.range(row_count).selectExpr(
            "'log' AS log_name",
            "'U' AS __m_op",
            "timestamp_seconds(0) AS __tx_commit_ts",
            "id % 200000 AS id",
        )
        return estimate_changed_keys(changes_df, "id").first().week_keys

    assert (
        estimate_key_count(200_000)
        == estimate_key_count(700_000)
        == pytest.approx(200_000, rel=0.05)
    )


def test_payoff_scores_rank_held_out_loans_better_than_chance(spark, data_root):
    scores = dict(
        to_sorted_tuples(lending.loan_payoff_model(spark, f"{data_root}/sf0.1"))
    )
    loans = load(f"{data_root}/sf0.1", "loans")
    held_out_loans = [
        loan for loan in loans if loan["created_at"] >= parse_utc("2024-01-18")
    ]
    assert scores.keys() == {loan["id"] for loan in held_out_loans}
    assert all(0 <= score <= 1 for score in scores.values())

    matured_loans = [
        loan for loan in held_out_loans if loan["created_at"] < parse_utc("2024-01-25")
    ]
    paid_scores = [scores[loan["id"]] for loan in matured_loans if loan["is_paid_off"]]
    unpaid_scores = sorted(
        scores[loan["id"]] for loan in matured_loans if not loan["is_paid_off"]
    )
    roc_auc = (
        sum(bisect_left(unpaid_scores, score) for score in paid_scores)
        / len(paid_scores)
        / len(unpaid_scores)
    )
    assert roc_auc >= 0.63


def test_payoff_model_learns_a_rule_and_scores_unseen_products(spark):
    def make_loan(loan_id: int, duration: int, product_id: int = 1) -> dict:
        terms = {
            "product_id": product_id,
            "interest_rate": 5,
            "amount": Decimal(loan_id % 3 - 1),
        }
        return terms | {
            "id": loan_id,
            "duration": duration,
            "is_paid_off": duration < 100,
        }

    train_df = create_df(spark, [make_loan(n, n) for n in range(200)], LOAN_DDL)
    mislabelled = make_loan(3, 20) | {"is_paid_off": False}
    test_df = create_df(
        spark,
        [make_loan(0, 20), mislabelled, make_loan(6, 180), make_loan(9, 20, -(2**63))],
        LOAN_DDL,
    )
    scores = dict(to_sorted_tuples(score_payoff(train_df, test_df)))
    assert scores[0] == scores[3]
    assert scores[6] < 0.5 < min(scores[0], scores[9])


@pytest.mark.parametrize(
    ("outcomes", "score"), [([], 0.5), ([True], 1), ([False, False], 0)]
)
def test_empty_or_single_class_training_data_gives_constant_score(
    spark, outcomes, score
):
    terms = {
        "id": 1,
        "product_id": 1,
        "interest_rate": 5,
        "amount": Decimal(9),
        "duration": 30,
    }
    train_df = create_df(
        spark, [terms | {"is_paid_off": outcome} for outcome in outcomes], LOAN_DDL
    )
    assert to_sorted_tuples(
        score_payoff(train_df, create_df(spark, [terms], LOAN_DDL))
    ) == [(1, score)]


def test_forecast_beats_mean_baseline_on_held_out_week(spark, data_root):
    forecast_rows = collect_rows(
        logs.change_volume_forecast(spark, f"{data_root}/sf0.1")
    )
    change_ids_by_hour = defaultdict(set)
    for row in load(f"{data_root}/sf0.1", "loan_log"):
        if row["__m_op"] in "IUD":
            hour_start = row["__tx_commit_ts"].replace(
                minute=0, second=0, microsecond=0
            )
            change_ids_by_hour[hour_start].add(tuple(row[name] for name in CHANGE_ID))
    assert len(forecast_rows) == 168
    assert all(
        row["actual_changes"] == len(change_ids_by_hour[row["hour_start"]])
        for row in forecast_rows
    )

    mean = sum(
        len(ids)
        for hour_start, ids in change_ids_by_hour.items()
        if hour_start < parse_utc("2024-01-29")
    ) / (28 * 24)
    error = sum(
        abs(row["actual_changes"] - row["forecast_changes"]) for row in forecast_rows
    )
    assert error <= 0.8 * sum(
        abs(row["actual_changes"] - mean) for row in forecast_rows
    )


def test_forecast_ignores_bulk_transactions_and_future_data(spark):
    week_hours = 7 * 24
    regular_changes = [
        make_change("I", hour, n)
        for hour in range(3 * week_hours)
        if hour % 24 == 9
        for n in range(3)
    ]
    bulk_changes = [
        make_change("U", hour, n)
        for hour in (33, 40, 3 * week_hours + 9)
        for n in range(500)
    ]
    forecast_df = forecast_volume(
        create_change_log_df(spark, regular_changes + bulk_changes),
        timestamp_at_hour(0),
        timestamp_at_hour(3 * week_hours),
        timestamp_at_hour(4 * week_hours),
    )
    expected = [
        (timestamp_at_hour(hour), 3 if hour % 24 == 9 else 0)
        for hour in range(3 * week_hours, 4 * week_hours)
    ]
    assert to_sorted_tuples(forecast_df, "hour_start", "forecast_changes") == expected
