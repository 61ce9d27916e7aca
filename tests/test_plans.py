"""Test the physical plan properties that determine whether a job scales."""

import re

import pytest

from changeflow.operators.replay import rebuild_snapshot
from changeflow.queries import frames, lending, logs
from tests.support import timestamp_at_hour


@pytest.fixture
def plan_of(spark, data_root, capsys):
    def explain(query) -> str:
        df = query(spark, f"{data_root}/sf0.001") if callable(query) else query
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def find_operators(plan: str, name: str) -> list[str]:
    return re.findall(rf"(?ms)^\(\d+\) {name}\b.*?\n\n", plan)


def test_snapshot_uses_filter_pushdown_column_pruning_and_partial_group_limit(plan_of):
    plan = plan_of(lending.portfolio_as_of)
    (scan,) = find_operators(plan, "Scan")
    assert (
        "GreaterThanOrEqual(__tx_commit_ts" in scan
        and "LessThanOrEqual(__tx_commit_ts" in scan
    )
    assert "interest_rate" not in scan
    assert any("Partial" in limit for limit in find_operators(plan, "WindowGroupLimit"))


def test_payloads_are_shuffled_once_by_seq_and_decoded_once(plan_of):
    plan = plan_of(frames.change_row_images)
    (shuffle,) = (
        exchange
        for exchange in find_operators(plan, "Exchange")
        if "payload" in exchange
    )
    assert "hashpartitioning(seq" in shuffle
    assert not any("payload" in window for window in find_operators(plan, "Window"))
    assert len(find_operators(plan, "ArrowEvalPython")) == 1


@pytest.mark.parametrize(
    "query",
    [
        logs.row_version_history,
        lending.portfolio_daily,
        lending.borrower_at_origination,
    ],
)
def test_history_queries_avoid_joins_and_single_partition_shuffles(plan_of, query):
    plan = plan_of(query)
    assert "Join" not in plan and "SinglePartition" not in plan
