"""Tests for the data quality checks on the large models."""

import pytest

from quotemill.quality import suite
from quotemill.session import materialize
from tests.support import (
    day,
    make_df,
    collect_sorted_rows,
    weekdays,
    capture_write_plans,
)

TODAY = day("2025-03-02")


def test_unique_check_groups_by_date_only_where_duplicates_exist(spark, monkeypatch):
    def count_failures(rows: list[tuple]) -> list[tuple]:
        results_df = suite.run_checks(
            {"daily_returns": make_df(spark, rows, symbol="string", date="date")}, TODAY
        )
        return collect_sorted_rows(
            results_df.groupBy("symbol", "check_name").sum("failures")
        )

    valid_rows = [
        (symbol, trade_date)
        for symbol in "AB"
        for trade_date in weekdays("1969-09-01", 400)
    ]
    plans = capture_write_plans(monkeypatch)
    assert count_failures([*valid_rows, ("B", None)]) == [("B", "not_null", 1)]
    (plan,) = plans.values()
    assert not any("Exchange" in line and "date#" in line for line in plan.splitlines())
    rows_with_duplicates = [
        *valid_rows,
        *valid_rows[:3],
        valid_rows[0],
        ("B", None),
        ("B", None),
    ]
    assert count_failures(rows_with_duplicates) == [
        ("A", "unique", 3),
        ("B", "not_null", 2),
        ("B", "unique", 1),
    ]


def test_duplicate_articles_are_counted_per_key(spark):
    news_df = make_df(
        spark,
        [("A", "u"), ("A", "u"), ("A", "u"), ("A", None), ("B", "u")],
        symbol="string",
        url="string",
    )
    results_df = suite.run_checks({"stage_news": news_df}, TODAY)
    assert collect_sorted_rows(results_df, "symbol", "check_name", "failures") == [
        ("A", "not_null", 1),
        ("A", "unique", 1),
    ]


@pytest.mark.parametrize("copies", [1, 2])
def test_relationship_checks_share_one_scan_with_other_fact_checks(
    spark, monkeypatch, copies
):
    keys = [
        (symbol, trade_date)
        for symbol in ("A", "STRAY", None)
        for trade_date in (TODAY, day("2025-03-01"), None)
    ]
    metric_exprs = [
        f"1D AS {name}"
        for name in ("close", "rsi", "dividend_yield", "avg_ticker_sentiment")
    ]
    fact_df = make_df(spark, keys * copies, symbol="string", date="date").selectExpr(
        "*", *metric_exprs, "1 AS article_count"
    )
    model_dfs = {
        "daily_equity_metrics": materialize(fact_df, "fact"),
        "dim_security": make_df(
            spark,
            [("A", True), ("A", True), (None, True)],
            symbol="string",
            is_active="boolean",
        ),
        "dim_date": make_df(
            spark,
            [(TODAY, True)] * 2 + [(None, True)],
            date_day="date",
            is_trading_day="boolean",
        ),
    }
    plans = capture_write_plans(monkeypatch)
    orphans_df = suite.run_checks(model_dfs, TODAY).filter(
        "check_name = 'relationships'"
    )
    assert collect_sorted_rows(
        orphans_df.groupBy("column_name", "symbol").sum("failures")
    ) == [
        ("date", None, copies),
        ("date", "A", copies),
        ("date", "STRAY", copies),
        ("symbol", "STRAY", 3 * copies),
    ]
    assert max(plan.count("FileScan") for plan in plans.values()) == 1
