"""Tests for column profiling of models."""

from quotemill.quality.profile import profile_models
from tests.support import at, day, make_df, get_physical_plan, collect_sorted_rows


def test_double_columns_are_profiled_without_unpivoting(spark):
    rows = [
        ("", 1.5, at("2024-01-02 23:59:59.000001"), 2**53),
        ("None", float("inf"), at("2024-01-02 23:59:59.000002"), 2**53 + 1),
        ("None", float("nan"), at("2024-01-03"), None),
        (None, None, None, None),
    ]
    prices_df = make_df(
        spark,
        rows,
        symbol="string",
        close="double",
        loaded_at="timestamp",
        volume="bigint",
    )
    profile_df = profile_models(
        {
            "stage_prices": prices_df,
            "daily_returns": prices_df.selectExpr("close AS low").limit(0),
        }
    )
    stack_lines = [
        line for line in get_physical_plan(profile_df).splitlines() if "stack(" in line
    ]
    assert stack_lines and not any("close" in line for line in stack_lines)
    stat_columns = (
        "row_count",
        "null_count",
        "distinct_count",
        "min_number",
        "max_number",
        "min_date",
        "max_date",
    )
    assert {
        name: tuple(stats)
        for name, *stats in collect_sorted_rows(
            profile_df, "column_name", *stat_columns
        )
    } == {
        "symbol": (4, 1, 2, None, None, None, None),
        "close": (4, 1, None, 1.5, 1.5, None, None),
        "loaded_at": (4, 1, 3, None, None, day("2024-01-02"), day("2024-01-03")),
        "volume": (4, 2, 2, 2.0**53, 2.0**53, None, None),
        "low": (0, 0, None, None, None, None, None),
    }
