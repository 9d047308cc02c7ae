"""Test each data quality check type with injected violations, since an empty result alone proves nothing."""

from datetime import timedelta

from quotemill.models.catalog import MODELS, Models
from quotemill.quality import checks, monitors, suite
from tests.support import (
    LOADED_AT,
    bar,
    day,
    make_watchlist_rows,
    make_df,
    make_inputs,
    landed,
    collect_sorted_rows,
    version,
)

TODAY = day("2024-05-02")


def test_suite_has_78_distinct_checks_covering_all_models():
    check_keys = [check[:3] for check in suite.all_checks(TODAY)]
    assert len(check_keys) == len(set(check_keys)) == 78
    assert {model for model, _, _ in check_keys} == set(MODELS)


def test_each_check_type_counts_injected_violations(spark):
    models = Models(
        make_inputs(
            spark,
            watchlist=make_watchlist_rows("A"),
            raw_prices=[bar("A", TODAY, 5, **{"2. high": "4"})],
            raw_earnings=[
                landed(
                    {},
                    symbol=symbol,
                    fiscal_date_ending="2024-03-31",
                    report_type="half",
                )
                for symbol in "BC"
            ],
            fundamental_versions=[
                version("D", "2024-01-01", "2024-04-01"),
                *[version("D", "2024-03-01")] * 3,
            ],
        )
    )
    double_columns = dict.fromkeys(
        ("close", "rsi", "dividend_yield", "avg_ticker_sentiment"), "double"
    )
    fact_rows = [
        *[("A", TODAY, 0.0, 100.0, 0.0, 0.5, 0)] * 2,
        ("E", TODAY + timedelta(1), None, 100.5, -0.1, None, -1),
        (None, TODAY, 1.0, 0.0, None, None, 0),
    ]
    model_names = (
        "stage_prices",
        "stage_earnings",
        "fundamentals_point_in_time",
        "dim_date",
        "dim_security",
    )
    model_dfs = {name: getattr(models, name) for name in model_names}
    model_dfs["daily_equity_metrics"] = make_df(
        spark,
        fact_rows,
        symbol="string",
        date="date",
        **double_columns,
        article_count="int"
    )

    results_df = suite.run_checks(model_dfs, TODAY)
    assert collect_sorted_rows(
        suite.check_report(results_df, TODAY).filter("NOT passed").drop("passed")
    ) == [
        ("daily_equity_metrics", "no_fabricated_sentiment", "", 2),
        ("daily_equity_metrics", "no_future_dates", "", 1),
        ("daily_equity_metrics", "not_null", "close", 1),
        ("daily_equity_metrics", "not_null", "symbol", 1),
        ("daily_equity_metrics", "range", "article_count", 1),
        ("daily_equity_metrics", "range", "close", 2),
        ("daily_equity_metrics", "range", "dividend_yield", 1),
        ("daily_equity_metrics", "range", "rsi", 1),
        ("daily_equity_metrics", "relationships", "date", 1),
        ("daily_equity_metrics", "relationships", "symbol", 1),
        ("daily_equity_metrics", "unique", "", 1),
        ("fundamentals_point_in_time", "no_overlap", "", 2),
        ("fundamentals_point_in_time", "unique", "", 1),
        ("stage_earnings", "accepted_values", "report_type", 1),
        ("stage_prices", "ohlc", "", 1),
    ]
    assert {symbol for (symbol,) in collect_sorted_rows(results_df, "symbol")} == {
        None,
        *"ABCDE",
    }
    assert (
        checks.find_sentiment_without_articles(
            model_dfs["daily_equity_metrics"]
        ).count()
        == 2
    )


def test_null_keys_count_as_duplicates_unless_ignored(spark):
    keys_df = make_df(spark, [(None,), (None,), ("a",), ("a",), ("A",)], key="string")
    assert collect_sorted_rows(checks.find_duplicate_keys(keys_df, ["key"])) == [
        (None, 2),
        ("a", 2),
    ]
    assert collect_sorted_rows(
        checks.find_duplicate_keys(keys_df, ["key"], ignore_nulls=True)
    ) == [("a", 2)]


def test_freshness_status_changes_only_when_threshold_is_exceeded(spark):
    age_hours_by_feed = {"rsi": 36, "macd": 37, "adx": 72, "bbands": 73}
    rows = [
        landed(
            {},
            LOADED_AT - timedelta(hours=age_hours),
            symbol="A",
            trade_date="",
            endpoint=feed,
        )
        for feed, age_hours in age_hours_by_feed.items()
    ]
    statuses = dict(
        collect_sorted_rows(
            monitors.source_freshness(
                make_inputs(spark, raw_technicals=rows), LOADED_AT
            ),
            "feed",
            "status",
        )
    )
    assert [statuses[feed] for feed in [*age_hours_by_feed, "daily_prices"]] == [
        "pass",
        "warn",
        "warn",
        "error",
        "error",
    ]
