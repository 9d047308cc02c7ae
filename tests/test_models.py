"""Tests for staging, the daily fact table and company profile history, using small handwritten inputs."""

from pyspark.sql import functions as F

from quotemill.models.catalog import Models
from quotemill.sources.inputs import Inputs
from tests.support import (
    article,
    assert_rows_equal,
    at,
    bar,
    day,
    make_watchlist_rows,
    make_inputs,
    landed,
    collect_sorted_rows,
    version,
)


def build_fact_rows(spark, dates: list[str], *columns: str, **tables) -> list[tuple]:
    """Build the fact table for one security with a bar on each date and return the requested columns."""
    bars = [
        *(bar("A", trade_date, 10) for trade_date in dates),
        *tables.pop("raw_prices", []),
    ]
    models = Models(
        make_inputs(
            spark, watchlist=make_watchlist_rows("A"), raw_prices=bars, **tables
        )
    )
    return [row[2:] for row in collect_sorted_rows(models.metrics(*columns))]


def test_ticker_sentiment_uses_most_relevant_matching_mention(spark):
    def make_news_row(url: str, *entries) -> dict:
        field_names = ("ticker", "relevance_score", "ticker_sentiment_score")
        mentions = [
            dict(zip(field_names, entry)) if isinstance(entry, tuple) else entry
            for entry in entries
        ]
        return landed(
            {"ticker_sentiment": mentions, "title": url},
            delivery_id=len(url),
            symbol="A",
            url=url,
        )

    news = [
        make_news_row(
            "most relevant",
            ("A", "", "1"),
            ("A", "0.2", "2"),
            ("A", "0.9", "3"),
            ("B", "1.0", "4"),
        ),
        make_news_row("tied", ("A", "0.5", "1"), ("A", "0.50", "2")),
        make_news_row("unscored", ("A", "0.1", "1"), ("A", "0.9", "")),
        make_news_row("other case", ("a", "1", "1")),
        make_news_row("stray element in the list", 7, ("A", "1", "5")),
    ]
    staged_df = Models(make_inputs(spark, raw_news=news)).stage_news
    assert dict(collect_sorted_rows(staged_df, "title", "ticker_sentiment_score")) == {
        "most relevant": 3,
        "tied": 1,
        "unscored": None,
        "other case": None,
        "stray element in the list": 5,
    }


def test_cast_failures_include_invalid_values_but_not_null_markers(spark):
    prices = [
        bar("A", "2024-02-30", "None", **{"1. open": " N/A"}),
        bar("A", "2024-03-01", "-"),
    ]
    models = Models(make_inputs(spark, raw_prices=prices))
    assert collect_sorted_rows(models.stage_prices, "date", "close") == [
        (day("2024-03-01"), None)
    ]
    assert collect_sorted_rows(models.cast_failures, "field", "bad_text") == [
        ("1. open", " N/A"),
        ("trade_date", "2024-02-30"),
    ]


def test_missing_macro_value_is_not_forward_filled(spark):
    values = {"2024-01-01": "5", "2024-02-01": "."}
    macro = [
        landed({"value": value}, endpoint="unemployment", period_date=period)
        for period, value in values.items()
    ]
    actual = build_fact_rows(
        spark,
        ["2023-12-29", "2024-01-31", "2024-02-01"],
        "unemployment",
        raw_macro=macro,
    )
    assert actual == [(None,), (5.0,), (None,)]


def test_same_day_earnings_reports_use_latest_fiscal_quarter(spark):
    earnings = [
        landed(
            {"reportedEPS": eps, "reportedDate": "2024-05-02"},
            symbol="A",
            fiscal_date_ending=period_end,
            report_type=report_type,
        )
        for eps, period_end, report_type in [
            ("9", "2023-12-31", "quarterly"),
            ("2", "2024-03-31", "quarterly"),
            ("7", "2024-04-30", "annual"),
        ]
    ]
    assert build_fact_rows(
        spark, ["2024-05-01", "2024-05-02"], "reported_eps", raw_earnings=earnings
    ) == [(None,), (2.0,)]


def test_fundamentals_version_applies_to_entire_valid_from_date(spark):
    versions = [
        version("A", "2024-05-02 09:00", "2024-05-02 17:00", beta=1.0),
        version("A", "2024-05-02 17:00", "2024-05-08 23:00", beta=2.0),
        version("A", "2024-05-03 09:00", "2024-05-06 09:00", beta=3.0),
    ]
    dates = ["2024-05-01", "2024-05-02", "2024-05-03", "2024-05-06", "2024-05-08"]
    assert build_fact_rows(spark, dates, "beta", fundamental_versions=versions) == [
        (None,),
        (2.0,),
        (3.0,),
        (2.0,),
        (None,),
    ]


def test_sentiment_is_not_imputed_or_forward_filled(spark):
    news = [
        article(1, "A", "u", "20240503T090000"),
        article(2, "A", "v", "20240503T235959"),
        article(3, "A", "w", "20240504T000000", "1"),
    ]
    actual = build_fact_rows(
        spark,
        ["2024-05-03", "2024-05-06"],
        "avg_ticker_sentiment",
        "article_count",
        raw_news=news,
    )
    assert actual == [(None, 2), (None, 0)]


def test_fact_keeps_row_when_sector_etf_bar_is_missing(spark):
    actual = build_fact_rows(
        spark,
        ["2024-05-02", "2024-05-03"],
        "sector",
        "sector_return",
        raw_prices=[bar("FUND", "2024-04-01", 10), bar("FUND", "2024-05-03", 15)],
        raw_overview=[landed({"Sector": "MINING"}, symbol="A")],
        sector_etfs=[{"sector": "MINING", "etf_symbol": "FUND"}],
    )
    assert actual == [("MINING", None), ("MINING", 0.5)]


def test_later_bars_and_versions_never_change_earlier_rows(spark, rough_dir):
    inputs = Inputs(spark, rough_dir)
    cutoff = "2024-09-01"
    as_of_inputs = inputs.replacing(
        raw_prices=inputs["raw_prices"].filter(F.col("trade_date") < cutoff),
        fundamental_versions=inputs["fundamental_versions"]
        .filter(F.col("valid_from") < cutoff)
        .repartition(5),
    )
    expected_df = Models(inputs).daily_equity_metrics.filter(F.col("date") < cutoff)
    assert_rows_equal(
        collect_sorted_rows(Models(as_of_inputs).daily_equity_metrics),
        collect_sorted_rows(expected_df),
    )
