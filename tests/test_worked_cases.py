"""Tests for the built-in jobs using small inputs and hand-calculated expected results."""

from statistics import NormalDist

import pytest

from quotemill.analytics import queries as analytics
from quotemill.ingest import queries as ingest
from quotemill.models.catalog import Models
from quotemill.quality import queries as quality
from quotemill.reports import queries as reports
from quotemill.sources.warehouse import Table
from quotemill.staging import queries as staging
from tests.support import (
    article,
    assert_rows_equal,
    at,
    bar,
    day,
    make_watchlist_rows,
    landed,
    overview_payload,
    get_physical_plan,
    price_payload,
    response,
    collect_sorted_rows,
    version,
    weekdays,
    write_tables,
)

TRADING_DAYS = weekdays("2024-01-01", 40)


@pytest.fixture
def run(spark, tmp_path):
    """Return a helper that runs a job on the given input rows and collects the selected result columns."""

    def run_job(job, *columns: str, **tables) -> list[tuple]:
        return collect_sorted_rows(
            job(spark, write_tables(tmp_path, **tables)), *columns
        )

    return run_job


def make_daily_bars(symbol: str, *closes) -> list[dict]:
    """Build bars for consecutive weekdays from Monday, 1 January 2024. A close of None skips that day."""
    return [
        bar(symbol, trade_date, close)
        for trade_date, close in zip(TRADING_DAYS, closes)
        if close is not None
    ]


def make_ohlcv_bar(symbol: str, trade_date, *ohlcv) -> dict:
    record = dict(
        zip(("1. open", "2. high", "3. low", "4. close", "5. volume"), map(str, ohlcv))
    )
    return landed(record, symbol=symbol, trade_date=str(trade_date))


def quarter(symbol: str, fiscal_date_ending: str, reported_date, **fields) -> dict:
    record = {"reportedDate": str(reported_date), **fields}
    return landed(
        record,
        symbol=symbol,
        fiscal_date_ending=fiscal_date_ending,
        report_type="quarterly",
    )


def make_sector_overviews(sector: str, *symbols: str) -> list[dict]:
    return [
        landed(overview_payload(Sector=sector), symbol=symbol) for symbol in symbols
    ]


def test_adx_for_steady_uptrend_followed_by_one_drop(run):
    # Each up day has +DM 1 and true range 2. The down day has -DM 4 and true range 5, so the ATR is 31 / 14.
    bars = [
        make_ohlcv_bar("A", trade_date, 0, mid + 1, mid - 1, mid)
        for trade_date, mid in zip(TRADING_DAYS, [*range(10, 38), 33])
    ]
    actual = run(
        analytics.adx_from_prices, "date", "plus_di", "minus_di", "adx", raw_prices=bars
    )
    down_day_row = (TRADING_DAYS[28], 1300 / 31, 400 / 31, (1300 + 900 / 17) / 14)
    assert_rows_equal(
        actual,
        [
            *((trade_date, 50, 0, None) for trade_date in TRADING_DAYS[14:27]),
            (TRADING_DAYS[27], 50, 0, 100),
            down_day_row,
        ],
    )


def test_close_equal_to_peak_ends_drawdown(run):
    actual = run(
        analytics.drawdown_episodes,
        raw_prices=make_daily_bars("A", 10, 8, 9, 8, 10, -1, 5),
        watchlist=make_watchlist_rows("A"),
    )
    assert_rows_equal(
        actual,
        [
            ("A", TRADING_DAYS[0], TRADING_DAYS[1], TRADING_DAYS[4], -0.2, 3),
            ("A", TRADING_DAYS[4], TRADING_DAYS[6], None, -0.5, 1),
        ],
    )


def test_week_spanning_year_boundary_is_one_period(run):
    bars = [
        make_ohlcv_bar("A", "2024-12-31", "None", 9, 4, 5, 10),
        make_ohlcv_bar("A", "2025-01-02", 6, 8, 3, "None", 5),
    ]
    expected_2024 = (1, None, 9, 4, 5, 10)
    expected_2025 = (1, 6, 8, 3, None, 5)
    assert [row[1:] for row in run(analytics.period_bars, raw_prices=bars)] == [
        ("month", day("2024-12-01"), *expected_2024),
        ("month", day("2025-01-01"), *expected_2025),
        ("week", day("2024-12-30"), 2, 6, 9, 3, 5, 15),
        ("year", day("2024-01-01"), *expected_2024),
        ("year", day("2025-01-01"), *expected_2025),
    ]


def test_reconciliation_requires_both_vendor_and_computed_values(run):
    # Strictly increasing closes give an RSI of 100 from the 15th close onward.
    rsi_readings = [(3, "50"), (14, "97"), (15, "101"), (16, "None")]
    vendor_rows = [
        landed(
            {"RSI": rsi},
            symbol="A",
            trade_date=str(TRADING_DAYS[index]),
            endpoint="rsi",
        )
        for index, rsi in rsi_readings
    ]
    actual = run(
        analytics.indicator_reconciliation,
        raw_prices=make_daily_bars("A", *range(1, 18)),
        raw_technicals=vendor_rows,
    )
    assert_rows_equal(actual, [("A", "rsi", 2, -1, 2, 3)])


def test_quintiles_group_ties_include_delisted_symbols_and_adjust_for_splits(run):
    pe_ratios = {"A": 5.0, "B": 5.0, "C": 9.0}
    bars = [
        *(bar(symbol, "2024-01-31", 10) for symbol in pe_ratios),
        bar("B", "2024-02-05", 4),
    ]
    bars += [
        bar("C", "2024-02-29", 6, **{"8. split coefficient": "2"}),
        bar("C", "2024-03-01", 9),
    ]
    versions = [
        version(symbol, "2024-01-01", pe_ratio=ratio)
        for symbol, ratio in pe_ratios.items()
    ]
    actual = run(
        analytics.signal_backtest,
        raw_prices=bars,
        fundamental_versions=versions,
        watchlist=make_watchlist_rows(*pe_ratios),
    )
    assert_rows_equal(
        actual,
        [
            ("pe_ratio", day("2024-01-31"), 1, 2, -0.3, -0.4 / 3, 0.7),
            ("pe_ratio", day("2024-01-31"), 4, 1, 0.2, -0.4 / 3, 1.2),
            ("pe_ratio", day("2024-02-29"), 1, 1, 0.5, 0.5, 1.05),
        ],
    )


def test_price_gaps_count_only_days_when_any_symbol_traded(run):
    bars = [
        *make_daily_bars("A", None, 1, None, None, None, None, "None"),
        *make_daily_bars("B", 1, 1, 1, None, 1, 1, 1, 1),
    ]
    assert run(quality.price_gaps, raw_prices=bars) == [
        ("A", TRADING_DAYS[2], TRADING_DAYS[5], 3)
    ]


def test_load_volume_is_compared_with_same_weekday_baseline(run):
    row_counts = {
        "01-01": 2,
        "01-08": 4,
        "01-15": 6,
        "01-22": 40,
        "01-29": 2,
        "01-31": 1,
    }
    load_times = [
        at(f"2024-{month_day}")
        for month_day, count in row_counts.items()
        for _ in range(count)
    ]
    bars = [
        bar(f"S{index}", TRADING_DAYS[0], 1, loaded_at)
        for index, loaded_at in enumerate(load_times)
    ]
    actual = run(quality.load_volume_anomalies, raw_prices=bars)
    assert len(actual) == 31 and actual[27][2:] == (0, None, "unknown")
    assert [row[2:] for row in actual[28:]] == [
        (2, 5, "low"),
        (0, 0, "normal"),
        (1, 0, "high"),
    ]


def test_lagging_status_uses_per_feed_freshness_threshold(run):
    load_times = {"A": at("2025-01-10"), "B": at("2024-10-20"), "C": at("2024-06-01")}
    bars = [
        bar(symbol, TRADING_DAYS[0], 1, loaded_at)
        for symbol, loaded_at in load_times.items()
    ]
    earnings = [
        quarter(symbol, "2024-03-31", TRADING_DAYS[0]) | {"loaded_at": loaded_at}
        for symbol, loaded_at in load_times.items()
    ]
    tables = {
        "raw_prices": bars,
        "raw_earnings": earnings,
        "watchlist": make_watchlist_rows(*"ABCD"),
    }
    actual = run(quality.feed_coverage, "feed", "symbol", "status", **tables)
    assert [row[2] for row in actual if row[0] == "earnings"] == [
        "current",
        "current",
        "lagging",
        "missing",
    ]
    assert [row[2] for row in actual if row[0] == "daily_prices"] == [
        "current",
        "lagging",
        "lagging",
        "missing",
    ]


def test_completeness_is_fraction_of_non_null_rows(run):
    actual = run(
        quality.fact_completeness,
        raw_prices=make_daily_bars("A", 1, 2, "None", 4),
        watchlist=make_watchlist_rows("A"),
    )
    fill_rates = {column: fill_rate for _, column, _, fill_rate in actual if fill_rate}
    assert len(actual) == 34 and {
        (month, row_count) for month, _, row_count, _ in actual
    } == {(TRADING_DAYS[0], 4)}
    fully_populated = dict.fromkeys(("high_52w", "low_52w", "article_count"), 1)
    assert fill_rates == {
        "close": 0.75,
        "prev_close": 0.5,
        "daily_return": 0.25,
        "log_return": 0.25,
        **fully_populated,
    }


def test_changed_then_reverted_close_counts_as_two_restatements(run):
    payloads = [
        price_payload({"d": close, "e": 1}) for close in ("10.0", "None", "-", "10")
    ]
    responses = [
        response(response_id, "daily_prices", "A", payload)
        for response_id, payload in enumerate(payloads)
    ]
    columns = ("trade_date", "response_id", "old_close", "new_close")
    actual = run(
        ingest.price_restatements,
        *columns,
        raw_prices=[bar("A", "d", 10)],
        responses=[*responses, responses[1]],
    )
    assert actual == [("d", 1, 10, None), ("d", 3, None, 10)]


def test_compaction_keeps_latest_load_and_counts_duplicates_once(run):
    loads = ((9, 1), (2, 3), (3, 3))
    articles = [
        article(delivery_id, "A", "u", None, loaded_at=at(f"2025-01-0{load_day}"))
        for delivery_id, load_day in loads
    ]
    columns = (
        "symbol",
        "url",
        "delivery_id",
        "day(loaded_at)",
        "day(first_loaded_at)",
        "deliveries",
    )
    actual = run(
        ingest.compact_news,
        *columns,
        raw_news=[*articles, articles[0], article(4, "A", "U", None)],
    )
    assert actual == [("A", "U", 4, 10, 10, 1), ("A", "u", 3, 3, 1, 3)]


def test_trailing_sentiment_uses_calendar_days_and_weights_articles_equally(run):
    day_scores = [("01", "1"), ("01", "1"), ("07", "-0.5"), ("08", None), ("31", None)]
    news = [
        article(index, "A", f"u{index}", f"202401{day_of_month}T120000", score)
        for index, (day_of_month, score) in enumerate(day_scores)
    ]
    actual = [row[2:] for row in run(reports.sentiment_trend, raw_news=news)]
    assert_rows_equal(
        actual, [(2, 2, 1, 1), (3, 3, 0.5, 0.5), (2, 4, -0.5, 0.5), (1, 3, None, -0.5)]
    )


def test_heatmap_counts_securities_without_a_return(run):
    bars = [
        *make_daily_bars("A", 10, 99, 15),
        *make_daily_bars("B", 10, 9),
        *make_daily_bars("C", 10, "None"),
        *make_daily_bars("D", 7),
    ]
    tables = {
        "raw_prices": bars,
        "raw_overview": make_sector_overviews("MINING", *"ABC"),
        "watchlist": make_watchlist_rows(*"ABCD"),
    }
    expected = [
        (None, TRADING_DAYS[0], 1, 0, 0, 0, 0, 0),
        ("MINING", TRADING_DAYS[0], 3, 1, 1, 0.2, 0.5, -0.1),
    ]
    assert_rows_equal(run(reports.sector_heatmap, **tables), expected)


def test_concentration_sums_squared_shares_of_positive_market_caps(run):
    market_caps = {"A": 1.0, "B": 2.0, "C": 1.0, "D": -5.0}
    actual = run(
        reports.sector_concentration,
        raw_prices=[bar(symbol, TRADING_DAYS[0], 1) for symbol in market_caps],
        raw_overview=[
            *make_sector_overviews("MINING", "A", "B"),
            *make_sector_overviews("mining", "D"),
        ],
        fundamental_versions=[
            version(symbol, "2023-01-01", market_cap=market_cap)
            for symbol, market_cap in market_caps.items()
        ],
        watchlist=make_watchlist_rows(*market_caps),
    )
    expected = [
        (None, 1, 1, 0.25, 0.625),
        ("MINING", 2, 3, 0.75, 0.625),
        ("mining", 1, None, None, 0.625),
    ]
    assert [row[1:] for row in actual] == expected


def test_latest_fundamentals_come_from_single_row_with_market_cap(run):
    versions = [
        version("A", "2024-01-01", "2024-01-02", market_cap=1.0, beta=9.0),
        version("A", "2024-01-02", "2024-01-03", market_cap=2.0),
        version("A", "2024-01-03", "2024-02-01", beta=3.0),
        version("A", "2024-02-01", market_cap=4.0),
    ]
    tables = {
        "raw_prices": make_daily_bars("A", 1, 1, 1),
        "fundamental_versions": versions,
        "watchlist": make_watchlist_rows("A"),
    }
    assert run(reports.latest_fundamentals, **tables) == [
        ("A", TRADING_DAYS[1], 2, None, None, None)
    ]


def test_recent_earnings_returns_last_eight_reports_in_effect_on_a_trading_day(run):
    # The reports from Saturday 6 and Sunday 7 January are superseded by Monday's report.
    earnings = [
        quarter(
            "A",
            f"2023-01-{day_of_month:02d}",
            f"2024-01-{day_of_month:02d}",
            reportedEPS=str(day_of_month),
        )
        for day_of_month in range(1, 13)
    ]
    tables = {
        "raw_prices": make_daily_bars("A", *[1] * 9),
        "raw_earnings": earnings,
        "watchlist": make_watchlist_rows("A"),
    }
    actual = run(reports.recent_earnings, "position", "reported_eps", **tables)
    assert actual == list(enumerate([11, 10, 9, 8, 5, 4, 3, 2], 1))


def test_only_losses_exceeding_value_at_risk_are_breaches(run):
    # Twenty daily returns of about +/-1% give a value at risk of about 2.4%.
    assert -0.025 < NormalDist(0, 0.0102).inv_cdf(0.01) < -0.023
    bars = make_daily_bars("A", *[100, 101] * 10, 100, 98, 90)
    actual = run(
        reports.value_at_risk_backtest,
        raw_prices=bars,
        watchlist=make_watchlist_rows("A"),
    )
    assert_rows_equal(actual, [("A", 2, 1, 0.98 / 0.0198**0.5)])


@pytest.mark.parametrize(
    ("job", "table", "row", "fault"),
    [
        (
            staging.stage_prices,
            "raw_prices",
            bar("A", "2024-02-30", "None"),
            ("trade_date", "2024-02-30"),
        ),
        (
            staging.stage_technicals,
            "raw_technicals",
            landed(
                {"RSI": "12d", "ADX": "x"},
                symbol="A",
                trade_date="2024-01-01",
                endpoint="rsi",
            ),
            ("RSI", "12d"),
        ),
        (
            staging.stage_overview,
            "raw_overview",
            landed({"Beta": "NaN", "EPS": "-"}, symbol="A"),
            ("Beta", "NaN"),
        ),
        (
            staging.stage_earnings,
            "raw_earnings",
            quarter("A", "2024-03-31", "soon"),
            ("reportedDate", "soon"),
        ),
        (
            staging.stage_news,
            "raw_news",
            article(1, "A", "u", "today"),
            ("time_published", "today"),
        ),
        (
            staging.stage_macro,
            "raw_macro",
            landed({"value": "1,5"}, endpoint="inflation", period_date="2024-01-01"),
            ("value", "1,5"),
        ),
    ],
)
def test_staging_reports_cast_failures_without_reparsing(
    spark, tmp_path, warehouse, job, table, row, fault
):
    staged_df = job(spark, write_tables(tmp_path, **{table: [row]}), warehouse.root)
    cast_failures_df = warehouse.layer("quarantine").read(
        Table(f"{table}_cast_failures", {})
    )
    assert collect_sorted_rows(cast_failures_df, "field", "bad_text") == [
        fault
    ] and "from_json" not in get_physical_plan(staged_df)


def test_record_that_is_not_a_single_json_object_parses_to_nulls(spark, tmp_path):
    # All but the first two records are deliberately malformed.
    body = '"4. close": "9", "title": "9"'
    records = [
        f" {{{body}}}\n",
        f'{{{body}, "ticker_sentiment": [1, {{}}]}}',
        f"{{{body}}} junk",
        f"{{{body}}}{{}}",
    ]
    records += [
        f"{{{body}}},{{}}",
        f"[{{{body}}}]",
        f'{{{body}, "1. open": {{"a":',
        f'{{{body}, "x": [tru]}}',
        "",
    ]
    records += [
        f'{{{body}}},{{"_checksum": "0"}}]}}',
        f'{{{body}, "ticker_sentiment": [1]}} junk',
    ]
    bars = [
        landed(record, symbol="A", trade_date=str(trade_date))
        for trade_date, record in zip(TRADING_DAYS, records)
    ]
    news = [
        landed(record, delivery_id=index, symbol="A", url=f"{index:02d}")
        for index, record in enumerate(records)
    ]
    models = Models.read(spark, write_tables(tmp_path, raw_prices=bars, raw_news=news))
    for df, *columns in [
        (models.stage_prices, "date", "close"),
        (models.daily_returns, "date", "close"),
        (models.stage_news, "url", "double(title)"),
    ]:
        assert [value for _, value in collect_sorted_rows(df, *columns)] == [
            9,
            9,
            *[None] * 9,
        ]
