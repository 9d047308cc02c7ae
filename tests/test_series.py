"""Check time series window metrics against hand-calculated values."""

import random
from collections import Counter

import pytest

from quotemill.analytics import bars, indicators
from quotemill.models.intermediate import with_returns
from quotemill.models.marts import PERIOD_RETURNS
from quotemill.operators import series
from tests.support import (
    assert_rows_equal,
    make_closes_df,
    day,
    make_df,
    collect_sorted_rows,
    weekdays,
)


def collect_by_date(df, *columns: str) -> list[tuple]:
    return [row[1:] for row in collect_sorted_rows(df, "date", *columns)]


def test_returns_and_drawdowns_across_year_boundary(spark):
    closes = {
        "2024-12-27": 100.0,
        "2024-12-30": 110.0,
        "2024-12-31": 99.0,
        "2025-01-02": 99.0,
        "2025-01-03": 121.0,
    }
    closes_df = make_df(
        spark,
        [("A", day(trade_date), close) for trade_date, close in closes.items()],
        symbol="string",
        date="date",
        close="double",
    )
    metrics_df = series.with_period_to_date(
        series.with_drawdown(with_returns(closes_df)), PERIOD_RETURNS
    )
    assert_rows_equal(
        collect_by_date(
            metrics_df,
            "daily_return",
            "volatility_20d",
            "current_drawdown",
            "max_drawdown_to_date",
            *PERIOD_RETURNS
        ),
        [
            (None, None, 0, 0, 0, 0, 0),
            (0.1, None, 0, 0, 0, 0.1, 0.1),
            (-0.1, 0.141421, -0.1, -0.1, -0.1, -0.01, -0.01),
            (0, 0.1, -0.1, -0.1, -0.1, 0, 0),
            (0.222222, 0.137885, 0, -0.1, 0.1, 0.222222, 0.222222),
        ],
        tolerance=1e-5,
    )


def test_zero_close_yields_nulls_without_raising(spark):
    returns_df = series.with_daily_return(make_closes_df(spark, A=[10, 0, 5]))
    assert collect_by_date(returns_df, "daily_return", "log_return") == [
        (None, None),
        (-1.0, None),
        (None, None),
    ]


def test_period_to_date_return_is_null_when_first_close_is_null(spark):
    wtd_df = series.with_period_to_date(
        make_closes_df(spark, "2024-01-05", A=[1, None, 2, 3, 4, 5, 6, 9]),
        {"wtd": "week"},
    )
    assert collect_by_date(wtd_df, "wtd") == [(0.0,), *[(None,)] * 5, (0.0,), (0.5,)]


@pytest.mark.parametrize("length", [1, 2, 7, 16, 252])
def test_rolling_high_low_matches_brute_force(spark, length):
    rng = random.Random(length)
    closes = [9, *(rng.choice([None, rng.random()]) for _ in range(600))]
    windows = [
        [close for close in closes[max(0, end - length) : end] if close is not None]
        for end in range(1, 602)
    ]
    actual = collect_by_date(
        series.with_high_low(make_closes_df(spark, A=closes), length, "high", "low"),
        "high",
        "low",
    )
    assert actual == [
        (max(window, default=None), min(window, default=None)) for window in windows
    ]


def test_indicators_on_flat_rising_and_short_series(spark):
    closes_df = make_closes_df(
        spark, FLAT=[7.1] * 40, RISING=range(1, 41), SHORT=[1, 2]
    )

    def count_by_value(df, *columns: str) -> list[tuple]:
        return [
            (*row, count)
            for row, count in Counter(
                collect_sorted_rows(df, "symbol", *columns)
            ).items()
        ]

    assert count_by_value(indicators.compute_rsi(closes_df), "rsi") == [
        ("FLAT", None, 26),
        ("RISING", 100.0, 26),
    ]
    assert count_by_value(
        indicators.macd(closes_df), "round(macd, 9) AS macd", "macd_hist"
    ) == [
        ("FLAT", 0.0, None, 8),
        ("FLAT", 0.0, 0.0, 7),
        ("RISING", 7.0, None, 8),
        ("RISING", 7.0, 0.0, 7),
    ]
    width_expr = "round(bb_upper - bb_lower, 4) AS width"
    assert count_by_value(
        indicators.compute_bollinger_bands(closes_df), width_expr
    ) == [("FLAT", 0.0, 21), ("RISING", 23.0651, 21)]


def test_splits_and_dividends_are_not_counted_as_losses(spark):
    daily_values = [
        (100.0, None, None),
        (None, 2.0, None),
        (50.0, 0.0, 0.0),
        (49.0, 1.0, 1.0),
        (53.9, 1.0, None),
    ]
    rows = [
        ("A", trade_date, *values)
        for trade_date, values in zip(weekdays("2024-01-01", 5), daily_values)
    ]
    double_columns = dict.fromkeys(
        ("close", "split_coefficient", "dividend_amount"), "double"
    )
    prices_df = make_df(spark, rows, symbol="string", date="date", **double_columns)
    ohlcv_df = prices_df.selectExpr(
        "*", "close AS open", "close AS high", "close AS low", "10D AS volume"
    )
    assert collect_by_date(bars.adjust_for_splits(ohlcv_df), "adj_close", "adj_volume")[
        :3
    ] == [(50, 20), (None, 10), (50, 10)]
    assert_rows_equal(
        collect_by_date(
            bars.compute_total_returns(prices_df), "total_return", "growth"
        ),
        [(None, 1), (0, 1), (0, 1), (0.1, 1.1)],
    )
