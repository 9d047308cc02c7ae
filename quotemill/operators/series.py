"""Window metrics over daily series: DataFrames with ``symbol``, ``date`` and ``close``, one row per symbol and date.

Offsets count rows per symbol, not calendar days. All metrics use the same partitioning and ordering, so chaining
them costs one shuffle and one sort. Skew is not a concern because each symbol has at most one row per day.
"""

from collections.abc import Iterable, Mapping
from math import isqrt

from pyspark.sql import DataFrame

from quotemill.functions.dates import period_start
from quotemill.functions.ratios import log_change, relative_change
from quotemill.functions.text import comma_separated

DAY_KEY = ["symbol", "date"]
SYMBOL_DATE_WINDOW = "OVER (PARTITION BY symbol ORDER BY date)"
CUMULATIVE_WINDOW = "OVER (PARTITION BY symbol ORDER BY date ROWS UNBOUNDED PRECEDING)"


def trailing_window(window_size: int) -> str:
    """Return a window clause covering the current row and up to ``window_size - 1`` preceding rows."""
    return (
        f"OVER (PARTITION BY symbol ORDER BY date ROWS {window_size - 1:d} PRECEDING)"
    )


def filter_positive_closes(df: DataFrame) -> DataFrame:
    """Keep rows with a positive close, as required for log returns and drawdowns."""
    return df.filter("close > 0")


def with_daily_return(df: DataFrame) -> DataFrame:
    """Add ``prev_close``, ``daily_return`` and ``log_return``."""
    return df.selectExpr(
        "*", f"lag(close) {SYMBOL_DATE_WINDOW} AS prev_close"
    ).selectExpr(
        "*",
        f"{relative_change('close', 'prev_close')} AS daily_return",
        f"{log_change('close', 'prev_close')} AS log_return",
    )


def with_horizon_returns(df: DataFrame, horizons: Iterable[int]) -> DataFrame:
    """Add ``return_<n>d``, the return relative to the close ``n`` rows earlier, for each horizon."""
    return_exprs = [
        f"{relative_change('close', f'lag(close, {horizon:d}) {SYMBOL_DATE_WINDOW}')} AS return_{horizon}d"
        for horizon in horizons
    ]
    return df.selectExpr("*", *return_exprs)


def with_high_low(
    df: DataFrame, window_size: int, high_col: str, low_col: str
) -> DataFrame:
    """Add the rolling maximum and minimum close over ``window_size`` rows, allowing partial windows.

    Spark rescans a sliding frame for every row. Computing the extremes of small blocks first, then combining the
    blocks that cover the full window, costs about ``2 * sqrt(window_size)`` steps per row instead of ``window_size``.
    """
    block_size = isqrt(window_size)
    offsets = [
        *range(block_size, window_size - block_size, block_size),
        window_size - block_size,
    ]

    def lagged_exprs(column: str) -> str:
        return comma_separated(
            [
                column,
                *(
                    f"lag({column}, {offset}) {SYMBOL_DATE_WINDOW}"
                    for offset in offsets
                ),
            ]
        )

    return (
        df.selectExpr(
            "*",
            f"max(close) {trailing_window(block_size)} AS _high",
            f"min(close) {trailing_window(block_size)} AS _low",
        )
        .selectExpr(
            "*",
            f"greatest({lagged_exprs('_high')}) AS {high_col}",
            f"least({lagged_exprs('_low')}) AS {low_col}",
        )
        .drop("_high", "_low")
    )


def with_volatility(
    df: DataFrame, window_size: int, return_col: str = "daily_return"
) -> DataFrame:
    """Add ``volatility_<window_size>d``, the rolling sample standard deviation of returns, not annualised."""
    return df.selectExpr(
        "*",
        f"stddev_samp({return_col}) {trailing_window(window_size)} AS volatility_{window_size}d",
    )


def with_drawdown(df: DataFrame) -> DataFrame:
    """Add ``current_drawdown`` from the running peak close, and its worst value so far, ``max_drawdown_to_date``."""
    drawdown = relative_change("close", f"max(close) {CUMULATIVE_WINDOW}")
    return df.selectExpr("*", f"{drawdown} AS current_drawdown").selectExpr(
        "*", f"min(current_drawdown) {CUMULATIVE_WINDOW} AS max_drawdown_to_date"
    )


def with_period_to_date(df: DataFrame, units: Mapping[str, str]) -> DataFrame:
    """Add a period-to-date return for each output column name and calendar unit in ``units``.

    The base is the period's first close, even if it is null. Forward-filling it avoids an extra sort per unit.
    """
    return_exprs = []
    for name, unit in units.items():
        is_same_period = f"_previous >= {period_start('date', unit)}"
        base_close = f"(last(if({is_same_period}, NULL, struct(close)), true) {CUMULATIVE_WINDOW}).close"
        return_exprs.append(f"{relative_change('close', base_close)} AS {name}")
    return (
        df.selectExpr("*", f"lag(date) {SYMBOL_DATE_WINDOW} AS _previous")
        .selectExpr("*", *return_exprs)
        .drop("_previous")
    )
