"""Technical indicators computed from price bars, for symbols and dates that the vendor feeds do not cover.

All indicators use unadjusted prices and measure periods in bars, ignoring calendar gaps.
"""

import numpy as np
from pyspark.sql import DataFrame

from quotemill.functions.ratios import snap_to_zero
from quotemill.functions.text import aliased_columns
from quotemill.operators.reshape import union_all
from quotemill.operators.series import (
    SYMBOL_DATE_WINDOW,
    DAY_KEY,
    trailing_window,
    filter_positive_closes,
)
from quotemill.operators.smoothing import (
    exponential_average,
    apply_per_series,
    wilder_average,
)
from quotemill.session import materialize
from quotemill.staging.records import INDICATORS

MACD_ZERO_TOLERANCE = 1e-9
# Up and down moves are compared at this many decimals so that floating-point error does not break ties.
MOVE_DECIMALS = 6


def compute_bollinger_bands(
    closes: DataFrame, period: int = 20, num_stddevs: float = 2.0
) -> DataFrame:
    """Compute the moving average +/- ``num_stddevs`` population standard deviations, for full windows only."""
    band_offset = f"{num_stddevs:f}D * deviation"
    return (
        closes.selectExpr(
            "*",
            f"row_number() {SYMBOL_DATE_WINDOW} AS bars",
            f"avg(close) {trailing_window(period)} AS bb_middle",
            f"stddev_pop(close) {trailing_window(period)} AS deviation",
        )
        .filter(f"bars >= {period:d}")
        .selectExpr(
            *DAY_KEY,
            "close",
            f"bb_middle + {band_offset} AS bb_upper",
            "bb_middle",
            f"bb_middle - {band_offset} AS bb_lower",
        )
    )


def compute_rsi(closes: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's ``rsi``: smoothed gains as a percentage of gains plus losses, or null if both are zero."""

    def smooth_gains_and_losses(close: np.ndarray) -> list[np.ndarray]:
        change = np.diff(close)
        return [
            wilder_average(np.maximum(move, 0), period) for move in (change, -change)
        ]

    smoothed = apply_per_series(
        closes, ["close"], ["gain", "loss"], smooth_gains_and_losses
    )
    return smoothed.selectExpr(*DAY_KEY, "100 * try_divide(gain, gain + loss) AS rsi")


def macd(
    closes: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9
) -> DataFrame:
    """Compute the MACD line (fast EMA minus slow EMA), its signal line and the histogram."""

    def compute_macd_lines(close: np.ndarray) -> list[np.ndarray]:
        macd_line = exponential_average(close, fast)[
            slow - fast :
        ] - exponential_average(close, slow)
        return [macd_line, exponential_average(macd_line, signal)]

    output_exprs = {"macd": "gap", "macd_signal": "signal", "macd_hist": "gap - signal"}
    return apply_per_series(
        closes, ["close"], ["gap", "signal"], compute_macd_lines
    ).selectExpr(
        *DAY_KEY,
        *(
            f"{snap_to_zero(expr, MACD_ZERO_TOLERANCE)} AS {name}"
            for name, expr in output_exprs.items()
        ),
    )


def compute_adx(prices: DataFrame, period: int = 14) -> DataFrame:
    """Compute Wilder's ``plus_di``, ``minus_di`` and ``adx`` over bars where ``0 < low <= close <= high``."""

    def compute_adx_lines(
        high: np.ndarray, low: np.ndarray, close: np.ndarray
    ) -> list[np.ndarray]:
        up_move = np.diff(high)
        down_move = -np.diff(low)
        atr = wilder_average(
            np.maximum(high[1:], close[:-1]) - np.minimum(low[1:], close[:-1]), period
        )
        plus_di = _safe_percent(
            wilder_average(_directional_movement(up_move, down_move), period), atr
        )
        minus_di = _safe_percent(
            wilder_average(_directional_movement(down_move, up_move), period), atr
        )
        return [
            plus_di,
            minus_di,
            wilder_average(
                _safe_percent(np.abs(plus_di - minus_di), plus_di + minus_di), period
            ),
        ]

    valid_bars = prices.filter("low > 0 AND low <= close AND close <= high")
    return apply_per_series(
        valid_bars,
        ["high", "low", "close"],
        ["plus_di", "minus_di", "adx"],
        compute_adx_lines,
    )


def reconcile_indicators(prices: DataFrame, vendor_indicators: DataFrame) -> DataFrame:
    """Compare the vendor's long-format indicator values with those computed from prices, per symbol and indicator.

    ``days`` counts the dates that have both values. ``bias`` is the mean of the vendor value minus the computed value.
    """
    vendor_indicators = materialize(vendor_indicators, "vendor-indicators")
    covered_prices = prices.selectExpr(*DAY_KEY, "high", "low", "close").join(
        vendor_indicators.select("symbol").distinct(), "symbol"
    )
    bars = materialize(covered_prices, "covered-bars")
    closes = filter_positive_closes(bars)
    computed = union_all(
        wide.unpivot(
            DAY_KEY,
            [name for name in wide.columns if name in INDICATORS],
            "indicator",
            "computed",
        )
        for wide in (
            compute_rsi(closes),
            macd(closes),
            compute_adx(bars),
            compute_bollinger_bands(closes),
        )
    )
    return (
        vendor_indicators.join(computed, [*DAY_KEY, "indicator"])
        .selectExpr("symbol", "indicator", "value - computed AS gap")
        .filter("gap IS NOT NULL")
        .groupBy("symbol", "indicator")
        .agg(
            *aliased_columns(
                days="count(*)",
                bias="avg(gap)",
                mean_gap="avg(abs(gap))",
                max_gap="max(abs(gap))",
            )
        )
    )


def _directional_movement(move: np.ndarray, opposite_move: np.ndarray) -> np.ndarray:
    return np.where(
        (move > 0) & (move.round(MOVE_DECIMALS) > opposite_move.round(MOVE_DECIMALS)),
        move,
        0.0,
    )


def _safe_percent(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return np.divide(
        100 * numerator,
        denominator,
        out=np.zeros_like(numerator),
        where=denominator != 0,
    )
