"""Price history transformations: split adjustment, total returns, period aggregation and drawdowns."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import period_start
from quotemill.functions.ratios import relative_change, snap_to_zero
from quotemill.functions.text import comma_separated, aliased_columns
from quotemill.operators.series import (
    SYMBOL_DATE_WINDOW,
    DAY_KEY,
    CUMULATIVE_WINDOW,
    filter_positive_closes,
)

PERIODS = ("week", "month", "year")
RETURN_ZERO_TOLERANCE = 1e-12

_SPLIT_RATIO = "if(split_coefficient > 0, split_coefficient, 1)"


def with_split_factor(prices: DataFrame) -> DataFrame:
    """Add ``split_factor``, the cumulative product of all split ratios after the bar's date."""
    later_bars_window = (
        Window.partitionBy("symbol")
        .orderBy(F.desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    split_factor = F.product(F.expr(_SPLIT_RATIO)).over(later_bars_window)
    return prices.withColumn("split_factor", F.coalesce(split_factor, F.lit(1.0)))


def with_adjusted_close(prices: DataFrame) -> DataFrame:
    """Add ``split_factor`` and the split-adjusted close and return."""
    prev_close = "lead(adj_close) OVER (PARTITION BY symbol ORDER BY date DESC)"
    return (
        with_split_factor(prices)
        .selectExpr("*", "try_divide(close, split_factor) AS adj_close")
        .selectExpr("*", f"{relative_change('adj_close', prev_close)} AS adj_return")
        .withColumn(
            "adj_return", F.expr(snap_to_zero("adj_return", RETURN_ZERO_TOLERANCE))
        )
    )


def adjust_for_splits(prices: DataFrame) -> DataFrame:
    """Return split-adjusted prices, volume and returns."""
    return with_adjusted_close(prices).selectExpr(
        *DAY_KEY,
        "split_factor",
        *(
            f"try_divide({column}, split_factor) AS adj_{column}"
            for column in ("open", "high", "low")
        ),
        "adj_close",
        "volume * split_factor AS adj_volume",
        "adj_return",
    )


def compute_total_returns(prices: DataFrame) -> DataFrame:
    """Compute split-adjusted total return per bar, with dividends reinvested, and cumulative ``growth`` from 1.

    Dividends are paid on the share count after any same-day split and reinvested at that day's close. Corporate actions
    on a bar without a positive close still apply: the dividend is reinvested at the next positive close.
    """
    symbol_window = Window.partitionBy("symbol").orderBy("date")
    holdings = prices.withColumn(
        "shares", F.product(F.expr(_SPLIT_RATIO)).over(symbol_window)
    ).selectExpr(
        *DAY_KEY,
        "close",
        "close * shares AS worth",
        f"sum(greatest(dividend_amount, 0) * shares) {CUMULATIVE_WINDOW} AS paid",
    )
    total_return = relative_change(
        f"worth + (paid - lag(paid) {SYMBOL_DATE_WINDOW})",
        f"lag(worth) {SYMBOL_DATE_WINDOW}",
    )
    return (
        filter_positive_closes(holdings)
        .selectExpr(*DAY_KEY, f"{total_return} AS total_return")
        .withColumn(
            "growth",
            F.product(F.expr("1 + coalesce(total_return, 0)")).over(symbol_window),
        )
    )


def aggregate_period_bars(prices: DataFrame) -> DataFrame:
    """Build weekly, monthly and yearly bars in one aggregation, ignoring null prices and including partial periods."""
    stack_args = comma_separated(
        f"'{unit}', {period_start('date', unit)}" for unit in PERIODS
    )
    return (
        prices.selectExpr(
            "*", f"stack({len(PERIODS)}, {stack_args}) AS (period, period_start)"
        )
        .groupBy("symbol", "period", "period_start")
        .agg(
            *aliased_columns(
                bars="count(*)",
                open="min_by(open, if(open IS NULL, NULL, date))",
                high="max(high)",
                low="min(low)",
                close="max_by(close, if(close IS NULL, NULL, date))",
                volume="sum(volume)",
            )
        )
    )


def find_drawdown_episodes(closes: DataFrame) -> DataFrame:
    """Return one row per run of consecutive closes below the running peak. A close equal to the peak ends the run."""
    return (
        closes.selectExpr(
            "*",
            f"max(close) {CUMULATIVE_WINDOW} AS peak",
            f"lead(date) {SYMBOL_DATE_WINDOW} AS next_date",
        )
        .selectExpr(
            "*", f"max(if(close = peak, date, NULL)) {CUMULATIVE_WINDOW} AS peak_date"
        )
        .filter("close < peak")
        .groupBy("symbol", "peak_date")
        .agg(
            *aliased_columns(
                trough_date="min(struct(close, date)).date",
                recovery_date="max_by(next_date, date)",
                depth="min(close) / max(peak) - 1",
                bars="count(*)",
            )
        )
    )
