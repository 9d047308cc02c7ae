"""Detect likely vendor errors in bars that pass the rule-based checks, using per-symbol baselines.

Baselines use medians and quartiles, which are robust to the outliers being detected. Bars are split-adjusted first,
and price jumps and volume spikes around an earnings report are not flagged.
"""

from pyspark.sql import DataFrame

from quotemill.analytics.bars import with_split_factor
from quotemill.functions.ratios import log_change
from quotemill.functions.text import double_fields, comma_separated, aliased_columns
from quotemill.operators.series import SYMBOL_DATE_WINDOW, DAY_KEY
from quotemill.operators.temporal import as_of_join
from quotemill.quality.checks import INVALID_OHLC
from quotemill.session import materialize
from quotemill.sources.warehouse import Layer, Table

# Symbols with fewer bars fall back to the median baseline of the symbols that have enough.
MIN_BARS = 20
# Minimum outlier score for a bar to be flagged, in multiples of its symbol's baseline deviation.
OUTLIER_THRESHOLD = 8.0
# A persistent jump is often real news, so it must be this many times larger than a spike that reverts.
LASTING_JUMP_FACTOR = 2
LONG_WEEKEND_DAYS = 4
# Lower bounds on the deviations (log scale), so that a nearly flat history does not make every tick an outlier.
MIN_PRICE_DEVIATION = 0.002
MIN_VOLUME_DEVIATION = 0.1
# The interquartile range of a standard normal distribution.
IQR_TO_STDDEV_RATIO = 1.349

DEVIATION_COLUMNS = ("move_deviation", "wick_deviation", "volume_deviation")
BASELINES = Table(
    "tick_habits",
    {"symbol": "string", "bars": "bigint", **double_fields(*DEVIATION_COLUMNS)},
)


def tick_features(prices: DataFrame, reports: DataFrame) -> DataFrame:
    """Compute each valid bar's log changes in price and volume, from the previous bar and to the next."""
    valid_prices = with_split_factor(prices).filter(
        f"close > 0 AND ({INVALID_OHLC}) IS NOT TRUE"
    )
    bars = valid_prices.selectExpr(
        *DAY_KEY,
        "close",
        "volume",
        "struct(open, high, low, close, volume) AS figures",
        "try_divide(close, split_factor) AS price",
        "if(volume > 0, volume * split_factor, NULL) AS shares",
        f"greatest({log_change('high', 'greatest(open, close)')}, {log_change('least(open, close)', 'low')}) AS wick",
    )
    report_dates = reports.selectExpr(
        "symbol", "reported_date AS date", "reported_date AS last_report"
    )
    return as_of_join(
        bars, {"last_report": report_dates}, ["symbol"], "date"
    ).selectExpr(
        *DAY_KEY,
        "close",
        "volume",
        "wick",
        f"{log_change('price', f'lag(price) {SYMBOL_DATE_WINDOW}')} AS move_in",
        f"{log_change(f'lead(price) {SYMBOL_DATE_WINDOW}', 'price')} AS move_out",
        f"{log_change('price', f'lag(price, 2) {SYMBOL_DATE_WINDOW}')} AS two_day_move",
        f"{log_change('shares', f'lag(shares) {SYMBOL_DATE_WINDOW}')} AS volume_in",
        f"{log_change(f'lead(shares) {SYMBOL_DATE_WINDOW}', 'shares')} AS volume_out",
        f"figures = lag(figures) {SYMBOL_DATE_WINDOW} AND volume > 0 AND figures.high > figures.low AS repeats",
        f"datediff(date, lag(date) {SYMBOL_DATE_WINDOW}) AS days_elapsed",
        f"(last_report > lag(date, 2) {SYMBOL_DATE_WINDOW}) IS TRUE AS after_report",
    )


def fit_baselines(features: DataFrame) -> DataFrame:
    """Compute per-symbol baseline deviations. Quartiles are exact, since a symbol has at most one value per day."""

    def robust_stddev(column: str, lower_bound: float) -> str:
        quartiles = f"percentile({column}, array(0.25, 0.75))"
        return f"greatest(({quartiles}[1] - {quartiles}[0]) / {IQR_TO_STDDEV_RATIO}, {lower_bound}D)"

    aggregations = aliased_columns(
        bars="count(*)",
        move_deviation=robust_stddev("move_in", MIN_PRICE_DEVIATION),
        wick_deviation=f"greatest(median(wick), {robust_stddev('move_in', MIN_PRICE_DEVIATION)})",
        volume_deviation=robust_stddev("volume_in", MIN_VOLUME_DEVIATION),
    )
    return features.groupBy("symbol").agg(*aggregations)


def with_pooled_baselines(baselines: DataFrame) -> DataFrame:
    """Use the median baseline for short histories. If no history is long enough, only baseline-free rules apply."""
    medians = comma_separated(
        f"approx_percentile({name}, 0.5) AS {name}" for name in DEVIATION_COLUMNS
    )
    pooled = (
        baselines.filter(f"bars >= {MIN_BARS}")
        .selectExpr(f"struct({medians})")
        .scalar()
    )
    deviation_exprs = (
        f"if(bars >= {MIN_BARS}, {name}, pooled.{name}) AS {name}"
        for name in DEVIATION_COLUMNS
    )
    return baselines.withColumn("pooled", pooled).selectExpr("symbol", *deviation_exprs)


def flag_ticks(
    features: DataFrame, baselines: DataFrame, threshold: float = OUTLIER_THRESHOLD
) -> DataFrame:
    """Return one row per outlier bar, with its top-scoring ``reason`` and that ``score`` in baseline deviations."""

    def reversal_size(change_in: str, change_out: str) -> str:
        return f"if({change_in} * {change_out} < 0, least(abs({change_in}), abs({change_out})), 0)"

    # The bar after a spike also has a large move, but it only reverts to the price from two days earlier.
    lasting_move = "least(abs(move_in), abs(two_day_move), abs(move_in + move_out))"
    # Across a gap in the history, the expected price move scales with the square root of the gap length.
    jump_tolerance = (
        f"{LASTING_JUMP_FACTOR} * sqrt(greatest(days_elapsed / {LONG_WEEKEND_DAYS}, 1))"
    )
    scores = {
        "price_spike": f"{reversal_size('move_in', 'move_out')} / move_deviation",
        "unexplained_jump": f"if(after_report, 0, {lasting_move} / move_deviation / ({jump_tolerance}))",
        "stray_high_or_low": "wick / wick_deviation",
        "volume_spike": f"if(after_report, 0, {reversal_size('volume_in', 'volume_out')} / volume_deviation)",
        "negative_volume": f"if(volume < 0, {threshold:f}D, 0)",
        "repeated_bar": f"if(repeats, {threshold:f}D, 0)",
    }
    score_structs = comma_separated(
        f"struct({score} AS score, '{reason}' AS reason)"
        for reason, score in scores.items()
    )
    return (
        features.join(baselines, "symbol")
        .selectExpr(
            *DAY_KEY, "close", "volume", f"inline(array(greatest({score_structs})))"
        )
        .filter(f"score >= {threshold:f}D")
    )


def detect_bad_ticks(prices: DataFrame, reports: DataFrame, layer: Layer) -> DataFrame:
    """Fit per-symbol baselines, save them to ``layer``, and flag the outlier bars."""
    features = materialize(tick_features(prices, reports), "tick-features")
    return flag_ticks(
        features, with_pooled_baselines(layer.save(BASELINES, fit_baselines(features)))
    )
