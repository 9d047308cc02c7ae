"""Price sensitivity to the market, earnings reports and news sentiment."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.ratios import correlation, pair_count, relative_change
from quotemill.functions.text import aliased_columns
from quotemill.operators.series import (
    SYMBOL_DATE_WINDOW,
    DAY_KEY,
    trailing_window,
    with_daily_return,
)
from quotemill.operators.temporal import as_of_join


def filter_by_symbol(closes: DataFrame, symbol: str) -> DataFrame:
    """Return one symbol's series. It has at most one row per calendar day, so it is always safe to broadcast."""
    return closes.filter(F.col("symbol") == F.lit(symbol))


def compute_rolling_beta(
    closes: DataFrame, benchmark: DataFrame, window_size: int = 60, min_pairs: int = 20
) -> DataFrame:
    """Compute rolling beta and correlation against a benchmark, over the trailing days on which both have a return."""

    def compute_returns(series: DataFrame) -> DataFrame:
        return with_daily_return(series).filter("daily_return IS NOT NULL")

    rolling_window = trailing_window(window_size)
    return (
        compute_returns(closes)
        .join(
            F.broadcast(
                compute_returns(benchmark).selectExpr("date", "daily_return AS market")
            ),
            "date",
        )
        .selectExpr(
            *DAY_KEY,
            f"least(row_number() {SYMBOL_DATE_WINDOW}, {window_size:d}) AS pairs",
            f"covar_pop(daily_return, market) {rolling_window} AS covariance",
            f"var_pop(daily_return) {rolling_window} AS own_variance",
            f"var_pop(market) {rolling_window} AS market_variance",
        )
        .selectExpr("*", f"if(pairs >= {min_pairs:d}, covariance, NULL) AS shared")
        .selectExpr(
            *DAY_KEY,
            "pairs",
            "try_divide(shared, market_variance) AS beta",
            "try_divide(shared, sqrt(own_variance * market_variance)) AS correlation",
        )
    )


def compute_earnings_reaction(
    closes: DataFrame, reports: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Compute 1- and 5-bar returns from the last close before each earnings report, plus the 5-bar benchmark return.

    Forward closes are precomputed on each bar, so a report needs only one as-of lookup, on the day before its date.
    """
    lead_columns = f"lead(close) {SYMBOL_DATE_WINDOW} AS first, lead(close, 5) {SYMBOL_DATE_WINDOW} AS fifth, lead(date, 5) {SYMBOL_DATE_WINDOW} AS fifth_date"
    base_bars = closes.selectExpr(
        *DAY_KEY, f"struct(date AS base_date, close, {lead_columns}) AS base"
    )
    report_lookups = reports.selectExpr(
        "symbol",
        "reported_date - 1 AS date",
        "fiscal_date_ending",
        "reported_date",
        "surprise_percentage",
    )
    return (
        as_of_join(report_lookups, {"base": base_bars}, ["symbol"], "date")
        .filter("base IS NOT NULL")
        .selectExpr("*", "base.*")
        .join(
            F.broadcast(
                benchmark.selectExpr("date AS base_date", "close AS market_base")
            ),
            "base_date",
            "left",
        )
        .join(
            F.broadcast(
                benchmark.selectExpr("date AS fifth_date", "close AS market_fifth")
            ),
            "fifth_date",
            "left",
        )
        .selectExpr(
            "symbol",
            "fiscal_date_ending",
            "reported_date",
            "base_date",
            "surprise_percentage",
            f"{relative_change('first', 'close')} AS return_1d",
            f"{relative_change('fifth', 'close')} AS return_5d",
            f"{relative_change('market_fifth', 'market_base')} AS market_return_5d",
        )
    )


def compute_sentiment_return_correlation(
    fact: DataFrame, min_pairs: int = 10
) -> DataFrame:
    """Correlate each security's news sentiment with its return on the same trading day and on the next."""
    agg_exprs = {}
    for horizon, return_column in (
        ("same_day", "daily_return"),
        ("next_day", "next_return"),
    ):
        agg_exprs[f"{horizon}_pairs"] = pair_count(
            "avg_ticker_sentiment", return_column
        )
        agg_exprs[f"{horizon}_corr"] = correlation(
            "avg_ticker_sentiment", return_column, min_pairs
        )
    with_next_return = fact.selectExpr(
        "*", f"lead(daily_return) {SYMBOL_DATE_WINDOW} AS next_return"
    )
    return with_next_return.groupBy("symbol").agg(*aliased_columns(**agg_exprs))
