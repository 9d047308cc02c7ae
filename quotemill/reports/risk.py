"""Watchlist-wide risk monitoring views."""

from statistics import NormalDist

from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.models.intermediate import SHORT_VOLATILITY_DAYS
from quotemill.operators.ordering import latest_per_key, sort_without_recompute
from quotemill.operators.series import SYMBOL_DATE_WINDOW, DAY_KEY


def latest_risk(risk_monitor: DataFrame) -> DataFrame:
    """Return each security's risk metrics on its own latest trading day, sorted by symbol."""
    return sort_without_recompute(
        latest_per_key(risk_monitor.drop("close"), ["symbol"], ["date"]), "symbol"
    )


def volatility_trend(risk_monitor: DataFrame) -> DataFrame:
    """Return each security's 20-day and 60-day volatility, sorted by symbol and date for charting."""
    return sort_without_recompute(
        risk_monitor.selectExpr(*DAY_KEY, "volatility_20d", "volatility_60d"), *DAY_KEY
    )


def sector_concentration(fact: DataFrame) -> DataFrame:
    """Compute each sector's daily market cap weight and the daily Herfindahl index of those weights."""
    sector_totals = fact.groupBy("date", "sector").agg(
        *aliased_columns(
            securities="count(*)",
            market_cap="sum(if(market_cap > 0, market_cap, NULL))",
        )
    )
    return sector_totals.selectExpr(
        "*", "market_cap / sum(market_cap) OVER (PARTITION BY date) AS weight"
    ).selectExpr("*", "sum(weight * weight) OVER (PARTITION BY date) AS concentration")


def value_at_risk_backtest(fact: DataFrame, confidence: float = 0.99) -> DataFrame:
    """Count each security's value at risk (VaR) breaches at the given ``confidence`` level.

    VaR is derived from the previous day's volatility, assuming zero-mean normal returns, and only applies once the
    volatility window is full. ``excess`` is the z-score of the breach count relative to its expected value.
    """
    tail_prob = 1 - confidence
    threshold_expr = f"{NormalDist().inv_cdf(tail_prob)!r}D * lag(volatility_20d) {SYMBOL_DATE_WINDOW}"
    return (
        fact.selectExpr(
            "symbol",
            "daily_return",
            f"{threshold_expr} AS worst_expected",
            f"row_number() {SYMBOL_DATE_WINDOW} - 2 AS known",
        )
        .filter(
            f"known >= {SHORT_VOLATILITY_DAYS} AND daily_return IS NOT NULL AND worst_expected IS NOT NULL"
        )
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                days="count(*)", breaches="count_if(daily_return < worst_expected)"
            )
        )
        .selectExpr(
            "*",
            f"(breaches - days * {tail_prob!r}D) / sqrt(days * {tail_prob * confidence!r}D) AS excess",
        )
    )
