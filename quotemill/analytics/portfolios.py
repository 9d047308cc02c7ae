"""Portfolios built from the daily fact table: signal quintiles and a market-cap-weighted index."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.functions.dates import period_start
from quotemill.functions.ratios import snap_to_zero
from quotemill.functions.text import aliased_columns
from quotemill.operators.ordering import with_global_row_number
from quotemill.operators.series import SYMBOL_DATE_WINDOW, DAY_KEY
from quotemill.session import materialize

SIGNALS = (
    "return_60d",
    "volatility_20d",
    "pe_ratio",
    "earnings_surprise_pct",
    "avg_ticker_sentiment",
)
QUINTILES = 5
SIGNAL_DECIMALS = 9
MEAN_ZERO_TOLERANCE = 1e-9
INDEX_ZERO_TOLERANCE = 1e-12
INDEX_BASE = 100

_MONTH_START = period_start("date", "month")


def backtest_signals(fact: DataFrame, adjusted_prices: DataFrame) -> DataFrame:
    """Backtest quintile portfolios for each signal, rebalancing on the last trading day of every month.

    ``adjusted_prices`` holds the split-adjusted bars of the securities in ``fact``. Tied signal values share a
    quintile. A security that stops trading is held at its last price to avoid survivorship bias. ``growth`` compounds
    each quintile's mean returns. Ranking uses a distributed sort, so no single task holds all securities for a date.
    """
    last_close = "max_by(adj_close, if(adj_close > 0, date, NULL))"
    month_ends = adjusted_prices.groupBy(
        "symbol", *aliased_columns(month=_MONTH_START)
    ).agg(*aliased_columns(last_day="max(date)", price=last_close))
    month_ends = materialize(month_ends, "month-ends")
    # One row per month, so the unpartitioned window and the broadcast stay small.
    rebalance_dates = (
        month_ends.groupBy("month")
        .agg(*aliased_columns(date="max(last_day)"))
        .selectExpr("*", "lead(month) OVER (ORDER BY month) AS next_month")
        .filter("next_month IS NOT NULL")
    )
    prices = month_ends.filter("price IS NOT NULL").selectExpr(
        "symbol",
        "month",
        "price",
        "lead(struct(month, price)) OVER (PARTITION BY symbol ORDER BY month) AS next",
    )
    forward_return = "if(next.month = next_month, next.price / price - 1, 0)"
    constituents = (
        fact.filter("close > 0")
        .join(F.broadcast(rebalance_dates), "date")
        .join(prices, ["symbol", "month"])
        .selectExpr("date AS rebalance_date", f"{forward_return} AS gain", *SIGNALS)
        .unpivot(["rebalance_date", "gain"], list(SIGNALS), "signal", "value")
        .filter("abs(value) < double('Infinity')")
        .withColumn("value", F.round("value", SIGNAL_DECIMALS))
    )
    group_keys = ["signal", "rebalance_date"]
    tie_groups = with_global_row_number(
        constituents, ["signal", "rebalance_date", "value"]
    ).groupBy(*group_keys, "value")
    tie_groups = tie_groups.agg(
        *aliased_columns(first="min(position)", members="count(*)", gain="sum(gain)")
    )
    universe_stats = tie_groups.groupBy(*group_keys).agg(
        *aliased_columns(start="min(first)", size="sum(members)", total="sum(gain)")
    )
    quintile_aggs = aliased_columns(
        members="sum(members)",
        mean_return=snap_to_zero("sum(gain) / sum(members)", MEAN_ZERO_TOLERANCE),
        universe_return=snap_to_zero("max(total / size)", MEAN_ZERO_TOLERANCE),
    )
    cumulative_window = Window.partitionBy("signal", "quintile").orderBy(
        "rebalance_date"
    )
    return (
        tie_groups.join(F.broadcast(universe_stats), group_keys)
        .groupBy(
            *group_keys,
            *aliased_columns(
                quintile=f"int(1 + {QUINTILES} * (first - start) DIV size)"
            ),
        )
        .agg(*quintile_aggs)
        .withColumn(
            "growth", F.product(1 + F.col("mean_return")).over(cumulative_window)
        )
    )


def build_watchlist_index(
    fact: DataFrame, adjusted_prices: DataFrame, benchmark: DataFrame
) -> DataFrame:
    """Build a cap-weighted index from ``fact``, with daily sector weights, contributions and the benchmark return.

    Each security is weighted by the market cap of its previous row, however stale, to avoid look-ahead bias. Returns
    are split-adjusted. The date windows run over one row per date and sector, so their input stays small.
    """
    constituents = (
        fact.selectExpr(
            "*",
            f"lag(close) {SYMBOL_DATE_WINDOW} AS last_close",
            f"lag(market_cap) {SYMBOL_DATE_WINDOW} AS worth",
        )
        .filter(
            "close > 0 AND last_close > 0 AND worth > 0 AND worth < double('Infinity')"
        )
        .join(adjusted_prices.select(*DAY_KEY, "adj_return"), DAY_KEY)
    )
    date_window = "OVER (PARTITION BY date)"
    metric_columns = (
        "weight",
        "contribution",
        "index_return",
        "index_level",
        "market_return",
    )
    growth_factor = F.expr("if(is_first_of_day, 1 + index_return, 1)")
    return (
        constituents.groupBy("date", "sector")
        .agg(
            *aliased_columns(
                members="count(*)", value="sum(worth)", gain="sum(worth * adj_return)"
            )
        )
        .selectExpr(
            "*",
            f"value / sum(value) {date_window} AS weight",
            f"gain / sum(value) {date_window} AS contribution",
        )
        .selectExpr(
            "*",
            f"sum(contribution) {date_window} AS index_return",
            "row_number() OVER (PARTITION BY date ORDER BY sector) = 1 AS is_first_of_day",
        )
        .withColumn(
            "index_level",
            INDEX_BASE * F.product(growth_factor).over(Window.orderBy("date")),
        )
        .join(
            F.broadcast(benchmark.selectExpr("date", "daily_return AS market_return")),
            "date",
            "left",
        )
        .select(
            "date",
            "sector",
            "members",
            *aliased_columns(
                **{
                    name: snap_to_zero(name, INDEX_ZERO_TOLERANCE)
                    for name in metric_columns
                }
            ),
        )
    )
