"""Watchlist performance views for the leadership dashboard."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import period_start
from quotemill.functions.text import aliased_columns
from quotemill.operators.ordering import (
    latest_per_key,
    sort_without_recompute,
    with_global_row_number,
)


def latest_performance(watchlist_daily: DataFrame) -> DataFrame:
    """Return each security's returns, RSI and sentiment on its own latest trading day, sorted by symbol."""
    return sort_without_recompute(
        latest_per_key(watchlist_daily.drop("close"), ["symbol"], ["date"]), "symbol"
    )


def top_movers(watchlist_daily: DataFrame) -> DataFrame:
    """Rank all securities that traded on the latest day by daily return, descending with nulls first."""
    latest_returns = latest_per_key(
        watchlist_daily.select("symbol", "company_name", "date", "daily_return"),
        ["symbol"],
        ["date"],
    )
    ranked = with_global_row_number(
        latest_returns, [F.desc("date"), F.desc_nulls_first("daily_return"), "symbol"]
    )
    return (
        ranked.filter(F.col("date") == ranked.agg(F.max("date")).scalar())
        .selectExpr(
            "symbol", "company_name", "daily_return", "int(position) AS position"
        )
        .orderBy("position")
    )


def sector_heatmap(watchlist_daily: DataFrame) -> DataFrame:
    """Aggregate return statistics and breadth by sector and month, from each security's last month-to-date return."""
    monthly_returns = (
        watchlist_daily.selectExpr(
            "*", f"{period_start('date', 'month')} AS month_start"
        )
        .groupBy("symbol", "sector", "month_start")
        .agg(*aliased_columns(monthly_return="max_by(mtd_return, date)"))
    )
    return monthly_returns.groupBy("sector", "month_start").agg(
        *aliased_columns(
            securities="count(*)",
            advancers="count_if(monthly_return > 0)",
            decliners="count_if(monthly_return < 0)",
            avg_return="avg(monthly_return)",
            best_return="max(monthly_return)",
            worst_return="min(monthly_return)",
        )
    )
