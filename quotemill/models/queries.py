"""Entry points that build models from a directory of input tables.

Views are returned as lazy DataFrames. Tables are validated against their schema, written to ``warehouse_dir`` (by
default a new warehouse in the shared scratch directory), and read back from there.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from quotemill.models import intermediate, marts
from quotemill.models.catalog import Models
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Table, Warehouse


def daily_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return multi-horizon returns, 20-day volatility and the 52-week high and low for every price bar."""
    return Models.read(spark, data_dir).daily_returns


def technicals_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vendor's eight technical indicators pivoted to one row per symbol and date."""
    return Models.read(spark, data_dir).technicals_wide


def daily_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the average news sentiment and article count per symbol and UTC date."""
    return Models.read(spark, data_dir).daily_sentiment


def trading_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct dates on which any symbol has a price bar."""
    return Models.read(spark, data_dir).trading_calendar


def fund_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily returns of the sector ETFs."""
    return Models.read(spark, data_dir).fund_returns


def macro_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly, annual and monthly macroeconomic series, forward-filled onto the trading calendar."""
    return Models.read(spark, data_dir).macro_daily


def sector_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sector ETF return for each active security and trading day."""
    return Models.read(spark, data_dir).sector_performance


def reported_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarterly earnings that have a report date."""
    return Models.read(spark, data_dir).reported_earnings


def fundamentals_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile history with a non-null ``valid_to``, as a string since many clients can't handle year 9999."""
    return intermediate.format_valid_to(
        Models.read(spark, data_dir).fundamentals_point_in_time
    )


def fundamentals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fundamentals known as of each price bar's date."""
    models = Models.read(spark, data_dir)
    return intermediate.with_point_in_time_financials(
        models.bar_days, versions=models.inputs["fundamental_versions"]
    )


def earnings_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest quarterly earnings reported as of each price bar's date."""
    models = Models.read(spark, data_dir)
    return intermediate.with_point_in_time_financials(
        models.bar_days, reports=models.reported_earnings
    )


def dim_date(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the date dimension covering the full price history."""
    return _build_mart(spark, data_dir, warehouse_dir, marts.DIM_DATE)


def dim_security(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the security dimension from the watchlist and each symbol's latest profile version."""
    return _build_mart(spark, data_dir, warehouse_dir, marts.DIM_SECURITY)


def daily_equity_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the daily fact table: 36 point-in-time columns per active security and trading day."""
    return _build_mart(spark, data_dir, warehouse_dir, marts.FACT)


def risk_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the risk mart: volatility, beta, drawdowns and the distance from the 52-week high."""
    return _build_mart(spark, data_dir, warehouse_dir, marts.RISK_MONITOR)


def watchlist_daily(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the performance mart: daily and period-to-date returns with RSI and sentiment."""
    return _build_mart(spark, data_dir, warehouse_dir, marts.WATCHLIST_DAILY)


def _build_mart(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, mart: Table
) -> DataFrame:
    mart_df = getattr(Models.read(spark, data_dir), mart.name)
    return Warehouse.at(spark, warehouse_dir).layer("marts").save(mart, mart_df)
