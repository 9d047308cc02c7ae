"""Report queries that run directly on a directory of input tables. Each builds only the part of a mart it needs."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from quotemill.models import marts
from quotemill.models.catalog import Models
from quotemill.models.intermediate import FUNDAMENTAL_COLUMNS
from quotemill.operators import series
from quotemill.reports import export, leadership, research, risk
from quotemill.session import new_scratch_path
from quotemill.sources.feeds import NEWS
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Warehouse
from quotemill.staging.views import SENTIMENT_COLUMNS


def latest_fundamentals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest point-in-time fundamentals for each active security."""
    return research.latest_fundamentals(
        Models.read(spark, data_dir).metrics(*FUNDAMENTAL_COLUMNS)
    )


def recent_earnings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active security's eight most recent earnings reports that appear in the daily fact table."""
    return research.recent_earnings(
        Models.read(spark, data_dir).metrics(*research.EARNINGS_REPORT_COLUMNS)
    )


def sentiment_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing 7-day and 30-day news sentiment per symbol."""
    return research.sentiment_trend(
        Models.read(spark, data_dir).typed(NEWS, *SENTIMENT_COLUMNS)
    )


def latest_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest risk metrics for each active security."""
    return risk.latest_risk(Models.read(spark, data_dir).risk_monitor)


def volatility_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20-day and 60-day volatility series for all active securities."""
    fact = Models.read(spark, data_dir).metrics("daily_return", "volatility_20d")
    return risk.volatility_trend(
        series.with_volatility(fact, marts.LONG_VOLATILITY_DAYS)
    )


def sector_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's share of the watchlist's market cap per trading day."""
    return risk.sector_concentration(
        Models.read(spark, data_dir).metrics("sector", "market_cap")
    )


def value_at_risk_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each active security's breaches of the 99% value at risk (VaR) implied by its 20-day volatility."""
    return risk.value_at_risk_backtest(
        Models.read(spark, data_dir).metrics("daily_return", "volatility_20d")
    )


def latest_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest daily and period-to-date returns for each active security."""
    return leadership.latest_performance(Models.read(spark, data_dir).watchlist_daily)


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active securities by their return on the latest trading day."""
    models = Models.read(spark, data_dir)
    return leadership.top_movers(
        models.metrics("daily_return").join(models.watchlist, "symbol")
    )


def sector_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly return and breadth by sector."""
    fact = Models.read(spark, data_dir).metrics("sector", "close")
    return leadership.sector_heatmap(
        series.with_period_to_date(fact, marts.PERIOD_RETURNS)
    )
