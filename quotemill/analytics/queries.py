"""Predefined analytics queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession
from quotemill.analytics import (
    bars,
    estimates,
    indicators,
    portfolios,
    relatives,
    sensitivity,
)
from quotemill.models.catalog import Models
from quotemill.models.intermediate import filter_active
from quotemill.operators.series import filter_positive_closes, with_daily_return
from quotemill.sources.feeds import PRICES
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Warehouse
from quotemill.staging import views
from quotemill.staging.records import MENTIONS_COLUMN


def bollinger_from_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 20-day Bollinger bands for each symbol from its positive closes."""
    return indicators.compute_bollinger_bands(
        filter_positive_closes(Models.read(spark, data_dir).closes)
    )


def rsi_from_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day relative strength index for each symbol from its positive closes."""
    return indicators.compute_rsi(
        filter_positive_closes(Models.read(spark, data_dir).closes)
    )


def macd_from_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MACD (12, 26, 9), its signal line and histogram for each symbol from its positive closes."""
    return indicators.macd(filter_positive_closes(Models.read(spark, data_dir).closes))


def adx_from_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 14-day average directional index for each symbol from its highs, lows and closes."""
    return indicators.compute_adx(Models.read(spark, data_dir).stage_prices)


def indicator_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each vendor indicator against the values computed from the symbol's price bars."""
    models = Models.read(spark, data_dir)
    return indicators.reconcile_indicators(models.stage_prices, models.stage_technicals)


def split_adjusted_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bar adjusted for subsequent stock splits."""
    return bars.adjust_for_splits(Models.read(spark, data_dir).stage_prices)


def total_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each symbol's daily and cumulative total return, adjusted for splits and with dividends reinvested."""
    return bars.compute_total_returns(Models.read(spark, data_dir).stage_prices)


def period_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly, monthly and yearly bars for each symbol."""
    return bars.aggregate_period_bars(Models.read(spark, data_dir).stage_prices)


def drawdown_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active security's drawdown episodes, with their depth and recovery date."""
    return bars.find_drawdown_episodes(
        filter_positive_closes(Models.read(spark, data_dir).active_closes)
    )


def sentiment_return_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each active security's news sentiment with its same-day and next-day returns."""
    fact = Models.read(spark, data_dir).metrics("daily_return", "avg_ticker_sentiment")
    return sensitivity.compute_sentiment_return_correlation(fact)


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly returns of active securities ranked into quintiles by each of five point-in-time signals."""
    models = Models.read(spark, data_dir)
    return portfolios.backtest_signals(
        models.metrics("close", *portfolios.SIGNALS), _get_adjusted_closes(models)
    )


def peer_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active security's three most correlated peers within its industry."""
    models = Models.read(spark, data_dir)
    return relatives.compute_peer_correlations(
        models.metrics("daily_return"), models.dim_security
    )


def co_mention_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group companies that are linked, directly or transitively, by frequent co-mentions in the news."""
    return relatives.find_co_mention_groups(
        views.stories(Inputs(spark, data_dir)["raw_news"], MENTIONS_COLUMN)
    )


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate tail and median quantiles of daily returns by sector and year, as a basis for value at risk."""
    return estimates.estimate_return_quantiles(
        Models.read(spark, data_dir).metrics("sector", "daily_return")
    )


def approx_news_coverage(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Write monthly story and symbol sketches per news source, then estimate coverage from the saved table."""
    deliveries = views.parse_news_deliveries(
        Inputs(spark, data_dir)["raw_news"], "news_source", "article_published_at"
    )
    layer = Warehouse.at(spark, warehouse_dir).layer("analytics")
    return estimates.estimate_news_coverage(
        layer.save(
            estimates.COVERAGE_SUMMARIES, estimates.build_coverage_summaries(deliveries)
        )
    )


def _get_adjusted_closes(models: Models) -> DataFrame:
    closes = views.closes(
        models.typed(PRICES, "close", "split_coefficient"), "split_coefficient"
    )
    return bars.with_adjusted_close(filter_active(closes, models.watchlist))
