"""Entry points that fit models on a directory of input tables.

Fitted models are saved to the ``learned`` layer of ``warehouse_dir``, which defaults to a new warehouse in the shared
scratch directory.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from quotemill.learning import bad_ticks, clusters, factor, headlines, volatility
from quotemill.models.catalog import Models
from quotemill.operators.series import filter_positive_closes
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Layer, Warehouse
from quotemill.staging import views


def market_factor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each active security's loading on the first principal component of returns."""
    return factor.fit_market_factor(_read_active_closes(spark, data_dir))


def risk_clusters(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Group active securities into four clusters by volatility and maximum drawdown."""
    return clusters.fit_risk_clusters(
        _read_active_closes(spark, data_dir), _get_model_layer(spark, warehouse_dir)
    )


def bad_tick_detection(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Flag bars, across all symbols, that pass the rule-based checks but are likely vendor errors."""
    models = Models.read(spark, data_dir)
    return bad_ticks.detect_bad_ticks(
        models.stage_prices,
        models.reported_earnings,
        _get_model_layer(spark, warehouse_dir),
    )


def _read_active_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_positive_closes(Models.read(spark, data_dir).active_closes)


def _get_model_layer(spark: SparkSession, warehouse_dir: str | None) -> Layer:
    return Warehouse.at(spark, warehouse_dir).layer("learned")
