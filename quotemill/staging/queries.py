"""Staging job entry points that run on a directory of input tables.

Each job writes its cast failures to the quarantine layer of ``warehouse_dir``, which defaults to a new
warehouse in the shared scratch directory, so that no value is silently converted to null.
"""

import logging
from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from quotemill.operators.reshape import union_all
from quotemill.session import materialize
from quotemill.sources import feeds
from quotemill.sources.inputs import Inputs
from quotemill.sources.warehouse import Warehouse
from quotemill.staging import views
from quotemill.staging.records import CAST_ERRORS_COLUMN

logger = logging.getLogger(__name__)


def stage_prices(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return typed daily price bars from either of the vendor's record formats."""
    return _stage_table(
        spark, data_dir, warehouse_dir, feeds.PRICES, views.stage_prices
    )


def stage_technicals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Unpivot the four technical feeds into a long-format table of eight indicators."""
    return _stage_table(
        spark, data_dir, warehouse_dir, feeds.TECHNICALS, views.stage_technicals
    )


def stage_overview(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return company profiles with string attributes and numeric fundamentals."""
    return _stage_table(
        spark, data_dir, warehouse_dir, feeds.OVERVIEW, views.stage_overview
    )


def stage_earnings(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return typed annual and quarterly earnings reports."""
    return _stage_table(
        spark, data_dir, warehouse_dir, feeds.EARNINGS, views.stage_earnings
    )


def stage_news(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest typed delivery per symbol and URL, with the article's sentiment score for that symbol."""
    return _stage_table(spark, data_dir, warehouse_dir, feeds.NEWS, views.stage_news)


def stage_macro(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the three macroeconomic series as one long-format table."""
    return _stage_table(spark, data_dir, warehouse_dir, feeds.MACRO, views.stage_macro)


def cast_failures(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Quarantine and return the cast failures from all six raw tables. Any cast failure blocks a build."""
    inputs = Inputs(spark, data_dir)
    failures_df = union_all(
        _get_cast_failures(inputs[table.name], table) for table in feeds.RAW_TABLES
    )
    return (
        Warehouse.at(spark, warehouse_dir)
        .layer("quarantine")
        .save(views.CAST_FAILURES, failures_df)
    )


def _get_cast_failures(raw_df: DataFrame, table: feeds.RawTable) -> DataFrame:
    return views.cast_failures(
        views.parse_current_rows(raw_df, table, CAST_ERRORS_COLUMN), table
    )


def _stage_table(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    table: feeds.RawTable,
    view: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Parse and materialize the table once, then derive both the cast failure report and the staging view from it."""
    typed_df = materialize(
        views.parse_with_errors(Inputs(spark, data_dir)[table.name], table), table.name
    )
    warehouse = Warehouse.at(spark, warehouse_dir)
    failures_table = replace(views.CAST_FAILURES, name=f"{table.name}_cast_failures")
    warehouse.layer("quarantine").save(
        failures_table, views.cast_failures(typed_df, table)
    )
    logger.info(
        "Untypable values are listed in %s/quarantine/%s.",
        warehouse.root,
        failures_table.name,
    )
    return view(typed_df)
