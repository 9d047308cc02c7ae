"""Predefined ingest jobs that read from a directory of input tables.

Jobs that write take a ``warehouse_dir``. If it is omitted, they create a warehouse in the shared scratch directory.
"""

import logging
from collections.abc import Iterable, Sequence
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.text import comma_separated, quoted
from quotemill.ingest import restatements
from quotemill.ingest.backfill import backfill
from quotemill.ingest.compaction import COMPACTED_NEWS, compact_deliveries
from quotemill.ingest.raw import select_raw_table
from quotemill.ingest.validation import (
    select_accepted_documents,
    deduplicate_and_validate,
)
from quotemill.session import run_concurrently, materialize
from quotemill.sources import feeds
from quotemill.sources.inputs import SCHEMAS, Inputs
from quotemill.sources.warehouse import Table, Warehouse
from quotemill.staging.records import VOLUME_COLUMNS, parse_fields

logger = logging.getLogger(__name__)

ACCEPTED_RESPONSES = Table("accepted_responses", SCHEMAS["responses"])


def classify_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each rejected response as ``throttled``, ``quota`` or ``hard``, with the vendor's notice if present."""
    rejected_df = deduplicate_and_validate(Inputs(spark, data_dir)["responses"]).filter(
        "NOT accepted"
    )
    return rejected_df.select(
        "response_id", "endpoint", "symbol", "outcome", "notice_key", "message"
    )


def backfill_selected(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    symbols: Iterable[str] | None = None,
    feed_names: str | Iterable[str] = "prices, technicals,rsi,economic",
) -> DataFrame:
    """Backfill the given feeds and symbols (by default, the active watchlist) and return the selected responses."""
    inputs = Inputs(spark, data_dir)
    selected_symbols = (
        inputs["watchlist"].filter("is_active") if symbols is None else symbols
    )
    result = backfill(
        Warehouse.at(spark, warehouse_dir), inputs, selected_symbols, feed_names
    )
    return result.screened.select(
        "response_id", "endpoint", "symbol", "run_date", "accepted", "rows_upserted"
    )


def compact_news(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate news by symbol and URL, saving the latest delivery with its delivery count and first load time."""
    layer = Warehouse.at(spark, warehouse_dir).layer("raw")
    return layer.save(
        COMPACTED_NEWS, compact_deliveries(Inputs(spark, data_dir)["raw_news"])
    )


def price_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing prices that loading the responses would overwrite with a different value."""
    inputs = Inputs(spark, data_dir)
    return restatements.find_price_restatements(
        inputs["raw_prices"], inputs["responses"]
    )
