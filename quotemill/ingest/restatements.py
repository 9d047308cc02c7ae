"""Audit of stored closing prices that a load would overwrite with a different value."""

from pyspark.sql import DataFrame

from quotemill.ingest.raw import explode_entries
from quotemill.ingest.validation import (
    select_accepted_documents,
    deduplicate_and_validate,
)
from quotemill.operators.ordering import with_lag
from quotemill.sources.feeds import PRICES
from quotemill.staging.records import parse_fields


def find_price_restatements(raw_prices: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each price bar delivery whose close differs from the previous one, using a null-safe numeric comparison.

    The stored row is ordered first regardless of its load time, followed by the accepted responses in fetch order.
    """
    documents_df = select_accepted_documents(
        deduplicate_and_validate(responses.filter("endpoint = 'daily_prices'"))
    )
    incoming_df = explode_entries(documents_df, "fetched_at").selectExpr(
        "symbol", "item AS trade_date", "response_id", "fetched_at", "record"
    )
    stored_df = raw_prices.selectExpr(
        "symbol",
        "trade_date",
        "bigint(NULL) AS response_id",
        "TIMESTAMP '0001-01-01' AS fetched_at",
        "record",
    )
    deliveries_df = parse_fields(stored_df.unionByName(incoming_df), PRICES, "close")
    key_cols = list(PRICES.keys)
    return (
        with_lag(
            deliveries_df,
            key_cols,
            ["fetched_at", "response_id"],
            "struct(close)",
            "before",
        )
        .filter("before IS NOT NULL AND before.close IS DISTINCT FROM close")
        .selectExpr(
            *key_cols,
            "response_id",
            "fetched_at",
            "before.close AS old_close",
            "close AS new_close"
        )
    )
