"""Compaction of an append-only news table that has one row per article delivery."""

from pyspark.sql import DataFrame

from quotemill.functions.text import aliased_columns
from quotemill.sources.warehouse import Table

COMPACTED_NEWS = Table(
    "compacted_news",
    {
        "symbol": "string",
        "url": "string",
        "delivery_id": "bigint",
        "record": "string",
        "source_s3_key": "string",
        "loaded_at": "timestamp",
        "first_loaded_at": "timestamp",
        "deliveries": "bigint",
    },
)


def compact_deliveries(raw_news: DataFrame) -> DataFrame:
    """Return the latest delivery per symbol and URL, with the distinct delivery count and the first load time.

    The distinct count needs two shuffles, so it runs on the keys alone and the records are shuffled only once.
    """
    key_cols = ["symbol", "url"]
    by_article = raw_news.groupBy(*key_cols)
    latest_expr = "max_by(struct(delivery_id, record, source_s3_key, loaded_at), struct(loaded_at, delivery_id))"
    counts_df = by_article.agg(
        *aliased_columns(
            first_loaded_at="min(loaded_at)", deliveries="count(DISTINCT delivery_id)"
        )
    )
    return (
        by_article.agg(*aliased_columns(last=latest_expr))
        .join(counts_df, key_cols)
        .selectExpr(*key_cols, "last.*", "first_loaded_at", "deliveries")
    )
