"""Live news sentiment per symbol and day, both standalone and joined to the daily close."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import quarter_label
from quotemill.models.intermediate import (
    filter_active,
    daily_sentiment,
    with_publication_date,
)
from quotemill.operators.ordering import latest_per_key
from quotemill.operators.reshape import union_all
from quotemill.operators.series import DAY_KEY
from quotemill.session import run_concurrently, materialize
from quotemill.sources.feeds import PRICES
from quotemill.sources.warehouse import (
    SYMBOL_PARTITIONING,
    Layer,
    Table,
    Warehouse,
    find_upsert_candidates,
)
from quotemill.staging import views
from quotemill.staging.views import ARTICLE_KEY, DELIVERY_ORDER
from quotemill.streaming.runner import computed_once, start_live_query

_SYMBOL_DATE_SCHEMA = {"symbol": "string", "date": "date"}
_BY_QUARTER = {**SYMBOL_PARTITIONING, "quarter": quarter_label("date")}

ARTICLES = Table(
    "articles",
    {
        "symbol": "string",
        "url": "string",
        "loaded_at": "timestamp",
        "delivery_id": "bigint",
        "article_published_at": "timestamp",
        "ticker_sentiment_score": "double",
        "overall_sentiment_score": "double",
    },
    partition_by={
        **SYMBOL_PARTITIONING,
        "quarter": f"coalesce({quarter_label('article_published_at')}, 'undated')",
    },
)
BARS = Table(
    "bars",
    {**_SYMBOL_DATE_SCHEMA, "close": "double", "loaded_at": "timestamp"},
    _BY_QUARTER,
)
SENTIMENT = Table(
    "daily_sentiment",
    {
        **_SYMBOL_DATE_SCHEMA,
        "avg_ticker_sentiment": "double",
        "avg_overall_sentiment": "double",
        "article_count": "bigint",
    },
    _BY_QUARTER,
)
PRICE_SENTIMENT = Table(
    "price_sentiment",
    {
        **_SYMBOL_DATE_SCHEMA,
        "close": "double",
        "avg_ticker_sentiment": "double",
        "article_count": "bigint",
    },
    _BY_QUARTER,
)


def start_daily_sentiment(
    warehouse: Warehouse, raw_news: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that maintains daily sentiment from new, redelivered and revised articles."""
    return start_live_query(
        _parse_deliveries(raw_news), warehouse, SENTIMENT, update_sentiment, every
    )


def update_sentiment(layer: Layer, deliveries: DataFrame) -> None:
    """Reaggregate the symbol-days that gained or lost an article, so a revision retracts the previous version."""
    affected_partitions, affected_days = _upsert_articles(layer, deliveries)
    layer.revise(
        SENTIMENT,
        affected_partitions,
        affected_days,
        _aggregate_daily_sentiment(layer, affected_partitions, affected_days),
    )


def start_price_sentiment(
    warehouse: Warehouse,
    raw_prices: DataFrame,
    raw_news: DataFrame,
    watchlist: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Start the streaming query that joins each active security's daily close to that day's sentiment.

    Either side may arrive first. A stream-stream outer join can neither wait indefinitely nor update a row it has
    already emitted, so both streams feed one query that stores each side as a table.
    """
    bars = views.closes(
        views.parse_current_rows(raw_prices, PRICES, "close"), "loaded_at"
    )
    update_fn = partial(update_price_sentiment, watchlist=watchlist)
    return start_live_query(
        union_all([bars, _parse_deliveries(raw_news)]),
        warehouse,
        PRICE_SENTIMENT,
        update_fn,
        every,
    )


def update_price_sentiment(
    layer: Layer, arrivals: DataFrame, watchlist: DataFrame
) -> None:
    """Upsert bars (rows with a null url) and articles, then recompute the join for symbol-days affected by either."""
    with computed_once(filter_active(arrivals, watchlist)) as active_df:
        bars = active_df.filter("url IS NULL")
        deliveries = active_df.filter("url IS NOT NULL")
        deduplicate_bars = partial(
            latest_per_key, keys=DAY_KEY, recency=["loaded_at", "close"]
        )
        bar_partitions, (news_partitions, news_days) = run_concurrently(
            layer.spark,
            lambda: layer.upsert(
                BARS, bars.selectExpr(*BARS.schema), deduplicate_bars, keys=DAY_KEY
            ),
            lambda: _upsert_articles(layer, deliveries.selectExpr(*ARTICLES.schema)),
        )
        affected_partitions = bar_partitions | news_partitions
        with computed_once(
            news_days.union(bars.select(*DAY_KEY)).distinct()
        ) as affected_days:
            closes = layer.read(BARS, affected_partitions).join(
                affected_days, DAY_KEY, "semi"
            )
            joined_df = closes.join(
                _aggregate_daily_sentiment(layer, affected_partitions, affected_days),
                DAY_KEY,
                "left",
            ).fillna({"article_count": 0})
            layer.revise(
                PRICE_SENTIMENT,
                affected_partitions,
                affected_days,
                joined_df.selectExpr(*PRICE_SENTIMENT.schema),
            )


def _parse_deliveries(raw_news: DataFrame) -> DataFrame:
    return views.parse_news_deliveries(raw_news, *views.SENTIMENT_COLUMNS).selectExpr(
        *ARTICLES.schema
    )


def _upsert_articles(layer: Layer, deliveries: DataFrame) -> tuple[set[str], DataFrame]:
    """Upsert the deliveries and return the partitions and symbol-days that may have gained or lost an article."""
    existing_articles = layer.read(
        ARTICLES, layer.partitions_with(ARTICLES, deliveries)
    )
    partition_source_cols = ["symbol", "article_published_at"]
    redelivered = materialize(
        find_upsert_candidates(deliveries, existing_articles, ARTICLE_KEY).select(
            *partition_source_cols
        ),
        "sent-again",
    )
    deduplicate_articles = partial(
        latest_per_key, keys=ARTICLE_KEY, recency=DELIVERY_ORDER
    )
    affected_partitions = layer.upsert(
        ARTICLES, deliveries, deduplicate_articles, redelivered, keys=ARTICLE_KEY
    )
    return (
        affected_partitions,
        with_publication_date(
            deliveries.select(*partition_source_cols).union(redelivered)
        )
        .select(*DAY_KEY)
        .distinct(),
    )


def _aggregate_daily_sentiment(
    layer: Layer, partitions: set[str], symbol_days: DataFrame
) -> DataFrame:
    """Aggregate sentiment for the given symbol-days.

    Spark pushes the semi join below the aggregation when ``symbol_days`` is small enough to broadcast.
    """
    return daily_sentiment(layer.read(ARTICLES, partitions)).join(
        symbol_days, DAY_KEY, "semi"
    )
