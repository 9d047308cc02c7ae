"""News bursts: runs of at least three articles for a symbol, each within six hours of the previous one."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import quarter_label
from quotemill.functions.text import aliased_columns
from quotemill.sources.warehouse import SYMBOL_PARTITIONING, Layer, Table, Warehouse
from quotemill.staging import views
from quotemill.streaming.runner import start_live_query

GAP_SECONDS = 6 * 60 * 60
MIN_EVENTS = 3

_RUN_SCHEMA = {
    "symbol": "string",
    "burst_start": "timestamp",
    "burst_end": "timestamp",
    "events": "bigint",
}
RUNS = Table(
    "runs",
    _RUN_SCHEMA,
    partition_by={**SYMBOL_PARTITIONING, "quarter": quarter_label("burst_end")},
)
BURSTS = Table("news_bursts", _RUN_SCHEMA, RUNS.partition_by)


def start_news_bursts(
    warehouse: Warehouse, raw_news: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that maintains news bursts, including those still open.

    Redeliveries are deduplicated in Spark's state store unless their publication time changed. They can arrive at
    any time, so the state store keeps one small entry per distinct article on disk indefinitely.
    """
    deliveries = views.parse_news_deliveries(raw_news, "article_published_at")
    events = deliveries.selectExpr(
        "symbol", "url", "article_published_at AS at"
    ).filter("at IS NOT NULL")
    return start_live_query(
        events.dropDuplicates(), warehouse, BURSTS, update_bursts, every
    )


def update_bursts(layer: Layer, events: DataFrame) -> None:
    """Merge new events into each symbol's runs, from the earliest affected partition onward.

    Short runs are stored too, since they may later grow or merge. Events are pre-aggregated into time slots as long
    as the session gap, so all events in a slot belong to one run. Even a heavily skewed symbol therefore contributes
    at most four rows per day to the window function.
    """
    lookback_bounds = events.selectExpr(
        "symbol", f"at - INTERVAL {GAP_SECONDS} SECONDS AS burst_end"
    )
    affected_partitions = layer.partitions_from(RUNS, lookback_bounds)
    symbols = events.select("symbol").distinct()
    slots = events.groupBy(
        "symbol", *aliased_columns(slot=f"floor(unix_seconds(at) / {GAP_SECONDS})")
    ).agg(
        *aliased_columns(burst_start="min(at)", burst_end="max(at)", events="count(*)")
    )
    existing_runs = layer.read(RUNS, affected_partitions).join(
        symbols, "symbol", "semi"
    )
    written_partitions = layer.revise(
        RUNS,
        affected_partitions,
        symbols,
        merge_runs(existing_runs.unionByName(slots.drop("slot"))),
    )
    layer.write(
        BURSTS,
        layer.read(RUNS, written_partitions).filter(f"events >= {MIN_EVENTS}"),
        affected_partitions,
    )


def merge_runs(runs: DataFrame) -> DataFrame:
    """Merge each symbol's runs that overlap or are at most ``GAP_SECONDS`` apart."""
    window_spec = "PARTITION BY symbol ORDER BY burst_start"
    max_prior_end = f"max(unix_seconds(burst_end)) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        runs.selectExpr(
            "*",
            f"if(unix_seconds(burst_start) <= {max_prior_end} + {GAP_SECONDS}, 0, 1) AS opens_run",
        )
        .selectExpr("*", f"sum(opens_run) OVER ({window_spec}) AS run")
        .groupBy("symbol", "run")
        .agg(
            *aliased_columns(
                burst_start="min(burst_start)",
                burst_end="max(burst_end)",
                events="sum(events)",
            )
        )
        .drop("run")
    )
