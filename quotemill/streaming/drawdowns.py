"""Live drawdowns from the stream of daily bars."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from quotemill.functions.dates import period_start, quarter_label
from quotemill.functions.text import double_fields, aliased_columns
from quotemill.operators.series import filter_positive_closes
from quotemill.sources.feeds import PRICES
from quotemill.sources.warehouse import SYMBOL_PARTITIONING, Layer, Table, Warehouse
from quotemill.staging import views
from quotemill.streaming.runner import start_live_query

_LAST_BAR_SCHEMA = {"date": "date", "bars": "bigint", "close": "double"}
MONTHLY_SUMMARIES = Table(
    "months",
    {
        "symbol": "string",
        "month": "date",
        **_LAST_BAR_SCHEMA,
        **double_fields("high", "low", "worst_fall"),
    },
    partition_by={**SYMBOL_PARTITIONING, "year": f"left({quarter_label('month')}, 4)"},
)
DRAWDOWNS = Table(
    "drawdown_monitor",
    {
        "symbol": "string",
        **_LAST_BAR_SCHEMA,
        **double_fields("peak_close", "current_drawdown", "max_drawdown"),
    },
    partition_by=SYMBOL_PARTITIONING,
)


def start_drawdown_monitor(
    warehouse: Warehouse, raw_prices: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Start the streaming query that maintains each symbol's peak, current drawdown and max drawdown by trade date.

    Spark's state store holds the bars per symbol and month. A bar changes only one monthly summary, however late it
    arrives, and a symbol's metrics are derived from its summaries without rereading its bars.
    """
    bars = filter_positive_closes(
        views.closes(views.parse_current_rows(raw_prices, PRICES, "close"), "loaded_at")
    )
    return start_live_query(
        summarise_months(bars), warehouse, DRAWDOWNS, update_drawdowns, every
    )


def update_drawdowns(layer: Layer, changed: DataFrame) -> None:
    """Upsert the changed monthly summaries and recompute drawdowns for the affected symbols."""
    written_partitions = layer.revise(
        MONTHLY_SUMMARIES,
        layer.partitions_of(MONTHLY_SUMMARIES, changed),
        changed.select("symbol", "month"),
        changed,
    )
    buckets = {label.partition("/")[0] for label in written_partitions}
    summaries = layer.read(
        MONTHLY_SUMMARIES,
        {
            label
            for label in layer.partitions(MONTHLY_SUMMARIES)
            if label.partition("/")[0] in buckets
        },
    )
    symbols = changed.select("symbol").distinct()
    layer.revise(
        DRAWDOWNS,
        buckets,
        symbols,
        compute_drawdowns(summaries.join(symbols, "symbol", "semi")),
    )


def summarise_months(bars: DataFrame) -> DataFrame:
    """Return the last bar, highest and lowest close, and max drawdown per symbol and month.

    If a bar was restated, only its latest version is used.
    """
    latest_per_day = "filter(sent, (bar, place) -> bar.date IS DISTINCT FROM get(sent, place + 1).date)"
    daily_drawdowns = "transform(days.close, (close, place) -> close / array_max(slice(days.close, 1, place + 1)) - 1)"
    return (
        bars.groupBy("symbol", *aliased_columns(month=period_start("date", "month")))
        .agg(
            *aliased_columns(
                sent="sort_array(collect_set(struct(date, loaded_at, close)))"
            )
        )
        .selectExpr("symbol", "month", f"{latest_per_day} AS days")
        .selectExpr(
            "symbol",
            "month",
            "element_at(days, -1).date AS date",
            "bigint(size(days)) AS bars",
            "element_at(days, -1).close AS close",
            "array_max(days.close) AS high",
            "array_min(days.close) AS low",
            f"array_min({daily_drawdowns}) AS worst_fall",
        )
    )


def compute_drawdowns(summaries: DataFrame) -> DataFrame:
    """Compute each symbol's drawdown metrics from its monthly summaries.

    The max drawdown either occurs within one month or runs from an earlier month's high to a later month's low.
    """
    prior_months_window = "OVER (PARTITION BY symbol ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        summaries.selectExpr("*", f"max(high) {prior_months_window} AS earlier_peak")
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                date="max(date)",
                bars="sum(bars)",
                close="max_by(close, date)",
                peak_close="max(high)",
                current_drawdown="max_by(close, date) / max(high) - 1",
                max_drawdown="min(least(worst_fall, low / earlier_peak - 1))",
            )
        )
    )
