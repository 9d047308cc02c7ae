"""The daily fact table: one point-in-time row per active security and trading day."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import quarter_label
from quotemill.functions.text import double_fields
from quotemill.models import intermediate
from quotemill.models.intermediate import FUNDAMENTAL_COLUMNS, RETURN_COLUMNS
from quotemill.operators.ordering import top_n_per_key
from quotemill.operators.series import DAY_KEY
from quotemill.sources.feeds import MACRO_ENDPOINTS
from quotemill.sources.warehouse import Table
from quotemill.staging.records import INDICATORS

FACT = Table(
    "daily_equity_metrics",
    {
        "symbol": "string",
        "date": "date",
        **double_fields(*RETURN_COLUMNS),
        **double_fields(*INDICATORS),
        **double_fields("avg_ticker_sentiment", "avg_overall_sentiment"),
        "article_count": "int",
        **double_fields(*MACRO_ENDPOINTS),
        "sector": "string",
        "sector_return": "double",
        **double_fields(*FUNDAMENTAL_COLUMNS),
        **double_fields("reported_eps", "earnings_surprise", "earnings_surprise_pct"),
        "earnings_reported_date": "date",
    },
    partition_by={"quarter": quarter_label("date")},
    sort_by=DAY_KEY,
)


@dataclass
class FactFeeds:
    """Optional feeds used to enrich the price bars. An omitted feed adds no columns."""

    versions: DataFrame | None = None
    reports: DataFrame | None = None
    technicals: DataFrame | None = None
    sentiment: DataFrame | None = None
    overview: DataFrame | None = None
    sector_returns: DataFrame | None = None
    macro: DataFrame | None = None


def build_daily_fact(bars: DataFrame, feeds: FactFeeds) -> DataFrame:
    """Enrich price bars without dropping or duplicating rows. Returns are added if there is a ``close`` column.

    Unmatched columns are null, except the article count, which defaults to 0. If there is a ``since`` column, as in
    the output of :func:`select_with_lookback`, earlier bars are used only as window input and then filtered out.

    Bars are shuffled once, by symbol, while the rows are still narrow. The as-of joins, all windows and the sort-merge
    joins with the daily feeds reuse that partitioning and sort order. The remaining lookup tables are small.
    """
    daily_df = intermediate.with_point_in_time_financials(
        bars, feeds.versions, feeds.reports
    )
    if "close" in daily_df.columns:
        daily_df = intermediate.with_returns(daily_df)
    if "since" in daily_df.columns:
        daily_df = daily_df.filter("date >= since").drop("since")

    if feeds.technicals is not None:
        daily_df = daily_df.join(feeds.technicals.hint("merge"), DAY_KEY, "left")
    if feeds.sentiment is not None:
        daily_df = daily_df.join(feeds.sentiment.hint("merge"), DAY_KEY, "left")
        daily_df = daily_df.withColumn(
            "article_count", F.expr("int(coalesce(article_count, 0))")
        )
    if feeds.overview is not None:
        daily_df = intermediate.with_sector(daily_df, feeds.overview)
    if feeds.sector_returns is not None:
        daily_df = intermediate.with_sector_return(daily_df, feeds.sector_returns)
    if feeds.macro is not None:
        # Safe to broadcast: one narrow row per date, regardless of the number of securities.
        daily_df = daily_df.join(F.broadcast(feeds.macro), "date", "left")
    return daily_df


def select_with_lookback(bars: DataFrame) -> DataFrame:
    """Select the bars on or after ``since``, plus enough earlier bars to fill the longest window.

    Price histories have gaps, so the lookback is counted in bars rather than calendar days. The filters compare the
    ``trade_date`` string, which allows predicate pushdown to the scan.
    """
    earlier_bars = bars.filter("trade_date < string(since)").drop("trade_date")
    lookback = top_n_per_key(
        earlier_bars, ["symbol"], "date DESC", intermediate.TRADING_DAYS_PER_YEAR - 1
    )
    return (
        bars.filter("trade_date >= string(since)")
        .drop("trade_date")
        .unionByName(lookback.drop("position"))
    )
