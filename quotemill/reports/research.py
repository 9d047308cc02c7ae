"""Per-security views for research analysts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import aliased_columns
from quotemill.models.intermediate import FUNDAMENTAL_COLUMNS, with_publication_date
from quotemill.operators.ordering import latest_per_key, top_n_per_key
from quotemill.operators.series import DAY_KEY

HISTORY_COLUMNS = (
    "close",
    "daily_return",
    "return_20d",
    "volatility_20d",
    "rsi",
    "avg_ticker_sentiment",
    "article_count",
)
EARNINGS_REPORT_COLUMNS = (
    "earnings_reported_date",
    "reported_eps",
    "earnings_surprise_pct",
)
TREND_DAYS = (7, 30)


def security_history(fact: DataFrame, symbol: str) -> DataFrame:
    """Return one security's price, return, RSI and sentiment by date. The filter is pushed down to every scan."""
    return (
        fact.filter(F.col("symbol") == F.lit(symbol))
        .selectExpr("date", *HISTORY_COLUMNS)
        .orderBy("date")
    )


def latest_fundamentals(fact: DataFrame) -> DataFrame:
    """Return each security's fundamentals on its latest date with a non-null market cap."""
    return latest_per_key(
        fact.filter("market_cap IS NOT NULL").selectExpr(
            *DAY_KEY, *FUNDAMENTAL_COLUMNS
        ),
        ["symbol"],
        ["date"],
    )


def recent_earnings(fact: DataFrame, count: int = 8) -> DataFrame:
    """Return each security's ``count`` most recent earnings reports, ranked newest first.

    Only reports that were the latest on at least one of the security's trading days are included.
    """
    reports = (
        fact.filter("earnings_reported_date IS NOT NULL")
        .selectExpr("symbol", *EARNINGS_REPORT_COLUMNS)
        .distinct()
    )
    return top_n_per_key(
        reports, ["symbol"], "earnings_reported_date DESC", count
    ).selectExpr(
        "symbol",
        "earnings_reported_date",
        "position",
        "reported_eps",
        "earnings_surprise_pct",
    )


def news_window(
    news: DataFrame, start: date | None, end: date | None, limit: int
) -> DataFrame:
    """Return each symbol's latest articles published from ``start`` to ``end``, both inclusive and optional."""
    articles = with_publication_date(news)
    if start is not None:
        articles = articles.filter(F.col("date") >= F.lit(start))
    if end is not None:
        articles = articles.filter(F.col("date") <= F.lit(end))
    latest_articles = top_n_per_key(
        articles.selectExpr("symbol", "url", "article_published_at", "title"),
        ["symbol"],
        "article_published_at DESC, url",
        limit,
    )
    return latest_articles.selectExpr(
        "symbol", "url", "position", "article_published_at", "title"
    )


def sentiment_trend(news: DataFrame) -> DataFrame:
    """Compute article counts and mean sentiment over the trailing 7 and 30 calendar days, weighting articles equally.

    Articles are pre-aggregated by day, so the windows process at most one row per day even for the most covered symbol.
    """
    daily_totals = (
        with_publication_date(news)
        .groupBy(*DAY_KEY)
        .agg(
            *aliased_columns(
                articles="count(*)",
                scored="count(ticker_sentiment_score)",
                total="sum(ticker_sentiment_score)",
            )
        )
    )

    def rolling_sum(column: str, days: int) -> str:
        return f"sum({column}) OVER (PARTITION BY symbol ORDER BY date RANGE {days - 1} PRECEDING)"

    return daily_totals.selectExpr(
        *DAY_KEY,
        *(
            f"{rolling_sum('articles', days)} AS articles_{days}d"
            for days in TREND_DAYS
        ),
        *(
            f"try_divide({rolling_sum('total', days)}, {rolling_sum('scored', days)}) AS sentiment_{days}d"
            for days in TREND_DAYS
        ),
    )
