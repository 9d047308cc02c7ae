"""Intermediate views between staging and the marts, each at the grain required by the daily fact table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import comma_separated, aliased_columns, quoted
from quotemill.operators import series
from quotemill.operators.reshape import pivot_values
from quotemill.operators.series import DAY_KEY
from quotemill.operators.temporal import as_of_join, interval_timeline
from quotemill.sources.feeds import MACRO_ENDPOINTS
from quotemill.sources.inputs import PROFILE_NUMERIC_COLUMNS
from quotemill.staging.records import INDICATORS

TRADING_DAYS_PER_YEAR = 252
RETURN_HORIZONS = (5, 20, 60)
SHORT_VOLATILITY_DAYS = 20
# Sentinel valid_to for open-ended versions, for consumers that need a non-null end.
END_OF_TIME = "TIMESTAMP '9999-12-31 00:00:00Z'"

# Fact table columns grouped by source: closing prices, daily news, profile versions and earnings reports.
RETURN_COLUMNS = (
    "close",
    "prev_close",
    "daily_return",
    "log_return",
    *(f"return_{days}d" for days in RETURN_HORIZONS),
    "volatility_20d",
    "high_52w",
    "low_52w",
)
SENTIMENT_AGGREGATES = {
    "avg_ticker_sentiment": "avg(ticker_sentiment_score)",
    "avg_overall_sentiment": "avg(overall_sentiment_score)",
    "article_count": "count(*)",
}
FUNDAMENTAL_COLUMNS = ("market_cap", "pe_ratio", "dividend_yield", "beta")
EARNINGS_COLUMNS = {
    "reported_eps": "reported_eps",
    "earnings_surprise": "surprise",
    "earnings_surprise_pct": "surprise_percentage",
    "earnings_reported_date": "reported_date",
}


def filter_active(df: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Keep only the rows for active securities."""
    return df.join(watchlist.filter("is_active"), "symbol", "semi")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add multi-horizon returns, the 52-week high and low, and short-term volatility, all from unadjusted closes."""
    bars = series.with_horizon_returns(series.with_daily_return(bars), RETURN_HORIZONS)
    bars = series.with_high_low(bars, TRADING_DAYS_PER_YEAR, "high_52w", "low_52w")
    return series.with_volatility(bars, SHORT_VOLATILITY_DAYS)


def technicals_wide(technicals: DataFrame) -> DataFrame:
    """Pivot the eight indicators to one row per symbol and day. Missing values are not forward-filled.

    Rows are partitioned by symbol, like the bars, so the fact table can join them without another shuffle.
    """
    return pivot_values(
        technicals.repartition("symbol"), DAY_KEY, "indicator", "value", INDICATORS
    )


def with_publication_date(news: DataFrame) -> DataFrame:
    """Add the UTC publication day as ``date``, dropping articles without a publication time."""
    return news.filter("article_published_at IS NOT NULL").selectExpr(
        "*", "date(article_published_at) AS date"
    )


def daily_sentiment(news: DataFrame) -> DataFrame:
    """Aggregate mean scores and article counts per symbol and day. A mean is null, not 0, if no article is scored."""
    return (
        with_publication_date(news)
        .groupBy(*DAY_KEY)
        .agg(*aliased_columns(**SENTIMENT_AGGREGATES))
    )


def macro_daily(calendar: DataFrame, macro: DataFrame) -> DataFrame:
    """Return each indicator's value for the latest period on or before each calendar date, even if it is null.

    Dates before the earliest period are omitted. Periods take effect on their start date, not their release date.
    """
    spine = calendar.selectExpr(
        "date", f"explode(array({quoted(MACRO_ENDPOINTS)})) AS indicator"
    )
    periods = macro.selectExpr(
        "indicator", "period_date AS date", "struct(value) AS period"
    )
    matched_df = as_of_join(spine, {"period": periods}, ["indicator"], "date").filter(
        "period IS NOT NULL"
    )
    return pivot_values(
        matched_df, ["date"], "indicator", "period.value", MACRO_ENDPOINTS
    )


def fund_returns(etf_closes: DataFrame) -> DataFrame:
    """Compute the daily returns of the sector ETFs from their closing prices."""
    return series.with_daily_return(etf_closes).selectExpr(
        "symbol AS etf_symbol", "date", "daily_return AS sector_return"
    )


def with_sector(daily_df: DataFrame, overview: DataFrame) -> DataFrame:
    """Add the sector from each company's latest profile. It is the same on all dates, not point-in-time."""
    return daily_df.join(overview.select("symbol", "sector"), "symbol", "left")


def sector_returns(sector_etfs: DataFrame, etf_returns: DataFrame) -> DataFrame:
    """Compute each sector's return for the dates on which its ETF has a bar."""
    return sector_etfs.join(etf_returns, "etf_symbol").selectExpr(
        "sector", "date", "sector_return"
    )


def with_sector_return(daily_df: DataFrame, returns: DataFrame) -> DataFrame:
    """Add the daily return of each row's ``sector``.

    The returns are broadcast: there is one row per date and configured sector, regardless of the number of securities.
    """
    return daily_df.join(F.broadcast(returns), ["sector", "date"], "left")


def sector_performance(
    daily_df: DataFrame, sector_etfs: DataFrame, returns: DataFrame
) -> DataFrame:
    """Join each security's daily rows to the ETF and return of its ``sector``. Unmatched rows get nulls."""
    with_etf = daily_df.join(sector_etfs, "sector", "left")
    return with_sector_return(with_etf, returns).selectExpr(
        *DAY_KEY, "sector", "etf_symbol", "sector_return"
    )


def reported_earnings(earnings: DataFrame) -> DataFrame:
    """Return quarterly earnings as events, effective from their report date."""
    return earnings.filter(
        "report_type = 'quarterly' AND reported_date IS NOT NULL"
    ).selectExpr(
        "symbol",
        "fiscal_date_ending",
        "reported_date",
        "reported_eps",
        "estimated_eps",
        "surprise",
        "surprise_percentage",
    )


def fundamentals_point_in_time(versions: DataFrame) -> DataFrame:
    """Return the profile history with a non-null ``valid_to``.

    Duplicates, overlaps and gaps are preserved so that the data quality checks can detect them.
    """
    return versions.selectExpr(
        "symbol",
        "company_name",
        "sector",
        "industry",
        *PROFILE_NUMERIC_COLUMNS,
        "valid_from",
        f"coalesce(valid_to, {END_OF_TIME}) AS valid_to",
    )


def format_valid_to(periods: DataFrame) -> DataFrame:
    """Format ``valid_to`` as a string, since many clients cannot represent timestamps in the year 9999."""
    return periods.withColumn(
        "valid_to", F.date_format("valid_to", "yyyy-MM-dd HH:mm:ss.SSSSSS")
    )


def with_point_in_time_financials(
    daily_df: DataFrame,
    versions: DataFrame | None = None,
    reports: DataFrame | None = None,
) -> DataFrame:
    """Add the fundamentals, earnings or both as of each date, without look-ahead bias.

    A version applies from the date of ``valid_from`` (inclusive) to the date of ``valid_to`` (exclusive); on overlap,
    the latest version is used. The latest report is used regardless of age, with same-day ties broken by the later
    fiscal quarter. Null values are not filled.
    """
    timelines = {}
    columns = []
    if versions is not None:
        intervals = versions.selectExpr(
            "*",
            f"struct(valid_from, {comma_separated(FUNDAMENTAL_COLUMNS)}) AS version",
        )
        timelines["version"] = interval_timeline(
            intervals,
            ["symbol"],
            "date(valid_from)",
            "date(valid_to)",
            "version",
            "date",
        )
        columns.append("version.*")
    if reports is not None:
        report_expr = f"struct(fiscal_date_ending, {comma_separated(EARNINGS_COLUMNS.values())}) AS report"
        timelines["report"] = reports.selectExpr(
            "symbol", "reported_date AS date", report_expr
        )
        columns += [
            f"report.{source} AS {name}" for name, source in EARNINGS_COLUMNS.items()
        ]
    return (
        as_of_join(daily_df, timelines, ["symbol"], "date").selectExpr(
            *daily_df.columns, *columns
        )
        if timelines
        else daily_df
    )
