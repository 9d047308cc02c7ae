"""The date and security dimensions, and the risk and performance marts built from the daily fact table."""

from pyspark.sql import DataFrame

from quotemill.functions.dates import date_parts, date_spine
from quotemill.functions.ratios import relative_change
from quotemill.functions.text import double_fields, aliased_columns
from quotemill.models.fact import FACT
from quotemill.operators import series
from quotemill.operators.ordering import latest_per_key
from quotemill.sources.warehouse import Table

LONG_VOLATILITY_DAYS = 60
PERIOD_RETURNS = {"wtd_return": "week", "mtd_return": "month", "ytd_return": "year"}

DIM_DATE = Table(
    "dim_date",
    {
        "date_day": "date",
        "day_of_week": "int",
        "day_name": "string",
        "is_trading_day": "boolean",
        "has_prices": "boolean",
        "week_of_year": "int",
        "month_number": "int",
        "month_name": "string",
        "quarter": "int",
        "year_number": "int",
        "is_month_end": "boolean",
    },
)
DIM_SECURITY = Table(
    "dim_security",
    {
        "symbol": "string",
        "company_name": "string",
        "sector": "string",
        "industry": "string",
        "is_active": "boolean",
    },
)
_SECURITY_DAY_COLUMNS = {
    "symbol": "string",
    "company_name": "string",
    "sector": "string",
    "date": "date",
    "close": "double",
}
RISK_MONITOR = Table(
    "risk_monitor",
    {
        **_SECURITY_DAY_COLUMNS,
        **double_fields("volatility_20d", "volatility_60d", "beta"),
        **double_fields(
            "distance_from_52w_high", "current_drawdown", "max_drawdown_to_date"
        ),
    },
)
WATCHLIST_DAILY = Table(
    "watchlist_daily",
    {
        **_SECURITY_DAY_COLUMNS,
        **double_fields("daily_return", *PERIOD_RETURNS, "rsi", "avg_ticker_sentiment"),
        "article_count": "int",
    },
)
MARTS = (DIM_DATE, DIM_SECURITY, FACT, RISK_MONITOR, WATCHLIST_DAILY)

# Fact table columns required by the two reporting marts.
RISK_INPUTS = ("close", "daily_return", "volatility_20d", "high_52w", "beta")
PERFORMANCE_INPUTS = (
    "sector",
    "close",
    "daily_return",
    "rsi",
    "avg_ticker_sentiment",
    "article_count",
)


def date_bounds(df: DataFrame) -> DataFrame:
    """Return a single row with the ``first_date`` and ``last_date``; both are null if the input is empty."""
    return df.agg(*aliased_columns(first_date="min(date)", last_date="max(date)"))


def dim_date(calendar: DataFrame) -> DataFrame:
    """Build one row per day from the first bar to the last. ``is_trading_day`` only means Monday to Friday."""
    return (
        date_bounds(calendar)
        .selectExpr(f"{date_spine('first_date', 'last_date')} AS date")
        .join(calendar.selectExpr("date", "true AS priced"), "date", "left")
        .select(
            *aliased_columns(
                date_day="date", has_prices="priced IS NOT NULL", **date_parts("date")
            )
        )
        .selectExpr(*DIM_DATE.schema)
    )


def dim_security(watchlist: DataFrame, versions: DataFrame) -> DataFrame:
    """Return every watchlist entry, active or not, with the sector and industry from its latest profile version."""
    latest_profiles = latest_per_key(versions, ["symbol"], ["valid_from"]).select(
        "symbol", "sector", "industry"
    )
    return watchlist.join(latest_profiles, "symbol", "left").selectExpr(
        *DIM_SECURITY.schema
    )


def risk_monitor(fact: DataFrame, securities: DataFrame) -> DataFrame:
    """Return volatility, vendor-supplied beta, drawdowns and distance from the 52-week high per security and day."""
    daily_df = series.with_volatility(
        fact.selectExpr(*series.DAY_KEY, *RISK_INPUTS), LONG_VOLATILITY_DAYS
    )
    return (
        series.with_drawdown(daily_df)
        .selectExpr(
            "*", f"{relative_change('close', 'high_52w')} AS distance_from_52w_high"
        )
        .join(securities, "symbol", "left")
        .selectExpr(*RISK_MONITOR.schema)
    )


def watchlist_daily(fact: DataFrame, securities: DataFrame) -> DataFrame:
    """Compute daily and period-to-date returns, with RSI and sentiment, per security and day."""
    daily_df = series.with_period_to_date(
        fact.selectExpr(*series.DAY_KEY, *PERFORMANCE_INPUTS), PERIOD_RETURNS
    )
    return daily_df.join(
        securities.select("symbol", "company_name"), "symbol", "left"
    ).selectExpr(*WATCHLIST_DAILY.schema)
