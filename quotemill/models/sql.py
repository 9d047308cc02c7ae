"""DuckDB reference SQL for the expected output of each model."""

from quotemill.ingest.sql import ACCEPTED_DOCUMENTS
from quotemill.sql import with_ctes, utc_date
from quotemill.staging import sql as staging

IS_ACTIVE = "symbol IN (SELECT symbol FROM watchlist WHERE is_active)"
SYMBOL_DATE_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY date)"

DAILY_RETURNS = with_ctes(
    f"SELECT *, stddev_samp(daily_return) OVER (w ROWS 19 PRECEDING) AS volatility_20d FROM changes {SYMBOL_DATE_WINDOW}",
    changes=f"""
    SELECT symbol, date, close, lag(close) OVER w AS prev_close,
           close / nullif(prev_close, 0) - 1 AS daily_return,
           CASE WHEN close / nullif(prev_close, 0) > 0 THEN ln(close / prev_close) END AS log_return,
           close / nullif(lag(close, 5) OVER w, 0) - 1 AS return_5d,
           close / nullif(lag(close, 20) OVER w, 0) - 1 AS return_20d,
           close / nullif(lag(close, 60) OVER w, 0) - 1 AS return_60d,
           max(close) OVER (w ROWS 251 PRECEDING) AS high_52w, min(close) OVER (w ROWS 251 PRECEDING) AS low_52w
    FROM ({staging.STAGE_PRICES}) {SYMBOL_DATE_WINDOW}""",
)

_INDICATORS = (
    "rsi",
    "macd",
    "macd_signal",
    "macd_hist",
    "adx",
    "bb_upper",
    "bb_middle",
    "bb_lower",
)


def _pivot_indicators(*names: str) -> str:
    return ", ".join(
        f"max(value) FILTER (indicator = '{name}') AS {name}" for name in names
    )


TECHNICALS_WIDE = f"SELECT symbol, date, {_pivot_indicators(*_INDICATORS)} FROM ({staging.STAGE_TECHNICALS}) GROUP BY 1, 2"

DAILY_SENTIMENT = f"""
SELECT symbol, {utc_date("article_published_at")} AS date, avg(ticker_sentiment_score) AS avg_ticker_sentiment,
       avg(overall_sentiment_score) AS avg_overall_sentiment, count(*) AS article_count
FROM ({staging.STAGE_NEWS}) WHERE article_published_at IS NOT NULL GROUP BY 1, 2"""

TRADING_CALENDAR = f"SELECT DISTINCT date FROM ({staging.STAGE_PRICES})"

MACRO_DAILY = f"""
SELECT date, {_pivot_indicators("real_gdp", "inflation", "unemployment")}
FROM (
    SELECT DISTINCT ON (date, indicator) *
    FROM ({TRADING_CALENDAR}) JOIN ({staging.STAGE_MACRO}) ON period_date <= date ORDER BY period_date DESC
) GROUP BY 1"""

FUND_RETURNS = f"""
SELECT symbol AS etf_symbol, date, daily_return AS sector_return
FROM ({DAILY_RETURNS}) WHERE symbol IN (SELECT etf_symbol FROM sector_etfs)"""

SECTOR_PERFORMANCE = f"""
SELECT symbol, date, sector, etf_symbol, sector_return
FROM ({staging.STAGE_PRICES})
LEFT JOIN ({staging.STAGE_OVERVIEW}) USING (symbol)
LEFT JOIN sector_etfs USING (sector)
LEFT JOIN ({FUND_RETURNS}) USING (etf_symbol, date)
WHERE {IS_ACTIVE}"""

REPORTED_EARNINGS = f"""
SELECT symbol, fiscal_date_ending, reported_date, reported_eps, estimated_eps, surprise, surprise_percentage
FROM ({staging.STAGE_EARNINGS}) WHERE report_type = 'quarterly' AND reported_date IS NOT NULL"""

FUNDAMENTALS_POINT_IN_TIME = """
SELECT * EXCLUDE (exchange_code, currency, country)
         REPLACE (strftime(coalesce(valid_to AT TIME ZONE 'UTC', '9999-12-31'), '%Y-%m-%d %H:%M:%S.%f') AS valid_to)
FROM fundamental_versions"""

FUNDAMENTALS_AS_OF = f"""
SELECT DISTINCT ON (b.symbol, date) b.symbol, date, valid_from, market_cap, pe_ratio, dividend_yield, beta
FROM ({staging.STAGE_PRICES}) b
LEFT JOIN (
    SELECT *, {utc_date("valid_from")} AS first_day, coalesce({utc_date("valid_to")}, 'infinity') AS end_day
    FROM fundamental_versions
) v ON v.symbol = b.symbol AND first_day <= date AND date < end_day
ORDER BY valid_from DESC"""

EARNINGS_AS_OF = f"""
SELECT DISTINCT ON (b.symbol, date) b.symbol, date, reported_eps, surprise AS earnings_surprise,
       surprise_percentage AS earnings_surprise_pct, reported_date AS earnings_reported_date
FROM ({staging.STAGE_PRICES}) b LEFT JOIN ({REPORTED_EARNINGS}) e ON e.symbol = b.symbol AND reported_date <= date
ORDER BY reported_date DESC, fiscal_date_ending DESC"""

DIM_DATE = with_ctes(
    """
    SELECT date_day, CAST(isodow(date_day) AS INT) AS day_of_week, rpad(dayname(date_day), 9, ' ') AS day_name,
           isodow(date_day) <= 5 AS is_trading_day, date_day IN (SELECT date FROM calendar) AS has_prices,
           CAST(week(date_day) AS INT) AS week_of_year, CAST(month(date_day) AS INT) AS month_number,
           rpad(monthname(date_day), 9, ' ') AS month_name, CAST(quarter(date_day) AS INT) AS quarter,
           CAST(year(date_day) AS INT) AS year_number, day(date_day + 1) = 1 AS is_month_end
    FROM (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date_day
          FROM calendar)""",
    calendar=TRADING_CALENDAR,
)

DIM_SECURITY = """
SELECT symbol, watchlist.company_name, sector, industry, is_active
FROM watchlist
LEFT JOIN (SELECT DISTINCT ON (symbol) * FROM fundamental_versions ORDER BY valid_from DESC) USING (symbol)"""

DAILY_EQUITY_METRICS = f"""
SELECT symbol, date, close, prev_close, daily_return, log_return, return_5d, return_20d, return_60d, volatility_20d,
       high_52w, low_52w, {", ".join(_INDICATORS)}, avg_ticker_sentiment, avg_overall_sentiment,
       CAST(coalesce(article_count, 0) AS INT) AS article_count, real_gdp, inflation, unemployment, sector,
       sector_return, market_cap, pe_ratio, dividend_yield, beta, reported_eps, earnings_surprise,
       earnings_surprise_pct, earnings_reported_date
FROM ({DAILY_RETURNS})
LEFT JOIN ({TECHNICALS_WIDE}) USING (symbol, date)
LEFT JOIN ({DAILY_SENTIMENT}) USING (symbol, date)
LEFT JOIN ({MACRO_DAILY}) USING (date)
LEFT JOIN ({SECTOR_PERFORMANCE}) USING (symbol, date)
LEFT JOIN ({FUNDAMENTALS_AS_OF}) USING (symbol, date)
LEFT JOIN ({EARNINGS_AS_OF}) USING (symbol, date)
WHERE {IS_ACTIVE}"""

RISK_MONITOR = with_ctes(
    f"SELECT *, min(current_drawdown) OVER w AS max_drawdown_to_date FROM risks {SYMBOL_DATE_WINDOW}",
    risks=f"""
    SELECT symbol, company_name, d.sector, date, close, volatility_20d,
           stddev_samp(daily_return) OVER (w ROWS 59 PRECEDING) AS volatility_60d, beta,
           close / nullif(high_52w, 0) - 1 AS distance_from_52w_high,
           close / nullif(max(close) OVER w, 0) - 1 AS current_drawdown
    FROM ({DAILY_EQUITY_METRICS}) JOIN ({DIM_SECURITY}) d USING (symbol) {SYMBOL_DATE_WINDOW}""",
)


def _period_to_date_return(unit: str) -> str:
    first_close = f"first_value(close) OVER (PARTITION BY symbol, date_trunc('{unit}', date) ORDER BY date)"
    return f"close / nullif({first_close}, 0) - 1"


WATCHLIST_DAILY = f"""
SELECT symbol, company_name, sector, date, close, daily_return, {_period_to_date_return("week")} AS wtd_return,
       {_period_to_date_return("month")} AS mtd_return, {_period_to_date_return("year")} AS ytd_return, rsi, avg_ticker_sentiment, article_count
FROM ({DAILY_EQUITY_METRICS}) JOIN watchlist USING (symbol)"""

_TRACKED_COLUMNS = """row(sector, industry, market_cap, pe_ratio, peg_ratio, book_value, eps, dividend_per_share,
                  dividend_yield, beta, profit_margin, week_52_high, week_52_low)"""


def snapshot_at(snapshot_time: str) -> str:
    """Return SQL for the SCD Type 2 fundamentals history after a snapshot at the given UTC timestamp."""
    timestamp_literal = f"TIMESTAMPTZ '{snapshot_time}+00'"
    return with_ctes(
        f"""
        SELECT DISTINCT * REPLACE (
            coalesce(valid_to, CASE WHEN symbol IN (SELECT symbol FROM changed) THEN {timestamp_literal} END) AS valid_to
        ) FROM fundamental_versions
        UNION ALL
        SELECT * EXCLUDE (loaded_at, source_s3_key), {timestamp_literal}, NULL FROM changed""",
        newest_open=f"""
        SELECT DISTINCT ON (symbol) symbol, {_TRACKED_COLUMNS} AS state
        FROM fundamental_versions WHERE valid_to IS NULL ORDER BY valid_from DESC""",
        changed=f"""
        SELECT * EXCLUDE (state) FROM ({staging.STAGE_OVERVIEW}) LEFT JOIN newest_open USING (symbol)
        WHERE state IS DISTINCT FROM {_TRACKED_COLUMNS}""",
    )


FUNDAMENTALS_SNAPSHOT = snapshot_at("2025-03-02 12:00:00")

FUNDAMENTALS_HISTORY_REPLAY = with_ctes(
    "SELECT *, lead(valid_from) OVER (PARTITION BY symbol ORDER BY valid_from) AS valid_to FROM changes",
    captures=f"""
    SELECT DISTINCT ON (symbol, fetched_at) symbol, {staging.PROFILE_COLUMNS}, fetched_at AS valid_from
    FROM (SELECT *, payload AS record FROM ({ACCEPTED_DOCUMENTS}) WHERE endpoint = 'overview')
    ORDER BY response_id DESC""",
    changes=f"""
    SELECT * FROM captures
    QUALIFY {_TRACKED_COLUMNS} IS DISTINCT FROM lag({_TRACKED_COLUMNS}) OVER (PARTITION BY symbol ORDER BY valid_from)""",
)
