"""DuckDB reference SQL for the reports."""

from quotemill.models.sql import (
    SYMBOL_DATE_WINDOW,
    DAILY_EQUITY_METRICS,
    RISK_MONITOR,
    WATCHLIST_DAILY,
)
from quotemill.sql import with_ctes, utc_date
from quotemill.staging.sql import STAGE_NEWS

SECURITY_HISTORY = f"""
SELECT date, close, daily_return, return_20d, volatility_20d, rsi, avg_ticker_sentiment, article_count
FROM ({DAILY_EQUITY_METRICS}) WHERE symbol = 'QUVOXA' ORDER BY date"""

LATEST_FUNDAMENTALS = f"""
SELECT DISTINCT ON (symbol) symbol, date, market_cap, pe_ratio, dividend_yield, beta
FROM ({DAILY_EQUITY_METRICS}) WHERE market_cap IS NOT NULL ORDER BY symbol, date DESC"""

RECENT_EARNINGS = f"""
SELECT symbol, earnings_reported_date,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY earnings_reported_date DESC) AS INT) AS position,
       reported_eps, earnings_surprise_pct
FROM (SELECT DISTINCT symbol, earnings_reported_date, reported_eps, earnings_surprise_pct FROM ({DAILY_EQUITY_METRICS}))
WHERE earnings_reported_date IS NOT NULL QUALIFY position <= 8"""

NEWS_WINDOW = f"""
SELECT symbol, url,
       CAST(row_number() OVER (PARTITION BY symbol ORDER BY article_published_at DESC, url) AS INT) AS position,
       article_published_at, title
FROM ({STAGE_NEWS}) WHERE {utc_date("article_published_at")} BETWEEN '2024-01-01' AND '2025-01-31'
QUALIFY position <= 1000"""

SENTIMENT_TREND = with_ctes(
    """
    SELECT d.symbol, d.date, count(*) FILTER (a.date > d.date - 7) AS articles_7d, count(*) AS articles_30d,
           avg(score) FILTER (a.date > d.date - 7) AS sentiment_7d, avg(score) AS sentiment_30d
    FROM (SELECT DISTINCT symbol, date FROM scored) d
    JOIN scored a ON a.symbol = d.symbol AND a.date BETWEEN d.date - 29 AND d.date
    GROUP BY 1, 2""",
    scored=f"""
    SELECT symbol, {utc_date("article_published_at")} AS date, ticker_sentiment_score AS score FROM ({STAGE_NEWS})""",
)

LATEST_RISK = f"SELECT DISTINCT ON (symbol) * EXCLUDE (close) FROM ({RISK_MONITOR}) ORDER BY symbol, date DESC"

VOLATILITY_TREND = f"SELECT symbol, date, volatility_20d, volatility_60d FROM ({RISK_MONITOR}) ORDER BY symbol, date"

SECTOR_CONCENTRATION = with_ctes(
    "SELECT *, sum(weight ** 2) OVER (PARTITION BY date) AS concentration FROM weights",
    sectors=f"""
    SELECT date, sector, count(*) AS securities, sum(market_cap) FILTER (market_cap > 0) AS market_cap
    FROM ({DAILY_EQUITY_METRICS}) GROUP BY 1, 2""",
    weights="SELECT *, market_cap / sum(market_cap) OVER (PARTITION BY date) AS weight FROM sectors",
)

VALUE_AT_RISK_BACKTEST = with_ctes(
    """
    SELECT symbol, count(*) AS days, count(*) FILTER (daily_return < -2.326347874040841 * yesterday) AS breaches,
           (breaches - days * 0.01) / sqrt(days * 0.0099) AS excess
    FROM tested WHERE daily_return + yesterday IS NOT NULL GROUP BY 1""",
    tested=f"""
    SELECT symbol, daily_return, lag(volatility_20d) OVER w AS yesterday
    FROM ({DAILY_EQUITY_METRICS}) {SYMBOL_DATE_WINDOW} QUALIFY lag(date, 21) OVER w IS NOT NULL""",
)

LATEST_PERFORMANCE = f"""
SELECT DISTINCT ON (symbol) * EXCLUDE (close) FROM ({WATCHLIST_DAILY}) ORDER BY symbol, date DESC"""

TOP_MOVERS = with_ctes(
    """
    SELECT symbol, company_name, daily_return,
           CAST(row_number() OVER (ORDER BY daily_return DESC NULLS FIRST, symbol) AS INT) AS position
    FROM mart WHERE date = (SELECT max(date) FROM mart) ORDER BY position""",
    mart=WATCHLIST_DAILY,
)

_EXPORTED_REPORTS = {
    "security_history": (
        f"SELECT 'QUVOXA' AS symbol, * FROM ({SECURITY_HISTORY})",
        "date",
    ),
    "latest_fundamentals": (
        f"FROM ({LATEST_FUNDAMENTALS}) WHERE symbol = 'QUVOXA'",
        "symbol",
    ),
    "recent_earnings": (
        f"FROM ({RECENT_EARNINGS}) WHERE symbol = 'QUVOXA'",
        "position",
    ),
    "latest_risk": (LATEST_RISK, "symbol"),
    "volatility_trend": (VOLATILITY_TREND, "symbol, date"),
    "latest_performance": (LATEST_PERFORMANCE, "symbol"),
    "top_movers": (TOP_MOVERS, "position"),
    "news_window": (NEWS_WINDOW, "symbol, position"),
}
REPORT_EXPORT = " UNION ALL BY NAME ".join(
    f"SELECT '{name}' AS report, row_number() OVER (ORDER BY {order_by}) AS line_number, * FROM ({query})"
    for name, (query, order_by) in _EXPORTED_REPORTS.items()
)

SECTOR_HEATMAP = with_ctes(
    """
    SELECT sector, month_start, count(*) AS securities, count(*) FILTER (mtd_return > 0) AS advancers,
           count(*) FILTER (mtd_return < 0) AS decliners, avg(mtd_return) AS avg_return,
           max(mtd_return) AS best_return, min(mtd_return) AS worst_return
    FROM month_ends GROUP BY 1, 2""",
    month_ends=f"""
    SELECT DISTINCT ON (symbol, month_start) *, CAST(date_trunc('month', date) AS DATE) AS month_start
    FROM ({WATCHLIST_DAILY}) ORDER BY date DESC""",
)
