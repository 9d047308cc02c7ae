"""DuckDB reference SQL for the data quality checks and monitors."""

from quotemill.models import sql as models
from quotemill.sql import with_ctes, utc_date
from quotemill.staging import sql as staging

CHECK_NOT_NULL = f"""
SELECT symbol, date, column_name, source_s3_key
FROM ({staging.STAGE_PRICES}) UNPIVOT INCLUDE NULLS (value FOR column_name IN (open, high, low, close, volume))
WHERE value IS NULL"""

CHECK_UNIQUE_GRAIN = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'responses' AS table_name, endpoint AS key_1, symbol AS key_2, CAST(run_date AS VARCHAR) AS key_3
    FROM responses
    UNION ALL SELECT 'raw_news', symbol, url, NULL FROM raw_news
    UNION ALL SELECT 'fundamental_versions', symbol, CAST(epoch_us(valid_from) AS VARCHAR), NULL
              FROM fundamental_versions
    UNION ALL SELECT 'watchlist', symbol, NULL, NULL FROM watchlist
    UNION ALL SELECT 'sector_etfs', sector, NULL, NULL FROM sector_etfs
) GROUP BY ALL HAVING count(*) > 1"""

_TECHNICAL_ENDPOINTS = "'rsi', 'macd', 'adx', 'bbands'"
_MACRO_ENDPOINTS = "'real_gdp', 'inflation', 'unemployment'"
_FEEDS = f"'daily_prices', 'overview', 'earnings', 'news_sentiment', {_TECHNICAL_ENDPOINTS}, {_MACRO_ENDPOINTS}"

CHECK_ACCEPTED_VALUES = f"""
SELECT *, count(*) AS row_count FROM (
    SELECT 'raw_overview' AS table_name, 'sector' AS column_name, sector AS bad_value
    FROM ({staging.STAGE_OVERVIEW}) WHERE sector IS NOT NULL AND sector NOT IN (SELECT sector FROM sector_etfs)
    UNION ALL SELECT 'raw_technicals', 'endpoint', endpoint FROM raw_technicals WHERE endpoint NOT IN ({_TECHNICAL_ENDPOINTS})
    UNION ALL SELECT 'raw_macro', 'endpoint', endpoint FROM raw_macro WHERE endpoint NOT IN ({_MACRO_ENDPOINTS})
    UNION ALL SELECT 'raw_earnings', 'report_type', report_type FROM raw_earnings
              WHERE report_type NOT IN ('annual', 'quarterly')
    UNION ALL SELECT 'responses', 'endpoint', endpoint FROM responses WHERE endpoint NOT IN ({_FEEDS})
) GROUP BY ALL"""

CHECK_RELATIONSHIPS = """
SELECT *, count(*) AS row_count FROM (
    SELECT 'raw_technicals' AS table_name, symbol FROM raw_technicals
    UNION ALL SELECT 'raw_overview', symbol FROM raw_overview
    UNION ALL SELECT 'raw_earnings', symbol FROM raw_earnings
    UNION ALL SELECT 'raw_news', symbol FROM raw_news
    UNION ALL SELECT 'fundamental_versions', symbol FROM fundamental_versions
    UNION ALL SELECT 'raw_prices', symbol FROM raw_prices WHERE symbol NOT IN (SELECT etf_symbol FROM sector_etfs)
) WHERE symbol NOT IN (SELECT symbol FROM watchlist) GROUP BY ALL
UNION ALL
SELECT 'sector_etfs', etf_symbol, count(*) FROM sector_etfs
WHERE etf_symbol NOT IN (SELECT symbol FROM raw_prices) GROUP BY ALL"""

CHECK_RANGES = f"""
SELECT symbol, date, column_name, bad_value
FROM (SELECT symbol, date, close, rsi, CAST(article_count AS DOUBLE) AS article_count, dividend_yield
      FROM ({models.DAILY_EQUITY_METRICS}))
UNPIVOT (bad_value FOR column_name IN (close, rsi, article_count, dividend_yield))
WHERE bad_value < 0 OR column_name = 'close' AND bad_value = 0 OR column_name = 'rsi' AND bad_value > 100"""

CHECK_OHLC = f"""
SELECT symbol, date, open, high, low, close FROM ({staging.STAGE_PRICES})
WHERE NOT (open BETWEEN low AND high AND close BETWEEN low AND high AND low <= high)"""

CHECK_FUTURE_DATES = f"""
SELECT symbol, date, CAST(date - DATE '2025-03-02' AS INT) AS days_ahead, {models.IS_ACTIVE} AS in_fact
FROM ({staging.STAGE_PRICES}) WHERE days_ahead > 0"""

CHECK_FABRICATED_SENTIMENT = f"""
SELECT symbol, date, avg_ticker_sentiment, article_count FROM ({models.DAILY_EQUITY_METRICS})
WHERE avg_ticker_sentiment IS NOT NULL AND article_count = 0"""

CHECK_VERSION_OVERLAP = with_ctes(
    """
    SELECT symbol, one.valid_from, other.valid_from AS other_valid_from
    FROM periods one JOIN periods other USING (symbol)
    WHERE NOT (one.valid_from = other.valid_from OR one.ends <= other.valid_from OR other.ends <= one.valid_from)""",
    periods="""
    SELECT DISTINCT symbol, valid_from, coalesce(valid_to, '9999-12-31 00:00:00+00') AS ends
    FROM fundamental_versions""",
)

_LOAD_EVENTS = f"""
SELECT 'daily_prices' AS feed, symbol, loaded_at FROM raw_prices
UNION ALL SELECT 'overview', symbol, loaded_at FROM raw_overview
UNION ALL SELECT 'earnings', symbol, loaded_at FROM raw_earnings
UNION ALL SELECT 'news_sentiment', symbol, loaded_at FROM raw_news
UNION ALL SELECT endpoint, symbol, loaded_at FROM raw_technicals WHERE endpoint IN ({_TECHNICAL_ENDPOINTS})
UNION ALL SELECT endpoint, NULL, loaded_at FROM raw_macro WHERE endpoint IN ({_MACRO_ENDPOINTS})"""

SOURCE_FRESHNESS = f"""
SELECT feed, max(loaded_at) AS last_loaded_at,
       (epoch_us(TIMESTAMPTZ '2025-03-02 12:00:00+00') - epoch_us(last_loaded_at)) / 3600e6 AS age_hours,
       CASE WHEN age_hours IS NULL OR age_hours > 72 THEN 'error'
            WHEN age_hours > 36 THEN 'warn' ELSE 'pass' END AS status
FROM (SELECT unnest([{_FEEDS}]) AS feed) LEFT JOIN ({_LOAD_EVENTS}) USING (feed) GROUP BY feed"""

FEED_COVERAGE = f"""
SELECT symbol, feed, max(loaded_at) AS last_loaded_at,
       (max(epoch_us(last_loaded_at)) OVER (PARTITION BY feed) - epoch_us(last_loaded_at)) / 3600e6 AS hours_behind,
       CASE hours_behind / 24 > CASE feed WHEN 'earnings' THEN 120 WHEN 'overview' THEN 35
                                          WHEN 'news_sentiment' THEN 30 ELSE 3 END
           WHEN true THEN 'lagging' WHEN false THEN 'current' ELSE 'missing' END AS status
FROM (SELECT symbol, unnest([{_FEEDS}]) AS feed FROM watchlist WHERE is_active)
LEFT JOIN ({_LOAD_EVENTS}) USING (symbol, feed)
WHERE feed NOT IN ({_MACRO_ENDPOINTS}) GROUP BY symbol, feed"""

FACT_COMPLETENESS = with_ctes(
    """
    SELECT CAST(date_trunc('month', date) AS DATE) AS month_start, column_name, count(*) AS row_count,
           avg(CAST(filled AS INT)) AS filled_share
    FROM (UNPIVOT flags ON COLUMNS(* EXCLUDE (date)) INTO NAME column_name VALUE filled) GROUP BY 1, 2""",
    flags=f"SELECT date, COLUMNS(* EXCLUDE (symbol, date)) IS NOT NULL FROM ({models.DAILY_EQUITY_METRICS})",
)

PRICE_GAPS = f"""
SELECT symbol, min(c.date) AS gap_start, max(c.date) AS gap_end, count(*) AS missing_days
FROM (SELECT symbol, date, lag(date) OVER w AS previous FROM ({staging.STAGE_PRICES}) {models.SYMBOL_DATE_WINDOW}) b
JOIN ({models.TRADING_CALENDAR}) c ON previous < c.date AND c.date < b.date
GROUP BY symbol, b.date"""

LOAD_VOLUME_ANOMALIES = with_ctes(
    """
    SELECT *, CASE WHEN expected_rows IS NULL THEN 'unknown' WHEN rows_loaded < expected_rows / 2 THEN 'low'
                   WHEN rows_loaded > expected_rows * 2 THEN 'high' ELSE 'normal' END AS status
    FROM expectations""",
    loads=" UNION ALL ".join(
        f"SELECT '{table}' AS table_name, {utc_date('loaded_at')} AS load_day, loaded_at FROM {table}"
        for table in ("raw_prices", "raw_technicals", "raw_news")
    ),
    days="""
    SELECT table_name, CAST(unnest(generate_series(min(load_day), max(load_day), INTERVAL 1 DAY)) AS DATE) AS load_day
    FROM loads GROUP BY 1""",
    volumes="""
    SELECT table_name, load_day, count(loaded_at) AS rows_loaded
    FROM days LEFT JOIN loads USING (table_name, load_day) GROUP BY 1, 2""",
    expectations="""
    SELECT *, (SELECT median(e.rows_loaded) FROM volumes e
               WHERE e.table_name = v.table_name AND v.load_day - e.load_day IN (7, 14, 21, 28)
               HAVING count(*) = 4) AS expected_rows
    FROM volumes v""",
)

# Model name -> (query, key columns, additional non-null columns).
MODELS = {
    "stage_prices": (staging.STAGE_PRICES, "symbol date", "close"),
    "stage_technicals": (staging.STAGE_TECHNICALS, "symbol date indicator", ""),
    "stage_overview": (staging.STAGE_OVERVIEW, "symbol", "loaded_at"),
    "stage_earnings": (
        staging.STAGE_EARNINGS,
        "symbol fiscal_date_ending report_type",
        "",
    ),
    "stage_news": (staging.STAGE_NEWS, "symbol url", ""),
    "stage_macro": (staging.STAGE_MACRO, "indicator period_date", ""),
    "daily_returns": (models.DAILY_RETURNS, "symbol date", ""),
    "technicals_wide": (models.TECHNICALS_WIDE, "symbol date", ""),
    "daily_sentiment": (models.DAILY_SENTIMENT, "symbol date", "article_count"),
    "macro_daily": (models.MACRO_DAILY, "date", ""),
    "sector_performance": (models.SECTOR_PERFORMANCE, "symbol date", ""),
    "reported_earnings": (models.REPORTED_EARNINGS, "symbol fiscal_date_ending", ""),
    "fundamentals_point_in_time": (
        models.FUNDAMENTALS_POINT_IN_TIME,
        "symbol valid_from",
        "",
    ),
    "watchlist": ("FROM watchlist", "symbol", "company_name is_active"),
    "sector_etfs": ("FROM sector_etfs", "sector", "etf_symbol"),
    "dim_date": (models.DIM_DATE, "date_day", "is_trading_day"),
    "dim_security": (models.DIM_SECURITY, "symbol", "is_active"),
    "daily_equity_metrics": (models.DAILY_EQUITY_METRICS, "symbol date", "close"),
    "risk_monitor": (models.RISK_MONITOR, "symbol date", ""),
    "watchlist_daily": (models.WATCHLIST_DAILY, "symbol date", ""),
}
MODEL_CTES = {f"built_{model}": query for model, (query, _, _) in MODELS.items()}


def _row_test(
    model: str, name: str, column: str, condition: str
) -> tuple[str, str, str, str]:
    return model, name, column, f"FROM built_{model} WHERE {condition}"


_FACT = "daily_equity_metrics"
_INDICATORS = "'rsi', 'macd', 'macd_signal', 'macd_hist', 'adx', 'bb_upper', 'bb_middle', 'bb_lower'"
# Each entry is (model, check name, column, query that selects the failing rows).
_TESTS = [
    *(
        (
            model,
            "unique",
            "",
            f"SELECT {', '.join(key.split())} FROM built_{model} GROUP BY ALL HAVING count(*) > 1",
        )
        for model, (_, key, _) in MODELS.items()
    ),
    *(
        _row_test(model, "not_null", column, f"{column} IS NULL")
        for model, (_, key, required) in MODELS.items()
        for column in f"{key} {required}".split()
    ),
    _row_test(
        "stage_technicals",
        "accepted_values",
        "indicator",
        f"indicator NOT IN ({_INDICATORS})",
    ),
    _row_test(
        "stage_macro",
        "accepted_values",
        "indicator",
        f"indicator NOT IN ({_MACRO_ENDPOINTS})",
    ),
    _row_test(
        "stage_earnings",
        "accepted_values",
        "report_type",
        "report_type NOT IN ('annual', 'quarterly')",
    ),
    _row_test(
        _FACT,
        "relationships",
        "symbol",
        "symbol NOT IN (SELECT symbol FROM built_dim_security)",
    ),
    _row_test(
        _FACT,
        "relationships",
        "date",
        "date NOT IN (SELECT date_day FROM built_dim_date)",
    ),
    _row_test(_FACT, "range", "close", "close <= 0"),
    _row_test(_FACT, "range", "rsi", "rsi NOT BETWEEN 0 AND 100"),
    _row_test(_FACT, "range", "article_count", "article_count < 0"),
    _row_test(_FACT, "range", "dividend_yield", "dividend_yield < 0"),
    _row_test(_FACT, "no_future_dates", "", "date > '2025-03-02'"),
    _row_test(
        _FACT,
        "no_fabricated_sentiment",
        "",
        "avg_ticker_sentiment IS NOT NULL AND article_count = 0",
    ),
    ("stage_prices", "ohlc", "", CHECK_OHLC),
    ("fundamentals_point_in_time", "no_overlap", "", CHECK_VERSION_OVERLAP),
]

QUALITY_SUITE = with_ctes(
    " UNION ALL ".join(
        f"""SELECT '{model}' AS model, '{name}' AS check_name, '{column}' AS column_name,
                   count({f"DISTINCT {column}" if name == "accepted_values" else "*"}) AS failures,
                   failures = 0 AS passed
            FROM ({failure_query})"""
        for model, name, column, failure_query in _TESTS
    ),
    **MODEL_CTES,
)

FAULTY_SYMBOLS = with_ctes(
    " UNION ".join(
        f"SELECT symbol FROM ({failure_query})"
        for failure_query in [
            staging.CAST_FAILURES,
            *(query for model, _, _, query in _TESTS if "symbol" in MODELS[model][1]),
        ]
    ),
    **MODEL_CTES,
)
