"""DuckDB reference queries for the staging jobs."""

from quotemill.sql import as_date, as_timestamp, as_number, with_ctes, number, text

STAGE_PRICES = f"""
SELECT symbol, {as_date("trade_date")} AS date,
       {number("1. open")} AS open, {number("2. high")} AS high,
       {number("3. low")} AS low, {number("4. close")} AS close,
       coalesce({number("6. volume")}, {number("5. volume")}) AS volume,
       {number("5. adjusted close")} AS adjusted_close, {number("7. dividend amount")} AS dividend_amount,
       {number("8. split coefficient")} AS split_coefficient, source_s3_key, loaded_at
FROM raw_prices WHERE date IS NOT NULL"""

_INDICATOR_KEYS = """
SELECT * FROM (VALUES
    ('rsi', 'rsi', 'RSI'), ('macd', 'macd', 'MACD'), ('macd', 'macd_signal', 'MACD_Signal'),
    ('macd', 'macd_hist', 'MACD_Hist'), ('adx', 'adx', 'ADX'), ('bbands', 'bb_upper', 'Real Upper Band'),
    ('bbands', 'bb_middle', 'Real Middle Band'), ('bbands', 'bb_lower', 'Real Lower Band')
) t(endpoint, indicator, field)"""
_FIELD_TEXT = """json_extract_string(TRY_CAST(record AS JSON), '$."' || field || '"')"""

STAGE_TECHNICALS = f"""
SELECT symbol, {as_date("trade_date")} AS date, indicator, {as_number(_FIELD_TEXT)} AS value
FROM raw_technicals JOIN ({_INDICATOR_KEYS}) USING (endpoint) WHERE date IS NOT NULL"""

PROFILE_COLUMNS = f"""
    {text("Name")} AS company_name, {text("Sector")} AS sector, {text("Industry")} AS industry,
    {text("Exchange")} AS exchange_code, {text("Currency")} AS currency, {text("Country")} AS country,
    {number("MarketCapitalization")} AS market_cap, {number("PERatio")} AS pe_ratio,
    {number("PEGRatio")} AS peg_ratio, {number("BookValue")} AS book_value, {number("EPS")} AS eps,
    {number("DividendPerShare")} AS dividend_per_share, {number("DividendYield")} AS dividend_yield,
    {number("Beta")} AS beta, {number("ProfitMargin")} AS profit_margin,
    {number("52WeekHigh")} AS week_52_high, {number("52WeekLow")} AS week_52_low"""

STAGE_OVERVIEW = (
    f"SELECT symbol, {PROFILE_COLUMNS}, loaded_at, source_s3_key FROM raw_overview"
)

STAGE_EARNINGS = f"""
SELECT symbol, {as_date("fiscal_date_ending")} AS fiscal_date_ending, report_type,
       {number("reportedEPS")} AS reported_eps, {number("estimatedEPS")} AS estimated_eps,
       {number("surprise")} AS surprise, {number("surprisePercentage")} AS surprise_percentage,
       {as_date(text("reportedDate"))} AS reported_date, loaded_at, source_s3_key
FROM raw_earnings e WHERE {as_date("e.fiscal_date_ending")} IS NOT NULL"""

LATEST_DELIVERIES = "SELECT DISTINCT ON (symbol, url) * FROM raw_news ORDER BY loaded_at DESC, delivery_id DESC"
LATEST_ARTICLES = (
    "SELECT DISTINCT ON (url) * FROM raw_news ORDER BY loaded_at DESC, delivery_id DESC"
)
MENTIONS = "json_extract(TRY_CAST(record AS JSON), '$.ticker_sentiment[*]')"
PUBLISHED_AT = as_timestamp(text("time_published"))

STAGE_NEWS = with_ctes(
    f"""
    SELECT symbol, url, {PUBLISHED_AT} AS article_published_at, {text("title")} AS title,
           {text("source")} AS news_source, {number("overall_sentiment_score")} AS overall_sentiment_score,
           {text("overall_sentiment_label")} AS overall_sentiment_label, ticker_sentiment_score,
           loaded_at, source_s3_key
    FROM articles LEFT JOIN own_scores USING (symbol, url)""",
    articles=LATEST_DELIVERIES,
    own_scores=f"""
    SELECT DISTINCT ON (symbol, url) symbol, url, {number("ticker_sentiment_score", "entry")} AS ticker_sentiment_score
    FROM (SELECT symbol, url, unnest({MENTIONS}) AS entry, generate_subscripts({MENTIONS}, 1) AS place FROM articles)
    WHERE {text("ticker", "entry")} = symbol
    ORDER BY {number("relevance_score", "entry")} DESC NULLS LAST, place""",
)

STAGE_MACRO = f"""
SELECT endpoint AS indicator, {as_date("period_date")} AS period_date, {number("value")} AS value
FROM raw_macro m
WHERE endpoint IN ('real_gdp', 'inflation', 'unemployment') AND {as_date("m.period_date")} IS NOT NULL"""

CAST_FAILURES = with_ctes(
    f"""
    SELECT endpoint, symbol, item_key, field, {_FIELD_TEXT} AS bad_text
    FROM (SELECT *, unnest(numbers) AS field FROM examined)
    WHERE bad_text NOT IN ('None', '-', '.', '') AND {as_number("bad_text")} IS NULL
    UNION ALL
    SELECT endpoint, symbol, item_key, date_column, date_text FROM examined
    WHERE date_text IS NOT NULL AND {as_date("date_text")} IS NULL
    UNION ALL
    SELECT endpoint, symbol, item_key, 'reportedDate', {text("reportedDate")} AS bad_text FROM examined
    WHERE endpoint = 'earnings' AND bad_text <> '' AND {as_date("bad_text")} IS NULL
    UNION ALL
    SELECT endpoint, symbol, item_key, 'time_published', {text("time_published")} AS bad_text FROM examined
    WHERE endpoint = 'news_sentiment' AND bad_text IS NOT NULL AND {PUBLISHED_AT} IS NULL""",
    examined=f"""
    SELECT 'daily_prices' AS endpoint, symbol, trade_date AS item_key, record,
           'trade_date' AS date_column, trade_date AS date_text,
           ['1. open', '2. high', '3. low', '4. close', '5. volume', '5. adjusted close', '6. volume',
            '7. dividend amount', '8. split coefficient'] AS numbers
    FROM raw_prices
    UNION ALL
    SELECT endpoint, symbol, trade_date, record, 'trade_date', trade_date, numbers
    FROM raw_technicals
    JOIN (SELECT endpoint, list(field) AS numbers FROM ({_INDICATOR_KEYS}) GROUP BY 1) USING (endpoint)
    UNION ALL
    SELECT 'overview', symbol, '', record, NULL, NULL,
           ['MarketCapitalization', 'PERatio', 'PEGRatio', 'BookValue', 'EPS', 'DividendPerShare', 'DividendYield',
            'Beta', 'ProfitMargin', '52WeekHigh', '52WeekLow']
    FROM raw_overview
    UNION ALL
    SELECT 'earnings', symbol, report_type || '/' || fiscal_date_ending, record, 'fiscal_date_ending',
           fiscal_date_ending, ['reportedEPS', 'estimatedEPS', 'surprise', 'surprisePercentage']
    FROM raw_earnings
    UNION ALL
    SELECT 'news_sentiment', symbol, url, record, NULL, NULL, ['overall_sentiment_score'] FROM ({LATEST_DELIVERIES})
    UNION ALL
    SELECT endpoint, '_none', period_date, record, 'period_date', period_date, ['value']
    FROM raw_macro WHERE endpoint IN ('real_gdp', 'inflation', 'unemployment')""",
)
