"""DuckDB SQL reference queries for the ingest jobs."""

from quotemill.sql import as_date, with_ctes, number, text
from quotemill.staging.sql import LATEST_DELIVERIES

_IS_TECHNICAL = "endpoint IN ('rsi', 'macd', 'adx', 'bbands')"
_IS_MACRO = "endpoint IN ('real_gdp', 'inflation', 'unemployment')"
_SERIES_PATH = """
CASE WHEN endpoint = 'daily_prices' THEN '$."Time Series (Daily)"'
     ELSE '$."Technical Analysis: ' || upper(endpoint) || '"' END"""


def _has_json_type(json_type: str, path: str) -> str:
    return f"json_type(doc, '{path}') = '{json_type}'"


def _all_have_json_type(json_type: str, path: str) -> str:
    return f"list_has_all(['{json_type}'], json_type(doc, '{path}'))"


def _is_array_with_keys(array_path: str, *keys: str) -> str:
    counts = [
        f"len(list_filter(json_type(doc, '{array_path}[*].{key}'), lambda t: t = 'VARCHAR'))"
        for key in keys
    ]
    return " AND ".join(
        [
            _has_json_type("ARRAY", array_path),
            *(f"{count} = json_array_length(doc, '{array_path}')" for count in counts),
        ]
    )


_VALIDATION_RESULTS = f"""
SELECT *, CASE
    WHEN NOT ({_IS_MACRO} OR coalesce(symbol, '') <> ''
              AND ({_IS_TECHNICAL} OR endpoint IN ('daily_prices', 'overview', 'earnings', 'news_sentiment')))
        THEN 'bad_request'
    WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json'
    WHEN list_has_any(json_keys(doc), ['Error Message', 'Information', 'Note']) THEN 'notice'
    WHEN CASE
        WHEN endpoint = 'daily_prices' THEN
            {_has_json_type("OBJECT", '$."Meta Data"')} AND {_all_have_json_type("VARCHAR", '$."Meta Data".*')}
            AND {_has_json_type("OBJECT", '$."Time Series (Daily)"')} AND {_all_have_json_type("OBJECT", '$."Time Series (Daily)".*')}
            AND {_all_have_json_type("VARCHAR", '$."Time Series (Daily)".*.*')}
        WHEN {_IS_TECHNICAL} THEN len(json_keys(doc, {_SERIES_PATH})) > 0
        WHEN endpoint = 'overview' THEN {_has_json_type("VARCHAR", "$.Symbol")} AND {_has_json_type("VARCHAR", "$.MarketCapitalization")}
        WHEN endpoint = 'earnings' THEN
            {_has_json_type("VARCHAR", "$.symbol")}
            AND {_is_array_with_keys("$.annualEarnings", "fiscalDateEnding")}
            AND {_is_array_with_keys("$.quarterlyEarnings", "fiscalDateEnding")}
            AND {_all_have_json_type("VARCHAR", "$.annualEarnings[*].*")} AND {_all_have_json_type("VARCHAR", "$.quarterlyEarnings[*].*")}
        WHEN endpoint = 'news_sentiment' THEN {_has_json_type("VARCHAR", "$.items")} AND {_is_array_with_keys("$.feed", "url")}
        ELSE {_is_array_with_keys("$.data", "date", "value")}
    END IS NOT TRUE THEN 'bad_shape'
END AS reason
FROM (SELECT DISTINCT ON (response_id) *, CASE WHEN json_valid(payload) THEN payload END AS doc FROM responses)"""

VALIDATE_RESPONSES = f"SELECT response_id, endpoint, symbol, reason IS NULL AS accepted, reason FROM ({_VALIDATION_RESULTS})"


def _notice_text(key: str) -> str:
    path = f"""'$."' || {key} || '"'"""
    return f"CASE WHEN json_type(doc, {path}) = 'VARCHAR' THEN json_extract_string(doc, {path}) END"


CLASSIFY_FAILURES = with_ctes(
    f"""
    SELECT response_id, endpoint, symbol,
           CASE WHEN reason <> 'notice' THEN 'hard'
                WHEN regexp_matches(concat_ws('|', {_notice_text("'Note'")}, {_notice_text("'Information'")}),
                                    'maximum number|api call frequency|call volume|higher api call', 'i')
                    THEN 'throttled'
                WHEN regexp_matches({_notice_text("notice_key")}, 'rate limit|per day|per minute|premium endpoint|'
                                    || 'premium feature|higher api call|api call frequency|25 requests', 'i')
                    THEN 'quota'
                ELSE 'hard' END AS outcome,
           notice_key, {_notice_text("notice_key")} AS message
    FROM rejected""",
    rejected=f"""
    SELECT *, list_filter(['Error Message', 'Information', 'Note'],
                          lambda k: reason = 'notice' AND list_contains(json_keys(doc), k))[1] AS notice_key
    FROM ({_VALIDATION_RESULTS}) WHERE reason IS NOT NULL""",
)

ACCEPTED_DOCUMENTS = f"""
SELECT 'endpoint=' || endpoint || '/symbol=' || symbol || '/dt=' || run_date || '/response.json' AS source_s3_key, *
FROM (SELECT * REPLACE (CASE WHEN {_IS_MACRO} THEN '_none' ELSE symbol END AS symbol) FROM ({_VALIDATION_RESULTS}))
WHERE reason IS NULL"""

ENTRIES = with_ctes(
    f"""
    SELECT source_s3_key, endpoint, symbol, run_date, response_id, fetched_at, e.key AS item_key, e.value AS record,
           e.id AS place
    FROM documents, json_each(json_extract(doc, {_SERIES_PATH})) e WHERE endpoint = 'daily_prices' OR {_IS_TECHNICAL}
    UNION ALL
    SELECT source_s3_key, endpoint, symbol, run_date, response_id, fetched_at, '', doc, 0
    FROM documents WHERE endpoint = 'overview'
    UNION ALL
    SELECT source_s3_key, endpoint, symbol, run_date, response_id, fetched_at,
           prefix || json_extract_string(e.value, item_path), e.value, e.id
    FROM documents JOIN arrays USING (endpoint), json_each(json_extract(doc, array_path)) e""",
    documents=ACCEPTED_DOCUMENTS,
    arrays="""
    SELECT * FROM (VALUES
        ('earnings', '$.annualEarnings', 'annual/', '$.fiscalDateEnding'),
        ('earnings', '$.quarterlyEarnings', 'quarterly/', '$.fiscalDateEnding'),
        ('news_sentiment', '$.feed', '', '$.url'), ('real_gdp', '$.data', '', '$.date'),
        ('inflation', '$.data', '', '$.date'), ('unemployment', '$.data', '', '$.date')
    ) t(endpoint, array_path, prefix, item_path)""",
)
LATEST_ENTRIES = f"""
SELECT DISTINCT ON (endpoint, symbol, item_key) * FROM ({ENTRIES})
ORDER BY fetched_at DESC, response_id DESC, place DESC"""
ROWS_SENT = f"""
SELECT response_id, count(*) AS entries, count(DISTINCT item_key) AS rows_sent FROM ({ENTRIES}) GROUP BY 1"""

_ARCHIVED = f"""
SELECT DISTINCT ON (source_s3_key) * FROM ({ACCEPTED_DOCUMENTS}) ORDER BY fetched_at DESC, response_id DESC"""

ARCHIVE_WRITE = f"""
SELECT source_s3_key, endpoint, symbol, run_date, coalesce(entries, 0) AS entries, payload
FROM ({_ARCHIVED}) LEFT JOIN ({ROWS_SENT}) USING (response_id)"""

ARCHIVE_REPLAY = f"""
SELECT endpoint, symbol, item_key, arg_max(source_s3_key, run_date) AS source_s3_key,
       count(DISTINCT source_s3_key) AS documents
FROM ({ENTRIES}) WHERE response_id IN (SELECT response_id FROM ({_ARCHIVED})) GROUP BY 1, 2, 3"""

_FEED = f"CASE WHEN {_IS_TECHNICAL} THEN 'technicals' WHEN {_IS_MACRO} THEN 'macro' ELSE endpoint END"
_LINEAGE_COLUMNS = "record, source_s3_key, loaded_at"
MERGED_ROWS = with_ctes(
    """
    SELECT feed, endpoint, symbol, item_key, coalesce(CAST(sent.record AS VARCHAR), held.record) AS record,
           coalesce(sent.source_s3_key, held.source_s3_key) AS source_s3_key,
           coalesce(fetched_at, loaded_at) AS loaded_at,
           if(fetched_at IS NULL, 'kept', if(held.record IS NULL, 'inserted', 'updated')) AS action
    FROM held FULL JOIN sent USING (feed, endpoint, symbol, item_key)""",
    sent=f"""
    SELECT {_FEED} AS feed, * REPLACE (coalesce(record, 'null') AS record)
    FROM ({LATEST_ENTRIES})""",
    held=f"""
    SELECT 'technicals' AS feed, endpoint, symbol, trade_date AS item_key, {_LINEAGE_COLUMNS} FROM raw_technicals
    UNION ALL SELECT 'daily_prices', 'daily_prices', symbol, trade_date, {_LINEAGE_COLUMNS} FROM raw_prices
    UNION ALL SELECT 'overview', 'overview', symbol, '', {_LINEAGE_COLUMNS} FROM raw_overview
    UNION ALL SELECT 'earnings', 'earnings', symbol, report_type || '/' || fiscal_date_ending, {_LINEAGE_COLUMNS}
              FROM raw_earnings
    UNION ALL SELECT 'news_sentiment', 'news_sentiment', symbol, url, {_LINEAGE_COLUMNS} FROM ({LATEST_DELIVERIES})
    UNION ALL SELECT 'macro', endpoint, '_none', period_date, {_LINEAGE_COLUMNS} FROM raw_macro""",
)


def _select_merged_rows(feed: str, columns: str) -> str:
    return f"SELECT {columns}, source_s3_key, loaded_at, action FROM ({MERGED_ROWS}) WHERE feed = '{feed}'"


LOAD_PRICES = _select_merged_rows(
    "daily_prices",
    f"""symbol, item_key AS trade_date, {number("4. close")} AS close,
    coalesce({number("6. volume")}, {number("5. volume")}) AS volume""",
)
LOAD_TECHNICALS = _select_merged_rows(
    "technicals",
    f"""symbol, item_key AS trade_date, endpoint,
    CASE endpoint WHEN 'rsi' THEN {number("RSI")} WHEN 'macd' THEN {number("MACD")}
                  WHEN 'adx' THEN {number("ADX")} WHEN 'bbands' THEN {number("Real Middle Band")} END AS main_value""",
)
LOAD_OVERVIEW = _select_merged_rows(
    "overview",
    f"""symbol, {text("Name")} AS company_name, {text("Sector")} AS sector,
    {number("MarketCapitalization")} AS market_cap""",
)
_EARNINGS_KEY = """
symbol, item_key[strpos(item_key, '/') + 1:] AS fiscal_date_ending, split_part(item_key, '/', 1) AS report_type"""
LOAD_EARNINGS = _select_merged_rows(
    "earnings",
    f"{_EARNINGS_KEY}, {number('reportedEPS')} AS reported_eps, {as_date(text('reportedDate'))} AS reported_date",
)
LOAD_NEWS = _select_merged_rows(
    "news_sentiment",
    f"""symbol, item_key AS url, {text("title")} AS title,
    {number("overall_sentiment_score")} AS overall_sentiment_score""",
)
LOAD_MACRO = _select_merged_rows(
    "macro", f"endpoint, item_key AS period_date, {number('value')} AS value"
)

_LINEAGE_FROM_MERGED_WHERE_FEED = f"{_LINEAGE_COLUMNS} FROM merged WHERE feed"
RAW_TABLES_AFTER_LOAD = {
    "merged": MERGED_ROWS,
    "raw_prices": f"SELECT symbol, item_key AS trade_date, {_LINEAGE_FROM_MERGED_WHERE_FEED} = 'daily_prices'",
    "raw_technicals": f"SELECT symbol, item_key AS trade_date, endpoint, {_LINEAGE_FROM_MERGED_WHERE_FEED} = 'technicals'",
    "raw_overview": f"SELECT symbol, {_LINEAGE_FROM_MERGED_WHERE_FEED} = 'overview'",
    "raw_earnings": f"SELECT {_EARNINGS_KEY}, {_LINEAGE_FROM_MERGED_WHERE_FEED} = 'earnings'",
    "raw_news": f"SELECT 0 AS delivery_id, symbol, item_key AS url, {_LINEAGE_FROM_MERGED_WHERE_FEED} = 'news_sentiment'",
    "raw_macro": f"SELECT endpoint, item_key AS period_date, {_LINEAGE_FROM_MERGED_WHERE_FEED} = 'macro'",
}

EXTRACT_LOAD = f"""
SELECT v.endpoint, count(*) AS response_count, count(*) FILTER (accepted) AS loaded,
       count(*) FILTER (outcome = 'throttled') AS throttled, count(*) FILTER (outcome = 'quota') AS quota_skips,
       count(*) FILTER (outcome = 'hard') AS hard_failures,
       CAST(coalesce(sum(rows_sent), 0) AS BIGINT) AS rows_upserted, coalesce(any_value(held), 0) AS rows_after
FROM ({VALIDATE_RESPONSES}) v
LEFT JOIN (SELECT endpoint, count(*) AS held FROM ({MERGED_ROWS}) WHERE feed = {_FEED} GROUP BY 1) USING (endpoint)
LEFT JOIN ({CLASSIFY_FAILURES}) USING (response_id)
LEFT JOIN ({ROWS_SENT}) USING (response_id)
GROUP BY 1"""

BACKFILL_SELECTED = f"""
SELECT response_id, endpoint, symbol, run_date, reason IS NULL AS accepted, coalesce(rows_sent, 0) AS rows_upserted
FROM ({_VALIDATION_RESULTS}) LEFT JOIN ({ROWS_SENT}) USING (response_id)
WHERE {_IS_MACRO} OR (endpoint = 'daily_prices' OR {_IS_TECHNICAL})
      AND symbol IN (SELECT upper(trim(symbol)) FROM watchlist WHERE is_active AND trim(symbol) <> '')"""

COMPACT_NEWS = f"""
SELECT symbol, url, delivery_id, record, source_s3_key, loaded_at, first_loaded_at, deliveries
FROM ({LATEST_DELIVERIES}) JOIN (
    SELECT symbol, url, min(loaded_at) AS first_loaded_at, count(DISTINCT delivery_id) AS deliveries
    FROM raw_news GROUP BY 1, 2
) USING (symbol, url)"""

PRICE_RESTATEMENTS = with_ctes(
    """
    SELECT symbol, trade_date, response_id, fetched_at, lag(close) OVER sent AS old_close, close AS new_close
    FROM deliveries
    WINDOW sent AS (PARTITION BY symbol, trade_date ORDER BY fetched_at NULLS FIRST, response_id)
    QUALIFY row_number() OVER sent > 1 AND old_close IS DISTINCT FROM new_close""",
    deliveries=f"""
    SELECT symbol, item_key AS trade_date, response_id, fetched_at, {number("4. close")} AS close
    FROM ({ENTRIES}) WHERE endpoint = 'daily_prices'
    UNION ALL
    SELECT symbol, trade_date, NULL, NULL, {number("4. close")} FROM raw_prices""",
)
