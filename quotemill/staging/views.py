"""Staging views. Each builds on :func:`parse_current_rows`, which also detects cast errors."""

from pyspark.sql import DataFrame

from quotemill.functions.parsing import iso_date, number
from quotemill.functions.text import comma_separated, quoted, string_fields
from quotemill.operators.ordering import latest_per_key
from quotemill.operators.reshape import evaluate_once
from quotemill.sources import feeds
from quotemill.sources.feeds import RawTable
from quotemill.sources.inputs import PROFILE_NUMERIC_COLUMNS, PROFILE_STRING_COLUMNS
from quotemill.sources.warehouse import Table
from quotemill.staging.records import (
    CAST_ERRORS_COLUMN,
    FIELDS,
    MENTIONS_COLUMN,
    VOLUME_EXPR,
    parse_fields,
)

ARTICLE_KEY = ["symbol", "url"]
DELIVERY_ORDER = ["loaded_at", "delivery_id"]
LINEAGE_COLUMNS = ["loaded_at", "source_s3_key"]
TICKER_SCORE_COLUMN = "ticker_sentiment_score"
SENTIMENT_COLUMNS = (
    "article_published_at",
    TICKER_SCORE_COLUMN,
    "overall_sentiment_score",
)

CAST_FAILURES = Table(
    "cast_failures",
    string_fields("endpoint", "symbol", "item_key", "field", "bad_text"),
)


def parse_current_rows(raw_df: DataFrame, table: RawTable, *columns: str) -> DataFrame:
    """Parse ``columns`` (all by default) from the current rows of known endpoints, keeping rows with invalid dates."""
    columns = columns or get_typed_columns(table)
    if table is feeds.NEWS:
        return latest_per_key(
            parse_news_deliveries(raw_df, *columns), ARTICLE_KEY, DELIVERY_ORDER
        )
    if "endpoint" in table.keys:
        raw_df = raw_df.filter(f"endpoint IN ({quoted(table.endpoints)})")
    return parse_fields(raw_df, table, *columns)


def parse_with_errors(raw_df: DataFrame, table: RawTable) -> DataFrame:
    """Return :func:`parse_current_rows` with all typed columns and cast errors, parsing each record once."""
    return parse_current_rows(
        raw_df, table, *get_typed_columns(table), CAST_ERRORS_COLUMN
    )


def parse_unique_articles(raw_news: DataFrame) -> DataFrame:
    """Like :func:`parse_with_errors` for news, but without a shuffle. Input must be unique by symbol and URL."""
    return parse_news_deliveries(
        raw_news, *get_typed_columns(feeds.NEWS), CAST_ERRORS_COLUMN
    )


def get_typed_columns(table: RawTable) -> tuple[str, ...]:
    """Return the names of all columns parsed from a raw table's records."""
    columns = tuple(field.column for field in FIELDS[table])
    return (*columns, TICKER_SCORE_COLUMN) if table is feeds.NEWS else columns


def parse_news_deliveries(raw_news: DataFrame, *columns: str) -> DataFrame:
    """Parse the given columns from every news delivery, including superseded ones.

    :data:`TICKER_SCORE_COLUMN` is the article's sentiment score for the row's symbol. If the symbol has several
    entries, the one with the highest relevance is used, with ties broken by the earliest position.
    """
    if TICKER_SCORE_COLUMN not in columns:
        return parse_fields(raw_news, feeds.NEWS, *columns)
    rank_struct = f"struct({number('entry.relevance_score')}, -place, entry.ticker_sentiment_score AS score)"
    top_ranked_score = (
        f"array_max(transform(own, (entry, place) -> {rank_struct})).score"
    )
    return (
        parse_fields(raw_news, feeds.NEWS, *columns, MENTIONS_COLUMN)
        .selectExpr(
            f"* EXCEPT ({MENTIONS_COLUMN})",
            f"filter({MENTIONS_COLUMN}, entry -> entry.ticker = symbol) AS own",
        )
        .selectExpr(
            "* EXCEPT (own)",
            f"if(size(own) > 1, {top_ranked_score}, get(own, 0).ticker_sentiment_score) AS score",
        )
        .selectExpr("* EXCEPT (score)", f"{number('score')} AS {TICKER_SCORE_COLUMN}")
    )


def stories(raw_news: DataFrame, *columns: str) -> DataFrame:
    """Parse the given columns and deduplicate by URL, keeping the latest delivery across all symbols."""
    return latest_per_key(
        parse_news_deliveries(raw_news, *columns), ["url"], [*DELIVERY_ORDER, "symbol"]
    )


def closes(typed: DataFrame, *extra_columns: str) -> DataFrame:
    """Select the symbol, date and close of every staged bar. Only the ``close`` field needs to have been parsed."""
    return typed.filter("date IS NOT NULL").selectExpr(
        "symbol", "date", "close", *extra_columns
    )


def bar_days(raw_prices: DataFrame) -> DataFrame:
    """Return the symbol and date of every staged bar without reading the ``record`` column."""
    return raw_prices.selectExpr("symbol", f"{iso_date('trade_date')} AS date").filter(
        "date IS NOT NULL"
    )


def trading_calendar(raw_prices: DataFrame) -> DataFrame:
    """Return the dates on which any symbol has a bar. Deduplicates first so each date string is parsed only once."""
    distinct_dates_df = raw_prices.select("trade_date").distinct()
    return (
        evaluate_once(distinct_dates_df, date=iso_date("trade_date"))
        .filter("date IS NOT NULL")
        .select("date")
    )


def stage_prices(typed: DataFrame) -> DataFrame:
    """Return one bar per symbol and valid date. Zero, negative and inconsistent prices are left for quality checks."""
    adjustment_cols = ["adjusted_close", "dividend_amount", "split_coefficient"]
    return typed.filter("date IS NOT NULL").selectExpr(
        "symbol",
        "date",
        "open",
        "high",
        "low",
        "close",
        VOLUME_EXPR,
        *adjustment_cols,
        "source_s3_key",
        "loaded_at",
    )


def stage_technicals(typed: DataFrame) -> DataFrame:
    """Unpivot to one row per symbol, valid date and indicator of each delivered feed, keeping null values."""

    def build_indicator_structs(endpoint: str) -> str:
        names = [
            field.column
            for field in FIELDS[feeds.TECHNICALS]
            if field.endpoint == endpoint
        ]
        return comma_separated(
            f"struct('{name}' AS indicator, {name} AS value)" for name in names
        )

    cases = " ".join(
        f"WHEN '{endpoint}' THEN array({build_indicator_structs(endpoint)})"
        for endpoint in feeds.TECHNICAL_ENDPOINTS
    )
    return typed.filter("date IS NOT NULL").selectExpr(
        "symbol", "date", f"inline(CASE endpoint {cases} END)"
    )


def stage_overview(typed: DataFrame) -> DataFrame:
    """Return the latest profile for each company."""
    return typed.selectExpr(
        "symbol", *PROFILE_STRING_COLUMNS, *PROFILE_NUMERIC_COLUMNS, *LINEAGE_COLUMNS
    )


def stage_earnings(typed: DataFrame) -> DataFrame:
    """Return one row per symbol, valid fiscal period end and report type (annual or quarterly)."""
    return typed.filter("date IS NOT NULL").selectExpr(
        "symbol",
        "date AS fiscal_date_ending",
        "report_type",
        *get_typed_columns(feeds.EARNINGS),
        *LINEAGE_COLUMNS,
    )


def stage_news(typed: DataFrame) -> DataFrame:
    """Return one article per symbol and URL."""
    return typed.selectExpr(
        *ARTICLE_KEY, *get_typed_columns(feeds.NEWS), *LINEAGE_COLUMNS
    )


def stage_macro(typed: DataFrame) -> DataFrame:
    """Return one value per macroeconomic indicator and valid period. Missing periods are not filled in."""
    return typed.filter("date IS NOT NULL").selectExpr(
        "endpoint AS indicator", "date AS period_date", "value"
    )


def cast_failures(typed: DataFrame, table: RawTable) -> DataFrame:
    """Return one row per value that fails to cast and is not a null marker. Requires :data:`CAST_ERRORS_COLUMN`."""
    key_exprs = table.address
    return typed.selectExpr(
        f"{key_exprs['endpoint']} AS endpoint",
        f"{key_exprs['symbol']} AS symbol",
        f"concat_ws('/', {key_exprs['report_type']}, {key_exprs['item']}) AS item_key",
        "inline_outer(faults)",
    ).filter("field IS NOT NULL")
