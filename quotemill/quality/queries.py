"""Entry points that run checks and monitors on a directory of input tables. A check passes if it returns no rows."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from quotemill.ingest.shapes import EARNINGS_ARRAYS
from quotemill.models.catalog import MODELS, Models
from quotemill.operators.reshape import union_all
from quotemill.operators.series import DAY_KEY
from quotemill.quality import checks, monitors, suite
from quotemill.sources import feeds
from quotemill.sources.inputs import SCHEMAS, Inputs
from quotemill.sources.warehouse import Warehouse

OHLC = ("open", "high", "low", "close")
# The expected unique key of each stored table.
UNIQUE_KEYS = {
    "raw_news": ("symbol", "url"),
    "fundamental_versions": ("symbol", "valid_from"),
    "responses": ("endpoint", "symbol", "run_date"),
    "watchlist": ("symbol",),
    "sector_etfs": ("sector",),
}
ALLOWED_VALUES = {
    ("raw_technicals", "endpoint"): feeds.TECHNICAL_ENDPOINTS,
    ("raw_macro", "endpoint"): feeds.MACRO_ENDPOINTS,
    ("raw_earnings", "report_type"): tuple(EARNINGS_ARRAYS),
    ("responses", "endpoint"): feeds.ENDPOINTS,
}
WATCHLIST_CHILDREN = (
    "raw_technicals",
    "raw_overview",
    "raw_earnings",
    "raw_news",
    "fundamental_versions",
)


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per null price or volume, with the S3 key of the bar's source document."""
    violations_df = checks.find_null_values(
        Models.read(spark, data_dir).stage_prices, [*OHLC, "volume"]
    )
    return violations_df.selectExpr(*DAY_KEY, "column_name", "source_s3_key")


def check_unique_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored table's duplicate keys as up to three string columns. Timestamps are epoch microseconds."""
    inputs = Inputs(spark, data_dir)

    def find_table_duplicates(table: str, keys: tuple[str, ...]) -> DataFrame:
        key_exprs = [
            f"unix_micros({key})" if SCHEMAS[table][key] == "timestamp" else key
            for key in keys
        ]
        string_exprs = [
            f"string({expr}) AS key_{position}"
            for position, expr in zip((1, 2, 3), [*key_exprs, "NULL", "NULL"])
        ]
        return checks.find_duplicate_keys(inputs[table], keys).selectExpr(
            f"'{table}' AS table_name", *string_exprs, "row_count"
        )

    return union_all(
        find_table_duplicates(table, keys) for table, keys in UNIQUE_KEYS.items()
    )


def check_accepted_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the endpoints, report types and sectors that are not accepted values, with their row counts."""
    models = Models.read(spark, data_dir)
    violations = {
        (table, column): checks.find_unexpected_values(
            models.inputs[table], column, allowed_values
        )
        for (table, column), allowed_values in ALLOWED_VALUES.items()
    }
    violations["raw_overview", "sector"] = checks.find_orphans(
        models.stage_overview, "sector", models.sector_etfs, "sector"
    )
    return union_all(
        df.selectExpr(
            f"'{table}' AS table_name",
            f"'{column}' AS column_name",
            f"{column} AS bad_value",
            "row_count",
        )
        for (table, column), df in violations.items()
    )


def check_relationships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return referential integrity violations: stored symbols that are not tracked, and sector ETFs with no prices."""
    inputs = Inputs(spark, data_dir)
    watchlist_df = inputs["watchlist"].select("symbol")
    etfs_df = inputs["sector_etfs"].selectExpr("etf_symbol AS symbol")
    relationships = {
        **{table: (inputs[table], watchlist_df) for table in WATCHLIST_CHILDREN},
        "raw_prices": (inputs["raw_prices"], watchlist_df.union(etfs_df)),
        "sector_etfs": (etfs_df, inputs["raw_prices"]),
    }
    return union_all(
        checks.find_orphans(child_df, "symbol", parent_df, "symbol").selectExpr(
            f"'{table}' AS table_name", "*"
        )
        for table, (child_df, parent_df) in relationships.items()
    )


def check_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the out-of-range closes, RSI values, article counts and dividend yields in the daily fact table."""
    fact_df = Models.read(spark, data_dir).metrics(*suite.FACT_RANGES)
    return checks.find_out_of_range(fact_df, suite.FACT_RANGES).selectExpr(
        *DAY_KEY, "column_name", "bad_value"
    )


def check_ohlc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bars with inconsistent open, high, low and close prices."""
    return checks.find_invalid_ohlc(
        Models.read(spark, data_dir).stage_prices
    ).selectExpr(*DAY_KEY, *OHLC)


def check_fabricated_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily fact rows that have a sentiment score on a day with no articles."""
    return checks.find_sentiment_without_articles(
        Models.read(spark, data_dir).metrics("avg_ticker_sentiment", "article_count")
    )


def check_version_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fundamentals versions with overlapping validity periods, which make point-in-time lookups ambiguous."""
    return checks.find_overlapping_versions(
        Models.read(spark, data_dir).fundamentals_point_in_time
    )


def price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ranges of trading days missing from each symbol's history, for use in backfills."""
    models = Models.read(spark, data_dir)
    return monitors.price_gaps(models.bar_days, models.trading_calendar)


def load_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily load volumes for prices, indicators and news, flagging drops and spikes."""
    inputs = Inputs(spark, data_dir)
    return monitors.load_volume_anomalies(
        {name: inputs[name] for name in ("raw_prices", "raw_technicals", "raw_news")}
    )


def feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each active security is current, lagging or missing in each per-symbol feed."""
    return monitors.feed_coverage(Inputs(spark, data_dir))


def fact_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the monthly non-null rate of each non-key column in the daily fact table."""
    return monitors.column_completeness(
        Models.read(spark, data_dir).daily_equity_metrics
    )
