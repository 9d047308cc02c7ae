"""Monitors for the freshness, volume and completeness of loaded data."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.dates import date_spine, period_start
from quotemill.functions.text import comma_separated, aliased_columns, quoted
from quotemill.operators.ordering import with_global_row_number
from quotemill.operators.reshape import union_all
from quotemill.operators.series import SYMBOL_DATE_WINDOW, DAY_KEY
from quotemill.sources.feeds import ENDPOINTS, RAW_TABLES, RawTable
from quotemill.sources.inputs import Inputs

MICROS_PER_HOUR = 3_600_000_000
WARN_AFTER_HOURS = 36
ERROR_AFTER_HOURS = 72
# Maximum lag per security for sparse feeds, which have no new data for it on most days.
MAX_LAG_HOURS = {"earnings": 120 * 24, "overview": 35 * 24, "news_sentiment": 30 * 24}
# Daily load volume is compared with the same weekday in each of the previous four weeks.
BASELINE_DAYS = (7, 14, 21, 28)
ANOMALY_FACTOR = 2


def source_freshness(
    inputs: Inputs,
    now: datetime,
    warn_after_hours: float = WARN_AFTER_HOURS,
    error_after_hours: float = ERROR_AFTER_HOURS,
) -> DataFrame:
    """Report each feed's freshness status from the hours since its last load. A feed never loaded is an error."""
    all_feeds_df = inputs.spark.sql(
        f"SELECT explode(array({quoted(ENDPOINTS)})) AS feed"
    )
    age_hours = (
        F.unix_micros(F.lit(now)) - F.unix_micros("last_loaded_at")
    ) / MICROS_PER_HOUR
    return (
        union_all(
            [all_feeds_df, *(_load_events(inputs, table) for table in RAW_TABLES)]
        )
        .groupBy("feed")
        .agg(*aliased_columns(last_loaded_at="max(loaded_at)"))
        .withColumn("age_hours", age_hours)
        .withColumn(
            "status",
            F.when(age_hours <= warn_after_hours, "pass")
            .when(age_hours <= error_after_hours, "warn")
            .otherwise("error"),
        )
    )


def feed_coverage(
    inputs: Inputs, max_lag_hours: Mapping[str, float] = MAX_LAG_HOURS
) -> DataFrame:
    """Compare each active security's last load in each per-symbol feed with the latest across all active securities.

    A feed can be fresh overall while some securities are stale or missing from it. A security is lagging when its
    lag exceeds the feed's ``max_lag_hours``, or three days for the daily feeds.
    """
    tables = [table for table in RAW_TABLES if "symbol" in table.keys]
    feeds = [endpoint for table in tables for endpoint in table.endpoints]
    lag_thresholds = comma_separated(
        f"'{feed}', {max_lag_hours.get(feed, ERROR_AFTER_HOURS):f}D" for feed in feeds
    )
    active_df = inputs["watchlist"].filter("is_active")
    expected_df = active_df.selectExpr(
        "symbol", f"explode(array({quoted(feeds)})) AS feed", "is_active"
    )
    last_loads_df = (
        union_all([expected_df, *(_load_events(inputs, table) for table in tables)])
        .groupBy("symbol", "feed")
        .agg(
            *aliased_columns(
                last_loaded_at="max(loaded_at)", is_expected="bool_or(is_active)"
            )
        )
        .filter("is_expected")
    )
    latest_per_feed_df = last_loads_df.groupBy("feed").agg(
        *aliased_columns(newest="max(last_loaded_at)")
    )
    return last_loads_df.join(F.broadcast(latest_per_feed_df), "feed").selectExpr(
        "symbol",
        "feed",
        "last_loaded_at",
        f"(unix_micros(newest) - unix_micros(last_loaded_at)) / {MICROS_PER_HOUR} AS hours_behind",
        f"if(hours_behind IS NULL, 'missing', if(hours_behind > map({lag_thresholds})[feed], 'lagging', 'current')) AS status",
    )


def load_volume_anomalies(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compare each table's daily load volume, including days with no loads, with the recent same-weekday median."""
    loads_df = union_all(
        df.selectExpr(f"'{name}' AS table_name", "date(loaded_at) AS day")
        for name, df in tables.items()
    )
    next_load_day = "lead(day) OVER (PARTITION BY table_name ORDER BY day)"
    daily_window = "OVER (PARTITION BY table_name ORDER BY load_day)"
    baseline_exprs = comma_separated(
        f"lag(rows_loaded, {days}) {daily_window}" for days in BASELINE_DAYS
    )
    status_expr = f"""CASE
        WHEN expected_rows IS NULL THEN 'unknown'
        WHEN rows_loaded * {ANOMALY_FACTOR} < expected_rows THEN 'low'
        WHEN rows_loaded > expected_rows * {ANOMALY_FACTOR} THEN 'high'
        ELSE 'normal'
    END"""
    return (
        loads_df.groupBy("table_name", "day")
        .agg(*aliased_columns(loaded="count(*)"))
        .selectExpr("*", f"coalesce({next_load_day} - 1, day) AS quiet_until")
        .selectExpr("*", f"{date_spine('day', 'quiet_until')} AS load_day")
        .selectExpr(
            "table_name", "load_day", "if(load_day = day, loaded, 0) AS rows_loaded"
        )
        .selectExpr("*", f"sort_array(array({baseline_exprs})) AS weeks")
        .selectExpr(
            "* EXCEPT (weeks)",
            "if(weeks[0] IS NULL, NULL, (weeks[1] + weeks[2]) / 2) AS expected_rows",
        )
        .selectExpr("*", f"{status_expr} AS status")
    )


def price_gaps(bar_days_df: DataFrame, calendar_df: DataFrame) -> DataFrame:
    """Return the ranges of trading days missing between each symbol's first and last bar."""
    # Safe to broadcast: the calendar has one narrow row per date, regardless of the number of securities.
    sessions_df = F.broadcast(with_global_row_number(calendar_df, ["date"], "session"))
    gaps_df = (
        bar_days_df.join(sessions_df, "date")
        .selectExpr(
            "symbol",
            f"lag(session) {SYMBOL_DATE_WINDOW} + 1 AS first_missing",
            "session - 1 AS last_missing",
        )
        .filter("first_missing <= last_missing")
    )
    return (
        gaps_df.join(sessions_df.toDF("gap_start", "first_missing"), "first_missing")
        .join(sessions_df.toDF("gap_end", "last_missing"), "last_missing")
        .selectExpr(
            "symbol",
            "gap_start",
            "gap_end",
            "last_missing - first_missing + 1 AS missing_days",
        )
    )


def column_completeness(daily_df: DataFrame) -> DataFrame:
    """Compute the monthly non-null rate of each non-key column of a daily table in a single aggregation.

    A feed that silently stops joining fails no check, since its columns are nullable. It appears here as a drop.
    """
    columns = [name for name in daily_df.columns if name not in DAY_KEY]
    return (
        daily_df.groupBy(*aliased_columns(month_start=period_start("date", "month")))
        .agg(
            *aliased_columns(
                row_count="count(*)", **{name: f"count({name})" for name in columns}
            )
        )
        .unpivot(["month_start", "row_count"], columns, "column_name", "filled")
        .selectExpr(
            "month_start",
            "column_name",
            "row_count",
            "filled / row_count AS filled_share",
        )
    )


def _load_events(inputs: Inputs, table: RawTable) -> DataFrame:
    """Select the symbol, feed and load time of each row in a raw table, limited to the table's declared endpoints."""
    source_exprs = table.address
    events_df = inputs[table.name].selectExpr(
        f"{source_exprs['symbol']} AS symbol",
        f"{source_exprs['endpoint']} AS feed",
        "loaded_at",
    )
    return events_df.filter(f"feed IN ({quoted(table.endpoints)})")
