"""Reusable data quality checks. Each returns its violations, so an empty result means the check passed."""

from collections.abc import Collection, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import comma_separated, aliased_columns
from quotemill.operators.temporal import overlapping_pairs

# A null price is not a violation, but the bar's remaining prices are still compared.
INVALID_OHLC = "high < greatest(low, open, close) OR low > least(open, close)"
SENTIMENT_WITHOUT_ARTICLES = "avg_ticker_sentiment IS NOT NULL AND article_count = 0"


class Range(NamedTuple):
    """The valid range for a column. Either bound may be omitted, and nulls always pass."""

    low: float | None = None
    high: float | None = None
    strict: bool = False

    def broken_by(self, column: str) -> str:
        or_equal = "=" if self.strict else ""
        comparisons = (("<", self.low), (">", self.high))
        return " OR ".join(
            f"{column} {op}{or_equal} {bound}D"
            for op, bound in comparisons
            if bound is not None
        )


def future_date_condition(today: date) -> str:
    """Return a SQL predicate matching rows whose ``date`` is after ``today``."""
    return f"date > DATE '{today.isoformat()}'"


def find_null_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per null value in ``columns``, with the offending column in ``column_name``."""
    null_column_exprs = comma_separated(
        f"if({column} IS NULL, '{column}', NULL)" for column in columns
    )
    return df.selectExpr(
        "*", f"explode(array({null_column_exprs})) AS column_name"
    ).filter("column_name IS NOT NULL")


def find_out_of_range(df: DataFrame, ranges: Mapping[str, Range]) -> DataFrame:
    """Return one row per out-of-range value, with ``column_name`` and ``bad_value`` added."""
    violation_exprs = comma_separated(
        f"struct('{column}' AS column_name, if({valid_range.broken_by(column)}, double({column}), NULL) AS bad_value)"
        for column, valid_range in ranges.items()
    )
    return df.selectExpr("*", f"inline(array({violation_exprs}))").filter(
        "bad_value IS NOT NULL"
    )


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], ignore_nulls: bool = False
) -> DataFrame:
    """Return duplicate keys with their ``row_count``. Nulls are treated as equal unless ``ignore_nulls`` is set."""
    return _count_by_keys(
        df.dropna(subset=list(keys)) if ignore_nulls else df, keys
    ).filter("row_count > 1")


def find_unexpected_values(
    df: DataFrame, column: str, allowed_values: Collection[str]
) -> DataFrame:
    """Return the non-null values that are not in ``allowed_values``, with their ``row_count``."""
    return _count_by_keys(df.filter(~F.col(column).isin(*allowed_values)), [column])


def find_orphans(
    child_df: DataFrame, foreign_key: str, parent_df: DataFrame, parent_key: str
) -> DataFrame:
    """Return non-null foreign keys with no parent row, with their ``row_count``. Aggregating first avoids join skew."""
    key_counts_df = _count_by_keys(
        child_df.filter(f"{foreign_key} IS NOT NULL"), [foreign_key]
    )
    parent_keys_df = parent_df.selectExpr(
        f"{parent_key} AS {foreign_key}", "true AS _known"
    ).distinct()
    return (
        key_counts_df.join(parent_keys_df, foreign_key, "left")
        .filter("_known IS NULL")
        .drop("_known")
    )


def find_invalid_ohlc(prices_df: DataFrame) -> DataFrame:
    """Return the bars whose high is not the maximum price or whose low is not the minimum."""
    return prices_df.filter(INVALID_OHLC)


def find_future_dates(df: DataFrame, today: date) -> DataFrame:
    """Return the rows dated after ``today``, with ``days_ahead`` added."""
    return df.filter(future_date_condition(today)).withColumn(
        "days_ahead", F.datediff("date", F.lit(today))
    )


def find_sentiment_without_articles(fact_df: DataFrame) -> DataFrame:
    """Return the fact rows that have a sentiment score but an article count of zero."""
    return fact_df.filter(SENTIMENT_WITHOUT_ARTICLES)


def find_overlapping_versions(periods_df: DataFrame) -> DataFrame:
    """Return pairs of overlapping closed periods per symbol, in both orders. Adjacent and duplicate periods pass."""
    distinct_periods_df = periods_df.select(
        "symbol", "valid_from", "valid_to"
    ).distinct()
    return overlapping_pairs(
        distinct_periods_df, ["symbol"], "valid_from", "valid_to"
    ).selectExpr(
        "symbol",
        "stack(2, earlier, later, later, earlier) AS (valid_from, other_valid_from)",
    )


def _count_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*aliased_columns(row_count="count(*)"))
