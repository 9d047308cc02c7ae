"""Approximate aggregations using bounded-size, mergeable sketches, which avoid shuffling a whole group to one task."""

from pyspark.sql import DataFrame

from quotemill.functions.dates import month_label
from quotemill.functions.text import comma_separated, aliased_columns
from quotemill.sources.warehouse import Table

QUANTILES = {"p01": 0.01, "p05": 0.05, "p50": 0.5, "p95": 0.95, "p99": 0.99}
# The rank error of a quantile is at most the number of values divided by this accuracy.
QUANTILE_ACCURACY = 5000
# Each distinct-count sketch retains the 2 ** 13 smallest hashes: at most 64 KB, with a 1.1% standard error.
SKETCH_LG_NOM_ENTRIES = 13

COVERAGE_SUMMARIES = Table(
    "news_coverage_summaries",
    {
        "news_source": "string",
        "period": "string",
        "deliveries": "bigint",
        "stories": "binary",
        "symbols": "binary",
    },
)


def estimate_return_quantiles(fact: DataFrame) -> DataFrame:
    """Estimate tail and median quantiles of daily returns per sector and year. Each estimate is an observed return."""
    quantiles_expr = f"approx_percentile(daily_return, array({comma_separated(map(str, QUANTILES.values()))}), {QUANTILE_ACCURACY})"
    return (
        fact.filter("daily_return IS NOT NULL")
        .groupBy("sector", *aliased_columns(year_number="year(date)"))
        .agg(*aliased_columns(observations="count(*)", estimates=quantiles_expr))
        .selectExpr(
            "* EXCEPT (estimates)",
            *(f"estimates[{i}] AS {name}" for i, name in enumerate(QUANTILES)),
        )
    )


def build_coverage_summaries(deliveries: DataFrame) -> DataFrame:
    """Count deliveries and build sketches of distinct URLs and symbols per news source and publication month.

    Theta sketches depend only on the set of values, so duplicates and row order do not affect the estimates.
    """
    # Hash the values first because theta sketches ignore empty strings.
    story_sketch, symbol_sketch = (
        f"theta_sketch_agg(xxhash64({column}), {SKETCH_LG_NOM_ENTRIES})"
        for column in ("url", "symbol")
    )
    return (
        deliveries.filter(
            "news_source IS NOT NULL AND article_published_at IS NOT NULL"
        )
        .groupBy(
            "news_source", *aliased_columns(period=month_label("article_published_at"))
        )
        .agg(
            *aliased_columns(
                deliveries="count(*)", stories=story_sketch, symbols=symbol_sketch
            )
        )
    )


def estimate_news_coverage(summaries: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct stories and symbols per news source, by month and over ``all`` months."""
    estimate_exprs = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {SKETCH_LG_NOM_ENTRIES}))"
        for name in ("stories", "symbols")
    }
    return (
        summaries.selectExpr(
            "* EXCEPT (period)", "explode(array(period, 'all')) AS period"
        )
        .groupBy("news_source", "period")
        .agg(*aliased_columns(deliveries="sum(deliveries)", **estimate_exprs))
    )
