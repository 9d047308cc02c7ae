"""Test that estimates stay within their error bounds on inputs too large for the sketches to be exact."""

import numpy as np
import pytest

from quotemill.analytics import estimates, queries
from quotemill.sql import text
from quotemill.staging.sql import PUBLISHED_AT
from tests.support import assert_tables_equal, collect_sorted_rows, run_sql


def test_quantiles_are_observed_returns_within_rank_error_bound(spark):
    fact_df = spark.range(200_000, numPartitions=9).selectExpr(
        "if(id < 7, NULL, 'MINING') AS sector",
        "DATE '2024-05-01' AS date",
        "if(id = 0, NULL, tan(id)) AS daily_return",
    )
    returns = fact_df.toPandas().dropna(subset="daily_return")
    for sector, _, observations, *quantile_estimates in collect_sorted_rows(
        estimates.estimate_return_quantiles(fact_df)
    ):
        sorted_returns = np.sort(
            returns.daily_return[returns.sector.isna() == (sector is None)]
        )
        assert observations == len(sorted_returns)
        for quantile, estimate in zip(estimates.QUANTILES.values(), quantile_estimates):
            (rank,) = np.flatnonzero(sorted_returns == estimate) + 1
            assert abs(rank - quantile * observations) <= 0.001 * observations + 1


def test_distinct_counts_are_within_tolerance_and_unaffected_by_duplicates(spark):
    deliveries_df = spark.range(150_000).selectExpr(
        "'Wire' AS news_source",
        "make_timestamp(2024, 1 + id % 3, 1, 0, 0, 0) AS article_published_at",
        "string(id % 100000) AS url",
        "if(id = 0, '', string(id % 3)) AS symbol",
    )

    def estimate_coverage(df) -> list[tuple]:
        return collect_sorted_rows(
            estimates.estimate_news_coverage(estimates.build_coverage_summaries(df)),
            "period",
            "stories",
            "symbols",
        )

    actual = estimate_coverage(deliveries_df)
    exact_counts = [
        ("2024-01", 50_000, 2),
        ("2024-02", 50_000, 1),
        ("2024-03", 50_000, 1),
        ("all", 100_000, 4),
    ]
    assert actual == [
        (period, pytest.approx(stories, rel=0.05), symbols)
        for period, stories, symbols in exact_counts
    ]
    assert (
        estimate_coverage(deliveries_df.union(deliveries_df).repartition(5)) == actual
    )
    assert estimate_coverage(deliveries_df.union(deliveries_df).coalesce(1)) == actual


def test_small_coverage_counts_are_exact(spark, rough_dir):
    exact_counts_sql = f"""
    SELECT news_source, coalesce(month, 'all') AS period, count(*) AS deliveries,
           count(DISTINCT url) AS stories, count(DISTINCT symbol) AS symbols
    FROM (SELECT *, {text("source")} AS news_source, strftime({PUBLISHED_AT}, '%Y-%m') AS month FROM raw_news)
    WHERE news_source IS NOT NULL AND month IS NOT NULL GROUP BY news_source, ROLLUP (month)"""
    assert_tables_equal(
        queries.approx_news_coverage(spark, rough_dir).toArrow(),
        run_sql(rough_dir, exact_counts_sql),
    )
