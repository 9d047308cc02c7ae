"""Estimate the market factor as the first principal component of returns."""

from math import copysign, sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import aliased_columns
from quotemill.operators.eigen import leading_singular_vector
from quotemill.operators.series import with_daily_return
from quotemill.session import create_empty_df, materialize, create_small_df

LOADINGS_SCHEMA = {
    "symbol": "string",
    "observations": "bigint",
    "loading": "double",
    "explained_share": "double",
}


def standardise_returns(closes: DataFrame, min_returns: int) -> DataFrame:
    """Collect each symbol's z-scored log returns into ``points``, skipping series that are too short or constant."""
    return (
        with_daily_return(closes)
        .filter("log_return IS NOT NULL")
        .groupBy("symbol")
        .agg(
            *aliased_columns(
                observations="count(*)",
                varies="min(log_return) < max(log_return)",
                mean="avg(log_return)",
                deviation="stddev_pop(log_return)",
                returns="collect_list(struct(unix_date(date) AS day, log_return))",
            )
        )
        .filter(f"varies AND observations >= {min_returns:d}")
        .selectExpr(
            "symbol",
            "observations",
            "transform(returns, r -> struct(r.day AS day, (r.log_return - mean) / deviation AS value)) AS points",
        )
    )


def fit_market_factor(closes: DataFrame, min_returns: int = 60) -> DataFrame:
    """Compute each symbol's ``loading`` on the first principal component of standardised returns.

    Missing days are treated as 0. The loading vector has unit norm and a non-negative sum. ``explained_share`` is
    the factor's explained variance ratio.
    """
    spark = closes.sparkSession
    series = materialize(standardise_returns(closes, min_returns), "returns")
    entries = series.selectExpr("symbol", "observations", "inline(points)")
    daily_stats = (
        entries.groupBy("day")
        .agg(*aliased_columns(total="sum(value)", entries="count(*)"))
        .toArrow()
        .sort_by("day")
    )
    if not daily_stats.num_rows:
        return create_empty_df(spark, LOADINGS_SCHEMA)

    # The sum of all series is a good initial guess when they are correlated, and it also resolves the sign ambiguity.
    days = daily_stats["day"].to_numpy()
    totals = daily_stats["total"].to_numpy()
    singular_vector, eigenvalue = leading_singular_vector(series, days, guess=totals)
    weights = singular_vector / copysign(sqrt(eigenvalue), totals @ singular_vector)
    factor = create_small_df(
        spark,
        list(zip(days.tolist(), weights.tolist())),
        {"day": "int", "weight": "double"},
    )
    return (
        entries.join(F.broadcast(factor), "day")
        .groupBy("symbol", "observations")
        .agg(*aliased_columns(loading="sum(value * weight)"))
        .withColumn(
            "explained_share",
            F.lit(eigenvalue / int(daily_stats["entries"].to_numpy().sum())),
        )
    )
