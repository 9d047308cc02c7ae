"""Forecast next month's volatility by linear regression on trailing one-month and one-quarter volatility."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import double_fields, aliased_columns
from quotemill.operators import series
from quotemill.operators.series import SYMBOL_DATE_WINDOW, DAY_KEY
from quotemill.session import materialize
from quotemill.sources.warehouse import Layer, Table

TRADING_DAYS_PER_MONTH = 20
TRADING_DAYS_PER_QUARTER = 60
# Relative tolerance below which a predictor is treated as constant or as collinear with the other.
SINGULARITY_TOLERANCE = 1e-12

COEFFICIENTS = Table(
    "volatility_coefficients",
    {"cases": "bigint", **double_fields("intercept", "month_weight", "quarter_weight")},
)


def volatility_cases(closes: DataFrame) -> DataFrame:
    """Build one sample per bar with a full quarter of returns: both predictors, the target, and when it was known."""
    returns = series.with_daily_return(closes).filter("log_return IS NOT NULL")
    volatilities = series.with_volatility(
        series.with_volatility(returns, TRADING_DAYS_PER_MONTH, "log_return"),
        TRADING_DAYS_PER_QUARTER,
        "log_return",
    )
    return (
        volatilities.selectExpr(
            *DAY_KEY,
            f"volatility_{TRADING_DAYS_PER_MONTH}d AS month",
            f"volatility_{TRADING_DAYS_PER_QUARTER}d AS quarter",
            f"lead(volatility_{TRADING_DAYS_PER_MONTH}d, {TRADING_DAYS_PER_MONTH}) {SYMBOL_DATE_WINDOW} AS realised",
            f"lead(date, {TRADING_DAYS_PER_MONTH}) {SYMBOL_DATE_WINDOW} AS known_on",
            f"row_number() {SYMBOL_DATE_WINDOW} AS returns",
        )
        .filter(f"returns >= {TRADING_DAYS_PER_QUARTER}")
        .drop("returns")
    )


def fit_coefficients(samples: DataFrame) -> DataFrame:
    """Fit least squares from centred moments in one pass. The coefficients are null if there is no unique solution."""
    moments = samples.agg(
        *aliased_columns(
            cases="count(*)",
            **{
                f"{column}_mean": f"avg({column})"
                for column in ("month", "quarter", "realised")
            },
            **{
                f"{column}_variance": f"var_pop({column})"
                for column in ("month", "quarter")
            },
            **{
                f"{column}_effect": f"covar_pop({column}, realised)"
                for column in ("month", "quarter")
            },
            shared="covar_pop(month, quarter)",
        )
    )
    determinant = "month_variance * quarter_variance - shared * shared"
    is_full_rank = " AND ".join(
        [
            f"{determinant} > {SINGULARITY_TOLERANCE} * month_variance * quarter_variance",
            *(
                f"sqrt({column}_variance) > {SINGULARITY_TOLERANCE} * {column}_mean"
                for column in ("month", "quarter")
            ),
        ]
    )
    return moments.selectExpr(
        "*", f"if({is_full_rank}, {determinant}, NULL) AS determinant"
    ).selectExpr(
        "cases",
        "(month_effect * quarter_variance - quarter_effect * shared) / determinant AS month_weight",
        "(quarter_effect * month_variance - month_effect * shared) / determinant AS quarter_weight",
        "realised_mean - month_weight * month_mean - quarter_weight * quarter_mean AS intercept",
    )


def forecast_volatility(closes: DataFrame, layer: Layer, cutoff: date) -> DataFrame:
    """Fit on samples whose target was known before ``cutoff``, save the model, and forecast from ``cutoff`` onwards."""
    samples = materialize(volatility_cases(closes), "volatility-cases")
    model = layer.save(
        COEFFICIENTS,
        fit_coefficients(samples.filter(F.col("known_on") < F.lit(cutoff))),
    ).first()
    forecast = (
        F.col("month") * model.month_weight
        + F.col("quarter") * model.quarter_weight
        + model.intercept
    )
    return samples.filter(F.col("date") >= F.lit(cutoff)).select(
        *DAY_KEY, forecast.alias("forecast"), "realised"
    )
