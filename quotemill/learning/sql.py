"""DuckDB SQL reference queries for the models that have an exact solution."""

from quotemill.analytics.sql import POSITIVE_BARS
from quotemill.models.sql import SYMBOL_DATE_WINDOW, IS_ACTIVE
from quotemill.sql import with_ctes

# Solve the two-predictor fit with simple regressions, starting with the residual of one predictor on the other.
VOLATILITY_FORECAST = with_ctes(
    """
    SELECT symbol, date, intercept + short_weight * short + long_weight * long AS forecast, realised
    FROM cases, long_fit, short_fit WHERE date >= '2025-01-01'""",
    changes=f"SELECT *, ln(close / lag(close) OVER w) AS change FROM ({POSITIVE_BARS}) WHERE {IS_ACTIVE} {SYMBOL_DATE_WINDOW}",
    cases=f"""
    SELECT symbol, date, lead(date, 20) OVER w AS known_on,
           stddev_samp(change) OVER (w ROWS 19 PRECEDING) AS short,
           stddev_samp(change) OVER (w ROWS 59 PRECEDING) AS long,
           if(known_on IS NULL, NULL, stddev_samp(change) OVER (w ROWS BETWEEN 1 FOLLOWING AND 20 FOLLOWING))
               AS realised
    FROM changes {SYMBOL_DATE_WINDOW} QUALIFY bar > 60""",
    training="SELECT *, long - short * regr_slope(long, short) OVER () AS own FROM cases WHERE known_on < '2025-01-01'",
    long_fit="""
    SELECT if(var_pop(own) > 1e-12 * var_pop(long), regr_slope(realised, own), NULL) AS long_weight FROM training""",
    short_fit="""
    SELECT regr_slope(realised - long_weight * long, short) AS short_weight,
           regr_intercept(realised - long_weight * long, short) AS intercept
    FROM training, long_fit""",
)
