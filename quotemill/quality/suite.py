"""The suite of 78 data quality checks on the reference tables and models.

All row-level checks of a model share one scan, as part of the aggregation that detects duplicate keys. Large models
are first aggregated by a coarse key, and are only recounted by exact key if that pass finds possible duplicates.
"""

from collections.abc import Callable, Iterator, Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import (
    comma_separated,
    aliased_columns,
    quoted,
    string_fields,
)
from quotemill.ingest.shapes import EARNINGS_ARRAYS
from quotemill.models.catalog import MODELS
from quotemill.models.fact import FACT
from quotemill.operators.reshape import union_all
from quotemill.quality import checks
from quotemill.quality.checks import Range
from quotemill.session import map_concurrently, materialize, create_small_df
from quotemill.sources.feeds import MACRO_ENDPOINTS
from quotemill.sources.warehouse import Table
from quotemill.staging.records import INDICATORS

# Columns that must be non-null in addition to each model's key.
REQUIRED_COLUMNS = {
    "stage_prices": ["close"],
    "stage_overview": ["loaded_at"],
    "daily_sentiment": ["article_count"],
    "watchlist": ["company_name", "is_active"],
    "sector_etfs": ["etf_symbol"],
    "dim_date": ["is_trading_day"],
    "dim_security": ["is_active"],
    FACT.name: ["close"],
}
# Key columns restricted to a fixed set of values.
ACCEPTED_VALUES = {
    ("stage_technicals", "indicator"): INDICATORS,
    ("stage_macro", "indicator"): MACRO_ENDPOINTS,
    ("stage_earnings", "report_type"): tuple(EARNINGS_ARRAYS),
}
FACT_RANGES = {
    "close": Range(low=0, strict=True),
    "rsi": Range(low=0, high=100),
    "article_count": Range(low=0),
    "dividend_yield": Range(low=0),
}
FACT_FOREIGN_KEYS = {
    "symbol": ("dim_security", "symbol"),
    "date": ("dim_date", "date_day"),
}

_CHECK_ID_SCHEMA = string_fields("model", "check_name", "column_name")
REPORT = Table(
    "check_report", {**_CHECK_ID_SCHEMA, "failures": "bigint", "passed": "boolean"}
)

# A single job for all models is dominated by replanning, and one job per model by per-job overhead.
CONCURRENT_JOBS = 4

# Key column -> (bucket expression for the coarse aggregation, lower bound on its distinct count within a group).
_COARSE_KEYS = {
    "date": (
        "shiftright(unix_date(date), 6)",
        "coalesce(bit_count(bit_or(shiftleft(1L, unix_date(date) & 63))), 1)",
    ),
    "url": ("xxhash64(url)", "1"),
}

Frames = Mapping[str, DataFrame]


class Check(NamedTuple):
    """A data quality check, defined by either a per-key aggregate (``per_key``) or a cross-key query (``search``)."""

    model: str
    name: str
    column: str = ""
    per_key: str | None = None
    search: Callable[[Frames], DataFrame] | None = None

    @property
    def counter(self) -> str:
        """Name of the column that holds this check's failure count per key."""
        return f"_{self.name}_{self.column}"


def all_checks(today: date) -> Iterator[Check]:
    """Yield every check in the suite."""
    for model, info in MODELS.items():
        yield Check(model, "unique", per_key="bigint(count(*) > 1)")
        for column in [*info.key, *REQUIRED_COLUMNS.get(model, [])]:
            yield _row_check(model, "not_null", f"{column} IS NULL", column)
    for (model, column), allowed in ACCEPTED_VALUES.items():
        yield _row_check(
            model, "accepted_values", f"{column} NOT IN ({quoted(allowed)})", column
        )
    for column, allowed in FACT_RANGES.items():
        yield _row_check(FACT.name, "range", allowed.broken_by(column), column)
    yield _row_check(FACT.name, "relationships", "_orphan", "date")
    yield Check(FACT.name, "relationships", "symbol", per_key="count(*)")
    yield _row_check(FACT.name, "no_future_dates", checks.future_date_condition(today))
    yield _row_check(
        FACT.name, "no_fabricated_sentiment", checks.SENTIMENT_WITHOUT_ARTICLES
    )
    yield _row_check("stage_prices", "ohlc", checks.INVALID_OHLC)
    scd_model = "fundamentals_point_in_time"
    yield Check(
        scd_model,
        "no_overlap",
        search=lambda model_dfs: checks.find_overlapping_versions(model_dfs[scd_model]),
    )


def run_checks(model_dfs: Frames, today: date) -> DataFrame:
    """Run all checks on the given models without failing fast, and materialize the findings to scratch tables.

    Each finding identifies its check, the failing ``symbol`` if the model has one, and the number of ``failures``.
    """
    suite = list(all_checks(today))

    def materialize_findings(models: list[str], coarse: bool = True) -> DataFrame:
        finding_dfs = (
            _build_findings(
                model_dfs,
                model,
                [check for check in suite if check.model == model],
                coarse,
            )
            for model in models
        )
        return materialize(union_all(finding_dfs).hint("rebalance"), "findings")

    model_names = list(model_dfs)
    batches = [
        model_names[offset::CONCURRENT_JOBS]
        for offset in range(min(CONCURRENT_JOBS, len(model_names)))
    ]
    findings = union_all(
        map_concurrently(
            model_dfs[model_names[0]].sparkSession, materialize_findings, batches
        )
    )
    models_with_duplicates = (
        findings.filter("check_name = 'unique'").select("model").distinct().collect()
    )
    models_to_recheck = [
        model
        for (model,) in models_with_duplicates
        if _COARSE_KEYS.keys() & MODELS[model].key
    ]
    if not models_to_recheck:
        return findings
    return findings.filter(f"model NOT IN ({quoted(models_to_recheck)})").unionByName(
        materialize_findings(models_to_recheck, coarse=False)
    )


def check_report(findings: DataFrame, today: date) -> DataFrame:
    """Aggregate findings to one row per check. Accepted-values checks count distinct invalid values, not rows."""
    check_ids = create_small_df(
        findings.sparkSession,
        [check[:3] for check in all_checks(today)],
        _CHECK_ID_SCHEMA,
    )
    return (
        union_all([findings, check_ids.selectExpr("*", "0L AS failures")])
        .groupBy(*_CHECK_ID_SCHEMA, "category")
        .agg(*aliased_columns(failures="if(category IS NULL, sum(failures), 1)"))
        .groupBy(*_CHECK_ID_SCHEMA)
        .agg(*aliased_columns(failures="sum(failures)"))
        .selectExpr("*", "failures = 0 AS passed")
    )


def _row_check(
    model: str, name: str, failure_condition: str, column: str = ""
) -> Check:
    return Check(model, name, column, per_key=f"count_if({failure_condition})")


def _flag_fact_orphans(df: DataFrame, column: str, model_dfs: Frames) -> DataFrame:
    """Add an ``_orphan`` flag, true where the foreign key ``column`` is non-null but missing from its dimension."""
    dim_model, dim_key = FACT_FOREIGN_KEYS[column]
    dim_keys_df = (
        model_dfs[dim_model]
        .selectExpr(f"{dim_key} AS {column}", "true AS _known")
        .distinct()
    )
    # Broadcast only the dates: the calendar bounds their number, whereas the number of symbols is unbounded.
    joined_df = df.join(
        F.broadcast(dim_keys_df) if column == "date" else dim_keys_df, column, "left"
    )
    return joined_df.selectExpr(
        *df.columns, f"{column} IS NOT NULL AND _known IS NULL AS _orphan"
    )


def _count_fact_failures(
    model_dfs: Frames, model_checks: list[Check], coarse: bool
) -> DataFrame:
    """Run :func:`_count_failures` on the fact table, counting foreign key violations in the same scan.

    Dates are looked up per row. Symbols are looked up once per group, and all rows of an orphaned group fail.
    """
    counts = _count_failures(
        _flag_fact_orphans(model_dfs[FACT.name], "date", model_dfs),
        MODELS[FACT.name].key,
        model_checks,
        coarse,
    )
    orphan_count_col = Check(FACT.name, "relationships", "symbol").counter
    return _flag_fact_orphans(counts, "symbol", model_dfs).withColumn(
        orphan_count_col, F.expr(f"if(_orphan, {orphan_count_col}, 0L)")
    )


def _build_findings(
    model_dfs: Frames, model: str, model_checks: list[Check], coarse: bool
) -> DataFrame:
    search_findings = [
        check.search(model_dfs).selectExpr(
            "symbol", f"inline(array({_finding_struct(check, '1L')}))"
        )
        for check in model_checks
        if check.search
    ]
    key = MODELS[model].key
    per_key_checks = [check for check in model_checks if check.per_key]
    counts = (
        _count_fact_failures(model_dfs, per_key_checks, coarse)
        if model == FACT.name
        else _count_failures(model_dfs[model], key, per_key_checks, coarse)
    )
    return union_all(
        [_findings_from_counts(counts, key, per_key_checks), *search_findings]
    )


def _finding_struct(check: Check, failures_expr: str) -> str:
    category = check.column if check.name == "accepted_values" else "string(NULL)"
    id_fields = f"'{check.model}' AS model, '{check.name}' AS check_name, '{check.column}' AS column_name"
    return f"struct({id_fields}, {category} AS category, {failures_expr} AS failures)"


def _count_failures(
    df: DataFrame, key: Sequence[str], model_checks: list[Check], coarse: bool
) -> DataFrame:
    """Count each check's failures per key, or per bucket of keys when a coarse aggregation applies."""
    group_cols, overrides = list(key), {}
    if coarse and (
        column := next((column for column in key if column in _COARSE_KEYS), None)
    ):
        bucket_expr, min_distinct_expr = _COARSE_KEYS[column]
        group_cols = [
            *(key_col for key_col in key if key_col != column),
            *aliased_columns(_group=bucket_expr),
        ]
        overrides = {"unique": f"bigint(count(*) > {min_distinct_expr})"}
    return df.groupBy(*group_cols).agg(
        *aliased_columns(
            **{
                check.counter: overrides.get(check.name, check.per_key)
                for check in model_checks
            }
        )
    )


def _findings_from_counts(
    counts: DataFrame, key: Sequence[str], model_checks: list[Check]
) -> DataFrame:
    return (
        counts.filter(f"{' + '.join(check.counter for check in model_checks)} > 0")
        .selectExpr(
            "symbol" if "symbol" in key else "string(NULL) AS symbol",
            f"inline(array({comma_separated(_finding_struct(check, check.counter) for check in model_checks)}))",
        )
        .filter("failures > 0")
    )
