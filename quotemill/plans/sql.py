"""DuckDB SQL equivalents of the multi-step pipelines' results."""

from quotemill.ingest.sql import RAW_TABLES_AFTER_LOAD
from quotemill.models.sql import DAILY_EQUITY_METRICS, snapshot_at
from quotemill.quality.sql import FAULTY_SYMBOLS, MODELS, QUALITY_SUITE
from quotemill.sql import with_ctes
from quotemill.staging.sql import CAST_FAILURES

_MARTS = (
    "dim_date",
    "dim_security",
    "daily_equity_metrics",
    "risk_monitor",
    "watchlist_daily",
)

DAILY_RUN = with_ctes(
    f"SELECT * FROM ({DAILY_EQUITY_METRICS})",
    **RAW_TABLES_AFTER_LOAD,
    history=snapshot_at("2025-03-15 12:00:00"),
    fundamental_versions="SELECT * FROM history",
)


def _row_counts(*models: str) -> str:
    return " UNION ALL ".join(
        f"SELECT '{model}' AS model, count(*) AS row_count FROM ({MODELS[model][0]})"
        for model in models
    )


_LAYER_EXPR = f"""CASE WHEN model LIKE 'stage%' THEN 'staging'
    WHEN model IN {(*_MARTS, "watchlist", "sector_etfs")} THEN 'marts' ELSE 'intermediate' END"""

WAREHOUSE_BUILD = f"""
SELECT model, {_LAYER_EXPR} AS layer,
       CASE WHEN model = 'daily_equity_metrics' THEN 'incremental'
            WHEN layer = 'marts' THEN 'table' ELSE 'view' END AS kind,
       row_count
FROM ({_row_counts(*MODELS)})"""

_COLUMN_PROFILE = """{
    'type': typeof(any_value(COLUMNS(*))), 'rows': count(*), 'filled': count(COLUMNS(*)),
    'values': count(DISTINCT COLUMNS(*)),
    'numbers': list(TRY_CAST(CAST(COLUMNS(*) AS VARCHAR) AS DOUBLE)),
    'days': list(TRY_CAST(left(CAST(COLUMNS(*) AS VARCHAR), 10) AS DATE))}"""
_NUMERIC_VALUES = "if(data_type IN ('int', 'bigint', 'double'), list_filter(p.numbers, lambda x: isfinite(x)), NULL)"
_DATE_VALUES = "if(data_type IN ('date', 'timestamp'), p.days, NULL)"

WAREHOUSE_CATALOG = with_ctes(
    f"""
    SELECT {_LAYER_EXPR} AS layer, model, column_name,
           CASE p.type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' ELSE lower(split_part(p.type, ' ', 1)) END
               AS data_type,
           p.rows AS row_count, p.rows - p.filled AS null_count,
           if(data_type = 'double', NULL, p.values) AS distinct_count,
           list_min({_NUMERIC_VALUES}) AS min_number, list_max({_NUMERIC_VALUES}) AS max_number,
           list_min({_DATE_VALUES}) AS min_date, list_max({_DATE_VALUES}) AS max_date
    FROM profiles""",
    profiles=" UNION ALL ".join(
        f"""SELECT '{model}' AS model, *
        FROM (UNPIVOT (SELECT {_COLUMN_PROFILE} FROM ({statement})) ON COLUMNS(*) INTO NAME column_name VALUE p)"""
        for model, (statement, _, _) in MODELS.items()
    ),
)


def _scheduled_run(
    run_number: int, run_timestamp: str, fetch_cutoff: str
) -> dict[str, str]:
    """Build the CTEs for the responses, snapshot history and fact table after a run, given the previous run's state."""
    raw_ctes = {"responses": f"FROM responses_{run_number}", **RAW_TABLES_AFTER_LOAD}
    metrics_sql = with_ctes(
        f"FROM ({DAILY_EQUITY_METRICS})",
        **raw_ctes,
        fundamental_versions=f"FROM history_{run_number}",
    )
    return {
        f"responses_{run_number}": f"FROM responses WHERE fetched_at <= {fetch_cutoff}",
        f"history_{run_number}": with_ctes(
            f"FROM ({snapshot_at(run_timestamp)})",
            **raw_ctes,
            fundamental_versions=f"FROM history_{run_number - 1}",
        ),
        f"written_{run_number}": f"""
        SELECT *, TIMESTAMPTZ '{run_timestamp}+00' AS written_at FROM ({metrics_sql})
        WHERE date >= (SELECT coalesce(max(date), '-infinity') FROM fact_{run_number - 1})""",
        f"fact_{run_number}": f"""
        FROM written_{run_number}
        UNION ALL BY NAME FROM fact_{run_number - 1} ANTI JOIN written_{run_number} USING (symbol, date)""",
    }


SCHEDULED_RUNS = with_ctes(
    "FROM fact_3",
    history_0="FROM fundamental_versions",
    fact_0="SELECT '' AS symbol, current_date AS date LIMIT 0",
    **_scheduled_run(1, "2025-03-08 12:00:00", "'2025-03-08 12:00:00+00'"),
    **_scheduled_run(2, "2025-03-14 12:00:00", "'2025-03-14 12:00:00+00'"),
    **_scheduled_run(3, "2025-03-15 12:00:00", "'infinity'"),
)

_BUILD_SUMMARY = f"""
SELECT model AS mart, row_count,
       CAST((SELECT sum(failures) FROM ({QUALITY_SUITE}))
            + (SELECT count(*) FROM ({CAST_FAILURES})) AS BIGINT) AS failures
FROM ({_row_counts(*_MARTS)})"""
_TABLES_WITH_SYMBOL = (
    "raw_prices",
    "raw_technicals",
    "raw_overview",
    "raw_earnings",
    "raw_news",
    "fundamental_versions",
    "watchlist",
)

GATED_PUBLISH = with_ctes(
    """
    SELECT build, mart, failures, failures = 0 AS published, row_count AS rows_built,
           coalesce(arg_max(row_count, build) FILTER (failures = 0) OVER (PARTITION BY mart ORDER BY build), 0)
               AS rows_visible
    FROM (SELECT 1 AS build, * FROM sound_build UNION ALL SELECT 2, * FROM whole_build)""",
    whole_build=_BUILD_SUMMARY,
    faulty=FAULTY_SYMBOLS,
    **{
        f"sound_{table}": f"SELECT * FROM {table} ANTI JOIN faulty USING (symbol)"
        for table in _TABLES_WITH_SYMBOL
    },
    sound_build=with_ctes(
        _BUILD_SUMMARY,
        **{table: f"SELECT * FROM sound_{table}" for table in _TABLES_WITH_SYMBOL},
    ),
)
