"""Shared helpers for the reference queries in each package's ``sql`` module.

Reference queries define a job's expected output from the input tables in straightforward DuckDB SQL.
Jobs never run them; the tests compare their results with the job output.
"""


def with_ctes(query: str, **tables: str) -> str:
    """Prepend a WITH clause to the query, defining one CTE per keyword argument."""
    ctes = ",\n".join(
        f"{name} AS ({definition})" for name, definition in tables.items()
    )
    return f"WITH {ctes}\n{query}"


def text(key: str, json_expr: str = "record") -> str:
    """Return SQL that extracts a JSON field as a string."""
    return f"""json_extract_string(TRY_CAST({json_expr} AS JSON), '$."{key}"')"""


def as_number(expr: str) -> str:
    decimal_pattern = r" *[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)? *"
    return f"CASE WHEN regexp_full_match({expr}, '{decimal_pattern}') THEN TRY_CAST(trim({expr}) AS DOUBLE) END"


def as_date(expr: str) -> str:
    return f"CASE WHEN strftime(TRY_CAST({expr} AS DATE), '%Y-%m-%d') = {expr} THEN TRY_CAST({expr} AS DATE) END"


def as_timestamp(expr: str) -> str:
    parsed = f"try_strptime({expr}, '%Y%m%dT%H%M%S')"
    return f"CASE WHEN strftime({parsed}, '%Y%m%dT%H%M%S') = {expr} THEN {parsed} AT TIME ZONE 'UTC' END"


def number(key: str, json_expr: str = "record") -> str:
    """Return SQL that extracts a JSON field as a number."""
    return as_number(text(key, json_expr))


def utc_date(timestamp_expr: str) -> str:
    return f"CAST({timestamp_expr} AT TIME ZONE 'UTC' AS DATE)"
