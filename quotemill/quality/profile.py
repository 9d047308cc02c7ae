"""Data catalog for the warehouse models: schema, grain, lineage and column-level statistics."""

from collections.abc import Mapping
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.functions.text import (
    double_fields,
    comma_separated,
    aliased_columns,
    string_fields,
)
from quotemill.models.catalog import MODEL_DEPENDENCIES, MODELS
from quotemill.operators.reshape import union_all
from quotemill.session import create_small_df
from quotemill.sources.warehouse import Table

# Spark skips whole-stage code generation for aggregations with too many output fields.
COLUMNS_PER_SCAN = 12

ColumnPositions = Mapping[tuple[str, str], int]
"""Maps each (model, column) pair to an integer position, which is cheaper to group by than the names."""

_COLUMN_SCHEMA = string_fields("layer", "model", "column_name", "data_type")
_LINEAGE_SCHEMA = string_fields("grain", "built_from")
_STAT_COLUMNS = (
    "row_count",
    "null_count",
    "min_number",
    "max_number",
    "min_date",
    "max_date",
)
_NUMERIC_CASTS = {
    "date": "unix_date",
    "timestamp": "unix_micros",
    "int": "bigint",
    "bigint": "bigint",
}
CATALOG = Table(
    "model_columns",
    {
        **_COLUMN_SCHEMA,
        **dict.fromkeys(("row_count", "null_count", "distinct_count"), "bigint"),
        **double_fields("min_number", "max_number"),
        **dict.fromkeys(("min_date", "max_date"), "date"),
        **_LINEAGE_SCHEMA,
    },
)


def profile_models(model_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one profile row per model and column, including empty models.

    Distinct counts are exact and are skipped for doubles. Minimums and maximums cover finite numbers and UTC dates.
    """
    spark = next(iter(model_dfs.values())).sparkSession
    metadata_rows = [
        (
            MODELS[model].layer,
            model,
            column,
            dtype,
            comma_separated(MODELS[model].key),
            comma_separated(MODEL_DEPENDENCIES[model]),
        )
        for model, df in model_dfs.items()
        for column, dtype in df.dtypes
    ]
    positions = {
        (model, column): position
        for position, (_, model, column, *_) in enumerate(metadata_rows)
    }
    indexed_rows = [(position, *row) for position, row in enumerate(metadata_rows)]
    metadata_df = create_small_df(
        spark, indexed_rows, {"place": "int", **_COLUMN_SCHEMA, **_LINEAGE_SCHEMA}
    )
    batch_stats_dfs = [
        _compute_column_stats(model, df.select(*column_batch), positions)
        for model, df in model_dfs.items()
        for column_batch in batched(df.columns, COLUMNS_PER_SCAN)
    ]
    values_df = union_all(
        _values(model, df, positions) for model, df in model_dfs.items()
    )
    stats_df = (
        union_all(
            [
                *batch_stats_dfs,
                values_df.distinct()
                .groupBy("place")
                .agg(*aliased_columns(seen="count(*)")),
            ]
        )
        .groupBy("place")
        .agg(
            *aliased_columns(
                seen="coalesce(max(seen), 0)",
                **{name: f"max({name})" for name in _STAT_COLUMNS},
            )
        )
    )
    # Safe to broadcast: the metadata has one row per column, regardless of model size.
    profile_df = stats_df.join(F.broadcast(metadata_df), "place")
    return profile_df.selectExpr(
        "*", "if(data_type = 'double', NULL, seen) AS distinct_count"
    ).select(*CATALOG.schema)


def _compute_column_stats(
    model: str, df: DataFrame, positions: ColumnPositions
) -> DataFrame:
    """Return one row per column with its counts, minimum and maximum. Each task pre-aggregates to a single row."""

    def build_stats_expr(name: str, dtype: str) -> str:
        column = f"`{name}`"
        finite_value = (
            f"if(abs({column}) < double('Infinity'), {column}, NULL)"
            if dtype == "double"
            else column
        )
        bounds = (f"min({finite_value})", f"max({finite_value})")
        null_bounds = ("NULL", "NULL")
        numeric_bounds = (
            f"double({bound})"
            for bound in (
                bounds if dtype in ("int", "bigint", "double") else null_bounds
            )
        )
        date_bounds = (
            f"date({bound})"
            for bound in (bounds if dtype in ("date", "timestamp") else null_bounds)
        )
        stats = zip(
            ("count(*)", f"count(*) - count({column})", *numeric_bounds, *date_bounds),
            _STAT_COLUMNS,
        )
        return f"struct({positions[model, name]} AS place, {comma_separated(f'{expr} AS {alias}' for expr, alias in stats)})"

    aggregated_df = df.agg(
        *aliased_columns(
            columns=f"array({comma_separated(build_stats_expr(name, dtype) for name, dtype in df.dtypes)})"
        )
    )
    return aggregated_df.selectExpr("inline(columns)")


def _values(model: str, df: DataFrame, positions: ColumnPositions) -> DataFrame:
    """Unpivot to one row per non-null, non-double value, using ``number`` where possible to avoid a string cast."""

    def build_stack_args(name: str, dtype: str) -> str:
        value_exprs = (
            f"'', bigint({_NUMERIC_CASTS[dtype]}(`{name}`))"
            if dtype in _NUMERIC_CASTS
            else f"string(`{name}`), 0L"
        )
        return f"nvl2(`{name}`, {positions[model, name]}, NULL), {value_exprs}"

    stack_args = [
        build_stack_args(name, dtype) for name, dtype in df.dtypes if dtype != "double"
    ] or ["int(NULL), '', 0L"]
    return df.selectExpr(
        f"stack({len(stack_args)}, {comma_separated(stack_args)}) AS (place, text, number)"
    ).filter("place IS NOT NULL")
