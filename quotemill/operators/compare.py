"""Schema validation and row-level diffs for DataFrames."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from quotemill.functions.text import Schema, comma_separated


class ColumnComparison(NamedTuple):
    """A column's expected and actual types. A type is ``None`` if the column is absent from that schema."""

    column_name: str
    expected_type: str | None
    actual_type: str | None

    @property
    def status(self) -> str:
        if self.actual_type is None:
            return "missing"
        if self.expected_type is None:
            return "extra"
        return "ok" if self.expected_type == self.actual_type else "retyped"


class SchemaMismatchError(ValueError):
    """Raised when a DataFrame does not match its table's declared schema."""


def compare_columns(df: DataFrame, expected_schema: Schema) -> list[ColumnComparison]:
    """Compare every column in either schema, ignoring order and nullability. Does not read any data."""
    actual_schema = dict(df.dtypes)
    return [
        ColumnComparison(name, expected_schema.get(name), actual_schema.get(name))
        for name in {**expected_schema, **actual_schema}
    ]


def enforce_schema(
    df: DataFrame, expected_schema: Schema, table_name: str
) -> DataFrame:
    """Return ``df`` with its columns in schema order. Raise if any column is missing, extra or of the wrong type."""
    mismatches = [
        f"{column.column_name} is {column.status}"
        for column in compare_columns(df, expected_schema)
        if column.status != "ok"
    ]
    if mismatches:
        raise SchemaMismatchError(f"{table_name}: {comma_separated(mismatches)}")
    return (
        df if df.columns == list(expected_schema) else df.selectExpr(*expected_schema)
    )


def mismatch_condition(column: str, dtype: str, tolerance: float) -> str:
    """Return the SQL predicate :func:`diff_rows` uses to test if ``_expected`` and ``_actual`` differ in a column."""
    is_distinct = f"_expected.{column} IS DISTINCT FROM _actual.{column}"
    if dtype != "double":
        return is_distinct
    return f"{is_distinct} AND coalesce(abs(_expected.{column} - _actual.{column}) > {tolerance!r}D, true)"


def diff_rows(
    expected_df: DataFrame, actual_df: DataFrame, keys: Sequence[str], tolerance: float
) -> DataFrame:
    """Return one row per key that is ``missing``, ``extra`` or ``stale`` in ``actual_df``.

    For stale rows, ``changed_columns`` lists the columns that differ. Values are compared with null-safe equality,
    and doubles differ only if they are more than ``tolerance`` apart.
    """
    value_types = {
        name: dtype for name, dtype in sorted(expected_df.dtypes) if name not in keys
    }
    changed_columns_sql = comma_separated(
        f"if({mismatch_condition(name, dtype, tolerance)}, '{name}', NULL)"
        for name, dtype in value_types.items()
    )
    return (
        expected_df.selectExpr(
            *keys, f"struct({comma_separated(value_types)}) AS _expected"
        )
        .join(
            actual_df.selectExpr(
                *keys, f"struct({comma_separated(value_types)}) AS _actual"
            ),
            list(keys),
            "full",
        )
        .selectExpr(
            *keys,
            "if(_actual IS NULL, 'missing', if(_expected IS NULL, 'extra', 'stale')) AS difference",
            f"if(difference = 'stale', concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
        )
        .filter("changed_columns IS DISTINCT FROM ''")
    )
