"""Operators that union, pivot or add columns to DataFrames."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame

from quotemill.functions.text import comma_separated, aliased_columns


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates. Missing columns are filled with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def pivot_values(
    df: DataFrame,
    keys: Sequence[str],
    pivot_col: str,
    value_col: str,
    labels: Iterable[str],
) -> DataFrame:
    """Pivot to one row per key and one column per label in a single aggregation. Labels with no rows yield nulls."""
    return df.groupBy(*keys).agg(
        *aliased_columns(
            **{
                label: f"max(if({pivot_col} = '{label}', {value_col}, NULL))"
                for label in labels
            }
        )
    )


def evaluate_once(df: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated only once per row.

    With a plain projection, predicate pushdown would copy the expression into every downstream filter on its column.
    A generator prevents this, while filters on other columns are still pushed down to the scan.
    """
    fields = comma_separated(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(struct({fields})))")
