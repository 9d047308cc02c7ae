"""Schema drift reports that check whether tables still have the columns downstream consumers rely on."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from quotemill.functions.text import string_fields
from quotemill.operators.compare import compare_columns
from quotemill.session import create_small_df
from quotemill.sources.warehouse import Table

_REPORT_SCHEMA = string_fields(
    "candidate", "column_name", "expected_type", "actual_type", "status"
)


def schema_report(
    spark: SparkSession, candidates: Mapping[str, tuple[DataFrame, Table]]
) -> DataFrame:
    """Compare each named candidate DataFrame's schema with that of its target table, column by column.

    A layer rejects the write if any of the candidate's columns has a status other than ``ok``.
    """
    rows = [
        (name, *comparison, comparison.status)
        for name, (candidate_df, table) in candidates.items()
        for comparison in compare_columns(candidate_df, table.schema)
    ]
    return create_small_df(spark, rows, _REPORT_SCHEMA)
