"""Tests for the incremental refresh of the daily fact table."""

import random

import pytest
from quotemill.models.fact import FACT
from quotemill.operators.compare import diff_rows
from quotemill.sources.warehouse import Table
from tests.support import bar, make_df, collect_sorted_rows


def test_diff_rows_reports_mismatched_columns(spark):
    schema = {"key": "int", "value": "double", "label": "string"}
    expected_df = make_df(
        spark,
        [(1, 1.0, None), (2, None, "a"), (3, None, None), (5, 1.0, "a")],
        **schema
    )
    actual_df = make_df(
        spark,
        [(1, 1 + 1e-12, None), (2, 0.0, "b"), (4, None, None), (5, 1.001, "a")],
        **schema
    )
    assert collect_sorted_rows(diff_rows(expected_df, actual_df, ["key"], 1e-9)) == [
        (2, "stale", "label,value"),
        (3, "missing", None),
        (4, "extra", None),
        (5, "stale", "value"),
    ]
