"""Tests for vendor string parsing, ratio functions and date parts."""

import pytest

from quotemill.functions.dates import date_parts, period_start, quarter_label
from quotemill.functions.parsing import (
    compact_timestamp,
    iso_date,
    try_parse_json_variant,
    number,
)
from quotemill.functions.ratios import correlation, log_change, relative_change
from tests.support import at, day, make_df, collect_sorted_rows


def parsed(spark, parser, texts) -> dict:
    return dict(
        collect_sorted_rows(
            make_df(spark, [(text,) for text in texts], text="string"),
            "text",
            parser("text"),
        )
    )


def test_number_parses_only_finite_decimals(spark):
    valid = {
        "1": 1.0,
        "-1.5": -1.5,
        "+.5": 0.5,
        "5.": 5.0,
        "  2.5E+2 ": 250.0,
        "007": 7.0,
        "3398694000": 3398694000.0,
    }
    invalid = [
        "None",
        "-",
        ".",
        "",
        "N/A",
        "12d",
        "1f",
        "0x1p3",
        "1,204.50",
        "NaN",
        "Infinity",
        "1e999",
        "1\n",
        "١",
        None,
    ]
    assert parsed(spark, number, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_iso_date_requires_valid_date_in_exact_format(spark):
    valid = {text: day(text) for text in ("2024-02-29", "0001-01-01", "9999-12-31")}
    invalid = [
        "2023-02-29",
        "2024-1-03",
        "2024-01-03 ",
        "2024-01-03T00",
        "2024",
        "0000-01-01",
        "None",
        "",
        None,
    ]
    assert parsed(spark, iso_date, [*valid, *invalid]) == valid | dict.fromkeys(invalid)


def test_compact_timestamp_requires_valid_time_in_exact_format(spark):
    valid = {"20240103T235959": at("2024-01-03 23:59:59")}
    invalid = [
        "20240103T1200",
        "20240103T240000",
        "20240103T120060",
        "20240230T000000",
        "20240103t120000",
        "",
        None,
    ]
    assert parsed(
        spark, compact_timestamp, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_json_parser_requires_exactly_one_valid_value(spark):
    valid = {' {"a": 1}\n': '{"a":1}', '{"a": 1, "a": 2}': '{"a":2}', "[]": "[]"}
    # Synthetic, deliberately malformed JSON documents.
    invalid = [
        "{} x",
        "{}{}",
        "{},{}",
        "{}]",
        "{},0]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 1,}',
        '{"a":',
        "",
        None,
    ]
    assert parsed(
        spark,
        lambda text: f"to_json({try_parse_json_variant(text)})",
        [*valid, *invalid],
    ) == valid | dict.fromkeys(invalid)


def test_undefined_changes_are_null(spark):
    pairs_df = make_df(
        spark,
        [(0.0, 10.0), (5.0, 0.0), (-5.0, 10.0), (None, 1.0)],
        value="double",
        base="double",
    )
    changes = collect_sorted_rows(
        pairs_df, "value", relative_change("value", "base"), log_change("value", "base")
    )
    assert changes == [
        (None, None, None),
        (-5.0, -1.5, None),
        (0.0, -1.0, None),
        (5.0, None, None),
    ]


def test_correlation_is_null_when_column_is_constant_over_non_null_pairs(spark):
    rows = [*((0.1, float(i), i * 3.0) for i in range(30)), (9.0, None, None)]
    pairs_df = make_df(spark, rows, flat="double", x="double", y="double").repartition(
        7
    )
    result_df = pairs_df.selectExpr(
        correlation("flat", "x", 10),
        correlation("x", "y", 10),
        correlation("x", "y", 31),
    )
    assert tuple(result_df.first()) == (None, pytest.approx(1), None)


def test_date_parts_across_year_boundary(spark):
    dates_df = make_df(spark, [(day("2024-12-31"),), (day("2025-01-05"),)], date="date")
    assert collect_sorted_rows(
        dates_df,
        *date_parts("date").values(),
        period_start("date", "week"),
        quarter_label("date"),
    ) == [
        (
            2,
            "Tuesday  ",
            True,
            1,
            12,
            "December ",
            4,
            2024,
            True,
            day("2024-12-30"),
            "2024Q4",
        ),
        (
            7,
            "Sunday   ",
            False,
            1,
            1,
            "January  ",
            1,
            2025,
            False,
            day("2024-12-30"),
            "2025Q1",
        ),
    ]
