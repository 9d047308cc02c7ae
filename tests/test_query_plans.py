"""Tests for physical plan properties and row ordering, which result set comparisons cannot verify."""

import re

import pytest

from quotemill.models.catalog import MODELS, Models
from quotemill.reports import queries as reports
from tests.support import day, get_physical_plan


@pytest.fixture
def large_models(spark, rough_dir) -> Models:
    """Return models planned as if the tables were large, so only explicit hints trigger broadcast joins."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return Models.read(session, rough_dir)


def test_models_avoid_python_udfs_cross_joins_and_global_windows(large_models):
    for name in MODELS:
        plan = get_physical_plan(getattr(large_models, name))
        assert not re.search("Python|Arrow|NestedLoop|Cartesian", plan), name
        assert plan.count("SinglePartition") == (name == "dim_date"), name


def test_fact_shuffles_and_sorts_bars_once(large_models):
    assert len(large_models.daily_equity_metrics.columns) == 36
    plan = get_physical_plan(large_models.daily_equity_metrics)
    plan_above_union = plan[: plan.index("Union")]
    assert (plan_above_union.count("Exchange"), plan_above_union.count("Sort [")) == (
        1,
        1,
    )


def test_fact_broadcasts_only_tables_bounded_by_date_or_bucket_count(large_models):
    broadcast_join_keys = re.findall(
        r"BroadcastHashJoin \[(\w+)",
        get_physical_plan(large_models.daily_equity_metrics),
    )
    assert sorted(broadcast_join_keys) == ["date", "pmod", "pmod", "sector"]


def test_refresh_pushes_date_filter_down_to_price_and_indicator_scans(large_models):
    large_models.inputs.spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    scans = re.findall(
        "FileScan.*", get_physical_plan(large_models.metrics_since(day("2025-02-28")))
    )
    filtered_scans = [
        scan for scan in scans if "GreaterThanOrEqual(trade_date,2025-02-28)" in scan
    ]
    assert [re.search(r"raw_\w+", scan)[0] for scan in filtered_scans] == [
        "raw_prices",
        "raw_technicals",
    ]


def test_json_is_parsed_once_and_unused_fields_are_pruned(large_models):
    plan = get_physical_plan(large_models.closes.filter("close > 0"))
    assert plan.count("from_json") == 1 and "1. open" not in plan
    assert "record" not in get_physical_plan(large_models.dim_date)


@pytest.mark.parametrize(
    ("report", "order"),
    [
        (reports.latest_risk, ["symbol"]),
        (reports.latest_performance, ["symbol"]),
        (reports.volatility_trend, ["symbol", "date"]),
        (reports.top_movers, ["position"]),
    ],
)
def test_reports_are_sorted(spark, rough_dir, report, order):
    sort_keys = [
        [row[column] for column in order] for row in report(spark, rough_dir).collect()
    ]
    assert len(sort_keys) > 1 and sort_keys == sorted(sort_keys)
