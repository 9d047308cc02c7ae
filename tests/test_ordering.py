"""Check that distributed ranking and lag/lead operators match the results of a single sort."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from quotemill.operators.ordering import (
    top_n_per_key,
    with_preceding_max,
    with_lead,
    with_global_row_number,
    with_lag,
)
from tests.support import at, make_df, get_physical_plan, collect_sorted_rows


@pytest.mark.parametrize("limit", [1, 1000, 1500])
def test_top_n_limits_hot_key_before_final_shuffle(spark, limit):
    df = spark.range(6000).selectExpr("if(id < 5000, 'hot', 'cold') AS key", "id")
    top_df = top_n_per_key(df, ["key"], "id DESC", limit)
    expected_cold = [
        ("cold", 6000 - rank, rank) for rank in range(1, min(limit, 1000) + 1)
    ]
    assert collect_sorted_rows(top_df) == sorted(
        [*expected_cold, *(("hot", 5000 - rank, rank) for rank in range(1, limit + 1))]
    )
    assert ("Partial" if limit <= 1000 else "_salt") in get_physical_plan(top_df)


def test_lag_lead_and_preceding_max_within_and_across_time_buckets(spark):
    rng = random.Random(5)
    rows = [
        (
            key,
            at("2025-03-03") + timedelta(seconds=rng.randrange(span_seconds)),
            event_id,
        )
        for key, span_seconds in (
            ("crowded", 300),
            ("sparse", 20_000),
            ("slow", 5_000_000),
        )
        for event_id in range(200)
    ]
    events_df = make_df(spark, rows, key="string", at="timestamp", number="int")
    window_args = (["key"], ["at", "number"], "number")
    actual_df = with_lead(
        with_lag(events_df, *window_args, "before"), *window_args, "after"
    )
    window_spec = "PARTITION BY key ORDER BY at, number"
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        events_df,
        "*",
        f"lag(number) OVER ({window_spec})",
        f"lead(number) OVER ({window_spec})",
    )
    preceding_max_expr = f"max(number) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    assert collect_sorted_rows(
        with_preceding_max(events_df, *window_args, "most")
    ) == collect_sorted_rows(events_df, "*", preceding_max_expr)


def test_global_row_numbers_are_consecutive_across_partitions(spark):
    numbered_df = with_global_row_number(
        spark.range(100_000).selectExpr("id", "md5(string(id)) AS padding"),
        [F.desc("id")],
    )
    assert len(numbered_df.inputFiles()) > 1
    assert tuple(
        numbered_df.selectExpr("count(*)", "count_if(position = 100000 - id)").first()
    ) == (100_000, 100_000)
    assert "SinglePartition" not in get_physical_plan(numbered_df)
