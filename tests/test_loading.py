"""Tests for loads, backfills, restarts and the archive."""

import json

import pytest
from quotemill.ingest.backfill import backfill, load_by_day, resolve_feeds
from quotemill.ingest.raw import raw_table
from quotemill.sources.feeds import NEWS, PRICES
from tests.support import (
    article,
    at,
    bar,
    make_inputs,
    price_payload,
    response,
    collect_sorted_rows,
    count_downstream_shuffles,
    capture_write_plans,
)

# Net merge action for each key since the warehouse was initialized from its starting tables.
MERGE_ACTION_EXPR = "CASE WHEN response_id IS NULL THEN 'kept' WHEN inherited THEN 'updated' ELSE 'inserted' END AS action"


def closes(warehouse) -> list[tuple]:
    rows = collect_sorted_rows(
        raw_table(warehouse.layer("raw"), PRICES, MERGE_ACTION_EXPR),
        "symbol",
        "trade_date",
        "record",
        "action",
    )
    return [
        (symbol, date, json.loads(record)["4. close"], action)
        for symbol, date, record, action in rows
    ]


def prices(
    response_id: int,
    symbol: str,
    closes_by_date: dict,
    fetched_at: str = "2025-03-03 06:00",
) -> dict:
    return response(
        response_id, "daily_prices", symbol, price_payload(closes_by_date), fetched_at
    )


def test_feed_names_expand_to_endpoints():
    assert resolve_feeds(" prices,, technicals ,rsi,other") == {
        "daily_prices",
        "rsi",
        "macd",
        "adx",
        "bbands",
        "other",
    }
    assert resolve_feeds(["news", "economic"]) == {
        "news_sentiment",
        "real_gdp",
        "inflation",
        "unemployment",
    }


def test_backfill_loads_only_requested_symbols_and_feeds(spark, warehouse):
    inputs = make_inputs(
        spark,
        raw_prices=[bar("B", "2025-03-03", 1)],
        responses=[
            *(
                prices(response_id, symbol, {"2025-03-03": 9})
                for response_id, symbol in enumerate(["A", "a", "B", ""])
            ),
            response(4, "rsi", "A", {}),
            response(5, "inflation", None, {"data": []}),
        ],
    )
    load_result = backfill(warehouse, inputs, ["\ta ", "A", " "], "economic,prices")
    assert collect_sorted_rows(load_result.screened, "response_id") == [(0,), (5,)]
    assert closes(warehouse) == [
        ("A", "2025-03-03", "9", "inserted"),
        ("B", "2025-03-03", "1", "kept"),
    ]


def test_load_by_day_writes_parsed_responses_without_shuffle(
    spark, warehouse, monkeypatch
):
    responses = [
        prices(n, "A", {"2025-03-01": n}, f"2025-03-0{n} 06:00") for n in (3, 4, 4)
    ]
    write_plans = capture_write_plans(monkeypatch)
    load_by_day(warehouse, make_inputs(spark, responses=responses)["responses"])
    (screened_plan,) = (
        plan for path, plan in write_plans.items() if "/screened-" in path
    )
    assert set(count_downstream_shuffles(screened_plan, "Generate")) == {0}
    assert closes(warehouse) == [("A", "2025-03-01", "4", "inserted")]
