"""Tests for vendor response validation. All payloads and notices are synthetic, and some are deliberately malformed."""

import json

from quotemill.ingest.validation import deduplicate_and_validate
from tests.support import (
    make_inputs,
    overview_payload,
    price_payload,
    response,
    collect_sorted_rows,
)

TIME_SERIES_KEY = "Time Series (Daily)"
RSI = "Technical Analysis: RSI"
EARNINGS_PAYLOAD = {
    "symbol": "A",
    "annualEarnings": [],
    "quarterlyEarnings": [{"fiscalDateEnding": "2024-12-31"}],
}
VALIDATION_CASES = [
    ("daily_prices", "A", price_payload({}), None),
    ("daily_prices", "A", {**price_payload({"None": "N/A"}), "extra": 1}, None),
    ("daily_prices", "A", {TIME_SERIES_KEY: {}}, "bad_shape"),
    ("daily_prices", "A", {"Meta Data": {"n": 1}, TIME_SERIES_KEY: {}}, "bad_shape"),
    (
        "daily_prices",
        "A",
        {"Meta Data": {}, TIME_SERIES_KEY: {"d": {"4. close": 1.5}}},
        "bad_shape",
    ),
    (
        "daily_prices",
        "A",
        {"Meta Data": {}, TIME_SERIES_KEY: {"d": {"4. close": None}}},
        "bad_shape",
    ),
    ("daily_prices", "A", {"Meta Data": {}, TIME_SERIES_KEY: {"d": "{}"}}, "bad_shape"),
    ("daily_prices", "A", {"Meta Data": {}, TIME_SERIES_KEY: {"d": None}}, "bad_shape"),
    ("daily_prices", "A", {"Meta Data": {}, TIME_SERIES_KEY: []}, "bad_shape"),
    ("daily_prices", "A", {**price_payload({}), "Note": None}, "notice"),
    ("daily_prices", "", price_payload({}), "bad_request"),
    ("daily_prices", None, None, "bad_request"),
    ("intraday", "A", {"Note": "x"}, "bad_request"),
    ("rsi", "A", {RSI: {"d": None}}, None),
    ("rsi", "A", {RSI: {}}, "bad_shape"),
    ("rsi", "A", {RSI.lower(): {"d": {}}}, "bad_shape"),
    ("macd", "A", {RSI: {"d": {}}}, "bad_shape"),
    ("overview", "A", overview_payload(nested={"Note": "x"}), None),
    ("overview", "A", overview_payload(market_cap=5), "bad_shape"),
    (
        "overview",
        "A",
        '{"Symbol": 1, "MarketCapitalization": "1", "Symbol": "A"}',
        None,
    ),
    (
        "overview",
        "A",
        '{"Symbol": "A", "MarketCapitalization": "1", "Symbol": 1}',
        "bad_shape",
    ),
    ("overview", "A", [overview_payload()], "not_json"),
    ("overview", "A", json.dumps(overview_payload()) + "}", "not_json"),
    ("overview", "A", "<html>", "not_json"),
    ("overview", "A", None, "not_json"),
    ("earnings", "A", EARNINGS_PAYLOAD, None),
    (
        "earnings",
        "A",
        {**EARNINGS_PAYLOAD, "annualEarnings": [{"reportedEPS": "1"}]},
        "bad_shape",
    ),
    (
        "earnings",
        "A",
        {
            **EARNINGS_PAYLOAD,
            "annualEarnings": [{"fiscalDateEnding": "d", "reportedEPS": 1}],
        },
        "bad_shape",
    ),
    ("earnings", "A", {**EARNINGS_PAYLOAD, "annualEarnings": None}, "bad_shape"),
    ("news_sentiment", "A", {"items": "0", "feed": []}, None),
    ("news_sentiment", "A", {"items": 0, "feed": []}, "bad_shape"),
    (
        "news_sentiment",
        "A",
        {"items": "2", "feed": [{"url": "u"}, {"URL": "v"}]},
        "bad_shape",
    ),
    ("news_sentiment", "A", {"items": "1", "feed": ["u"]}, "bad_shape"),
    ("real_gdp", None, {"data": [{"date": "d", "value": ".", "extra": 1}]}, None),
    ("real_gdp", None, {"data": [{"date": "d", "value": 1}]}, "bad_shape"),
]


def screened(spark, cases):
    responses = [
        response(response_id, *case[:3]) for response_id, case in enumerate(cases)
    ]
    return deduplicate_and_validate(
        make_inputs(spark, responses=responses * 2)["responses"]
    )


def test_each_response_gets_first_matching_rejection_reason(spark):
    reasons = collect_sorted_rows(
        screened(spark, VALIDATION_CASES), "response_id", "reason"
    )
    assert [
        (*VALIDATION_CASES[response_id][:3], reason) for response_id, reason in reasons
    ] == VALIDATION_CASES


def test_distinguishes_expected_notices_from_hard_failures(spark):
    cases = [
        (
            {"Note": "Mind the API Call Frequency."},
            "throttled",
            "Note",
            "Mind the API Call Frequency.",
        ),
        (
            {"Error Message": "No.", "Information": "call volume"},
            "throttled",
            "Error Message",
            "No.",
        ),
        (
            {"Error Message": "api call frequency"},
            "quota",
            "Error Message",
            "api call frequency",
        ),
        (
            {"Information": "A PREMIUM ENDPOINT"},
            "quota",
            "Information",
            "A PREMIUM ENDPOINT",
        ),
        (
            {"Information": "Denied.", "Note": "per day"},
            "hard",
            "Information",
            "Denied.",
        ),
        ({"Note": "rate-limit"}, "hard", "Note", "rate-limit"),
        ({"Note": ["per day", "call volume"]}, "hard", "Note", None),
        ("per day", "hard", None, None),
    ]
    validated_df = screened(
        spark, [("overview", "A", payload) for payload, *_ in cases]
    )
    actual = collect_sorted_rows(
        validated_df, "response_id", "outcome", "notice_key", "message"
    )
    assert [row[1:] for row in actual] == [case[1:] for case in cases]


def test_extracted_entries_preserve_payload_json_values(spark):
    readings = {
        "a": {"RSI": 1.5},
        "b": None,
        "c": 'quoted "é"',
        "d": [1, {}],
        "e": "{}",
    }
    feed = [
        {"url": "u", "score": -0.25, "tags": [{"x": None}], "title": "line\nbreak 😀"}
    ]
    cases = [
        ("rsi", "A", {RSI: readings}),
        ("news_sentiment", "A", json.dumps({"items": "1", "feed": feed}, indent=2)),
    ]
    entries = collect_sorted_rows(
        screened(spark, cases).selectExpr("inline(entries)"), "item", "record"
    )
    assert {item: json.loads(record) for item, record in entries} == {
        **readings,
        "u": feed[0],
    }
