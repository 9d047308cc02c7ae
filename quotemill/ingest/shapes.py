"""Payload validation and entry extraction expressions for each feed.

Expressions read ``payload`` (the raw JSON string) and ``document`` (its parsed variant, which preserves JSON types).
"""

from typing import NamedTuple

from quotemill.functions.parsing import is_json_string, parse_json_fields
from quotemill.sources import feeds

# JSON keys of the arrays in an earnings document, by report type.
EARNINGS_ARRAYS = {"annual": "annualEarnings", "quarterly": "quarterlyEarnings"}

_JSON_OBJECT_TYPE = "map<string,variant>"


class PayloadSpec(NamedTuple):
    is_valid: str
    """Predicate that is true for a well-formed document, and false or null otherwise."""
    entries: str
    """Expression for a well-formed document's entries, in order, as ``array<struct<report_type, item, record>>``."""


def top_level_field(key: str, type_name: str = "variant") -> str:
    """Extract a top-level field of the document, or null if it is missing or cannot be cast to the given type."""
    return f"""try_variant_get(document, '$["{key}"]', '{type_name}')"""


def _collection_json_strings(key: str, type_name: str) -> str:
    """Extract a top-level collection's objects as JSON strings. Parsing the payload is faster than serializing variants."""
    return f"{parse_json_fields('payload', {key: type_name})}.`{key}`"


def _all_values_are_strings(json_object: str) -> str:
    return f"forall(map_values({json_object}), leaf -> {is_json_string('leaf')})"


def _items_have_string_fields(key: str, *fields: str) -> str:
    items = top_level_field(
        key, f"array<struct<{','.join(f'{field}:variant' for field in fields)}>>"
    )
    return f"forall({items}, item -> {' AND '.join(is_json_string(f'item.{field}') for field in fields)})"


def _entry_struct(item: str, record: str, report_type: str = "string(NULL)") -> str:
    return f"struct({report_type} AS report_type, {item} AS item, {record} AS record)"


def _array_entries(key: str, item_field: str, report_type: str = "string(NULL)") -> str:
    items = top_level_field(key, f"array<struct<{item_field}:string>>")
    records = _collection_json_strings(key, "array<string>")
    return f"zip_with({items}, {records}, (item, record) -> {_entry_struct(f'item.{item_field}', 'record', report_type)})"


def _build_prices_spec() -> PayloadSpec:
    series_key = "Time Series (Daily)"
    metadata = top_level_field("Meta Data", _JSON_OBJECT_TYPE)
    bars = top_level_field(series_key, f"map<string,{_JSON_OBJECT_TYPE}>")
    records = _collection_json_strings(series_key, "map<string,string>")
    return PayloadSpec(
        is_valid=f"{_all_values_are_strings(metadata)} AND forall(map_values({bars}), bar -> {_all_values_are_strings('bar')})",
        entries=f"transform(map_entries({records}), day -> {_entry_struct('day.key', 'day.value')})",
    )


def _build_technicals_spec() -> PayloadSpec:
    series = f"""try_variant_get(document, concat('$["Technical Analysis: ', upper(endpoint), '"]'), '{_JSON_OBJECT_TYPE}')"""
    return PayloadSpec(
        is_valid=f"size({series}) > 0",
        entries=f"transform(map_entries({series}), day -> {_entry_struct('day.key', 'to_json(day.value)')})",
    )


def _build_overview_spec() -> PayloadSpec:
    conditions = [
        is_json_string(top_level_field(key))
        for key in ("Symbol", "MarketCapitalization")
    ]
    payload_entry = _entry_struct(item="''", record="payload")
    return PayloadSpec(
        is_valid=" AND ".join(conditions), entries=f"array({payload_entry})"
    )


def _build_earnings_spec() -> PayloadSpec:
    conditions = [is_json_string(top_level_field("symbol"))]
    entries = []
    for report_type, key in EARNINGS_ARRAYS.items():
        is_valid_report = f"map_contains_key(report, 'fiscalDateEnding') AND {_all_values_are_strings('report')}"
        conditions.append(
            f"forall({top_level_field(key, f'array<{_JSON_OBJECT_TYPE}>')}, report -> {is_valid_report})"
        )
        entries.append(_array_entries(key, "fiscalDateEnding", f"'{report_type}'"))
    return PayloadSpec(is_valid=" AND ".join(conditions), entries=" || ".join(entries))


def _build_news_spec() -> PayloadSpec:
    return PayloadSpec(
        is_valid=f"{is_json_string(top_level_field('items'))} AND {_items_have_string_fields('feed', 'url')}",
        entries=_array_entries("feed", "url"),
    )


def _build_macro_spec() -> PayloadSpec:
    return PayloadSpec(
        is_valid=_items_have_string_fields("data", "date", "value"),
        entries=_array_entries("data", "date"),
    )


PAYLOAD_SPECS = {
    feeds.PRICES: _build_prices_spec(),
    feeds.TECHNICALS: _build_technicals_spec(),
    feeds.OVERVIEW: _build_overview_spec(),
    feeds.EARNINGS: _build_earnings_spec(),
    feeds.NEWS: _build_news_spec(),
    feeds.MACRO: _build_macro_spec(),
}

IS_VALID_PAYLOAD = feeds.case_by_endpoint(
    {table: spec.is_valid for table, spec in PAYLOAD_SPECS.items()}
)
ENTRIES = feeds.case_by_endpoint(
    {table: spec.entries for table, spec in PAYLOAD_SPECS.items()}
)
