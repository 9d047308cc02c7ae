"""Vendor feed endpoints and the raw tables they are loaded into."""

from collections.abc import Mapping
from dataclasses import dataclass

from quotemill.functions.text import Schema, quoted, string_fields

TECHNICAL_ENDPOINTS = ("rsi", "macd", "adx", "bbands")
MACRO_ENDPOINTS = ("real_gdp", "inflation", "unemployment")
# Placeholder symbol for macroeconomic series.
NO_SYMBOL = "_none"


@dataclass(frozen=True)
class RawTable:
    """A table of unparsed vendor records, with one current record per combination of ``keys``."""

    name: str
    endpoints: tuple[str, ...]
    keys: tuple[str, ...]
    item: str | None
    """The key column that identifies an entry within a response. None for overviews, which have a single entry."""
    numbered: bool = False
    """Whether duplicate keys are allowed, with each delivery identified by its own ``delivery_id``."""

    @property
    def schema(self) -> Schema:
        id_field = {"delivery_id": "bigint"} if self.numbered else {}
        common_fields = {
            "record": "string",
            "source_s3_key": "string",
            "loaded_at": "timestamp",
        }
        return {**id_field, **string_fields(*self.keys), **common_fields}

    @property
    def address(self) -> dict[str, str]:
        """SQL expressions that map this table's keys to the row identifier shared by all raw tables."""
        return {
            "endpoint": (
                "endpoint" if "endpoint" in self.keys else f"'{self.endpoints[0]}'"
            ),
            "symbol": "symbol" if "symbol" in self.keys else f"'{NO_SYMBOL}'",
            "report_type": (
                "report_type" if "report_type" in self.keys else "string(NULL)"
            ),
            "item": self.item or "''",
        }


PRICES = RawTable(
    "raw_prices", ("daily_prices",), ("symbol", "trade_date"), "trade_date"
)
TECHNICALS = RawTable(
    "raw_technicals",
    TECHNICAL_ENDPOINTS,
    ("symbol", "trade_date", "endpoint"),
    "trade_date",
)
OVERVIEW = RawTable("raw_overview", ("overview",), ("symbol",), None)
EARNINGS = RawTable(
    "raw_earnings",
    ("earnings",),
    ("symbol", "fiscal_date_ending", "report_type"),
    "fiscal_date_ending",
)
NEWS = RawTable(
    "raw_news", ("news_sentiment",), ("symbol", "url"), "url", numbered=True
)
MACRO = RawTable(
    "raw_macro", MACRO_ENDPOINTS, ("endpoint", "period_date"), "period_date"
)

RAW_TABLES = (PRICES, TECHNICALS, OVERVIEW, EARNINGS, NEWS, MACRO)
ENDPOINTS = tuple(endpoint for table in RAW_TABLES for endpoint in table.endpoints)


def case_by_endpoint(expressions: Mapping[RawTable, str]) -> str:
    """Build a CASE that picks a raw table's expression by the row's ``endpoint``. Unknown endpoints yield null."""
    cases = (
        f"WHEN endpoint IN ({quoted(table.endpoints)}) THEN {expr}"
        for table, expr in expressions.items()
    )
    return f"CASE {' '.join(cases)} END"
