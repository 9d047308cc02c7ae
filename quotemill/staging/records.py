"""Field definitions for each vendor record type.

The same definitions drive both casting and cast error detection, which keeps the two consistent.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quotemill.functions.parsing import (
    NULL_MARKERS,
    compact_timestamp,
    iso_date,
    try_parse_json_variant,
    try_parse_json_object,
    number,
)
from quotemill.functions.text import Schema, let, comma_separated, quoted
from quotemill.operators.reshape import evaluate_once
from quotemill.sources import feeds
from quotemill.sources.feeds import RawTable


@dataclass(frozen=True)
class Field:
    """Maps a JSON key in a vendor record to a typed column."""

    column: str
    key: str
    parse: Callable[[str], str] | None = number
    """Builds the SQL expression that casts the raw string. If None, the value is kept as a string."""
    excused: tuple[str, ...] = NULL_MARKERS
    """Null markers: strings that become null without being reported as cast errors."""
    endpoint: str | None = None
    """Restricts the field to one endpoint when several endpoints share a table."""

    @property
    def text(self) -> str:
        expr = f"parsed.`{self.key}`"
        return (
            f"if(endpoint = '{self.endpoint}', {expr}, NULL)" if self.endpoint else expr
        )


def _text_field(column: str, key: str) -> Field:
    return Field(column, key, parse=None)


# Vendor field mappings for each raw table.
FIELDS = {
    feeds.PRICES: (
        Field("open", "1. open"),
        Field("high", "2. high"),
        Field("low", "3. low"),
        Field("close", "4. close"),
        Field("plain_volume", "5. volume"),
        Field("adjusted_close", "5. adjusted close"),
        Field("adjusted_volume", "6. volume"),
        Field("dividend_amount", "7. dividend amount"),
        Field("split_coefficient", "8. split coefficient"),
    ),
    feeds.TECHNICALS: (
        Field("rsi", "RSI", endpoint="rsi"),
        Field("macd", "MACD", endpoint="macd"),
        Field("macd_signal", "MACD_Signal", endpoint="macd"),
        Field("macd_hist", "MACD_Hist", endpoint="macd"),
        Field("adx", "ADX", endpoint="adx"),
        Field("bb_upper", "Real Upper Band", endpoint="bbands"),
        Field("bb_middle", "Real Middle Band", endpoint="bbands"),
        Field("bb_lower", "Real Lower Band", endpoint="bbands"),
    ),
    feeds.OVERVIEW: (
        _text_field("company_name", "Name"),
        _text_field("sector", "Sector"),
        _text_field("industry", "Industry"),
        _text_field("exchange_code", "Exchange"),
        _text_field("currency", "Currency"),
        _text_field("country", "Country"),
        Field("market_cap", "MarketCapitalization"),
        Field("pe_ratio", "PERatio"),
        Field("peg_ratio", "PEGRatio"),
        Field("book_value", "BookValue"),
        Field("eps", "EPS"),
        Field("dividend_per_share", "DividendPerShare"),
        Field("dividend_yield", "DividendYield"),
        Field("beta", "Beta"),
        Field("profit_margin", "ProfitMargin"),
        Field("week_52_high", "52WeekHigh"),
        Field("week_52_low", "52WeekLow"),
    ),
    feeds.EARNINGS: (
        Field("reported_eps", "reportedEPS"),
        Field("estimated_eps", "estimatedEPS"),
        Field("surprise", "surprise"),
        Field("surprise_percentage", "surprisePercentage"),
        Field("reported_date", "reportedDate", iso_date, excused=("",)),
    ),
    feeds.NEWS: (
        Field("article_published_at", "time_published", compact_timestamp, excused=()),
        _text_field("title", "title"),
        _text_field("news_source", "source"),
        Field("overall_sentiment_score", "overall_sentiment_score"),
        _text_field("overall_sentiment_label", "overall_sentiment_label"),
    ),
    feeds.MACRO: (Field("value", "value"),),
}
INDICATORS = tuple(field.column for field in FIELDS[feeds.TECHNICALS])

# The vendor's two price formats store volume under different keys.
VOLUME_COLUMNS = ("adjusted_volume", "plain_volume")
VOLUME_EXPR = f"coalesce({comma_separated(VOLUME_COLUMNS)}) AS volume"

# Array of an article's per-ticker sentiment entries, with values left as strings.
MENTIONS_COLUMN = "mentions"
_MENTIONS_TYPE = (
    "array<struct<ticker:string,relevance_score:string,ticker_sentiment_score:string>>"
)
# Array of (field, bad_text) structs for non-null values that fail to cast and are not null markers.
CAST_ERRORS_COLUMN = "faults"


def parse_fields(df: DataFrame, table: RawTable, *columns: str) -> DataFrame:
    """Parse ``record`` once and replace it with the typed fields in ``columns``, or all fields by default.

    The parser skips unrequested fields. :data:`CAST_ERRORS_COLUMN` and, for news, :data:`MENTIONS_COLUMN` are only
    added on request. Date-keyed tables also get a typed ``date``. Records that are not a single JSON object yield nulls.
    """
    passthrough_cols = [column for column in df.columns if column != "record"]
    fields = _required_fields(columns, table)
    typed_exprs = [
        f"{field.parse(field.text) if field.parse else field.text} AS {field.column}"
        for field in fields
    ]
    error_exprs = [
        _cast_error_expr(field.key, field.text, field.column, field.excused)
        for field in fields
        if field.parse
    ]
    if table not in (feeds.NEWS, feeds.OVERVIEW):
        typed_exprs.append(f"{iso_date(table.item)} AS date")
        error_exprs.append(_cast_error_expr(table.item, table.item, "date", excused=()))

    json_schema = {field.key: "string" for field in fields}
    if MENTIONS_COLUMN in columns:
        parsed_df = evaluate_once(
            df,
            parsed=_parse_nested_fields(
                {**json_schema, "ticker_sentiment": _MENTIONS_TYPE}
            ),
        )
        typed_exprs.append(f"parsed.ticker_sentiment AS {MENTIONS_COLUMN}")
    else:
        parsed_df = evaluate_once(
            df, parsed=try_parse_json_object("record", json_schema)
        )
    if CAST_ERRORS_COLUMN not in columns:
        return parsed_df.selectExpr(*passthrough_cols, *typed_exprs)
    typed_df = parsed_df.selectExpr(*passthrough_cols, *typed_exprs, "parsed")
    return typed_df.selectExpr(
        "* EXCEPT (parsed)",
        f"concat({comma_separated(error_exprs)}) AS {CAST_ERRORS_COLUMN}",
    )


def _required_fields(columns: tuple[str, ...], table: RawTable) -> list[Field]:
    """Return the fields needed to produce ``columns``. Detecting cast errors requires every field that is cast."""
    if not columns:
        return list(FIELDS[table])
    return [
        field
        for field in FIELDS[table]
        if field.column in columns or (CAST_ERRORS_COLUMN in columns and field.parse)
    ]


def _cast_error_expr(
    field_name: str, raw_expr: str, column: str, excused: tuple[str, ...]
) -> str:
    has_value = (
        f"{raw_expr} NOT IN ({quoted(excused)})"
        if excused
        else f"{raw_expr} IS NOT NULL"
    )
    return f"if({column} IS NULL AND {has_value}, array(struct('{field_name}' AS field, {raw_expr} AS bad_text)), array())"


def _parse_nested_fields(schema: Schema) -> str:
    """Return a SQL expression that parses a record containing an array into a struct.

    A single array element of the wrong type makes ``from_json`` drop the rest of the record. The few records it
    rejects fall back to variant parsing, which is slower but nulls only the invalid element.
    """
    struct_type = f"struct<{comma_separated(f'{name}:{type_name}' for name, type_name in schema.items())}>"
    fast_path_expr = (
        f"struct({comma_separated(f'quick.{name} AS {name}' for name in schema)})"
    )
    fallback_expr = (
        f"try_variant_get({try_parse_json_variant('record')}, '$', '{struct_type}')"
    )
    return let(
        "quick",
        try_parse_json_object("record", schema),
        f"if(quick IS NULL, {fallback_expr}, {fast_path_expr})",
    )
