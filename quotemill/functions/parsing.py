"""Strict parsing of vendor strings. Malformed values become null instead of raising an error.

Spark's built-in casts are too lenient: they accept ``12d`` as a number and ``2024-1-3`` as a date.
"""

from quotemill.functions.text import Schema, to_ddl, let, comma_separated

# Placeholders the vendor uses for missing numeric values.
NULL_MARKERS = ("None", "-", ".", "")

_DECIMAL_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_ISO_DATE_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d\z"
_COMPACT_TIMESTAMP_PATTERN = r"^(?!0000)\d{8}T\d{6}\z"
# A string field with this name receives the entire document if any part of it does not match the schema.
_CORRUPT_RECORD_COLUMN = "_unparsed"
_STRICT_JSON_OPTIONS = f"map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', '{_CORRUPT_RECORD_COLUMN}')"


def number(text: str) -> str:
    """Parse a finite decimal as a double, allowing a sign, an exponent and surrounding spaces."""
    value = f"try_cast({text} AS double)"
    return f"if({text} RLIKE r'{_DECIMAL_PATTERN}' AND abs({value}) < double('Infinity'), {value}, NULL)"


def iso_date(text: str) -> str:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return f"if({text} RLIKE r'{_ISO_DATE_PATTERN}', try_cast({text} AS date), NULL)"


def compact_timestamp(text: str) -> str:
    """Parse a valid timestamp in ``YYYYMMDDTHHMMSS`` format, in the session time zone (UTC)."""
    return f"if({text} RLIKE r'{_COMPACT_TIMESTAMP_PATTERN}', try_to_timestamp({text}, 'yyyyMMdd\\'T\\'HHmmss'), NULL)"


def parse_json_fields(document: str, schema: Schema) -> str:
    """Parse a string known to be a single JSON object into a struct. Missing keys are null."""
    return f"from_json({document}, '{to_ddl(schema)}', {_STRICT_JSON_OPTIONS})"


def try_parse_json_object(text: str, schema: Schema) -> str:
    """Parse a string into a struct, or return null unless it is exactly one JSON object that matches the schema.

    Spark's parser ignores trailing content and returns partial results on error. As in
    :func:`try_parse_json_variant`, an appended checksum is used to detect this without a second parse.
    """
    struct_fields = comma_separated(
        f"`{name}`: {type_name}"
        for name, type_name in {**schema, "_checksum": "string"}.items()
    )
    wrapped = f"""concat('{{"parts":[', {text}, ',{{"_checksum":"', crc32({text}), '"}}]}}')"""
    parsed = parse_json_fields(
        wrapped,
        {"parts": f"array<struct<{struct_fields}>>", _CORRUPT_RECORD_COLUMN: "string"},
    )
    is_fully_parsed = f"wrapper.{_CORRUPT_RECORD_COLUMN} IS NULL AND get(wrapper.parts, 1)._checksum = string(crc32({text}))"
    return let("wrapper", parsed, f"if({is_fully_parsed}, get(wrapper.parts, 0), NULL)")


def try_parse_json_variant(text: str) -> str:
    """Parse a string into a variant, or return null unless it is exactly one JSON value.

    Spark's parser ignores trailing content. To detect it, the string is parsed as the first element of an array
    whose second element must be the string's checksum.
    """
    wrapped = f"try_cast(try_parse_json(concat('[', {text}, ',', crc32({text}), ']')) AS array<variant>)"
    is_fully_parsed = f"try_cast(get(parts, 1) AS bigint) = crc32({text})"
    return let("parts", wrapped, f"if({is_fully_parsed}, get(parts, 0), NULL)")


def is_json_string(variant: str) -> str:
    """Check whether the variant is a JSON string rather than a number, null, collection or missing value."""
    return f"(schema_of_variant({variant}) <=> 'STRING')"
