"""Small helpers for writing Spark SQL expressions."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

Schema = Mapping[str, str]
"""Ordered mapping of column names to Spark SQL type names."""


def double_fields(*names: str) -> Schema:
    """Build a schema of double columns."""
    return dict.fromkeys(names, "double")


def string_fields(*names: str) -> Schema:
    """Build a schema of string columns."""
    return dict.fromkeys(names, "string")


def to_ddl(schema: Schema) -> str:
    """Format the schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {type_name}" for name, type_name in schema.items())


def comma_separated(expressions: Iterable[str]) -> str:
    """Join column names or expressions with commas."""
    return ", ".join(expressions)


def quoted(constants: Iterable[str]) -> str:
    """Format internal constants as a list of SQL literals. Nothing is escaped, so use ``F.lit`` for caller input."""
    return comma_separated(f"'{constant}'" for constant in constants)


def aliased_columns(**expressions: str) -> list[Column]:
    """Build one aliased column per keyword argument, for ``agg`` and ``select``."""
    return [
        F.expr(f"{expression} AS {name}") for name, expression in expressions.items()
    ]


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` within ``body``, so that it is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def contains_any(text: str, phrases: Iterable[str]) -> str:
    """Check whether the text contains any of the phrases, ignoring case. Phrases must be lowercase."""
    return (
        "("
        + " OR ".join(f"contains(lower({text}), '{phrase}')" for phrase in phrases)
        + ")"
    )
