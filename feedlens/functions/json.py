"""Typed access to JSON values held as VARIANT.

Landed API bodies are parsed with ``try_parse_json`` (NULL for anything that
is not valid JSON, such as a cut-off or HTML body). Records stay VARIANT so
their JSON types can be checked: a number sent as a string, or a fraction,
is not an integer even though a cast would happily convert it. All checks are
built-in expressions evaluated in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Type names that schema_of_variant reports for JSON integers.
INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def parse(body: str | Column) -> Column:
    """Strictly parsed JSON document, or NULL when the text is not valid JSON."""
    return F.try_parse_json(F.col(body) if isinstance(body, str) else body)


def field(doc: Column, path: str) -> Column:
    """The VARIANT at ``$.path``; SQL NULL when it is missing."""
    return F.variant_get(doc, f"$.{path}", "variant")


def json_type(value: Column) -> Column:
    """schema_of_variant of the value: 'BIGINT', 'STRING', 'OBJECT<...>', 'NULL', ..."""
    return F.schema_of_variant(value)


def is_missing_or_null(value: Column) -> Column:
    return value.isNull() | F.is_variant_null(value)


def is_integer(value: Column) -> Column:
    """True only for a JSON integer (false for NULL, strings, fractions, objects)."""
    return F.coalesce(json_type(value).isin(*INTEGER_TYPES), F.lit(False))


def is_object(value: Column) -> Column:
    return F.coalesce(json_type(value).startswith("OBJECT"), F.lit(False))


def as_integer(value: Column, sql_type: str = "bigint") -> Column:
    """The integer, or NULL when missing, null, not an integer or out of range."""
    return F.when(is_integer(value), F.try_variant_get(value, "$", sql_type))


def as_string(value: Column) -> Column:
    """The string, or NULL when missing, null or another JSON type."""
    return F.when(json_type(value) == "STRING", F.try_variant_get(value, "$", "string"))


def integer_or_absent(value: Column) -> Column:
    """Validation rule for optional counters: integer, JSON null or missing."""
    return is_missing_or_null(value) | is_integer(value)
