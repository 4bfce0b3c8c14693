"""Strict parsing of imported text into typed values.

Spark's casts accept surrounding spaces, exponents and partial dates. Imports must reject these, so text is
first validated against the single format allowed for its type.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schema import DATE, FLAG, INT, LONG, PRICE, TEXT, TIME, Field

_INTEGER_PATTERN = "-?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_PATTERNS_BY_TYPE = {
    INT: _INTEGER_PATTERN,
    LONG: _INTEGER_PATTERN,
    PRICE: _INTEGER_PATTERN + r"(\.[0-9]+)?",
    DATE: _DATE_PATTERN,
    TIME: _DATE_PATTERN + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]",
    FLAG: "(?i:true|false|1|0)",
}
_NUMERIC_TYPES = (INT, LONG, PRICE)


def _matches_type_pattern(text: Column, field: Field) -> Column:
    return text.rlike(rf"\A{_PATTERNS_BY_TYPE[field.dtype]}\z")


def parse_value(text: Column, field: Field) -> Column:
    """Parse the text as the field's type, returning null if it is malformed, out of range or too long."""
    if field.dtype == TEXT:
        return F.when(F.length(text) <= field.max_length, text)
    value = text.try_cast(field.dtype)
    is_valid = _matches_type_pattern(text, field)
    if field.name.endswith("_id"):
        is_valid &= value >= 0
    return F.when(is_valid, value)


def parse_error_reason(text: Column, field: Field) -> Column:
    """Return why ``parse_value`` rejected a non-null text: TOO_LONG, OUT_OF_RANGE or UNREADABLE."""
    if field.dtype == TEXT:
        return F.lit("TOO_LONG")
    if field.dtype in _NUMERIC_TYPES:
        return F.when(_matches_type_pattern(text, field), "OUT_OF_RANGE").otherwise(
            "UNREADABLE"
        )
    return F.lit("UNREADABLE")
