"""Strict parsing of a JSON object into a list of fields."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER_PATTERN = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Matches from the end of the previous match to the next numeric field value, skipping over string literals.
_NEXT_UNQUOTED_NUMBER_PATTERN = (
    rf'\G((?:{_STRING_PATTERN}|[^":]++|:(?!\s*+-?\d))*+:\s*+)({_NUMBER_PATTERN})'
)
_UNQUOTED_NUMBER_HINT_PATTERN = r'"\s*:\s*-?\d'
_NESTED_VALUE_PATTERN = r"\A[\[{]"


def parse_object_fields(text: Column) -> Column:
    """Parse a JSON object into a struct of ``names`` and ``texts`` in reverse field order; null if not an object.

    Values other than strings and nulls are returned as JSON text. Spark would round-trip numbers through a
    double, so an object that contains any is parsed again with its numbers quoted.
    """
    quoted_values = _transform_json_object(
        F.regexp_replace(text, _NEXT_UNQUOTED_NUMBER_PATTERN, '$1"$2"'), F.map_values
    )

    def select_raw_value(value: Column, quoted_value: Column) -> Column:
        return F.when(value.rlike(_NESTED_VALUE_PATTERN), value).otherwise(quoted_value)

    def to_fields_struct(fields: Column) -> Column:
        values = F.map_values(fields)
        texts = F.when(
            text.rlike(_UNQUOTED_NUMBER_HINT_PATTERN),
            F.zip_with(values, quoted_values, select_raw_value),
        ).otherwise(values)
        return F.struct(
            F.reverse(F.map_keys(fields)).alias("names"),
            F.reverse(texts).alias("texts"),
        )

    return _transform_json_object(text, to_fields_struct)


def _transform_json_object(text: Column, func: Callable[[Column], Column]) -> Column:
    """Parse the text once and apply ``func`` to its map of fields, if it is exactly one JSON object.

    Spark stops parsing after the first value and ignores trailing text. To detect that, the text is wrapped in an
    array whose next element must be a sentinel that the text itself can't have supplied.
    """
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.concat(F.lit("["), text, F.lit(',{"end":"'), sentinel, F.lit('"}]'))

    def apply_if_valid(elements: Column) -> Column:
        fields = F.get(elements, 0)
        next_element = F.get(elements, 1)
        return F.when(
            fields.isNotNull() & (next_element["end"] == sentinel), func(fields)
        )

    return F.transform(
        F.array(
            F.from_json(wrapped, "array<map<string,string>>", _STRICT_JSON_OPTIONS)
        ),
        apply_if_valid,
    )[0]
