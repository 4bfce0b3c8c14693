"""Compare column expressions with plain Python implementations on generated values."""

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from stayledger.functions.json_objects import parse_object_fields
from stayledger.functions.names import name_key, name_key_sql
from stayledger.functions.text_forms import parse_value
from stayledger.functions.times import full_days_between, truncate_to_seconds
from stayledger.schema import BOOKINGS, GUESTS, ROOM_TYPES, ROOMS
from tests.support.one_at_a_time import read_text

BATCH_SETTINGS = settings(
    max_examples=8, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, **columns):
    table = pa.table(columns)
    df = spark.createDataFrame(
        table, from_arrow_schema(table.schema, prefer_timestamp_ntz=True)
    )
    return df.select(expression).toArrow().column(0).to_pylist()


def test_name_key_normalizes_case_and_accents_across_scripts(spark):
    expected_keys = {
        "BELVÉDÈRE": "belvedere",
        "caban\u0303a": "cabana",
        "Việt": "viet",
        "İZMİR": "izmir",
        "ΚΉΠΟΣ": "κηποσ",
        "Ёлка": "елка",
        "が": "か",
        "か\u3099": "か",
        " two  words ": " two  words ",
    }
    for expression in (name_key("name"), F.expr(name_key_sql("name"))):
        assert evaluate(spark, expression, name=list(expected_keys)) == list(
            expected_keys.values()
        )


@BATCH_SETTINGS
@given(st.lists(st.datetimes(), min_size=40))
def test_time_arithmetic_ignores_session_time_zone(spark, times):
    times = [
        *times,
        datetime(2024, 3, 10, 2, 30, 0, 5),
        datetime(2024, 3, 11, 3),
        datetime(2024, 11, 3, 1, 30),
    ]
    end_times = [*times[1:], times[0]]
    assert evaluate(spark, truncate_to_seconds(F.col("time")), time=times) == [
        time.replace(microsecond=0) for time in times
    ]
    deltas = [end - start for start, end in zip(times, end_times, strict=True)]
    days = [delta.days if delta >= timedelta(0) else -(-delta).days for delta in deltas]
    assert (
        evaluate(
            spark,
            full_days_between(F.col("start"), F.col("end")),
            start=times,
            end=end_times,
        )
        == days
    )


_DATE_PATTERN = r"[0-2]\d{3}-[01]?\d-[0-3]\d"
NEAR_VALID_PATTERNS = [
    (BOOKINGS.field("booking_id"), r"[ +-]?(\d{0,21}|922337203685477580[6-9])\s?"),
    (BOOKINGS.field("room_num"), r"-?0{0,25}(\d{1,5}|922337203685477580[6-9])"),
    (ROOM_TYPES.field("capacity"), r"-?(\d{1,11}|214748364[6-9])(\.0)?"),
    (BOOKINGS.field("misc_charges"), r"-?(9{8}|\d{0,45})(\.(99)?\d{0,45})?"),
    (GUESTS.field("birth_date"), _DATE_PATTERN + " ?"),
    (BOOKINGS.field("check_in"), _DATE_PATTERN + r"[ T][0-2]\d:[0-6]\d:[0-6]\d(\.5)?"),
    (ROOMS.field("is_occupied"), r"(?i)true|false|[012tfy]|yes"),
]


@pytest.mark.parametrize(
    "field, pattern",
    NEAR_VALID_PATTERNS,
    ids=[field.name for field, _ in NEAR_VALID_PATTERNS],
)
@BATCH_SETTINGS
@given(data=st.data())
def test_parse_value_accepts_only_strict_formats(spark, field, pattern, data):
    def reference_parse(text):
        try:
            return read_text(field.name, text)
        except ValueError:
            return None

    near_valid_strings = st.from_regex(
        pattern, fullmatch=True, alphabet=st.characters(codec="ascii")
    )
    texts = data.draw(st.lists(near_valid_strings, min_size=40))
    assert evaluate(spark, parse_value(F.col("text"), field), text=texts) == [
        reference_parse(text) for text in texts
    ]


_TRICKY_STRINGS = st.text(st.sampled_from('ab":\\,{}[] 1.-\né𠀋'))
_JSON_VALUES = (
    _TRICKY_STRINGS | st.none() | st.booleans() | st.integers() | st.floats(-1e30, 1e30)
)


@BATCH_SETTINGS
@given(
    st.lists(st.dictionaries(_TRICKY_STRINGS, _JSON_VALUES, max_size=4), min_size=20)
)
def test_parse_object_fields_preserves_raw_values_and_returns_null_for_malformed_json(
    spark, objects
):
    def as_text(value):
        return value if value is None or isinstance(value, str) else json.dumps(value)

    texts = [json.dumps(fields) for fields in objects]
    expected = [
        {
            "names": list(fields)[::-1],
            "texts": list(map(as_text, fields.values()))[::-1],
        }
        for fields in objects
    ]
    # Synthetic malformed variants of the valid payloads.
    malformed = [
        variant
        for text in texts
        for variant in (text[:-1], text[1:], text + "}", f"[{text}]", f"{text},{text}")
    ]
    malformed += [f"{text},null]" for text in texts]
    assert evaluate(
        spark, parse_object_fields(F.col("text")), text=texts + malformed
    ) == expected + [None] * len(malformed)
