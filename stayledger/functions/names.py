"""Name normalisation for case- and accent-insensitive matching."""

from __future__ import annotations

import unicodedata
from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

_COMBINING_MARKS = r"\p{M}"


@cache
def _build_accent_translation() -> tuple[str, str]:
    """Build the ``translate`` arguments that map each precomposed lower-case accented character to its base."""
    base_by_char = {"ς": "σ"}
    for char in map(chr, range(0x10000)):
        base, *marks = unicodedata.normalize("NFD", char)
        if (
            marks
            and unicodedata.category(marks[0]).startswith("M")
            and char == char.lower()
        ):
            base_by_char[char] = base
    return "".join(base_by_char), "".join(base_by_char.values())


def name_key(name: Column | str) -> Column:
    """Lower-case a room type name and strip its accents, precomposed or combining. Whitespace is preserved."""
    return F.regexp_replace(
        F.translate(F.lower(name), *_build_accent_translation()), _COMBINING_MARKS, ""
    )


def name_key_sql(name: str) -> str:
    """Return the SQL text that applies ``name_key`` to a SQL expression."""
    accented, unaccented = _build_accent_translation()
    return f"regexp_replace(translate(lower({name}), '{accented}', '{unaccented}'), r'{_COMBINING_MARKS}', '')"


def normalize_text(text: Column | str) -> Column:
    """Trim and lower-case free text. Accents and inner spacing are preserved."""
    return F.lower(F.trim(text))
