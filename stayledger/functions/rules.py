"""Row-level predicates for a table's declared constraints."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.names import name_key
from stayledger.schema import TEXT, Field, Table


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions, F.lit(False))


def has_null_required_field(table: Table) -> Column:
    """Return whether any required column is null. Auto-generated keys are exempt."""
    return any_of(
        F.col(field.name).isNull()
        for field in table.fields
        if field.required and not table.issues(field)
    )


def violates_check_constraint(table: Table) -> Column:
    return any_of(field.check.broken_by(F.col(field.name)) for field in table.checked)


def normalize_key(field: Field, value: Column | None = None) -> Column:
    """Normalise a key or foreign key for comparison: numbers are unchanged, names ignore case and accents."""
    value = F.col(field.name) if value is None else value
    return name_key(value) if field.dtype == TEXT else value
