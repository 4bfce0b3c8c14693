"""Billing logic as column expressions over a booking row."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.functions.times import full_days_between
from stayledger.schema import MONEY


def is_open() -> Column:
    return F.col("check_out").isNull()


def billed_days() -> Column:
    """Return the number of full 24-hour periods in the stay plus one, or null while the stay is open.

    Calendar dates are ignored: two hours spanning midnight bill as one day, and exactly 24 hours bill as two.
    """
    return full_days_between(F.col("check_in"), F.col("check_out")) + 1


def room_charges() -> Column:
    """Return the billed days multiplied by the room's ``daily_cost``, or null while the stay is open."""
    return (billed_days() * F.col("daily_cost")).cast(MONEY)
