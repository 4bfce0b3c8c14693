"""Exact decimal arithmetic for monetary amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stayledger.schema import BALANCE, MONEY


def money_or_zero(amount: Column | str) -> Column:
    """Cast the amount to the ``MONEY`` reporting type, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(MONEY)


def total(amount: Column | str) -> Column:
    """Aggregate function: sum the non-null amounts, returning 0 if there are none."""
    return money_or_zero(F.sum(amount))


def strict_sum(amount: Column) -> Column:
    """Aggregate function: sum the amounts, returning null if any is null, as sequential addition would."""
    return F.when(~F.bool_or(amount.isNull()), F.sum(amount.cast(BALANCE)))


def add_to_balance(balance: Column, amount: Column) -> Column:
    """Add an amount to a running balance and cast the result to the ``BALANCE`` storage type."""
    return (balance + amount).cast(BALANCE)
