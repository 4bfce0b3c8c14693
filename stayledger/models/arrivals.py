"""Forecast monthly arrivals per room type by allocating the hotel-wide yearly trend across months and types.

Seasonality and growth are hotel-wide, so they are estimated from all room types pooled together. This avoids
overfitting to noise for room types with few arrivals.
"""

from __future__ import annotations

from datetime import date

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.times import month_start
from stayledger.operators.billing import with_room_rate
from stayledger.sources.scratch import materialise
from stayledger.tables import Tables


def forecast(tables: Tables, year: int, history_years: int) -> DataFrame:
    """Return the forecast, historical mean baseline and actual arrivals per room type and month of ``year``."""
    first_year = year - history_years
    arrivals_df = with_room_rate(
        tables, tables.bookings.where(F.year("check_in").between(first_year, year))
    )
    monthly_df = materialise(
        arrivals_df.groupBy(
            "room_type", month_start(F.col("check_in")).alias("arrival_month")
        ).count()
    )
    history_df = monthly_df.where(F.year("arrival_month") < year)

    ratios = _forecast_monthly_ratios(history_df, first_year, history_years)
    month_structs = [
        F.struct(
            F.lit(date(year, month, 1)).alias("arrival_month"),
            F.lit(ratio).alias("share"),
        )
        for month, ratio in enumerate(ratios, start=1)
    ]
    history_totals_df = history_df.groupBy("room_type").agg(
        F.sum("count").alias("past")
    )
    return (
        tables.room_types.join(history_totals_df, "room_type", "left")
        .select("room_type", "past", F.inline(F.array(*month_structs)))
        .join(monthly_df, ["room_type", "arrival_month"], "left")
        .fillna(0, ["past", "count"])
        .select(
            "room_type",
            "arrival_month",
            F.col("count").alias("actual"),
            (F.col("past") / (12 * history_years)).alias("baseline"),
            (F.col("past") * F.col("share")).alias("forecast"),
        )
    )


def _forecast_monthly_ratios(
    history_df: DataFrame, first_year: int, num_years: int
) -> list[float]:
    """Return the expected arrivals in each of the next twelve months as a ratio of total historical arrivals."""
    counts = np.zeros((num_years, 12))
    for month, arrivals in history_df.groupBy("arrival_month").sum("count").collect():
        counts[month.year - first_year, month.month - 1] = arrivals
    if not counts.any():
        return [0.0] * 12
    # Drop the years before the first arrival, since they carry no information about growth.
    yearly_totals = np.trim_zeros(counts.sum(axis=1), "f")
    trend = np.polyfit(
        np.arange(len(yearly_totals)), yearly_totals, deg=min(1, len(yearly_totals) - 1)
    )
    next_year_total = max(np.polyval(trend, len(yearly_totals)), 0.0)
    return (counts.sum(axis=0) / counts.sum() * next_year_total / counts.sum()).tolist()
