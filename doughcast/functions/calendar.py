"""Calendar and holiday-proximity column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(date: Column) -> list[Column]:
    """Year, month, weekday number (Monday = 0) and full English weekday name."""
    return [
        F.year(date).alias("year"),
        F.month(date).alias("month"),
        F.weekday(date).alias("day_of_week"),
        F.date_format(date, "EEEE").alias("day"),
    ]


def holiday_columns(distance: Column, window: Column) -> list[Column]:
    """Holiday flags and a linear proximity weight from a signed day distance.

    ``is_holiday`` marks the holiday itself, ``is_holiday_window`` any day within
    ``window`` days, and ``holiday_weight`` falls linearly from 1 on the holiday
    to 0 at the window edge: ``max(w - |d|, 0) / max(w, 1)``. A null distance
    (no holiday known) gives 0 for all three.
    """
    d = F.abs(distance)
    return [
        F.coalesce((distance == 0).cast("int"), F.lit(0)).alias("is_holiday"),
        F.coalesce((d <= window).cast("int"), F.lit(0)).alias("is_holiday_window"),
        F.coalesce(
            F.greatest(window - d, F.lit(0)).cast("double") / F.greatest(window, F.lit(1)).cast("double"),
            F.lit(0.0),
        ).alias("holiday_weight"),
    ]
