"""Calendar features and the nearest-holiday as-of join.

Nearest holiday
---------------
A row-by-holiday comparison would be a cross product. Instead the holiday
calendar is turned into a day map: for every calendar day in the needed span
it holds the latest holiday on or before that day and the earliest on or
after it. The map has one row per calendar day, so its size is bounded by the
length of the calendar, not by the data, and it is joined to the facts on the
date alone (an equi-join that AQE broadcasts once it has measured it).

Each store restricts the candidates to ``[first sale - (w + 7), last sale + (w + 7)]``.
Because every sale date lies inside that interval, the nearest candidate
below a date is the global previous holiday when it falls inside the
interval, and none otherwise; likewise above. So the restriction is a pair of
comparisons after the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doughcast.functions.calendar import calendar_columns, holiday_columns


def calendar_features(store_dates: DataFrame) -> DataFrame:
    """Year, month, Monday-based weekday and English weekday name per store and date."""
    return store_dates.select("store", "date", *calendar_columns(F.col("date")))


def holiday_day_map(holidays: DataFrame, dates: DataFrame) -> DataFrame:
    """Per calendar day: the previous (``<=``) and next (``>=``) holiday date.

    ``dates`` is any DataFrame with a ``date`` column; only its distinct values
    are used, to cover the span the caller needs. The window below runs over
    distinct calendar days and holiday dates only, a set bounded by the
    calendar, never by the number of fact rows.
    """
    hol = holidays.select(F.col("holiday_date").alias("date")).where(F.col("date").isNotNull()).distinct()
    timeline = (
        dates.select("date").where(F.col("date").isNotNull()).distinct()
        .withColumn("is_hol", F.lit(False))
        .unionByName(hol.withColumn("is_hol", F.lit(True)))
        .groupBy("date").agg(F.max("is_hol").alias("is_hol"))
        .withColumn("h", F.when(F.col("is_hol"), F.col("date")))
    )
    before = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    return timeline.select(
        "date",
        F.last("h", ignorenulls=True).over(before).alias("prev_holiday"),
        F.first("h", ignorenulls=True).over(after).alias("next_holiday"),
    )


def nearest_holiday(store_dates: DataFrame, bounds: DataFrame, stores: DataFrame, holidays: DataFrame) -> DataFrame:
    """Signed distance to the nearest candidate holiday per store and date.

    ``date - h``: negative before the holiday, positive after; on a tie the
    earlier holiday wins. Candidates of a store are the distinct holidays
    within ``w + 7`` days of its first and last sale date (``w`` is the store's
    holiday window). Both outputs are null when no candidate exists.
    """
    day_map = holiday_day_map(holidays, store_dates)
    margin = F.col("holiday_window") + F.lit(7)
    lo = F.date_sub(F.col("first_date"), margin)
    hi = F.date_add(F.col("last_date"), margin)
    b = bounds.select("store", "first_date", "last_date").join(
        stores.select("store", "holiday_window"), "store", "left"
    )
    j = store_dates.select("store", "date").join(b, "store", "left").join(day_map, "date", "left")
    prev_ok = F.when(F.col("prev_holiday") >= lo, F.col("prev_holiday"))
    next_ok = F.when(F.col("next_holiday") <= hi, F.col("next_holiday"))
    pick = (
        F.when(prev_ok.isNull(), next_ok)
        .when(next_ok.isNull(), prev_ok)
        .when(F.datediff(F.col("date"), prev_ok) <= F.datediff(next_ok, F.col("date")), prev_ok)
        .otherwise(next_ok)
    )
    return j.select(
        "store",
        "date",
        "holiday_window",
        F.datediff(F.col("date"), pick).alias("days_to_nearest_holiday"),
        pick.alias("nearest_holiday"),
    )


def holiday_features(nearest: DataFrame) -> DataFrame:
    """Holiday flags and proximity weight from :func:`nearest_holiday` rows."""
    return nearest.select(
        "store", "date", *holiday_columns(F.col("days_to_nearest_holiday"), F.col("holiday_window"))
    )


def holiday_effect(daily: DataFrame, holidays: DataFrame, max_offset: int = 3) -> DataFrame:
    """Store demand around holidays relative to the store's usual level for that weekday.

    For every distinct holiday ``h`` and offset ``k`` in ``[-max_offset, max_offset]``,
    the day ``h + k`` of each store that sold on it contributes the ratio of its
    total demand to the store's mean total on that weekday. One row per store and
    offset (``day_offset``): the number of such holiday days and their mean ratio. The holiday list
    times the offsets is a small generated table, joined to the store-day totals on
    the date.
    """
    totals = daily.groupBy("store", "date").agg(F.sum("qty").alias("total"))
    weekday_mean = totals.groupBy("store", F.weekday("date").alias("wd")).agg(F.avg("total").alias("wd_mean"))
    around = (
        holidays.select("holiday_date").where(F.col("holiday_date").isNotNull()).distinct()
        .select(F.explode(F.sequence(F.lit(-max_offset), F.lit(max_offset))).alias("day_offset"), "holiday_date")
        .select("day_offset", F.date_add("holiday_date", F.col("day_offset")).alias("date"))
    )
    rows = (
        around.join(totals, "date")
        .withColumn("wd", F.weekday("date"))
        .join(weekday_mean, ["store", "wd"])
        .select("store", "day_offset", F.try_divide("total", "wd_mean").alias("ratio"))
    )
    return rows.groupBy("store", "day_offset").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("ratio").alias("mean_ratio"),
    )
