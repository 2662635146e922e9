"""In-store promotions: interval expansion, daily activity, age and groups.

Promotion intervals are clipped to the dates a job needs *before* they are
expanded, so an open-ended promotion (ending 2099-12-31) never produces tens
of thousands of unused day rows. Reversed intervals (end before start) cover
no day and are dropped before ``sequence``, which would otherwise count down.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default promotion groups: output column -> member promotion names.
DEFAULT_GROUPS: dict[str, tuple[str, ...]] = {
    "evt_gwp_any": ("tumbler_gwp_20k", "blanket_gwp_50k", "delivery_brew_gwp"),
    "evt_lucky_any": ("lucky_bag_random", "lucky_bag_choice"),
    "evt_opening_any": ("grand_opening_ring", "opening_free_cup"),
    "evt_none_any": (),
}


def valid_intervals(promotions: DataFrame) -> DataFrame:
    """Distinct promotion rows (repeated loads removed) whose interval is not reversed."""
    return (
        promotions.dropDuplicates(["promo_id"])
        .where(F.col("start_date") <= F.col("end_date"))
    )


def expand_promotions(promotions: DataFrame, from_date: str, to_date: str) -> DataFrame:
    """One row per store, promotion name and active day within ``[from_date, to_date]``.

    Overlapping or repeated intervals of a name never multiply days.
    ``promo_type`` is the smallest non-null type of the covering intervals, or
    the empty string when all are null.
    """
    lo = F.lit(from_date).cast("date")
    hi = F.lit(to_date).cast("date")
    clipped = (
        valid_intervals(promotions)
        .select(
            "store",
            "promo_name",
            "promo_type",
            F.greatest(F.col("start_date"), lo).alias("s"),
            F.least(F.col("end_date"), hi).alias("e"),
        )
        .where(F.col("s") <= F.col("e"))
    )
    days = clipped.select(
        "store", "promo_name", "promo_type", F.explode(F.sequence("s", "e")).alias("date")
    )
    return days.groupBy("store", "promo_name", "date").agg(
        F.coalesce(F.min("promo_type"), F.lit("")).alias("promo_type")
    )


def expand_promotions_within(promotions: DataFrame, ranges: DataFrame) -> DataFrame:
    """Like :func:`expand_promotions`, clipped per store to ``[lo, hi]`` from ``ranges``.

    ``ranges`` holds one row per store (``store, lo, hi``), typically the
    store's history bounds extended to the forecast horizon, so each store
    expands only the days its jobs can use.
    """
    clipped = (
        valid_intervals(promotions)
        .join(ranges.select("store", "lo", "hi"), "store")
        .select(
            "store",
            "promo_name",
            "promo_type",
            F.greatest(F.col("start_date"), F.col("lo")).alias("s"),
            F.least(F.col("end_date"), F.col("hi")).alias("e"),
        )
        .where(F.col("s") <= F.col("e"))
    )
    days = clipped.select(
        "store", "promo_name", "promo_type", F.explode(F.sequence("s", "e")).alias("date")
    )
    return days.groupBy("store", "promo_name", "date").agg(
        F.coalesce(F.min("promo_type"), F.lit("")).alias("promo_type")
    )


def first_start(promotions: DataFrame) -> DataFrame:
    """Earliest start of each store's promotion name over its non-reversed intervals, before clipping."""
    return valid_intervals(promotions).groupBy("store", "promo_name").agg(
        F.min("start_date").alias("first_start")
    )


def promotion_age(expanded: DataFrame, promotions: DataFrame) -> DataFrame:
    """Days since the promotion name first started, for each active day (0 on its first day)."""
    return expanded.join(first_start(promotions), ["store", "promo_name"]).select(
        "store",
        "promo_name",
        "date",
        F.datediff(F.col("date"), F.col("first_start")).alias("days_since_start"),
    )


def daily_activity(expanded: DataFrame) -> DataFrame:
    """Per store and day with any promotion: the sorted list of distinct active names."""
    return expanded.groupBy("store", "date").agg(
        F.array_sort(F.collect_set("promo_name")).alias("active_names")
    )


def attach_promotions(store_dates: DataFrame, expanded: DataFrame) -> DataFrame:
    """Promotion activity for every store and date: ``event_any``, count and active names.

    A left join on ``(store, date)`` of one pre-aggregated row per active day,
    so overlapping promotions never multiply rows. Days without promotions get
    an empty list and zeros.
    """
    act = daily_activity(expanded)
    names = F.coalesce(F.col("active_names"), F.array().cast("array<string>"))
    return store_dates.select("store", "date").join(act, ["store", "date"], "left").select(
        "store",
        "date",
        (F.size(names) > 0).cast("int").alias("event_any"),
        F.size(names).cast("int").alias("active_count"),
        names.alias("active_names"),
    )


def active_flag(name: str, names_col: str = "active_names") -> F.Column:
    """1 when ``name`` is in the row's active-name list, else 0."""
    return F.coalesce(F.array_contains(F.col(names_col), F.lit(name)).cast("int"), F.lit(0))


def any_active(members: Sequence[str], names_col: str = "active_names") -> F.Column:
    """1 when any member name is active; an empty group is always 0."""
    if not members:
        return F.lit(0)
    return F.coalesce(
        F.arrays_overlap(F.col(names_col), F.array(*[F.lit(m) for m in members])).cast("int"),
        F.lit(0),
    )


def promotion_groups(activity: DataFrame, groups: Mapping[str, Sequence[str]] = DEFAULT_GROUPS) -> DataFrame:
    """1 per group column when any of its member promotions is active that day."""
    return activity.select(
        "store", "date", *[any_active(members).alias(col) for col, members in groups.items()]
    )


def pivot_promotions(expanded: DataFrame) -> DataFrame:
    """Wide form: one 0/1 ``event_<name>`` column per promotion name and ``event_any``.

    One row per store and day with at least one active promotion. The set of
    names is discovered by the pivot itself (distinct names, not rows, reach
    the driver), so the output schema follows the promotions that exist.
    """
    wide = (
        expanded.withColumn("col", F.concat(F.lit("event_"), F.col("promo_name")))
        .groupBy("store", "date")
        .pivot("col")
        .agg(F.max(F.lit(1)))
    )
    flag_cols = sorted(c for c in wide.columns if c not in ("store", "date"))
    if "event_any" in flag_cols:
        raise ValueError("a promotion may not be named 'any': event_any is the any-promotion flag")
    return wide.select(
        "store",
        "date",
        *[F.coalesce(F.col(c), F.lit(0)).cast("int").alias(c) for c in flag_cols],
        F.lit(1).alias("event_any"),
    )


def promotion_lift(
    daily: DataFrame, expanded: DataFrame, weeks_before: int = 4, by: Sequence[str] = ()
) -> DataFrame:
    """Store demand on a promotion's active days against the same weekdays in the weeks before.

    Demand is summed per store and day, and per any extra ``by`` columns of
    ``daily`` (such as a product tag). The references of an active day ``d`` are the
    days ``d - 7k``, ``k = 1..weeks_before``, that have demand and on which the
    promotion does not run. Only active days with a reference are compared:
    ``mean_active`` is their mean total, ``mean_before`` the mean of their references'
    means, and ``lift = mean_active / mean_before - 1`` (null without references or
    where ``mean_before`` is 0). ``active_days`` counts all active days with demand.
    """
    keys = ["store", *by]
    totals = daily.groupBy(*keys, "date").agg(F.sum("qty").alias("total"))
    running = expanded.select("store", "promo_name", "date")
    active = running.join(totals, ["store", "date"])
    weeks = F.explode(F.sequence(F.lit(1), F.lit(weeks_before)))
    earlier = active.withColumn("k", weeks).withColumn("ref_date", F.date_sub("date", F.col("k") * 7))
    apart = earlier.join(running.withColumnRenamed("date", "ref_date"), ["store", "promo_name", "ref_date"], "left_anti")
    references = totals.select(*keys, F.col("date").alias("ref_date"), F.col("total").alias("ref_total"))
    days = apart.join(references, [*keys, "ref_date"]).groupBy(*keys, "promo_name", "date", "total").agg(
        F.count("*").alias("references"), F.avg("ref_total").alias("before")
    )
    compared = days.groupBy(*keys, "promo_name").agg(
        F.avg("total").alias("mean_active"), F.sum("references").alias("reference_days"), F.avg("before").alias("mean_before")
    )
    every = active.groupBy(*keys, "promo_name").agg(F.count("*").alias("active_days"))
    return every.join(compared, [*keys, "promo_name"], "left").select(
        "store",
        "promo_name",
        *by,
        "active_days",
        "mean_active",
        F.coalesce("reference_days", F.lit(0)).alias("reference_days"),
        "mean_before",
        (F.try_divide("mean_active", "mean_before") - 1.0).alias("lift"),
    )
