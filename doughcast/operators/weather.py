"""Weather: landed JSON payloads to daily rows, source planning and merging.

Payloads hold parallel daily arrays (dates, maximum temperature,
precipitation). They are parsed with ``from_json`` against a fixed schema and
exploded by position, all in the JVM.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DAILY_SCHEMA = (
    "struct<daily: struct<time: array<string>, temperature_2m_max: array<double>, "
    "precipitation_sum: array<double>>>"
)

MEASURES = ["temp_max", "precip"]


def flatten_weather(payloads: DataFrame) -> DataFrame:
    """One row per element of each payload's ``daily.time`` array.

    Repeated landings of a payload count once. Bodies without ``daily.time``
    (empty objects, error bodies, non-JSON) give no rows. Measures are taken
    at the same position, null where the element is null, the array is shorter
    or the key is missing. A time text that is not a ``yyyy-MM-dd`` date gives a
    row with a null date.
    """
    parsed = payloads.dropDuplicates(["payload_id"]).select(
        "payload_id", "store", "source", "fetched_at",
        F.from_json("payload", DAILY_SCHEMA).alias("j"),
    )
    exploded = parsed.select(
        "payload_id", "store", "source", "fetched_at",
        F.col("j.daily.temperature_2m_max").alias("t_arr"),
        F.col("j.daily.precipitation_sum").alias("p_arr"),
        F.posexplode(F.col("j.daily.time")).alias("pos", "time_text"),
    )
    return exploded.select(
        "payload_id",
        F.col("pos").cast("int").alias("pos"),
        "store",
        "source",
        "fetched_at",
        F.try_to_date(F.col("time_text"), "yyyy-MM-dd").alias("date"),
        F.get(F.col("t_arr"), F.col("pos")).alias("temp_max"),
        F.get(F.col("p_arr"), F.col("pos")).alias("precip"),
    )


def union_weather(flat: DataFrame) -> DataFrame:
    """One weather row per store and date; a whole archive row beats any forecast.

    Candidates are the archive rows when the date has any, else the forecast
    rows. The winner is the latest ``fetched_at``, then the larger
    ``payload_id``, then the smaller array position, and it is taken whole,
    nulls included. ``max_by`` aggregates partially before the shuffle.
    """
    rank = F.struct(
        (F.col("source") == "archive").alias("is_archive"),
        F.col("fetched_at"),
        F.col("payload_id"),
        (-F.col("pos")).alias("neg_pos"),
    )
    row = F.struct("source", "payload_id", "temp_max", "precip")
    best = (
        flat.where(F.col("date").isNotNull())
        .groupBy("store", "date")
        .agg(F.max_by(row, rank).alias("w"))
    )
    return best.select("store", "date", "w.source", "w.payload_id", "w.temp_max", "w.precip")


def weather_as_known(flat: DataFrame) -> DataFrame:
    """Every row that :func:`union_weather` would have chosen at some moment, and for how long.

    A row holds from ``known_from``, when its payload was fetched, until ``known_until``, when a better one
    was; null if none was yet. At any moment, at most one row of a store and date is in force.
    """
    best = F.struct(
        (F.col("source") == "archive").alias("is_archive"), "fetched_at", "payload_id", (-F.col("pos")).alias("neg_pos"),
        "source", "temp_max", "precip",
    )
    day = Window.partitionBy("store", "date")
    # The frame ends with all payloads of the same moment, so a row replaced at once never appears.
    held = flat.where(F.col("date").isNotNull()).select("store", "date", F.max(best).over(day.orderBy("fetched_at")).alias("w")).distinct()
    return held.select(
        "store", "date", "w.payload_id", "w.source", F.col("w.fetched_at").alias("known_from"),
        F.lead("w.fetched_at").over(day.orderBy("w.fetched_at")).alias("known_until"), "w.temp_max", "w.precip",
    )


def attach_as_known(rows: DataFrame, known: DataFrame, moment: F.Column) -> DataFrame:
    """``rows`` of (store, date, ...) with the weather of their date as it was known at ``moment``."""
    then = rows.withColumn("_moment", moment)
    known = known.select(F.col("store").alias("_store"), F.col("date").alias("_date"), "known_from", "known_until", *MEASURES)
    in_force = (F.col("known_from") <= F.col("_moment")) & (F.col("known_until").isNull() | (F.col("_moment") < F.col("known_until")))
    joined = then.join(known, (F.col("store") == F.col("_store")) & (F.col("date") == F.col("_date")) & in_force, "left")
    return joined.select(*rows.columns, *MEASURES)


def fill_weather_within_day(flat: DataFrame) -> DataFrame:
    """Per store and date, the maximum non-null value of each measure over all landed rows."""
    return (
        flat.where(F.col("date").isNotNull())
        .groupBy("store", "date")
        .agg(
            F.max("temp_max").alias("temp_max"),
            F.max("precip").alias("precip"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


def plan_weather_ranges(bounds: DataFrame, base_date: str, horizon: int, as_of: str | None = None) -> DataFrame:
    """Split each store's needed range between the observed archive and the forecast source.

    The range runs from the store's first sale date to the last horizon day.
    ``cut = min(end, as_of - 2 days)``: the archive covers ``[start, cut]`` and
    the forecast ``[max(start, cut + 1), end]``. Empty ranges give no row.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    base = F.lit(base_date).cast("date")
    asof = F.lit(as_of or base_date).cast("date")
    end = F.date_add(base, horizon - 1)
    cut = F.least(end, F.date_sub(asof, 2))
    start = F.col("first_date")
    ranges = bounds.select(
        "store",
        F.inline(
            F.array(
                F.struct(F.lit("archive").alias("source"), start.alias("range_start"), cut.alias("range_end")),
                F.struct(
                    F.lit("forecast").alias("source"),
                    F.greatest(start, F.date_add(cut, 1)).alias("range_start"),
                    end.alias("range_end"),
                ),
            )
        ),
    )
    return ranges.where(F.col("range_start") <= F.col("range_end"))


def weather_refetch_ranges(bounds: DataFrame, flat: DataFrame, stores: DataFrame) -> DataFrame:
    """Unbroken runs of days between a store's first and last sale that lack observed weather.

    A day is covered by one archive row that has both measures; forecasts never
    cover a day. Coordinates are null for stores that the catalogue lacks.
    """
    needed = bounds.select("store", F.explode(F.sequence("first_date", "last_date")).alias("date"))
    complete = (F.col("source") == "archive") & F.col("temp_max").isNotNull() & F.col("precip").isNotNull()
    missing = needed.join(flat.where(complete).select("store", "date"), ["store", "date"], "left_anti")
    # Within a run, the date and its rank grow alike. A store has one row a day at most.
    rank = F.row_number().over(Window.partitionBy("store").orderBy("date"))
    runs = missing.withColumn("run", F.date_sub("date", rank)).groupBy("store", "run").agg(
        F.min("date").alias("range_start"), F.max("date").alias("range_end"), F.count(F.lit(1)).alias("days")
    )
    return runs.join(stores.select("store", "lat", "lon"), "store", "left").drop("run")


def merge_prefer_right(left: DataFrame, right: DataFrame, on: list[str], how: str = "left") -> DataFrame:
    """Equi-join where, on shared non-key columns, the right value wins unless it is null.

    ``right`` must hold each key once, so a left join never changes the row
    count. Columns only one side carries are passed through.
    """
    shared = [c for c in right.columns if c in left.columns and c not in on]
    l = left.alias("l")
    r = right.alias("r")
    j = l.join(r, on, how)
    cols = [F.col(k) for k in on]
    for c in left.columns:
        if c in on:
            continue
        if c in shared:
            cols.append(F.coalesce(F.col(f"r.{c}"), F.col(f"l.{c}")).alias(c))
        else:
            cols.append(F.col(f"l.{c}"))
    cols += [F.col(f"r.{c}") for c in right.columns if c not in on and c not in shared]
    return j.select(*cols)


def attach_weather(left: DataFrame, weather: DataFrame) -> DataFrame:
    """Left-join one weather row per store and date; both measures always exist (null when unknown)."""
    w = weather.select("store", "date", *MEASURES)
    base = left
    for m in MEASURES:
        if m not in base.columns:
            base = base.withColumn(m, F.lit(None).cast("double"))
    return merge_prefer_right(base, w, ["store", "date"])
