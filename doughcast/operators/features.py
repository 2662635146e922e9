"""Model features: day-level features, the wide feature table, feature lists and encoding.

Day-level features (calendar, holiday proximity, promotion activity and
weather) are built once per ``(store, date)`` and joined to the product rows
once, instead of being recomputed per product row. Promotion flags and ages
are read from one per-day list/map, so the wide table needs no pivot shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doughcast.functions.calendar import calendar_columns
from doughcast.functions.parse import strip_ws
from doughcast.functions.tags import TAG_COLUMNS
from doughcast.operators.calendar import holiday_features, nearest_holiday
from doughcast.operators.products import DEFAULT_INTERACTIONS, Interaction, interaction_columns, product_tags
from doughcast.operators.promotions import DEFAULT_GROUPS, any_active, attach_promotions, promotion_age, valid_intervals
from doughcast.operators.weather import MEASURES

# Promotion whose closing-hour weight column is a feature when a store runs it.
CLOSING_PROMOTION = "closing_half"
CLOSING_WEIGHT_COLUMN = "event_closing_half_hour_weight"

# Features every store uses after the categorical head, before promotion columns.
BASE_NUMERIC = ["is_holiday", "is_holiday_window", "holiday_weight", "temp_max", "precip", "event_any"]
HEAD = ["product", "day", "month"]


def store_day_features(
    store_dates: DataFrame,
    bounds: DataFrame,
    stores: DataFrame,
    holidays: DataFrame,
    expanded: DataFrame,
    weather: DataFrame,
) -> DataFrame:
    """One row per input ``(store, date)``: calendar, holiday, promotion activity and weather.

    Every right side holds each key once, so every input key appears exactly once.
    """
    sd = store_dates.select("store", "date")
    near = nearest_holiday(sd, bounds, stores, holidays)
    hol = holiday_features(near)
    act = attach_promotions(sd, expanded)
    w = weather.select("store", "date", *MEASURES)
    return (
        sd.select("store", "date", *calendar_columns(F.col("date")))
        .join(near.select("store", "date", "days_to_nearest_holiday"), ["store", "date"], "left")
        .join(hol, ["store", "date"], "left")
        .join(act, ["store", "date"], "left")
        .join(w, ["store", "date"], "left")
    )


# Promotion name that would collide with the ``event_any`` activity column.
RESERVED_PROMOTION_NAME = "any"


def promotion_names(promotions: DataFrame) -> list[str]:
    """Distinct promotion names with a non-reversed interval, sorted (a small driver-side list).

    A promotion called ``any`` is rejected: its flag column would be
    ``event_any``, the column that says whether any promotion runs.
    """
    rows = valid_intervals(promotions).select("promo_name").distinct().collect()
    names = sorted(r["promo_name"] for r in rows)
    if RESERVED_PROMOTION_NAME in names:
        raise ValueError("a promotion may not be named 'any': event_any is the any-promotion flag")
    return names


def age_maps(expanded: DataFrame, promotions: DataFrame) -> DataFrame:
    """Per store and day: a map from each active promotion name to its age in days."""
    ages = promotion_age(expanded, promotions)
    return ages.groupBy("store", "date").agg(
        F.map_from_entries(F.collect_list(F.struct("promo_name", "days_since_start"))).alias("ages")
    )


def wide_promotion_columns(names: Sequence[str]) -> list[F.Column]:
    """``event_<name>`` flags and ``event_<name>_days_since_start`` ages from the per-day list and map."""
    cols = []
    for n in names:
        flag = F.coalesce(F.array_contains(F.col("active_names"), F.lit(n)).cast("int"), F.lit(0))
        age = F.coalesce(F.element_at(F.col("ages"), F.lit(n)), F.lit(0))
        cols.append(flag.alias(f"event_{n}"))
        cols.append(F.when(flag == 1, age).otherwise(F.lit(0)).cast("int").alias(f"event_{n}_days_since_start"))
    return cols


def build_feature_rows(
    keys: DataFrame,
    day_features: DataFrame,
    ages: DataFrame,
    names: Sequence[str],
    tags: DataFrame,
    groups: Mapping[str, Sequence[str]] = DEFAULT_GROUPS,
    rules: Sequence[Interaction] = DEFAULT_INTERACTIONS,
) -> DataFrame:
    """Join day-level features, ages and tags to ``(store, date, product)`` keys and derive the rest."""
    j = (
        keys.join(day_features, ["store", "date"], "left")
        .join(ages, ["store", "date"], "left")
        .join(tags, "product", "left")
    )
    extra = [c for c in keys.columns if c not in ("store", "date", "product")]
    return j.select(
        "store",
        "date",
        "product",
        *extra,
        "year",
        "month",
        "day_of_week",
        "day",
        "days_to_nearest_holiday",
        "is_holiday",
        "is_holiday_window",
        "holiday_weight",
        "temp_max",
        "precip",
        "event_any",
        *wide_promotion_columns(names),
        *[F.coalesce(F.col(t), F.lit(0)).alias(t) for t in TAG_COLUMNS],
        *interaction_columns(rules),
        *[any_active(m).alias(g) for g, m in groups.items()],
    )


def finalize_features(rows: DataFrame, keep_weights: bool = False) -> DataFrame:
    """Zero-fill promotion columns as integers; product and weekday become text.

    Every ``event_*`` and ``evt_*`` column becomes an integer with null as 0. A
    fractional hour weight is truncated toward zero (so it is 0) unless
    ``keep_weights`` is set, in which case weights stay fractional.
    """
    out = []
    for c in rows.columns:
        if c.startswith(("event_", "evt_")):
            v = F.coalesce(F.col(c), F.lit(0))
            if keep_weights and c.endswith("_hour_weight"):
                out.append(v.cast("double").alias(c))
            else:
                out.append(v.cast("int").alias(c))
        elif c == "product":
            out.append(F.col("product").cast("string").alias("product_text"))
        elif c == "day":
            out.append(F.col("day").cast("string").alias("day"))
        else:
            out.append(F.col(c))
    return rows.select(*out)


def feature_lists(stores: DataFrame, promotions: DataFrame) -> DataFrame:
    """Ordered model feature list of every store: one row per store, position and feature.

    First ``product``, ``day``, ``month``; then, in code-point order, the base
    numeric columns, ``event_<name>`` and its age for every promotion name the
    store runs (non-reversed), the closing-hour weight when the store runs the
    closing promotion, and for ``boosted`` stores the product tags, the
    interaction flags and the promotion groups.
    """
    boosted_extra = (
        list(TAG_COLUMNS)
        + [r.column for r in DEFAULT_INTERACTIONS if r.tag is not None]
        + list(DEFAULT_GROUPS)
    )
    promo = valid_intervals(promotions).select("store", "promo_name").distinct()
    promo_feats = promo.select(
        "store",
        F.explode(
            F.concat(
                F.array(
                    F.concat(F.lit("event_"), F.col("promo_name")),
                    F.concat(F.lit("event_"), F.col("promo_name"), F.lit("_days_since_start")),
                ),
                F.when(F.col("promo_name") == CLOSING_PROMOTION, F.array(F.lit(CLOSING_WEIGHT_COLUMN)))
                .otherwise(F.array().cast("array<string>")),
            )
        ).alias("feature"),
    )
    per_store_promo = promo_feats.groupBy("store").agg(F.collect_set("feature").alias("promo_feats"))
    s = stores.select("store", "model_type").join(per_store_promo, "store", "left")
    base = F.array(*[F.lit(c) for c in BASE_NUMERIC])
    extra = F.when(
        F.col("model_type") == "boosted", F.array(*[F.lit(c) for c in boosted_extra])
    ).otherwise(F.array().cast("array<string>"))
    sorted_part = F.array_sort(
        F.array_distinct(
            F.concat(base, F.coalesce(F.col("promo_feats"), F.array().cast("array<string>")), extra)
        )
    )
    full = F.concat(F.array(*[F.lit(c) for c in HEAD]), sorted_part)
    return s.select("store", F.posexplode(full).alias("pos", "feature")).select(
        "store", (F.col("pos") + 1).cast("int").alias("position"), "feature"
    )


def training_rows(
    daily_with_weather: DataFrame, stores: DataFrame, cutoff: str
) -> DataFrame:
    """Training targets before ``cutoff``: ``max(qty, 0)``, on log1p where the store asks.

    Poisson stores drop rows whose weather is missing; other stores keep them.
    """
    s = stores.select("store", "model_type", "log_target")
    j = daily_with_weather.where(F.col("date") < F.lit(cutoff).cast("date")).join(s, "store", "left")
    clipped = F.greatest(F.col("qty"), F.lit(0.0))
    target = F.when(F.col("log_target"), F.log1p(clipped)).otherwise(clipped)
    weather_ok = F.col("temp_max").isNotNull() & F.col("precip").isNotNull()
    keep = (F.col("model_type") != "poisson") | F.col("model_type").isNull() | weather_ok
    return j.where(keep).select("store", "date", "product", target.alias("target"))


def prediction_grid(products: DataFrame, base_date: str, horizon: int = 7) -> DataFrame:
    """Every product of a store crossed with each horizon day, the base date first.

    Generated per product row with ``sequence`` + ``explode``, so it is a
    narrow transformation, never a join.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    base = F.lit(base_date).cast("date")
    return products.select(
        "store",
        F.explode(F.sequence(base, F.date_add(base, horizon - 1))).alias("date"),
        "product",
    )


def vocabulary(values: DataFrame, value_col: str, slot_col: str) -> DataFrame:
    """Per store: each distinct trimmed value with its 0-based code-point rank and the vocabulary size."""
    v = values.select("store", strip_ws(F.col(value_col)).alias("value")).distinct()
    w = Window.partitionBy("store").orderBy("value")
    ws = Window.partitionBy("store")
    return v.select(
        "store",
        "value",
        (F.row_number().over(w) - 1).cast("int").alias(slot_col),
        F.count(F.lit(1)).over(ws).cast("int").alias(f"{slot_col}_size"),
    )


def encode_features(train: DataFrame, rows: DataFrame) -> DataFrame:
    """One-hot slot numbers for product and weekday, from each store's training vocabulary.

    Values are trimmed of Unicode white space when learning and when encoding.
    An unseen value gets a null slot, which stands for the all-zero one-hot
    vector. ``product_vocab`` is the one-hot width.
    """
    train_days = train.select("store", "product", F.date_format("date", "EEEE").alias("day"))
    pv = vocabulary(train_days, "product", "product_slot")
    dv = vocabulary(train_days, "day", "day_slot")
    sizes = pv.select("store", F.col("product_slot_size").alias("product_vocab")).distinct()
    r = rows.select("store", "date", "product").withColumn("p_key", strip_ws(F.col("product"))).withColumn(
        "d_key", F.date_format("date", "EEEE")
    )
    return (
        r.join(pv.select("store", F.col("value").alias("p_key"), "product_slot"), ["store", "p_key"], "left")
        .join(dv.select("store", F.col("value").alias("d_key"), "day_slot"), ["store", "d_key"], "left")
        .join(sizes, "store", "left")
        .select(
            "store",
            "date",
            "product",
            "product_slot",
            "day_slot",
            F.coalesce(F.col("product_vocab"), F.lit(0)).alias("product_vocab"),
        )
    )
