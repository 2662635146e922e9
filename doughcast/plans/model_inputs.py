"""What the demand models learn from: feature rows, past sales, each store's own promotion rules, and targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doughcast.functions.tags import TAG_COLUMNS
from doughcast.modeling.boosting import POISSON, SQUARED
from doughcast.operators import features, products, promotions
from doughcast.operators.history import past_sales
from doughcast.operators.products import DEFAULT_INTERACTIONS
from doughcast.operators.promotions import DEFAULT_GROUPS
from doughcast.plans.feature_jobs import feature_rows, key_bounds
from doughcast.sources.tables import Tables

KEY = ["store", "date", "product"]
PAST, RULE = "past_", "rule_"
# Inputs that stores with Poisson loss do without.
TAGGED = {*TAG_COLUMNS, *(r.column for r in DEFAULT_INTERACTIONS if r.tag is not None), *DEFAULT_GROUPS}


def model_rows(rows: DataFrame) -> DataFrame:
    """Wide feature rows ready for a model: integer promotion columns, ``product`` kept as the key."""
    return features.finalize_features(rows).withColumnRenamed("product_text", "product")


def input_names(rows: DataFrame) -> list[str]:
    """The numeric model inputs among the columns of ``rows``, in order."""
    chosen = {"month", *features.BASE_NUMERIC, *TAGGED}
    return sorted(c for c in rows.columns if c in chosen or c.startswith(("event_", PAST, RULE)))


def with_past_sales(rows: DataFrame, sold: DataFrame) -> DataFrame:
    """Add what each product sold at least seven days before, from the daily demand ``sold``."""
    past = past_sales(sold, rows.join(sold.select(*KEY), KEY, "left_anti").select(*KEY).distinct())
    return rows.join(past.select(*KEY, *[F.col(c).alias(PAST + c) for c in past.columns if c not in KEY]), KEY, "left")


def with_store_rules(t: Tables, rows: DataFrame) -> DataFrame:
    """Add ``rule_1``, ``rule_2``, ...: the values of each store's own features, in the order of their names.

    A store has a handful of rules, so there are no more columns than one store needs, however many stores there are.
    """
    keys = rows.select(*KEY).distinct()
    ranges = key_bounds(keys).select("store", F.col("first_date").alias("lo"), F.col("last_date").alias("hi"))
    expanded = promotions.expand_promotions_within(t.promotions, ranges)
    values = products.store_interactions(keys, t.interaction_rules, expanded, products.product_tags(keys))
    listed = t.interaction_rules.groupBy("store").agg(F.array_sort(F.collect_set("feature")).alias("listed"))
    most = listed.agg(F.max(F.size("listed"))).first()[0] or 0
    if not most:
        return rows
    numbered = values.join(listed, "store").withColumn("number", F.array_position("listed", F.col("feature")))
    found = numbered.groupBy(*KEY).agg(F.map_from_entries(F.collect_list(F.struct("number", "value"))).alias("rules"))
    columns = {f"{RULE}{i}": F.coalesce(F.try_element_at("rules", F.lit(i).cast("long")), F.lit(0.0)) for i in range(1, most + 1)}
    return rows.join(found, KEY, "left").withColumns(columns).drop("rules")


def inputs(t: Tables, keys: DataFrame, weather_rows: DataFrame, sold: DataFrame | None = None) -> DataFrame:
    """Model inputs for keys of (store, date, product, ...); with ``sold``, also past sales and store rules."""
    rows = model_rows(feature_rows(t, keys, weather_rows))
    return rows if sold is None else with_store_rules(t, with_past_sales(rows, sold))


def with_models(t: Tables, rows: DataFrame) -> DataFrame:
    """Add each store's ``model``, ``loss``, ``log_target`` and ``target``, the units sold and never below zero.

    Stores with Poisson loss don't use product tags.
    """
    stores = t.stores.select("store", "model_type", "log_target")
    joined = rows.join(stores, "store").withColumn("loss", loss_of(F.col("model_type")))
    plain = {c: F.when(F.col("loss") != POISSON, F.col(c)) for c in rows.columns if c in TAGGED}
    return with_target(joined.withColumns({**plain, "model": F.col("store")}))


def learnable(rows: DataFrame) -> DataFrame:
    """Rows to learn from: stores with Poisson loss skip those without weather."""
    return rows.where((F.col("loss") != POISSON) | (F.col("temp_max").isNotNull() & F.col("precip").isNotNull()))


def targets(t: Tables, rows: DataFrame) -> DataFrame:
    """The rows of :func:`with_models` that are :func:`learnable`."""
    return learnable(with_models(t, rows))


def loss_of(model_type: F.Column) -> F.Column:
    unknown = F.raise_error(F.concat(F.lit("unknown model type: "), model_type))
    return F.when(model_type == "poisson", POISSON).when(model_type == "boosted", SQUARED).otherwise(unknown)


def with_target(rows: DataFrame) -> DataFrame:
    """Add ``target`` from ``qty``, on log1p where ``log_target`` is set."""
    sold = F.greatest("qty", F.lit(0.0))
    return rows.withColumn("target", F.when(F.col("log_target"), F.log1p(sold)).otherwise(sold))
