"""Product tags and promotion-by-product interaction features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doughcast.functions.tags import TAG_COLUMNS, TAG_PATTERNS, tag_columns
from doughcast.operators.promotions import any_active


@dataclass(frozen=True)
class Interaction:
    """``column = [any of promotions active] x multiplier``.

    ``tag`` names a product tag column; when it is None the flag is
    multiplied by ``weight`` instead (a constant such as a closing-hour share).
    """

    column: str
    promotions: tuple[str, ...]
    tag: str | None = None
    weight: float | None = None


# Default interaction rules.
DEFAULT_INTERACTIONS: tuple[Interaction, ...] = (
    Interaction("evt_closing_x_donut", ("closing_half",), tag="is_donut"),
    Interaction("evt_free_glazed_x_glazed", ("free_glazed_day",), tag="is_glazed"),
    Interaction("evt_drink_x_beverage", ("drink_2000", "rainy_day_latte"), tag="is_beverage"),
    Interaction("event_closing_half_hour_weight", ("closing_half",), weight=0.35),
)


def product_tags(products: DataFrame) -> DataFrame:
    """Tag flags for each distinct product name (``products`` has a ``product`` column)."""
    return products.select("product").distinct().select("product", *tag_columns(F.col("product")))


def product_tag_rows(products: DataFrame) -> DataFrame:
    """One row per distinct product and each of its pattern tags (``donut``, ``beverage``, ...)."""
    tags = product_tags(products)
    names = [t for t in TAG_PATTERNS]
    pairs = F.array(*[F.when(F.col(t) == 1, F.lit(t[len("is_"):])) for t in names])
    return tags.select("product", F.explode(F.array_compact(pairs)).alias("tag"))


def interaction_columns(rules: Sequence[Interaction]) -> list[F.Column]:
    """Columns for the rules over rows carrying ``active_names`` and the tag columns."""
    out = []
    for r in rules:
        flag = any_active(r.promotions)
        if r.tag is not None:
            out.append((flag * F.col(r.tag)).cast("int").alias(r.column))
        else:
            out.append((flag.cast("double") * F.lit(float(r.weight))).alias(r.column))
    return out


def promotion_interactions(
    keys: DataFrame,
    activity: DataFrame,
    tags: DataFrame,
    rules: Sequence[Interaction] = DEFAULT_INTERACTIONS,
) -> DataFrame:
    """Interaction features per store, date and product.

    ``keys`` holds ``(store, date, product)``; ``activity`` is
    :func:`~doughcast.operators.promotions.attach_promotions` output (one row per
    store and date) and ``tags`` is :func:`product_tags` output (one row per
    product). Both joins are on keys the right side holds once, so the row
    count of ``keys`` never changes.
    """
    j = (
        keys.select("store", "date", "product")
        .join(activity.select("store", "date", "active_names"), ["store", "date"], "left")
        .join(tags, "product", "left")
    )
    return j.select("store", "date", "product", *interaction_columns(rules))


def store_interactions(keys: DataFrame, rules: DataFrame, expanded: DataFrame, tags: DataFrame) -> DataFrame:
    """Each store's own promotion-by-product features: one row per key and feature that is not 0.

    ``rules`` has (rule_id, store, feature, promo_names, tag, weight); of several
    rules for a feature, the one with the largest ``rule_id`` holds. ``expanded``
    has one row per store, promotion name and active day. A rule without a tag
    applies to all products, one with an unknown tag to none.
    """
    latest = rules.groupBy("store", "feature").agg(
        F.max_by(F.struct("promo_names", "tag", "weight"), "rule_id").alias("rule")
    )
    named = latest.select("store", "feature", "rule.tag", "rule.weight", F.explode("rule.promo_names").alias("promo_name"))
    active = named.join(expanded, ["store", "promo_name"]).select("store", "date", "feature", "tag", "weight").distinct()
    by_day = active.groupBy("store", "date").agg(F.collect_list(F.struct("feature", "tag", "weight")).alias("rules"))
    rows = keys.select("store", "date", "product").join(by_day, ["store", "date"]).join(tags, "product")
    rows = rows.select("store", "date", "product", *TAG_COLUMNS, F.inline("rules"))
    factor = F.when(F.col("tag").isNull(), 1)
    for tag in TAG_COLUMNS:
        factor = factor.when(F.col("tag") == tag, F.col(tag))
    value = (factor.otherwise(0) * F.col("weight")).alias("value")
    return rows.select("store", "date", "product", "feature", value).where("value != 0")
