"""Point-of-sale operators: cleaning, quarantine, daily sums, catalogues and filters.

Every operator takes and returns a DataFrame and adds no action of its own,
so Catalyst sees the whole plan: filters reach the Parquet scan and only the
columns a job needs are read.

Repeated export lines (the same ``line_id`` landed twice) are exact copies.
They are removed by a shuffle on ``line_id`` (even whatever the key skew);
aggregations per key then combine partially before their own shuffle, so a
hot store, day or product never concentrates raw lines in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from doughcast.functions.parse import empty_as_null, parse_qty, parse_sale_date, strip_ws, valid_product
from doughcast.operators.ranking import ranked

KEY = ["store", "date", "product"]

# Sentinel product name that means "all products" in a product filter.
ALL_PRODUCTS = "(전체)"


def parsed_lines(pos_lines: DataFrame) -> DataFrame:
    """Raw lines with typed date, quantity and product, before any row is dropped.

    White space is stripped once in its own projection. The typed values are
    produced by a one-element ``inline`` generator: a filter on them can then
    be neither inlined into a second copy of the parsing expressions nor
    pushed below a preceding exchange, so every line is parsed exactly once,
    in parallel.
    """
    stripped = pos_lines.select(
        "line_id", "store", "sale_date", "product_name", "product_code", "qty", "exported_at",
        strip_ws(F.col("sale_date")).alias("_sd"),
        strip_ws(F.col("qty")).alias("_sq"),
    )
    typed = F.inline(F.array(F.struct(
        parse_sale_date(F.col("_sd"), stripped=True).alias("date"),
        parse_qty(F.col("_sq"), stripped=True).alias("qty_value"),
    )))
    return stripped.select(
        "line_id", "store", "sale_date", "product_name", "product_code", "qty", "exported_at", typed
    ).select(
        "line_id",
        "store",
        "date",
        F.col("product_name").alias("product"),
        empty_as_null(F.col("product_code")).alias("product_code"),
        F.col("qty_value").alias("qty"),
        "sale_date",
        "product_name",
        F.col("qty").alias("qty_text"),
        "exported_at",
    )


def clean_lines(pos_lines: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Typed sales lines that pass every check; repeated copies are NOT removed here.

    Use this as the input of aggregations that remove copies in their own
    shuffle; use :func:`clean_sales` when one row per ``line_id`` is needed.
    ``carry`` names raw columns to keep alongside (such as ``exported_at``).
    """
    p = parsed_lines(pos_lines)
    return p.where(
        F.col("date").isNotNull() & valid_product(F.col("product")) & F.col("qty").isNotNull()
    ).select("line_id", "store", "date", "product", "product_code", "qty", *carry)


def without_copies(lines: DataFrame) -> DataFrame:
    """``lines`` without repeated copies, which are equal in every column.

    Few lines have copies, so looking for them before the shuffle would only fill the memory of the tasks that
    read. Afterwards, each task holds one partition of even size.
    """
    return lines.repartition("line_id").distinct()


def clean_sales(pos_lines: DataFrame) -> DataFrame:
    """One typed row per distinct ``line_id`` that passes the date, product and quantity checks.

    Zeros and refunds stay; names are kept exactly as typed.
    """
    return without_copies(clean_lines(pos_lines))


def sales_rejects(pos_lines: DataFrame) -> DataFrame:
    """Quarantine: every distinct line that cleaning drops, with the first failing check.

    ``reason`` is ``bad_date``, ``no_product`` or ``bad_qty``, checked in that
    order. Together with :func:`clean_sales` this covers every ``line_id``.
    """
    p = parsed_lines(pos_lines)
    reason = (
        F.when(F.col("date").isNull(), F.lit("bad_date"))
        .when(~valid_product(F.col("product")), F.lit("no_product"))
        .when(F.col("qty").isNull(), F.lit("bad_qty"))
    )
    return (
        p.withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
        .select("line_id", "store", "sale_date", "product_name", F.col("qty_text").alias("qty"), "reason")
        .distinct()
    )


def daily_demand(clean: DataFrame) -> DataFrame:
    """Daily units per store, date and product: the sum of every clean line, refunds included.

    ``clean`` is :func:`clean_lines` (copies may be present). Copies are
    removed first with a shuffle on ``line_id``, which spreads evenly
    whatever the keys look like; the per-key sum then aggregates partially
    on the map side, so even a key holding a large share of all lines sends
    one partial row per task through the second, small shuffle. Days
    without a line get no row; nothing is filled with zero.
    """
    return (
        without_copies(clean.select("line_id", *KEY, "qty"))
        .groupBy(*KEY)
        .agg(F.sum("qty").alias("qty"), F.count(F.lit(1)).alias("lines"))
    )


def first_line_per_key(clean: DataFrame) -> DataFrame:
    """Keep the earliest exported line (smallest ``line_id``) per store, date and product.

    Later lines of the key are ignored, not summed. ``min_by`` aggregates
    partially before the shuffle, and copies of a line are identical, so
    they need no separate removal.
    """
    return clean.groupBy(*KEY).agg(
        F.min("line_id").alias("line_id"),
        F.min_by("qty", "line_id").alias("actual_qty"),
    )


def store_product_positions(pairs: DataFrame) -> DataFrame:
    """Rank each store's distinct product names in code-point order, 1-based."""
    w = Window.partitionBy("store").orderBy("product")
    return pairs.distinct().withColumn("position", F.row_number().over(w).cast("int"))


def product_catalog(pos_lines: DataFrame) -> DataFrame:
    """Distinct non-empty product names per store from raw lines, with their sorted position."""
    pairs = pos_lines.where(valid_product(F.col("product_name"))).select(
        "store", F.col("product_name").alias("product")
    )
    return store_product_positions(pairs)


def forecast_products(clean: DataFrame) -> DataFrame:
    """Distinct products with at least one clean line per store, with their sorted position."""
    return store_product_positions(clean.select("store", "product"))


def history_bounds(clean: DataFrame) -> DataFrame:
    """First and last clean sale date per store and the number of distinct sale days."""
    return clean.groupBy("store").agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_distinct("date").alias("days"),
    )


def filter_period(df: DataFrame, start_date: str, end_date: str, date_col: str = "date") -> DataFrame:
    """Keep rows whose date lies in ``[start_date, end_date]``, both ends included."""
    return df.where(F.col(date_col).between(F.lit(start_date).cast("date"), F.lit(end_date).cast("date")))


def filter_product(df: DataFrame, product: str | None, product_col: str = "product") -> DataFrame:
    """Keep rows of one product by exact name; ``None`` or the all-products sentinel keeps all."""
    if product is None or product == ALL_PRODUCTS:
        return df
    return df.where(F.col(product_col) == F.lit(product))


def trailing_baseline(daily: DataFrame, start_date: str, days_prior: int = 7) -> DataFrame:
    """Naive forecast: mean daily quantity per store and product over the look-back window.

    The look-back is ``start_date - days_prior`` to ``start_date - 1``. The mean
    is over the days that have a row, rounded half to even. Products without a
    row in the look-back are absent; callers treat them as 0.
    """
    start = F.lit(start_date).cast("date")
    window_rows = daily.where(
        (F.col("date") >= F.date_sub(start, days_prior)) & (F.col("date") < start)
    )
    return window_rows.groupBy("store", "product").agg(
        F.bround(F.avg("qty"), 0).alias("baseline_qty"),
        F.count(F.lit(1)).cast("int").alias("days_with_sales"),
    )


def trailing_baselines(daily: DataFrame, start_dates: Sequence[str], days_prior: int = 7) -> DataFrame:
    """:func:`trailing_baseline` for several start dates at once, with each one's ``base_date``."""
    base = F.explode(F.array(*[F.lit(d).cast("date") for d in start_dates]))
    rows = daily.withColumn("base_date", base)
    rows = rows.where((F.col("date") >= F.date_sub("base_date", days_prior)) & (F.col("date") < F.col("base_date")))
    return rows.groupBy("store", "product", "base_date").agg(F.bround(F.avg("qty"), 0).alias("baseline_qty"))


def order_output(daily: DataFrame) -> DataFrame:
    """Daily demand rows numbered per store by date, then product in code-point order."""
    numbered = ranked(daily.select("store", "date", "product", "qty"), ["store"], ["date", "product"], "rn")
    return numbered.withColumn("rn", F.col("rn") + 1).orderBy("store", "rn")
