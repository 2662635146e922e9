"""Forecast validation: match stored forecasts with actual sales and score them.

Actual rows are the first clean line per store, date and product (later
lines of a key are ignored, as the validation report has always done).
Each actual row takes the order quantity of the latest forecast run for its
key; forecasts without an actual row are dropped. All scores are built from
grouped sums (partial aggregation before every shuffle); R² uses explicit SSE
and SST, never a correlation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doughcast.functions.metrics import error_columns, floored_r2, r2_display
from doughcast.operators.sales import KEY, filter_period, filter_product, first_line_per_key, trailing_baseline


def latest_forecast(forecasts: DataFrame) -> DataFrame:
    """One stored forecast per store, day and product: the most recent run wins.

    Order of preference: latest ``base_date``, then latest ``run_at``, then the
    largest ``forecast_id``. Copies of a ``forecast_id`` are identical, so they
    need no separate removal. The winner is kept even if its quantities are null.
    """
    rank = F.struct("base_date", "run_at", "forecast_id")
    row = F.struct("base_date", "forecast_id", "predicted_qty", "order_qty")
    best = forecasts.groupBy(
        "store", F.col("forecast_date").alias("date"), F.col("product_name").alias("product")
    ).agg(F.max_by(row, rank).alias("f"))
    return best.select(
        "store", "date", "product", "f.base_date", "f.forecast_id", "f.predicted_qty", "f.order_qty"
    )


def actual_rows(clean: DataFrame, start_date: str, end_date: str, product: str | None = None) -> DataFrame:
    """First clean line per key within the period (optionally one product)."""
    rows = filter_product(filter_period(clean, start_date, end_date), product)
    return first_line_per_key(rows)


def join_actuals_forecast(actuals: DataFrame, latest: DataFrame, start_date: str, end_date: str) -> DataFrame:
    """Left join of actual rows to the latest forecast; row count equals the actual side's.

    The forecast side is narrowed to the same period first, which changes no
    result (only keys in the period can match) and keeps the join small.
    """
    right = filter_period(latest, start_date, end_date).select(
        *KEY, "predicted_qty", "order_qty", "base_date"
    )
    return actuals.select(*KEY, "actual_qty").join(right, KEY, "left")


def forecast_errors(matched: DataFrame) -> DataFrame:
    """Error, absolute, squared, relative and symmetric percentage error per matched row."""
    return matched.select(
        *KEY, "actual_qty", "order_qty", *error_columns(F.col("order_qty"), F.col("actual_qty"))
    )


def attach_baseline(rows: DataFrame, baseline: DataFrame) -> DataFrame:
    """Give every row its store and product's baseline, or 0 without look-back history.

    ``baseline`` holds each ``(store, product)`` once, so the row count is kept.
    """
    b = baseline.select("store", "product", "baseline_qty")
    return rows.join(b, ["store", "product"], "left").withColumn(
        "baseline_qty", F.coalesce(F.col("baseline_qty"), F.lit(0.0))
    )


def r2_summary(joined: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Pooled R² per group over matched rows, with record and miss counts.

    Returns ``n`` (matched rows), ``sse``, ``sst``, ``r2``, ``total_records``
    and ``missing_forecasts``. A group with no match has n 0, sums 0 and r2 0.
    """
    matched = F.col("order_qty").isNotNull()
    y = F.when(matched, F.col("actual_qty"))
    err = F.when(matched, F.col("order_qty").cast("double") - F.col("actual_qty"))
    agg = joined.groupBy(*groups).agg(
        F.count(y).alias("n"),
        F.coalesce(F.sum(err * err), F.lit(0.0)).alias("sse"),
        F.coalesce(F.var_pop(y) * F.count(y), F.lit(0.0)).alias("sst"),
        F.count(F.lit(1)).alias("total_records"),
        F.count(F.when(~matched, F.lit(1))).alias("missing_forecasts"),
    )
    return agg.withColumn("r2", floored_r2(F.col("sse"), F.col("sst"), F.col("n")))


def r2_daily(joined: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Mean over days of the per-day floored R² across products, per group.

    A day counts only with at least two matched rows whose actuals differ.
    Groups without a counted day get ``r2_daily`` 0 and ``days_used`` 0. Every
    group with an actual row is returned.
    """
    per_day = r2_summary(joined, [*groups, "date"])
    counted = (F.col("n") >= 2) & (F.col("sst") > 0)
    return per_day.groupBy(*groups).agg(
        F.count(F.when(counted, F.lit(1))).alias("days_used"),
        F.coalesce(F.avg(F.when(counted, F.col("r2"))), F.lit(0.0)).alias("r2_daily"),
    )


def validation_scores(joined: DataFrame, groups: Sequence[str]) -> DataFrame:
    """Pooled and daily-mean R² with counts per group."""
    pooled = r2_summary(joined, groups).withColumnRenamed("r2", "r2_weighted")
    daily = r2_daily(joined, groups)
    return pooled.join(daily, list(groups))


def validate_forecast(
    clean: DataFrame,
    forecasts: DataFrame,
    stores: DataFrame,
    start_date: str,
    end_date: str,
    product: str | None = None,
) -> DataFrame:
    """Per store: pooled and daily R² of order quantities, display strings and counts."""
    actuals = actual_rows(clean, start_date, end_date, product)
    joined = join_actuals_forecast(actuals, latest_forecast(forecasts), start_date, end_date)
    scores = validation_scores(joined, ["store"])
    return scores.join(stores.select("store", "model_type"), "store", "left").select(
        "store",
        "model_type",
        F.lit(start_date).cast("date").alias("start_date"),
        F.lit(end_date).cast("date").alias("end_date"),
        "r2_weighted",
        "r2_daily",
        r2_display(F.col("r2_weighted")).alias("r2_weighted_display"),
        r2_display(F.col("r2_daily")).alias("r2_daily_display"),
        "total_records",
        "missing_forecasts",
    )


def format_report(report: DataFrame) -> DataFrame:
    """Display strings of a validation report: ``yyyy-MM-dd`` dates and R² percentages."""
    return report.select(
        "store",
        F.date_format("start_date", "yyyy-MM-dd").alias("start_text"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_text"),
        r2_display(F.col("r2_weighted")).alias("r2_weighted_display"),
        r2_display(F.col("r2_daily")).alias("r2_daily_display"),
    )


def error_table(joined: DataFrame, baseline: DataFrame) -> DataFrame:
    """Actual, forecast, baseline and error measures per matched-or-not actual row."""
    with_base = attach_baseline(joined, baseline)
    return with_base.select(
        *KEY,
        "actual_qty",
        "predicted_qty",
        "order_qty",
        "baseline_qty",
        *error_columns(F.col("order_qty"), F.col("actual_qty")),
    )


def daily_comparison(joined: DataFrame, baseline: DataFrame) -> DataFrame:
    """Per store and day: actual total (truncated), ordered total, error and baseline total.

    Null terms are skipped; a sum with no terms is 0.
    """
    with_base = attach_baseline(joined, baseline)
    err = F.col("order_qty").cast("double") - F.col("actual_qty")
    return with_base.groupBy("store", "date").agg(
        F.coalesce(F.sum("actual_qty"), F.lit(0.0)).cast("bigint").alias("actual_sales"),
        F.coalesce(F.sum(F.col("order_qty").cast("double")), F.lit(0.0)).alias("model_prediction"),
        F.coalesce(F.sum("baseline_qty"), F.lit(0.0)).alias("avg_prediction"),
        F.coalesce(F.sum(err), F.lit(0.0)).alias("error"),
    )


def weekly_actual_vs_baseline(daily: DataFrame, start_date: str, end_date: str, days_prior: int = 7) -> DataFrame:
    """Per store and day: summed actual demand against the summed trailing baseline."""
    base = trailing_baseline(daily, start_date, days_prior)
    rows = attach_baseline(filter_period(daily, start_date, end_date), base)
    return rows.groupBy("store", "date").agg(
        F.sum("qty").alias("actual_qty"),
        F.sum("baseline_qty").alias("baseline_qty"),
        F.count(F.lit(1)).alias("products"),
    ).withColumn("diff", F.col("actual_qty") - F.col("baseline_qty"))


def product_attributes(products: DataFrame) -> DataFrame:
    """One row per product name: category and unit price of its latest registration.

    A name registered under two codes takes the attributes of the later
    launch (then the larger code); a missing category reads ``unknown``.
    """
    best = products.groupBy(F.col("product_name").alias("product")).agg(
        F.max_by(F.struct("category", "unit_price"), F.struct("launched_on", "product_code")).alias("a")
    )
    return best.select(
        "product",
        F.coalesce(F.col("a.category"), F.lit("unknown")).alias("category"),
        F.col("a.unit_price").alias("unit_price"),
    )


def accuracy_by_category(joined: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per store and product category: record counts, pooled R² and mean absolute error of matched rows."""
    rows = joined.join(attributes.select("product", "category"), "product", "left").withColumn(
        "category", F.coalesce(F.col("category"), F.lit("unknown"))
    )
    s = r2_summary(rows, ["store", "category"])
    mae = rows.where(F.col("order_qty").isNotNull()).groupBy("store", "category").agg(
        F.avg(F.abs(F.col("order_qty").cast("double") - F.col("actual_qty"))).alias("mae")
    )
    return s.join(mae, ["store", "category"], "left").select(
        "store", "category", "total_records", F.col("n").alias("matched"), F.col("r2").alias("r2_weighted"), "mae"
    )


def order_cost_of_error(joined: DataFrame, attributes: DataFrame) -> DataFrame:
    """Per store and Monday-to-Sunday week: units and money over- and under-ordered.

    Over-ordered units are ``max(order - actual, 0)`` and under-ordered units
    ``max(actual - order, 0)`` over matched rows; money multiplies them by the
    product's unit price, and rows without a price add units but no money.
    """
    order = F.col("order_qty").cast("double")
    over = F.greatest(order - F.col("actual_qty"), F.lit(0.0))
    under = F.greatest(F.col("actual_qty") - order, F.lit(0.0))
    price = F.col("unit_price").cast("double")
    rows = (
        joined.where(F.col("order_qty").isNotNull())
        .join(attributes.select("product", "unit_price"), "product", "left")
        .withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
    )
    return rows.groupBy("store", "week_start").agg(
        F.count(F.lit(1)).alias("matched"),
        F.sum(over).alias("over_units"),
        F.sum(under).alias("under_units"),
        F.coalesce(F.sum(over * price), F.lit(0.0)).alias("over_cost"),
        F.coalesce(F.sum(under * price), F.lit(0.0)).alias("under_cost"),
    )
