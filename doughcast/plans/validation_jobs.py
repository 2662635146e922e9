"""Validation jobs: stored forecasts against actual sales, per store, day, product and week."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.operators import sales, validation
from doughcast.plans.sales_jobs import (
    CLEAN_LINES_SQL,
    DAILY_DEMAND_SQL,
    DAYS_PRIOR,
    PERIOD_END,
    PERIOD_START,
    clean,
    daily_demand,
    require_known_stores,
)
from doughcast.session import data_key, job_dir, store_table
from doughcast.sources.tables import Tables

# Span of the stored forecasts, used by the whole-span R² jobs.
SPAN_START = "2025-06-02"
SPAN_END = "2025-12-31"
# Week range of the weekly history: Mondays from this week through the last week.
WEEKS_FROM = "2025-06-02"
WEEKS_TO = "2025-12-29"


def latest_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """One stored forecast per store, day and product, from the most recent run."""
    return validation.latest_forecast(Tables(spark, data_dir).forecasts)


def _joined(spark, data_dir, start_date, end_date, product=None):
    t = Tables(spark, data_dir)
    actuals = validation.actual_rows(clean(spark, data_dir), start_date, end_date, product)
    return validation.join_actuals_forecast(actuals, validation.latest_forecast(t.forecasts), start_date, end_date)


def join_actuals_forecast(
    spark: SparkSession, data_dir: str, start_date: str = PERIOD_START, end_date: str = PERIOD_END
) -> DataFrame:
    """Actual rows of a period with their latest forecast (null when none)."""
    return _joined(spark, data_dir, start_date, end_date)


def forecast_errors(
    spark: SparkSession, data_dir: str, start_date: str = PERIOD_START, end_date: str = PERIOD_END
) -> DataFrame:
    """Error measures of each actual row of a period against its ordered quantity."""
    return validation.forecast_errors(_joined(spark, data_dir, start_date, end_date))


def attach_baseline(
    spark: SparkSession,
    data_dir: str,
    start_date: str = PERIOD_START,
    end_date: str = PERIOD_END,
    days_prior: int = DAYS_PRIOR,
) -> DataFrame:
    """Actual rows of a period with their product's trailing baseline (0 without history)."""
    actuals = validation.actual_rows(clean(spark, data_dir), start_date, end_date)
    base = sales.trailing_baseline(daily_demand(spark, data_dir), start_date, days_prior)
    return validation.attach_baseline(actuals, base).select("store", "date", "product", "actual_qty", "baseline_qty")


def r2_pooled(spark: SparkSession, data_dir: str, start_date: str = SPAN_START, end_date: str = SPAN_END) -> DataFrame:
    """Pooled R² per store over the stored-forecast span."""
    s = validation.r2_summary(_joined(spark, data_dir, start_date, end_date), ["store"])
    return s.select("store", "n", "sse", "sst", "r2")


def r2_daily_mean(
    spark: SparkSession, data_dir: str, start_date: str = SPAN_START, end_date: str = SPAN_END
) -> DataFrame:
    """Mean of floored per-day R² per store over the stored-forecast span."""
    return validation.r2_daily(_joined(spark, data_dir, start_date, end_date), ["store"]).select(
        "store", "days_used", "r2_daily"
    )


def validate_forecast(
    spark: SparkSession,
    data_dir: str,
    start_date: str = PERIOD_START,
    end_date: str = PERIOD_END,
    product: str | None = None,
) -> DataFrame:
    """Per-store validation summary of a period: both R² values, displays and counts.

    Raises where any table has a store that the catalogue lacks.
    """
    require_known_stores(spark, data_dir)
    t = Tables(spark, data_dir)
    return validation.validate_forecast(clean(spark, data_dir), t.forecasts, t.stores, start_date, end_date, product)


def format_report(
    spark: SparkSession, data_dir: str, start_date: str = PERIOD_START, end_date: str = PERIOD_END
) -> DataFrame:
    """Display strings of the validation summary."""
    return validation.format_report(validate_forecast(spark, data_dir, start_date, end_date))


def daily_comparison(
    spark: SparkSession,
    data_dir: str,
    start_date: str = PERIOD_START,
    end_date: str = PERIOD_END,
    days_prior: int = DAYS_PRIOR,
) -> DataFrame:
    """Per store and day: actual, ordered and baseline totals and the error."""
    base = sales.trailing_baseline(daily_demand(spark, data_dir), start_date, days_prior)
    return validation.daily_comparison(_joined(spark, data_dir, start_date, end_date), base)


def error_rows(
    spark: SparkSession,
    data_dir: str,
    start_date: str = PERIOD_START,
    end_date: str = PERIOD_END,
    days_prior: int = DAYS_PRIOR,
) -> DataFrame:
    """Full error table of a period, ordered by store, date and product."""
    base = sales.trailing_baseline(daily_demand(spark, data_dir), start_date, days_prior)
    return validation.error_table(_joined(spark, data_dir, start_date, end_date), base).orderBy(
        "store", "date", "product"
    )


def write_error_rows(spark: SparkSession, data_dir: str, out_path: str | None = None, **params) -> DataFrame:
    """Write the error table of a period (overwriting) and return it as read back."""
    out = out_path or job_dir(spark, "error_rows", data_key(data_dir))
    return store_table(spark, error_rows(spark, data_dir, **params), out)


def validation_by_product(
    spark: SparkSession, data_dir: str, start_date: str = PERIOD_START, end_date: str = PERIOD_END
) -> DataFrame:
    """One-product validation for every store and product at once."""
    joined = _joined(spark, data_dir, start_date, end_date)
    s = validation.validation_scores(joined, ["store", "product"])
    return s.select("store", "product", "r2_weighted", "r2_daily", "total_records", "missing_forecasts")


def weekly_validation_history(
    spark: SparkSession, data_dir: str, weeks_from: str = WEEKS_FROM, weeks_to: str = WEEKS_TO, clip_to: str = SPAN_END
) -> DataFrame:
    """Validation figures per store and Monday-to-Sunday week, each week on its own rows.

    All weeks are scored in one pass: rows carry their week start as an extra
    grouping key, so the work is one join and two grouped aggregations
    regardless of the number of weeks.
    """
    last_day = F.least(F.date_add(F.lit(weeks_to).cast("date"), 6), F.lit(clip_to).cast("date"))
    joined = _joined(spark, data_dir, weeks_from, clip_to).where(F.col("date") <= last_day)
    weekly = joined.withColumn("week_start", F.date_trunc("week", F.col("date")).cast("date"))
    s = validation.validation_scores(weekly, ["store", "week_start"])
    return s.select("store", "week_start", "r2_weighted", "r2_daily", "total_records", "missing_forecasts")


def weekly_actual_vs_baseline(
    spark: SparkSession,
    data_dir: str,
    start_date: str = PERIOD_START,
    end_date: str = "2025-10-26",
    days_prior: int = DAYS_PRIOR,
) -> DataFrame:
    """Per store and day of one week: actual demand against the trailing baseline, no model."""
    return validation.weekly_actual_vs_baseline(daily_demand(spark, data_dir), start_date, end_date, days_prior)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

# Latest stored forecast per key (DuckDB).
LATEST_FORECAST_SQL = """
SELECT store, forecast_date AS date, product_name AS product, base_date, forecast_id, predicted_qty, order_qty
FROM (SELECT *, row_number() OVER (PARTITION BY store, forecast_date, product_name
                                   ORDER BY base_date DESC, run_at DESC, forecast_id DESC) AS rk
      FROM forecasts) WHERE rk = 1
"""


def _actuals_sql(start: str, end: str) -> str:
    return f"""
    SELECT store, date, product, min(line_id) AS line_id, arg_min(qty, line_id) AS actual_qty
    FROM ({CLEAN_LINES_SQL}) WHERE date BETWEEN DATE '{start}' AND DATE '{end}'
    GROUP BY store, date, product"""


def _joined_sql(start: str, end: str) -> str:
    return f"""
    SELECT a.store, a.date, a.product, a.actual_qty, f.predicted_qty, f.order_qty, f.base_date
    FROM ({_actuals_sql(start, end)}) a
    LEFT JOIN ({LATEST_FORECAST_SQL}) f ON a.store = f.store AND a.date = f.date AND a.product = f.product"""


def _baseline_sql(start: str, days_prior: int) -> str:
    return f"""
    SELECT store, product, round_even(avg(qty), 0) AS baseline_qty
    FROM ({DAILY_DEMAND_SQL})
    WHERE date >= DATE '{start}' - INTERVAL {days_prior} DAY AND date < DATE '{start}'
    GROUP BY store, product"""


def _errors_sql(rows: str) -> str:
    return f"""
    SELECT *, order_qty - actual_qty AS error, abs(order_qty - actual_qty) AS abs_error,
      (order_qty - actual_qty) * (order_qty - actual_qty) AS squared_error,
      CASE WHEN actual_qty <> 0 THEN abs(order_qty - actual_qty) / actual_qty END AS ape,
      CASE WHEN abs(order_qty) + abs(actual_qty) <> 0
           THEN 200.0 * abs(order_qty - actual_qty) / (abs(order_qty) + abs(actual_qty)) END AS smape
    FROM ({rows})"""


def _scores_sql(rows: str, groups: str) -> str:
    """Pooled and daily R² per group over rows with actual_qty and order_qty (DuckDB)."""
    return f"""
    WITH r AS ({rows}),
    pooled AS (
      SELECT {groups}, count(order_qty) AS n,
        coalesce(sum(CASE WHEN order_qty IS NOT NULL THEN (order_qty - actual_qty) ^ 2 END), 0) AS sse,
        coalesce(var_pop(CASE WHEN order_qty IS NOT NULL THEN actual_qty END)
                 * count(order_qty), 0) AS sst,
        count(*) AS total_records, count(*) - count(order_qty) AS missing_forecasts
      FROM r GROUP BY {groups}),
    per_day AS (
      SELECT {groups}, date, count(order_qty) AS m,
        coalesce(sum(CASE WHEN order_qty IS NOT NULL THEN (order_qty - actual_qty) ^ 2 END), 0) AS sse,
        coalesce(var_pop(CASE WHEN order_qty IS NOT NULL THEN actual_qty END) * count(order_qty), 0) AS sst
      FROM r GROUP BY {groups}, date),
    daily AS (
      SELECT {groups},
        count(CASE WHEN m >= 2 AND sst > 0 THEN 1 END) AS days_used,
        coalesce(avg(CASE WHEN m >= 2 AND sst > 0 THEN greatest(0.0, 1 - sse / sst) END), 0.0) AS r2_daily
      FROM per_day GROUP BY {groups})
    SELECT p.*, CASE WHEN n < 2 OR sst <= 0 THEN 0.0 ELSE greatest(0.0, 1 - sse / sst) END AS r2_weighted,
      d.days_used, d.r2_daily
    FROM pooled p JOIN daily d USING ({groups})"""


def _display_sql(x: str) -> str:
    return f"CASE WHEN {x} = 0 THEN 'N/A' ELSE printf('%.2f%%', round_even({x} * 100.0, 2)) END"


# Actual rows of the default period with their latest forecast (DuckDB).
JOIN_ACTUALS_FORECAST_SQL = _joined_sql(PERIOD_START, PERIOD_END)

# Error measures of the default period (DuckDB).
FORECAST_ERRORS_SQL = _errors_sql(JOIN_ACTUALS_FORECAST_SQL)

# Actual rows of the default period with their trailing baseline (DuckDB).
ATTACH_BASELINE_SQL = f"""
SELECT a.store, a.date, a.product, a.actual_qty, coalesce(b.baseline_qty, 0.0) AS baseline_qty
FROM ({_actuals_sql(PERIOD_START, PERIOD_END)}) a
LEFT JOIN ({_baseline_sql(PERIOD_START, DAYS_PRIOR)}) b ON a.store = b.store AND a.product = b.product
"""

# Pooled R² per store over the stored-forecast span (DuckDB).
R2_POOLED_SQL = f"""
SELECT store, n, sse, sst, r2_weighted AS r2 FROM ({_scores_sql(_joined_sql(SPAN_START, SPAN_END), 'store')})
"""

# Daily-mean R² per store over the stored-forecast span (DuckDB).
R2_DAILY_MEAN_SQL = f"""
SELECT store, days_used, r2_daily FROM ({_scores_sql(_joined_sql(SPAN_START, SPAN_END), 'store')})
"""

# Validation summary per store for the default period (DuckDB).
VALIDATE_FORECAST_SQL = f"""
SELECT s.store, st.model_type, DATE '{PERIOD_START}' AS start_date, DATE '{PERIOD_END}' AS end_date,
  s.r2_weighted, s.r2_daily, {_display_sql('s.r2_weighted')} AS r2_weighted_display,
  {_display_sql('s.r2_daily')} AS r2_daily_display, s.total_records, s.missing_forecasts
FROM ({_scores_sql(JOIN_ACTUALS_FORECAST_SQL, 'store')}) s LEFT JOIN stores st ON s.store = st.store
"""

# Display strings of the default validation summary (DuckDB).
FORMAT_REPORT_SQL = f"""
SELECT store, strftime(start_date, '%Y-%m-%d') AS start_text, strftime(end_date, '%Y-%m-%d') AS end_text,
  r2_weighted_display, r2_daily_display FROM ({VALIDATE_FORECAST_SQL})
"""

# Per-day totals of the default period (DuckDB).
DAILY_COMPARISON_SQL = f"""
SELECT j.store, j.date, CAST(trunc(coalesce(sum(j.actual_qty), 0)) AS BIGINT) AS actual_sales,
  coalesce(sum(j.order_qty), 0)::DOUBLE AS model_prediction,
  coalesce(sum(coalesce(b.baseline_qty, 0.0)), 0)::DOUBLE AS avg_prediction,
  coalesce(sum(j.order_qty - j.actual_qty), 0)::DOUBLE AS error
FROM ({JOIN_ACTUALS_FORECAST_SQL}) j
LEFT JOIN ({_baseline_sql(PERIOD_START, DAYS_PRIOR)}) b ON j.store = b.store AND j.product = b.product
GROUP BY j.store, j.date
"""

# Full error table of the default period (DuckDB).
ERROR_ROWS_SQL = _errors_sql(f"""
SELECT j.store, j.date, j.product, j.actual_qty, j.predicted_qty, j.order_qty,
  coalesce(b.baseline_qty, 0.0) AS baseline_qty
FROM ({JOIN_ACTUALS_FORECAST_SQL}) j
LEFT JOIN ({_baseline_sql(PERIOD_START, DAYS_PRIOR)}) b ON j.store = b.store AND j.product = b.product
""")

# Per-product validation of the default period (DuckDB).
VALIDATION_BY_PRODUCT_SQL = f"""
SELECT store, product, r2_weighted, r2_daily, total_records, missing_forecasts
FROM ({_scores_sql(JOIN_ACTUALS_FORECAST_SQL, 'store, product')})
"""

# Weekly validation history (DuckDB).
WEEKLY_VALIDATION_HISTORY_SQL = f"""
SELECT store, week_start, r2_weighted, r2_daily, total_records, missing_forecasts
FROM ({_scores_sql(f'''SELECT *, CAST(date_trunc('week', date) AS DATE) AS week_start
                       FROM ({_joined_sql(WEEKS_FROM, SPAN_END)})
                       WHERE date <= least(DATE '{WEEKS_TO}' + INTERVAL 6 DAY, DATE '{SPAN_END}')''',
                   'store, week_start')})
"""

# One week of actual demand against the trailing baseline (DuckDB).
WEEKLY_ACTUAL_VS_BASELINE_SQL = f"""
SELECT d.store, d.date, sum(d.qty) AS actual_qty, sum(coalesce(b.baseline_qty, 0.0)) AS baseline_qty,
  count(*) AS products, sum(d.qty) - sum(coalesce(b.baseline_qty, 0.0)) AS diff
FROM ({DAILY_DEMAND_SQL}) d
LEFT JOIN ({_baseline_sql(PERIOD_START, DAYS_PRIOR)}) b ON d.store = b.store AND d.product = b.product
WHERE d.date BETWEEN DATE '{PERIOD_START}' AND DATE '2025-10-26'
GROUP BY d.store, d.date
"""


def _forecast_span(t: Tables, start_date: str | None, end_date: str | None) -> tuple[str, str]:
    """The given dates, with the first and last day that has a forecast in place of missing ones."""
    first, last = t.forecasts.agg(F.min("forecast_date"), F.max("forecast_date")).first()
    return start_date or str(first or "1970-01-01"), end_date or str(last or "1970-01-01")


def accuracy_by_category(
    spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Accuracy of the stored forecasts per store and product category over the days that forecasts cover."""
    t = Tables(spark, data_dir)
    joined = _joined(spark, data_dir, *_forecast_span(t, start_date, end_date))
    return validation.accuracy_by_category(joined, validation.product_attributes(t.products))


def order_cost_of_error(
    spark: SparkSession, data_dir: str, start_date: str | None = None, end_date: str | None = None
) -> DataFrame:
    """Weekly units and money over- and under-ordered per store over the days that forecasts cover."""
    t = Tables(spark, data_dir)
    joined = _joined(spark, data_dir, *_forecast_span(t, start_date, end_date))
    return validation.order_cost_of_error(joined, validation.product_attributes(t.products))


# Matched rows of all days that forecasts cover (DuckDB).
_COVERED_SQL = (
    _joined_sql("@first", "@last")
    .replace("DATE '@first'", "(SELECT min(forecast_date) FROM forecasts)")
    .replace("DATE '@last'", "(SELECT max(forecast_date) FROM forecasts)")
)

# Attributes of each product name from its latest registration (DuckDB).
_ATTRIBUTES_SQL = """
SELECT product, coalesce(category, 'unknown') AS category, unit_price FROM (
  SELECT product_name AS product, category, unit_price,
    row_number() OVER (PARTITION BY product_name ORDER BY launched_on DESC, product_code DESC) AS rk
  FROM products) WHERE rk = 1
"""

# Accuracy per store and product category over the forecast span (DuckDB).
ACCURACY_BY_CATEGORY_SQL = f"""
WITH j AS (
  SELECT j.*, coalesce(a.category, 'unknown') AS category
  FROM ({_COVERED_SQL}) j LEFT JOIN ({_ATTRIBUTES_SQL}) a USING (product)),
s AS ({_scores_sql('SELECT * FROM j', 'store, category')}),
m AS (SELECT store, category, avg(abs(order_qty - actual_qty)) AS mae FROM j
      WHERE order_qty IS NOT NULL GROUP BY store, category)
SELECT s.store, s.category, s.total_records, s.n AS matched, s.r2_weighted, m.mae
FROM s LEFT JOIN m USING (store, category)
"""

# Weekly over- and under-ordering per store over the forecast span (DuckDB).
ORDER_COST_OF_ERROR_SQL = f"""
SELECT j.store, CAST(date_trunc('week', j.date) AS DATE) AS week_start, count(*) AS matched,
  sum(greatest(j.order_qty - j.actual_qty, 0))::DOUBLE AS over_units,
  sum(greatest(j.actual_qty - j.order_qty, 0))::DOUBLE AS under_units,
  coalesce(sum(greatest(j.order_qty - j.actual_qty, 0) * a.unit_price), 0)::DOUBLE AS over_cost,
  coalesce(sum(greatest(j.actual_qty - j.order_qty, 0) * a.unit_price), 0)::DOUBLE AS under_cost
FROM ({_COVERED_SQL}) j LEFT JOIN ({_ATTRIBUTES_SQL}) a USING (product)
WHERE j.order_qty IS NOT NULL
GROUP BY j.store, CAST(date_trunc('week', j.date) AS DATE)
"""
