"""Demand jobs: canonical products, past sales, demand factors, store rules and missing weather."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.operators import features, history, products, promotions, weather
from doughcast.plans.feature_jobs import (
    BASE_DATE,
    FLATTEN_WEATHER_SQL,
    HORIZON,
    PREDICTION_GRID_SQL,
    PRODUCT_TAGS_SQL,
    daily_table,
    daily_weather,
    key_bounds,
    store_dates,
)
from doughcast.plans.sales_jobs import DAILY_DEMAND_SQL
from doughcast.sources.tables import Tables

FACTORS = {
    "weekend": "weekend_effect",
    "holiday_weight": "holiday_effect",
    "event_any": "promotion_effect",
    "temp_max": "temp_effect",
    "precip": "precip_effect",
}


def _grid(t: Tables) -> DataFrame:
    return features.prediction_grid(daily_table(t).select("store", "product").distinct(), BASE_DATE, HORIZON)


def canonical_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand per catalogue product, with the spelling variants of its name merged."""
    t = Tables(spark, data_dir)
    return history.canonical_demand(daily_table(t), t.products)


def past_sales_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Earlier sales of each product, for the history and the forecast grid."""
    t = Tables(spark, data_dir)
    return history.past_sales(daily_table(t), _grid(t))


def sku_demand_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """How weekends, holidays, promotions and weather move the daily sales of each store's products."""
    t = Tables(spark, data_dir)
    daily = daily_table(t)
    bounds = key_bounds(daily)
    ranges = bounds.select("store", F.col("first_date").alias("lo"), F.col("last_date").alias("hi"))
    day = features.store_day_features(
        store_dates(daily), bounds, t.stores, t.holidays,
        promotions.expand_promotions_within(t.promotions, ranges), daily_weather(t.weather_payloads),
    ).where(F.col("temp_max").isNotNull() & F.col("precip").isNotNull())
    day = day.withColumn("weekend", (F.col("day_of_week") >= 5).cast("int"))
    return history.demand_factors(daily.join(day.select("store", "date", *FACTORS), ["store", "date"]), FACTORS)


def store_interaction_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion-by-product features from each store's own rules, for the history and the forecast grid."""
    t = Tables(spark, data_dir)
    keys = daily_table(t).select("store", "date", "product").unionByName(_grid(t)).distinct()
    ranges = key_bounds(keys).select("store", F.col("first_date").alias("lo"), F.col("last_date").alias("hi"))
    expanded = promotions.expand_promotions_within(t.promotions, ranges)
    return products.store_interactions(keys, t.interaction_rules, expanded, products.product_tags(daily_table(t)))


def weather_refetch_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date ranges of each store's sales history whose observed weather must be requested again."""
    t = Tables(spark, data_dir)
    flat = weather.flatten_weather(t.weather_payloads)
    return weather.weather_refetch_ranges(key_bounds(daily_table(t)), flat, t.stores)


def weather_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each store's weather, and from when until when."""
    return weather.weather_as_known(weather.flatten_weather(Tables(spark, data_dir).weather_payloads))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_FORM = r"trim(regexp_replace(lower(nfc_normalize(@X@)), '[\t-\r\x{85}\pZ]+', ' ', 'g'))"

# Daily demand per normal form of the product name (DuckDB).
CANONICAL_DEMAND_SQL = f"""
WITH named AS (SELECT *, {_FORM.replace('@X@', 'product_name')} AS form FROM products),
codes AS (
  SELECT form, min(product_name) OVER (PARTITION BY form) AS spelling, product_code FROM named
  QUALIFY row_number() OVER (PARTITION BY form ORDER BY launched_on DESC, product_code DESC) = 1),
sold AS (SELECT *, {_FORM.replace('@X@', 'product')} AS form FROM ({DAILY_DEMAND_SQL}))
SELECT store, date, coalesce(spelling, form) AS product, product_code, spelling IS NOT NULL AS matched,
  sum(qty) AS qty, CAST(sum(lines) AS BIGINT) AS lines, count(DISTINCT sold.product) AS spellings
FROM sold LEFT JOIN codes USING (form) GROUP BY store, date, form, spelling, product_code
"""

_KEYS = f"SELECT store, date, product FROM daily UNION SELECT store, date, product FROM ({PREDICTION_GRID_SQL})"

# Past sales looked up day by day (DuckDB).
PAST_SALES_FEATURES_SQL = f"""
WITH daily AS MATERIALIZED ({DAILY_DEMAND_SQL}),
first_days AS (SELECT store, min(date) AS first_date FROM daily GROUP BY store),
past AS (
  SELECT k.*, n, CAST(k.date - CAST(n AS INT) AS DATE) AS day, first_date
  FROM ({_KEYS}) k JOIN first_days USING (store), range(7, 35) r(n))
SELECT p.store, p.date, p.product,
  max(coalesce(d.qty, 0)) FILTER (n = 7 AND day >= first_date) AS last_week,
  avg(coalesce(d.qty, 0)) FILTER (n % 7 = 0 AND day >= first_date) AS weekday_mean,
  avg(coalesce(d.qty, 0)) FILTER (day >= first_date) AS month_mean
FROM past p LEFT JOIN daily d ON d.store = p.store AND d.product = p.product AND d.date = p.day
GROUP BY p.store, p.date, p.product
"""

# Store rules times promotions and tags (DuckDB).
STORE_INTERACTION_FEATURES_SQL = f"""
WITH daily AS MATERIALIZED ({DAILY_DEMAND_SQL}),
rules AS (
  SELECT DISTINCT * FROM interaction_rules r
  WHERE rule_id = (SELECT max(rule_id) FROM interaction_rules m WHERE m.store = r.store AND m.feature = r.feature)),
tags AS (UNPIVOT ({PRODUCT_TAGS_SQL}) ON COLUMNS(* EXCLUDE product) INTO NAME tag VALUE flag)
SELECT k.store, k.date, k.product, r.feature,
  r.weight * CASE WHEN r.tag IS NULL THEN 1 ELSE g.flag END AS value
FROM ({_KEYS}) k JOIN rules r USING (store) LEFT JOIN tags g ON g.product = k.product AND g.tag = r.tag
WHERE EXISTS (
    SELECT 1 FROM promotions p WHERE p.store = k.store AND k.date BETWEEN p.start_date AND p.end_date
      AND list_contains(r.promo_names, p.promo_name))
  AND r.weight * CASE WHEN r.tag IS NULL THEN 1 ELSE g.flag END <> 0
"""

# Runs of days without a complete archive row (DuckDB).
WEATHER_REFETCH_RANGES_SQL = f"""
WITH needed AS (
  SELECT store, CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date
  FROM ({DAILY_DEMAND_SQL}) GROUP BY store),
gaps AS (
  SELECT store, date, lag(date) OVER (PARTITION BY store ORDER BY date) AS before FROM needed n
  WHERE NOT EXISTS (
    SELECT 1 FROM ({FLATTEN_WEATHER_SQL}) f WHERE f.store = n.store AND f.date = n.date
      AND f.source = 'archive' AND f.temp_max IS NOT NULL AND f.precip IS NOT NULL)),
runs AS (
  SELECT store, date, sum(CASE WHEN date - before = 1 THEN 0 ELSE 1 END) OVER (PARTITION BY store ORDER BY date) AS run
  FROM gaps)
SELECT r.store, min(date) AS range_start, max(date) AS range_end, count(*) AS days, any_value(lat) AS lat, any_value(lon) AS lon
FROM runs r LEFT JOIN stores s ON s.store = r.store GROUP BY r.store, run
"""

_RANK = "(@.source = 'archive', @.fetched_at, @.payload_id, -@.pos)"
_BETTER = f"b.store = r.store AND b.date = r.date AND {_RANK.replace('@', 'b')} > {_RANK.replace('@', 'r')}"

# Weather rows that no row fetched by then could beat, until a better one came (DuckDB).
WEATHER_AS_KNOWN_SQL = f"""
WITH flat AS MATERIALIZED ({FLATTEN_WEATHER_SQL})
SELECT store, date, payload_id, source, fetched_at AS known_from,
  (SELECT min(fetched_at) FROM flat b WHERE {_BETTER}) AS known_until, temp_max, precip
FROM flat r
WHERE date IS NOT NULL AND NOT EXISTS (SELECT 1 FROM flat b WHERE {_BETTER} AND b.fetched_at <= r.fetched_at)
"""
