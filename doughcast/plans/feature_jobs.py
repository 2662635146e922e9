"""Feature jobs: calendar, holidays, promotions, product tags, weather and the model feature tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.operators import calendar, features, products, promotions, sales, weather
from doughcast.plans.sales_jobs import _WS, CLEAN_LINES_SQL, DAILY_DEMAND_SQL, clean, daily_demand
from doughcast.session import data_key, job_dir, materialize, store_table
from doughcast.sources.tables import Tables
from doughcast.functions.tags import TAG_PATTERNS

# Default dates of promotion expansion.
PROMO_FROM = "2023-07-01"
PROMO_TO = "2026-01-31"
# Default cutoff / base date of training and forecasting, and the horizon.
BASE_DATE = "2025-10-03"
HORIZON = 7


# ---------------------------------------------------------------------------
# Shared building blocks


def daily_table(t: Tables) -> DataFrame:
    """Daily demand of the folder, written once per job to the shared folder and read back.

    Feature and model jobs read daily demand in many branches (store-days,
    bounds, product lists, tags, training keys). Each branch prunes columns
    differently, so without a written table every branch would scan and parse
    the raw lines again. One write turns that into one parse and many small
    scans of the much smaller daily table.
    """
    if "daily" not in t.derived:
        daily = sales.daily_demand(sales.clean_lines(t.pos_lines))
        t.derived["daily"] = materialize(t.spark, daily, "daily_demand")
    return t.derived["daily"]


def store_dates(daily: DataFrame) -> DataFrame:
    """Distinct ``(store, date)`` pairs of a keyed table."""
    return daily.select("store", "date").distinct()


def key_bounds(keys: DataFrame) -> DataFrame:
    """First and last date per store of a keyed table."""
    return keys.groupBy("store").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))


def daily_weather(payloads: DataFrame, as_of: str | None = None) -> DataFrame:
    """One weather row per store and date from landed payloads, archive preferred.

    With ``as_of``, only payloads fetched before that day are used, so a
    back-test never sees weather that was not yet known.
    """
    if as_of is not None:
        payloads = payloads.where(F.col("fetched_at") < F.lit(as_of).cast("timestamp_ntz"))
    return weather.union_weather(weather.flatten_weather(payloads))


def feature_rows(
    t: Tables, keys: DataFrame, weather_rows: DataFrame, names: list[str] | None = None
) -> DataFrame:
    """Wide feature rows for ``(store, date, product, ...)`` keys.

    Day-level features are computed once per distinct ``(store, date)`` of
    the keys; holiday candidates and promotion days are bounded per store by
    the keys' own date range.
    """
    sd = store_dates(keys)
    bounds = key_bounds(keys)
    ranges = bounds.select("store", F.col("first_date").alias("lo"), F.col("last_date").alias("hi"))
    expanded = promotions.expand_promotions_within(t.promotions, ranges)
    day = features.store_day_features(sd, bounds, t.stores, t.holidays, expanded, weather_rows)
    ages = features.age_maps(expanded, t.promotions)
    tags = products.product_tags(keys.select("product"))
    if names is None:
        names = features.promotion_names(t.promotions)
    return features.build_feature_rows(keys, day, ages, names, tags)


# ---------------------------------------------------------------------------
# Calendar and holidays


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar fields per store and sales date."""
    return calendar.calendar_features(store_dates(daily_demand(spark, data_dir)))


def nearest_holiday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Signed distance to the nearest candidate holiday per store and sales date."""
    t = Tables(spark, data_dir)
    daily = daily_table(t)
    near = calendar.nearest_holiday(store_dates(daily), key_bounds(daily), t.stores, t.holidays)
    return near.select("store", "date", "days_to_nearest_holiday", "nearest_holiday")


def holiday_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holiday flags and proximity weight per store and sales date."""
    t = Tables(spark, data_dir)
    daily = daily_table(t)
    near = calendar.nearest_holiday(store_dates(daily), key_bounds(daily), t.stores, t.holidays)
    return calendar.holiday_features(near)


# ---------------------------------------------------------------------------
# Promotions and products


def expand_promotions(
    spark: SparkSession, data_dir: str, from_date: str = PROMO_FROM, to_date: str = PROMO_TO
) -> DataFrame:
    """Active days per store and promotion name within a date window."""
    return promotions.expand_promotions(Tables(spark, data_dir).promotions, from_date, to_date)


def pivot_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide 0/1 promotion flags per store and day with any promotion."""
    return promotions.pivot_promotions(expand_promotions(spark, data_dir))


def attach_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion activity for every store and sales date."""
    return promotions.attach_promotions(
        store_dates(daily_demand(spark, data_dir)), expand_promotions(spark, data_dir)
    )


def promotion_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days since each active promotion name first started."""
    t = Tables(spark, data_dir)
    return promotions.promotion_age(expand_promotions(spark, data_dir), t.promotions)


def product_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag flags per distinct clean product name."""
    return products.product_tags(clean(spark, data_dir).select("product"))


def promotion_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion-group flags per store and sales date."""
    return promotions.promotion_groups(attach_promotions(spark, data_dir))


def promotion_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion-by-product interaction features per daily demand key."""
    d = daily_table(Tables(spark, data_dir))
    act = promotions.attach_promotions(store_dates(d), expand_promotions(spark, data_dir))
    tags = products.product_tags(d.select("product"))
    return products.promotion_interactions(d, act, tags)


def finalize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Integer promotion columns, product and weekday text per daily demand key."""
    d = daily_table(Tables(spark, data_dir))
    act = promotions.attach_promotions(store_dates(d), expand_promotions(spark, data_dir))
    inter = products.promotion_interactions(d, act, products.product_tags(d.select("product")))
    cal = calendar.calendar_features(store_dates(d))
    rows = inter.join(act.select("store", "date", "event_any"), ["store", "date"], "left").join(
        cal.select("store", "date", "day"), ["store", "date"], "left"
    )
    return features.finalize_features(rows).select(
        "store",
        "date",
        "product_text",
        "day",
        "event_any",
        "evt_closing_x_donut",
        "evt_free_glazed_x_glazed",
        "evt_drink_x_beverage",
        "event_closing_half_hour_weight",
    )


def select_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordered model feature list per store."""
    t = Tables(spark, data_dir)
    return features.feature_lists(t.stores, t.promotions)


# ---------------------------------------------------------------------------
# Weather


def flatten_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per day of each landed weather payload."""
    return weather.flatten_weather(Tables(spark, data_dir).weather_payloads)


def union_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """One weather row per store and date, archive preferred."""
    return weather.union_weather(flatten_weather(spark, data_dir))


def weather_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily weather table per store and date (columns in table order)."""
    return union_weather(spark, data_dir).select("store", "date", "temp_max", "precip", "source", "payload_id")


def write_weather_daily_table(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the daily weather table partitioned by store (overwriting) and return it as read back."""
    out = out_path or job_dir(spark, "weather_daily", data_key(data_dir))
    return store_table(spark, weather_daily_table(spark, data_dir), out, ["store"])


def fill_weather_within_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maximum landed value of each measure per store and date."""
    return weather.fill_weather_within_day(flatten_weather(spark, data_dir))


def plan_weather_ranges(
    spark: SparkSession, data_dir: str, base_date: str = BASE_DATE, horizon: int = HORIZON, as_of: str | None = None
) -> DataFrame:
    """Archive and forecast date ranges per store."""
    bounds = sales.history_bounds(clean(spark, data_dir))
    return weather.plan_weather_ranges(bounds, base_date, horizon, as_of)


def merge_prefer_right(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand with the day's weather attached (right side wins unless null)."""
    d = daily_demand(spark, data_dir).select("store", "date", "product", "qty")
    return weather.attach_weather(d, union_weather(spark, data_dir))


# ---------------------------------------------------------------------------
# Feature tables, lists, training rows, grid and encoding


def store_day_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-level features per store and sales date."""
    t = Tables(spark, data_dir)
    d = daily_table(t)
    day = features.store_day_features(
        store_dates(d), key_bounds(d), t.stores, t.holidays,
        promotions.expand_promotions(t.promotions, PROMO_FROM, PROMO_TO),
        daily_weather(t.weather_payloads),
    )
    return day.select(
        "store", "date", "year", "month", "day_of_week", "day", "days_to_nearest_holiday",
        "is_holiday", "is_holiday_window", "holiday_weight", "event_any", "temp_max", "precip",
    )


def feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide model features for every daily demand key of the history."""
    t = Tables(spark, data_dir)
    rows = feature_rows(t, daily_table(t), daily_weather(t.weather_payloads))
    return features.finalize_features(rows)


def grid_features(
    spark: SparkSession, data_dir: str, base_date: str = BASE_DATE, horizon: int = HORIZON
) -> DataFrame:
    """The same wide features for the forecast grid of every product over the horizon."""
    t = Tables(spark, data_dir)
    products = daily_table(t).select("store", "product").distinct()
    grid = features.prediction_grid(products, base_date, horizon)
    rows = feature_rows(t, grid, daily_weather(t.weather_payloads))
    return features.finalize_features(rows)


def training_rows(spark: SparkSession, data_dir: str, cutoff: str = BASE_DATE) -> DataFrame:
    """Training targets before a cutoff per store, date and product."""
    t = Tables(spark, data_dir)
    d = daily_demand(spark, data_dir).where(F.col("date") < F.lit(cutoff).cast("date"))
    with_weather = weather.attach_weather(d, daily_weather(t.weather_payloads))
    return features.training_rows(with_weather, t.stores, cutoff)


def prediction_grid(
    spark: SparkSession, data_dir: str, base_date: str = BASE_DATE, horizon: int = HORIZON
) -> DataFrame:
    """Every forecast product of each store for each horizon day."""
    return features.prediction_grid(sales.forecast_products(clean(spark, data_dir)), base_date, horizon)


def encode_features(
    spark: SparkSession, data_dir: str, cutoff: str = BASE_DATE, base_date: str = BASE_DATE, horizon: int = HORIZON
) -> DataFrame:
    """One-hot slots of product and weekday for the grid, from training vocabularies."""
    train = training_rows(spark, data_dir, cutoff)
    grid = prediction_grid(spark, data_dir, base_date, horizon)
    return features.encode_features(train, grid)


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB).

_SD = f"SELECT DISTINCT store, date FROM ({DAILY_DEMAND_SQL})"

# Calendar fields per store and sales date (DuckDB).
CALENDAR_FEATURES_SQL = f"""
SELECT store, date, CAST(year(date) AS INT) AS year, CAST(month(date) AS INT) AS month,
  CAST(isodow(date) - 1 AS INT) AS day_of_week, dayname(date) AS day FROM ({_SD})
"""

_BOUNDS = f"SELECT store, min(date) AS first_date, max(date) AS last_date FROM ({CLEAN_LINES_SQL}) GROUP BY store"

# Nearest candidate holiday per store and sales date, by brute force (DuckDB).
NEAREST_HOLIDAY_SQL = f"""
WITH sd AS ({_SD}),
b AS (SELECT b.*, s.holiday_window AS w FROM ({_BOUNDS}) b LEFT JOIN stores s USING (store)),
h AS (SELECT DISTINCT holiday_date AS h FROM holidays),
c AS (
  SELECT sd.store, sd.date, h.h,
    row_number() OVER (PARTITION BY sd.store, sd.date ORDER BY abs(sd.date - h.h), h.h) AS rk
  FROM sd JOIN b USING (store) JOIN h
    ON h.h BETWEEN b.first_date - CAST(b.w + 7 AS INT) AND b.last_date + CAST(b.w + 7 AS INT))
SELECT sd.store, sd.date, CAST(sd.date - c.h AS INT) AS days_to_nearest_holiday, c.h AS nearest_holiday
FROM sd LEFT JOIN (SELECT * FROM c WHERE rk = 1) c USING (store, date)
"""

# Holiday flags and proximity weight (DuckDB).
HOLIDAY_FEATURES_SQL = f"""
SELECT n.store, n.date,
  CASE WHEN n.days_to_nearest_holiday = 0 THEN 1 ELSE 0 END AS is_holiday,
  CASE WHEN abs(n.days_to_nearest_holiday) <= s.holiday_window THEN 1 ELSE 0 END AS is_holiday_window,
  coalesce(greatest(s.holiday_window - abs(n.days_to_nearest_holiday), 0)::DOUBLE
           / greatest(s.holiday_window, 1), 0.0) AS holiday_weight
FROM ({NEAREST_HOLIDAY_SQL}) n LEFT JOIN stores s USING (store)
"""

_PROMOS = "SELECT DISTINCT * FROM promotions WHERE start_date <= end_date"

# Active promotion days within the default window (DuckDB).
EXPAND_PROMOTIONS_SQL = f"""
SELECT store, promo_name, CAST(d AS DATE) AS date, coalesce(min(promo_type), '') AS promo_type
FROM ({_PROMOS}) p,
  generate_series(greatest(p.start_date, DATE '{PROMO_FROM}')::TIMESTAMP,
                  least(p.end_date, DATE '{PROMO_TO}')::TIMESTAMP, INTERVAL 1 DAY) g(d)
GROUP BY store, promo_name, d
"""

# Promotion activity per store and sales date (DuckDB).
ATTACH_PROMOTIONS_SQL = f"""
SELECT sd.store, sd.date, CASE WHEN count(e.promo_name) > 0 THEN 1 ELSE 0 END AS event_any,
  CAST(count(DISTINCT e.promo_name) AS INT) AS active_count,
  coalesce(list_sort(list(DISTINCT e.promo_name) FILTER (WHERE e.promo_name IS NOT NULL)), []) AS active_names
FROM ({_SD}) sd LEFT JOIN ({EXPAND_PROMOTIONS_SQL}) e USING (store, date)
GROUP BY sd.store, sd.date
"""

# Promotion age per active day (DuckDB).
PROMOTION_AGE_SQL = f"""
SELECT e.store, e.promo_name, e.date, CAST(e.date - f.s AS INT) AS days_since_start
FROM ({EXPAND_PROMOTIONS_SQL}) e
JOIN (SELECT store, promo_name, min(start_date) AS s FROM ({_PROMOS}) GROUP BY store, promo_name) f
  USING (store, promo_name)
"""


def _re2(pattern: str) -> str:
    """The tag pattern with Java's Unicode-aware \\s spelled out for RE2."""
    return pattern.replace(r"\s", _WS)


def _tags_sql(product: str) -> str:
    flags = ",\n  ".join(
        f"CASE WHEN regexp_matches(lower({product}), '{_re2(p)}') THEN 1 ELSE 0 END AS {t}"
        for t, p in TAG_PATTERNS.items()
    )
    return flags


# Tag flags per distinct clean product (DuckDB).
PRODUCT_TAGS_SQL = f"""
SELECT product, is_donut, is_glazed, is_americano, is_beverage, is_round_mini,
  is_beverage AS is_drink, is_glazed AS is_popular, 0 AS is_set
FROM (SELECT product, {_tags_sql('product')} FROM (SELECT DISTINCT product FROM ({CLEAN_LINES_SQL})))
"""

# Promotion group flags per store and sales date (DuckDB).
PROMOTION_GROUPS_SQL = f"""
SELECT store, date,
  CASE WHEN list_has_any(active_names, ['tumbler_gwp_20k', 'blanket_gwp_50k', 'delivery_brew_gwp']) THEN 1 ELSE 0 END AS evt_gwp_any,
  CASE WHEN list_has_any(active_names, ['lucky_bag_random', 'lucky_bag_choice']) THEN 1 ELSE 0 END AS evt_lucky_any,
  CASE WHEN list_has_any(active_names, ['grand_opening_ring', 'opening_free_cup']) THEN 1 ELSE 0 END AS evt_opening_any,
  0 AS evt_none_any
FROM ({ATTACH_PROMOTIONS_SQL})
"""

# Interaction features per daily demand key (DuckDB).
PROMOTION_INTERACTIONS_SQL = f"""
SELECT d.store, d.date, d.product,
  CASE WHEN list_contains(a.active_names, 'closing_half') THEN t.is_donut ELSE 0 END AS evt_closing_x_donut,
  CASE WHEN list_contains(a.active_names, 'free_glazed_day') THEN t.is_glazed ELSE 0 END AS evt_free_glazed_x_glazed,
  CASE WHEN list_has_any(a.active_names, ['drink_2000', 'rainy_day_latte']) THEN t.is_beverage ELSE 0 END AS evt_drink_x_beverage,
  CASE WHEN list_contains(a.active_names, 'closing_half') THEN 0.35::DOUBLE ELSE 0.0::DOUBLE END AS event_closing_half_hour_weight
FROM ({DAILY_DEMAND_SQL}) d
LEFT JOIN ({ATTACH_PROMOTIONS_SQL}) a USING (store, date)
LEFT JOIN ({PRODUCT_TAGS_SQL}) t USING (product)
"""

# Final integer feature block per daily demand key (DuckDB).
FINALIZE_FEATURES_SQL = f"""
SELECT i.store, i.date, i.product AS product_text, dayname(i.date) AS day, a.event_any,
  i.evt_closing_x_donut, i.evt_free_glazed_x_glazed, i.evt_drink_x_beverage,
  CAST(trunc(i.event_closing_half_hour_weight) AS INT) AS event_closing_half_hour_weight
FROM ({PROMOTION_INTERACTIONS_SQL}) i LEFT JOIN ({ATTACH_PROMOTIONS_SQL}) a USING (store, date)
"""

# Ordered feature list per store (DuckDB).
SELECT_FEATURES_SQL = """
WITH names AS (SELECT DISTINCT store, promo_name FROM promotions WHERE start_date <= end_date),
pf AS (
  SELECT store, 'event_' || promo_name AS f FROM names
  UNION SELECT store, 'event_' || promo_name || '_days_since_start' FROM names
  UNION SELECT store, 'event_closing_half_hour_weight' FROM names WHERE promo_name = 'closing_half'),
base AS (SELECT unnest(['is_holiday', 'is_holiday_window', 'holiday_weight', 'temp_max', 'precip', 'event_any']) AS f),
boost AS (SELECT unnest(['is_donut', 'is_glazed', 'is_americano', 'is_beverage', 'is_round_mini', 'is_drink',
  'is_popular', 'is_set', 'evt_closing_x_donut', 'evt_free_glazed_x_glazed', 'evt_drink_x_beverage',
  'evt_gwp_any', 'evt_lucky_any', 'evt_opening_any', 'evt_none_any']) AS f),
sorted_part AS (
  SELECT s.store, b.f FROM stores s, base b
  UNION SELECT store, f FROM pf WHERE store IN (SELECT store FROM stores)
  UNION SELECT s.store, x.f FROM stores s, boost x WHERE s.model_type = 'boosted'),
allf AS (
  SELECT store, f, 0 AS grp, 0 AS k FROM sorted_part
  UNION ALL SELECT s.store, h.f, -1, h.k FROM stores s,
    (SELECT * FROM (VALUES ('product', 1), ('day', 2), ('month', 3)) v(f, k)) h)
SELECT store, CAST(row_number() OVER (PARTITION BY store ORDER BY grp, k, f) AS INT) AS position, f AS feature
FROM allf
"""

_FLAT = """
SELECT payload_id, CAST(i AS INT) AS pos, store, source, fetched_at,
  CAST(try_strptime(json_extract_string(payload, '$.daily.time[' || i || ']'), '%Y-%m-%d') AS DATE) AS date,
  TRY_CAST(json_extract_string(payload, '$.daily.temperature_2m_max[' || i || ']') AS DOUBLE) AS temp_max,
  TRY_CAST(json_extract_string(payload, '$.daily.precipitation_sum[' || i || ']') AS DOUBLE) AS precip
FROM (SELECT DISTINCT * FROM weather_payloads WHERE json_valid(payload)) w,
  range(CAST(coalesce(json_array_length(json_extract(payload, '$.daily.time')), 0) AS BIGINT)) r(i)
"""

# One row per day of each payload (DuckDB).
FLATTEN_WEATHER_SQL = _FLAT

# One weather row per store and date, archive preferred (DuckDB).
UNION_WEATHER_SQL = f"""
SELECT store, date, source, payload_id, temp_max, precip FROM (
  SELECT *, row_number() OVER (PARTITION BY store, date
    ORDER BY (source = 'archive') DESC, fetched_at DESC, payload_id DESC, pos) AS rk
  FROM ({_FLAT}) WHERE date IS NOT NULL) WHERE rk = 1
"""

# Daily weather table (DuckDB).
WEATHER_DAILY_TABLE_SQL = f"SELECT store, date, temp_max, precip, source, payload_id FROM ({UNION_WEATHER_SQL})"

# Maximum landed value per measure per store and date (DuckDB).
FILL_WEATHER_WITHIN_DAY_SQL = f"""
SELECT store, date, max(temp_max) AS temp_max, max(precip) AS precip, count(*) AS rows
FROM ({_FLAT}) WHERE date IS NOT NULL GROUP BY store, date
"""

# Archive and forecast ranges per store for the default base date (DuckDB).
PLAN_WEATHER_RANGES_SQL = f"""
WITH b AS (SELECT store, first_date AS s, least(DATE '{BASE_DATE}' + INTERVAL {HORIZON - 1} DAY,
                                                DATE '{BASE_DATE}' - INTERVAL 2 DAY)::DATE AS cut,
                  (DATE '{BASE_DATE}' + INTERVAL {HORIZON - 1} DAY)::DATE AS e FROM ({_BOUNDS}))
SELECT store, 'archive' AS source, s AS range_start, cut AS range_end FROM b WHERE s <= cut
UNION ALL
SELECT store, 'forecast', greatest(s, cut + 1), e FROM b WHERE greatest(s, cut + 1) <= e
"""

# Daily demand with union weather attached (DuckDB).
MERGE_PREFER_RIGHT_SQL = f"""
SELECT d.store, d.date, d.product, d.qty, w.temp_max, w.precip
FROM ({DAILY_DEMAND_SQL}) d LEFT JOIN ({UNION_WEATHER_SQL}) w USING (store, date)
"""

# Day-level features per store and sales date (DuckDB).
STORE_DAY_FEATURES_SQL = f"""
SELECT c.store, c.date, c.year, c.month, c.day_of_week, c.day, n.days_to_nearest_holiday,
  h.is_holiday, h.is_holiday_window, h.holiday_weight, a.event_any, w.temp_max, w.precip
FROM ({CALENDAR_FEATURES_SQL}) c
JOIN ({NEAREST_HOLIDAY_SQL}) n USING (store, date)
JOIN ({HOLIDAY_FEATURES_SQL}) h USING (store, date)
JOIN ({ATTACH_PROMOTIONS_SQL}) a USING (store, date)
LEFT JOIN ({UNION_WEATHER_SQL}) w USING (store, date)
"""

# Training targets before the default cutoff (DuckDB).
TRAINING_ROWS_SQL = f"""
SELECT m.store, m.date, m.product,
  CASE WHEN s.log_target THEN ln(1 + greatest(m.qty, 0)) ELSE greatest(m.qty, 0) END AS target
FROM ({MERGE_PREFER_RIGHT_SQL}) m LEFT JOIN stores s USING (store)
WHERE m.date < DATE '{BASE_DATE}'
  AND (s.model_type IS DISTINCT FROM 'poisson' OR (m.temp_max IS NOT NULL AND m.precip IS NOT NULL))
"""

_FP = f"SELECT DISTINCT store, product FROM ({CLEAN_LINES_SQL})"

# Forecast grid for the default base date and horizon (DuckDB).
PREDICTION_GRID_SQL = f"""
SELECT p.store, CAST(DATE '{BASE_DATE}' + CAST(i AS INT) AS DATE) AS date, p.product
FROM ({_FP}) p, range({HORIZON}) r(i)
"""

_TRIM = f"regexp_replace(@X@, '^{_WS}+|{_WS}+$', '', 'g')"

# One-hot slots of the default grid (DuckDB).
ENCODE_FEATURES_SQL = f"""
WITH tr AS (SELECT store, {_TRIM.replace('@X@', 'product')} AS p, dayname(date) AS d FROM ({TRAINING_ROWS_SQL})),
pv AS (SELECT store, p, CAST(row_number() OVER (PARTITION BY store ORDER BY p) - 1 AS INT) AS slot,
         CAST(count(*) OVER (PARTITION BY store) AS INT) AS n FROM (SELECT DISTINCT store, p FROM tr)),
dv AS (SELECT store, d, CAST(row_number() OVER (PARTITION BY store ORDER BY d) - 1 AS INT) AS slot
       FROM (SELECT DISTINCT store, d FROM tr)),
sz AS (SELECT DISTINCT store, n FROM pv)
SELECT g.store, g.date, g.product, pv.slot AS product_slot, dv.slot AS day_slot, coalesce(sz.n, 0) AS product_vocab
FROM ({PREDICTION_GRID_SQL}) g
LEFT JOIN pv ON pv.store = g.store AND pv.p = {_TRIM.replace('@X@', 'g.product')}
LEFT JOIN dv ON dv.store = g.store AND dv.d = dayname(g.date)
LEFT JOIN sz ON sz.store = g.store
"""


def holiday_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Demand per store in the days around holidays, relative to the store's weekday mean."""
    t = Tables(spark, data_dir)
    return calendar.holiday_effect(daily_demand(spark, data_dir), t.holidays)


# Store demand around holidays relative to the weekday mean (DuckDB).
HOLIDAY_EFFECT_SQL = f"""
WITH totals AS (SELECT store, date, sum(qty) AS total FROM ({DAILY_DEMAND_SQL}) GROUP BY store, date),
wd AS (SELECT store, isodow(date) AS wd, avg(total) AS wd_mean FROM totals GROUP BY store, isodow(date)),
around AS (SELECT k AS day_offset, CAST(h.holiday_date + CAST(k AS INT) AS DATE) AS date
           FROM (SELECT DISTINCT holiday_date FROM holidays WHERE holiday_date IS NOT NULL) h, range(-3, 4) r(k))
SELECT t.store, CAST(a.day_offset AS INT) AS day_offset, count(*) AS days, avg(t.total / nullif(wd.wd_mean, 0)) AS mean_ratio
FROM around a JOIN totals t ON t.date = a.date JOIN wd ON wd.store = t.store AND wd.wd = isodow(t.date)
GROUP BY t.store, a.day_offset
"""


def _running_promotions(t: Tables, daily: DataFrame) -> DataFrame:
    """Promotion days within each store's sales history."""
    ranges = key_bounds(daily).select("store", F.col("first_date").alias("lo"), F.col("last_date").alias("hi"))
    return promotions.expand_promotions_within(t.promotions, ranges)


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store demand on each promotion's active days against the same weekdays of the four weeks before."""
    t = Tables(spark, data_dir)
    d = daily_table(t)
    return promotions.promotion_lift(d, _running_promotions(t, d))


def promotion_lift_by_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Promotion lift split by product tag: which promotions move which kinds of product."""
    t = Tables(spark, data_dir)
    d = daily_table(t)
    tagged = d.join(products.product_tag_rows(d.select("product")), "product")
    return promotions.promotion_lift(tagged, _running_promotions(t, d), by=("tag",))


def _lift_sql(totals: str, keys: str) -> str:
    """Promotion lift over daily totals with the given key columns (DuckDB)."""
    return f"""
WITH demand AS MATERIALIZED ({DAILY_DEMAND_SQL}),
totals AS ({totals}),
span AS (SELECT store, min(date) AS lo, max(date) AS hi FROM demand GROUP BY store),
running AS (
  SELECT DISTINCT p.store, p.promo_name, CAST(g.d AS DATE) AS date
  FROM promotions p JOIN span USING (store),
    generate_series(greatest(p.start_date, lo)::TIMESTAMP, least(p.end_date, hi)::TIMESTAMP, INTERVAL 1 DAY) g(d)
  WHERE p.start_date <= p.end_date),
active AS (SELECT {keys}, promo_name, date, total FROM running JOIN totals USING (store, date)),
days AS (
  SELECT {keys}, promo_name, date, total, count(*) AS refs, avg(ref_total) AS before
  FROM (SELECT a.*, CAST(a.date - CAST(7 * k AS INT) AS DATE) AS ref_date FROM active a, range(1, 5) r(k))
  JOIN (SELECT * EXCLUDE (date, total), date AS ref_date, total AS ref_total FROM totals) USING ({keys}, ref_date)
  ANTI JOIN (SELECT store, promo_name, date AS ref_date FROM running) USING (store, promo_name, ref_date)
  GROUP BY ALL),
compared AS (SELECT {keys}, promo_name, avg(total) AS mean_active, sum(refs) AS refs, avg(before) AS mean_before
             FROM days GROUP BY ALL)
SELECT {keys}, promo_name, count(*) AS active_days, any_value(mean_active) AS mean_active,
  CAST(coalesce(any_value(refs), 0) AS BIGINT) AS reference_days, any_value(mean_before) AS mean_before,
  any_value(mean_active) / nullif(any_value(mean_before), 0) - 1.0 AS lift
FROM active LEFT JOIN compared USING ({keys}, promo_name) GROUP BY {keys}, promo_name
"""


# Promotion lift per store and promotion name (DuckDB).
PROMOTION_LIFT_SQL = _lift_sql("SELECT store, date, sum(qty) AS total FROM demand GROUP BY ALL", "store")

_TAG_ROWS_SQL = " UNION ALL ".join(
    f"SELECT product, '{t[len('is_'):]}' AS tag FROM ({PRODUCT_TAGS_SQL}) WHERE {t} = 1" for t in TAG_PATTERNS
)

# Promotion lift per store, promotion name and product tag (DuckDB).
PROMOTION_LIFT_BY_TAG_SQL = _lift_sql(
    f"SELECT store, tag, date, sum(qty) AS total FROM demand JOIN ({_TAG_ROWS_SQL}) USING (product) GROUP BY ALL", "store, tag"
)
