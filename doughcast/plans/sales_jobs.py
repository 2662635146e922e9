"""Sales jobs over a data folder: cleaning, quarantine, daily demand, catalogues and filters.

Each job takes ``(spark, data_dir, ...)`` and returns a DataFrame without
running it. SQL constants beside the jobs state the same results for DuckDB
over the raw tables; the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from doughcast.operators import sales
from doughcast.session import data_key, job_dir, store_table
from doughcast.sources.tables import Tables

# Default query parameters.
PERIOD_START = "2025-10-20"
PERIOD_END = "2025-10-27"
DAYS_PRIOR = 7
DEFAULT_PRODUCT = "시그니처 글레이즈드"


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, checked sales lines, one per distinct line_id."""
    return sales.clean_sales(Tables(spark, data_dir).pos_lines)


def sales_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cleaning drops, with the first failing check."""
    return sales.sales_rejects(Tables(spark, data_dir).pos_lines)


def write_sales_rejects(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Write the quarantine table (overwriting) and return it as read back."""
    out = out_path or job_dir(spark, "sales_rejects", data_key(data_dir))
    return store_table(spark, sales_rejects(spark, data_dir), out)


def clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean lines with copies still present, for jobs that aggregate them."""
    return sales.clean_lines(Tables(spark, data_dir).pos_lines)


def daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Units per store, date and product: the sum of every clean line."""
    return sales.daily_demand(clean(spark, data_dir))


def product_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product names per store as the product list shows them, from raw lines."""
    return sales.product_catalog(Tables(spark, data_dir).pos_lines)


def forecast_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products a store's forecast covers: any product with a clean line."""
    return sales.forecast_products(clean(spark, data_dir))


def history_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last clean sale date and number of sale days per store."""
    return sales.history_bounds(clean(spark, data_dir))


def trailing_baseline(
    spark: SparkSession, data_dir: str, start_date: str = PERIOD_START, days_prior: int = DAYS_PRIOR
) -> DataFrame:
    """Trailing-average baseline per store and product for a period start."""
    return sales.trailing_baseline(daily_demand(spark, data_dir), start_date, days_prior)


def filter_period(
    spark: SparkSession, data_dir: str, start_date: str = PERIOD_START, end_date: str = PERIOD_END
) -> DataFrame:
    """Clean sales lines within a period, both ends included."""
    return sales.filter_period(clean_sales(spark, data_dir), start_date, end_date)


def filter_product(spark: SparkSession, data_dir: str, product: str = DEFAULT_PRODUCT) -> DataFrame:
    """Clean sales lines of one product (exact name), or all with the sentinel."""
    return sales.filter_product(clean_sales(spark, data_dir), product)


def store_catalog(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Stores with model type, target transform and their number of clean lines.

    Asking for one ``store`` that is not in the catalogue raises ``ValueError``.
    """
    t = Tables(spark, data_dir)
    counts = sales.clean_sales(t.pos_lines).groupBy("store").agg(F.count(F.lit(1)).alias("sales_lines"))
    out = (
        t.stores.select("store", "store_name", "model_type", "log_target")
        .join(counts, "store", "left")
        .withColumn("sales_lines", F.coalesce(F.col("sales_lines"), F.lit(0)).cast("bigint"))
    )
    if store is not None:
        out = out.where(F.col("store") == store)
        if out.limit(1).count() == 0:
            raise ValueError(f"unknown store {store!r}")
    return out


# Tables that carry store codes, checked against the store catalogue.
STORE_KEYED_TABLES = ("pos_lines", "forecasts", "promotions", "weather_payloads", "pos_files")


def unknown_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store codes used by any fact or landing table but missing from the catalogue.

    Counts are partial aggregates per table before a left-anti join against
    the catalogue, so only distinct codes reach the join.
    """
    t = Tables(spark, data_dir)
    known = t.stores.select("store")
    parts = [
        getattr(t, name).groupBy("store").agg(F.count(F.lit(1)).alias("rows")).withColumn(
            "source_table", F.lit(name)
        )
        for name in STORE_KEYED_TABLES
    ]
    counts = parts[0]
    for p in parts[1:]:
        counts = counts.unionByName(p)
    return counts.join(known, "store", "left_anti").select("store", "source_table", "rows")


def require_known_stores(spark: SparkSession, data_dir: str) -> None:
    """Raise when any table carries a store code missing from the catalogue."""
    bad = unknown_stores(spark, data_dir).orderBy("store", "source_table").collect()
    if bad:
        listed = ", ".join(f"{r['store']} in {r['source_table']}" for r in bad)
        raise ValueError(f"unknown store codes: {listed}")


def order_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily demand numbered per store by date then product, emitted in that order."""
    return sales.order_output(daily_demand(spark, data_dir))


def dedupe_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """First clean line per store, date and product; later lines are ignored."""
    return sales.first_line_per_key(clean(spark, data_dir)).select(
        "store", "date", "product", "line_id", "actual_qty"
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over the raw tables, used by the tests.

# White space as Java's Unicode-aware \s sees it, for RE2.
_WS = r"[\t\n\x0B\f\r\x{85}\pZ]"

# Clean lines with copies still present (DuckDB).
CLEAN_LINES_SQL = rf"""
SELECT line_id, store, date, product, product_code, qty FROM (
  SELECT line_id, store, product_name AS product, nullif(product_code, '') AS product_code,
    CASE WHEN regexp_full_match(qt, '[+-]?\d+(\.\d+)?') THEN TRY_CAST(qt AS DOUBLE) END AS qty,
    CAST(try_strptime(
      CASE
        WHEN regexp_full_match(sd, '(\d{{4}})-(\d{{2}})-(\d{{2}})( \d{{2}}:\d{{2}}:\d{{2}})?')
          THEN regexp_replace(sd, '^(\d{{4}})-(\d{{2}})-(\d{{2}})$', '\1-\2-\3 00:00:00')
        WHEN regexp_full_match(sd, '(\d{{4}})/(\d{{2}})/(\d{{2}})( \d{{2}}:\d{{2}}:\d{{2}})?')
          THEN regexp_replace(regexp_replace(sd, '^(\d{{4}})/(\d{{2}})/(\d{{2}})', '\1-\2-\3'), '^(\d{{4}}-\d{{2}}-\d{{2}})$', '\1 00:00:00')
        WHEN regexp_full_match(sd, '(\d{{4}})(\d{{2}})(\d{{2}})( \d{{2}}:\d{{2}}:\d{{2}})?')
          THEN regexp_replace(regexp_replace(sd, '^(\d{{4}})(\d{{2}})(\d{{2}})', '\1-\2-\3'), '^(\d{{4}}-\d{{2}}-\d{{2}})$', '\1 00:00:00')
      END, '%Y-%m-%d %H:%M:%S') AS DATE) AS date
  FROM (
    SELECT *, regexp_replace(sale_date, '^{_WS}+|{_WS}+$', '', 'g') AS sd,
              regexp_replace(qty, '^{_WS}+|{_WS}+$', '', 'g') AS qt
    FROM pos_lines
  )
) WHERE date IS NOT NULL AND product IS NOT NULL AND product <> '' AND qty IS NOT NULL
"""

# One row per distinct clean line_id (DuckDB).
CLEAN_SALES_SQL = f"SELECT DISTINCT * FROM ({CLEAN_LINES_SQL})"

# Daily units per store, date and product (DuckDB).
DAILY_DEMAND_SQL = f"""
SELECT store, date, product, sum(qty) AS qty, count(*) AS lines
FROM ({CLEAN_SALES_SQL}) GROUP BY store, date, product
"""

# Quarantined lines with the first failing check (DuckDB).
SALES_REJECTS_SQL = f"""
SELECT DISTINCT p.line_id, p.store, p.sale_date, p.product_name, p.qty,
  CASE
    WHEN c.date IS NULL THEN 'bad_date'
    WHEN p.product_name IS NULL OR p.product_name = '' THEN 'no_product'
    ELSE 'bad_qty' END AS reason
FROM pos_lines p
LEFT JOIN (SELECT DISTINCT line_id, date FROM ({CLEAN_LINES_SQL.replace(
    "WHERE date IS NOT NULL AND product IS NOT NULL AND product <> '' AND qty IS NOT NULL", "")})) c
  ON p.line_id = c.line_id
WHERE p.line_id NOT IN (SELECT line_id FROM ({CLEAN_LINES_SQL}))
"""

# Distinct names per store from raw lines with their code-point position (DuckDB).
PRODUCT_CATALOG_SQL = """
SELECT store, product, CAST(row_number() OVER (PARTITION BY store ORDER BY product COLLATE "binary") AS INT) AS position
FROM (SELECT DISTINCT store, product_name AS product FROM pos_lines
      WHERE product_name IS NOT NULL AND product_name <> '')
"""

# Distinct clean products per store with their position (DuckDB).
FORECAST_PRODUCTS_SQL = f"""
SELECT store, product, CAST(row_number() OVER (PARTITION BY store ORDER BY product COLLATE "binary") AS INT) AS position
FROM (SELECT DISTINCT store, product FROM ({CLEAN_LINES_SQL}))
"""

# First and last clean date per store (DuckDB).
HISTORY_BOUNDS_SQL = f"""
SELECT store, min(date) AS first_date, max(date) AS last_date, count(DISTINCT date) AS days
FROM ({CLEAN_LINES_SQL}) GROUP BY store
"""

# Trailing baseline for 2025-10-20 with a 7-day look-back (DuckDB).
TRAILING_BASELINE_SQL = f"""
SELECT store, product, round_even(avg(qty), 0) AS baseline_qty, CAST(count(*) AS INT) AS days_with_sales
FROM ({DAILY_DEMAND_SQL})
WHERE date >= DATE '{PERIOD_START}' - INTERVAL {DAYS_PRIOR} DAY AND date < DATE '{PERIOD_START}'
GROUP BY store, product
"""

# Clean lines of the default period (DuckDB).
FILTER_PERIOD_SQL = f"""
SELECT * FROM ({CLEAN_SALES_SQL}) WHERE date BETWEEN DATE '{PERIOD_START}' AND DATE '{PERIOD_END}'
"""

# Clean lines of the default product (DuckDB).
FILTER_PRODUCT_SQL = f"""
SELECT * FROM ({CLEAN_SALES_SQL}) WHERE product = '{DEFAULT_PRODUCT}'
"""

# Store catalogue with clean line counts (DuckDB).
STORE_CATALOG_SQL = f"""
SELECT s.store, s.store_name, s.model_type, s.log_target, coalesce(c.n, 0) AS sales_lines
FROM stores s LEFT JOIN (SELECT store, count(*) AS n FROM ({CLEAN_SALES_SQL}) GROUP BY store) c
  ON s.store = c.store
"""

# Store codes missing from the catalogue, per source table (DuckDB).
UNKNOWN_STORES_SQL = " UNION ALL ".join(
    f"SELECT store, '{t}' AS source_table, count(*) AS rows FROM {t} "
    f"WHERE store NOT IN (SELECT store FROM stores) GROUP BY store"
    for t in STORE_KEYED_TABLES
)

# Daily demand numbered per store (DuckDB).
ORDER_OUTPUT_SQL = f"""
SELECT store, date, product, qty,
  row_number() OVER (PARTITION BY store ORDER BY date, product COLLATE "binary") AS rn
FROM ({DAILY_DEMAND_SQL})
"""

# First clean line per key (DuckDB).
DEDUPE_KEEP_FIRST_SQL = f"""
SELECT store, date, product, min(line_id) AS line_id, arg_min(qty, line_id) AS actual_qty
FROM ({CLEAN_LINES_SQL}) GROUP BY store, date, product
"""
