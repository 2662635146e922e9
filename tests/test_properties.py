"""Properties: results do not depend on partitioning, and stores do not influence each other."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from conftest import data_root, normalized_rows
from doughcast.operators import sales, validation
from doughcast.plans import feature_jobs, sales_jobs, validation_jobs
from doughcast.sources.tables import Tables

JOBS = [
    sales_jobs.daily_demand, sales_jobs.dedupe_keep_first, sales_jobs.order_output,
    validation_jobs.validate_forecast, validation_jobs.weekly_validation_history,
    feature_jobs.nearest_holiday, feature_jobs.union_weather, feature_jobs.attach_promotions,
]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_result_independent_of_partitioning(spark, job):
    d = os.path.join(data_root(), "odd")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = normalized_rows(job(spark, d).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = normalized_rows(job(spark, d).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_one_store_never_changes_another_in_validation(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    stores = sorted(r["store"] for r in t.stores.select("store").collect())
    clean = sales.clean_lines(t.pos_lines)
    full = {r["store"]: r for r in validation.validate_forecast(
        clean, t.forecasts, t.stores, "2025-10-20", "2025-10-27").collect()}
    only = stores[0]
    alone = validation.validate_forecast(
        clean.where(F.col("store") == only), t.forecasts.where(F.col("store") == only), t.stores,
        "2025-10-20", "2025-10-27",
    ).collect()
    assert len(alone) == 1 and alone[0] == full[only]


def test_cleaning_partitions_every_line(spark):
    t = Tables(spark, os.path.join(data_root(), "odd"))
    kept = {r["line_id"] for r in sales.clean_sales(t.pos_lines).select("line_id").collect()}
    dropped = {r["line_id"] for r in sales.sales_rejects(t.pos_lines).select("line_id").collect()}
    every = {r["line_id"] for r in t.pos_lines.select("line_id").distinct().collect()}
    assert not kept & dropped and kept | dropped == every
