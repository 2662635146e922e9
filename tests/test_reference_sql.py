"""Every deterministic job against its reference SQL in DuckDB, on the small and the dirty tables."""

from __future__ import annotations

import os

import pytest

from conftest import assert_same_rows, data_root
from doughcast.plans import demand_jobs, feature_jobs, sales_jobs, validation_jobs

# (job module, job name); the reference SQL is the module's <NAME>_SQL constant.
JOBS = [
    (sales_jobs, n)
    for n in (
        "clean_sales", "sales_rejects", "daily_demand", "product_catalog", "forecast_products",
        "history_bounds", "trailing_baseline", "filter_period", "filter_product", "store_catalog",
        "unknown_stores", "order_output", "dedupe_keep_first",
    )
] + [
    (validation_jobs, n)
    for n in (
        "latest_forecast", "join_actuals_forecast", "forecast_errors", "attach_baseline", "r2_pooled",
        "r2_daily_mean", "validate_forecast", "format_report", "daily_comparison", "error_rows",
        "validation_by_product", "weekly_validation_history", "weekly_actual_vs_baseline",
        "accuracy_by_category", "order_cost_of_error",
    )
] + [
    (feature_jobs, n)
    for n in (
        "calendar_features", "nearest_holiday", "holiday_features", "holiday_effect", "expand_promotions",
        "attach_promotions",
        "promotion_age", "promotion_lift", "promotion_lift_by_tag", "product_tags", "promotion_groups", "promotion_interactions", "finalize_features",
        "select_features", "flatten_weather", "union_weather", "weather_daily_table", "fill_weather_within_day",
        "plan_weather_ranges", "merge_prefer_right", "store_day_features", "training_rows", "prediction_grid",
        "encode_features",
    )
] + [
    (demand_jobs, n)
    for n in (
        "canonical_demand", "past_sales_features", "store_interaction_features", "weather_refetch_ranges",
    )
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("module,name", JOBS, ids=[n for _, n in JOBS])
def test_job_matches_reference_sql(spark, module, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(module, name)(spark, data_dir)
    assert_same_rows(df, getattr(module, name.upper() + "_SQL"), data_dir)
