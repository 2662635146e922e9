"""Physical-plan checks: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import os
import re

import pytest

from conftest import data_root
from doughcast.plans import feature_jobs, sales_jobs, validation_jobs

JOBS = [
    sales_jobs.clean_sales, sales_jobs.daily_demand, sales_jobs.trailing_baseline, sales_jobs.order_output,
    validation_jobs.validate_forecast, validation_jobs.daily_comparison, validation_jobs.weekly_validation_history,
    feature_jobs.nearest_holiday, feature_jobs.store_day_features, feature_jobs.feature_table,
    feature_jobs.union_weather, feature_jobs.encode_features, feature_jobs.prediction_grid,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_python_or_cartesian(spark, job):
    plan = _plan(job(spark, os.path.join(data_root(), "sf0.001")))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_scan_reads_only_needed_columns(spark):
    df = validation_jobs.validate_forecast(spark, os.path.join(data_root(), "sf0.001"))
    plan = _plan(df)
    assert "source_file" not in plan and "exported_at" not in plan


def test_daily_demand_is_skew_safe(spark):
    """Copies are removed on columns that include line_id, and the per-key sum combines on the map side."""
    df = sales_jobs.daily_demand(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\([^)]*line_id", plan)
    assert "partial_sum" in plan


def test_period_is_filtered_before_copies_are_removed(spark):
    """The date filter stands below the shuffle, and hashing, not sorting, finds the copies."""
    df = sales_jobs.filter_period(spark, os.path.join(data_root(), "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan and "ObjectHashAggregate" not in plan
    assert "2025-10-20" in plan[plan.index("Exchange") :] and "Filter" not in plan[: plan.index("Exchange")]


def test_copies_are_removed_after_the_shuffle(spark):
    """Before it, a task would hold all lines that it reads, as hardly any line has a copy."""
    from doughcast.operators.sales import without_copies

    lines = spark.range(6).selectExpr("id % 4 AS line_id", "'S' || id % 4 AS store")
    found = without_copies(lines)
    planned = _plan(found)
    assert planned.count("Exchange") == 1 and "HashAggregate" not in planned.partition("Exchange")[2]
    assert sorted(r["line_id"] for r in found.collect()) == [0, 1, 2, 3]
