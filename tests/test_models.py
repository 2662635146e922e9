"""Boosting against plain numpy, and fitting, saving and scoring of models on the smallest tables."""

from __future__ import annotations

import datetime as dt
import os
import pickle

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from doughcast.plans import model_jobs
from doughcast.plans.model_inputs import input_names, with_past_sales, with_store_rules
from doughcast.sources.tables import Tables
CUTOFF = "2025-10-03"


@pytest.fixture(scope="module")
def small():
    return os.path.join(data_root(), "sf0.001")


@pytest.mark.parametrize("job", [model_jobs.backtest_forecast, model_jobs.input_group_value])
def test_rows_of_many_models_carry_bins_instead_of_features(spark, small, monkeypatch, job):
    class Seen(Exception):
        pass

    def look(rows, names, settings, ready=()):
        assert {"month", "is_holiday"} <= set(ready)
        assert not {"month", "is_holiday"} & set(rows.columns)
        raise Seen

    monkeypatch.setattr(model_jobs, "fit_models", look)
    with pytest.raises(Seen):
        job(spark, small)


def test_past_sales_and_store_rules_are_model_inputs(spark, small):
    t = Tables(spark, small)
    daily = model_jobs.daily_table(t)
    keys = daily.where("date between '2025-06-01' and '2025-08-31'").select("store", "date", "product", "qty")
    past = with_past_sales(keys, daily)
    row = past.where("past_last_week > 0").first()
    before = daily.where(
        (F.col("store") == row["store"]) & (F.col("product") == row["product"]) & (F.col("date") == F.lit(row["date"] - dt.timedelta(7)))
    ).first()
    assert past.count() == keys.count() and row["past_last_week"] == before["qty"]
    rules = with_store_rules(t, keys)
    columns = [c for c in rules.columns if c.startswith("rule_")]
    assert columns and rules.count() == keys.count()
    assert rules.where(" or ".join(f"{c} != 0" for c in columns)).count() > 0
    assert set(columns) <= set(input_names(rules))


def test_trial_stores_beat_the_baseline(spark, small):
    found = model_jobs.check_trial_stores(spark, small).collect()
    assert len(found) == 2 * Tables(spark, small).trial_demand.select("trial_store").distinct().count()
    assert all(r["model_mse"] < r["baseline_mse"] and r["holdout_rows"] == 9 * 28 for r in found)
