"""Small hand-worked cases, built in the test, that pin down the semantics of each operator."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from doughcast.operators import calendar, promotions, sales, validation, weather
from doughcast.operators.features import encode_features, prediction_grid
from doughcast.operators.products import product_tags

D = dt.date


def d(md: str) -> dt.date:
    m, day = md.split("-")
    return D(2025, int(m), int(day))


@pytest.fixture(scope="module")
def g1(spark):
    # Sales made up for the test, in export order (line_id order); the baseline sums
    # repeats, validation keeps the first.
    sales_rows = [
        ("10-12", "A", 100), ("10-13", "A", 2), ("10-18", "B", 3), ("10-19", "A", 1), ("10-19", "A", 2),
        ("10-19", "B", 4), ("10-20", "A", 10), ("10-20", "A", 99), ("10-20", "B", 20), ("10-20", "C", 0),
        ("10-21", "A", 4), ("10-21", "B", 6),
    ]
    clean = spark.createDataFrame(
        [(i + 1, "S1", d(md), p, None, float(q)) for i, (md, p, q) in enumerate(sales_rows)],
        "line_id bigint, store string, date date, product string, product_code string, qty double",
    )
    fc_rows = [("10-20", "A", 12), ("10-20", "B", 18), ("10-20", "C", 0), ("10-21", "A", 9), ("10-21", "B", 6),
               ("10-21", "D", 7)]
    forecasts = spark.createDataFrame(
        [(100 + i, "S1", d("10-20"), d(md), p, float(o) - 0.5 if o else 0.0, o,
          dt.datetime(2025, 10, 19, 21, 0)) for i, (md, p, o) in enumerate(fc_rows)],
        "forecast_id bigint, store string, base_date date, forecast_date date, product_name string, "
        "predicted_qty double, order_qty bigint, run_at timestamp_ntz",
    )
    stores = spark.createDataFrame([("S1", "boosted")], "store string, model_type string")
    return clean, forecasts, stores


def test_validation_golden(spark, g1):
    clean, forecasts, stores = g1
    actuals = validation.actual_rows(clean, "2025-10-20", "2025-10-21")
    joined = validation.join_actuals_forecast(actuals, validation.latest_forecast(forecasts), "2025-10-20", "2025-10-21")
    errs = {(r["date"], r["product"]): r for r in validation.forecast_errors(joined).collect()}
    assert len(errs) == 5
    a = errs[(d("10-20"), "A")]
    assert (a["actual_qty"], a["order_qty"], a["error"], a["ape"]) == (10.0, 12, 2.0, 0.2)
    assert round(a["smape"], 6) == 18.181818
    c = errs[(d("10-20"), "C")]
    assert c["ape"] is None and c["smape"] is None
    assert errs[(d("10-21"), "A")]["ape"] == 1.25

    daily = sales.daily_demand(clean)
    base = {(r["product"]): r["baseline_qty"] for r in sales.trailing_baseline(daily, "2025-10-20", 7).collect()}
    assert base == {"A": 2.0, "B": 4.0}

    comp = {r["date"]: r for r in validation.daily_comparison(joined, sales.trailing_baseline(daily, "2025-10-20")).collect()}
    assert (comp[d("10-20")]["actual_sales"], comp[d("10-20")]["model_prediction"], comp[d("10-20")]["avg_prediction"],
            comp[d("10-20")]["error"]) == (30, 30.0, 6.0, 0.0)
    assert (comp[d("10-21")]["actual_sales"], comp[d("10-21")]["model_prediction"], comp[d("10-21")]["error"]) == (10, 15.0, 5.0)

    rep = validation.validate_forecast(clean, forecasts, stores, "2025-10-20", "2025-10-21").first()
    assert round(rep["r2_weighted"], 6) == round(1 - 33 / 232, 6)
    assert round(rep["r2_daily"], 6) == 0.48
    assert rep["r2_weighted_display"] == "85.78%" and rep["r2_daily_display"] == "48.00%"
    assert rep["total_records"] == 5 and rep["missing_forecasts"] == 0

    only_b = validation.validate_forecast(clean, forecasts, stores, "2025-10-20", "2025-10-21", product="B").first()
    assert round(only_b["r2_weighted"], 6) == round(1 - 4 / 98, 6)
    assert only_b["r2_daily_display"] == "N/A"


def test_holiday_golden(spark):
    dates = ["09-30", "10-01", "10-02", "10-03", "10-04", "10-07"]
    sd = spark.createDataFrame([("S1", d(x)) for x in dates], "store string, date date")
    bounds = sd.groupBy("store").agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    stores = spark.createDataFrame([("S1", 2)], "store string, holiday_window int")
    # Invented holiday list; 10-05 is listed twice to check that repeats count once.
    hol = spark.createDataFrame([(d("10-03"),), (d("10-05"),), (d("10-05"),), (d("10-09"),)], "holiday_date date")
    near = calendar.nearest_holiday(sd, bounds, stores, hol)
    feats = {r["date"]: r for r in calendar.holiday_features(near).collect()}
    dist = {r["date"]: r["days_to_nearest_holiday"] for r in near.collect()}
    assert [dist[d(x)] for x in dates] == [-3, -2, -1, 0, 1, 2]
    expect = {"09-30": (0, 0, 0.0), "10-01": (0, 1, 0.0), "10-02": (0, 1, 0.5), "10-03": (1, 1, 1.0),
              "10-04": (0, 1, 0.5), "10-07": (0, 1, 0.0)}
    for x, e in expect.items():
        r = feats[d(x)]
        assert (r["is_holiday"], r["is_holiday_window"], r["holiday_weight"]) == e

    empty = spark.createDataFrame([], "holiday_date date")
    none = calendar.holiday_features(calendar.nearest_holiday(sd, bounds, stores, empty)).collect()
    assert all((r["is_holiday"], r["is_holiday_window"], r["holiday_weight"]) == (0, 0, 0.0) for r in none)


def test_promotions_golden(spark):
    promos = spark.createDataFrame(
        [(1, "S1", "a", None, d("10-01"), d("10-02")), (2, "S1", "a", "x", d("10-05"), d("10-05")),
         (3, "S1", "b", None, d("10-02"), d("10-03")), (4, "S1", "c", None, d("10-04"), d("10-01")),
         (3, "S1", "b", None, d("10-02"), d("10-03"))],
        "promo_id bigint, store string, promo_name string, promo_type string, start_date date, end_date date",
    )
    exp = promotions.expand_promotions(promos, "2025-09-01", "2025-10-31")
    rows = {(r["promo_name"], r["date"]): r["promo_type"] for r in exp.collect()}
    assert sorted(rows) == sorted([("a", d("10-01")), ("a", d("10-02")), ("a", d("10-05")),
                                   ("b", d("10-02")), ("b", d("10-03"))])
    assert rows[("a", d("10-01"))] == "" and rows[("a", d("10-05"))] == "x"
    ages = {(r["promo_name"], r["date"]): r["days_since_start"] for r in promotions.promotion_age(exp, promos).collect()}
    assert ages == {("a", d("10-01")): 0, ("a", d("10-02")): 1, ("a", d("10-05")): 4,
                    ("b", d("10-02")): 0, ("b", d("10-03")): 1}
    sd = spark.createDataFrame([("S1", d(x)) for x in ["09-30", "10-01", "10-02", "10-03", "10-04", "10-05"]],
                               "store string, date date")
    act = {r["date"]: (r["event_any"], r["active_names"]) for r in promotions.attach_promotions(sd, exp).collect()}
    assert act[d("09-30")] == (0, []) and act[d("10-02")] == (1, ["a", "b"]) and act[d("10-04")] == (0, [])
    wide = promotions.pivot_promotions(exp)
    assert "event_c" not in wide.columns and {"event_a", "event_b", "event_any"} <= set(wide.columns)


def test_product_tags_golden(spark):
    names = ["Glazed Donut", "아이스 아메리카노", "ColdBrew", "미니 도넛", "티라미수 도넛", "Mini Bag", "라운드　미니"]
    df = spark.createDataFrame([(n,) for n in names], "product string")
    tags = {r["product"]: r for r in product_tags(df).collect()}
    cols = ["is_donut", "is_glazed", "is_americano", "is_beverage", "is_round_mini"]
    expect = {
        "Glazed Donut": (1, 1, 0, 0, 0), "아이스 아메리카노": (0, 0, 1, 1, 0), "ColdBrew": (0, 0, 0, 1, 0),
        "미니 도넛": (1, 0, 0, 0, 1), "티라미수 도넛": (1, 0, 0, 1, 0), "Mini Bag": (0, 0, 0, 0, 0),
        "라운드　미니": (0, 0, 0, 0, 1),
    }
    for n, e in expect.items():
        assert tuple(tags[n][c] for c in cols) == e, n
        assert tags[n]["is_drink"] == tags[n]["is_beverage"] and tags[n]["is_set"] == 0


def test_weather_golden(spark):
    bounds = spark.createDataFrame([("S1", d("10-20"))], "store string, first_date date")
    plan = {r["source"]: (r["range_start"], r["range_end"])
            for r in weather.plan_weather_ranges(bounds, "2025-10-20", 7, "2025-10-24").collect()}
    assert plan == {"archive": (d("10-20"), d("10-22")), "forecast": (d("10-23"), d("10-26"))}

    payload = '{"daily":{"time":["2025-10-20","2025-10-21"],"temperature_2m_max":[18.5,null]}}'
    p = spark.createDataFrame(
        [(1, "S1", "archive", dt.datetime(2025, 10, 22), payload), (2, "S1", "archive", dt.datetime(2025, 10, 22), "{}"),
         (3, "S1", "forecast", dt.datetime(2025, 10, 22), '{"error": true}')],
        "payload_id bigint, store string, source string, fetched_at timestamp_ntz, payload string",
    )
    flat = sorted((r["date"], r["temp_max"], r["precip"]) for r in weather.flatten_weather(p).collect())
    assert flat == [(d("10-20"), 18.5, None), (d("10-21"), None, None)]

    rows = spark.createDataFrame(
        [(1, 0, "S1", "archive", dt.datetime(2025, 10, 1), d("10-01"), None, 1.0),
         (2, 0, "S1", "forecast", dt.datetime(2025, 10, 5), d("10-01"), 20.0, 2.0)],
        "payload_id bigint, pos int, store string, source string, fetched_at timestamp_ntz, date date, "
        "temp_max double, precip double",
    )
    u = weather.union_weather(rows).first()
    assert (u["source"], u["temp_max"], u["precip"]) == ("archive", None, 1.0)

    left = spark.createDataFrame([(1, 1.0), (2, 1.0), (3, None)], "k int, v double")
    right = spark.createDataFrame([(1, 2.0), (2, None), (3, 2.0)], "k int, v double")
    merged = {r["k"]: r["v"] for r in weather.merge_prefer_right(left, right, ["k"]).collect()}
    assert merged == {1: 2.0, 2: 1.0, 3: 2.0}

    same_day = spark.createDataFrame(
        [(1, 0, "S1", "archive", None, d("10-01"), 18.0, None), (2, 0, "S1", "archive", None, d("10-01"), None, None),
         (3, 0, "S1", "forecast", None, d("10-01"), 20.0, None)],
        "payload_id bigint, pos int, store string, source string, fetched_at timestamp_ntz, date date, "
        "temp_max double, precip double",
    )
    w = weather.fill_weather_within_day(same_day).first()
    assert (w["temp_max"], w["precip"], w["rows"]) == (20.0, None, 3)


def test_pivot_rejects_the_reserved_promotion_name(spark):
    active = spark.createDataFrame([("S1", "any", d("10-20"))], "store string, promo_name string, date date")
    with pytest.raises(ValueError, match="any"):
        promotions.pivot_promotions(active)
