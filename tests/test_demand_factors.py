"""Demand factors against a direct ridge solution over all rows, on demand made up for the test."""

from __future__ import annotations

import numpy as np

from doughcast.operators.history import demand_factors


def test_effects_match_the_direct_solution(spark):
    rng = np.random.default_rng(3)
    rows = [
        ("S1", product, float(rng.integers(0, 2)), float(rng.normal(15, 8)), 1.0, float(rng.normal(20, 5)))
        for product in ("A", "B") for _ in range(40)
    ] + [("S2", "A", 1.0, 3.0, 1.0, 7.0)]
    table = spark.createDataFrame(rows, "store string, product string, weekend double, temp double, fixed double, qty double")
    found = demand_factors(table, {"weekend": "w", "temp": "t", "fixed": "f"}).collect()
    assert len(found) == 3
    for r in found:
        own = np.array([x[2:] for x in rows if x[:2] == (r["store"], r["product"])])
        x = np.column_stack([np.ones(len(own)), own[:, :3]])
        want = np.linalg.solve(x.T @ x + np.diag([0, 1, 1, 1]), x.T @ own[:, 3])
        assert np.allclose([r["intercept"], r["w"], r["t"], r["f"]], want)
        assert r["f"] == 0 and r["days"] == len(own)


def test_empty_table_has_no_factors(spark):
    table = spark.createDataFrame([], "store string, product string, temp double, qty double")
    assert demand_factors(table, {"temp": "t"}).count() == 0
