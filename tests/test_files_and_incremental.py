"""Landed export files, forecast files, the streaming maintainer and the upsert, on rows the tests build."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from conftest import normalized_rows
from doughcast.operators import sales
from doughcast.plans.stream_jobs import merge_into_table, run_daily_demand_stream
from doughcast.streaming.daily_demand import POS_LINES_SCHEMA, upsert_daily_demand

FILES_SCHEMA = "file_id bigint, store string, path string, landed_at timestamp_ntz, content binary"


def _csv(rows, header=("일자", "상품명", "수량")) -> str:
    return "\r\n".join([",".join(header)] + [",".join(r) for r in rows]) + "\r\n"


@pytest.fixture(scope="module")
def landed(spark):
    # Made-up export lines: a refund, a bad date, an empty name and a junk quantity.
    rows = [("2025-10-01", "도넛", "3"), ("2025-10-01", "도넛", "-1"), ("bad", "도넛", "5"),
            ("2025-10-01", "", "2"), ("2025-10-02", "도넛", "x")]
    text = _csv(rows)
    quoted = _csv([("2025-10-03", '"Box, large\r\nwith note"', "2")])
    no_date = _csv([("도넛", "1")], header=("상품명", "수량"))
    files = [
        (1, "S1", "a.csv", text.encode("utf-8")),
        (2, "S1", "b.csv", b"\xef\xbb\xbf" + text.encode("utf-8")),
        (3, "S1", "c.csv", text.encode("euc-kr")),
        (4, "S1", "d.csv", quoted.encode("utf-8")),
        (5, "S1", "e.csv", no_date.encode("utf-8")),
    ]
    return spark.createDataFrame(
        [(i, s, p, dt.datetime(2025, 10, 5), bytearray(c)) for i, s, p, c in files], FILES_SCHEMA
    )


def _lines(spark, rows):
    return spark.createDataFrame(rows, POS_LINES_SCHEMA)


def _line(i, sale, product, qty, at):
    """A POS export line made up for the tests (some carry deliberately bad text)."""
    return (i, "S1", "f", sale, product, None, qty, at)


T1, T2, T3 = dt.datetime(2025, 10, 1, 23), dt.datetime(2025, 10, 2, 23), dt.datetime(2025, 10, 3, 23)


def test_upsert_is_idempotent_and_counts_copies_once(spark):
    old = [_line(1, "2025-10-01", "a", "2", T1), _line(2, "2025-10-01", "b", "1", T1)]
    new = [_line(1, "2025-10-01", "a", "2", T2), _line(3, "2025-10-01", "a", "5", T2), _line(4, "2025-09-01", "c", "1", T2)]
    hist = _lines(spark, old + new)
    existing = sales.daily_demand(sales.clean_lines(_lines(spark, old)))
    merged = upsert_daily_demand(existing, hist, _lines(spark, new))
    got = {(r["product"], r["date"]): (r["qty"], r["lines"], r["changed"]) for r in merged.collect()}
    assert got[("a", dt.date(2025, 10, 1))] == (7.0, 2, True)
    assert got[("b", dt.date(2025, 10, 1))] == (1.0, 1, False)
    assert got[("c", dt.date(2025, 9, 1))] == (1.0, 1, True)
    table = tempfile.mkdtemp(prefix="doughcast-upsert-")
    first = merge_into_table(spark, table, hist, _lines(spark, new))
    second = merge_into_table(spark, table, hist, _lines(spark, new))
    assert normalized_rows(first.drop("changed").collect()) == normalized_rows(second.drop("changed").collect())


def test_stream_restart_matches_batch(spark):
    root = tempfile.mkdtemp(prefix="doughcast-stream-")
    landing, state = os.path.join(root, "landing"), os.path.join(root, "state")
    batch1 = [_line(1, "2025-10-01", "a", "2", T1), _line(2, "2025-10-01", "b", " 1", T1), _line(9, "bad", "b", "1", T1)]
    batch2 = [_line(1, "2025-10-01", "a", "2", T2), _line(3, "2025-10-01", "a", "5", T2),
              _line(4, "20250901", "c", "1.0", T2)]
    batch3 = [_line(5, "2025/10/01", "b", "-1", T3)]
    _lines(spark, batch1).coalesce(1).write.parquet(os.path.join(landing, "b1"))
    first = run_daily_demand_stream(spark, os.path.join(landing, "*"), state)
    assert {r["product"]: r["qty"] for r in first.collect()} == {"a": 2.0, "b": 1.0}
    _lines(spark, batch2).coalesce(1).write.parquet(os.path.join(landing, "b2"))
    _lines(spark, batch3).coalesce(1).write.parquet(os.path.join(landing, "b3"))
    final = run_daily_demand_stream(spark, os.path.join(landing, "*"), state)
    expected = sales.daily_demand(sales.clean_lines(_lines(spark, batch1 + batch2 + batch3)))
    assert normalized_rows(final.collect()) == normalized_rows(expected.collect())


def test_stream_keeps_no_lines_in_memory_and_drops_late_copies(spark):
    from doughcast.streaming.daily_demand import read_daily_demand_table, start_daily_demand_stream

    root = tempfile.mkdtemp(prefix="doughcast-stream-")
    landing, table = os.path.join(root, "landing"), os.path.join(root, "table")
    for name, rows in (
        ("b1", [_line(1, "2025-08-31", "a", "2", T1), _line(2, "2025-09-01", "a", "4", T1)]),
        ("b2", [_line(1, "2025-08-31", "a", "2", T2), _line(3, "2025-08-31", "a", "1", T2)]),
    ):
        _lines(spark, rows).coalesce(1).write.parquet(os.path.join(landing, name))
        query = start_daily_demand_stream(spark, os.path.join(landing, "*"), table, os.path.join(root, "checkpoint"))
        query.awaitTermination()
        assert not query.lastProgress["stateOperators"]
    got = {str(r["date"]): (r["qty"], r["lines"]) for r in read_daily_demand_table(spark, table).collect()}
    assert got == {"2025-08-31": (3.0, 2), "2025-09-01": (4.0, 1)}


def test_stopped_batch_is_finished_from_its_staged_months(spark):
    """A batch stopped after a month was deleted, before its new files arrived, loses no row."""
    from doughcast.streaming.daily_demand import _stage, merge_batch, read_daily_demand_table

    table = os.path.join(tempfile.mkdtemp(prefix="doughcast-replay-"), "table")
    rows = lambda *r: spark.createDataFrame(r, "store string, date date, product string, qty double, lines long")
    day, other = dt.date(2025, 10, 1), dt.date(2025, 10, 2)
    merge_batch(spark, rows(("S1", day, "a", 1.0, 1), ("S1", other, "b", 2.0, 1)), table, 0)
    update = rows(("S1", day, "a", 5.0, 2))
    assert _stage(spark, update, table, os.path.join(table, "_staging", "batch=1"))
    os.rename(os.path.join(table, "month=2025-10"), os.path.join(table, "_lost"))
    merge_batch(spark, update, table, 1)
    assert {(r["product"], r["qty"]) for r in read_daily_demand_table(spark, table).collect()} == {("a", 5.0), ("b", 2.0)}


def test_doubled_demand_is_a_lift_of_one(spark):
    """Eight weeks of doubled sales; the promotion's own days are no reference. A store that sold 0 before has no lift."""
    from doughcast.operators.promotions import promotion_lift

    first = dt.date(2025, 1, 6)
    day = lambda i: first + dt.timedelta(days=i)
    sold = [("S1", day(i), "a", 20.0 if i >= 28 else 10.0) for i in range(84)] + [("S2", day(i), "a", float(i >= 28)) for i in range(35)]
    daily = spark.createDataFrame(sold, "store string, date date, product string, qty double")
    active = spark.createDataFrame([(s, "p", day(i)) for s in ("S1", "S2") for i in range(28, 84)], "store string, promo_name string, date date")
    found = {r["store"]: r for r in promotion_lift(daily, active).collect()}
    assert (found["S1"]["lift"], found["S1"]["active_days"]) == (1.0, 56) and found["S2"]["lift"] is None
