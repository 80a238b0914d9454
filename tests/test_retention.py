"""Retention, active buyers and restated months (rows made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from builders import order, tables
from keelson.plans import retention
from oracle import assert_same, duckdb_frame

JAN, FEB, MAR, APR = (dt.date(2025, m, 1) for m in (1, 2, 3, 4))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_reports_match_their_sql(spark, folder):
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert assert_same(retention.customer_retention(spark, source), retention.CUSTOMER_RETENTION_SQL, source)
    assert assert_same(retention.monthly_sales_restatement(spark, source), retention.MONTHLY_SALES_RESTATEMENT_SQL, source)


def test_cohorts_by_hand(spark):
    orders = [order(1, 1, placed_at="2025-01-06"), order(2, 1, placed_at="2025-03-06"), order(3, 2, placed_at="2025-01-09"), order(4, 3, placed_at="2025-03-01"),
              order(5, None, placed_at="2024-01-01"), order(6, 2, placed_at="2025-02-01", status="draft")]
    rows = retention.customer_retention(spark, tables(spark, store_orders=orders)).collect()
    assert sorted(map(tuple, rows)) == [(JAN, 0, 2, 2, 1.0), (JAN, 1, 2, 0, 0.0), (JAN, 2, 2, 1, 0.5), (MAR, 0, 1, 1, 1.0)]


def test_restated_months_by_hand(spark):
    at = lambda month, day: dt.datetime(2025, month, day)
    orders = [
        order(1, placed_at="2025-01-06", total="10.00", updated_at=at(1, 7)), order(1, placed_at="2025-01-06", total="12.00", updated_at=at(2, 3)),
        order(2, placed_at="2025-01-08", total="5.00", updated_at=at(2, 1)),
        order(3, placed_at="2025-01-09", total="7.00", updated_at=at(1, 9)), order(3, placed_at="2025-01-09", status="cancelled", updated_at=at(3, 1)),
    ]
    rows = retention.monthly_sales_restatement(spark, tables(spark, store_orders=orders + orders[:1])).collect()
    assert [tuple(map(str, r)) for r in rows] == [("2025-01-01", "17.00", "17.00", "2", "2", "1", "1")]


def test_active_buyers_reuse_unchanged_months(spark):
    folder = tempfile.mkdtemp()
    orders = [order(i, i % 900, placed_at=f"2025-0{1 + i % 2 * 3}-06") for i in range(3000)]
    run = lambda rows: {r.month: tuple(r)[1:] for r in retention.active_customers_by_month(spark, tables(spark, store_orders=rows), folder).collect()}
    first = run(orders)
    near = lambda found, exact: all(abs(a - b) <= 0.02 * b for a, b in zip(found, exact, strict=True))
    assert near(first[JAN], (450, 450, 450)) and near(first[FEB], (0, 450, 450)) and near(first[APR], (450, 450, 900)) and len(first) == 4
    assert run(orders) == first
    assert near(run([*orders, order(9000, 5000, placed_at="2025-04-01")])[APR], (451, 451, 901))
    runs = sorted(os.listdir(folder))
    kept = [{r.month: r.mark for r in spark.read.parquet(os.path.join(folder, d)).collect()} for d in runs if d.startswith("run-")]
    assert len({k[JAN] for k in kept}) == 1 and len({k[APR] for k in kept}) == 2


def test_active_buyers_are_near_the_exact_counts(spark, sf001):
    exact = duckdb_frame(f"WITH {retention._PURCHASES_SQL} SELECT month, count(DISTINCT customer_id) AS n FROM purchases GROUP BY 1", sf001)
    found = {r.month: r.buyers_1m for r in retention.active_customers_by_month(spark, sf001, tempfile.mkdtemp()).collect()}
    assert all(abs(found[m.date()] - n) <= 0.02 * n for m, n in zip(exact["month"], exact["n"], strict=True))
