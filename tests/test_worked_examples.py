"""Small worked examples: purchase grids, similarities, neighbours, forecasts."""

from __future__ import annotations

import datetime as dt

import pytest

from keelson.operators.checks import DataCheckError
from keelson.plans import demand, recommend
from keelson.sources.tables import RetailTables

PAIRS = "customer_id long, product_id long, product_name string, purchased int"


def bought(spark, baskets: dict[int, str]):
    """Purchase pairs of made-up baskets, one letter for each product."""
    rows = [(customer, ord(x), f"Item {x}", 1) for customer, basket in baskets.items() for x in basket]
    return spark.createDataFrame(rows, PAIRS)


def test_grids_show_every_chosen_cell(spark):
    pairs = bought(spark, {7: "PQR", 8: "Q", 9: "RP"})
    ids = [ord(x) for x in "QRP"]
    wide = recommend.user_product_pivot(spark, None, ids, pairs).collect()
    assert {r.customer_id: "".join(str(r[str(i)]) for i in ids) for r in wide} == {7: "111", 8: "100", 9: "011"}
    tall = recommend.product_user_pivot(spark, None, [9, 8], pairs).collect()
    assert {chr(r.product_id): (r["9"], r["8"]) for r in tall} == {"P": (1, 0), "Q": (0, 1), "R": (1, 0)}


def test_similarity_is_shared_buyers_over_the_root_of_both_counts(spark):
    pairs = bought(spark, {1: "KM", 2: "KM", 3: "KN", 4: "K", 5: "N"})
    found = {chr(r.product_id) + chr(r.other_id): r.similarity for r in recommend.product_similarity(spark, None, pairs).collect()}
    want = {"KK": 1, "MM": 1, "NN": 1, "KM": 2 / 8**0.5, "MK": 2 / 8**0.5, "KN": 1 / 8**0.5, "NK": 1 / 8**0.5}
    assert found == pytest.approx(want, abs=1e-9)


def test_neighbours_of_a_named_product(spark):
    pairs = bought(spark, {1: "KM", 2: "KM", 3: "KN", 4: "K", 5: "N"})
    for name in (" item k\t", None):
        found = recommend.similar_products_by_name(spark, None, name, interactions=pairs).collect()
        assert [(r.rank, r.product_name) for r in found] == [(1, "Item M"), (2, "Item N")]
    with pytest.raises(DataCheckError):
        recommend.similar_products_by_name(spark, None, "Item Z", interactions=pairs)


def test_a_long_horizon_settles(spark):
    """Each step is the mean of the last three values; far ahead, they hardly change."""
    month = lambda k: dt.datetime(2025, k, 5)
    tables = RetailTables(spark, frames={
        "store_orders": spark.createDataFrame([(k, 1, "paid", f"2025-0{k}-05", month(k)) for k in (1, 2, 3)], "id long, customer_id long, status string, placed_at string, updated_at timestamp"),
        "order_items": spark.createDataFrame([(k, k, 4, str(q)) for k, q in ((1, 3), (2, 6), (3, 12))], "id long, order_id long, product_variant_id long, quantity string"),
        "product_variants": spark.createDataFrame([(4, 5)], "id long, product_id long"),
        "products": spark.createDataFrame([(5, "Item", 6)], "id long, name string, category_id long"),
    })
    found = [r.forecast for r in demand.future_demand_forecast(spark, tables, horizon=40).orderBy("step").collect()]
    assert found[:3] == pytest.approx([7, 25 / 3, 82 / 9]) and len(found) == 40
    assert found[-1] == pytest.approx((3 + 2 * 6 + 3 * 12) / 6)


def test_moving_average_example_and_mae(spark):
    months = [dt.date(2025, 10, 1), dt.date(2025, 11, 1), dt.date(2025, 12, 1), dt.date(2026, 1, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1)]
    series = spark.createDataFrame([(1, m, float(a)) for m, a in zip(months, [25, 54, 19, 76, 55, 51])], "k int, month date, actual double")
    rows = demand.backtest_series(series, ["k"], months[3:], 3).orderBy("month").collect()
    assert [round(r.forecast, 2) for r in rows] == [32.67, 49.67, 50.00]
    assert [round(r.absolute_error, 2) for r in rows] == [43.33, 5.33, 1.00]
    assert rows[0].months_used == "2025-10, 2025-11, 2025-12"
    assert rows[0].values_used == "25, 54, 19"
    mae = sum(r.absolute_error for r in rows) / 3
    assert round(mae, 2) == 16.56
    assert round(sum(r.forecast for r in rows), 2) == 132.33
