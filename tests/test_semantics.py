"""Edge cases of the reports' semantic rules, on small made-up tables."""

from __future__ import annotations

import datetime as dt
import uuid
from decimal import Decimal

import pytest

from builders import line, order, product, tables, variant
from keelson.operators.checks import DataCheckError
from keelson.plans import customers, demand, profiling, quality, recommend, sales_calendar


def test_totals_have_numeric_and_text_extremes(spark):
    t = tables(spark, store_orders=[order(1, total="9.50"), order(2, total="100.00"), order(3, total="25.00"), order(4, total="12.56")])
    r = profiling.order_profile(spark, t).first()
    assert (r.min_total, r.max_total) == (Decimal("9.50"), Decimal("100.00"))
    assert (r.min_total_text, r.max_total_text) == ("100.00", "9.50")
    assert r.avg_total == Decimal("36.77")


def test_mean_is_rounded_once(spark):
    rows = [order(i, total="0.01") for i in range(10_000)] + [order(10_000 + i, total="0.00") for i in range(10_001)]
    assert profiling.order_profile(spark, tables(spark, store_orders=rows)).first().avg_total == Decimal("0.00")


def test_empty_orders_profile(spark):
    r = profiling.order_profile(spark, tables(spark)).first()
    assert r.total_rows == 0 and r.min_total is None and r.avg_total is None


def test_latest_version_wins_and_repeats_collapse(spark):
    late = dt.datetime(2025, 2, 1)
    rows = [order(1, status="draft"), order(1, status="paid", updated_at=late), order(1, status="paid", updated_at=late), order(2)]
    t = tables(spark, store_orders=rows)
    state = {r.id: (r.status, r.versions) for r in profiling.orders_current_state(spark, t).collect()}
    assert state == {1: ("paid", 2), 2: ("paid", 1)}


def test_ticket_is_per_order_not_per_line(spark):
    t = tables(
        spark,
        store_orders=[order(1, total="100.00"), order(2, total="50.00")],
        order_items=[line(1, 1, 1), line(2, 1, 1), line(3, 1, 1), line(4, 2, 1)],
        product_variants=[variant(1, 1)],
        products=[product(1, "P")],
    )
    r = customers.customer_ticket_diversity(spark, t).first()
    assert (r.avg_ticket, r.category_diversity) == (Decimal("75.00"), 1)


def test_ties_at_the_cut_go_to_the_lower_customer(spark):
    orders = [order(i, customer_id=c, total="10.00") for i, c in enumerate([5, 3, 4], start=1)]
    lines = [line(i, i, 1) for i in range(1, 4)]
    t = tables(spark, store_orders=orders, order_items=lines, product_variants=[variant(1, 1)], products=[product(1, "P")])
    top = customers.top_diverse_customers(spark, t, min_categories=1, top_n=2).collect()
    assert [r.customer_id for r in top] == [3, 4]


def test_cancelled_orders_count_in_reports_not_in_models(spark):
    t = tables(
        spark,
        store_orders=[order(1, status="cancelled", channel="POS", total="40.00")],
        order_items=[line(1, 1, 1)],
        product_variants=[variant(1, 1)],
        products=[product(1, "P")],
    )
    assert customers.customer_ticket_diversity(spark, t).count() == 1
    assert sales_calendar.daily_pos_sales_filled(spark, t).first().daily_sales == Decimal("40.00")
    assert recommend.build_interactions(t).count() == 0
    with pytest.raises(DataCheckError):
        demand.moving_average_backtest(spark, t, name="P")


def test_weekday_mean_includes_zero_days(spark):
    # 2025-01-05 and 2025-01-12 are Sundays; one store sale of 100 on the first.
    t = tables(
        spark,
        store_orders=[order(1, channel="POS", total="100.00", placed_at="2025-01-05 09:00:00"), order(2, channel=" pos", total="7.00", placed_at="2025-01-12")],
    )
    days = sales_calendar.calendar_dimension(spark, t).collect()
    assert len(days) == 8 and days[0].weekday_number == 7 and days[0].weekday_name == "Domingo"
    means = {r.weekday_number: r.avg_daily_sales for r in sales_calendar.weekday_avg_sales(spark, t).collect()}
    assert means[7] == Decimal("50.00")
    assert means[1] == Decimal("0.00")


def test_no_orders_give_an_empty_calendar(spark):
    assert sales_calendar.calendar_dimension(spark, tables(spark)).count() == 0


def test_unreadable_dates_and_quantities_are_dropped(spark):
    t = tables(
        spark,
        store_orders=[order(1, placed_at="bad"), order(2, placed_at="2025-01-06T08:00:00"), order(3, placed_at=" 2025-01-07 ")],
        order_items=[line(1, 1, 1), line(2, 2, 1, "x"), line(3, 2, 1, "NaN"), line(4, 2, 1, " 2.000"), line(5, 3, 1, "1,5"), line(6, 3, 1, "-1")],
        product_variants=[variant(1, 1)],
        products=[product(1, "Cabo")],
    )
    got = {r.order_item_id: r.quantity for r in demand.product_sales_lines(spark, t, name="cabo").collect()}
    assert got == {4: Decimal("2.000"), 6: Decimal("-1.000")}


def test_names_match_ignoring_case_and_outer_space(spark):
    t = tables(
        spark,
        store_orders=[order(1), order(2)],
        order_items=[line(1, 1, 1), line(2, 2, 2)],
        product_variants=[variant(1, 1), variant(2, 2)],
        products=[product(1, "Cabo Azul"), product(2, "CABO AZUL\t")],
    )
    assert {r.product_id for r in demand.product_variants_by_name(spark, t, " cabo azul").collect()} == {1, 2}
    with pytest.raises(DataCheckError):
        recommend.resolve_product(spark, t, "cabo azul")
    with pytest.raises(DataCheckError):
        recommend.resolve_product(spark, t, "cabo verde")
    with pytest.raises(DataCheckError):
        demand.product_variants_by_name(spark, t, "cabo verde")
    ambiguous = quality_free_ambiguous(spark, t)
    assert ambiguous == [("cabo azul", 2, [1, 2])]


def quality_free_ambiguous(spark, t):
    return [(r.name_key, r.product_count, list(r.product_ids)) for r in recommend.ambiguous_product_names(spark, t).collect()]


def test_short_history_fails_the_single_series(spark):
    t = tables(
        spark,
        store_orders=[order(1, placed_at="2025-12-03"), order(2, placed_at="2026-01-03")],
        order_items=[line(1, 1, 1), line(2, 2, 1)],
        product_variants=[variant(1, 1)],
        products=[product(1, "P")],
    )
    with pytest.raises(DataCheckError):
        demand.moving_average_backtest(spark, t, name="P")
    missing = sorted(r.month for r in demand.missing_test_months(spark, t, name="P").collect())
    assert missing == [dt.date(2026, 2, 1), dt.date(2026, 3, 1)]


def test_all_products_backtest_leaves_short_history_null(spark):
    months = ["2025-10-02", "2025-11-02", "2025-12-02", "2026-01-02"]
    orders = [order(i + 1, placed_at=m) for i, m in enumerate(months)] + [order(9, placed_at="2026-01-05")]
    lines = [line(i + 1, i + 1, 1, str(q)) for i, q in enumerate([3, 6, 9, 1])] + [line(9, 9, 2)]
    t = tables(spark, store_orders=orders, order_items=lines, product_variants=[variant(1, 1), variant(2, 2)], products=[product(1, "A"), product(2, "B")])
    rows = {r.product_id: r for r in demand.moving_average_backtest_all_products(spark, t).collect()}
    assert rows[1].forecast == pytest.approx(6.0) and rows[1].month == dt.date(2026, 1, 1)
    assert rows[2].forecast is None
    future = [r.forecast for r in demand.future_demand_forecast(spark, t).where("product_id = 1").orderBy("step").collect()]
    assert future == pytest.approx([(6 + 9 + 1) / 3, (9 + 1 + 16 / 3) / 3, (1 + 16 / 3 + (9 + 1 + 16 / 3) / 3) / 3])


def test_null_customer_is_kept_in_pairs_but_never_a_buyer(spark):
    t = tables(
        spark,
        store_orders=[order(1, customer_id=None), order(2, customer_id=7), order(3, customer_id=8)],
        order_items=[line(1, 1, 1), line(2, 1, 2), line(3, 2, 1), line(4, 3, 2)],
        product_variants=[variant(1, 1), variant(2, 2)],
        products=[product(1, "A"), product(2, "B")],
    )
    pairs = recommend.build_interactions(t)
    assert pairs.where("customer_id IS NULL").count() == 2
    sims = recommend.product_similarity(spark, t).where("product_id <> other_id").count()
    assert sims == 0


def test_zero_scores_fill_a_short_ranking(spark):
    pairs = spark.createDataFrame(
        [(1, 1, "A", 1), (1, 2, "B", 1), (2, 3, "C", 1)], "customer_id long, product_id long, product_name string, purchased int"
    )
    ranked = recommend.similar_products(spark, None, target=1, top_n=2, interactions=pairs).collect()
    assert [(r.product_id, r.similarity) for r in ranked] == [(2, 1.0), (3, 0.0)]
    batch = recommend.similar_products_all(spark, None, top_n=2, interactions=pairs).where("target_id = 1").orderBy("rank").collect()
    assert [(r.product_id, r.similarity) for r in batch] == [(2, 1.0), (3, 0.0)]
    with pytest.raises(DataCheckError):
        recommend.similar_products(spark, None, target=99, interactions=pairs)


def test_checked_join_fails_on_a_repeated_right_key(spark):
    t = tables(spark, order_items=[line(1, 1, 1)], product_variants=[variant(1, 10), variant(2, 20), variant(2, 21)])
    with pytest.raises(DataCheckError):
        quality.checked_join(spark, t)
    with pytest.raises(DataCheckError):
        recommend.build_interactions(t)


def test_binary_check_lists_bad_cells(spark):
    pairs = spark.createDataFrame([(1, 1, "A", 1), (1, 2, "B", 2), (2, 2, "B", None)], "customer_id long, product_id long, product_name string, purchased int")
    bad = recommend.binary_matrix_check(spark, None, pairs).collect()
    assert sorted((r.customer_id, r.purchased) for r in bad) == [(1, 2), (2, None)]
    with pytest.raises(DataCheckError):
        recommend.binary_matrix_check(spark, None, pairs.drop("purchased"))


def test_faulty_cells_are_found_while_pairs_are_saved(spark):
    table = f"pairs_{uuid.uuid4().hex[:8]}"
    pairs = spark.createDataFrame([(1, 1, "rope", 1), (1, 2, "buoy", 2), (2, 1, "rope", None)], "customer_id long, product_id long, product_name string, purchased int")
    with pytest.raises(DataCheckError, match="^2 of"):
        recommend.save_interactions(pairs, table)
    assert {tuple(r) for r in recommend.binary_matrix_check(spark, None, spark.table(table)).collect()} == {(1, 2, 2), (2, 1, None)}
    assert recommend.save_interactions(pairs.where("purchased = 1"), table).count() == 1
