"""Offers, their backtest, payments and the demand model on small made-up tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from builders import line, order, product, tables, variant
from keelson.plans import demand_model, payments


def test_payments_are_counted_once_and_by_status(spark):
    paid = lambda id, order_id, amount, status: {"id": id, "order_id": order_id, "method": "pix", "amount": Decimal(amount), "status": status}
    rows = [paid(1, 1, "4.00", "approved")] * 2 + [paid(2, 1, "4.00", "approved"), paid(3, 1, "9.00", "refused"), paid(4, 9, "5.00", "pending")]
    t = tables(spark, store_orders=[order(1, total=" 10.00 "), order(2, total="x")], payments=rows)
    found = {r.order_id: r for r in payments.order_payment_reconciliation(spark, t).collect()}
    assert set(found) == {1, 2, 9}
    assert (found[1].approved_amount, found[1].balance) == (Decimal("8.00"), Decimal("2.00"))
    assert (found[2].order_total, found[2].balance, found[2].approved_amount) == (None, None, 0)
    assert (found[9].status, found[9].pending_amount, found[9].balance) == (None, Decimal("5.00"), None)


def test_later_months_do_not_change_a_forecast(spark):
    def forecasts(last_units: str) -> dict:
        days = [dt.date(2023 + m // 12, m % 12 + 1, 5) for m in range(39)]
        orders = [order(i, placed_at=f"{d} 10:00:00") for i, d in enumerate(days)]
        lines = [line(10 * i + p, i, p, str((i * p) % 7 + 1)) for i in range(39) for p in range(1, 5)]
        lines[-1]["quantity"] = last_units
        t = tables(spark, products=[product(p, f"P{p}") for p in range(1, 5)], product_variants=[variant(p, p) for p in range(1, 5)],
                   store_orders=orders, order_items=lines)
        return {(r.product_id, r.month): r.model_forecast for r in demand_model.demand_model_backtest(spark, t).collect()}

    assert len(forecasts("1")) == 12
    assert forecasts("1") == forecasts("5000")


def test_too_few_months_give_no_model_forecast(spark):
    days = [dt.date(2023 + m // 12, m % 12 + 1, 5) for m in range(39)]
    t = tables(spark, products=[product(1, "P1")], product_variants=[variant(1, 1)],
               store_orders=[order(i, placed_at=f"{d} 10:00:00") for i, d in enumerate(days)], order_items=[line(i, i, 1, "2") for i in range(39)])
    rows = demand_model.demand_model_backtest(spark, t).collect()
    assert rows and all(r.model_forecast is None and r.baseline_forecast == 2 for r in rows)
