"""Properties of the monthly series and the walk-forward forecast."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from keelson.functions import parse_decimal_text, parse_order_timestamp
from keelson.plans import demand
from keelson.plans.base import lines_with_product, valid_lines
from keelson.sources.tables import RetailTables


def test_gap_filling_keeps_totals(spark, sf001):
    t = RetailTables.of(spark, sf001)
    filled = demand.monthly_demand_all_products(spark, t).groupBy("product_id").agg(F.sum("actual").alias("a"))
    lines = lines_with_product(valid_lines(t), t).where(parse_order_timestamp("placed_at").isNotNull())
    raw = lines.withColumn("quantity", parse_decimal_text("quantity", 18, 3)).dropna(subset=["quantity"]).groupBy("product_id").agg(F.sum("quantity").cast("double").alias("q"))
    mismatches = filled.join(raw, "product_id", "full").where(
        F.col("a").isNull() | F.col("q").isNull() | (F.abs(F.col("a") - F.col("q")) > 1e-6)
    )
    assert mismatches.count() == 0


def test_changing_a_month_never_changes_its_own_or_earlier_forecasts(spark):
    rng = random.Random(7)
    months = [dt.date(2024 + (m // 12), m % 12 + 1, 1) for m in range(12)]
    base = [float(rng.randint(0, 90)) for _ in months]
    rows = [(0, m, v) for m, v in zip(months, base)]
    for k in range(len(months)):
        changed = list(base)
        changed[k] += 1000.0
        rows += [(k + 1, m, v) for m, v in zip(months, changed)]
    series = spark.createDataFrame(rows, "k int, month date, actual double")
    scored = demand.backtest_series(series, ["k"], months, 3).select("k", "month", "forecast").collect()
    forecast = {(r.k, r.month): r.forecast for r in scored}
    for k in range(len(months)):
        for i, m in enumerate(months):
            if i <= k:
                assert forecast[(k + 1, m)] == forecast[(0, m)]
        later = [m for i, m in enumerate(months) if k < i <= k + 3 and i >= 3]
        for m in later:
            assert forecast[(k + 1, m)] != forecast[(0, m)]
