"""Monthly sales read each date once and hold few lines in memory."""

from __future__ import annotations

import re

from keelson.operators import sizing
from keelson.plans import base
from keelson.sources.tables import RetailTables


def test_dates_are_read_before_orders_meet_their_lines(spark, sf001):
    plan = base.monthly_sales(RetailTables.of(spark, sf001))._jdf.queryExecution().optimizedPlan().toString()
    assert "placed_at" in plan
    assert "placed_at" not in plan[: plan.rindex("Window [")]


def test_repeated_lines_are_found_without_a_hash_table(spark, sf001):
    lines = base.lines_distinct(RetailTables.of(spark, sf001))
    assert "HashAggregate" not in lines._jdf.queryExecution().executedPlan().toString()
    stored = spark.read.parquet(f"{sf001}/order_items.parquet").select(*lines.columns)
    assert lines.count() == stored.distinct().count() == lines.distinct().count()


def test_a_larger_table_has_more_tasks_not_larger_ones(spark, sf001, monkeypatch):
    monkeypatch.setattr(base, "tasks_for", lambda df: sizing.tasks_for(df, rows=100))
    tables = RetailTables.of(spark, sf001)
    tasks = -(-tables.order_items.count() // 100)
    assert tasks > spark.sparkContext.defaultParallelism
    shuffles = re.findall(r"Exchange hashpartitioning\((?:order_id|id)#\d+L?, (\d+)\)", base.monthly_sales(tables)._jdf.queryExecution().executedPlan().toString())
    # Lines and orders are each dealt once, and meet as they are.
    assert shuffles == [str(tasks)] * 2
