"""Saved outputs: pairs are reused unless refreshed and then replaced; staging keeps its runs (rows made up for the tests)."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import functions as F

from builders import line, order, product, tables, variant
from keelson.plans import recommend, staging


def _tables(spark, status):
    return tables(
        spark,
        store_orders=[order(1, customer_id=5, status=status)],
        order_items=[line(1, 1, 1)],
        product_variants=[variant(1, 1)],
        products=[product(1, 'Boia, "grande"\n')],
    )


def test_saved_pairs_are_reused_until_refresh(spark):
    path = f"pairs_{uuid.uuid4().hex[:8]}"
    first = recommend.interactions_reuse_or_build(spark, _tables(spark, "paid"), path)
    assert [(r.customer_id, r.product_id, r.product_name) for r in first.collect()] == [(5, 1, 'Boia, "grande"\n')]
    reused = recommend.interactions_reuse_or_build(spark, _tables(spark, "cancelled"), path)
    assert reused.count() == 1
    refreshed = recommend.interactions_reuse_or_build(spark, _tables(spark, "cancelled"), path, refresh=True)
    assert refreshed.count() == 0


def test_a_plain_read_of_the_saved_files_gives_the_last_run(spark):
    table = f"pairs_{uuid.uuid4().hex[:8]}"
    for customer in (5, 6):
        pairs = recommend.build_interactions(_tables(spark, "paid"))
        recommend.save_interactions(pairs.withColumn("customer_id", F.lit(customer).cast("long")), table)
    folder = spark.sql(f"DESCRIBE FORMATTED {table}").where("col_name = 'Location'").first()["data_type"]
    rows = spark.read.csv(folder, header=True, escape='"', multiLine=True).collect()
    assert [tuple(r) for r in rows] == [("6", "1", 'Boia, "grande"\n', "1")]


def test_staging_writes_typed_and_quarantined_rows(spark):
    out = tempfile.mkdtemp()
    t = tables(spark, store_orders=[order(1), order(2, placed_at="31/12/2024 10:00"), order(3, total="1,50")])
    typed = staging.staging_orders_typed(spark, t, out)
    assert [r.id for r in typed.collect()] == [1]
    quarantine = [d for d in os.listdir(os.path.join(out, "orders_quarantine")) if d.startswith("run-")]
    rows = spark.read.parquet(os.path.join(out, "orders_quarantine", quarantine[0])).collect()
    assert sorted((r.id, r.unreadable_column) for r in rows) == [(2, "placed_at"), (3, "subtotal")]
