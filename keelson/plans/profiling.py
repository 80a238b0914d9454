"""Profiles of the order data: one-row summaries, row counts and status mix."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import parse_decimal_text, parse_order_timestamp
from keelson.operators.current import current_orders_with_versions
from keelson.plans import sqltext as q
from keelson.plans.base import orders_current
from keelson.sources.tables import RetailTables


def _avg_half_up(col: str, scale: int = 2):
    """sum / count rounded half up; the division keeps 12 places before rounding."""
    return F.round(F.try_divide(F.sum(col), F.count(col)), scale)


def order_profile(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """One-row profile of current orders.

    Dates come from the placed-at text (unreadable text ignored). The total is
    profiled twice: numerically as ``decimal(18,2)``, and as text in binary
    order, where ``'9.50'`` sorts after ``'100.00'``.
    """
    t = RetailTables.of(spark, source)
    cur = orders_current(t).select(
        F.to_date(parse_order_timestamp("placed_at")).alias("placed_date"),
        parse_decimal_text("total", 18, 2).alias("total_num"),
        F.col("total").alias("total_text"),
    )
    return cur.agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.min("placed_date").alias("min_date"),
        F.max("placed_date").alias("max_date"),
        F.min("total_num").alias("min_total"),
        F.max("total_num").alias("max_total"),
        _avg_half_up("total_num").cast("decimal(18,2)").alias("avg_total"),
        F.min("total_text").alias("min_total_text"),
        F.max("total_text").alias("max_total_text"),
    )


ORDER_PROFILE_SQL = f"""
WITH {q.CURRENT_ORDERS},
c AS (
  SELECT {q.placed_date()} AS placed_date, {q.decimal_text('total', 18, 2)} AS total_num, total AS total_text FROM cur
)
SELECT count(*)::BIGINT AS total_rows, min(placed_date) AS min_date, max(placed_date) AS max_date,
       min(total_num) AS min_total, max(total_num) AS max_total, {q.avg_half_up_2('total_num')} AS avg_total,
       min(total_text COLLATE "binary") AS min_total_text, max(total_text COLLATE "binary") AS max_total_text
FROM c
"""


def order_date_range(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """First and last ``created_at`` over every stored order row."""
    t = RetailTables.of(spark, source)
    return t.store_orders.agg(
        F.min("created_at").alias("min_created_at"), F.max("created_at").alias("max_created_at")
    )


ORDER_DATE_RANGE_SQL = """
SELECT min(created_at) AS min_created_at, max(created_at) AS max_created_at FROM store_orders
"""

COUNTED_TABLES = ("customers", "store_orders", "order_items", "payments")


def table_row_counts(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Stored rows of the customer, order, line and payment tables, plus TOTAL.

    Each count is a metadata-only Parquet aggregate; the TOTAL row comes from a
    rollup over the four one-row counts.
    """
    t = RetailTables.of(spark, source)
    counts = [t.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count") for n in COUNTED_TABLES]
    stacked = reduce(DataFrame.unionByName, counts)
    rolled = stacked.rollup("table_name").agg(F.sum("row_count").cast("long").alias("row_count"))
    return rolled.select(F.coalesce("table_name", F.lit("TOTAL")).alias("table_name"), "row_count")


TABLE_ROW_COUNTS_SQL = """
WITH c AS (
  SELECT 'customers' AS table_name, count(*) AS row_count FROM customers
  UNION ALL SELECT 'store_orders', count(*) FROM store_orders
  UNION ALL SELECT 'order_items', count(*) FROM order_items
  UNION ALL SELECT 'payments', count(*) FROM payments
)
SELECT table_name, row_count::BIGINT AS row_count FROM c
UNION ALL SELECT 'TOTAL', sum(row_count)::BIGINT FROM c
"""


def order_status_counts(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Current orders per status text exactly as stored, most frequent first."""
    t = RetailTables.of(spark, source)
    return (
        orders_current(t)
        .where(F.col("status").isNotNull())
        .groupBy("status")
        .agg(F.count(F.lit(1)).alias("orders"))
        .orderBy(F.col("orders").desc(), F.col("status").asc())
    )


ORDER_STATUS_COUNTS_SQL = f"""
WITH {q.CURRENT_ORDERS}
SELECT status, count(*)::BIGINT AS orders FROM cur WHERE status IS NOT NULL
GROUP BY status ORDER BY orders DESC, status COLLATE "binary"
"""

OVERVIEW_TABLES = ("products", "product_variants", "store_orders", "order_items")


def dataset_overview(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Stored row and column counts of the tables the models read."""
    t = RetailTables.of(spark, source)
    parts = [
        t.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), "row_count", F.lit(len(t.table(n).columns)).alias("column_count")
        )
        for n in OVERVIEW_TABLES
    ]
    return reduce(DataFrame.unionByName, parts)


def orders_current_state(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Latest version of every order with its number of distinct versions."""
    t = RetailTables.of(spark, source)
    return current_orders_with_versions(t.store_orders)


ORDERS_CURRENT_STATE_SQL = f"""
WITH {q.CURRENT_ORDERS},
v AS (SELECT id, count(DISTINCT updated_at)::BIGINT AS versions FROM store_orders GROUP BY id)
SELECT cur.*, v.versions FROM cur JOIN v USING (id)
"""

DATASET_OVERVIEW_SQL = """
SELECT 'products' AS table_name, count(*)::BIGINT AS row_count, 10 AS column_count FROM products
UNION ALL SELECT 'product_variants', count(*)::BIGINT, 10 FROM product_variants
UNION ALL SELECT 'store_orders', count(*)::BIGINT, 13 FROM store_orders
UNION ALL SELECT 'order_items', count(*)::BIGINT, 8 FROM order_items
"""
