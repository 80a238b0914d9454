"""Customer rankings: mean ticket and category diversity, top customers, cohort category.

These reports count current orders of every status (the models use only
valid ones). The mean ticket is taken per order before any line join, so
orders with many lines do not weigh more.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import parse_decimal_text
from keelson.plans import sqltext as q
from keelson.operators.sizing import bounded_broadcast
from keelson.plans.base import (
    DIMENSION_BROADCAST_ROWS,
    lines_any,
    line_tasks,
    lines_distinct,
    lines_with_product,
    orders_current,
    products_dim,
)
from keelson.sources.tables import RetailTables


def customer_ticket_diversity(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Per customer: mean current-order total and distinct categories bought.

    One pass over current orders: the lines are first reduced to one row per
    order (its set of categories and how many lines matched a product, a
    bounded per-order aggregate), joined to the order on ``order_id`` (both
    sides are partitioned on it), then exploded so that each order carries
    its total exactly once (on its first category row). The final aggregate
    per customer plans the distinct count with a partial aggregate on
    ``(customer_id, category_id)``, so a very large customer sends at most
    one row per category and partition through the shuffle. Lines are not
    de-duplicated: repeats change neither a set nor a "matched" flag.
    """
    t = RetailTables.of(spark, source)
    orders = orders_current(t).where(F.col("customer_id").isNotNull()).select(
        F.col("id").alias("order_id"), "customer_id", parse_decimal_text("total", 18, 2).alias("total")
    )
    matched = lines_with_product(lines_any(t), t).join(products_dim(t), F.col("product_id") == F.col("p_id"))
    per_order = matched.groupBy("order_id").agg(
        F.collect_set("category_id").alias("categories"), F.count(F.lit(1)).alias("matched")
    )
    rows = orders.join(per_order, "order_id", "left").select(
        "customer_id", "total", "matched", F.posexplode_outer("categories").alias("pos", "category_id")
    )
    order_total = F.when(F.col("pos").isNull() | (F.col("pos") == 0), F.col("total"))
    per_customer = rows.groupBy("customer_id").agg(
        F.round(F.try_divide(F.sum(order_total), F.count(order_total)), 2).cast("decimal(18,2)").alias("avg_ticket"),
        F.count_distinct("category_id").alias("category_diversity"),
        F.max("matched").alias("_matched"),
    )
    return per_customer.where(F.col("_matched") > 0).select("customer_id", "avg_ticket", "category_diversity")


CUSTOMER_TICKET_DIVERSITY_SQL = f"""
WITH {q.CURRENT_ORDERS}, {q.DISTINCT_LINES},
tk AS (
  SELECT customer_id, {q.avg_half_up_2(q.decimal_text('total', 18, 2))} AS avg_ticket
  FROM cur WHERE customer_id IS NOT NULL GROUP BY customer_id
),
cat AS (
  SELECT o.customer_id, count(DISTINCT p.category_id)::BIGINT AS category_diversity
  FROM cur o JOIN lines l ON l.order_id = o.id
  JOIN product_variants v ON v.id = l.product_variant_id
  JOIN products p ON p.id = v.product_id
  WHERE o.customer_id IS NOT NULL GROUP BY o.customer_id
)
SELECT tk.customer_id, tk.avg_ticket, cat.category_diversity FROM tk JOIN cat USING (customer_id)
"""


def top_diverse_customers(
    spark: SparkSession, source: str | RetailTables, min_categories: int = 13, top_n: int = 10
) -> DataFrame:
    """Highest rounded mean tickets among customers with enough categories.

    Ties go to the lower customer id. The sort is a top-k
    (``TakeOrderedAndProject``); ranks are numbered over the k rows only.
    """
    base = customer_ticket_diversity(spark, source).where(F.col("category_diversity") >= min_categories)
    top = base.orderBy(F.col("avg_ticket").desc(), F.col("customer_id").asc()).limit(top_n)
    rank = F.row_number().over(Window.orderBy(F.col("avg_ticket").desc(), F.col("customer_id").asc()))
    return top.select(rank.cast("int").alias("rank"), "customer_id", "avg_ticket", "category_diversity")


TOP_DIVERSE_CUSTOMERS_SQL = f"""
WITH d AS ({CUSTOMER_TICKET_DIVERSITY_SQL})
SELECT CAST(row_number() OVER (ORDER BY avg_ticket DESC, customer_id) AS INTEGER) AS rank, customer_id, avg_ticket, category_diversity
FROM d WHERE category_diversity >= 13 ORDER BY avg_ticket DESC, customer_id LIMIT 10
"""


def cohort_top_category(
    spark: SparkSession, source: str | RetailTables, min_categories: int = 13, top_n: int = 10
) -> DataFrame:
    """Category with the most units over all current orders of the top customers.

    The cohort has at most ``top_n`` customers (a ``limit``), so it is
    broadcast into a semi-join; only the cohort's orders and lines reach the
    unit sum.
    """
    t = RetailTables.of(spark, source)
    cohort = top_diverse_customers(spark, t, min_categories, top_n).select("customer_id")
    orders = (
        orders_current(t)
        .join(F.broadcast(cohort), "customer_id", "left_semi")
        .select(F.col("id").alias("order_id"))
    )
    tasks = line_tasks(t)
    lines = lines_distinct(t, tasks).join(orders.repartition(tasks, "order_id"), "order_id", "left_semi")
    units = lines_with_product(lines, t).join(products_dim(t), F.col("product_id") == F.col("p_id"))
    categories = t.categories.select(F.col("id").alias("category_id"), F.col("name").alias("category_name"))
    per_category = (
        units.groupBy("category_id")
        .agg(F.sum(parse_decimal_text("quantity", 18, 3)).cast("decimal(38,3)").alias("total_quantity"))
        .join(bounded_broadcast(categories, DIMENSION_BROADCAST_ROWS), "category_id")
    )
    return per_category.orderBy(F.col("total_quantity").desc_nulls_last(), F.col("category_id").asc()).limit(1).select(
        "category_id", "category_name", "total_quantity"
    )


COHORT_TOP_CATEGORY_SQL = f"""
WITH top AS ({TOP_DIVERSE_CUSTOMERS_SQL}), {q.CURRENT_ORDERS}, {q.DISTINCT_LINES}
SELECT p.category_id, c.name AS category_name,
       CAST(sum({q.decimal_text('l.quantity', 18, 3)}) AS DECIMAL(38,3)) AS total_quantity
FROM cur o JOIN top USING (customer_id)
JOIN lines l ON l.order_id = o.id
JOIN product_variants v ON v.id = l.product_variant_id
JOIN products p ON p.id = v.product_id
JOIN categories c ON c.id = p.category_id
GROUP BY p.category_id, c.name
ORDER BY total_quantity DESC NULLS LAST, p.category_id LIMIT 1
"""
