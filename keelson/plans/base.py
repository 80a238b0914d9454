"""Building blocks shared by the analyses.

* current orders: the latest version of every ``store_orders`` id;
* lines: ``order_items`` with exact repeats collapsed, or as stored for
  results that only depend on the set of lines;
* valid lines: lines of current orders whose status is exactly one of the
  valid statuses (``paid``, ``confirmed`` by default);
* monthly sales: units of valid lines with a readable placed date and quantity,
  summed per variant and month, then rolled up from variant to product.

Statuses are matched exactly: ``'PAID'`` and ``'paid '`` are other statuses,
as they are in the raw data. The reports over all statuses and the models over
valid statuses keep separate defaults.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keelson.functions import parse_decimal_text, parse_order_timestamp
from keelson.operators.current import current_orders
from keelson.operators.sizing import bounded_broadcast, tasks_for
from keelson.sources.tables import RetailTables

VALID_STATUSES = ("paid", "confirmed")

# Dimension tables (products, variants, categories) are broadcast only below
# this many rows; larger catalogs go through a shuffle join.
DIMENSION_BROADCAST_ROWS = 2_000_000


def orders_current(t: RetailTables) -> DataFrame:
    return t.derived("orders_current", lambda: current_orders(t.store_orders))


def line_tasks(t: RetailTables) -> int:
    """Tasks among which the order lines, and what joins them by order, are dealt."""
    return tasks_for(t.order_items)


def lines_distinct(t: RetailTables, tasks: int | None = None) -> DataFrame:
    """Order lines with exact repeats collapsed (rows equal in id are copies).

    The lines are hash-partitioned on ``order_id`` before the de-duplication,
    so the later join to orders on that key needs no second shuffle of the
    largest table. Repeats are found by sorting, which that join needs as well;
    ``distinct`` would hold all lines of a task in two hash tables besides.
    ``tasks`` is their number (see :func:`line_tasks`); without it, Spark chooses.
    """

    def build() -> DataFrame:
        cols = ["order_id", "id", "product_variant_id", "quantity"]
        repeat = F.row_number().over(Window.partitionBy(*cols).orderBy("id"))
        lines = t.order_items.select(*cols)
        lines = lines.repartition(tasks, "order_id") if tasks else lines.repartition("order_id")
        return lines.withColumn("_repeat", repeat).where("_repeat = 1").select("id", "order_id", "product_variant_id", "quantity")

    return t.derived(f"lines_distinct:{tasks}", build)


def lines_any(t: RetailTables) -> DataFrame:
    """Order lines as stored, repeats included.

    For results that only depend on the set of (order, variant) links, such
    as distinct purchase pairs or distinct categories, repeated rows change
    nothing, so this skips the de-duplicating shuffle.
    """
    return t.order_items.select("id", "order_id", "product_variant_id", "quantity")


def valid_orders(t: RetailTables, statuses: Sequence[str] = VALID_STATUSES) -> DataFrame:
    return orders_current(t).where(F.col("status").isin(*statuses))


def variants_dim(t: RetailTables) -> DataFrame:
    """``variant_id, product_id``; broadcast when its size is proven small."""

    def build() -> DataFrame:
        dim = t.product_variants.select(F.col("id").alias("variant_id"), "product_id")
        return bounded_broadcast(dim, DIMENSION_BROADCAST_ROWS)

    return t.derived("variants_dim", build)


def products_dim(t: RetailTables) -> DataFrame:
    """``p_id, product_name, category_id``; broadcast when proven small."""

    def build() -> DataFrame:
        cols = [F.col("id").alias("p_id"), F.col("name").alias("product_name"), "category_id"]
        return bounded_broadcast(t.products.select(*cols), DIMENSION_BROADCAST_ROWS)

    return t.derived("products_dim", build)


def valid_lines(t: RetailTables, statuses: Sequence[str] = VALID_STATUSES, distinct: bool = True) -> DataFrame:
    """Lines of valid current orders with the order's customer, date text and status.

    ``distinct=False`` keeps repeated line rows (see :func:`lines_any`).
    """
    orders = valid_orders(t, statuses).select(
        F.col("id").alias("order_id"), "customer_id", "placed_at", "status"
    )
    return (lines_distinct(t) if distinct else lines_any(t)).join(orders, "order_id")


def lines_with_product(lines: DataFrame, t: RetailTables) -> DataFrame:
    """Roll lines up from variant to product; unknown or null variants drop out."""
    return lines.join(variants_dim(t), lines.product_variant_id == F.col("variant_id")).drop("variant_id")


def dated_orders(t: RetailTables, statuses: Sequence[str] = VALID_STATUSES, tasks: int | None = None) -> DataFrame:
    """``order_id, customer_id, day`` of valid current orders whose placed date reads.

    Dates are read where the orders are, so once for an order instead of once for
    each of its lines, and no text is shuffled. With the ``tasks`` of the lines,
    orders meet these without another shuffle.
    """
    day = F.to_date(parse_order_timestamp("placed_at"))
    rows = t.store_orders.select("id", "updated_at", "customer_id", day.alias("day"), F.col("status").isin(*statuses).alias("valid"))
    rows = rows.repartition(tasks, "id") if tasks else rows
    return current_orders(rows).where("valid and day is not null").select(F.col("id").alias("order_id"), "customer_id", "day")


def monthly_sales(t: RetailTables, statuses: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """``product_id, month, quantity, lines``: units and lines of each variant and month, by product.

    Lines are summed per variant before its product is looked up. A variant on a
    large share of all lines so brings one row a month to that join.
    """

    def build() -> DataFrame:
        tasks = line_tasks(t)
        months = dated_orders(t, statuses, tasks).select("order_id", F.trunc("day", "month").alias("month"))
        lines = lines_distinct(t, tasks).join(months, "order_id").withColumn("quantity", parse_decimal_text("quantity", 18, 3))
        sums = lines.where("quantity is not null").groupBy("product_variant_id", "month").agg(
            F.sum("quantity").alias("quantity"), F.count("id").alias("lines")
        )
        return lines_with_product(sums, t).select("product_id", "month", "quantity", "lines")

    return t.derived(f"monthly_sales:{','.join(statuses)}", build)
