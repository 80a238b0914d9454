"""Orders against what was paid for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import parse_decimal_text
from keelson.plans import sqltext as q
from keelson.plans.base import orders_current
from keelson.sources.tables import RetailTables

COUNTED_STATUSES = ("approved", "pending", "refunded")


def order_payment_reconciliation(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Per order id of the orders or the payments: its total, the amounts paid by payment status, and the balance.

    A positive ``balance`` is still to be paid, a negative one was paid too much.
    Payments without an order have a null total and balance. Repeated payment
    rows count once. Payments are dealt by order once, for the removal of
    repeats, the sums and the join alike.
    """
    t = RetailTables.of(spark, source)
    orders = orders_current(t).select(F.col("id").alias("order_id"), "status", parse_decimal_text("total", 18, 2).alias("order_total"))
    payments = t.payments.select("order_id", "id", "amount", F.col("status").alias("paid_status")).repartition("order_id").distinct()
    amounts = payments.groupBy("order_id").agg(
        *[F.sum(F.when(F.col("paid_status") == x, F.col("amount"))).alias(f"{x}_amount") for x in COUNTED_STATUSES]
    )
    amount = lambda x: F.coalesce(F.col(f"{x}_amount"), F.lit(0)).cast("decimal(38,2)")
    return orders.join(amounts, "order_id", "full").select(
        "order_id", "status", "order_total", *[amount(x).alias(f"{x}_amount") for x in COUNTED_STATUSES],
        (F.col("order_total") - amount("approved")).cast("decimal(38,2)").alias("balance"),
    )


ORDER_PAYMENT_RECONCILIATION_SQL = f"""
WITH {q.CURRENT_ORDERS},
o AS (SELECT id AS order_id, status, {q.decimal_text('total', 18, 2)} AS order_total FROM cur),
p AS (
  SELECT order_id, sum(amount) FILTER (status = 'approved') AS approved, sum(amount) FILTER (status = 'pending') AS pending,
         sum(amount) FILTER (status = 'refunded') AS refunded
  FROM (SELECT DISTINCT * FROM payments) GROUP BY order_id
)
SELECT order_id, o.status, o.order_total, coalesce(approved, 0) AS approved_amount, coalesce(pending, 0) AS pending_amount,
       coalesce(refunded, 0) AS refunded_amount, o.order_total - coalesce(approved, 0) AS balance
FROM o FULL JOIN p USING (order_id)
"""
