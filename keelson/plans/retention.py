"""Who buys again, how many buy at all, and how sales of a closed month still move.

A purchase is a current order with a valid status, a customer and a readable
placed date; it needs no lines.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import parse_decimal_text, parse_order_timestamp
from keelson.plans import sqltext as q
from keelson.plans.base import VALID_STATUSES, valid_orders
from keelson.session import checkpoint_root, scratch_path
from keelson.sources.tables import RetailTables
from keelson.sources.versions import latest_run_path, new_run_path

# Summaries of this size miss the true number by 0.4 % in most cases, and by 2 % practically never.
SKETCH_BITS = 16
SUMMARY_SCHEMA = "month date, mark string, buyers binary"


def _month(timestamp: Column) -> Column:
    return F.trunc(F.to_date(timestamp), "month")


def purchases(t: RetailTables) -> DataFrame:
    """(customer_id, month) of every purchase."""
    orders = valid_orders(t).select("customer_id", _month(parse_order_timestamp("placed_at")).alias("month"))
    return orders.where("customer_id is not null and month is not null")


_PURCHASES_SQL = f"""
{q.CURRENT_ORDERS}, purchases AS (
  SELECT customer_id, CAST(date_trunc('month', {q.placed_ts()}) AS DATE) AS month FROM cur
  WHERE status IN ('paid', 'confirmed') AND customer_id IS NOT NULL AND {q.placed_ts()} IS NOT NULL)"""


def customer_retention(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Per month of first purchase and number of months since: how many of these customers bought again.

    A customer's months are gathered in one row, so the only large shuffle is that by customer.
    """
    own = purchases(RetailTables.of(spark, source)).groupBy("customer_id").agg(F.collect_set("month").alias("months"))
    since = lambda month: F.months_between(month, "cohort_month").cast("int")
    bought = own.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
    counted = bought.groupBy("cohort_month", "month").agg(F.count("*").alias("active"))
    # From here on there is at most one row for each two months.
    counted = counted.select("cohort_month", since("month").alias("since"), "active", F.max("month").over(Window.partitionBy(F.lit(1))).alias("last"))
    cohorts = counted.groupBy("cohort_month").agg(
        F.map_from_entries(F.collect_list(F.struct("since", "active"))).alias("active"), since(F.max("last")).alias("span")
    )
    rows = cohorts.select("cohort_month", "active", F.explode(F.sequence(F.lit(0), "span")).alias("months_since"))
    customers, active = F.col("active")[0], F.coalesce(F.try_element_at("active", "months_since"), F.lit(0).cast("long"))
    return rows.select("cohort_month", "months_since", customers.alias("customers"), active.alias("active"), (active / customers).alias("retention"))


CUSTOMER_RETENTION_SQL = f"""
WITH {_PURCHASES_SQL},
firsts AS (SELECT customer_id, min(month) AS cohort_month FROM purchases GROUP BY 1),
cohorts AS (SELECT cohort_month, count(*) AS customers FROM firsts GROUP BY 1),
grid AS (SELECT cohort_month, customers, unnest(generate_series(0, date_diff('month', cohort_month, (SELECT max(month) FROM purchases)))) AS n FROM cohorts),
bought AS (SELECT cohort_month, date_diff('month', cohort_month, month) AS n, count(DISTINCT customer_id) AS active
           FROM purchases JOIN firsts USING (customer_id) GROUP BY ALL)
SELECT cohort_month, CAST(n AS INTEGER) AS months_since, customers, coalesce(active, 0) AS active, coalesce(active, 0) / customers AS retention
FROM grid LEFT JOIN bought USING (cohort_month, n)
"""


def _summaries(spark: SparkSession, bought: DataFrame, folder: str) -> DataFrame:
    """One stored sketch of buyers per month; months whose purchases are as before keep theirs."""
    stored = latest_run_path(spark, folder)
    known = spark.read.schema(SUMMARY_SCHEMA).parquet(stored) if stored else spark.createDataFrame([], SUMMARY_SCHEMA)
    mark = F.concat_ws("-", F.count("*"), F.sum(F.xxhash64("customer_id").cast("decimal(38,0)")))
    path = scratch_path(spark, "months")
    bought.groupBy("month").agg(mark.alias("mark")).write.parquet(path)
    marks = spark.read.schema("month date, mark string").parquet(path)
    changed = marks.join(known, ["month", "mark"], "left_anti")
    fresh = bought.join(F.broadcast(changed), "month").groupBy("month", "mark").agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("buyers"))
    run = new_run_path(folder)
    marks.join(known, ["month", "mark"]).select("month", "mark", "buyers").union(fresh).write.parquet(run)
    return spark.read.schema(SUMMARY_SCHEMA).parquet(run)


def active_customers_by_month(spark: SparkSession, source: str | RetailTables, summaries: str | None = None) -> DataFrame:
    """Distinct buyers of each month and of the 3 and 12 months up to it, within 2 %, from one stored summary a month.

    ``summaries`` is the folder that keeps them from run to run, by default one
    for each source in the checkpoint folder.
    """
    t = RetailTables.of(spark, source)
    name = hashlib.sha1(os.path.abspath(t.path).encode()).hexdigest()[:16] if t.path else None
    folder = summaries or (f"{checkpoint_root(spark)}/buyers-{name}" if name else scratch_path(spark, "buyers"))
    months = _summaries(spark, purchases(t), folder)
    # Each summary counts in its own month and the eleven after it.
    ahead = months.select("buyers", F.explode(F.sequence(F.lit(0), F.lit(11))).alias("ago"), F.col("month").alias("own"))
    merged = lambda n: F.expr(f"cast(coalesce(hll_sketch_estimate(hll_union_agg(buyers) FILTER (WHERE ago < {n})), 0) AS double)").alias(f"buyers_{n}m")
    counted = ahead.groupBy(F.add_months("own", F.col("ago")).alias("month")).agg(merged(1), merged(3), merged(12))
    calendar = months.agg(F.min("month").alias("a"), F.max("month").alias("b")).where("a is not null")
    calendar = calendar.select(F.explode(F.expr("sequence(a, b, interval 1 month)")).alias("month"))
    return calendar.join(counted, "month", "left").na.fill(0.0)


def monthly_sales_restatement(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Per month, its sales and orders as known when it closed and as known now.

    A version of an order is the one known at the close of its own month if the
    next version comes later than that, so one pass over each order's versions
    answers both.
    """
    t = RetailTables.of(spark, source)
    versions = t.store_orders.select("id", "status", "placed_at", "total", "updated_at").dropDuplicates(["id", "updated_at"])
    following = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    typed = versions.withColumn("following", following).select(
        "id", _month(parse_order_timestamp("placed_at")).alias("month"), parse_decimal_text("total", 18, 2).alias("total"), "updated_at", "following", "status"
    ).where(F.col("status").isin(*VALID_STATUSES) & F.col("month").isNotNull() & F.col("total").isNotNull())
    end = F.add_months("month", 1).cast("timestamp_ntz")
    seen = typed.withColumn("closed", (F.col("updated_at") < end) & (F.col("following").isNull() | (F.col("following") >= end)))
    seen = seen.withColumn("final", F.col("following").isNull()).where("closed or final")
    amount = lambda view: F.sum(F.when(F.col(view), F.col("total")))
    orders = seen.groupBy("id", "month").agg(
        amount("closed").alias("close_total"), amount("final").alias("final_total"), F.max("closed").alias("closed"), F.max("final").alias("final")
    )
    money = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(38,2)")
    return orders.groupBy("month").agg(
        money("close_total").alias("close_sales"), money("final_total").alias("final_sales"),
        F.count_if("closed").alias("close_orders"), F.count_if("final").alias("final_orders"),
        F.count_if(F.expr("final and not closed")).alias("added_orders"), F.count_if(F.expr("closed and not final")).alias("removed_orders"),
    )


MONTHLY_SALES_RESTATEMENT_SQL = f"""
WITH v AS (SELECT DISTINCT id, updated_at, status, {q.placed_ts()} AS placed, {q.decimal_text('total', 18, 2)} AS amount FROM store_orders),
own AS (SELECT DISTINCT id, date_trunc('month', placed) AS month FROM v WHERE placed IS NOT NULL),
views AS (
  SELECT 'close' AS kind, own.id, own.month, arg_max(struct_pack(s := status, p := placed, a := amount), updated_at) AS x
  FROM own JOIN v ON v.id = own.id AND updated_at < own.month + INTERVAL 1 MONTH GROUP BY ALL
  UNION ALL
  SELECT 'final', own.id, own.month, arg_max(struct_pack(s := status, p := placed, a := amount), updated_at) FROM own JOIN v ON v.id = own.id GROUP BY ALL),
orders AS (
  SELECT id, month, sum(x.a) FILTER (kind = 'close') AS c, sum(x.a) FILTER (kind = 'final') AS f FROM views
  WHERE x.s IN ('paid', 'confirmed') AND x.a IS NOT NULL AND date_trunc('month', x.p) = month GROUP BY ALL)
SELECT CAST(month AS DATE) AS month, coalesce(sum(c), 0) AS close_sales, coalesce(sum(f), 0) AS final_sales, count(c) AS close_orders, count(f) AS final_orders,
  count(*) FILTER (c IS NULL) AS added_orders, count(*) FILTER (f IS NULL) AS removed_orders FROM orders GROUP BY month
"""
