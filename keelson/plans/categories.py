"""Category hierarchy: roots, depths, name paths, and units rolled up to roots.

``categories.parent_category_id`` forms a forest. Each category is walked up
one parent per iteration (a broadcast join against the small category
table) until it reaches a category with no parent, or whose parent id is not
in the table. The walk stops after at most as many steps as there are
categories; rows still climbing then are on a cycle and the job fails. Each
step's state is checkpointed to the shared checkpoint folder so the plan
never grows with the depth.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import strip_ws
from keelson.operators.checks import DataCheckError
from keelson.operators.sizing import bounded_broadcast
from keelson.plans import sqltext as q
from keelson.plans.base import DIMENSION_BROADCAST_ROWS, VALID_STATUSES, monthly_sales, products_dim
from keelson.plans.demand import moving_average_backtest_all_products
from keelson.session import checkpoint_root
from keelson.sources.tables import RetailTables


def resolve_tree(categories: DataFrame) -> DataFrame:
    """``category_id, root_id, root_name, depth, path`` for every category."""
    spark = categories.sparkSession
    checkpoint_root(spark)
    nodes = categories.select("id", F.col("parent_category_id").alias("parent"), strip_ws("name").alias("name"))
    n_nodes = nodes.count()
    lookup = bounded_broadcast(
        nodes.select(
            F.col("id").alias("up"), F.col("parent").alias("next_up"), F.col("name").alias("up_name"), F.lit(True).alias("_found")
        ),
        DIMENSION_BROADCAST_ROWS,
    )
    state = nodes.select(
        F.col("id").alias("category_id"),
        F.col("id").alias("root_id"),
        F.col("name").alias("root_name"),
        F.col("parent").alias("up"),
        F.array("name").alias("names"),
        F.lit(1).alias("depth"),
    )
    finished: DataFrame | None = None
    for _ in range(n_nodes + 1):
        step = state.join(lookup, "up", "left")
        done = step.where(F.col("_found").isNull()).select("category_id", "root_id", "root_name", "depth", "names")
        finished = done if finished is None else finished.unionByName(done)
        state = step.where(F.col("_found").isNotNull()).select(
            "category_id",
            F.col("up").alias("root_id"),
            F.col("up_name").alias("root_name"),
            F.col("next_up").alias("up"),
            F.concat(F.array("up_name"), F.col("names")).alias("names"),
            (F.col("depth") + 1).alias("depth"),
        )
        state = state.checkpoint(eager=True)
        finished = finished.checkpoint(eager=True)
        if state.limit(1).count() == 0:
            break
    else:
        raise DataCheckError("category hierarchy has a cycle")
    return finished.select(
        "category_id", "root_id", "root_name", F.col("depth").cast("int").alias("depth"), F.array_join("names", " > ").alias("path")
    )


def category_tree_paths(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Root, depth and ``root > ... > category`` name path of every category."""
    t = RetailTables.of(spark, source)
    return resolve_tree(t.categories).select("category_id", "root_id", "depth", "path")


CATEGORY_TREE_SQL = f"""
WITH RECURSIVE c AS (SELECT id, parent_category_id AS p, {q.strip('name')} AS name FROM categories),
walk(category_id, top, top_name, up, path, depth) AS (
  SELECT id, id, name, p, name, 1 FROM c
  UNION ALL
  SELECT w.category_id, c.id, c.name, c.p, c.name || ' > ' || w.path, w.depth + 1 FROM walk w JOIN c ON c.id = w.up
)
"""

CATEGORY_TREE_PATHS_SQL = f"""
{CATEGORY_TREE_SQL}
SELECT category_id, top AS root_id, CAST(depth AS INTEGER) AS depth, path FROM walk
WHERE up IS NULL OR up NOT IN (SELECT id FROM c)
"""


def category_rollup_units(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Units and distinct lines per top-level category, descendants included."""
    t = RetailTables.of(spark, source)
    tree = bounded_broadcast(
        resolve_tree(t.categories).select("category_id", "root_id", "root_name"), DIMENSION_BROADCAST_ROWS
    )
    sales = monthly_sales(t, VALID_STATUSES).join(products_dim(t), F.col("product_id") == F.col("p_id"))
    return (
        sales.join(tree, "category_id")
        .groupBy("root_id", "root_name")
        .agg(F.sum("quantity").cast("decimal(38,3)").alias("units"), F.sum("lines").alias("lines"))
    )


CATEGORY_ROLLUP_UNITS_SQL = f"""
{CATEGORY_TREE_SQL.rstrip()},
roots AS (SELECT category_id, top AS root_id, top_name AS root_name FROM walk WHERE up IS NULL OR up NOT IN (SELECT id FROM c)),
{q.CURRENT_ORDERS}, {q.DISTINCT_LINES},
s AS (
  SELECT l.id AS order_item_id, v.product_id, {q.decimal_text('l.quantity', 18, 3)} AS quantity, {q.placed_ts('o.placed_at')} AS d
  FROM lines l JOIN cur o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
  WHERE o.status IN ('paid', 'confirmed')
)
SELECT r.root_id, r.root_name, CAST(sum(s.quantity) AS DECIMAL(38,3)) AS units, count(DISTINCT s.order_item_id)::BIGINT AS lines
FROM s JOIN products p ON p.id = s.product_id JOIN roots r ON r.category_id = p.category_id
WHERE s.quantity IS NOT NULL AND s.d IS NOT NULL GROUP BY 1, 2
"""


def forecast_accuracy_by_category(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Mean absolute error of the moving-average backtest per top-level category.

    Every product and month weighs the same. Products are forecast one by one,
    so their errors never cancel out. Products without a known category are left out.
    """
    t = RetailTables.of(spark, source)
    scored = moving_average_backtest_all_products(spark, t).where(F.col("forecast").isNotNull())
    tree = resolve_tree(t.categories).select("category_id", "root_id", "root_name")
    roots = t.products.select(F.col("id").alias("product_id"), "category_id").join(tree, "category_id")
    return scored.join(roots, "product_id").groupBy("root_id", "root_name").agg(
        F.count_distinct("product_id").alias("products"),
        F.count(F.lit(1)).alias("months_scored"),
        F.avg("absolute_error").alias("mae"),
        F.sum("forecast").alias("total_forecast"),
        F.sum("actual").alias("total_actual"),
    )
