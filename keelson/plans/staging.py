"""Typed staging tables with quarantine of unreadable rows.

Raw order and line rows keep money, dates and quantities as text. Staging
reads them once with the shared lenient rules and writes two tables: the
typed rows that read, and a quarantine table holding the raw values of the
rows that did not, with the reason. The flagged rows are computed once and
checkpointed into the shared checkpoint folder, so both writes read the same
result without recomputing the current-state shuffle.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import lower_key, parse_decimal_text, parse_order_timestamp
from keelson.plans import sqltext as q
from keelson.plans.base import orders_current
from keelson.session import checkpoint_root, scratch_path
from keelson.sources.tables import RETAIL_TABLES, RetailTables
from keelson.sources.versions import new_run_path

ORDER_MONEY_COLUMNS = ("subtotal", "discount_amount", "total")


def _first_unreadable(checks: list[tuple[str, F.Column]]) -> F.Column:
    expr = F.lit(None).cast("string")
    for name, parsed_null in reversed(checks):
        expr = F.when(parsed_null, F.lit(name)).otherwise(expr)
    return expr


def _write_pair(flagged: DataFrame, typed_cols: list, raw_cols: list, out_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    """Write typed and quarantined rows as new runs of ``<out_dir>/<name>`` and ``<name>_quarantine``; both as written."""
    checkpoint_root(flagged.sparkSession)
    flagged = flagged.checkpoint(eager=True)
    good_path = new_run_path(os.path.join(out_dir, name))
    bad_path = new_run_path(os.path.join(out_dir, f"{name}_quarantine"))
    flagged.where(F.col("unreadable_column").isNull()).select(*typed_cols).write.mode("errorifexists").parquet(good_path)
    flagged.where(F.col("unreadable_column").isNotNull()).select(*raw_cols, "unreadable_column").write.mode(
        "errorifexists"
    ).parquet(bad_path)
    read = flagged.sparkSession.read
    return read.parquet(good_path), read.parquet(bad_path)


def staging_orders_typed(
    spark: SparkSession, source: str | RetailTables, output_dir: str | None = None
) -> DataFrame:
    """Typed current orders; unreadable date or money rows go to ``orders_quarantine``.

    Writes a new run of ``<output_dir>/orders`` and of
    ``<output_dir>/orders_quarantine`` as Parquet (see
    :mod:`keelson.sources.versions`) and returns the typed table as written.
    """
    return _stage_orders(RetailTables.of(spark, source), output_dir or scratch_path(spark, "staging"))[0]


def _stage_orders(t: RetailTables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    cur = orders_current(t)
    parsed = {
        "placed_at": parse_order_timestamp("placed_at"),
        **{c: parse_decimal_text(c, 18, 2) for c in ORDER_MONEY_COLUMNS},
    }
    flagged = cur.select(
        *[F.col(c).alias(f"raw_{c}") for c in cur.columns],
        *[expr.alias(f"typed_{c}") for c, expr in parsed.items()],
    ).withColumn(
        "unreadable_column",
        _first_unreadable([(c, F.col(f"typed_{c}").isNull()) for c in ("placed_at", *ORDER_MONEY_COLUMNS)]),
    )
    typed_cols = [
        F.col("raw_id").alias("id"),
        F.col("raw_order_number").alias("order_number"),
        lower_key("raw_channel").alias("channel"),
        F.col("raw_customer_id").alias("customer_id"),
        F.col("raw_location_id").alias("location_id"),
        F.col("raw_status").alias("status"),
        *[F.col(f"typed_{c}").alias(c) for c in ORDER_MONEY_COLUMNS],
        F.col("typed_placed_at").alias("placed_at"),
        F.col("raw_created_at").alias("created_at"),
        F.col("raw_updated_at").alias("updated_at"),
    ]
    raw_cols = [F.col(f"raw_{c}").alias(c) for c in cur.columns]
    return _write_pair(flagged, typed_cols, raw_cols, out_dir, "orders")


STAGING_ORDERS_TYPED_SQL = f"""
WITH {q.CURRENT_ORDERS}
SELECT id, order_number, lower({q.strip('channel')}) AS channel, customer_id, location_id, status,
       {q.decimal_text('subtotal', 18, 2)} AS subtotal, {q.decimal_text('discount_amount', 18, 2)} AS discount_amount,
       {q.decimal_text('total', 18, 2)} AS total, CAST({q.placed_ts()} AS TIMESTAMP) AS placed_at, created_at, updated_at
FROM cur
WHERE {q.placed_ts()} IS NOT NULL AND {q.decimal_text('subtotal', 18, 2)} IS NOT NULL
  AND {q.decimal_text('discount_amount', 18, 2)} IS NOT NULL AND {q.decimal_text('total', 18, 2)} IS NOT NULL
"""

ITEM_COLUMNS = ("id", "order_id", "product_variant_id", "quantity", "unit_price", "icms_rate", "ipi_rate", "line_total")


def staging_order_items_typed(
    spark: SparkSession, source: str | RetailTables, output_dir: str | None = None
) -> DataFrame:
    """Typed order lines (repeats collapsed); unreadable quantities go to ``order_items_quarantine``."""
    return _stage_items(RetailTables.of(spark, source), output_dir or scratch_path(spark, "staging"))[0]


def _stage_items(t: RetailTables, out_dir: str) -> tuple[DataFrame, DataFrame]:
    lines = t.order_items.select(*ITEM_COLUMNS).distinct()
    flagged = lines.withColumn("typed_quantity", parse_decimal_text("quantity", 18, 3)).withColumn(
        "unreadable_column", F.when(F.col("typed_quantity").isNull(), F.lit("quantity"))
    )
    typed_cols = [F.col("typed_quantity").alias("quantity") if c == "quantity" else F.col(c) for c in ITEM_COLUMNS]
    return _write_pair(flagged, typed_cols, list(ITEM_COLUMNS), out_dir, "order_items")


STAGING_ORDER_ITEMS_TYPED_SQL = f"""
SELECT id, order_id, product_variant_id, {q.decimal_text('quantity', 18, 3)} AS quantity, unit_price, icms_rate, ipi_rate, line_total
FROM (SELECT DISTINCT * FROM order_items) WHERE {q.decimal_text('quantity', 18, 3)} IS NOT NULL
"""


def _stage_as_is(t: RetailTables, out_dir: str, name: str) -> tuple[DataFrame, DataFrame]:
    """A table whose only text to type is ``is_active``, where it has that column."""
    rows = t.table(name).distinct()
    active, unreadable = F.lit(None).cast("boolean"), F.lit(False)
    if "is_active" in rows.columns:
        key = lower_key("is_active")
        active = F.when(key == "true", True).when(key == "false", False)
        unreadable = F.col("is_active").isNotNull() & F.col("typed_active").isNull()
    flagged = rows.withColumn("typed_active", active).withColumn("unreadable_column", F.when(unreadable, F.lit("is_active")))
    typed_cols = [F.col("typed_active").alias(c) if c == "is_active" else F.col(c) for c in rows.columns]
    return _write_pair(flagged, typed_cols, rows.columns, out_dir, name)


def staging_layer_build(spark: SparkSession, source: str | RetailTables, output_dir: str | None = None) -> DataFrame:
    """Stage all ten tables; per table, how many of its rows were staged, quarantined, or were repeats and older versions.

    Each run writes new folders, of which readers take the latest complete one
    (see :mod:`keelson.sources.versions`), so running again doubles nothing.
    """
    t = RetailTables.of(spark, source)
    out_dir = output_dir or scratch_path(spark, "staging")
    own = {"store_orders": _stage_orders, "order_items": _stage_items}
    balance = []
    for name in RETAIL_TABLES:
        staged, quarantined = own[name](t, out_dir) if name in own else _stage_as_is(t, out_dir, name)
        raw, good, bad = t.table(name).count(), staged.count(), quarantined.count()
        balance.append((name, raw, good, bad, raw - good - bad))
    return spark.createDataFrame(
        balance, "table_name string, raw_rows long, staged_rows long, quarantined_rows long, collapsed_rows long"
    )


def _balance_sql(table: str) -> str:
    distinct, good = f"(SELECT DISTINCT * FROM {table})", "true"
    if table == "store_orders":
        distinct, good = f"({STAGING_ORDERS_TYPED_SQL.split('SELECT id, order_number')[0]} SELECT * FROM cur)", (
            f"{q.placed_ts()} IS NOT NULL AND " + " AND ".join(f"{q.decimal_text(c, 18, 2)} IS NOT NULL" for c in ORDER_MONEY_COLUMNS)
        )
    elif table == "order_items":
        good = f"{q.decimal_text('quantity', 18, 3)} IS NOT NULL"
    elif table not in ("attributes", "variant_attribute_values", "payments"):
        good = f"coalesce(lower({q.strip('is_active')}) IN ('true', 'false'), true)"
    return f"""
SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS raw_rows, count(*) FILTER ({good}) AS staged_rows,
       count(*) FILTER (NOT ({good})) AS quarantined_rows, (SELECT count(*) FROM {table}) - count(*) AS collapsed_rows FROM {distinct}"""


STAGING_LAYER_BUILD_SQL = " UNION ALL ".join(map(_balance_sql, RETAIL_TABLES))
