"""Demand forecasting: monthly unit series and a walk-forward moving average.

Units come from valid current orders (status exactly ``paid`` or
``confirmed``), with unreadable dates and quantities dropped. A series runs
from its first to its last month with a sale, zero-filled inside and never
extended past the last sale.

The moving-average forecast of month ``m`` is the mean of the ``window``
series months just before ``m``; earlier test months contribute their
actuals (walk-forward). Order matters: fill gaps, then apply the window,
then keep the test months.

A named product is the single-series case: every product whose name matches
(outer white space and case ignored) is merged into one series. The
``*_all_products`` jobs run the same plan partitioned by ``product_id`` so
that one job covers the whole catalog.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import casefold_key, parse_decimal_text, parse_order_timestamp
from keelson.operators.checks import DataCheckError
from keelson.operators.series import fill_months, month_range, trailing_mean
from keelson.operators.sizing import bounded_broadcast, bounded_collect
from keelson.plans import sqltext as q
from keelson.plans.base import (
    DIMENSION_BROADCAST_ROWS,
    VALID_STATUSES,
    monthly_sales,
    products_dim,
    valid_lines,
)
from keelson.session import checkpoint_root
from keelson.sources.tables import RetailTables

DEFAULT_PRODUCT_NAME = "Cabo de Amarração Trançado 12mm"
FIRST_TEST_MONTH = "2026-01"
LAST_TEST_MONTH = "2026-03"
WINDOW = 3


def _matching_products(t: RetailTables, name: str) -> DataFrame:
    return t.products.where(casefold_key("name") == casefold_key(F.lit(name))).select(
        F.col("id").alias("product_id"), F.col("name").alias("product_name")
    )


def product_variants_by_name(
    spark: SparkSession, source: str | RetailTables, name: str = DEFAULT_PRODUCT_NAME
) -> DataFrame:
    """Variants of every product whose name matches ``name``.

    Fails when no product matches or the matching products have no variant.
    """
    t = RetailTables.of(spark, source)
    products = _matching_products(t, name)
    if products.limit(1).count() == 0:
        raise DataCheckError(f"no product named {name!r}")
    variants = t.product_variants.join(
        bounded_broadcast(products.select(F.col("product_id").alias("id_")), DIMENSION_BROADCAST_ROWS),
        F.col("product_id") == F.col("id_"),
        "left_semi",
    ).select(F.col("id").alias("product_variant_id"), "product_id", "sku", "is_active")
    if variants.limit(1).count() == 0:
        raise DataCheckError(f"products named {name!r} have no variant")
    return variants


def _name_key_sql(x: str) -> str:
    return f"lower(upper({q.strip(x)}))"


PRODUCT_VARIANTS_BY_NAME_SQL = f"""
SELECT v.id AS product_variant_id, v.product_id, v.sku, v.is_active
FROM product_variants v
WHERE v.product_id IN (SELECT id FROM products WHERE {_name_key_sql('name')} = {_name_key_sql("'Cabo de Amarração Trançado 12mm'")})
"""


def product_sales_lines(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    statuses: Sequence[str] = VALID_STATUSES,
) -> DataFrame:
    """Valid lines of the named product with parsed date, month and quantity."""
    t = RetailTables.of(spark, source)
    variants = product_variants_by_name(spark, t, name).select(
        F.col("product_variant_id").alias("variant_id"), "product_id"
    )
    # Lines are cut down to the product's variants where they are read, and orders to those of the lines left.
    few = bounded_broadcast(variants, DIMENSION_BROADCAST_ROWS)
    items = t.order_items.join(few.select("variant_id"), F.col("product_variant_id") == F.col("variant_id"), "left_semi")
    wanted = items.select(F.col("order_id").alias("wanted_id")).distinct()
    orders = t.store_orders.join(wanted, F.col("id") == F.col("wanted_id"), "left_semi")
    own = RetailTables(t.spark, frames={"order_items": items, "store_orders": orders})
    lines = valid_lines(own, statuses).join(few, F.col("product_variant_id") == F.col("variant_id"))
    parsed = lines.select(
        F.col("id").alias("order_item_id"),
        parse_order_timestamp("placed_at").alias("order_date"),
        "product_id",
        "product_variant_id",
        "order_id",
        "status",
        parse_decimal_text("quantity", 18, 3).alias("quantity"),
    ).where(F.col("order_date").isNotNull() & F.col("quantity").isNotNull())
    names = products_dim(t).select(F.col("p_id").alias("product_id"), "product_name")
    return parsed.join(names, "product_id").select(
        "order_item_id",
        "order_date",
        F.trunc(F.to_date("order_date"), "month").alias("month"),
        "product_id",
        "product_name",
        "product_variant_id",
        "order_id",
        "status",
        "quantity",
    )


_SALES_LINES_CTE = f"""
{q.CURRENT_ORDERS}, {q.DISTINCT_LINES},
lines_v AS (
  SELECT l.id AS order_item_id, {q.placed_ts('o.placed_at')} AS order_date, v.product_id, l.product_variant_id,
         l.order_id, o.status, {q.decimal_text('l.quantity', 18, 3)} AS quantity, o.customer_id
  FROM lines l JOIN cur o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
  WHERE o.status IN ('paid', 'confirmed')
),
sales AS (
  SELECT *, CAST(date_trunc('month', order_date) AS DATE) AS month FROM lines_v
  WHERE order_date IS NOT NULL AND quantity IS NOT NULL
)"""

_NAMED_SALES_CTE = f"""{_SALES_LINES_CTE},
named AS (
  SELECT s.*, p.name AS product_name FROM sales s JOIN products p ON p.id = s.product_id
  WHERE {_name_key_sql('p.name')} = {_name_key_sql("'Cabo de Amarração Trançado 12mm'")}
)"""

PRODUCT_SALES_LINES_SQL = f"""
WITH {_NAMED_SALES_CTE}
SELECT order_item_id, CAST(order_date AS TIMESTAMP) AS order_date, month, product_id, product_name,
       product_variant_id, order_id, status, quantity
FROM named
"""


def _named_series(t: RetailTables, name: str, statuses: Sequence[str]) -> DataFrame:
    """The named product's zero-filled series, checkpointed once per table set.

    The series has one row per month, and the checks and the window that
    follow all read it; checkpointing it to the shared checkpoint folder cuts
    the lineage so the line scan and joins run once.
    """

    def build() -> DataFrame:
        checkpoint_root(t.spark)
        lines = product_sales_lines(t.spark, t, name, statuses)
        sums = lines.groupBy("month").agg(F.sum("quantity").alias("actual")).withColumn("_series", F.lit(1))
        return fill_months(sums, ["_series"]).drop("_series").checkpoint(eager=True)

    return t.derived(f"named_series:{casefold_name(name)}:{','.join(statuses)}", build)


def casefold_name(name: str) -> str:
    return name.strip().casefold()


def monthly_demand(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    statuses: Sequence[str] = VALID_STATUSES,
) -> DataFrame:
    """Units per month of the named product, zero-filled between first and last sale."""
    t = RetailTables.of(spark, source)
    return _named_series(t, name, statuses).select("month", "actual")


MONTHLY_DEMAND_SQL = f"""
WITH {_NAMED_SALES_CTE},
m AS (SELECT month, sum(quantity) AS actual FROM named GROUP BY month),
axis AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
SELECT axis.month, CAST(coalesce(m.actual, 0) AS DOUBLE) AS actual FROM axis LEFT JOIN m USING (month)
"""


def test_months(first: str, last: str) -> list[dt.date]:
    y0, m0 = (int(x) for x in str(first).split("-")[:2])
    y1, m1 = (int(x) for x in str(last).split("-")[:2])
    out = []
    y, m = y0, m0
    while (y, m) <= (y1, m1):
        out.append(dt.date(y, m, 1))
        y, m = (y + 1, 1) if m == 12 else (y, m + 1)
    return out


def missing_test_months(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    first_test_month: str = FIRST_TEST_MONTH,
    last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Expected test months absent from the named product's series."""
    series = monthly_demand(spark, source, name)
    expected = spark.range(1).select(F.explode(month_range(first_test_month, last_test_month)).alias("month"))
    return expected.join(series, "month", "left_anti")


MISSING_TEST_MONTHS_SQL = f"""
WITH s AS ({MONTHLY_DEMAND_SQL}),
e AS (SELECT CAST(unnest(generate_series(DATE '2026-01-01', DATE '2026-03-01', INTERVAL 1 MONTH)) AS DATE) AS month)
SELECT e.month FROM e WHERE e.month NOT IN (SELECT month FROM s)
"""


def _check_coverage(series: DataFrame, months: list[dt.date], what: str) -> None:
    present = {r["month"] for r in bounded_collect(series.where(F.col("month").isin(months)).select("month"), len(months), what)}
    missing = [m.isoformat()[:7] for m in months if m not in present]
    if missing:
        raise DataCheckError(f"{what}: test months missing from the series: {', '.join(missing)}")


def demand_train_test_split(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    first_test_month: str = FIRST_TEST_MONTH,
    last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Series months up to the last test month, labelled train or test.

    Fails when a test month is missing from the series.
    """
    months = test_months(first_test_month, last_test_month)
    series = monthly_demand(spark, source, name)
    _check_coverage(series, months, f"series of {name!r}")
    return series.where(F.col("month") <= F.lit(months[-1])).select(
        "month", "actual", F.when(F.col("month") < F.lit(months[0]), "train").otherwise("test").alias("split")
    )


DEMAND_TRAIN_TEST_SPLIT_SQL = f"""
WITH s AS ({MONTHLY_DEMAND_SQL})
SELECT month, actual, CASE WHEN month < DATE '2026-01-01' THEN 'train' ELSE 'test' END AS split
FROM s WHERE month <= DATE '2026-03-01'
"""


def recent_demand(
    spark: SparkSession, source: str | RetailTables, name: str = DEFAULT_PRODUCT_NAME, months: int = 12
) -> DataFrame:
    """The last ``months`` months of the named product's series."""
    return monthly_demand(spark, source, name).orderBy(F.col("month").desc()).limit(months).orderBy("month")


RECENT_DEMAND_SQL = f"""
WITH s AS ({MONTHLY_DEMAND_SQL})
SELECT month, actual FROM (SELECT * FROM s ORDER BY month DESC LIMIT 12) ORDER BY month
"""


def backtest_series(series: DataFrame, keys: Sequence[str], months: list[dt.date], window: int) -> DataFrame:
    """Walk-forward moving-average forecasts of the test months of each series.

    ``series`` is zero-filled ``(keys, month, actual)``. Rows are the test
    months inside each series; ``forecast`` is null when fewer than
    ``window`` months precede the month.
    """
    stats = trailing_mean(keys, window)
    scored = series.select(*keys, "month", "actual", *[c.alias(n) for n, c in stats.items()])
    scored = scored.where(F.col("month").isin(months)).withColumn(
        "forecast", F.when(F.col("months_in_window") >= window, F.col("forecast"))
    )
    return scored.withColumn("error", F.col("actual") - F.col("forecast")).withColumn(
        "absolute_error", F.abs(F.col("error"))
    )


def moving_average_backtest(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    window: int = WINDOW,
    first_test_month: str = FIRST_TEST_MONTH,
    last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Walk-forward ``window``-month moving average of the named product.

    Fails when a test month is missing or has fewer than ``window`` months of
    history before it.
    """
    t = RetailTables.of(spark, source)
    months = test_months(first_test_month, last_test_month)
    series = _named_series(t, name, VALID_STATUSES).withColumn("_series", F.lit(1))
    _check_coverage(series, months, f"series of {name!r}")
    result = backtest_series(series, ["_series"], months, window)
    short = bounded_collect(result.where(F.col("forecast").isNull()).select("month"), len(months), "backtest")
    if short:
        shown = ", ".join(r["month"].isoformat()[:7] for r in short)
        raise DataCheckError(f"fewer than {window} months of history before {shown}")
    return result.select(
        "month", "forecast", "months_used", "values_used", "actual", "error", "absolute_error"
    ).orderBy("month")


MOVING_AVERAGE_BACKTEST_SQL = f"""
WITH s AS ({MONTHLY_DEMAND_SQL}),
w AS (
  SELECT month, actual,
         avg(actual) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS forecast,
         array_to_string(list(strftime(month, '%Y-%m')) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), ', ') AS months_used,
         array_to_string(list(CAST(trunc(actual) AS BIGINT)) OVER (ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING), ', ') AS values_used
  FROM s
)
SELECT month, forecast, months_used, values_used, actual, actual - forecast AS error, abs(actual - forecast) AS absolute_error
FROM w WHERE month BETWEEN DATE '2026-01-01' AND DATE '2026-03-01' ORDER BY month
"""


def forecast_accuracy(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    window: int = WINDOW,
    first_test_month: str = FIRST_TEST_MONTH,
    last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Mean absolute error and summed forecast over the test months."""
    bt = moving_average_backtest(spark, source, name, window, first_test_month, last_test_month)
    return bt.agg(F.avg("absolute_error").alias("mae"), F.sum("forecast").alias("total_forecast"))


FORECAST_ACCURACY_SQL = f"""
WITH b AS ({MOVING_AVERAGE_BACKTEST_SQL})
SELECT avg(absolute_error) AS mae, sum(forecast) AS total_forecast FROM b
"""


def demand_forecast_report(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    window: int = WINDOW,
    first_test_month: str = FIRST_TEST_MONTH,
    last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Backtest rows of the named product with the overall MAE and forecast total on each."""
    bt = moving_average_backtest(spark, source, name, window, first_test_month, last_test_month)
    w = Window.partitionBy(F.lit(1))
    return bt.select(
        "month",
        "actual",
        "forecast",
        "absolute_error",
        F.avg("absolute_error").over(w).alias("mae"),
        F.sum("forecast").over(w).alias("total_forecast"),
    ).orderBy("month")


DEMAND_FORECAST_REPORT_SQL = f"""
WITH b AS ({MOVING_AVERAGE_BACKTEST_SQL})
SELECT month, actual, forecast, absolute_error, avg(absolute_error) OVER () AS mae, sum(forecast) OVER () AS total_forecast
FROM b ORDER BY month
"""


def forecast_long(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    window: int = WINDOW,
    first_test_month: str = FIRST_TEST_MONTH,
    last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Test-month forecast and actual in long form: ``month, series, units``."""
    bt = moving_average_backtest(spark, source, name, window, first_test_month, last_test_month)
    return bt.select("month", "forecast", "actual").unpivot("month", ["forecast", "actual"], "series", "units")


FORECAST_LONG_SQL = f"""
WITH b AS ({MOVING_AVERAGE_BACKTEST_SQL})
SELECT month, 'forecast' AS series, forecast AS units FROM b
UNION ALL SELECT month, 'actual', actual FROM b
"""


def monthly_demand_all_products(
    spark: SparkSession, source: str | RetailTables, statuses: Sequence[str] = VALID_STATUSES
) -> DataFrame:
    """Units per product and month, each product zero-filled between its own first and last sale.

    A product on a large share of all lines is summed before any shuffle by
    variant or product, see :func:`keelson.plans.base.monthly_sales`.
    """
    t = RetailTables.of(spark, source)
    sums = monthly_sales(t, statuses).groupBy("product_id", "month").agg(F.sum("quantity").alias("actual"))
    return fill_months(sums, ["product_id"])


MONTHLY_DEMAND_ALL_PRODUCTS_SQL = f"""
WITH {_SALES_LINES_CTE},
m AS (SELECT product_id, month, sum(quantity) AS actual FROM sales GROUP BY 1, 2),
b AS (SELECT product_id, min(month) AS lo, max(month) AS hi FROM m GROUP BY 1),
axis AS (SELECT product_id, CAST(unnest(generate_series(lo, hi, INTERVAL 1 MONTH)) AS DATE) AS month FROM b)
SELECT axis.product_id, axis.month, CAST(coalesce(m.actual, 0) AS DOUBLE) AS actual
FROM axis LEFT JOIN m USING (product_id, month)
"""


def moving_average_backtest_all_products(
    spark: SparkSession,
    source: str | RetailTables,
    window: int = WINDOW,
    first_test_month: str = FIRST_TEST_MONTH,
    last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Backtest of every product series; null forecast where history is short."""
    months = test_months(first_test_month, last_test_month)
    series = monthly_demand_all_products(spark, source)
    return backtest_series(series, ["product_id"], months, window).select(
        "product_id", "month", "actual", "forecast", "absolute_error"
    )


MOVING_AVERAGE_BACKTEST_ALL_PRODUCTS_SQL = f"""
WITH s AS ({MONTHLY_DEMAND_ALL_PRODUCTS_SQL}),
w AS (
  SELECT product_id, month, actual,
         avg(actual) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS f,
         count(actual) OVER (PARTITION BY product_id ORDER BY month ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING) AS n
  FROM s
)
SELECT product_id, month, actual, CASE WHEN n >= 3 THEN f END AS forecast, CASE WHEN n >= 3 THEN abs(actual - f) END AS absolute_error
FROM w WHERE month BETWEEN DATE '2026-01-01' AND DATE '2026-03-01'
"""


def forecast_accuracy_by_product(
    spark: SparkSession,
    source: str | RetailTables,
    window: int = WINDOW,
    first_test_month: str = FIRST_TEST_MONTH,
    last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Per product: months scored, MAE and summed forecast over scorable test months."""
    bt = moving_average_backtest_all_products(spark, source, window, first_test_month, last_test_month)
    return (
        bt.where(F.col("forecast").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("months_scored"),
            F.avg("absolute_error").alias("mae"),
            F.sum("forecast").alias("total_forecast"),
        )
    )


FORECAST_ACCURACY_BY_PRODUCT_SQL = f"""
WITH b AS ({MOVING_AVERAGE_BACKTEST_ALL_PRODUCTS_SQL})
SELECT product_id, count(*)::BIGINT AS months_scored, avg(absolute_error) AS mae, sum(forecast) AS total_forecast
FROM b WHERE forecast IS NOT NULL GROUP BY product_id
"""


def future_demand_forecast(
    spark: SparkSession, source: str | RetailTables, window: int = WINDOW, horizon: int = 3
) -> DataFrame:
    """Recursive moving-average forecast of the ``horizon`` months after each product's last sale.

    Only the last ``window`` months of each series are needed: they are
    gathered per product (at most ``window`` rows each), and every step appends
    the mean of the last ``window`` values to them.
    """
    series = monthly_demand_all_products(spark, source)
    w = Window.partitionBy("product_id").orderBy(F.col("month").desc())
    tail = (
        series.withColumn("_k", F.row_number().over(w))
        .where(F.col("_k") <= window)
        .groupBy("product_id")
        .agg(
            F.max("month").alias("last_month"),
            F.count(F.lit(1)).alias("n"),
            F.sort_array(F.collect_list(F.struct("month", "actual"))).alias("tail"),
        )
        .where(F.col("n") >= window)
    )
    known = F.transform("tail", lambda x: x["actual"].cast("double"))
    mean = lambda values: sum((F.element_at(values, -i) for i in range(window, 0, -1)), F.lit(0.0)) / window
    values = F.aggregate(F.sequence(F.lit(1), F.lit(horizon)), known, lambda values, _: F.concat(values, F.array(mean(values))))
    steps = tail.select("product_id", "last_month", F.posexplode(F.slice(values, window + 1, horizon)).alias("place", "forecast"))
    step = (F.col("place") + 1).cast("int")
    return steps.select("product_id", step.alias("step"), F.add_months("last_month", step).alias("month"), "forecast")


def category_monthly_units(
    spark: SparkSession, source: str | RetailTables, statuses: Sequence[str] = VALID_STATUSES
) -> DataFrame:
    """Units and distinct lines per product category and month on valid current orders."""
    t = RetailTables.of(spark, source)
    sales = monthly_sales(t, statuses).join(products_dim(t), F.col("product_id") == F.col("p_id"))
    return sales.groupBy("category_id", "month").agg(
        F.sum("quantity").cast("decimal(38,3)").alias("units"), F.sum("lines").alias("lines")
    )


CATEGORY_MONTHLY_UNITS_SQL = f"""
WITH {_SALES_LINES_CTE}
SELECT p.category_id, s.month, CAST(sum(s.quantity) AS DECIMAL(38,3)) AS units, count(DISTINCT s.order_item_id)::BIGINT AS lines
FROM sales s JOIN products p ON p.id = s.product_id GROUP BY 1, 2
"""


FUTURE_DEMAND_FORECAST_SQL = f"""
WITH s AS ({MONTHLY_DEMAND_ALL_PRODUCTS_SQL}),
r AS (
  SELECT product_id, month, actual, row_number() OVER (PARTITION BY product_id ORDER BY month DESC) AS k,
         count(*) OVER (PARTITION BY product_id) AS n
  FROM s
),
t AS (
  SELECT product_id, max(month) AS last_month, max(CASE WHEN k = 3 THEN actual END) AS a,
         max(CASE WHEN k = 2 THEN actual END) AS b, max(CASE WHEN k = 1 THEN actual END) AS c
  FROM r WHERE n >= 3 GROUP BY product_id
),
f1 AS (SELECT *, (a + b + c) / 3 AS f1 FROM t),
f2 AS (SELECT *, (b + c + f1) / 3 AS f2 FROM f1),
f3 AS (SELECT *, (c + f1 + f2) / 3 AS f3 FROM f2)
SELECT product_id, 1 AS step, CAST(last_month + INTERVAL 1 MONTH AS DATE) AS month, f1 AS forecast FROM f3
UNION ALL SELECT product_id, 2, CAST(last_month + INTERVAL 2 MONTH AS DATE), f2 FROM f3
UNION ALL SELECT product_id, 3, CAST(last_month + INTERVAL 3 MONTH AS DATE), f3 FROM f3
"""
