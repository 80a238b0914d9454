"""Data-quality reports over the raw tables.

They describe what lenient parsing throws away, which keys repeat, which
references dangle and how clean each text column is, so that a data team can
judge the raw exports before typing them. Each report is a single pass (or a
few) over the tables, aggregated on the executors.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keelson.functions import parse_decimal_text, parse_order_timestamp, strip_ws
from keelson.operators.checks import assert_unique
from keelson.operators.sizing import bounded_broadcast, bounded_collect
from keelson.plans import sqltext as q
from keelson.plans.base import DIMENSION_BROADCAST_ROWS
from keelson.sources.tables import RETAIL_TABLES, RetailTables

# ---------------------------------------------------------------- coercion losses


def coerce_and_drop(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Raw placed dates and line quantities that lenient parsing turns into null, with row counts."""
    t = RetailTables.of(spark, source)
    dates = (
        t.store_orders.where(parse_order_timestamp("placed_at").isNull())
        .groupBy(F.col("placed_at").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("store_orders").alias("table_name"), F.lit("placed_at").alias("column_name"), "raw_value", "rows")
    )
    quantities = (
        t.order_items.where(parse_decimal_text("quantity").isNull())
        .groupBy(F.col("quantity").alias("raw_value"))
        .agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit("order_items").alias("table_name"), F.lit("quantity").alias("column_name"), "raw_value", "rows")
    )
    return dates.unionByName(quantities)


COERCE_AND_DROP_SQL = f"""
SELECT 'store_orders' AS table_name, 'placed_at' AS column_name, placed_at AS raw_value, count(*)::BIGINT AS rows
FROM store_orders WHERE {q.placed_ts()} IS NULL GROUP BY placed_at
UNION ALL
SELECT 'order_items', 'quantity', quantity, count(*)::BIGINT FROM order_items
WHERE {q.decimal_text('quantity')} IS NULL GROUP BY quantity
"""

# ---------------------------------------------------------------- duplicate keys

KEYED_TABLES = ("products", "product_variants", "customers", "store_orders", "order_items", "payments")


def duplicate_rows_by_key(df: DataFrame, key: str = "id") -> DataFrame:
    """``key_value, rows, distinct_rows`` for keys stored in more than one row.

    Repeated keys are found with a cheap aggregate on the key alone; only the
    rows of those keys are compared in full.
    """
    repeated = df.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key)
    rows = df.join(repeated, key, "left_semi")
    full = rows.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return full.groupBy(key).agg(
        F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("distinct_rows")
    ).select(F.col(key).cast("long").alias("key_value"), "rows", "distinct_rows")


def duplicate_key_report(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Ids stored in more than one row, per table, with how many rows and distinct rows."""
    t = RetailTables.of(spark, source)
    parts = [duplicate_rows_by_key(t.table(n)).select(F.lit(n).alias("table_name"), "*") for n in KEYED_TABLES]
    return reduce(DataFrame.unionByName, parts)


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{n}' AS table_name, id AS key_value, sum(n)::BIGINT AS rows, count(*)::BIGINT AS distinct_rows
FROM (SELECT *, count(*) AS n FROM {n} GROUP BY ALL) WHERE id IS NOT NULL GROUP BY id HAVING sum(n) > 1"""
    for n in KEYED_TABLES
)

# ---------------------------------------------------------------- checked join


def checked_join(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Order lines joined many-to-one to variants; fails if a variant id repeats.

    The uniqueness check covers every variant row, also ids no line uses.
    """
    t = RetailTables.of(spark, source)
    assert_unique(t.product_variants, "id", "product_variants.id")
    variants = bounded_broadcast(
        t.product_variants.select(F.col("id").alias("variant_id"), "product_id"), DIMENSION_BROADCAST_ROWS
    )
    lines = t.order_items.select(F.col("id").alias("order_item_id"), "order_id", "product_variant_id")
    return lines.join(variants, F.col("product_variant_id") == F.col("variant_id")).select(
        "order_item_id", "order_id", "product_variant_id", "product_id"
    )


CHECKED_JOIN_SQL = """
SELECT l.id AS order_item_id, l.order_id, l.product_variant_id, v.product_id
FROM order_items l JOIN product_variants v ON v.id = l.product_variant_id
"""

# ---------------------------------------------------------------- attribute values


def clean_attribute_value(c: str = "value") -> F.Column:
    """Trimmed value; null when empty or ``N/A`` in any case."""
    s = strip_ws(c)
    return F.when((s == "") | (F.upper(s) == "N/A"), F.lit(None).cast("string")).otherwise(s)


def variant_attributes_typed(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Entry-attribute-value rows typed by the attribute's data type, with a validity flag."""
    t = RetailTables.of(spark, source)
    attrs = bounded_broadcast(
        t.attributes.select(F.col("id").alias("attribute_id"), F.col("name").alias("attribute_name"), "data_type"),
        DIMENSION_BROADCAST_ROWS,
    )
    rows = t.variant_attribute_values.select("product_variant_id", "attribute_id", "value").distinct()
    clean = clean_attribute_value("value")
    numeric = parse_decimal_text(clean, 38, 10)
    dtype = F.col("data_type")
    number_value = (
        F.when(dtype == "number", numeric)
        .when((dtype == "integer") & (numeric == F.floor(numeric)), numeric)
        .cast("double")
    )
    boolean_value = F.when((dtype == "boolean") & F.upper(clean).isin("TRUE", "FALSE"), F.upper(clean) == "TRUE")
    typed = rows.join(attrs, "attribute_id", "left").select(
        "product_variant_id",
        "attribute_id",
        "attribute_name",
        "data_type",
        F.col("value").alias("raw_value"),
        clean.alias("clean_value"),
        number_value.alias("number_value"),
        boolean_value.alias("boolean_value"),
    )
    valid = F.col("clean_value").isNotNull() & (
        F.when(dtype.isin("number", "integer"), F.col("number_value").isNotNull())
        .when(dtype == "boolean", F.col("boolean_value").isNotNull())
        .otherwise(F.lit(True))
    )
    return typed.withColumn("valid", valid)


_CLEAN_SQL = f"CASE WHEN {q.strip('value')} = '' OR upper({q.strip('value')}) = 'N/A' THEN NULL ELSE {q.strip('value')} END"

VARIANT_ATTRIBUTES_TYPED_SQL = f"""
WITH r AS (SELECT DISTINCT product_variant_id, attribute_id, value FROM variant_attribute_values),
c AS (
  SELECT r.product_variant_id, r.attribute_id, a.name AS attribute_name, a.data_type, r.value AS raw_value,
         {_CLEAN_SQL} AS clean_value
  FROM r LEFT JOIN attributes a ON a.id = r.attribute_id
),
n AS (SELECT *, {q.decimal_text('clean_value', 38, 10)} AS num FROM c)
SELECT product_variant_id, attribute_id, attribute_name, data_type, raw_value, clean_value,
       CAST(CASE WHEN data_type = 'number' THEN num WHEN data_type = 'integer' AND num = floor(num) THEN num END AS DOUBLE) AS number_value,
       CASE WHEN data_type = 'boolean' AND upper(clean_value) IN ('TRUE', 'FALSE') THEN upper(clean_value) = 'TRUE' END AS boolean_value,
       clean_value IS NOT NULL AND (CASE WHEN data_type IN ('number', 'integer') THEN (CASE WHEN data_type = 'number' THEN num WHEN num = floor(num) THEN num END) IS NOT NULL
            WHEN data_type = 'boolean' THEN upper(clean_value) IN ('TRUE', 'FALSE') ELSE TRUE END) AS valid
FROM n
"""


def variant_attribute_pivot(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """One row per variant, one text column per attribute of the attribute table.

    A column is null when the variant has no clean value for it or two
    different ones; ``conflicts`` counts the latter. The attribute list is
    read from the (small, size-checked) attribute table, and the pivot is a
    single conditional aggregate per variant.
    """
    t = RetailTables.of(spark, source)
    attrs = bounded_collect(t.attributes.select("id", "name").orderBy("id"), 1000, "attributes")
    per_attr = (
        t.variant_attribute_values.select("product_variant_id", "attribute_id", clean_attribute_value("value").alias("v"))
        .groupBy("product_variant_id", "attribute_id")
        .agg(F.count_distinct("v").alias("nd"), F.min("v").alias("v"))
    )
    value = F.when(F.col("nd") == 1, F.col("v"))
    return per_attr.groupBy("product_variant_id").agg(
        *[F.max(F.when(F.col("attribute_id") == a["id"], value)).alias(a["name"]) for a in attrs],
        F.sum(F.when(F.col("nd") >= 2, 1).otherwise(0)).cast("long").alias("conflicts"),
    )


VARIANT_ATTRIBUTE_PIVOT_SQL = f"""
WITH p AS (
  SELECT product_variant_id, attribute_id, count(DISTINCT {_CLEAN_SQL}) AS nd, min({_CLEAN_SQL}) AS v
  FROM variant_attribute_values GROUP BY 1, 2
)
SELECT product_variant_id,
  {", ".join(f"max(CASE WHEN attribute_id = {i} AND nd = 1 THEN v END) AS {n}" for i, n in enumerate(
      ["color", "size", "material", "length_m", "weight_g", "diameter_mm", "waterproof", "certified", "voltage", "warranty_months"], start=1))},
  sum(CASE WHEN nd >= 2 THEN 1 ELSE 0 END)::BIGINT AS conflicts
FROM p GROUP BY product_variant_id
"""

# ---------------------------------------------------------------- column profile

NULL_LIKE = ("N/A", "NA", "NULL", "NONE", "NAN", "-")


def column_quality(df: DataFrame, table_name: str) -> DataFrame | None:
    """Profile of every string column of ``df``; ``None`` when it has none.

    The columns are unpivoted to ``(column_name, value)``, counted per
    distinct value with a map-side combine, then summarised per column.
    """
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return None
    long = df.select(*cols).unpivot([], cols, "column_name", "value")
    counted = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    # A null counted no times gives every column a row, also in an empty table.
    none = F.explode(F.array(*map(F.lit, cols))).alias("column_name")
    counted = counted.union(df.sparkSession.range(1).select(none, F.lit(None).cast("string"), F.lit(0).cast("long")))
    v, n = F.col("value"), F.col("n")
    padded = (F.length(v) > 0) & v.rlike(r"(?U)^\s|\s$")
    null_like = F.upper(strip_ws(v)).isin(*NULL_LIKE)
    return counted.groupBy("column_name").agg(
        F.sum(n).cast("long").alias("rows"),
        F.sum(F.when(v.isNull(), n).otherwise(0)).cast("long").alias("nulls"),
        F.sum(F.when(F.length(v) == 0, n).otherwise(0)).cast("long").alias("empty"),
        F.sum(F.when(padded, n).otherwise(0)).cast("long").alias("padded"),
        F.sum(F.when(null_like, n).otherwise(0)).cast("long").alias("null_like"),
        F.count(v).alias("distinct_values"),
    ).select(F.lit(table_name).alias("table_name"), "*")


def raw_column_quality_profile(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Nulls, empty text, padded and null-like values per text column of every table."""
    t = RetailTables.of(spark, source)
    parts = [p for p in (column_quality(t.table(n), n) for n in RETAIL_TABLES) if p is not None]
    return reduce(DataFrame.unionByName, parts)


def _profile_sql(table: str, columns: list[str]) -> str:
    parts = []
    for c in columns:
        parts.append(
            f"""SELECT '{table}' AS table_name, '{c}' AS column_name, count(*)::BIGINT AS rows,
  count(*) FILTER (WHERE "{c}" IS NULL)::BIGINT AS nulls, count(*) FILTER (WHERE length("{c}") = 0)::BIGINT AS empty,
  count(*) FILTER (WHERE length("{c}") > 0 AND regexp_matches("{c}", '^\\s|\\s$'))::BIGINT AS padded,
  count(*) FILTER (WHERE upper({q.strip(f'"{c}"')}) IN ('N/A', 'NA', 'NULL', 'NONE', 'NAN', '-'))::BIGINT AS null_like,
  count(DISTINCT "{c}")::BIGINT AS distinct_values FROM {table}"""
        )
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_QUALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    _profile_sql(tname, cols)
    for tname, cols in (
        ("categories", ["name", "slug", "is_active"]),
        ("brands", ["name", "country", "is_active"]),
        ("attributes", ["name", "data_type"]),
        ("products", ["name", "description", "ncm_code", "unit_of_measure", "is_active"]),
        ("product_variants", ["sku", "barcode_ean", "is_active"]),
        ("variant_attribute_values", ["value"]),
        ("customers", ["person_type", "legal_name", "trade_name", "tax_id", "state_registration", "email", "phone", "is_active"]),
        ("store_orders", ["order_number", "channel", "status", "subtotal", "discount_amount", "total", "placed_at"]),
        ("order_items", ["quantity"]),
        ("payments", ["method", "status"]),
    )
)

# ---------------------------------------------------------------- references

# Foreign-key references of the retail model: child table, column, parent table.
REFERENCES = (
    ("products", "category_id", "categories"),
    ("categories", "parent_category_id", "categories"),
    ("products", "brand_id", "brands"),
    ("product_variants", "product_id", "products"),
    ("order_items", "product_variant_id", "product_variants"),
    ("variant_attribute_values", "product_variant_id", "product_variants"),
    ("variant_attribute_values", "attribute_id", "attributes"),
    ("store_orders", "customer_id", "customers"),
    ("order_items", "order_id", "store_orders"),
    ("payments", "order_id", "store_orders"),
)

PARENT_KEYS_BROADCAST_ROWS = 5_000_000


def _child_report(child_name: str, child: DataFrame, refs: list[tuple[str, DataFrame]]) -> DataFrame:
    cols = [c for c, _ in refs]
    joined = child.select(*cols)
    for i, (col, parent) in enumerate(refs):
        found = parent.select(F.col("id").alias(f"_key{i}")).distinct().withColumn(f"_found{i}", F.lit(True))
        joined = joined.join(
            bounded_broadcast(found, PARENT_KEYS_BROADCAST_ROWS), F.col(col) == F.col(f"_key{i}"), "left"
        ).drop(f"_key{i}")
    aggs = []
    for i, col in enumerate(cols):
        dangling = F.col(col).isNotNull() & F.col(f"_found{i}").isNull()
        aggs += [
            F.count_if(dangling).alias(f"{col}__rows"),
            F.count_distinct(F.when(dangling, F.col(col))).alias(f"{col}__keys"),
            F.count_if(F.col(col).isNull()).alias(f"{col}__nulls"),
        ]
    wide = joined.agg(*aggs)
    parts = [
        wide.select(
            F.lit(f"{child_name}.{col}").alias("reference"),
            F.col(f"{col}__rows").alias("dangling_rows"),
            F.col(f"{col}__keys").alias("dangling_keys"),
            F.col(f"{col}__nulls").alias("null_rows"),
        )
        for col in cols
    ]
    return reduce(DataFrame.unionByName, parts)


def referential_integrity_report(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Rows and distinct keys of every reference that point to nothing, and null references.

    References of the same child table share one scan of it: the child is
    joined to each parent's key set in turn (broadcast when the key set is
    proven small, a shuffle join otherwise) and measured by one aggregate.
    """
    t = RetailTables.of(spark, source)
    by_child: dict[str, list[tuple[str, DataFrame]]] = {}
    for child, col, parent in REFERENCES:
        by_child.setdefault(child, []).append((col, t.table(parent)))
    parts = [_child_report(child, t.table(child), refs) for child, refs in by_child.items()]
    return reduce(DataFrame.unionByName, parts)


REFERENTIAL_INTEGRITY_REPORT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{child}.{col}' AS reference,
  count(*) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL))::BIGINT AS dangling_rows,
  count(DISTINCT c.{col}) FILTER (WHERE c.{col} IS NOT NULL AND c.{col} NOT IN (SELECT id FROM {parent} WHERE id IS NOT NULL))::BIGINT AS dangling_keys,
  count(*) FILTER (WHERE c.{col} IS NULL)::BIGINT AS null_rows
FROM {child} c"""
    for child, col, parent in REFERENCES
)
