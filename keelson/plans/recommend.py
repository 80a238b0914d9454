"""Item-to-item recommendations from purchase pairs.

Purchase pairs are the distinct ``(customer_id, product_id)`` of valid
current orders, variants rolled up to products and quantity ignored. A
customer's 0/1 purchase vector over products gives, for two products, the
cosine similarity ``co_buyers / sqrt(buyers_a * buyers_b)``.

The customer x product matrix is never materialised densely: it stays a long
table of its non-zero cells. Pair counts come from
:func:`keelson.operators.cooccurrence.cooccurrence_counts`, which bounds the
work of any single task even when one customer buys most of the catalog.
Ranking one target needs no pairs at all: the co-buyer counts of the target
with every product are one semi-join and one aggregate.

Null customers are kept in the saved pairs (a walk-in sale is still a
purchase) but never count as a buyer in the matrix or the scores.
"""

from __future__ import annotations

import hashlib
import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from keelson.functions import casefold_key, lower_key
from keelson.operators.checks import DataCheckError, assert_columns, assert_unique
from keelson.operators.cooccurrence import cooccurrence_counts, most_similar
from keelson.operators.sizing import bounded_broadcast
from keelson.plans import sqltext as q
from keelson.plans.base import (
    DIMENSION_BROADCAST_ROWS,
    VALID_STATUSES,
    lines_with_product,
    products_dim,
    valid_lines,
)
from keelson.session import checkpoint_root, scratch_path
from keelson.sources.tables import RetailTables

DEFAULT_TARGET = 1
TOP_N = 5
# Similarities are compared after rounding, so float noise cannot split ties.
RANK_DIGITS = 12


# ---------------------------------------------------------------- pairs


def build_interactions(t: RetailTables, statuses: Sequence[str] = VALID_STATUSES) -> DataFrame:
    """Distinct purchase pairs of valid current orders with the product name.

    Fails when ``product_variants`` or ``products`` repeat an id. Lines are
    reduced to distinct customers and variants before products are looked up, so
    a variant on very many lines brings each customer once.
    """
    assert_unique(t.product_variants, "id", "product_variants.id")
    assert_unique(t.products, "id", "products.id")
    bought = valid_lines(t, statuses, distinct=False).select("customer_id", "product_variant_id").distinct()
    pairs = lines_with_product(bought, t).select("customer_id", "product_id").distinct()
    names = products_dim(t).select(F.col("p_id").alias("product_id"), "product_name")
    return pairs.join(names, "product_id").select(
        "customer_id", "product_id", "product_name", F.lit(1).cast("int").alias("purchased")
    )


# The saved pairs are plain CSV files with a header row, which other tools read too.
CSV_OPTIONS = {"header": True, "escape": '"', "multiLine": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def save_interactions(pairs: DataFrame, table: str) -> DataFrame:
    """Replace the content of ``table``, a catalog table stored as CSV, by ``pairs``; returns the saved rows.

    A new table gets a folder of its own under the checkpoint folder. It is listed
    in the catalog only once its first rows are written. Cells other than 0 and 1
    are counted while the rows are written; if there are any, this fails, and
    :func:`binary_matrix_check` lists them from the saved table.
    """
    spark = pairs.sparkSession
    assert_columns(pairs, ["customer_id", "product_id", "purchased"], "purchase pairs")
    seen = Observation()
    watched = pairs.observe(seen, F.count_if(_not_binary()).alias("faulty"))
    if spark.catalog.tableExists(table):
        watched.write.insertInto(table, overwrite=True)
    else:
        watched.write.format("csv").options(**CSV_OPTIONS).option("path", scratch_path(spark, "interactions")).saveAsTable(table)
    if seen.get["faulty"]:
        raise DataCheckError(f"{seen.get['faulty']} of the purchase pairs saved in {table} hold a cell other than 0 or 1")
    return spark.table(table)


def _default_table(source: str | RetailTables) -> str:
    """One table for each source folder, and a new one for a source built from DataFrames."""
    folder = source if isinstance(source, str) else source.path
    name = hashlib.sha1(os.path.abspath(folder).encode()).hexdigest() if folder else uuid.uuid4().hex
    return f"purchase_interactions_{name[:16]}"


def purchase_interactions(
    spark: SparkSession,
    source: str | RetailTables,
    output_table: str | None = None,
    statuses: Sequence[str] = VALID_STATUSES,
) -> DataFrame:
    """Build the purchase pairs, save them in place of earlier ones and return them as saved."""
    pairs = build_interactions(RetailTables.of(spark, source), statuses)
    return save_interactions(pairs, output_table or _default_table(source))


def _interaction_pairs_sql() -> str:
    return f"""
WITH {q.CURRENT_ORDERS}, {q.DISTINCT_LINES}
SELECT DISTINCT o.customer_id, p.id AS product_id, p.name AS product_name, 1 AS purchased
FROM lines l JOIN cur o ON o.id = l.order_id JOIN product_variants v ON v.id = l.product_variant_id
JOIN products p ON p.id = v.product_id WHERE o.status IN ('paid', 'confirmed')
"""


PURCHASE_INTERACTIONS_SQL = _interaction_pairs_sql()


def interactions_reuse_or_build(
    spark: SparkSession,
    source: str | RetailTables,
    output_table: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """The pairs saved in ``output_table`` if it exists (and not ``refresh``), else build and save them."""
    table = output_table or _default_table(source)
    if spark.catalog.tableExists(table) and not refresh:
        return spark.table(table)
    return purchase_interactions(spark, source, table)


INTERACTIONS_REUSE_OR_BUILD_SQL = PURCHASE_INTERACTIONS_SQL


def _pairs(spark: SparkSession, source, interactions: DataFrame | None) -> DataFrame:
    if interactions is not None:
        return interactions
    return build_interactions(RetailTables.of(spark, source))


def interaction_stats(spark: SparkSession, source: str | RetailTables, interactions: DataFrame | None = None) -> DataFrame:
    """Pairs, distinct non-null customers and distinct products (the matrix shape)."""
    pairs = _pairs(spark, source, interactions)
    return pairs.agg(
        F.count(F.lit(1)).alias("interactions"),
        F.count_distinct("customer_id").alias("customers"),
        F.count_distinct("product_id").alias("products"),
    )


INTERACTION_STATS_SQL = f"""
WITH i AS ({PURCHASE_INTERACTIONS_SQL})
SELECT count(*)::BIGINT AS interactions, count(DISTINCT customer_id)::BIGINT AS customers, count(DISTINCT product_id)::BIGINT AS products FROM i
"""


# ---------------------------------------------------------------- matrix


def user_product_matrix(spark: SparkSession, source: str | RetailTables, interactions: DataFrame | None = None) -> DataFrame:
    """Non-zero cells of the binary customer x product matrix."""
    pairs = _pairs(spark, source, interactions).where(F.col("customer_id").isNotNull())
    cells = pairs.groupBy("customer_id", "product_id").agg(F.max("purchased").cast("int").alias("purchased"))
    return cells.where(F.col("purchased") == 1)


USER_PRODUCT_MATRIX_SQL = f"""
WITH i AS ({PURCHASE_INTERACTIONS_SQL})
SELECT customer_id, product_id, CAST(max(purchased) AS INTEGER) AS purchased FROM i
WHERE customer_id IS NOT NULL GROUP BY 1, 2 HAVING max(purchased) = 1
"""


def _not_binary() -> Column:
    return F.col("purchased").isNull() | ~F.col("purchased").isin(0, 1)


def binary_matrix_check(spark: SparkSession, source: str | RetailTables, interactions: DataFrame | None = None) -> DataFrame:
    """Rows whose ``purchased`` is neither 0 nor 1; fails on missing columns.

    Reads the saved pairs of ``source``, which are built first where there are
    none, unless ``interactions`` are given.
    """
    pairs = interactions_reuse_or_build(spark, source) if interactions is None else interactions
    assert_columns(pairs, ["customer_id", "product_id", "purchased"], "purchase pairs")
    return pairs.where(_not_binary()).select("customer_id", "product_id", F.col("purchased").cast("int").alias("purchased"))


BINARY_MATRIX_CHECK_SQL = f"""
WITH i AS ({PURCHASE_INTERACTIONS_SQL})
SELECT customer_id, product_id, CAST(purchased AS INTEGER) AS purchased FROM i WHERE purchased IS NULL OR purchased NOT IN (0, 1)
"""


def assert_binary(pairs: DataFrame) -> None:
    assert_columns(pairs, ["customer_id", "product_id", "purchased"], "purchase pairs")
    bad = pairs.where(_not_binary()).limit(1).collect()
    if bad:
        raise DataCheckError(f"purchase pairs hold a cell other than 0 or 1: {bad[0].asDict()}")


def _wide(cells: DataFrame, row_key: str, col_key: str, ids: Sequence[int]) -> DataFrame:
    """Pivot 0/1 cells to columns named by ``ids``, zero-filled, one row per row key."""
    rows = cells.select(row_key).distinct()
    wide = (
        cells.where(F.col(col_key).isin(list(ids)))
        .groupBy(row_key)
        .pivot(col_key, list(ids))
        .agg(F.max("purchased"))
    )
    out = rows.join(wide, row_key, "left").na.fill(0)
    return out.select(row_key, *[F.col(str(i)).cast("int").alias(str(i)) for i in ids])


def _most_common(cells: DataFrame, key: str, how_many: int) -> list[int]:
    top = cells.groupBy(key).count().orderBy(F.col("count").desc(), F.col(key).asc()).limit(how_many)
    return sorted(r[key] for r in top.collect())


def user_product_pivot(
    spark: SparkSession,
    source: str | RetailTables,
    product_ids: Sequence[int] | None = None,
    interactions: DataFrame | None = None,
) -> DataFrame:
    """Wide customer x product 0/1 grid for an explicit list of product ids.

    One row per customer with a purchase, one column per listed product (named
    by its id), 0 where the customer did not buy it. Without a list, the 20
    products with most buyers are shown. The list is bounded by
    ``spark.sql.pivotMaxValues``.
    """
    cells = user_product_matrix(spark, source, interactions)
    ids = list(product_ids) if product_ids is not None else _most_common(cells, "product_id", 20)
    return _wide(cells, "customer_id", "product_id", ids)


def product_user_pivot(
    spark: SparkSession,
    source: str | RetailTables,
    customer_ids: Sequence[int] | None = None,
    interactions: DataFrame | None = None,
) -> DataFrame:
    """Wide product x customer 0/1 grid (the transpose) for explicit customer ids.

    Without a list, the 20 customers who bought the most products are shown.
    """
    cells = user_product_matrix(spark, source, interactions)
    ids = list(customer_ids) if customer_ids is not None else _most_common(cells, "customer_id", 20)
    return _wide(cells, "product_id", "customer_id", ids)


# ---------------------------------------------------------------- scores


def buyer_counts(pairs: DataFrame) -> DataFrame:
    """``product_id, buyers``: distinct non-null customers per product."""
    return (
        pairs.where(F.col("customer_id").isNotNull())
        .groupBy("product_id")
        .agg(F.count_distinct("customer_id").alias("buyers"))
    )


def product_buyer_counts(spark: SparkSession, source: str | RetailTables, interactions: DataFrame | None = None) -> DataFrame:
    """Distinct buyers of each bought product."""
    return buyer_counts(_pairs(spark, source, interactions))


PRODUCT_BUYER_COUNTS_SQL = f"""
WITH i AS ({PURCHASE_INTERACTIONS_SQL})
SELECT product_id, count(DISTINCT customer_id)::BIGINT AS buyers FROM i WHERE customer_id IS NOT NULL GROUP BY 1
"""


def _buyer_cells(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("customer_id").isNotNull()).select("customer_id", "product_id").distinct()


def stored_cells(pairs: DataFrame) -> DataFrame:
    """Buyer cells written once to the shared checkpoint folder; every later step reads them."""
    checkpoint_root(pairs.sparkSession)
    return _buyer_cells(pairs).checkpoint(eager=True)


def co_buyer_pair_counts(
    spark: SparkSession,
    source: str | RetailTables,
    interactions: DataFrame | None = None,
    heavy_threshold: int = 256,
) -> DataFrame:
    """Customers who bought both products, for every pair ``product_a < product_b``."""
    cells = stored_cells(_pairs(spark, source, interactions))
    counts = cooccurrence_counts(cells, "customer_id", "product_id", heavy_threshold=heavy_threshold, checkpointed=True)
    return counts.select(
        F.col("item_a").alias("product_a"), F.col("item_b").alias("product_b"), F.col("together").alias("co_buyers")
    )


CO_BUYER_PAIR_COUNTS_SQL = f"""
WITH i AS (SELECT DISTINCT customer_id, product_id FROM ({PURCHASE_INTERACTIONS_SQL}) WHERE customer_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*)::BIGINT AS co_buyers
FROM i a JOIN i b ON a.customer_id = b.customer_id AND a.product_id < b.product_id GROUP BY 1, 2
"""


def similarity_from_pairs(cells: DataFrame, heavy_threshold: int = 256, checkpointed: bool = False) -> DataFrame:
    """Symmetric cosine table with the diagonal, from distinct buyer cells."""
    buyers = bounded_broadcast(buyer_counts(cells), DIMENSION_BROADCAST_ROWS)
    counts = cooccurrence_counts(
        cells, "customer_id", "product_id", heavy_threshold=heavy_threshold, checkpointed=checkpointed
    )
    ba = buyers.select(F.col("product_id").alias("item_a"), F.col("buyers").alias("buyers_a"))
    bb = buyers.select(F.col("product_id").alias("item_b"), F.col("buyers").alias("buyers_b"))
    scored = counts.join(ba, "item_a").join(bb, "item_b").select(
        "item_a", "item_b", (F.col("together") / F.sqrt(F.col("buyers_a") * F.col("buyers_b"))).alias("similarity")
    )
    # Both directions in one pass: a union would count all pairs twice.
    way = lambda a, b: F.struct(F.col(a).alias("product_id"), F.col(b).alias("other_id"), "similarity")
    both = scored.select(F.inline(F.array(way("item_a", "item_b"), way("item_b", "item_a"))))
    diagonal = buyers.select("product_id", F.col("product_id").alias("other_id"), F.lit(1.0).alias("similarity"))
    return both.unionByName(diagonal)


def product_similarity(
    spark: SparkSession,
    source: str | RetailTables,
    interactions: DataFrame | None = None,
    heavy_threshold: int = 256,
) -> DataFrame:
    """Cosine similarity of buyer vectors for every ordered pair sharing a buyer, diagonal included."""
    cells = stored_cells(_pairs(spark, source, interactions))
    return similarity_from_pairs(cells, heavy_threshold, checkpointed=True)


PRODUCT_SIMILARITY_SQL = f"""
WITH i AS (SELECT DISTINCT customer_id, product_id FROM ({PURCHASE_INTERACTIONS_SQL}) WHERE customer_id IS NOT NULL),
b AS (SELECT product_id, count(*) AS buyers FROM i GROUP BY 1),
c AS (SELECT a.product_id AS pa, b.product_id AS pb, count(*) AS co FROM i a JOIN i b ON a.customer_id = b.customer_id GROUP BY 1, 2)
SELECT c.pa AS product_id, c.pb AS other_id, round(c.co / sqrt(ba.buyers * bb.buyers), 12) AS similarity
FROM c JOIN b ba ON ba.product_id = c.pa JOIN b bb ON bb.product_id = c.pb
"""


# ---------------------------------------------------------------- lookups


def _bought_names(pairs: DataFrame) -> DataFrame:
    return pairs.select("product_id", "product_name").distinct().withColumn("_key", casefold_key("product_name"))


def resolve_product(
    spark: SparkSession, source: str | RetailTables, name: str | None = None, interactions: DataFrame | None = None
) -> DataFrame:
    """The single bought product whose name matches ``name`` (case and outer space ignored).

    Fails when no bought product or several distinct products match. Without
    a name, the lowest-id bought product whose name is carried by no other
    bought product is resolved, which makes a ready example for the catalog
    at hand.
    """
    pairs = _pairs(spark, source, interactions)
    names = _bought_names(pairs)
    if name is None:
        per_key = names.groupBy("_key").agg(F.count_distinct("product_id").alias("n"), F.min("product_id").alias("product_id"))
        return per_key.where("n = 1").orderBy("product_id").limit(1).select("product_id")
    matches = names.where(F.col("_key") == casefold_key(F.lit(name))).select("product_id").distinct()
    found = matches.limit(2).collect()
    if not found:
        raise DataCheckError(f"no bought product is named {name!r}")
    if len(found) > 1:
        raise DataCheckError(f"product name {name!r} matches several products")
    return matches


RESOLVE_PRODUCT_SQL = f"""
WITH i AS ({PURCHASE_INTERACTIONS_SQL}),
n AS (SELECT DISTINCT product_id, lower(upper({q.strip('product_name')})) AS k FROM i),
g AS (SELECT k, count(DISTINCT product_id) AS c, min(product_id) AS product_id FROM n GROUP BY k)
SELECT product_id FROM g WHERE c = 1 ORDER BY product_id LIMIT 1
"""


def ambiguous_product_names(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Name keys (outer space removed, lower-cased) carried by two or more products."""
    t = RetailTables.of(spark, source)
    keyed = t.products.where(F.col("name").isNotNull()).select(lower_key("name").alias("name_key"), "id")
    return (
        keyed.groupBy("name_key")
        .agg(F.count_distinct("id").alias("product_count"), F.sort_array(F.collect_set("id")).alias("product_ids"))
        .where(F.col("product_count") >= 2)
    )


AMBIGUOUS_PRODUCT_NAMES_SQL = f"""
SELECT lower({q.strip('name')}) AS name_key, count(DISTINCT id)::BIGINT AS product_count, list_sort(list(DISTINCT id)) AS product_ids
FROM products WHERE name IS NOT NULL GROUP BY 1 HAVING count(DISTINCT id) >= 2
"""


# ---------------------------------------------------------------- ranking


def _catalog(pairs: DataFrame) -> DataFrame:
    """Bought products (non-null buyer) with their name."""
    return pairs.where(F.col("customer_id").isNotNull()).select("product_id", "product_name").distinct()


def rank_neighbours(pairs: DataFrame, target: int, top_n: int = TOP_N) -> DataFrame:
    """Top ``top_n`` products most similar to ``target``, itself excluded.

    The co-buyer counts of the target with every product come from a
    semi-join of the pairs on the target's buyers; no product pair is ever
    formed. Every other bought product is a candidate, so products sharing
    no buyer score 0 and fill the list, lowest id first, when fewer than
    ``top_n`` score above 0.
    """
    cells = _buyer_cells(pairs)
    target_buyers = cells.where(F.col("product_id") == F.lit(target)).select("customer_id")
    n_target = target_buyers.count()
    if n_target == 0:
        raise DataCheckError(f"product {target} was never bought")
    co = cells.join(target_buyers, "customer_id", "left_semi").groupBy("product_id").agg(F.count(F.lit(1)).alias("co"))
    candidates = (
        buyer_counts(cells)
        .where(F.col("product_id") != F.lit(target))
        .join(co, "product_id", "left")
        .join(_catalog(pairs), "product_id")
        .select(
            "product_id",
            "product_name",
            (F.coalesce(F.col("co"), F.lit(0)) / F.sqrt(F.col("buyers") * F.lit(n_target))).alias("similarity"),
        )
    )
    order = [F.round("similarity", RANK_DIGITS).desc(), F.col("product_id").asc()]
    top = candidates.orderBy(*order).limit(top_n)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "product_id", "product_name", "similarity"
    )


def similar_products(
    spark: SparkSession,
    source: str | RetailTables,
    target: int = DEFAULT_TARGET,
    top_n: int = TOP_N,
    interactions: DataFrame | None = None,
) -> DataFrame:
    """Top ``top_n`` neighbours of ``target`` with names and ranks 1..top_n."""
    return rank_neighbours(_pairs(spark, source, interactions), target, top_n)


def similar_products_by_name(
    spark: SparkSession,
    source: str | RetailTables,
    name: str | None = None,
    top_n: int = TOP_N,
    interactions: DataFrame | None = None,
) -> DataFrame:
    """Top ``top_n`` neighbours of the one bought product called ``name`` (case and outer space ignored).

    Fails when no product or several carry the name. Without a name, the target
    is the lowest-id product with a known buyer whose name no other carries.
    """
    pairs = _pairs(spark, source, interactions)
    if name is None:
        alone = F.count_distinct("product_id") == 1
        keyed = pairs.withColumn("_key", casefold_key("product_name")).groupBy("_key").agg(
            alone.alias("alone"), F.min("product_id").alias("product_id"), F.count("customer_id").alias("buyers")
        )
        found = keyed.where("alone and buyers > 0").agg(F.min("product_id")).first()[0]
        if found is None:
            raise DataCheckError("no bought product has a name of its own")
    else:
        found = resolve_product(spark, source, name, pairs).first()[0]
    return rank_neighbours(pairs, found, top_n)


SIMILAR_PRODUCTS_SQL = f"""
WITH i AS ({PURCHASE_INTERACTIONS_SQL}),
c AS (SELECT DISTINCT customer_id, product_id FROM i WHERE customer_id IS NOT NULL),
b AS (SELECT product_id, count(*) AS buyers FROM c GROUP BY 1),
names AS (SELECT DISTINCT product_id, product_name FROM i WHERE customer_id IS NOT NULL),
co AS (SELECT x.product_id, count(*) AS co FROM c x JOIN c t ON t.customer_id = x.customer_id AND t.product_id = 1 GROUP BY 1),
s AS (
  SELECT b.product_id, names.product_name, coalesce(co.co, 0) / sqrt(b.buyers * (SELECT buyers FROM b WHERE product_id = 1)) AS similarity
  FROM b JOIN names USING (product_id) LEFT JOIN co USING (product_id) WHERE b.product_id <> 1
)
SELECT CAST(row_number() OVER (ORDER BY round(similarity, 12) DESC, product_id) AS INTEGER) AS rank, product_id, product_name, similarity
FROM s ORDER BY round(similarity, 12) DESC, product_id LIMIT 5
"""


def similar_products_all(
    spark: SparkSession,
    source: str | RetailTables,
    top_n: int = TOP_N,
    interactions: DataFrame | None = None,
) -> DataFrame:
    """Top ``top_n`` neighbours of every bought product."""
    return top_neighbours(stored_cells(_pairs(spark, source, interactions)), top_n)


def top_neighbours(cells: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """``target_id, rank, product_id, similarity`` from stored, distinct buyer cells.

    Only the best few of each product are ever shuffled, see
    :mod:`keelson.operators.cooccurrence`. Targets with fewer than ``top_n``
    positive neighbours are padded from the ``top_n + 1`` lowest bought ids,
    generated per target from a literal array, so the padding is linear in
    the number of products.
    """
    positive = most_similar(cells, "customer_id", "product_id", top_n, checkpointed=True).withColumnsRenamed({"item": "product_id", "other": "other_id"})
    by_target = Window.partitionBy("product_id").orderBy(F.round("similarity", RANK_DIGITS).desc(), F.col("other_id").asc())
    lowest = [r["product_id"] for r in buyer_counts(cells).select("product_id").orderBy("product_id").limit(top_n + 1).collect()]
    targets = buyer_counts(cells).select("product_id")
    pads = (
        targets.select("product_id", F.explode(F.array(*[F.lit(x).cast("long") for x in lowest])).alias("other_id"))
        .where(F.col("product_id") != F.col("other_id"))
        .withColumn("similarity", F.lit(0.0))
    )
    merged = positive.unionByName(pads).groupBy("product_id", "other_id").agg(F.max("similarity").alias("similarity"))
    ranked = merged.withColumn("rank", F.row_number().over(by_target)).where(F.col("rank") <= top_n)
    return ranked.select(
        F.col("product_id").alias("target_id"), F.col("rank").cast("int").alias("rank"), F.col("other_id").alias("product_id"), "similarity"
    )


SIMILAR_PRODUCTS_ALL_SQL = f"""
WITH i AS ({PURCHASE_INTERACTIONS_SQL}),
c AS (SELECT DISTINCT customer_id, product_id FROM i WHERE customer_id IS NOT NULL),
b AS (SELECT product_id, count(*) AS buyers FROM c GROUP BY 1),
co AS (SELECT x.product_id AS t, y.product_id AS o, count(*) AS co FROM c x JOIN c y ON x.customer_id = y.customer_id AND x.product_id <> y.product_id GROUP BY 1, 2),
s AS (
  SELECT bt.product_id AS t, bo.product_id AS o, coalesce(co.co, 0) / sqrt(bt.buyers * bo.buyers) AS similarity
  FROM b bt JOIN b bo ON bt.product_id <> bo.product_id LEFT JOIN co ON co.t = bt.product_id AND co.o = bo.product_id
),
r AS (SELECT t, o, similarity, row_number() OVER (PARTITION BY t ORDER BY round(similarity, 12) DESC, o) AS rank FROM s)
SELECT t AS target_id, CAST(rank AS INTEGER) AS rank, o AS product_id, similarity FROM r WHERE rank <= 5
"""


def recommendation_report(
    spark: SparkSession,
    source: str | RetailTables,
    target: int | str = DEFAULT_TARGET,
    top_n: int = TOP_N,
    output_table: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """End-to-end run: reuse or build pairs, check them, resolve the target, rank its neighbours."""
    t = RetailTables.of(spark, source)
    assert_unique(t.product_variants, "id", "product_variants.id")
    assert_unique(t.products, "id", "products.id")
    pairs = interactions_reuse_or_build(spark, t, output_table, refresh)
    assert_binary(pairs)
    if isinstance(target, str):
        target = resolve_product(spark, t, target, interactions=pairs).first()["product_id"]
    return rank_neighbours(pairs, int(target), top_n)


RECOMMENDATION_REPORT_SQL = SIMILAR_PRODUCTS_SQL
