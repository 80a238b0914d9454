"""Current state of versioned rows.

``store_orders`` holds one row per version of an order: the row with the
greatest ``updated_at`` is the order's current state, and exact repeats of a
row collapse. Late rows (recorded long after the order was placed) are
ordinary versions; only ``updated_at`` decides.

The plan is one hash exchange on the key, a sort within each partition and a
``row_number`` filter, which Spark turns into a ``WindowGroupLimit``. Keys are
order ids, so no partition is hot: a single order has a handful of versions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = (
    "id",
    "order_number",
    "channel",
    "customer_id",
    "salesperson_id",
    "location_id",
    "status",
    "subtotal",
    "discount_amount",
    "total",
    "placed_at",
    "created_at",
    "updated_at",
)


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str] | str,
    order_col: str = "updated_at",
    tie_breakers: Sequence[str] = (),
) -> DataFrame:
    """Keep, for each key, the row with the greatest ``order_col``.

    Rows equal in key and ``order_col`` are expected to be copies; pass
    ``tie_breakers`` to make the choice deterministic otherwise.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = [F.col(order_col).desc_nulls_last()] + [F.col(c).asc_nulls_last() for c in tie_breakers]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_version_rank", F.row_number().over(w)).where("_version_rank = 1").drop("_version_rank")


def current_orders(store_orders: DataFrame) -> DataFrame:
    """One row per order id: its latest version."""
    return latest_per_key(store_orders, "id", "updated_at")


def current_orders_with_versions(store_orders: DataFrame) -> DataFrame:
    """Latest version per order id plus ``versions``, its distinct ``updated_at`` count.

    Both windows partition by ``id`` and reuse one sort, so the plan has a
    single exchange: the largest dense rank within an id equals its number of
    distinct ``updated_at`` values.
    """
    w_desc = Window.partitionBy("id").orderBy(F.col("updated_at").desc())
    w_all = Window.partitionBy("id")
    ranked = (
        store_orders.withColumn("_version_rank", F.row_number().over(w_desc))
        .withColumn("_distinct_rank", F.dense_rank().over(w_desc))
        .withColumn("versions", F.max("_distinct_rank").over(w_all).cast("long"))
    )
    return ranked.where("_version_rank = 1").drop("_version_rank", "_distinct_rank")
