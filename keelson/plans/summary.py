"""One-row dashboard summary of the forecast and the recommender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.plans.demand import DEFAULT_PRODUCT_NAME, forecast_accuracy
from keelson.plans.recommend import DEFAULT_TARGET, similar_products
from keelson.sources.tables import RetailTables


def executive_summary(
    spark: SparkSession,
    source: str | RetailTables,
    name: str = DEFAULT_PRODUCT_NAME,
    target: int = DEFAULT_TARGET,
) -> DataFrame:
    """Rounded forecast total (halves to even), MAE, best neighbour of ``target`` and its score.

    Both inputs are one-row results; their scalars are combined into a single
    row. Fails as the forecast and the ranking do.
    """
    t = RetailTables.of(spark, source)
    acc = forecast_accuracy(spark, t, name).first()
    best = similar_products(spark, t, target, top_n=1).first()
    row = spark.range(1).select(
        F.bround(F.lit(acc["total_forecast"]), 0).cast("long").alias("forecast_units"),
        F.round(F.lit(acc["mae"]), 2).alias("mae"),
        F.lit(best["product_name"] if best else None).cast("string").alias("top_product_name"),
        F.round(F.lit(best["similarity"] if best else None).cast("double"), 4).alias("top_similarity"),
    )
    return row


def _summary_sql() -> str:
    from keelson.plans.demand import FORECAST_ACCURACY_SQL
    from keelson.plans.recommend import SIMILAR_PRODUCTS_SQL

    return f"""
WITH a AS ({FORECAST_ACCURACY_SQL}), s AS ({SIMILAR_PRODUCTS_SQL})
SELECT CAST(round_even(total_forecast, 0) AS BIGINT) AS forecast_units, round(mae, 2) AS mae,
       (SELECT product_name FROM s WHERE rank = 1) AS top_product_name,
       round((SELECT similarity FROM s WHERE rank = 1), 4) AS top_similarity
FROM a
"""


EXECUTIVE_SUMMARY_SQL = _summary_sql()
