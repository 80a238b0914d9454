"""One demand model for the whole catalog, compared with the moving average.

The model foresees a month's units in proportion to the product's level, its
mean over the twelve months before. That makes products of every size alike, so
all of them teach one set of weights: one per calendar month for the season, and
some for how the latest months and the same month a year ago compare to the level.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from keelson.plans.demand import FIRST_TEST_MONTH, LAST_TEST_MONTH, WINDOW, monthly_demand_all_products, test_months
from keelson.session import checkpoint_root
from keelson.sources.tables import RetailTables

SEASON = [f"month_{m}" for m in range(1, 13)]
FEATURES = ["recent", "latest", "year_ago", *SEASON]
# With fewer months to learn from, the model has no forecast.
LEAST_TRAINING_MONTHS = 100


def _described(series: DataFrame, window: int) -> DataFrame:
    """Every month that has ``window`` months before it, with features that only look back."""
    months = Window.partitionBy("product_id").orderBy("month")
    mean = lambda n: F.avg("actual").over(months.rowsBetween(-n, -1))
    rows = series.select(
        "product_id", "month", "actual", mean(window).alias("baseline_forecast"),
        F.count("actual").over(months.rowsBetween(-window, -1)).alias("before"),
        # Half a unit more, so that products without recent sales have a level too.
        (F.greatest(mean(12), F.lit(0.0)) + 0.5).alias("level"),
        F.lag("actual", 1).over(months).alias("last_units"), F.lag("actual", 12).over(months).alias("old_units"),
    ).where(F.col("before") >= window)
    return rows.select(
        "product_id", "month", "actual", "baseline_forecast", "level", (F.col("actual") / F.col("level")).alias("share"),
        (F.col("baseline_forecast") / F.col("level")).alias("recent"), (F.col("last_units") / F.col("level")).alias("latest"),
        F.coalesce(F.col("old_units") / F.col("level"), F.lit(1.0)).alias("year_ago"),
        *[(F.month("month") == m).cast("double").alias(name) for m, name in enumerate(SEASON, 1)],
    )


def demand_model_backtest(
    spark: SparkSession, source: str | RetailTables, window: int = WINDOW,
    first_test_month: str = FIRST_TEST_MONTH, last_test_month: str = LAST_TEST_MONTH,
) -> DataFrame:
    """Per product and test month: actual units, the moving average's forecast and the model's.

    The model learns from the months before the first test month alone. A robust
    loss, in which a product counts as much as it sells, keeps the absolute error
    low. Months with fewer than ``window`` months before them have no row. With
    fewer than ``LEAST_TRAINING_MONTHS`` rows to learn from there is no model, and
    its forecast is null.
    """
    months = test_months(first_test_month, last_test_month)
    checkpoint_root(spark)
    rows = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(
        _described(monthly_demand_all_products(spark, source), window)
    ).select("product_id", "month", "actual", "baseline_forecast", "level", "share", "features").checkpoint()
    training = rows.where(F.col("month") < F.lit(months[0]))
    tests = rows.where(F.col("month").isin(months))
    if training.count() < LEAST_TRAINING_MONTHS:
        forecast = F.lit(None).cast("double")
    else:
        learner = LinearRegression(labelCol="share", weightCol="level", loss="huber", epsilon=1.1, regParam=0.001)
        tests = learner.fit(training).transform(tests)
        forecast = F.greatest(F.col("prediction") * F.col("level"), F.lit(0.0))
    return tests.select("product_id", "month", "actual", "baseline_forecast", forecast.alias("model_forecast"))
