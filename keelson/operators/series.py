"""Monthly series: gap filling and trailing moving averages.

A series is a long DataFrame ``(keys..., month, actual)``. Filling creates
one row per month between each series' own first and last month (never
beyond), with 0 where nothing was sold. The month axis of a series is
generated from its bounds with ``sequence``, so the work is proportional to
the number of series-months.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def fill_months(sums: DataFrame, keys: Sequence[str], value: str = "actual") -> DataFrame:
    """Zero-fill ``sums`` (keys, month, value) between each key's first and last month.

    Each series is packed into one row holding a month -> value map (its size
    is bounded by the calendar span, not by the data volume), and its month
    axis is generated from its own bounds. ``sums`` is read once: no join of
    the series back to its own bounds.
    """
    keys = list(keys)
    packed = sums.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(F.struct("month", value))).alias("_values"),
        F.min("month").alias("_lo"),
        F.max("month").alias("_hi"),
    )
    axis = packed.select(*keys, "_values", F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    return axis.select(
        *keys, "month", F.coalesce(F.try_element_at("_values", F.col("month")).cast("double"), F.lit(0.0)).alias(value)
    )


def trailing_mean(keys: Sequence[str], window: int, value: str = "actual") -> dict[str, Column]:
    """Mean, count, months and values of the ``window`` rows strictly before each row."""
    w = Window.partitionBy(*keys).orderBy("month").rowsBetween(-window, -1)
    return {
        "forecast": F.avg(value).over(w),
        "months_in_window": F.count(value).over(w),
        "months_used": F.array_join(F.collect_list(F.date_format("month", "yyyy-MM")).over(w), ", "),
        "values_used": F.array_join(F.collect_list(F.col(value).cast("long").cast("string")).over(w), ", "),
    }


def month_range(first: str, last: str) -> Column:
    """Array of month starts from ``first`` to ``last`` (``yyyy-MM`` or ISO dates)."""
    return F.sequence(F.lit(_month_start(first)), F.lit(_month_start(last)), F.expr("INTERVAL 1 MONTH"))


def _month_start(text: str):
    import datetime as dt

    parts = str(text).split("-")
    return dt.date(int(parts[0]), int(parts[1]), 1)
