"""Order calendar and zero-filled daily sales.

The calendar spans the least to the greatest readable placed date over every
stored order row (all channels and statuses). Revenue comes from current
orders of any status. Days without sales are kept with revenue 0, so weekday
means divide by the number of calendar days, not by the days with sales.

The calendar bounds are one aggregate row. They are fetched as two scalars
so that the day axis is generated from literals (``sequence`` + ``explode``)
rather than joined in; the axis has one row per day, a few thousand at most.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.functions import iso_weekday, normalize_channel, parse_decimal_text, parse_order_timestamp, weekday_name
from keelson.plans import sqltext as q
from keelson.plans.base import orders_current
from keelson.sources.tables import RetailTables


def calendar_bounds(t: RetailTables) -> tuple[dt.date | None, dt.date | None]:
    """Least and greatest readable placed date over all stored order rows."""
    key = "calendar_bounds"
    cached = t._derived.get(key)
    if cached is None:
        d = F.to_date(parse_order_timestamp("placed_at"))
        row = t.store_orders.select(d.alias("d")).agg(F.min("d").alias("lo"), F.max("d").alias("hi")).first()
        cached = (row["lo"], row["hi"])
        t._derived[key] = cached
    return cached


def day_axis(spark: SparkSession, lo: dt.date | None, hi: dt.date | None) -> DataFrame:
    """One row per day from ``lo`` to ``hi`` inclusive; empty when unbounded."""
    if lo is None or hi is None:
        return spark.createDataFrame([], "date date")
    return spark.range(1).select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))


def _with_weekday(df: DataFrame) -> DataFrame:
    return df.withColumn("weekday_number", iso_weekday("date")).withColumn("weekday_name", weekday_name("weekday_number"))


def calendar_dimension(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Every day between the first and last placed date, with ISO weekday."""
    t = RetailTables.of(spark, source)
    lo, hi = calendar_bounds(t)
    return _with_weekday(day_axis(spark, lo, hi)).select("date", "weekday_number", "weekday_name")


_WEEKDAY_CASE = (
    "CASE isodow(date) WHEN 1 THEN 'Segunda-feira' WHEN 2 THEN 'Terça-feira' WHEN 3 THEN 'Quarta-feira' "
    "WHEN 4 THEN 'Quinta-feira' WHEN 5 THEN 'Sexta-feira' WHEN 6 THEN 'Sábado' ELSE 'Domingo' END"
)

CALENDAR_SQL = f"""
WITH b AS (SELECT min({q.placed_date()}) AS lo, max({q.placed_date()}) AS hi FROM store_orders),
days AS (SELECT CAST(unnest(generate_series(lo, hi, INTERVAL 1 DAY)) AS DATE) AS date FROM b WHERE lo IS NOT NULL)
"""

CALENDAR_DIMENSION_SQL = f"""
{CALENDAR_SQL}
SELECT date, CAST(isodow(date) AS INTEGER) AS weekday_number, {_WEEKDAY_CASE} AS weekday_name FROM days
"""


def _current_sales(t: RetailTables) -> DataFrame:
    return orders_current(t).select(
        F.to_date(parse_order_timestamp("placed_at")).alias("date"),
        "channel",
        parse_decimal_text("total", 18, 2).alias("total"),
    )


def daily_pos_sales_filled(
    spark: SparkSession, source: str | RetailTables, channel: str = "pos"
) -> DataFrame:
    """Daily revenue of one channel (matched ignoring case, not spaces), zero-filled."""
    t = RetailTables.of(spark, source)
    lo, hi = calendar_bounds(t)
    sales = (
        _current_sales(t)
        .where(F.lower("channel") == channel.lower())
        .groupBy("date")
        .agg(F.sum("total").alias("sales"))
    )
    days = day_axis(spark, lo, hi)
    filled = days.join(sales, "date", "left").select(
        "date", F.coalesce("sales", F.lit(0)).cast("decimal(38,2)").alias("daily_sales")
    )
    return _with_weekday(filled).select("date", "weekday_number", "weekday_name", "daily_sales")


DAILY_POS_SALES_FILLED_SQL = f"""
{CALENDAR_SQL.rstrip()},
{q.CURRENT_ORDERS},
s AS (
  SELECT {q.placed_date()} AS date, sum({q.decimal_text('total', 18, 2)}) AS sales
  FROM cur WHERE lower(channel) = 'pos' GROUP BY 1
)
SELECT d.date, CAST(isodow(d.date) AS INTEGER) AS weekday_number,
       {_WEEKDAY_CASE.replace('date', 'd.date')} AS weekday_name,
       CAST(coalesce(s.sales, 0) AS DECIMAL(38,2)) AS daily_sales
FROM days d LEFT JOIN s ON s.date = d.date
"""


def weekday_avg_sales(spark: SparkSession, source: str | RetailTables, channel: str = "pos") -> DataFrame:
    """Mean daily revenue of one channel per weekday, zero days included, lowest first."""
    daily = daily_pos_sales_filled(spark, source, channel)
    return (
        daily.groupBy("weekday_number", "weekday_name")
        .agg(F.round(F.sum("daily_sales") / F.count(F.lit(1)), 2).cast("decimal(38,2)").alias("avg_daily_sales"))
        .orderBy(F.col("avg_daily_sales").asc(), F.col("weekday_number").asc())
    )


WEEKDAY_AVG_SALES_SQL = f"""
WITH d AS ({DAILY_POS_SALES_FILLED_SQL})
SELECT weekday_number, weekday_name,
       CAST(CAST((2 * CAST(round(sum(daily_sales) * 100) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_daily_sales
FROM d GROUP BY weekday_number, weekday_name ORDER BY avg_daily_sales, weekday_number
"""


def daily_sales_by_channel_filled(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Daily revenue and order count per normalised channel, zero-filled.

    Channels are trimmed and lower-cased (null becomes ``unknown``). Each
    channel's daily sums are packed into one row (a date -> sums map, bounded
    by the calendar span), and its full day axis is generated from the literal
    calendar bounds, so current orders are computed once.
    """
    t = RetailTables.of(spark, source)
    lo, hi = calendar_bounds(t)
    cur = _current_sales(t).withColumn("channel", normalize_channel("channel"))
    daily = cur.groupBy("channel", "date").agg(F.sum("total").alias("sales"), F.count(F.lit(1)).alias("n"))
    packed = daily.groupBy("channel").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.col("date").isNotNull(), F.struct("date", F.struct("sales", "n"))))
        ).alias("_days")
    )
    if lo is None or hi is None:
        grid = packed.select(F.lit(None).cast("date").alias("date"), "channel", "_days").where(F.lit(False))
    else:
        grid = packed.select(F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"), "channel", "_days")
    day = F.try_element_at("_days", F.col("date"))
    return grid.select(
        "date",
        "channel",
        F.coalesce(day.getField("sales"), F.lit(0)).cast("decimal(38,2)").alias("daily_sales"),
        F.coalesce(day.getField("n"), F.lit(0)).cast("long").alias("orders"),
    )


_CHANNEL_SQL = f"coalesce(lower({q.strip('channel')}), 'unknown')"

DAILY_SALES_BY_CHANNEL_FILLED_SQL = f"""
{CALENDAR_SQL.rstrip()},
{q.CURRENT_ORDERS},
c AS (SELECT {q.placed_date()} AS date, {_CHANNEL_SQL} AS channel, {q.decimal_text('total', 18, 2)} AS total FROM cur),
s AS (SELECT date, channel, sum(total) AS sales, count(*) AS n FROM c GROUP BY 1, 2),
g AS (SELECT d.date, ch.channel FROM days d, (SELECT DISTINCT channel FROM c) ch)
SELECT g.date, g.channel, CAST(coalesce(s.sales, 0) AS DECIMAL(38,2)) AS daily_sales, coalesce(s.n, 0)::BIGINT AS orders
FROM g LEFT JOIN s ON s.date = g.date AND s.channel = g.channel
"""


def weekday_avg_sales_by_channel(spark: SparkSession, source: str | RetailTables) -> DataFrame:
    """Mean daily revenue per channel and ISO weekday, zero days included."""
    daily = daily_sales_by_channel_filled(spark, source).withColumn("weekday_number", iso_weekday("date"))
    return daily.groupBy("channel", "weekday_number").agg(
        F.round(F.sum("daily_sales") / F.count(F.lit(1)), 2).cast("decimal(38,2)").alias("avg_daily_sales")
    )


WEEKDAY_AVG_SALES_BY_CHANNEL_SQL = f"""
WITH d AS ({DAILY_SALES_BY_CHANNEL_FILLED_SQL})
SELECT channel, CAST(isodow(date) AS INTEGER) AS weekday_number,
       CAST(CAST((2 * CAST(round(sum(daily_sales) * 100) AS HUGEINT) + count(*)) // (2 * count(*)) AS DECIMAL(38,0)) / 100 AS DECIMAL(38,2)) AS avg_daily_sales
FROM d GROUP BY 1, 2
"""
