"""Fragments of plain SQL (DuckDB dialect) used to state query results.

The reports keep a plain-SQL statement of what they return next to their
DataFrame code; tests run that SQL with DuckDB over the same Parquet tables
and compare. These fragments spell the shared parsing rules once.
"""

from __future__ import annotations


def strip(x: str) -> str:
    """Outer white space removed."""
    return f"regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def placed_ts(x: str = "placed_at") -> str:
    """Order timestamp text read as TIMESTAMP, NULL when unreadable."""
    s = strip(x)
    return (
        f"try_strptime(CASE WHEN regexp_full_match({s}, '\\d{{4}}-\\d{{2}}-\\d{{2}}([ T]\\d{{2}}:\\d{{2}}:\\d{{2}})?') "
        f"THEN replace({s}, 'T', ' ') || CASE WHEN length({s}) = 10 THEN ' 00:00:00' ELSE '' END END, "
        f"'%Y-%m-%d %H:%M:%S')"
    )


def placed_date(x: str = "placed_at") -> str:
    return f"CAST({placed_ts(x)} AS DATE)"


def decimal_text(x: str, precision: int = 18, scale: int = 3) -> str:
    s = strip(x)
    return (
        f"CASE WHEN regexp_full_match({s}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)') "
        f"THEN TRY_CAST({s} AS DECIMAL({precision},{scale})) END"
    )


def avg_half_up_2(x: str) -> str:
    """Mean of a non-negative money column, rounded half up to 2 places, exactly."""
    return (
        f"CAST(CAST((2 * CAST(round(sum({x}) * 100) AS HUGEINT) + count({x})) // (2 * count({x})) AS DECIMAL(38,0)) "
        f"/ 100 AS DECIMAL(18,2))"
    )


CURRENT_ORDERS = """cur AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) AS _rn FROM store_orders
  ) WHERE _rn = 1
)"""

DISTINCT_LINES = """lines AS (
  SELECT DISTINCT id, order_id, product_variant_id, quantity FROM order_items
)"""
