"""Size-checked broadcasts, and the number of tasks for a sort.

A broadcast copies one side of a join to every executor. That is only safe for
a side whose size is bounded, so the check here counts its rows before hinting;
beyond the bound the join is left to the planner (sort-merge, with adaptive
skew splitting).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows that one task sorts: a larger table has more tasks, not larger ones.
TASK_ROWS = 500_000


def tasks_for(df: DataFrame, rows: int = TASK_ROWS) -> int:
    """Tasks among which ``df`` is dealt so that each gets about ``rows`` rows at most; at least one for each core.

    Adaptive execution joins small partitions until there is one for each core, so
    without a number of its own a task grows with the table. The rows of a stored
    table are counted from its files' footers.
    """
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows))


def row_count_at_most(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows.

    Every partition counts its own rows, which for a stored table needs only the
    files' footers; a limit would first bring the rows together in one task.
    """
    return df.count() <= max_rows


def bounded_broadcast(df: DataFrame, max_rows: int) -> DataFrame:
    """``broadcast(df)`` when it provably has at most ``max_rows`` rows, else ``df``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def bounded_collect(df: DataFrame, max_rows: int, what: str) -> list:
    """Collect a result that must be small; fail instead of pulling more."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"{what}: more than {max_rows} rows; refusing to collect")
    return rows
