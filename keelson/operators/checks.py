"""Data checks that stop a job, and joins guarded by them.

Spark plans are lazy, so a check has to run an action. Each check here runs
a small aggregate that returns at most a few offending keys, never the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.operators.sizing import bounded_broadcast


class DataCheckError(ValueError):
    """A table or intermediate result breaks a rule the job relies on."""


def duplicate_keys(df: DataFrame, keys: Sequence[str] | str) -> DataFrame:
    """Key values that occur in more than one row, with their row count."""
    keys = [keys] if isinstance(keys, str) else list(keys)
    return df.select(*keys).na.drop(subset=keys).groupBy(*keys).count().where("count > 1")


def assert_unique(df: DataFrame, keys: Sequence[str] | str, what: str) -> None:
    """Fail when any non-null key repeats; the message lists a few of them."""
    sample = duplicate_keys(df, keys).limit(5).collect()
    if sample:
        shown = ", ".join(str(tuple(r)[:-1]) for r in sample)
        raise DataCheckError(f"{what}: key repeats in more than one row (e.g. {shown})")


def assert_columns(df: DataFrame, required: Sequence[str], what: str) -> None:
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise DataCheckError(f"{what}: missing required columns {missing}")


def checked_many_to_one(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    what: str,
    how: str = "inner",
    broadcast_rows: int = 2_000_000,
) -> DataFrame:
    """Join many left rows to at most one right row per key.

    The right side's key uniqueness is checked first, over all of its rows,
    even keys no left row refers to. Null keys never match. The right side is
    broadcast only when it is proven to have at most ``broadcast_rows`` rows.
    """
    assert_unique(right, right_key, what)
    cond = F.col(f"_l.{left_key}") == F.col(f"_r.{right_key}")
    joined = left.alias("_l").join(bounded_broadcast(right, broadcast_rows).alias("_r"), cond, how)
    return joined
