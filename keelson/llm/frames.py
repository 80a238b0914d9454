"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keelson.session import scratch_path


def documents(spark: SparkSession, source: str, table: str = "documents") -> DataFrame:
    """One stored table of ``source``, read with Spark so that any of its stores will do."""
    return spark.read.parquet(os.path.join(source, f"{table}.parquet"))


def column(name: str) -> Column:
    """The column of exactly this name, dots and other signs in it included."""
    return F.col("`" + name.replace("`", "``") + "`")


def unused(frame: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``frame`` is called so in any case."""
    taken = {x.lower() for x in frame.columns}
    while name.lower() in taken:
        name += "_"
    return name


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, also where ``use`` has it within a lambda."""
    return F.transform(F.array(value), use)[0]


def settled(frame: DataFrame) -> DataFrame:
    """``frame`` computed once, as a table in the shared checkpoint folder.

    Later steps read the stored rows, so a lost executor costs no more than a
    repeated read, and Spark knows the table's size when it plans joins with it.
    """
    path = scratch_path(frame.sparkSession, "table")
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)
