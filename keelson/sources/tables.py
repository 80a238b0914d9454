"""Access to the retailer's stored tables.

Every job takes a ``source``: either a folder holding one Parquet file (or
folder) per table, ``<name>.parquet``, or a :class:`RetailTables` built from
DataFrames. Tables are read lazily and only the columns a job touches reach
the scan, because Catalyst prunes the projection into the Parquet reader.
"""

from __future__ import annotations

import os
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

# Tables of the retail data model, in dependency order.
RETAIL_TABLES = (
    "categories",
    "brands",
    "attributes",
    "products",
    "product_variants",
    "variant_attribute_values",
    "customers",
    "store_orders",
    "order_items",
    "payments",
)


class RetailTables:
    """Named DataFrames of the retail model, loaded on first use."""

    def __init__(
        self,
        spark: SparkSession,
        path: str | None = None,
        frames: Mapping[str, DataFrame] | None = None,
    ) -> None:
        self.spark = spark
        self.path = path
        self._frames: dict[str, DataFrame] = dict(frames or {})
        self._derived: dict[str, DataFrame] = {}

    @classmethod
    def of(cls, spark: SparkSession, source: str | RetailTables) -> RetailTables:
        """Wrap a folder path, or return an existing instance unchanged."""
        if isinstance(source, RetailTables):
            return source
        return cls(spark, path=source)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self.path is None:
                raise KeyError(f"table {name!r} was not provided")
            self._frames[name] = self.spark.read.parquet(os.path.join(self.path, f"{name}.parquet"))
        return self._frames[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return self.table(name)

    def derived(self, key: str, build) -> DataFrame:
        """Memoise a derived DataFrame (a plan, not cached data) per instance."""
        if key not in self._derived:
            self._derived[key] = build()
        return self._derived[key]
