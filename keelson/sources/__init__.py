"""Table access and CSV ingestion."""

from keelson.sources.tables import RETAIL_TABLES, RetailTables

__all__ = ["RETAIL_TABLES", "RetailTables"]
