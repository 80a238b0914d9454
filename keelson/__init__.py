"""Retail analytics on Spark.

The library turns the raw exports of a retailer (orders with versioned rows,
order lines, catalog, customers, payments) into reports, demand forecasts and
item-to-item recommendations. Every job is a DataFrame plan built from
Spark's own operators, so it runs unchanged from a laptop to a cluster.

Sub-packages:

* ``functions`` - column expressions for lenient parsing and name matching.
* ``sources`` - table access and CSV ingestion into all-text raw tables.
* ``operators`` - reusable relational steps: current state of versioned rows,
  checked joins, gap filling, skew-aware pair counting, upserts.
* ``plans`` - the analyses, one function per report.
* ``streaming`` - incremental versions of the current-state and sales jobs.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
