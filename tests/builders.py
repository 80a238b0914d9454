"""Small in-memory retail tables for tests.

Rows here are invented for the tests; columns a test does not care about
default to null so each test only spells out what it checks.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import SparkSession

from keelson.sources.tables import RetailTables

SCHEMAS = {
    "categories": "id long, name string, slug string, parent_category_id long, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "brands": "id long, name string, country string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "attributes": "id long, name string, data_type string",
    "products": "id long, name string, description string, brand_id long, category_id long, ncm_code string, unit_of_measure string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "product_variants": "id long, product_id long, sku string, barcode_ean string, sale_price decimal(18,2), cost_price decimal(18,2), weight_kg double, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "variant_attribute_values": "product_variant_id long, attribute_id long, value string",
    "customers": "id long, person_type string, legal_name string, trade_name string, tax_id string, state_registration string, email string, phone string, is_active string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "store_orders": "id long, order_number string, channel string, customer_id long, salesperson_id long, location_id long, status string, subtotal string, discount_amount string, total string, placed_at string, created_at timestamp_ntz, updated_at timestamp_ntz",
    "order_items": "id long, order_id long, product_variant_id long, quantity string, unit_price decimal(18,2), icms_rate decimal(6,4), ipi_rate decimal(6,4), line_total decimal(18,2)",
    "payments": "id long, order_id long, method string, installments int, amount decimal(18,2), status string, paid_at timestamp_ntz, created_at timestamp_ntz, updated_at timestamp_ntz",
}

T0 = dt.datetime(2025, 1, 1)


def _columns(schema: str) -> list[str]:
    return [part.strip().split(" ")[0] for part in re.split(r",(?![^()]*\))", schema)]


def frame(spark: SparkSession, table: str, rows: list[dict]):
    cols = _columns(SCHEMAS[table])
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], SCHEMAS[table])


def tables(spark: SparkSession, **rows: list[dict]) -> RetailTables:
    """A table set with the given rows; unspecified tables are empty."""
    return RetailTables(spark, frames={name: frame(spark, name, rows.get(name, [])) for name in SCHEMAS})


def order(id, customer_id=1, status="paid", total="10.00", placed_at="2025-01-06 10:00:00", channel="online", updated_at=None, **extra):
    row = {
        "id": id,
        "order_number": f"N{id}",
        "channel": channel,
        "customer_id": customer_id,
        "status": status,
        "subtotal": total,
        "discount_amount": "0.00",
        "total": total,
        "placed_at": placed_at,
        "created_at": T0,
        "updated_at": updated_at or T0,
    }
    row.update(extra)
    return row


def line(id, order_id, variant_id, quantity="1"):
    return {"id": id, "order_id": order_id, "product_variant_id": variant_id, "quantity": quantity, "unit_price": None, "line_total": None}


def product(id, name, category_id=1):
    return {"id": id, "name": name, "category_id": category_id}


def variant(id, product_id):
    return {"id": id, "product_id": product_id, "sku": f"SKU{id}", "is_active": "TRUE"}
