"""Explicit schemas of the warehouse tables and the raw feeds.

Every table is read with one of these schemas, never by inference, so a
changed or damaged input file fails loudly instead of silently re-typing
a column. Ids, quantities and capacities are 64-bit integers; times are
timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, I, T = StringType(), LongType(), IntegerType(), TimestampNTZType()

PRODUCTS = _struct(
    ("product_id", L),
    ("product_name", S),
    ("requires_refrigeration", S),
    ("unit_of_measure", S),
)

STORAGE_LOCATIONS = _struct(
    ("location_id", L),
    ("site_id", L),
    ("location_code", S),
    ("zone", S),
    ("is_refrigerated", S),
    ("capacity", L),
    ("used_capacity", L),
)

STOCK_BALANCES = _struct(
    ("inventory_id", L),
    ("site_id", L),
    ("product_id", L),
    ("location_id", L),
    ("quantity", L),
)

RECEIPTS = _struct(
    ("receipt_id", L),
    ("site_id", L),
    ("supplier_name", S),
    ("receipt_date", T),
    ("status", S),
)

RECEIPT_LINES = _struct(
    ("receipt_line_id", L),
    ("receipt_id", L),
    ("site_id", L),
    ("product_id", L),
    ("quantity", L),
)

CUSTOMER_ORDERS = _struct(
    ("order_id", L),
    ("site_id", L),
    ("customer_name", S),
    ("order_date", T),
    ("status", S),
)

ORDER_LINES = _struct(
    ("order_line_id", L),
    ("order_id", L),
    ("site_id", L),
    ("product_id", L),
    ("quantity", L),
)

EVENT_LOG = _struct(
    ("event_id", L),
    ("site_id", L),
    ("event_time", T),
    ("event_type", S),
    ("reference_type", S),
    ("reference_id", L),
    ("message", S),
)

# Raw inbound delivery rows: every field as text except the landing
# bookkeeping, so that unparsable values survive to validation.
DELIVERY_LINES = _struct(
    ("file_name", S),
    ("line_no", L),
    ("site_id", L),
    ("delivered_at", T),
    ("received_at", T),
    ("test_id", S),
    ("supplier_name", S),
    ("product_id", S),
    ("requires_refrigeration", S),
    ("quantity", S),
    ("expected_cpp_exit", I),
    ("expected_db_status", S),
    ("description", S),
)

PRODUCT_UPDATES = _struct(
    ("file_name", S),
    ("row_no", L),
    ("product_id", S),
    ("product_name", S),
    ("requires_refrigeration", S),
    ("unit_of_measure", S),
)

LOCATION_UPDATES = _struct(
    ("file_name", S),
    ("row_no", L),
    ("site_id", L),
    ("location_id", S),
    ("location_code", S),
    ("zone", S),
    ("is_refrigerated", S),
    ("capacity", S),
    ("used_capacity", S),
)

# The location state file: one location per row with its held products.
LOCATION_STATE_TEXT = _struct(
    ("location_id", S),
    ("location_code", S),
    ("is_refrigerated", S),
    ("capacity", S),
    ("used_capacity", S),
    ("product_ids", S),
)

LOCATION_STATE = _struct(
    ("location_id", L),
    ("location_code", S),
    ("is_refrigerated", S),
    ("capacity", L),
    ("used_capacity", L),
    ("product_ids", ArrayType(L)),
)

WAREHOUSE_TABLES: dict[str, StructType] = {
    "products": PRODUCTS,
    "storage_locations": STORAGE_LOCATIONS,
    "stock_balances": STOCK_BALANCES,
    "receipts": RECEIPTS,
    "receipt_lines": RECEIPT_LINES,
    "customer_orders": CUSTOMER_ORDERS,
    "order_lines": ORDER_LINES,
    "event_log": EVENT_LOG,
}

FEEDS: dict[str, StructType] = {
    "delivery_lines": DELIVERY_LINES,
    "product_updates": PRODUCT_UPDATES,
    "location_updates": LOCATION_UPDATES,
}

ALL_TABLES: dict[str, StructType] = {**WAREHOUSE_TABLES, **FEEDS}
