"""Tracing shipped goods back to the receipts they came in with.

Per site and product, goods leave in the order they came. Receipts and shipments
are walked in time order: a lot joins the queue when it was received, and a
shipment takes from the front of it.
"""

from __future__ import annotations

from collections import deque

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.fold import KIND_LOCATION, KIND_WORK, columns, long_columns, run_fold

TAKEN = long_columns("order_line_id", "receipt_line_id", "site_id", "product_id", "units")


def _walker():
    names = ["_kind", "site_id", "product_id", "_line", "quantity"]

    def walk(batches):
        key, lots = None, deque()
        for batch in batches:
            out = []
            for kind, site, product, line, left in zip(*columns(batch, names)):
                if (site, product) != key:
                    key, lots = (site, product), deque()
                if kind == KIND_LOCATION:
                    lots.append([line, left])
                    continue
                while left and lots:
                    lot = lots[0]
                    units = min(left, lot[1])
                    out.append((line, lot[0], site, product, units))
                    left -= units
                    lot[1] -= units
                    if not lot[1]:
                        lots.popleft()
                if left:
                    out.append((line, None, site, product, left))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=TAKEN.names)

    return walk


def trace_shipped_lots(lots: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Which receipt lines supplied each shipped order line, with supplier and customer.

    ``lots`` comes from ``receiving.stored_lots``. Shipments are the lines of
    COMPLETED orders, by order date and line id; each takes its units from lots
    received no later, oldest first. What no lot can give gives a row without a
    receipt.
    """
    heads = orders.filter(F.col("status") == "COMPLETED").select("order_id", "site_id", "order_date", "customer_name")
    shipped = order_lines.filter(F.col("quantity") > 0).drop("site_id").join(heads, "order_id")

    def event(rows: DataFrame, line: str, time: str, kind: int) -> DataFrame:
        return rows.select("site_id", "product_id", F.col(line).alias("_line"), F.col(time).alias("_time"), "quantity",
                           F.lit(kind).alias("_kind"))

    stream = event(lots, "receipt_line_id", "receipt_date", KIND_LOCATION).unionByName(
        event(shipped, "order_line_id", "order_date", KIND_WORK)
    )
    taken = run_fold(stream, ["site_id", "product_id"], ["_time", "_kind", "_line"], _walker(), TAKEN)
    return (
        taken.join(shipped.select("order_line_id", "order_id", "customer_name"), "order_line_id")
        .join(lots.select("receipt_line_id", "receipt_id", "supplier_name"), "receipt_line_id", "left")
        .select("order_line_id", "receipt_line_id", "site_id", "product_id", "order_id", "customer_name", "receipt_id",
                "supplier_name", "units")
    )
