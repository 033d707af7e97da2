"""Table constraint checks: NOT NULL, lengths, CHECKs, unique and foreign keys.

Parquet tables cannot enforce constraints, so they are checked as queries
that list each violation; nothing is refused on write.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom import schemas
from stockroom.functions import blank_to_null
from stockroom.plans.warehouse import Warehouse

# Columns that may be null, per table; every other column is required.
NULLABLE = {
    "products": ("unit_of_measure",),
    "event_log": ("reference_type", "reference_id", "message"),
}

# Largest text length per (table, column).
LENGTHS = {
    ("products", "product_name"): 100,
    ("products", "requires_refrigeration"): 1,
    ("products", "unit_of_measure"): 20,
    ("storage_locations", "location_code"): 30,
    ("storage_locations", "zone"): 30,
    ("storage_locations", "is_refrigerated"): 1,
    ("receipts", "supplier_name"): 100,
    ("receipts", "status"): 20,
    ("customer_orders", "customer_name"): 100,
    ("customer_orders", "status"): 30,
    ("event_log", "event_type"): 50,
    ("event_log", "reference_type"): 30,
    ("event_log", "message"): 400,
}

_TEXT_CHECKED = ("requires_refrigeration", "is_refrigerated", "status")

RECEIPT_STATUSES = ("RECEIVED", "PROCESSED", "FAILED", "NEW", "PENDING")
ORDER_STATUSES = ("RECEIVED", "UNDER_PROCEDURE", "COMPLETED", "FAILED")


def _check_rules(table: str) -> dict[str, F.Column]:
    """CHECK constraints per column, as predicates that must hold.

    Empty text counts as null, and null never breaks a CHECK.
    """

    def c(name: str) -> F.Column:
        return blank_to_null(F.col(name)) if name in _TEXT_CHECKED else F.col(name)

    return {
        "products": {"requires_refrigeration": c("requires_refrigeration").isin("Y", "N")},
        "storage_locations": {
            "is_refrigerated": c("is_refrigerated").isin("Y", "N"),
            "used_capacity": (c("used_capacity") >= 0) & (c("used_capacity") <= c("capacity")),
        },
        "stock_balances": {"quantity": c("quantity") >= 0},
        "receipts": {"status": c("status").isin(*RECEIPT_STATUSES)},
        "receipt_lines": {"quantity": c("quantity") > 0},
        "customer_orders": {"status": c("status").isin(*ORDER_STATUSES)},
        "order_lines": {"quantity": c("quantity") > 0},
    }.get(table, {})


def broken_rules(df: DataFrame, table: str) -> F.Column:
    """The names of the constraints that a row of the table breaks."""
    string_cols = {f.name for f in df.schema.fields if f.dataType.simpleString() == "string"}
    found = []
    for col in schemas.WAREHOUSE_TABLES[table].names:
        value = blank_to_null(F.col(col)) if col in string_cols else F.col(col)
        if col not in NULLABLE.get(table, ()):
            found.append(F.when(value.isNull(), F.lit(f"NOT_NULL:{col}")))
        limit = LENGTHS.get((table, col))
        if limit is not None:
            found.append(F.when(F.length(value) > limit, F.lit(f"TOO_LONG:{col}")))
    for col, ok in _check_rules(table).items():
        found.append(F.when(~ok, F.lit(f"CHECK:{col}")))
    return F.array_compact(F.array(*found))


def row_violations(df: DataFrame, table: str) -> DataFrame:
    """(table_name, row_id, violation) for every broken constraint of a table."""
    listed = df.select(F.col(df.columns[0]).alias("row_id"), F.explode(broken_rules(df, table)).alias("violation"))
    return listed.select(F.lit(table).alias("table_name"), "row_id", "violation").distinct()


def check_row_constraints(wh: Warehouse) -> DataFrame:
    from stockroom.plans.warehouse import TABLES

    return reduce(DataFrame.unionByName, [row_violations(wh.table(t), t) for t in TABLES])


def _repeats(df: DataFrame, table: str, keys: list[str]) -> DataFrame:
    value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("n_rows"))
        .filter(F.col("n_rows") > 1)
        .select(
            F.lit(table).alias("table_name"),
            F.lit(",".join(keys)).alias("key_name"),
            value.alias("key_value"),
            "n_rows",
        )
    )


def check_unique_keys(wh: Warehouse) -> DataFrame:
    """Values of a primary key, a site's location code or a stock pair seen twice."""
    from stockroom.plans.warehouse import TABLES

    found = [_repeats(wh.table(t), t, [wh.table(t).columns[0]]) for t in TABLES]
    found.append(_repeats(wh.storage_locations, "storage_locations", ["site_id", "location_code"]))
    found.append(_repeats(wh.stock_balances, "stock_balances", ["product_id", "location_id"]))
    return reduce(DataFrame.unionByName, found)


FOREIGN_KEYS = (
    ("stock_balances", "product_id", "products", "product_id"),
    ("stock_balances", "location_id", "storage_locations", "location_id"),
    ("receipt_lines", "receipt_id", "receipts", "receipt_id"),
    ("receipt_lines", "product_id", "products", "product_id"),
    ("order_lines", "order_id", "customer_orders", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
)


def check_foreign_keys(wh: Warehouse) -> DataFrame:
    """Child rows whose non-null reference matches no parent key."""
    found = []
    for child, col, parent, pkey in FOREIGN_KEYS:
        rows = wh.table(child)
        parents = wh.table(parent).select(F.col(pkey).alias("_k")).distinct()
        orphans = rows.filter(F.col(col).isNotNull()).join(parents, F.col(col) == F.col("_k"), "left_anti")
        found.append(
            orphans.select(
                F.lit(f"{child}.{col}").alias("fk_name"),
                F.col(rows.columns[0]).alias("child_id"),
                F.col(col).alias("missing_value"),
            )
        )
    return reduce(DataFrame.unionByName, found)
