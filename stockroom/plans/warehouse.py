"""The warehouse state: a frozen bundle of the eight tables.

Operators that change state return a new bundle; nothing is updated in
place. ``write_snapshot`` persists a bundle as one folder per table and
marks it complete last, so a reader never sees half a snapshot.
"""

from __future__ import annotations

import dataclasses
import json
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from stockroom import schemas
from stockroom.sources.tables import read_table

TABLES = tuple(schemas.WAREHOUSE_TABLES)
COMMIT_MARKER = "_SNAPSHOT_COMPLETE"
APPENDED_SUFFIX = ".appended"


@dataclass(frozen=True)
class Warehouse:
    products: DataFrame
    storage_locations: DataFrame
    stock_balances: DataFrame
    receipts: DataFrame
    receipt_lines: DataFrame
    customer_orders: DataFrame
    order_lines: DataFrame
    event_log: DataFrame

    def replace(self, **tables: DataFrame) -> "Warehouse":
        return dataclasses.replace(self, **tables)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_warehouse(spark: SparkSession, root: str) -> Warehouse:
    """The eight warehouse tables stored as ``<root>/<table>.parquet``."""
    return Warehouse(**{name: read_table(spark, root, name) for name in TABLES})


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], schemas.WAREHOUSE_TABLES[name])


def write_snapshot(
    wh: Warehouse,
    path: str,
    tables: tuple[str, ...] | None = None,
    base: str | None = None,
    appended: dict[str, DataFrame] | None = None,
) -> str:
    """Write the named tables (all by default) under ``path`` and commit.

    Tables that were not written are recorded as coming from ``base``, so a
    snapshot always describes a complete warehouse. ``appended`` holds new
    rows of append-only tables (receipts, events, ...): only those rows are
    written, and readers see the base table plus them, so a run's cost
    follows its own size rather than the table's history. Rewriting the
    same ``path`` replaces it, which makes a retried run harmless.
    """
    appended = appended or {}
    names = tables if tables is not None else tuple(t for t in TABLES if t not in appended)
    spark = wh.products.sparkSession
    for name in names:
        wh.table(name).write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/{name}")
    for name, rows in appended.items():
        rows.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/{name}{APPENDED_SUFFIX}")
    manifest = {"written": list(names), "appended": list(appended), "base": base}
    (
        spark.createDataFrame([(json.dumps(manifest),)], "manifest string")
        .coalesce(1)
        .write.mode("overwrite")
        .text(f"{path}/{COMMIT_MARKER}")
    )
    return path


def read_snapshot(spark: SparkSession, path: str) -> Warehouse:
    """A committed snapshot; tables it did not rewrite come from its base."""
    manifest = json.loads(spark.read.text(f"{path}/{COMMIT_MARKER}").first()[0])
    frames = {}
    for name in TABLES:
        schema = schemas.WAREHOUSE_TABLES[name]
        if name in manifest["written"]:
            frames[name] = spark.read.schema(schema).parquet(f"{path}/{name}")
        elif manifest["base"] is not None:
            frames[name] = _read_base(spark, manifest["base"], name)
        else:
            frames[name] = empty_table(spark, name)
        if name in manifest.get("appended", ()):
            frames[name] = frames[name].unionByName(spark.read.schema(schema).parquet(f"{path}/{name}{APPENDED_SUFFIX}"))
    return Warehouse(**frames)


def _read_base(spark: SparkSession, base: str, name: str) -> DataFrame:
    """A base is another snapshot, or ``tables:<root>`` for plain table files."""
    if base.startswith("tables:"):
        return read_table(spark, base[len("tables:"):], name)
    return read_snapshot(spark, base).table(name)
