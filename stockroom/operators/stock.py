"""Stock and capacity balances changed by placements and opening loads."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.ids import dense_ids, next_id
from stockroom.operators.marks import with_likely

PAIR = ("product_id", "location_id")


def placement_totals(placements: DataFrame) -> DataFrame:
    """Placed units per (product, location), with the run position of the first.

    ``placements`` has site_id, product_id, location_id, quantity and
    ``run_key``, a struct that orders placements in run order.
    """
    return placements.groupBy("product_id", "location_id").agg(
        F.sum("quantity").alias("placed"),
        F.min(F.struct(F.col("run_key"), F.col("site_id"))).alias("_first"),
    )


def upsert_inventory(stock: DataFrame, placements: DataFrame, start: int | None = None) -> DataFrame:
    """Stock after adding placed quantities, one row per (product, location).

    Repeated pairs in ``stock`` are merged into the row with the smallest
    inventory id; a new pair gets a new id following the largest existing
    one (or ``start``), in the order of its first placement. Rows for unknown
    products or locations are carried as they are.
    """
    existing = stock.groupBy("product_id", "location_id").agg(
        F.sum("quantity").alias("held"),
        F.min(F.struct(F.col("inventory_id"), F.col("site_id"))).alias("_row"),
    )
    merged = existing.join(placement_totals(placements), ["product_id", "location_id"], "full")
    old = merged.filter(F.col("_row").isNotNull()).select(
        "product_id",
        "location_id",
        F.col("_row")["site_id"].alias("site_id"),
        F.col("_row")["inventory_id"].alias("inventory_id"),
        (F.col("held") + F.coalesce(F.col("placed"), F.lit(0))).alias("quantity"),
    )
    fresh = merged.filter(F.col("_row").isNull()).select(
        "product_id",
        "location_id",
        F.col("_first")["site_id"].alias("site_id"),
        F.col("placed").alias("quantity"),
        F.col("_first")["run_key"].alias("_run_key"),
    )
    start = next_id(stock, "inventory_id") if start is None else start
    fresh = dense_ids(fresh, ["_run_key"], "inventory_id", start=start).drop("_run_key")
    return old.unionByName(fresh)


def upsert_distinct(stock: DataFrame, placements: DataFrame) -> DataFrame:
    """``upsert_inventory`` for stock that has each pair once, as a run leaves it.

    Rows that get no units stay as they are and are not shuffled.
    """
    known = with_likely(stock, placements, PAIR, "_touched")
    changed = upsert_inventory(known.filter("_touched"), placements, start=next_id(stock, "inventory_id"))
    return changed.unionByName(known.filter("not _touched").select(*changed.columns))


def add_numbered(stock: DataFrame, placed: DataFrame) -> DataFrame:
    """``upsert_inventory`` for placed units whose new rows have their ids.

    ``placed`` has the columns of ``stock``, and an inventory_id only where a pair
    is new. Of those rows, the ones that get no more units need no shuffle.
    """
    more = placed.filter(F.col("inventory_id").isNull())
    fresh = with_likely(placed.filter(F.col("inventory_id").isNotNull()), more, PAIR, "_more")
    rows = stock.unionByName(more).unionByName(fresh.filter("_more").drop("_more"))
    row = F.when(F.col("inventory_id").isNotNull(), F.struct("inventory_id", "site_id"))
    merged = rows.groupBy(*PAIR).agg(F.min(row).alias("_row"), F.sum("quantity").alias("quantity"))
    merged = merged.select(*PAIR, "_row.site_id", "_row.inventory_id", "quantity")
    return merged.unionByName(fresh.filter("not _more").select(*merged.columns))


def apply_used_capacity(locations: DataFrame, placements: DataFrame) -> DataFrame:
    """Locations with used_capacity raised by the units placed in each."""
    placed = placements.groupBy("location_id").agg(F.sum("quantity").alias("_placed"))
    return (
        locations.join(placed, "location_id", "left")
        .withColumn("used_capacity", F.col("used_capacity") + F.coalesce(F.col("_placed"), F.lit(0)))
        .drop("_placed")
        .select(*locations.columns)
    )


def stock_as_table(upserted: DataFrame) -> DataFrame:
    """Upserted stock in the stock_balances column order."""
    return upserted.select("inventory_id", "site_id", "product_id", "location_id", "quantity")


def opening_stock_verdicts(stock: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """LOADED or REJECTED per opening stock row (``action`` column).

    Rows are candidates in inventory_id order: a row is REJECTED when its
    product or location is unknown, its quantity is negative, or an earlier
    row has the same (product, location).
    """
    prods = products.select(F.col("product_id").alias("_p")).distinct()
    locs = locations.select(F.col("location_id").alias("_l"))
    first = stock.groupBy("product_id", "location_id").agg(F.min("inventory_id").alias("_first_id"))
    return (
        stock.join(first, ["product_id", "location_id"])
        .join(prods, F.col("product_id") == F.col("_p"), "left")
        .join(locs, F.col("location_id") == F.col("_l"), "left")
        .withColumn(
            "action",
            F.when(
                F.col("_p").isNull()
                | F.col("_l").isNull()
                | (F.col("quantity") < 0)
                | (F.col("inventory_id") != F.col("_first_id")),
                "REJECTED",
            ).otherwise("LOADED"),
        )
        .drop("_p", "_l", "_first_id")
    )


def charge_opening_stock(locations: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Locations starting empty, charged with their LOADED rows (even past capacity).

    Adds ``loaded_rows``; ``used_capacity`` becomes the loaded units.
    """
    loaded = verdicts.filter(F.col("action") == "LOADED")
    per_loc = loaded.groupBy("location_id").agg(F.count("*").alias("loaded_rows"), F.sum("quantity").alias("_units"))
    return (
        locations.join(per_loc, "location_id", "left")
        .withColumn("loaded_rows", F.coalesce(F.col("loaded_rows"), F.lit(0)))
        .withColumn("used_capacity", F.coalesce(F.col("_units"), F.lit(0)))
        .drop("_units")
    )


def load_opening_stock(stock: DataFrame, products: DataFrame, locations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Opening balances loaded onto empty locations: (row verdicts, charged locations)."""
    verdicts = opening_stock_verdicts(stock, products, locations)
    return verdicts, charge_opening_stock(locations, verdicts)
