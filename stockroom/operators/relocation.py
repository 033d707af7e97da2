"""Moving stock that lies at the wrong temperature.

Moves run per site, one after another: each frees space where the goods lay and
uses space where they go, so an earlier move can make room for a later one.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.fold import KIND_HOLDING, KIND_LOCATION, KIND_WORK, columns, long_columns, run_fold
from stockroom.operators.putaway import Bins, state_rows
from stockroom.operators.validation import FLAGS

MOVES = long_columns("inventory_id", "site_id", "product_id", "quantity", "from_location_id", "to_location_id")


def misplaced_stock(stock: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Stock rows with units whose product and location have different valid flags."""
    wanted = products.select("product_id", F.col("requires_refrigeration").alias("_flag")).filter(F.col("_flag").isin(*FLAGS))
    given = locations.select("location_id", F.col("site_id").alias("_site"), F.col("is_refrigerated").alias("_lies"))
    return (
        stock.filter(F.col("quantity") > 0)
        .join(wanted, "product_id")
        .join(given.filter(F.col("_lies").isin(*FLAGS)), "location_id")
        .filter(F.col("_flag") != F.col("_lies"))
        .withColumn("site_id", F.col("_site"))
        .drop("_site", "_lies")
    )


def _walker(prefer_same: bool):
    names = ["_kind", "site_id", "_loc", "_free", "_lflag", "_flag", "_product", "_qty", "inventory_id"]

    def walk(batches):
        bins, site = Bins(), None
        for batch in batches:
            out = []
            for kind, at, loc, free, lflag, flag, product, qty, row in zip(*columns(batch, names)):
                if at != site:
                    bins, site = Bins(), at
                if kind == KIND_LOCATION:
                    bins.add_location(loc, lflag, free)
                elif kind == KIND_HOLDING:
                    bins.hold(loc, product)
                else:
                    choice = bins.choose(flag, product, qty, prefer_same)
                    if choice is not None:
                        bins.release(loc, qty)
                        bins.place(choice[0], product, qty)
                    out.append((row, at, product, qty, loc, None if choice is None else choice[0]))
            if out:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*out)], names=MOVES.names)

    return walk


def relocate(stock: DataFrame, products: DataFrame, locations: DataFrame, prefer_same: bool = True) -> DataFrame:
    """Where each misplaced stock row goes, by the putaway rule; null when it must stay.

    Rows run per site in inventory_id order and move whole. Only sites with
    misplaced stock are looked at.
    """
    work = misplaced_stock(stock, products, locations).select(
        "site_id", "inventory_id", "_flag", F.col("product_id").alias("_product"), F.col("quantity").alias("_qty"),
        F.col("location_id").alias("_loc"), F.lit(KIND_WORK).alias("_kind"),
    )
    state = state_rows(locations, stock).join(work.select("site_id").distinct(), "site_id", "left_semi")
    stream = work.unionByName(state, allowMissingColumns=True)
    return run_fold(stream, ["site_id"], ["_kind", "inventory_id"], _walker(prefer_same), MOVES)


def stock_after_moves(stock: DataFrame, moves: DataFrame) -> DataFrame:
    """Stock with each moved row joined to the product's row in its new location.

    If the product has several rows there, the one with the smallest id gets the
    units; if it has none, the moved row with the smallest id becomes its row.
    """
    moved = moves.filter(F.col("to_location_id").isNotNull())
    arrived = moved.groupBy("product_id", F.col("to_location_id").alias("location_id")).agg(
        F.sum("quantity").alias("_units"), F.min("inventory_id").alias("_row"), F.first("site_id").alias("_site")
    )
    stayed = stock.join(moved.select("inventory_id"), "inventory_id", "left_anti")
    keepers = stayed.groupBy("product_id", "location_id").agg(F.min("inventory_id").alias("inventory_id"))
    added = arrived.join(keepers, ["product_id", "location_id"]).select("inventory_id", "_units")
    new = arrived.join(keepers, ["product_id", "location_id"], "left_anti").select(
        F.col("_row").alias("inventory_id"), F.col("_site").alias("site_id"), "product_id", "location_id",
        F.col("_units").alias("quantity"),
    )
    raised = stayed.join(added, "inventory_id", "left").withColumn(
        "quantity", F.col("quantity") + F.coalesce("_units", F.lit(0))
    )
    return raised.select(*stock.columns).unionByName(new.select(*stock.columns))


def locations_after_moves(locations: DataFrame, moves: DataFrame) -> DataFrame:
    """Locations with the moved units taken off their old use and added to their new one."""
    moved = moves.filter(F.col("to_location_id").isNotNull())
    change = moved.select(F.col("to_location_id").alias("location_id"), "quantity").unionByName(
        moved.select(F.col("from_location_id").alias("location_id"), (-F.col("quantity")).alias("quantity"))
    )
    change = change.groupBy("location_id").agg(F.sum("quantity").alias("_change"))
    return (
        locations.join(change, "location_id", "left")
        .withColumn("used_capacity", F.col("used_capacity") + F.coalesce("_change", F.lit(0)))
        .select(*locations.columns)
    )
