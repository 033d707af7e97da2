"""Whole periods of warehouse work, run day by day.

Orders never change where deliveries go: shipping frees no space, and a
location keeps holding a product it ran out of. All deliveries of a period are
therefore placed by one putaway run, and their units reach the orders as
arrivals: per site, a second fold adds each day's arrivals to the stock before
that day's orders run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators import orders as O
from stockroom.operators.receiving import PLACING_COLUMNS, PROCESSED, checked_lines, place_lines
from stockroom.plans.warehouse import Warehouse


def placed_by_day(lines: DataFrame, wh: Warehouse, prefer_same: bool = True) -> DataFrame:
    """Every delivery line with its site, landing ``day``, status, location, product and quantity."""
    placed = place_lines(checked_lines(lines, wh.products).select(*PLACING_COLUMNS), wh, prefer_same)
    return placed.select(
        "site_id", F.to_date("received_at").alias("day"), "status", "location_id",
        F.col("product_id_num").alias("product_id"), F.col("quantity_num").alias("quantity"),
    )


def day_orders(placed: DataFrame, wh: Warehouse, demand: DataFrame) -> DataFrame:
    """Pending orders with their day and outcome, each against the stock of its day.

    ``demand`` comes from ``order_demand``. Only orders for products that the
    opening stock cannot serve in full go through the fold: stock never falls
    below the opening stock less all demand.
    """
    pending = wh.customer_orders.filter(F.col("status") == O.RECEIVED).select(
        "order_id", "site_id", F.to_date("order_date").alias("day")
    )
    bad = demand.filter("bad").select("order_id", F.lit(O.ERROR).alias("_bad")).distinct()
    runs = demand.join(bad, "order_id", "left_anti").drop("bad")
    opening = O.stock_totals(wh.stock_balances).select("site_id", "product_id", "available")
    scarce = O.scarce_products(runs, opening)
    arrived = placed.filter(F.col("status") == PROCESSED).groupBy("site_id", "product_id", "day").agg(
        F.sum("quantity").alias("available")
    )
    stock = opening.withColumn("day", F.lit(None).cast("date")).unionByName(arrived)
    verdicts = O.fold_orders(
        runs.join(scarce, ["site_id", "product_id"], "left_semi").join(pending.select("order_id", "day"), "order_id"),
        stock.join(scarce, ["site_id", "product_id"], "left_semi"),
        within=("day",),
    ).select("order_id", F.col("outcome").alias("_folded"))
    units = runs.groupBy("order_id").agg(F.sum("sum_q").alias("units"))
    return (
        pending.join(bad, "order_id", "left")
        .join(verdicts, "order_id", "left")
        .join(units, "order_id", "left")
        .select("order_id", "site_id", "day", F.coalesce("_bad", "_folded", F.lit(O.COMPLETED)).alias("outcome"), "units")
    )


def site_days(placed: DataFrame, orders: DataFrame, stock: DataFrame) -> DataFrame:
    """Movements and closing stock per site and day with a delivery or an order."""

    def count(outcome: str) -> F.Column:
        return F.count_if(F.col("outcome") == outcome)

    received = placed.groupBy("site_id", "day").agg(
        F.sum(F.when(F.col("status") == PROCESSED, F.col("quantity"))).alias("units_placed")
    )
    ran = orders.groupBy("site_id", "day").agg(
        count(O.COMPLETED).alias("orders_completed"),
        count(O.FAILED).alias("orders_failed"),
        count(O.ERROR).alias("orders_error"),
        F.sum(F.when(F.col("outcome") == O.COMPLETED, F.col("units"))).alias("units_shipped"),
    )
    numbers = ["units_placed", "orders_completed", "orders_failed", "orders_error", "units_shipped"]
    days = received.join(ran, ["site_id", "day"], "full").fillna(0, numbers)
    opening = stock.groupBy("site_id").agg(F.sum("quantity").alias("_opening"))
    upto = Window.partitionBy("site_id").orderBy("day")
    change = F.sum(F.col("units_placed") - F.col("units_shipped")).over(upto)
    return days.join(opening, "site_id", "left").select(
        "site_id", "day", *numbers, (F.coalesce("_opening", F.lit(0)) + change).alias("closing_stock")
    )


def location_fill(placed: DataFrame, locations: DataFrame) -> DataFrame:
    """Each location's use after every day on which its site received deliveries."""
    runs = placed.select("site_id", F.col("day").alias("run_day")).distinct()
    stored = placed.filter(F.col("status") == PROCESSED).groupBy("location_id", F.col("day").alias("run_day")).agg(
        F.sum("quantity").alias("placed")
    )
    upto = Window.partitionBy("location_id").orderBy("run_day")
    return (
        locations.join(runs, "site_id")
        .join(stored, ["location_id", "run_day"], "left")
        .fillna(0, ["placed"])
        .withColumn("used_after", F.col("used_capacity") + F.sum("placed").over(upto))
        .select(
            "location_id", "run_day", "site_id", "placed", "used_after",
            F.when(F.col("capacity") != 0, F.col("used_after") / F.col("capacity")).alias("fill_ratio"),
        )
    )
