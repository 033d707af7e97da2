"""Stock, capacity, receipt and order reports, and the invariant counts.

All of them are plain projections, joins and aggregates: they stay in
whole-stage generated code and read only the columns they show.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import pipe_join_sorted, storage_type, whole_days
from stockroom.operators.ids import dense_ids


def product_catalog(products: DataFrame) -> DataFrame:
    """Products with storage type REFRIGERATED (flag exactly Y) or DRY."""
    return products.select(
        "product_id", "product_name", storage_type("requires_refrigeration").alias("storage_type"), "unit_of_measure"
    )


def location_capacity(locations: DataFrame) -> DataFrame:
    """Code, zone, storage type, capacity, use and (possibly negative) free space."""
    return locations.select(
        "location_id",
        "site_id",
        "location_code",
        "zone",
        storage_type("is_refrigerated").alias("storage_type"),
        "capacity",
        "used_capacity",
        (F.col("capacity") - F.col("used_capacity")).alias("free_capacity"),
    )


def held_products(stock: DataFrame) -> DataFrame:
    """Per location, the distinct products it holds, joined by a vertical bar."""
    return stock.groupBy("location_id").agg(pipe_join_sorted(F.collect_set("product_id")).alias("product_ids"))


def location_contents(locations: DataFrame, stock: DataFrame) -> DataFrame:
    """Location capacity plus held product ids, or NONE."""
    return (
        location_capacity(locations)
        .join(held_products(stock), "location_id", "left")
        .withColumn("product_ids", F.coalesce(F.col("product_ids"), F.lit("NONE")))
    )


def inventory_by_location(stock: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Stock rows of known products and locations, with names and storage type."""
    names = products.select("product_id", "product_name")
    locs = locations.select(
        "location_id", "location_code", "zone", storage_type("is_refrigerated").alias("storage_type")
    )
    return (
        stock.join(names, "product_id")
        .join(locs, "location_id")
        .select("inventory_id", "site_id", "product_name", "location_code", "zone", "storage_type", "quantity")
    )


def receipt_summary(receipts: DataFrame) -> DataFrame:
    """Receipts with the date to the minute (seconds dropped)."""
    return receipts.select(
        "receipt_id",
        "site_id",
        "supplier_name",
        F.date_format("receipt_date", "yyyy-MM-dd HH:mm").alias("receipt_time"),
        "status",
    )


def receipt_line_details(receipt_lines: DataFrame, receipts: DataFrame, products: DataFrame) -> DataFrame:
    """Receipt lines of known receipts and products, with name and receipt status."""
    names = products.select("product_id", "product_name")
    return (
        receipt_lines.join(receipts.select("receipt_id", "status"), "receipt_id")
        .join(names, "product_id")
        .select("receipt_line_id", "receipt_id", "site_id", "product_id", "product_name", "quantity", "status")
    )


def latest_receipt_lines(receipts: DataFrame, receipt_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per site, the lines of the receipt with the largest id."""
    # One id per site: small, so the line table is filtered where it lies
    # instead of being shuffled by receipt, which would put a large receipt in one task.
    latest = receipts.groupBy("site_id").agg(F.max("receipt_id").alias("receipt_id")).select("receipt_id")
    names = products.select("product_id", "product_name")
    return (
        receipt_lines.join(latest, "receipt_id", "left_semi")
        .join(names, "product_id", "left")
        .select("receipt_line_id", "receipt_id", "site_id", "product_id", "product_name", "quantity")
    )


def stock_by_product(products: DataFrame, stock: DataFrame) -> DataFrame:
    """Total stock per product over all sites, 0 for products without stock."""
    totals = stock.groupBy("product_id").agg(F.sum("quantity").alias("_total"))
    return products.join(totals, "product_id", "left").select(
        "product_id",
        "product_name",
        "unit_of_measure",
        F.coalesce(F.col("_total"), F.lit(0)).cast("long").alias("total_stock"),
    )


def low_stock(products: DataFrame, stock: DataFrame, limit: int = 10) -> DataFrame:
    """Products whose total stock is strictly below ``limit``."""
    return (
        stock_by_product(products, stock)
        .filter(F.col("total_stock") < limit)
        .select(
            "product_id",
            "product_name",
            "unit_of_measure",
            "total_stock",
            F.lit(limit).cast("long").alias("low_stock_limit"),
            F.when(F.col("total_stock") == 0, "OUT OF STOCK").otherwise("LOW STOCK").alias("stock_status"),
        )
    )


def failed_orders(orders: DataFrame, event_log: DataFrame) -> DataFrame:
    """FAILED orders, newest first, each with the messages of its ORDER events."""
    failed = orders.filter(F.col("status") == "FAILED")
    events = (
        event_log.filter((F.col("event_type") == "ORDER") & (F.col("reference_type") == "ORDER"))
        .dropDuplicates(["event_id"])
        .select("event_id", F.col("reference_id").alias("order_id"), F.col("message").alias("failure_reason"))
    )
    ranked = dense_ids(
        failed.select("order_id", "order_date"), [F.col("order_date").desc(), F.col("order_id").desc()], "rank"
    ).select("order_id", "rank")
    return (
        failed.join(ranked, "order_id")
        .join(events, "order_id", "left")
        .select("order_id", "event_id", "site_id", "customer_name", "order_date", "rank", "failure_reason")
    )


def completed_order_details(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Lines of COMPLETED orders with customer, date, product name and unit."""
    done = orders.filter(F.col("status") == "COMPLETED").select("order_id", "customer_name", "order_date")
    names = products.select("product_id", "product_name", "unit_of_measure")
    return (
        order_lines.join(done, "order_id")
        .join(names, "product_id")
        .select(
            "order_line_id",
            "order_id",
            "site_id",
            "customer_name",
            "order_date",
            "product_id",
            "product_name",
            "unit_of_measure",
            "quantity",
        )
    )


def table_listing(table: DataFrame, key: str, max_rows: int | None = None) -> DataFrame:
    """A whole table, or its first ``max_rows`` rows by key (a top-k, not a scan cap)."""
    ordered = table.orderBy(key)
    return ordered if max_rows is None else ordered.limit(max_rows)


def over_capacity_count(locations: DataFrame) -> DataFrame:
    """Per site, locations whose used capacity exceeds their capacity."""
    return locations.groupBy("site_id").agg(F.count_if(F.col("used_capacity") > F.col("capacity")).alias("n_over"))


def wrong_temperature_count(stock: DataFrame, products: DataFrame, locations: DataFrame) -> DataFrame:
    """Per site, stock rows whose product flag differs from the location's."""
    flags = products.select("product_id", F.col("requires_refrigeration").alias("_pflag"))
    locs = locations.select("location_id", F.col("site_id").alias("_lsite"), F.col("is_refrigerated").alias("_lflag"))
    return (
        stock.join(flags, "product_id")
        .join(locs, "location_id")
        .groupBy(F.col("_lsite").alias("site_id"))
        .agg(F.count_if(F.col("_pflag") != F.col("_lflag")).alias("n_wrong"))
    )


def failed_receipt_count(receipts: DataFrame) -> DataFrame:
    """Per site, receipts whose status is exactly FAILED."""
    return receipts.groupBy("site_id").agg(F.count_if(F.col("status") == "FAILED").alias("n_failed"))


def capacity_reconciliation(locations: DataFrame, stock: DataFrame) -> DataFrame:
    """Recorded use against the stock held, per location, with the drift."""
    held = stock.groupBy("location_id").agg(F.sum("quantity").alias("_units"))
    units = F.coalesce(F.col("_units"), F.lit(0))
    drift = F.col("used_capacity") - units
    return locations.join(held, "location_id", "left").select(
        "location_id",
        "site_id",
        "used_capacity",
        units.alias("stock_units"),
        drift.alias("drift"),
        F.when(drift == 0, "OK").when(drift > 0, "OVER_RECORDED").otherwise("UNDER_RECORDED").alias("status"),
    )


def site_utilisation(locations: DataFrame) -> DataFrame:
    """Per site and storage type: locations, capacity, use, free space, fill."""
    grouped = locations.groupBy("site_id", storage_type("is_refrigerated").alias("storage_type")).agg(
        F.count("*").alias("n_locations"),
        F.sum("capacity").alias("capacity"),
        F.sum("used_capacity").alias("used"),
        F.sum(F.greatest(F.col("capacity") - F.col("used_capacity"), F.lit(0))).alias("free"),
    )
    return grouped.withColumn(
        "fill_ratio", F.when(F.col("capacity") != 0, F.col("used") / F.col("capacity")).cast("double")
    )


def receipt_backlog(receipts: DataFrame, receipt_lines: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Per site, RECEIVED receipts waiting, their lines, units and oldest age."""
    waiting = receipts.filter(F.col("status") == "RECEIVED").select("receipt_id", "site_id", "receipt_date")
    per = receipt_lines.groupBy("receipt_id").agg(F.count("*").alias("_n"), F.sum("quantity").alias("_u"))
    oldest = F.min("receipt_date")
    return (
        waiting.join(per, "receipt_id", "left")
        .groupBy("site_id")
        .agg(
            F.count("*").alias("n_receipts"),
            F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.sum("_u"), F.lit(0)).cast("long").alias("units"),
            oldest.alias("oldest"),
        )
        .withColumn("oldest_age_days", whole_days("oldest", F.lit(as_of).cast("timestamp_ntz")))
    )


def stock_movement_by_month(receipts: DataFrame, receipt_lines: DataFrame, orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Units received and shipped per site, product and month, with the running net change.

    Received are the lines of PROCESSED receipts, shipped those of COMPLETED
    orders. Lines are summed per month before the running total, so its groups
    have one row per month however busy a site is.
    """

    def monthly(heads: DataFrame, lines: DataFrame, key: str, date: str, status: str, name: str) -> DataFrame:
        done = heads.filter(F.col("status") == status).select(key, "site_id", F.date_format(date, "yyyy-MM").alias("month"))
        moved = lines.filter(F.col("quantity") > 0).select(key, "product_id", "quantity").join(done, key)
        return moved.groupBy("site_id", "product_id", "month").agg(F.sum("quantity").alias(name))

    received = monthly(receipts, receipt_lines, "receipt_id", "receipt_date", "PROCESSED", "received")
    shipped = monthly(orders, order_lines, "order_id", "order_date", "COMPLETED", "shipped")
    keys = ["site_id", "product_id", "month"]
    net = F.col("received") - F.col("shipped")
    upto = Window.partitionBy("site_id", "product_id").orderBy("month")
    both = received.join(shipped, keys, "full").fillna(0, ["received", "shipped"])
    return both.select(*keys, "received", "shipped", net.alias("net"), F.sum(net).over(upto).alias("net_to_date"))


def stock_age(stock: DataFrame, lots: DataFrame) -> DataFrame:
    """The lots that the stock on hand came in with, taking it that the oldest goods left first.

    What is left is then what came in last: each site's stock of a product is
    covered by its lots, newest first. Stock that no lot covers is older than all
    of them and gives one row without a lot.
    """
    keys = ["site_id", "product_id"]
    on_hand = stock.groupBy(*keys).agg(F.sum("quantity").alias("_held")).filter(F.col("_held") > 0)
    newest = Window.partitionBy(*keys).orderBy(F.desc("receipt_date"), F.desc("receipt_line_id"))
    newer = F.coalesce(F.sum("quantity").over(newest.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    units = F.least("quantity", F.col("_held") - F.col("_newer"))
    covered = lots.withColumn("_newer", newer).join(on_hand, keys).withColumn("units", units).filter(F.col("units") > 0)
    covered = covered.select(*keys, "receipt_line_id", "receipt_date", "units")
    known = lots.groupBy(*keys).agg(F.sum("quantity").alias("_known"))
    older = (
        on_hand.join(known, keys, "left")
        .withColumn("units", F.col("_held") - F.coalesce("_known", F.lit(0)))
        .filter(F.col("units") > 0)
        .select(*keys, F.lit(None).cast("long").alias("receipt_line_id"), F.lit(None).cast("timestamp_ntz").alias("receipt_date"), "units")
    )
    return covered.unionByName(older)
