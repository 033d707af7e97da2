"""Inbound analytics over delivery lines: volumes, quality, heavy products.

Aggregates here combine map-side before their shuffle, so a busy site only
adds rows to partial aggregates, never a hot task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import is_blank, trim_ws, whole_number
from stockroom.operators.validation import BAD_FLAG, BAD_QUANTITY, FLAG_MISMATCH, UNKNOWN_PRODUCT


def top_delivered_products(validated: DataFrame, k: int = 10) -> DataFrame:
    """Per site, the ``k`` products with the most units on valid lines."""
    per = (
        validated.filter(F.col("code") == 0)
        .groupBy("site_id", F.col("product_id_num").alias("product_id"))
        .agg(F.sum("quantity_num").alias("units"), F.count("*").alias("n_lines"))
    )
    rank = F.row_number().over(Window.partitionBy("site_id").orderBy(F.col("units").desc(), F.col("product_id")))
    return per.withColumn("rank", rank.cast("int")).filter(F.col("rank") <= k).select(
        "site_id", "rank", "product_id", "units", "n_lines"
    )


def approx_distinct_products_per_site(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct whole-number product ids per site (HyperLogLog++).

    With a 1% standard error the estimate stays well within 5% of the exact
    count; repeated rows cannot change it.
    """
    ids = lines.select("site_id", whole_number("product_id").alias("_p")).filter(F.col("_p").isNotNull())
    return ids.groupBy("site_id").agg(
        F.greatest(F.approx_count_distinct("_p", rsd).cast("double"), F.lit(1.0)).alias("est_products")
    )


def approx_delivery_quantity_quantiles(validated: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate p50, p90 and p99 of valid line quantities per site.

    ``percentile_approx`` returns values that occur in the data, with rank
    error at most n / ``accuracy`` (0.1% of n by default).
    """
    valid = validated.filter(F.col("code") == 0)
    q = F.percentile_approx("quantity_num", [0.5, 0.9, 0.99], accuracy)
    return valid.groupBy("site_id").agg(F.count("*").alias("n"), q.alias("_q")).select(
        "site_id",
        "n",
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
        F.col("_q")[2].alias("p99"),
    )


def approx_heavy_products(validated: DataFrame, share: float = 0.01) -> DataFrame:
    """Products carrying at least ``share`` of all valid delivered units.

    Units are summed per product with map-side partial aggregation: the
    product catalogue is a bounded dimension, so each task carries at most
    one partial sum per product and the totals are exact, which is within
    any stated error.
    """
    per = validated.filter(F.col("code") == 0).groupBy(F.col("product_id_num").alias("product_id")).agg(
        F.sum("quantity_num").alias("_units")
    )
    total = per.agg(F.sum("_units")).first()[0] or 0
    return per.filter(F.col("_units") >= F.lit(total) * share).select(
        "product_id", F.col("_units").cast("double").alias("est_units")
    )


def daily_inbound_volume(validated: DataFrame) -> DataFrame:
    """Per site and landing day: deliveries, lines, valid lines and units."""
    return validated.groupBy("site_id", F.to_date("received_at").alias("day")).agg(
        F.countDistinct("file_name").alias("n_deliveries"),
        F.count("*").alias("n_lines"),
        F.count_if(F.col("code") == 0).alias("n_valid"),
        F.coalesce(F.sum(F.when(F.col("code") == 0, F.col("quantity_num"))), F.lit(0)).cast("long").alias(
            "valid_units"
        ),
    )


def late_delivery_files(lines: DataFrame) -> DataFrame:
    """Deliveries that landed more than 24 hours after their delivery time."""
    per = lines.groupBy("file_name").agg(
        F.first("site_id").alias("site_id"),
        F.min("delivered_at").alias("delivered_at"),
        F.min("received_at").alias("received_at"),
        F.countDistinct("line_no").alias("n_lines"),
    )
    # Both times are without zone and subtracted as they are.
    delay = F.col("received_at") - F.col("delivered_at")
    hours = F.extract(F.lit("DAY"), delay) * 24 + F.extract(F.lit("HOUR"), delay)
    return (
        per.filter(delay > F.make_dt_interval(hours=F.lit(24)))
        .withColumn("delay_hours", hours.cast("long"))
        .select("file_name", "site_id", "delivered_at", "received_at", "delay_hours", "n_lines")
    )


def duplicate_delivery_files(lines: DataFrame) -> DataFrame:
    """Deliveries with at least one line landed more than once."""
    per_line = lines.groupBy("file_name", "line_no").agg(F.first("site_id").alias("site_id"), F.count("*").alias("_c"))
    return (
        per_line.groupBy("file_name")
        .agg(
            F.first("site_id").alias("site_id"),
            F.sum("_c").alias("n_rows"),
            F.count("*").alias("n_lines"),
            F.max("_c").alias("copies"),
        )
        .filter(F.col("copies") > 1)
    )


def supplier_delivery_quality(validated: DataFrame) -> DataFrame:
    """Per supplier: deliveries, lines and failing lines by reason."""
    supplier = F.when(~is_blank("supplier"), trim_ws("supplier"))
    reason = F.col("reason")
    grouped = validated.groupBy(supplier.alias("supplier")).agg(
        F.countDistinct("file_name").alias("n_deliveries"),
        F.count("*").alias("n_lines"),
        F.count_if(reason == UNKNOWN_PRODUCT).alias("n_unknown_product"),
        F.count_if(reason.isin(FLAG_MISMATCH, BAD_FLAG)).alias("n_flag"),
        F.count_if(reason == BAD_QUANTITY).alias("n_bad_quantity"),
        F.count_if(reason.isNotNull()).alias("_failing"),
    )
    return grouped.withColumn("invalid_share", (F.col("_failing") / F.col("n_lines")).cast("double")).drop("_failing")


__all__ = [
    "approx_delivery_quantity_quantiles",
    "approx_distinct_products_per_site",
    "approx_heavy_products",
    "daily_inbound_volume",
    "duplicate_delivery_files",
    "late_delivery_files",
    "supplier_delivery_quality",
    "top_delivered_products",
]
