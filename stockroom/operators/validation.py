"""Staging and validation of inbound delivery lines.

A delivery is one landed file; its rows arrive as text. Staging types the
fields without losing bad values, removes exact repeats (a file landed
twice), and attaches the delivery's supplier. Validation then gives each
line the first failing reason, in the order the receiving rules check them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import is_blank, whole_number
from stockroom.operators.ids import dense_ids_within

FLAGS = ("Y", "N")

# Validation reasons, in checking order; each gives code 1.
UNKNOWN_PRODUCT = "UNKNOWN_PRODUCT"
FLAG_MISMATCH = "FLAG_MISMATCH"
BAD_FLAG = "BAD_FLAG"
BAD_QUANTITY = "BAD_QUANTITY"
REASONS = (UNKNOWN_PRODUCT, FLAG_MISMATCH, BAD_FLAG, BAD_QUANTITY)

SUPPLIER_MAX = 100


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (file_name, line_no); repeats of a line are exact copies.

    The shuffle is on the whole line key, so a delivery with very many
    lines still spreads over many tasks.
    """
    return lines.dropDuplicates(["file_name", "line_no"])


def first_supplier() -> F.Column:
    """Aggregate: the supplier of the first line (by line_no) that names one."""
    return F.min(F.when(~is_blank("supplier_name"), F.struct("line_no", "supplier_name")))["supplier_name"]


def first_suppliers(lines: DataFrame) -> DataFrame:
    """Per delivery, the supplier of its first line (by line_no) that names one.

    A plain aggregate, combined map-side before the shuffle, so a hot
    delivery adds one partial row per task rather than all its lines.
    Repeated lines are exact copies and do not change the result.
    """
    return lines.groupBy("file_name").agg(first_supplier().alias("supplier"))


def typed_lines(distinct: DataFrame) -> DataFrame:
    """Lines with their numbers and flag, which is what placing them needs."""
    return (
        distinct.withColumn("product_id_num", whole_number("product_id"))
        .withColumn("quantity_num", whole_number("quantity"))
        .withColumn("flag", F.col("requires_refrigeration"))
    )


def stage_lines(lines: DataFrame) -> DataFrame:
    """Typed lines: every raw column plus parsed numbers and the supplier.

    Adds ``product_id_num``, ``quantity_num`` (null when not a whole number),
    ``flag`` (the refrigeration text as written) and ``supplier`` (the first
    non-blank supplier of the delivery by line number, as written).
    """
    suppliers = first_suppliers(lines).withColumnRenamed("file_name", "_sup_file")
    distinct = distinct_lines(lines)
    return typed_lines(
        distinct.join(suppliers, distinct["file_name"].eqNullSafe(F.col("_sup_file")), "left").drop("_sup_file")
    )


def deliveries(staged: DataFrame) -> DataFrame:
    """One row per delivery (file): site, landing time, supplier, line count."""
    return staged.groupBy("file_name").agg(
        F.first("site_id").alias("site_id"),
        F.min("received_at").alias("received_at"),
        F.min("delivered_at").alias("delivered_at"),
        F.first("supplier").alias("supplier"),
        F.count("*").alias("n_rows"),
    )


def stage_delivery_lines(lines: DataFrame) -> DataFrame:
    """Staged lines with the delivery's sequence number in its site.

    ``delivery_seq`` numbers a site's deliveries 1, 2, ... by
    (received_at, file_name).
    """
    staged = stage_lines(lines)
    seq = dense_ids_within(
        deliveries(staged).select("file_name", "site_id", "received_at"),
        ["site_id"],
        ["received_at", "file_name"],
        "delivery_seq",
    ).select("file_name", "delivery_seq")
    return staged.join(seq, "file_name").select(
        "file_name",
        "line_no",
        "site_id",
        "delivery_seq",
        "received_at",
        "supplier",
        "test_id",
        "product_id_num",
        "flag",
        "quantity_num",
    )


def _catalogue(products: DataFrame) -> DataFrame:
    return products.select(
        F.col("product_id").alias("_cat_id"),
        *[F.col("product_name").alias("catalog_name") for c in products.columns if c == "product_name"],
        F.col("requires_refrigeration").alias("catalog_flag"),
        *[c for c in products.columns if c == "known_before"],
    )


def with_catalogue(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Attach the catalogue entry of each line's product (null when unknown)."""
    return staged.join(_catalogue(products), staged["product_id_num"] == F.col("_cat_id"), "left").withColumn(
        "known_product", F.col("_cat_id").isNotNull()
    ).drop("_cat_id")


def validation_reason(flag_col: str = "flag") -> F.Column:
    """The first failing check of a line with its catalogue entry attached."""
    flag = F.col(flag_col)
    return (
        F.when(~F.col("known_product"), F.lit(UNKNOWN_PRODUCT))
        .when(flag.isNull() | (flag == "") | (flag != F.col("catalog_flag")), F.lit(FLAG_MISMATCH))
        .when(~flag.isin(*FLAGS), F.lit(BAD_FLAG))
        .when(F.col("quantity_num").isNull() | (F.col("quantity_num") <= 0), F.lit(BAD_QUANTITY))
    )


def validate_lines(staged: DataFrame, products: DataFrame) -> DataFrame:
    """Staged lines with catalogue fields, ``reason`` and ``code`` (0 or 1)."""
    checked = with_catalogue(staged, products).withColumn("reason", validation_reason())
    return checked.withColumn("code", F.when(F.col("reason").isNull(), 0).otherwise(1).cast("int"))


def check_product_exists(lines: DataFrame, products: DataFrame) -> DataFrame:
    """EXISTS or NOT_FOUND per line, by the product id read as a number."""
    staged = with_catalogue(stage_lines(lines), products)
    return staged.select(
        "file_name",
        "line_no",
        "site_id",
        F.when(F.col("known_product"), "EXISTS").otherwise("NOT_FOUND").alias("verdict"),
    )


def check_refrigeration(lines: DataFrame, products: DataFrame) -> DataFrame:
    """MATCH or MISMATCH against the catalogue flag; null for unknown products."""
    staged = with_catalogue(stage_lines(lines), products)
    flag = F.col("flag")
    verdict = (
        F.when(~F.col("known_product"), F.lit(None).cast("string"))
        .when(flag.isNull() | (flag == "") | (flag != F.col("catalog_flag")), "MISMATCH")
        .otherwise("MATCH")
    )
    return staged.select("file_name", "line_no", "site_id", verdict.alias("verdict"))


def validate_receipt_lines(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Code 0 for a line that may be placed, else code 1 and the first reason."""
    return validate_lines(stage_lines(lines), products).select("file_name", "line_no", "site_id", "code", "reason")


def supplier_missing_or_long(supplier: F.Column) -> F.Column:
    """A delivery header breaks the receipt constraints."""
    return supplier.isNull() | (F.length(supplier) > SUPPLIER_MAX)

