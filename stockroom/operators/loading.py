"""Taking over a whole warehouse under the schema's constraints.

Parent tables are judged before child tables, so that a refused row also keeps
out the rows that refer to it. What stays holds no violation, no orphan and no
repeated key.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.functions import blank_to_null
from stockroom.operators.constraints import FOREIGN_KEYS, broken_rules
from stockroom.plans.warehouse import TABLES, Warehouse

DEFAULT_UNIT = "PCS"

# Columns that together may stand only once, beside each table's id.
UNIQUE = {"storage_locations": ("site_id", "location_code"), "stock_balances": ("product_id", "location_id")}

BAD_ROW, NO_PARENT, TAKEN_KEY = "ROW", "PARENT", "KEY"


def _clean(rows: DataFrame, table: str) -> DataFrame:
    """Empty text as null, the default unit where none is given, and exact repeats once."""
    texts = {name: blank_to_null(name) for name, kind in rows.dtypes if kind == "string"}
    if table == "products":
        texts["unit_of_measure"] = F.coalesce(texts["unit_of_measure"], F.lit(DEFAULT_UNIT))
    return rows.withColumns(texts).distinct()


def judge_rows(rows: DataFrame, table: str, loaded: dict[str, DataFrame]) -> DataFrame:
    """The table's rows with ``reason``: why a row is refused, null if it is loaded.

    ROW for a broken row constraint, PARENT when a foreign key names no loaded
    row, KEY when an earlier loaded row has its key. Refused rows block nobody's
    key. Of different rows with one id, those that break no row constraint come
    first. ``loaded`` holds the parent tables as loaded.
    """
    row_id, *rest = rows.columns
    same_id = Window.partitionBy(row_id).orderBy(F.col("reason").isNotNull(), *rest)
    judged = _clean(rows, table)
    judged = judged.withColumn("reason", F.when(F.size(broken_rules(judged, table)) > 0, BAD_ROW))
    judged = judged.withColumn("_nth", F.row_number().over(same_id))
    for child, column, parent, parent_id in FOREIGN_KEYS:
        if child == table:
            known = loaded[parent].select(F.col(parent_id).alias(column), F.lit(True).alias("_known"))
            orphan = F.when(F.col("_known").isNull(), NO_PARENT)
            judged = judged.join(known, column, "left").withColumn("reason", F.coalesce("reason", orphan)).drop("_known")
    judged = judged.withColumn("reason", F.coalesce("reason", F.when(F.col("_nth") > 1, TAKEN_KEY)))
    if table in UNIQUE:
        keys = list(UNIQUE[table])
        first = judged.filter(F.col("reason").isNull()).groupBy(*keys).agg(F.min(row_id).alias("_first"))
        taken = F.when(F.col(row_id) != F.col("_first"), TAKEN_KEY)
        judged = judged.join(first, keys, "left").withColumn("reason", F.coalesce("reason", taken))
    return judged.select(row_id, *rest, "reason")


def judge_warehouse(wh: Warehouse, materialize: Callable[[DataFrame, str], DataFrame]) -> tuple[Warehouse, dict[str, DataFrame]]:
    """The warehouse as loaded, and the refused rows of each table with their reason.

    ``materialize`` writes a judged table and reads it back, since child tables
    and the results all use it.
    """
    loaded, refused = {}, {}
    for table in TABLES:
        judged = materialize(judge_rows(wh.table(table), table, loaded), table)
        loaded[table] = judged.filter(F.col("reason").isNull()).drop("reason")
        refused[table] = judged.filter(F.col("reason").isNotNull())
    return Warehouse(**loaded), refused
