"""Clearing the dock: goods that fit no single location are spread over several.

Lines run per site and storage type, one after another, and each sees the space
that earlier ones left.
"""

from __future__ import annotations

from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from stockroom.operators.fold import KIND_LOCATION, KIND_WORK, columns, long_columns, run_fold
from stockroom.operators.putaway import LINE_ORDER

PARTS = StructType([
    StructField("file_name", StringType(), True),
    *long_columns("line_no", "location_id", "site_id", "product_id", "units", "receipt_id"),
])


def _walk(batches):
    """Give each line the emptiest locations until it is stored; a line that cannot be stored whole stays."""
    names = ["_kind", "site_id", "_flag", "_loc", "_free", "_qty", "_product", "file_name", "line_no", "receipt_id"]
    types = to_arrow_schema(PARTS).types
    group, rooms, space = None, [], 0
    for batch in batches:
        out = []
        for kind, site, flag, loc, free, left, product, file, line, receipt in zip(*columns(batch, names)):
            if (site, flag) != group:
                group, rooms, space = (site, flag), [], 0
            if kind == KIND_LOCATION:
                heappush(rooms, (-free, loc))
                space += free
            elif left > space:
                out.append((file, line, None, site, product, 0, receipt))
            else:
                space -= left
                while left:
                    free, loc = heappop(rooms)
                    units = min(-free, left)
                    left -= units
                    if units < -free:
                        heappush(rooms, (free + units, loc))
                    out.append((file, line, loc, site, product, units, receipt))
        if out:
            arrays = [pa.array(column, t) for column, t in zip(zip(*out), types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, names=PARTS.names)


def split_lines(unplaced: DataFrame, locations: DataFrame) -> DataFrame:
    """Where the units of each line go: one row per line and location used.

    ``unplaced`` are outcome rows of the inbound run. A line takes the location
    with the most free space first, the smaller id among equals, which uses the
    fewest locations. If all free space of its site and storage type is too
    little, it gives one row with no location and 0 units.
    """
    work = unplaced.select(
        "site_id", *LINE_ORDER, "receipt_id", F.col("catalog_flag").alias("_flag"),
        F.col("product_id_num").alias("_product"), F.col("quantity_num").alias("_qty"), F.lit(KIND_WORK).alias("_kind"),
    )
    rooms = locations.select(
        "site_id", F.col("is_refrigerated").alias("_flag"), F.col("location_id").alias("_loc"),
        (F.col("capacity") - F.col("used_capacity")).alias("_free"), F.lit(KIND_LOCATION).alias("_kind"),
    ).filter(F.col("_free") > 0)
    rooms = rooms.join(work.select("site_id", "_flag").distinct(), ["site_id", "_flag"], "left_semi")
    stream = work.unionByName(rooms, allowMissingColumns=True)
    return run_fold(stream, ["site_id", "_flag"], ["_kind", *LINE_ORDER], _walk, PARTS)
