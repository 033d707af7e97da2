"""Running aggregates per key that stay balanced when one key is huge.

A window ``partitionBy(key)`` sends every row of a key to one task. Here the
rows are range-partitioned on (key, order) instead, so a hot key spreads
over many partitions. Each partition computes its running value locally,
and a small table holding one maximum per (partition, key) supplies what
earlier partitions of the same key contribute.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import shuffle_partitions, work_dir


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: str, out: str) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows (by ``order``) of the same key.

    Null for a key's first row. ``order`` must be unique within a key.
    """
    spark = df.sparkSession
    work_dir(spark)
    n = shuffle_partitions(spark)
    ranked = (
        df.repartitionByRange(n, *keys, order)
        .sortWithinPartitions(*keys, order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    earlier = Window.partitionBy(*keys).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    carry = (
        ranked.groupBy("_pid", *keys)
        .agg(F.max(value).alias("_part_max"))
        .withColumn("_carry", F.max("_part_max").over(earlier))
        .select("_pid", *keys, "_carry")
    )
    local = Window.partitionBy("_pid", *keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranked.withColumn("_local", F.max(value).over(local))
        .join(carry, ["_pid", *keys])
        .withColumn(out, F.greatest(F.col("_local"), F.col("_carry")))
        .drop("_pid", "_local", "_carry")
    )
