"""Dense, ordered id assignment without a single-partition window.

New receipts, receipt lines and events get ids ``start + 1, start + 2, ...``
in a processing order. A window without ``partitionBy`` would pull every
row into one task, so instead the rows are range-partitioned on the order
key, each partition numbers its rows locally, and a small table of
per-partition offsets (one number per partition) turns local positions
into global ones. The numbered rows are written first, as compressed Parquet,
so both passes see identical partitions even if an executor is lost in between.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.session import shuffle_partitions, work_dir


def _cols(cols: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def next_id(df: DataFrame, id_col: str) -> int:
    """Largest existing id, 0 when the table is empty (one scalar action)."""
    value = df.agg(F.max(id_col)).first()[0]
    return int(value or 0)


def dense_ids(
    df: DataFrame,
    order_by: Sequence[str | Column],
    id_col: str,
    start: int = 0,
    partitions: int | None = None,
    keep: Sequence[str] | None = None,
    some: dict[str, tuple[Column, int]] | None = None,
) -> DataFrame:
    """Add ``id_col`` = ``start`` + the row's 1-based position in ``order_by``.

    ``order_by`` must be a unique key of ``df`` so the numbering repeats. With
    ``keep``, only those columns are returned beside the id.

    ``some`` adds further ids in the same pass, each for some of the rows only: it
    has, by name, which rows and the id before the first.
    """
    spark = df.sparkSession
    path = work_dir(spark)
    n = partitions or shuffle_partitions(spark)
    order = _cols(order_by)
    pid = F.spark_partition_id().cast("long")
    some = some or {}
    others = {name: f"_others_{name}" for name in some}
    place = (F.monotonically_increasing_id() - F.shiftleft(pid, 33)).cast("int")
    columns = df.columns if keep is None else keep
    ranked = (
        df.repartitionByRange(n, *order)
        .sortWithinPartitions(*order)
        .select(
            *columns,
            pid.alias("_pid"),
            place.alias("_pos"),
            # Counts only the rows for which it is worked out.
            *[F.when(which, place).alias(others[name]) for name, (which, _) in some.items()],
        )
        # Rows before this one without such an id: long runs of equal numbers, which take little space.
        .select(*columns, "_pid", "_pos", *[(F.col("_pos") - F.col(c)).alias(c) for c in others.values()])
    )
    ranked.write.option("compression", "zstd").parquet(path)
    ranked = spark.read.schema(ranked.schema).parquet(path)
    totals = ranked.groupBy("_pid").agg(F.count("*").alias("_all"), *[F.count(c).alias(c) for c in others.values()]).collect()
    totals = {r["_pid"]: r for r in totals}
    if not totals:
        return ranked.drop("_pid", "_pos", *others.values()).withColumns(dict.fromkeys([id_col, *some], F.lit(None).cast("long")))

    def number(first: int, counted: str) -> Column:
        sizes = [totals[p][counted] if p in totals else 0 for p in range(max(totals))]
        before = F.array(*[F.lit(first + n).cast("long") for n in accumulate(sizes, initial=0)])
        return F.element_at(before, F.col("_pid").cast("int") + 1) + F.col("_pos") + 1

    ids = {name: number(first, others[name]) - F.col(others[name]) for name, (_, first) in some.items()}
    return ranked.withColumns({id_col: number(start, "_all"), **ids}).drop("_pid", "_pos", *others.values())


def dense_ids_within(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
    id_col: str,
) -> DataFrame:
    """Number rows 1, 2, ... inside each ``keys`` group in ``order_by`` order.

    A hot group is spread over several range partitions instead of landing
    in one task: the global position is computed first and each group's
    smallest position (a per-group aggregate) is subtracted.
    """
    numbered = dense_ids(df, [*keys, *order_by], "_global")
    first = numbered.groupBy(*keys).agg(F.min("_global").alias("_first"))
    return (
        numbered.join(first, list(keys))
        .withColumn(id_col, F.col("_global") - F.col("_first") + 1)
        .drop("_global", "_first")
    )
