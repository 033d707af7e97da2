"""Ordered folds over sorted partitions.

Putaway and order fulfilment are order-dependent: each decision changes the
state the next one sees. Such a fold runs as one shuffle on the group key
(a site, or a site and storage type), a sort inside each partition, and a
streaming ``mapInArrow`` that walks the sorted rows with a small per-group
state. Rows of a group never need to sit in memory together: a task holds
the state of one group (its locations, say) plus one Arrow batch, however
large the group is. The state rows of a group (its locations, the products
they hold) are unioned into the same stream and sort before the group's
work rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

import stockroom

# Ship the fold code with each task, so executors need not have the package
# installed.
cloudpickle.register_pickle_by_value(stockroom)

# Row kinds inside a fold stream; state rows sort before work rows.
KIND_LOCATION = 0
KIND_HOLDING = 1
KIND_WORK = 2


def long_columns(*names: str) -> StructType:
    """A schema of 64-bit integer columns."""
    return StructType([StructField(name, LongType(), True) for name in names])


def sorted_groups(stream: DataFrame, group_by: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """Cluster a fold stream by group and sort each partition for the walk.

    The partition count is left to adaptive execution, which may merge
    small partitions but never splits a group.
    """
    return stream.repartition(*group_by).sortWithinPartitions(*group_by, *order_by)


def run_fold(
    stream: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    walker: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType,
) -> DataFrame:
    return sorted_groups(stream, group_by, order_by).mapInArrow(walker, schema)


def columns(batch: pa.RecordBatch, names: Sequence[str]) -> list[list]:
    """Python lists of the named columns of an Arrow batch."""
    return [batch.column(batch.schema.get_field_index(n)).to_pylist() for n in names]


def output_batch(batch: pa.RecordBatch, keep: list[int], passthrough: Sequence[str], extra: dict[str, pa.Array]):
    """The kept rows' pass-through columns plus computed columns."""
    idx = pa.array(keep, type=pa.int64())
    arrays = [batch.column(batch.schema.get_field_index(n)).take(idx) for n in passthrough]
    names = list(passthrough)
    for name, arr in extra.items():
        arrays.append(arr)
        names.append(name)
    return pa.RecordBatch.from_arrays(arrays, names=names)
