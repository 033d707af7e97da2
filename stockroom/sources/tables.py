"""Reading the warehouse tables and feeds from Parquet with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stockroom import schemas


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the warehouse or a raw feed, read with its fixed schema.

    Only the columns a query selects reach the Parquet scan, and its filters
    are pushed into it; the explicit schema keeps every read typed the same.
    """
    schema = schemas.ALL_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(root, name))


def read_feed(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)
