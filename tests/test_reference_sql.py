"""Each plain query against its DuckDB reference statement."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pytest

from stockroom.operators.sql import reference_sql
from stockroom.plans import jobs
from stockroom.plans.warehouse import TABLES

FEEDS = ("delivery_lines", "product_updates", "location_updates")


def _norm(value):
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def _rows(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def duck(root: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for name in (*TABLES, *FEEDS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return _rows(con.execute(sql).fetchall())


@pytest.mark.parametrize("name", sorted(reference_sql()))
@pytest.mark.parametrize("root_fixture", ["small_dir", "odd_dir"])
def test_query_matches_reference_sql(spark, request, root_fixture, name):
    root = request.getfixturevalue(root_fixture)
    expected = duck(root, reference_sql()[name])
    got = _rows(getattr(jobs, name)(spark, root).collect())
    assert len(got) == len(expected)
    assert got == expected
