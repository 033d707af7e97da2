"""Randomised warehouses: the Spark jobs agree with the plain restatements.

Every table here is generated (made up for the test) and written as Parquet
to a temporary folder, so the jobs and the restatements read the same files.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from stockroom import schemas
from stockroom.plans import jobs
from tests import brute

T0 = dt.datetime(2026, 2, 1)
FLAG_TEXT = st.sampled_from(["Y", "N", "Y", "N", "y", "", "X"])
QTY_TEXT = st.one_of(st.integers(-3, 60).map(str), st.sampled_from(["10.5", "abc", "", " 7 "]))


@st.composite
def warehouses(draw):
    n_sites = draw(st.integers(1, 3))
    sites = [100 + s for s in range(n_sites)]
    products = [(3000 + p, f"P{p}", "Y" if p % 2 else "N", "PCS") for p in range(6)]
    locations, loc_id = [], 1
    for site in sites:
        for _ in range(draw(st.integers(0, 5))):
            cap = draw(st.integers(0, 80))
            used = draw(st.integers(0, cap + 5))
            flag = draw(st.sampled_from(["Y", "N", "Y", "N", "y"]))
            locations.append((loc_id, site, f"L-{loc_id}", "Z", flag, cap, used))
            loc_id += 1
    stock = []
    for inv in range(draw(st.integers(0, 6))):
        if locations:
            loc = draw(st.sampled_from(locations))
            stock.append((inv + 1, loc[1], 3000 + draw(st.integers(0, 6)), loc[0], draw(st.integers(0, 30))))
    lines = []
    for f in range(draw(st.integers(1, 4))):
        site = draw(st.sampled_from(sites))
        landed = T0 + dt.timedelta(hours=draw(st.integers(0, 48)))
        for n in range(draw(st.integers(1, 8))):
            pid = draw(st.one_of(st.integers(3000, 3006).map(str), st.sampled_from(["x1", " 3001 "])))
            lines.append((f"f{f}.csv", n + 1, site, landed, landed, f"T{n}", "S" if n == 0 else "", pid,
                          draw(FLAG_TEXT), draw(QTY_TEXT), 0, "PROCESSED", "made-up"))
    orders, order_lines, ol_id = [], [], 1
    for o in range(draw(st.integers(0, 6))):
        site = draw(st.sampled_from(sites))
        orders.append((o + 1, site, "C", T0, draw(st.sampled_from(["RECEIVED", "RECEIVED", "COMPLETED"]))))
        for _ in range(draw(st.integers(0, 3))):
            order_lines.append((ol_id, o + 1, site, 3000 + draw(st.integers(0, 6)),
                                draw(st.one_of(st.none(), st.integers(0, 40)))))
            ol_id += 1
    return {
        "products": products, "storage_locations": locations, "stock_balances": stock, "delivery_lines": lines,
        "customer_orders": orders, "order_lines": order_lines,
    }


def write_tables(root, data):
    for name, schema in schemas.ALL_TABLES.items():
        rows = data.get(name, [])
        cols = [f.name for f in schema.fields]
        frame = pd.DataFrame(rows, columns=cols)
        arrow_schema = pa.schema(
            [(f.name, {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(),
                       "timestamp_ntz": pa.timestamp("us")}[f.dataType.simpleString()]) for f in schema.fields]
        )
        pq.write_table(pa.Table.from_pandas(frame, schema=arrow_schema, preserve_index=False), f"{root}/{name}.parquet")


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(data=warehouses())
def test_putaway_and_fulfilment_agree_with_restatements(spark, tmp_path_factory, data):
    root = str(tmp_path_factory.mktemp("wh"))
    write_tables(root, data)
    placed = {(r.file_name, r.line_no): (r.code, r.location_id) for r in jobs.allocate_putaway(spark, root).collect()}
    assert placed == brute.allocate_putaway(root)
    outcomes = {r.order_id: r.outcome for r in jobs.fulfil_orders(spark, root).collect()}
    assert outcomes == brute.fulfil_orders(root, "picked")


@SETTINGS
@given(data=warehouses())
def test_putaway_invariants(spark, tmp_path_factory, data):
    root = str(tmp_path_factory.mktemp("wh"))
    write_tables(root, data)
    before = {r[0]: r for r in data["storage_locations"]}
    after = {r.location_id: r for r in jobs.apply_used_capacity(spark, root).collect()}
    placed = jobs.allocate_putaway(spark, root).filter("code = 0").collect()
    for loc in {r.location_id for r in placed}:
        assert after[loc].used_capacity <= after[loc].capacity
    stock = jobs.upsert_inventory(spark, root).collect()
    placed_units = sum(after[k].used_capacity - before[k][6] for k in after)
    assert sum(r.quantity for r in stock) == sum(r[4] for r in data["stock_balances"]) + placed_units
