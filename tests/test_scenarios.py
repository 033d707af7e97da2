"""Hand-built warehouse scenarios with traced outcomes.

All rows here are made up for the tests: one site with two cold and three dry
locations, four products, and delivery files written line by line. The
expected results are worked out by hand from the putaway and order rules.
"""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom import schemas
from stockroom.operators import orders as O
from stockroom.operators import receiving as R
from stockroom.operators import reports as Rep
from stockroom.plans import jobs
from stockroom.plans.warehouse import Warehouse

T0 = dt.datetime(2026, 3, 1, 8, 0, 0)


def warehouse(spark, stock=()) -> Warehouse:
    products = [
        (11, "Oysters", "Y", "BOX"),
        (12, "Yoghurt", "Y", "TRAY"),
        (13, "Rice", "N", "SACK"),
        (14, "Flour", "N", "SACK"),
    ]
    locations = [
        (21, 1, "KA", "NORTH", "Y", 60, 0),
        (22, 1, "KB", "NORTH", "Y", 45, 0),
        (31, 1, "SA", "SOUTH", "N", 70, 0),
        (32, 1, "SB", "SOUTH", "N", 40, 0),
        (33, 1, "SC", "SOUTH", "N", 40, 0),
    ]
    frames = {name: spark.createDataFrame([], s) for name, s in schemas.WAREHOUSE_TABLES.items()}
    frames["products"] = spark.createDataFrame(products, schemas.PRODUCTS)
    frames["storage_locations"] = spark.createDataFrame(locations, schemas.STORAGE_LOCATIONS)
    frames["stock_balances"] = spark.createDataFrame(list(stock), schemas.STOCK_BALANCES)
    return Warehouse(**frames)


def delivery(spark, rows, file_name="inbound/site_1/test.csv", supplier="Test Supplier"):
    data = [
        (file_name, i + 1, 1, T0, T0, f"T{i + 1:02d}", supplier if i == 0 else "", str(p), flag, str(q), None, None,
         "made-up line")
        for i, (p, flag, q) in enumerate(rows)
    ]
    return spark.createDataFrame(data, schemas.DELIVERY_LINES)


# (product, flag, quantity) -> (code, location), with the free space it leaves.
BUSY_MORNING = [
    ((13, "N", 12), (0, 32)),  # SB and SC are equally tight; the lower id wins: SB 28
    ((14, "N", 30), (0, 33)),  # SC 10
    ((13, "N", 9), (0, 32)),  # SC is tighter, but SB holds rice: SB 19
    ((11, "Y", 45), (0, 22)),  # exact fit: KB 0
    ((11, "Y", 20), (0, 21)),  # KB holds oysters but is full: KA 40
    ((12, "Y", 41), (2, None)),  # one unit too many
    ((12, "Y", 40), (0, 21)),  # KA 0
    ((77, "N", 3), (1, None)),  # no such product
    ((14, "Y", 3), (1, None)),  # flour is not chilled
    ((14, "N", 0), (1, None)),
    ((13, "N", 60), (0, 31)),  # SA 10
    ((14, "N", 10), (0, 33)),  # SC 0
    ((13, "N", 11), (0, 32)),  # of the two with rice only SB has room: SB 8
    ((14, "N", 9), (0, 31)),  # SC is full: SA 1
]


@pytest.fixture(scope="module")
def morning(spark):
    wh = warehouse(spark)
    lines = delivery(spark, [row for row, _ in BUSY_MORNING])
    return R.receive(lines, wh, R.DEFAULT_AS_OF)


def test_busy_morning_codes_and_locations(morning):
    got = {r.line_no: (r.code, r.location_id) for r in morning.outcomes.collect()}
    assert got == {i + 1: expected for i, (_, expected) in enumerate(BUSY_MORNING)}


def test_busy_morning_end_state(morning):
    after = morning.apply()
    locations = {r.location_id: (r.capacity, r.used_capacity) for r in after.storage_locations.collect()}
    assert locations == {21: (60, 60), 22: (45, 45), 31: (70, 69), 32: (40, 32), 33: (40, 40)}
    stock = {(r.product_id, r.location_id): r.quantity for r in after.stock_balances.collect()}
    assert stock == {
        (11, 21): 20, (11, 22): 45, (12, 21): 40, (13, 31): 60, (13, 32): 32, (14, 31): 9, (14, 33): 40
    }
    receipts = after.receipts.collect()
    assert [(r.receipt_id, r.status) for r in receipts] == [(1, "PROCESSED")]
    assert after.receipt_lines.count() == 10


def test_busy_morning_event_order(morning):
    events = morning.new_events().orderBy("event_id").collect()
    kinds = [e.event_type for e in events]
    assert kinds == ["RECEIPT_LINE_SKIPPED"] * 4 + ["RECEIPT_PROCESS_START"] + ["PRODUCT_STORED"] * 10 + [
        "RECEIPT_PROCESSED"
    ]
    assert [e.event_id for e in events] == list(range(1, 17))
    assert all(len(e.message) <= 400 for e in events)


def test_second_delivery_sees_the_state_the_first_left(spark, morning):
    after = morning.apply()
    second = delivery(spark, [(12, "Y", 1), (13, "N", 8), (14, "N", 2)], file_name="inbound/site_1/next.csv")
    rows = R.receive(second, after).outcomes.collect()
    assert {r.line_no: (r.code, r.location_id) for r in rows} == {1: (2, None), 2: (0, 32), 3: (2, None)}
    assert {r.receipt_id for r in rows} == {2}


def test_rejected_header_uses_no_space(spark):
    wh = warehouse(spark)
    lines = delivery(spark, [(11, "Y", 10), (77, "Y", 5)], supplier="")
    rows = {r.line_no: r for r in R.receive(lines, wh).outcomes.collect()}
    assert (rows[1].code, rows[1].status, rows[1].location_id, rows[1].receipt_id) == (0, "REJECTED", None, None)
    assert (rows[2].code, rows[2].status) == (1, "SKIPPED")


def test_repeated_rows_count_once(spark):
    wh = warehouse(spark)
    lines = delivery(spark, [(11, "Y", 10), (12, "Y", 10)])
    doubled = lines.unionByName(lines)
    rows = R.receive(doubled, wh).outcomes.collect()
    assert sorted((r.line_no, r.location_id) for r in rows) == [(1, 22), (2, 22)]


def test_site_without_locations_gets_code_2(spark):
    wh = warehouse(spark)
    data = [("inbound/site_9/x.csv", 1, 9, T0, T0, "T1", "S", "11", "Y", "5", None, None, "made-up")]
    rows = R.receive(spark.createDataFrame(data, schemas.DELIVERY_LINES), wh).outcomes.collect()
    assert [(r.code, r.status) for r in rows] == [(2, "SKIPPED")]


def test_whole_numbers_only(spark):
    wh = warehouse(spark)
    lines = delivery(spark, [(11, "Y", "10.5"), (11, "Y", "7.0"), (" 11 ", "Y", " 4 "), (11, "Y", "1O")])
    rows = {r.line_no: (r.code, r.reason) for r in R.receive(lines, wh).outcomes.collect()}
    assert rows == {1: (1, "BAD_QUANTITY"), 2: (1, "BAD_QUANTITY"), 3: (0, None), 4: (1, "BAD_QUANTITY")}


# ---------------------------------------------------------------------------
# Outbound: stock rows (id, site, product, location, quantity) and orders.

OPENING = [(1, 1, 11, 21, 35), (2, 1, 13, 31, 64), (3, 1, 13, 32, 18), (4, 1, 14, 33, 27)]


def orders_frames(spark, orders, lines):
    heads = [(oid, 1, f"Customer {oid}", T0 + dt.timedelta(hours=oid), status) for oid, status in orders]
    rows = [(i + 1, oid, 1, p, q) for i, (oid, p, q) in enumerate(lines)]
    return (spark.createDataFrame(heads, schemas.CUSTOMER_ORDERS), spark.createDataFrame(rows, schemas.ORDER_LINES))


def test_outbound_scenario(spark):
    stock = spark.createDataFrame(OPENING, schemas.STOCK_BALANCES)
    orders, lines = orders_frames(
        spark,
        [(1, "RECEIVED"), (2, "RECEIVED"), (3, "RECEIVED"), (4, "RECEIVED")],
        [(1, 11, 30), (1, 13, 70), (2, 11, 6), (2, 14, 1), (3, 14, 27), (4, 13, 12)],
    )
    verdicts = O.order_verdicts(orders, lines, stock)
    assert {r.order_id: r.outcome for r in verdicts.collect()} == {
        1: "COMPLETED", 2: "FAILED", 3: "COMPLETED", 4: "COMPLETED"
    }
    after = O.deduct_inventory(stock, O.completed_demand(verdicts, O.order_demand(orders, lines)))
    assert {r.inventory_id: r.quantity for r in after.collect()} == {1: 5, 2: 0, 3: 0, 4: 0}
    assert O.order_events(verdicts).count() == 4
    low = Rep.low_stock(warehouse(spark).products, after, limit=10).collect()
    assert {r.product_id: r.stock_status for r in low} == {
        11: "LOW STOCK", 12: "OUT OF STOCK", 13: "OUT OF STOCK", 14: "OUT OF STOCK"
    }


def test_failed_order_uses_no_stock_and_small_order_completes(spark):
    stock = spark.createDataFrame([(1, 1, 1, 1, 10)], schemas.STOCK_BALANCES)
    orders, lines = orders_frames(
        spark, [(1, "RECEIVED"), (2, "RECEIVED"), (3, "RECEIVED"), (4, "COMPLETED"), (5, "RECEIVED")],
        [(1, 1, 8), (2, 1, 5), (3, 1, 2), (4, 1, 1), (5, 1, 0)],
    )
    got = {r.order_id: r.outcome for r in O.order_verdicts(orders, lines, stock).collect()}
    assert got == {1: "COMPLETED", 2: "FAILED", 3: "COMPLETED", 4: "SKIPPED", 5: "ERROR"}


def test_repeated_product_in_one_order_is_summed(spark):
    stock = spark.createDataFrame([(1, 1, 1, 1, 10)], schemas.STOCK_BALANCES)
    orders, lines = orders_frames(spark, [(1, "RECEIVED")], [(1, 1, 6), (1, 1, 6)])
    picked = {r.order_id: r.outcome for r in O.order_verdicts(orders, lines, stock).collect()}
    every = {r.order_id: r.outcome for r in O.order_verdicts(orders, lines, stock, "every_row").collect()}
    assert picked == {1: "FAILED"}
    assert every == {1: "ERROR"}


def test_multi_location_deduction_takes_fullest_first(spark):
    stock = spark.createDataFrame([(1, 1, 11, 21, 44), (2, 1, 11, 22, 19)], schemas.STOCK_BALANCES)
    orders, lines = orders_frames(spark, [(1, "RECEIVED"), (2, "RECEIVED")], [(1, 11, 31), (2, 11, 7)])
    verdicts = O.order_verdicts(orders, lines, stock)
    after = {r.inventory_id: r.quantity for r in
             O.deduct_inventory(stock, O.completed_demand(verdicts, O.order_demand(orders, lines))).collect()}
    assert after == {1: 13, 2: 12}


def test_picks_on_opening_stock(spark):
    stock = spark.createDataFrame(OPENING, schemas.STOCK_BALANCES)
    orders, lines = orders_frames(spark, [(1, "RECEIVED"), (2, "RECEIVED")], [(1, 13, 100), (2, 14, 20)])
    short = {r.product_id: r.missing for r in O.pick_shortfall(orders, lines, stock).collect()}
    assert short == {13: 18, 14: 0}
    picks = O.pick_list(orders, lines, stock).collect()
    assert sorted((r.product_id, r.take, r.seq) for r in picks) == [(13, 18, 2), (13, 64, 1), (14, 20, 1)]


# ---------------------------------------------------------------------------
# Master data and reports.


def test_admitted_orders_are_stored_as_received(spark, small_dir, monkeypatch):
    stored = {}
    monkeypatch.setattr(jobs, "write_snapshot", lambda wh, *args, **kw: stored.update(orders=wh.customer_orders))
    accepted = {r.order_id for r in jobs.create_orders(spark, small_dir).collect() if r.verdict == "ACCEPTED"}
    assert {(r.order_id, r.status) for r in stored["orders"].collect()} == {(i, "RECEIVED") for i in accepted}


def test_order_that_can_never_be_filled_takes_no_part(spark, monkeypatch):
    stock = spark.createDataFrame([(1, 1, 11, 21, 10)], schemas.STOCK_BALANCES)
    orders, lines = orders_frames(
        spark, [(i, "RECEIVED") for i in (1, 2, 3)], [(1, 11, 11), (2, 11, 6), (3, 11, 4)]
    )
    walked = []
    fold = O.run_fold
    monkeypatch.setattr(O, "run_fold", lambda stream, *args: walked.append(stream.count()) or fold(stream, *args))
    got = {r.order_id: r.outcome for r in O.order_verdicts(orders, lines, stock).collect()}
    assert got == {1: "FAILED", 2: "COMPLETED", 3: "COMPLETED"}
    assert walked == [0], "the other two fit, so nothing is left to decide in order"


def test_placing_carries_no_texts(spark):
    run = R.receive(delivery(spark, [(13, "N", 12), (99, "N", 1)]), warehouse(spark))
    assert not {"description", "supplier", "product_id", "quantity"} & set(run.outcomes.columns)
    (event,) = run.skip_events().collect()
    assert event.message == "line T02 product 99 quantity 1 skipped: UNKNOWN_PRODUCT; made-up line"
