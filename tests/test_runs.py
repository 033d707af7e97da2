"""Runs over the whole warehouse against plain-Python restatements, and what they write."""

from __future__ import annotations

import glob
import os
from collections import Counter, defaultdict

import pytest

from stockroom.operators import constraints as C
from stockroom.operators import orders as O
from stockroom.operators.loading import judge_rows
from stockroom.operators.splitting import split_lines
from stockroom.plans import jobs
from stockroom.plans.warehouse import TABLES, Warehouse, read_snapshot, read_warehouse
from stockroom.schemas import WAREHOUSE_TABLES
from tests import brute

ROOTS = pytest.mark.parametrize("root_fixture", ["small_dir", "odd_dir"])


@pytest.fixture
def root(request, root_fixture) -> str:
    return request.getfixturevalue(root_fixture)


@pytest.fixture(autouse=True)
def own_work_folder(spark, tmp_path):
    """A work folder for each test, so that ``written`` finds no run of another test."""
    spark.sparkContext.setCheckpointDir(str(tmp_path / "checkpoints"))


def written(spark, name: str, snapshot: str = "snapshot") -> Warehouse:
    """The snapshot that the latest run of a job has written."""
    folder = spark.sparkContext.getCheckpointDir().removeprefix("file:")
    found = glob.glob(f"{folder}/stockroom/{name}-*/{snapshot}") + glob.glob(f"{folder}/*/stockroom/{name}-*/{snapshot}")
    return read_snapshot(spark, max(found, key=lambda path: os.path.basename(os.path.dirname(path))))


def units(stock) -> dict:
    """Units per site, product and location."""
    total = Counter()
    for r in stock.collect():
        total[r.site_id, r.product_id, r.location_id] += r.quantity
    return {key: n for key, n in total.items() if n}


def used(wh: Warehouse) -> dict:
    return {r.location_id: r.used_capacity for r in wh.storage_locations.collect()}


def new_events(before: Warehouse, after: Warehouse) -> list:
    top = max(r.event_id for r in before.event_log.select("event_id").collect())
    return after.event_log.where(f"event_id > {top}").orderBy("event_id").collect()


@ROOTS
def test_replay_of_site_days(spark, root):
    found = {(r.site_id, r.day): tuple(r)[2:] for r in jobs.replay_site_days(spark, root).collect()}
    assert found == brute.replay_site_days(root)


@ROOTS
def test_relocation_of_misplaced_stock(spark, root):
    found = {r.inventory_id: (r.from_location_id, r.to_location_id) for r in jobs.relocate_misplaced_stock(spark, root).collect()}
    assert found == brute.relocate(root)
    before, after = read_warehouse(spark, root), written(spark, "relocate")
    old, new = units(before.stock_balances), units(after.stock_balances)
    capacity = Counter(used(before))
    for r in before.stock_balances.collect():
        place, to = found.get(r.inventory_id, (None, None))
        if to is not None:
            for location, quantity in ((place, -r.quantity), (to, r.quantity)):
                capacity[location] += quantity
                old[r.site_id, r.product_id, location] = old.get((r.site_id, r.product_id, location), 0) + quantity
    assert new == {key: n for key, n in old.items() if n}
    assert used(after) == dict(capacity)
    ids = [r.inventory_id for r in after.stock_balances.collect()]
    assert len(ids) == len(set(ids))


def check_receipt_run(spark, root, status: str, stored: dict | None, found) -> None:
    lines, outcomes, kept = brute.run_receipts(root, status, stored)
    assert {r.receipt_line_id: (r.receipt_status, r.location_id) for r in found.collect()} == lines
    before, after = read_warehouse(spark, root), written(spark, "receipts")
    statuses = {r.receipt_id: r.status for r in before.receipts.collect()}
    statuses |= {i: "FAILED" if outcome == "ERROR" else outcome for i, (outcome, _) in outcomes.items()}
    assert {r.receipt_id: r.status for r in after.receipts.collect()} == statuses
    stock, capacity = Counter(units(before.stock_balances)), Counter(used(before))
    for site, product, location, quantity in kept:
        stock[site, product, location] += quantity
        capacity[location] += quantity
    assert units(after.stock_balances) == {key: n for key, n in stock.items() if n}
    assert used(after) == dict(capacity)
    events = defaultdict(list)
    for event in new_events(before, after):
        events[event.reference_id].append(event.event_type)
    placed = Counter()
    line_receipt = {r.receipt_line_id: r.receipt_id for r in before.receipt_lines.collect()}
    for line, (_, location) in lines.items():
        placed[line_receipt[line]] += location is not None
    assert events == {
        i: ["RECEIPT_ERROR"]
        if outcome == "ERROR"
        else ["RECEIPT_PROCESS_START", *["PRODUCT_STORED"] * placed[i], f"RECEIPT_{outcome}"]
        for i, (outcome, _) in outcomes.items()
    }


@ROOTS
def test_processing_stored_receipts(spark, root):
    check_receipt_run(spark, root, "RECEIVED", None, jobs.process_receipts(spark, root))


@ROOTS
def test_resuming_failed_receipts(spark, root):
    stored = brute.stored_counts(root)
    check_receipt_run(spark, root, "FAILED", stored, jobs.resume_failed_receipts(spark, root))


@ROOTS
def test_events_of_processed_receipts(spark, root):
    rows = jobs.process_receipts_events(spark, root).orderBy("event_id").collect()
    lines, outcomes, _ = brute.run_receipts(root, "RECEIVED")
    top = max(brute.table(root, "event_log").event_id)
    assert [r.event_id for r in rows] == list(range(top + 1, top + 1 + len(rows)))
    assert [r.reference_id for r in rows] == sorted(r.reference_id for r in rows)
    stored = {r.receipt_line_id: r.location_id for r in rows if r.event_type == "PRODUCT_STORED"}
    assert stored == {line: location for line, (_, location) in lines.items() if location is not None}
    ends = {r.reference_id: (r.event_type, r.receipt_line_id) for r in rows if r.event_type.startswith("RECEIPT_") and "START" not in r.event_type}
    assert ends == {i: (f"RECEIPT_{outcome}", stopped) for i, (outcome, stopped) in outcomes.items()}
    names = dict(zip(*(brute.table(root, "products")[c] for c in ("product_id", "product_name"))))
    products = dict(zip(*(brute.table(root, "receipt_lines")[c] for c in ("receipt_line_id", "product_id"))))
    assert all(names[products[r.receipt_line_id]][:300] in r.message for r in rows if r.receipt_line_id is not None)


@ROOTS
def test_one_receipt_by_id(spark, root):
    waiting = brute.table(root, "receipts").query("status == 'RECEIVED'").receipt_id
    chosen = int(brute.table(root, "receipt_lines").query("receipt_id in @waiting").receipt_id.iloc[0])
    assert {r.receipt_id for r in jobs.process_receipts(spark, root, [chosen, -1]).collect()} == {chosen}


@ROOTS
def test_deductions_add_up(spark, root):
    rows = jobs.fulfil_orders_deductions(spark, root).collect()
    wh = read_warehouse(spark, root)
    outcomes = {r.order_id: r.outcome for r in jobs.fulfil_orders(spark, root).collect()}
    stock = {r.inventory_id: r for r in wh.stock_balances.collect()}
    level = {i: r.quantity for i, r in stock.items()}
    by_order = defaultdict(dict)
    for r in rows:
        by_order[r.order_id][r.inventory_id] = r
    need = Counter()
    for r in wh.order_lines.collect():
        if outcomes.get(r.order_id) == O.COMPLETED:
            need[r.order_id, r.product_id] += r.quantity
    taken = Counter()
    groups = defaultdict(list)
    for i, r in stock.items():
        groups[r.site_id, r.product_id].append(i)
    sites = {r.order_id: r.site_id for r in wh.customer_orders.collect()}
    for (order, product), quantity in sorted(need.items()):
        if outcomes[order] != O.COMPLETED or (order, product) not in need or order not in by_order:
            continue
        left = quantity
        for i in sorted(groups[sites[order], product], key=lambda i: (-level[i], stock[i].location_id, i)):
            take = min(max(level[i], 0), left)
            if take:
                left, level[i] = left - take, level[i] - take
                assert (by_order[order][i].taken, by_order[order][i].quantity_after) == (take, level[i])
                taken[order, product] += take
    assert taken == need and sum(r.taken for r in rows) == taken.total()
    assert {r.inventory_id: r.quantity for r in jobs.deduct_inventory(spark, root).collect()} == level


@ROOTS
def test_errored_orders_run_alone(spark, root):
    log = brute.table(root, "event_log")
    errors = log[(log.event_type == "ERROR") & (log.reference_type == "ORDER") & log.reference_id.notna()]
    rows = {r.order_id: r for r in jobs.retry_errored_orders(spark, root).collect()}
    assert set(rows) == set(errors.reference_id)
    known = {r.order_id: r for r in brute.table(root, "customer_orders").itertuples()}
    for i, row in rows.items():
        if i not in known:
            assert (row.outcome, row.site_id) == (O.ERROR, errors[errors.reference_id == i].site_id.min())
        else:
            assert row.site_id == known[i].site_id
            assert (row.outcome == O.SKIPPED) == (known[i].status != O.RECEIVED)


def test_chosen_orders_use_stock_alone(spark, tmp_path):
    """Made-up stock of 10 units and orders that want more than that together."""
    orders = [(i, 1, "C", None, "RECEIVED") for i in (1, 2, 3)]
    headers = spark.createDataFrame(orders, "order_id long, site_id long, customer_name string, order_date timestamp_ntz, status string")
    lines = spark.createDataFrame([(i, i, 1, 7, 6) for i in (1, 2, 3)], "order_line_id long, order_id long, site_id long, product_id long, quantity long")
    stock = spark.createDataFrame([(1, 1, 7, 5, 10)], "inventory_id long, site_id long, product_id long, location_id long, quantity long")
    everything = {r.order_id: r.outcome for r in O.order_verdicts(headers, lines, stock).collect()}
    assert everything == {1: O.COMPLETED, 2: O.FAILED, 3: O.FAILED}
    chosen = spark.createDataFrame([(3, None), (9, 4)], "order_id long, site_id long")
    rows = O.chosen_verdicts(chosen, headers, lines, stock).collect()
    assert {(r.order_id, r.site_id, r.outcome) for r in rows} == {(3, 1, O.COMPLETED), (9, 4, O.ERROR)}


@ROOTS
def test_location_fill_after_runs(spark, root):
    rows = jobs.location_fill_after_runs(spark, root).collect()
    placed = brute.allocate_putaway(root, rejected_files=brute.rejected_deliveries(root))
    expected, days = Counter(), defaultdict(set)
    for line in brute.lines_in_order(root):
        day = line["received_at"].date()
        days[line["site_id"]].add(day)
        location = placed[line["file_name"], line["line_no"]][1]
        if location is not None:
            expected[location, day] += brute.whole(line["quantity"])
    wh = read_warehouse(spark, root)
    grid = {(r.location_id, day) for r in wh.storage_locations.collect() for day in days.get(r.site_id, ())}
    assert {(r.location_id, r.run_day): r.placed for r in rows} == {key: expected[key] for key in grid}
    level, capacity = used(wh), {r.location_id: r.capacity for r in wh.storage_locations.collect()}
    for r in sorted(rows, key=lambda r: r.run_day):
        level[r.location_id] += r.placed
        assert r.used_after == level[r.location_id]
        assert r.fill_ratio == (r.used_after / capacity[r.location_id] if capacity[r.location_id] else None)


@ROOTS
def test_direct_outcomes_compare_by_status(spark, root):
    status = {(r.file_name, r.line_no): r.status for r in jobs.receive_direct(spark, root).collect()}
    expected = {(x["file_name"], x["line_no"]): x["expected_db_status"] for x in brute.lines_in_order(root)}
    rows = jobs.compare_direct_outcomes(spark, root).collect()
    assert {(r.file_name, r.line_no): r.status for r in rows} == status
    assert all((r.result == "PASS") == (status[r.file_name, r.line_no] == expected[r.file_name, r.line_no]) for r in rows)


@ROOTS
def test_expedited_orders(spark, root):
    orders = brute.table(root, "customer_orders").query("status == 'RECEIVED'")
    sites = dict(zip(orders.order_id, orders.site_id))
    demand, stock = Counter(), Counter()
    for line in brute.table(root, "order_lines").itertuples():
        if line.order_id in sites and line.quantity > 0:
            demand[line.site_id, line.product_id] += line.quantity
    for row in brute.table(root, "stock_balances").itertuples():
        stock[row.site_id, row.product_id] += row.quantity
    waiting = brute.table(root, "receipts").query("status == 'RECEIVED'")
    at = dict(zip(waiting.receipt_id, waiting.site_id))
    chosen = {
        line.receipt_id
        for line in brute.table(root, "receipt_lines").itertuples()
        if line.receipt_id in at and line.quantity > 0
        and demand[at[line.receipt_id], line.product_id] > stock[at[line.receipt_id], line.product_id]
    }
    _, outcomes, kept = brute.run_receipts(root, "RECEIVED", only=chosen)
    before, now = brute.fulfil_orders(root), brute.fulfil_orders(root, arrived=kept)
    found = {r.order_id: (r.outcome_before, r.outcome) for r in jobs.expedite_short_orders(spark, root).collect()}
    assert found == {i: (before[i], now[i]) for i in sites}
    after = {r.receipt_id: r.status for r in written(spark, "receipts").receipts.collect()}
    assert {i: after[i] for i in at} == {
        i: outcomes[i][0].replace("ERROR", "FAILED") if i in chosen else "RECEIVED" for i in at
    }


@ROOTS
def test_receiving_on_updated_master_data(spark, root, tmp_path):
    rows = jobs.receive_after_master_update(spark, root).collect()
    updated = written(spark, "update-master")
    for name in ("products", "storage_locations", "stock_balances"):
        updated.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    os.symlink(f"{root}/delivery_lines.parquet", tmp_path / "delivery_lines.parquet")
    rejected = brute.rejected_deliveries(root)
    before, now = brute.allocate_putaway(root, rejected_files=rejected), brute.allocate_putaway(str(tmp_path), rejected_files=rejected)
    assert {(r.file_name, r.line_no): (r.code_before, r.location_before) for r in rows} == before
    assert {(r.file_name, r.line_no): (r.code, r.location_id) for r in rows} == now
    assert before != now


@ROOTS
def test_split_lines(spark, root):
    rows = jobs.split_unplaced_lines(spark, root).collect()
    expected = brute.split_unplaced(root)
    assert {(r.file_name, r.line_no, r.location_id): r.units for r in rows} == expected and len(rows) == len(expected)
    inbound, after = written(spark, "receive", "inbound"), written(spark, "receive")
    stock, capacity = Counter(units(inbound.stock_balances)), Counter(used(inbound))
    for r in rows:
        stock[r.site_id, r.product_id, r.location_id] += r.units
        capacity[r.location_id] += r.units
    assert units(after.stock_balances) == {key: n for key, n in stock.items() if n}
    assert used(after) == {key: n for key, n in capacity.items() if key is not None}
    lines = after.receipt_lines.join(inbound.receipt_lines, "receipt_line_id", "left_anti").collect()
    split = Counter()
    for r in rows:
        split[r.file_name, r.line_no] += r.units
    assert sorted(r.quantity for r in lines) == sorted(n for n in split.values() if n)
    assert {r.receipt_id for r in lines} <= {r.receipt_id for r in inbound.receipts.collect()}
    events = new_events(inbound, after)
    assert {e.event_type for e in events} <= {"PRODUCT_STORED"} and len(events) == sum(r.units > 0 for r in rows)


def test_lines_are_split_over_the_emptiest_locations(spark):
    """Made-up rooms of 5, 9, 9 and 0 free units, and lines of 12, 12 and 11 units."""
    rooms = spark.createDataFrame([(i, 1, "Y", free + 1, 1) for i, free in ((1, 5), (2, 9), (3, 9), (4, 0))],
                                  "location_id long, site_id long, is_refrigerated string, capacity long, used_capacity long")
    lines = spark.createDataFrame([("f", i, 1, None, 7, "Y", 6, n) for i, n in ((1, 12), (2, 12), (3, 11))],
                                  "file_name string, line_no long, site_id long, received_at timestamp_ntz, receipt_id long, "
                                  "catalog_flag string, product_id_num long, quantity_num long")
    found = [(r.line_no, r.location_id, r.units) for r in split_lines(lines, rooms).collect()]
    assert found == [(1, 2, 9), (1, 3, 3), (2, None, 0), (3, 3, 6), (3, 1, 5)]


@ROOTS
def test_loading_a_warehouse(spark, root, tmp_path):
    broken = {(r.table_name, r.row_id) for r in jobs.check_row_constraints(spark, root).collect()}
    rows = jobs.load_warehouse(spark, root).collect()
    expected = brute.refused_rows(root, broken)
    assert {(r.table_name, r.row_id): r.reason for r in rows} == expected and len(rows) == len(expected)
    after = written(spark, "load-warehouse")
    for check in (C.check_row_constraints, C.check_unique_keys, C.check_foreign_keys):
        assert check(after).isEmpty()
    for name in TABLES:
        after.table(name).write.parquet(f"{tmp_path}/{name}.parquet")
    assert jobs.load_warehouse(spark, str(tmp_path)).isEmpty()


def test_refused_rows_block_no_key(spark):
    """Made-up locations: broken, taken and repeated ones around the code X."""
    rows = [(1, 1, "X", "z", "?", 5, 0), (2, 1, "X", "z", "Y", 5, 0), (3, 1, "X", "z", "Y", 5, 0), (4, 1, "", "z", "Y", 5, 0),
            (5, 1, "A", "z", "Y", 5, 0), (5, 1, "A", "z", "Y", 5, 0), (5, 1, "B", "z", "Y", 5, 0), (6, 1, "B", "z", "Y", 5, 0)]
    table = spark.createDataFrame(rows, WAREHOUSE_TABLES["storage_locations"])
    found = sorted((r.location_id, r.location_code or "", r.reason) for r in judge_rows(table, "storage_locations", {}).collect())
    assert found == [(1, "X", "ROW"), (2, "X", None), (3, "X", "KEY"), (4, "", "ROW"), (5, "A", None), (5, "B", "KEY"), (6, "B", None)]


@ROOTS
def test_stock_age(spark, root):
    receipts = {r.receipt_id: r for r in brute.table(root, "receipts").itertuples()}
    stored, seen, lots, on_hand = brute.stored_counts(root), Counter(), defaultdict(list), Counter()
    for line in brute.table(root, "receipt_lines").sort_values("receipt_line_id").itertuples():
        head = receipts.get(line.receipt_id)
        seen[line.receipt_id] += 1
        if head is not None and line.quantity > 0 and (
            head.status == "PROCESSED" or (head.status == "FAILED" and seen[line.receipt_id] <= stored.get(line.receipt_id, 0))
        ):
            lots[head.site_id, line.product_id].append((head.receipt_date, line.receipt_line_id, line.quantity))
    for row in brute.table(root, "stock_balances").itertuples():
        on_hand[row.site_id, row.product_id] += row.quantity
    expected = {}
    for key, left in on_hand.items():
        for _, line, quantity in sorted(lots[key], reverse=True):
            if left > 0:
                expected[*key, line] = min(left, quantity)
                left -= quantity
        if left > 0:
            expected[*key, None] = left
    assert {(r.site_id, r.product_id, r.receipt_line_id): r.units for r in jobs.stock_age(spark, root).collect()} == expected


@ROOTS
def test_traced_lots(spark, root):
    receipts = {r.receipt_id: r for r in brute.table(root, "receipts").itertuples()}
    stored, seen, lots = brute.stored_counts(root), Counter(), defaultdict(list)
    for line in brute.table(root, "receipt_lines").sort_values("receipt_line_id").itertuples():
        head = receipts.get(line.receipt_id)
        seen[line.receipt_id] += 1
        if head is not None and line.quantity > 0 and (
            head.status == "PROCESSED" or (head.status == "FAILED" and seen[line.receipt_id] <= stored.get(line.receipt_id, 0))
        ):
            lots[head.site_id, line.product_id].append([head.receipt_date, line.receipt_line_id, line.quantity])
    orders = {r.order_id: r for r in brute.table(root, "customer_orders").query("status == 'COMPLETED'").itertuples()}
    lines = [x for x in brute.table(root, "order_lines").itertuples() if x.order_id in orders and x.quantity > 0]
    expected = {}
    for line in sorted(lines, key=lambda x: (orders[x.order_id].order_date, x.order_line_id)):
        order, left = orders[line.order_id], line.quantity
        for lot in sorted(lots[order.site_id, line.product_id]):
            units = min(left, lot[2]) if lot[0] <= order.order_date else 0
            if units:
                expected[line.order_line_id, lot[1]] = units
                lot[2] -= units
                left -= units
        if left:
            expected[line.order_line_id, None] = left
    rows = jobs.trace_shipped_lots(spark, root).collect()
    assert {(r.order_line_id, r.receipt_line_id): r.units for r in rows} == expected and len(rows) == len(expected)
    source = dict(zip(*(brute.table(root, "receipt_lines")[c] for c in ("receipt_line_id", "receipt_id"))))
    assert all(r.receipt_id == source.get(r.receipt_line_id) for r in rows)
