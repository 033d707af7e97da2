"""Steps of the inbound run that decide how much it moves and holds."""

from __future__ import annotations

from pyspark.sql import functions as F

from stockroom.operators import events as E
from stockroom.operators import ids
from stockroom.operators import putaway as P
from stockroom.operators import receiving as R
from stockroom.operators import stock as S
from stockroom.plans import jobs
from tests.test_scenarios import delivery, warehouse


def test_texts_of_placed_lines_are_dropped_early(spark):
    lines = spark.range(5000).selectExpr("concat('file-', id % 7) as file_name", "id as _no", "'made-up text' as description")
    skipped = lines.where("_no % 50 = 0").drop("description")
    found = E._likely_skipped(lines, skipped)
    numbers = {r["_no"] for r in found.collect()}
    assert found.columns == lines.columns
    assert numbers >= set(range(0, 5000, 50)) and len(numbers) < 110


def test_lines_are_sorted_once_to_drop_repeats_and_join_headers(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        lines = delivery(spark, [(13, "N", 5), (11, "Y", 2)])
        headers = lines.select("file_name").distinct()
        narrow = R.narrow_lines(lines.unionByName(lines), headers)
        plan = narrow._jdf.queryExecution().executedPlan().toString()
        assert [(r.line_no, r.quantity_num) for r in narrow.orderBy("line_no").collect()] == [(1, 5), (2, 2)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    sorts = [step for step in plan.splitlines() if "Sort [" in step and "_block" in step]
    assert sum("line_no" in step for step in sorts) == 1
    assert len(sorts) == 2  # the lines and the headers, once each


def test_run_events_are_numbered_without_their_texts(spark, monkeypatch):
    sorted_columns = []

    def dense_ids(df, *args, **kwargs):
        sorted_columns.extend(df.columns)
        return ids.dense_ids(df, *args, **kwargs)

    monkeypatch.setattr(E, "dense_ids", dense_ids)
    lines = delivery(spark, [(13, "N", 5), (99, "N", 1), (11, "Y", 2), (13, "N", 5000)])  # 99 is unknown, 5000 units fit nowhere
    events = R.receive(lines, warehouse(spark)).new_events().orderBy("event_id").collect()
    assert sorted_columns and not {"message", "description"} & set(sorted_columns)
    assert [e.event_type for e in events] == [E.LINE_SKIPPED] * 2 + [E.PROCESS_START] + [E.PRODUCT_STORED] * 2 + [E.RECEIPT_PROCESSED]
    assert [e.event_id for e in events] == list(range(events[0].event_id, events[0].event_id + 6))
    assert events[0].message == "line T02 product 99 quantity 1 skipped: UNKNOWN_PRODUCT; made-up line"
    assert events[1].message == "line T04 product 13 quantity 5000 skipped: NO_LOCATION; made-up line"


def test_one_pass_numbers_all_rows_of_a_run(spark, monkeypatch):
    passes = []

    def work_dir(*args):
        passes.append(args)
        return folder(*args)

    folder = ids.work_dir
    lines = delivery(spark, [(99, "N", 1), (13, "N", 5), (13, "N", 5), (11, "Y", 2)])  # 99 is unknown
    wh = warehouse(spark)
    run = R.receive(lines, wh)
    monkeypatch.setattr(ids, "work_dir", work_dir)
    events = run.new_events().where("event_type = 'PRODUCT_STORED'").orderBy("event_id").collect()
    stored = run.new_receipt_lines().orderBy("receipt_line_id").collect()
    stock = run.stock().collect()
    assert len(passes) == 1
    assert [(r.product_id, r.quantity) for r in stored] == [(13, 5), (13, 5), (11, 2)]
    assert [r.receipt_line_id - stored[0].receipt_line_id for r in stored] == [0, 1, 2] == [e.event_id - events[0].event_id for e in events]
    old = {(r.product_id, r.location_id): r.inventory_id for r in wh.stock_balances.collect()}
    fresh = sorted(r.inventory_id for r in stock if (r.product_id, r.location_id) not in old)
    top = max(old.values(), default=0)
    assert fresh == list(range(top + 1, top + 1 + len(fresh))) and len({(r.product_id, r.location_id) for r in stock}) == len(stock)
    assert sum(r.quantity for r in stock) == sum(r.quantity for r in wh.stock_balances.collect()) + 12


def test_stock_that_gets_no_units_is_not_shuffled(spark):
    stock = spark.range(4000).selectExpr("id as inventory_id", "1L as site_id", "id as product_id", "id % 9 as location_id", "5L as quantity")
    placed = spark.sql("select 1L as site_id, 7L as product_id, explode(array(7L, 8L)) as location_id, 2L as quantity")
    placed = placed.withColumn("run_key", F.struct("location_id"))
    known = S.with_likely(stock, placed, S.PAIR, "touched")
    assert 1 <= known.where("touched").count() < 40
    after = {(r.product_id, r.location_id): (r.inventory_id, r.quantity) for r in S.upsert_distinct(stock, placed).collect()}
    assert len(after) == 4001 and after[7, 7] == (7, 7) and after[7, 8] == (4000, 2) and after[9, 0] == (9, 5)


def test_lines_are_placed_before_and_after_an_update_in_one_narrow_pass(spark, small_dir, monkeypatch):
    passes = []

    def run_fold(stream, *args):
        passes.append(set(stream.columns))
        return fold(stream, *args)

    fold = P.run_fold
    monkeypatch.setattr(P, "run_fold", run_fold)
    both = {(r.file_name, r.line_no): (r.code_before, r.location_before) for r in jobs.receive_after_master_update(spark, small_dir).collect()}
    assert len(passes) == 1 and not passes[0] & {"reason", "_verdict", "_loc", "_free", "_lflag"}
    alone = {(r.file_name, r.line_no): (r.code, r.location_id) for r in jobs.receive_deliveries(spark, small_dir).collect()}
    assert both == alone


def test_trace_sorts_lines_without_what_their_locations_held(spark):
    wh = warehouse(spark)
    placements = spark.createDataFrame(
        [("made-up.csv", 1, 1, 11, 1, 5, None)],
        "file_name string, line_no long, site_id long, product_id long, location_id long, quantity long, received_at timestamp_ntz",
    )
    plan = P.location_state_trace(placements, wh.storage_locations, wh.stock_balances)._jdf.queryExecution().executedPlan().toString()
    steps = plan.splitlines()
    window = min(i for i, step in enumerate(steps) if "Window" in step)
    assert max(i for i, step in enumerate(steps) if "Join" in step) < window


def test_putaway_sorts_many_lines_of_a_delivery_as_one_row(spark, monkeypatch):
    streams = []

    def run_fold(stream, *args):
        streams.append(stream)
        return fold(stream, *args)

    fold = P.run_fold
    monkeypatch.setattr(P, "run_fold", run_fold)
    wh = warehouse(spark)
    checked = R.checked_lines(delivery(spark, [((13, 14)[i % 2], "N", i % 7) for i in range(120)]), wh.products)
    packed, alone = (
        R.place_lines(rows, wh).select("line_no", "code", "status", "location_id", "tier", "reason").orderBy("line_no").collect()
        for rows in (checked, checked.drop("_block"))
    )
    assert [s.where(f"_kind = {P.KIND_WORK}").count() for s in streams] == [3, 120]
    assert packed == alone and len(packed) == 120 and {r.code for r in packed} == {0, 1, 2}


def test_received_deliveries_are_left_out_by_name(spark):
    known, new = (delivery(spark, [(13, "N", 5), (99, "N", 1)], file_name=name) for name in ("known.csv", "new.csv"))
    run = R.receive(known.unionByName(new), warehouse(spark), received=known.select("file_name").distinct())
    assert [(r.file_name, r.line_no) for r in run.outcomes.orderBy("line_no").collect()] == [("new.csv", 1), ("new.csv", 2)]
    assert run.new_receipts().count() == 1 and run.new_events().count() == 4


def test_putaway_reads_only_sites_that_receive_goods(spark, monkeypatch):
    streams = []

    def run_fold(stream, *args):
        streams.append(stream)
        return fold(stream, *args)

    fold = P.run_fold
    monkeypatch.setattr(P, "run_fold", run_fold)
    wh = warehouse(spark)
    elsewhere = wh.storage_locations.withColumns({"site_id": F.col("site_id") + 900, "location_id": F.col("location_id") + 900})
    run = R.receive(delivery(spark, [(13, "N", 5)]), wh.replace(storage_locations=wh.storage_locations.unionByName(elsewhere)))
    assert {r.site_id for r in streams[0].select("site_id").distinct().collect()} == {1}
    assert [r.status for r in run.outcomes.collect()] == ["PROCESSED"]
    assert run.locations().count() == 2 * wh.storage_locations.count()
