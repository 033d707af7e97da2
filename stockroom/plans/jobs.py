"""Job entry points: each takes a session and a folder of warehouse tables.

Every function here reads the tables it needs from ``tables_dir`` (one
``<table>.parquet`` each), runs one job or report over the whole of them,
and returns the result as a DataFrame. Jobs that change the warehouse
write the changed tables as a new snapshot under the session's shared
checkpoint folder (see ``stockroom.session.work_dir``) and return their
outcome table read back from it.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stockroom.operators import analytics as A
from stockroom.operators import constraints as C
from stockroom.operators import events as E
from stockroom.operators import loading as Load
from stockroom.operators import master_data as M
from stockroom.operators import orders as O
from stockroom.operators import reports as Rep
from stockroom.operators import putaway as P
from stockroom.operators import receiving as R
from stockroom.operators import relocation as Move
from stockroom.operators import replay as Replay
from stockroom.operators import splitting as Split
from stockroom.operators import tracing as Trace
from stockroom.operators import validation as V
from stockroom.operators.ids import dense_ids, next_id
from stockroom.operators import stock as S
from stockroom.plans.warehouse import Warehouse, read_snapshot, read_warehouse, write_snapshot
from stockroom.session import work_dir
from stockroom.sources import files as Files
from stockroom.sources.tables import read_table
from stockroom.streaming import outcomes as Outcomes

AS_OF = R.DEFAULT_AS_OF


def _wh(spark: SparkSession, tables_dir: str) -> Warehouse:
    return read_warehouse(spark, tables_dir)


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "delivery_lines")


class Scratch:
    """Intermediate tables of one run, written under the shared work folder."""

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, f"{name}-{dt.datetime.now():%Y%m%d%H%M%S%f}")

    def __call__(self, df: DataFrame, name: str) -> DataFrame:
        path = f"{self.root}/{name}"
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
        return self.spark.read.parquet(path)


# ---------------------------------------------------------------------------
# Staging and validation.


def stage_delivery_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw delivery rows as typed, de-duplicated lines in processing order."""
    return V.stage_delivery_lines(_lines(spark, tables_dir))


def check_product_exists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EXISTS / NOT_FOUND per delivery line."""
    return V.check_product_exists(_lines(spark, tables_dir), read_table(spark, tables_dir, "products"))


def check_refrigeration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MATCH / MISMATCH of each line's refrigeration flag with the catalogue."""
    return V.check_refrigeration(_lines(spark, tables_dir), read_table(spark, tables_dir, "products"))


def validate_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First failing validation reason and code of each delivery line."""
    return V.validate_receipt_lines(_lines(spark, tables_dir), read_table(spark, tables_dir, "products"))


# ---------------------------------------------------------------------------
# Putaway.


def _validated(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, Warehouse]:
    wh = _wh(spark, tables_dir)
    return V.validate_lines(V.stage_lines(_lines(spark, tables_dir)), wh.products), wh


# What the putaway run needs to know of a line; descriptions and other wide
# columns would be shuffled and written for nothing.
PUTAWAY_COLUMNS = (
    "file_name", "line_no", "site_id", "received_at", "code", "catalog_flag", "product_id_num", "quantity_num"
)


def _allocated(spark: SparkSession, tables_dir: str, prefer_same: bool = True) -> tuple[DataFrame, Warehouse]:
    wh = _wh(spark, tables_dir)
    validated = V.validate_lines(V.typed_lines(V.distinct_lines(_lines(spark, tables_dir))), wh.products)
    placed = P.allocate_lines(validated.select(*PUTAWAY_COLUMNS), wh.storage_locations, wh.stock_balances, prefer_same)
    return Scratch(spark, "putaway")(placed, "placed"), wh


def allocate_putaway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place valid delivery lines in run order, same-product first, best fit."""
    placed, _ = _allocated(spark, tables_dir)
    return placed.select("file_name", "line_no", "site_id", "code", "location_id")


def best_fit_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run: the tightest compatible location for each valid line alone."""
    validated, wh = _validated(spark, tables_dir)
    requests = Scratch(spark, "dry-run")(P.valid_requests(validated.select(*PUTAWAY_COLUMNS)), "requests")
    chosen = P.dry_run(requests, wh.storage_locations, None, prefer_same=False)
    return chosen.select("file_name", "line_no", "site_id", "location_id")


def find_putaway_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dry run of the full rule for each valid line alone, with the rule used."""
    validated, wh = _validated(spark, tables_dir)
    requests = Scratch(spark, "dry-run")(P.valid_requests(validated.select(*PUTAWAY_COLUMNS)), "requests")
    chosen = P.dry_run(requests, wh.storage_locations, wh.stock_balances, prefer_same=True)
    rule = F.when(F.col("tier") == 0, "SAME_PRODUCT").when(F.col("tier") == 1, "BEST_FIT")
    return chosen.select("file_name", "line_no", "site_id", "location_id", "location_code", rule.alias("rule"))


def putaway_preference_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Line-by-line comparison of putaway with the preference on and off."""
    validated, wh = _validated(spark, tables_dir)
    both = P.allocate_lines_variants(validated.select(*PUTAWAY_COLUMNS), wh.storage_locations, wh.stock_balances, (True, False))
    both = Scratch(spark, "preference")(both, "placed")
    on, off = F.col("location_id_0"), F.col("location_id_1")
    return both.filter(on.isNotNull() | off.isNotNull()).select(
        "file_name",
        "line_no",
        "site_id",
        on.alias("location_on"),
        off.alias("location_off"),
        (~on.eqNullSafe(off)).alias("changed"),
    )


def putaway_shortfall_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and product, lines the putaway run could not place."""
    placed, _ = _allocated(spark, tables_dir)
    valid = placed.filter(F.col("code").isin(0, 2))
    return (
        valid.groupBy("site_id", F.col("product_id_num").alias("product_id"))
        .agg(
            F.count_if(F.col("code") == 2).alias("n_lines"),
            F.sum(F.when(F.col("code") == 2, F.col("quantity_num")).otherwise(0)).alias("units"),
            F.sum(F.when(F.col("code") == 0, F.col("quantity_num")).otherwise(0)).alias("placed_units"),
        )
        .filter(F.col("n_lines") > 0)
    )


def _placements(placed: DataFrame) -> DataFrame:
    return placed.filter(F.col("code") == 0).select(
        "file_name",
        "line_no",
        "site_id",
        F.col("product_id_num").alias("product_id"),
        "location_id",
        F.col("quantity_num").alias("quantity"),
        R.run_key().alias("run_key"),
    )


def _persist(spark: SparkSession, name: str, wh: Warehouse, tables: tuple[str, ...], tables_dir: str,
             appended: dict[str, DataFrame] | None = None) -> str:
    """Write the changed tables of a job as a snapshot over the input tables."""
    return write_snapshot(wh, f"{Scratch(spark, name).root}/snapshot", tables, base=f"tables:{tables_dir}",
                          appended=appended)


def upsert_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock balances after adding the putaway run's placements; writes the stock snapshot."""
    placed, wh = _allocated(spark, tables_dir)
    upserted = S.upsert_inventory(wh.stock_balances, _placements(placed))
    path = _persist(spark, "upsert-stock", wh.replace(stock_balances=S.stock_as_table(upserted)), ("stock_balances",),
                    tables_dir)
    stock = spark.read.schema(wh.stock_balances.schema).parquet(f"{path}/stock_balances")
    return stock.select("product_id", "location_id", "site_id", "inventory_id", "quantity")


def apply_used_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Locations with used capacity raised by the putaway run's placements."""
    placed, wh = _allocated(spark, tables_dir)
    charged = S.apply_used_capacity(wh.storage_locations, _placements(placed))
    path = _persist(spark, "used-capacity", wh.replace(storage_locations=charged), ("storage_locations",), tables_dir)
    locations = spark.read.schema(wh.storage_locations.schema).parquet(f"{path}/storage_locations")
    return locations.select("location_id", "site_id", "location_code", "capacity", "used_capacity")


def location_state_trace(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each placed line, its location's use, free space and products."""
    placed, wh = _allocated(spark, tables_dir)
    placements = _placements(placed).withColumn("received_at", F.col("run_key.received_at")).drop("run_key")
    return P.location_state_trace(placements, wh.storage_locations, wh.stock_balances)


# ---------------------------------------------------------------------------
# Receiving.


def _receive(spark: SparkSession, tables_dir: str, as_of: dt.datetime = AS_OF, prefer_same: bool = True,
             carry: tuple[str, ...] = ()) -> tuple[R.InboundRun, Scratch]:
    scratch = Scratch(spark, "receive")
    run = R.receive(_lines(spark, tables_dir), _wh(spark, tables_dir), as_of, prefer_same, materialize=scratch, carry=carry)
    return run, scratch


def receive_deliveries(spark: SparkSession, tables_dir: str, prefer_same: bool = True) -> DataFrame:
    """Main inbound job; writes the changed tables and returns line outcomes.

    ``prefer_same`` puts goods where the same product already lies, if they fit.
    """
    run, scratch = _receive(spark, tables_dir, prefer_same=prefer_same)
    run.write(f"{scratch.root}/snapshot", base=f"tables:{tables_dir}")
    return R.outcome_table(run)


def receive_after_master_update(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbound job on updated master data, beside each line's result without the update."""
    wh, lines = _wh(spark, tables_dir), _lines(spark, tables_dir)
    updated, _ = _update_master(spark, wh, tables_dir)
    scratch = Scratch(spark, "updated-receive")
    run = R.receive(lines, read_snapshot(spark, updated), AS_OF, materialize=scratch, before=wh)
    run.write(f"{scratch.root}/snapshot", base=updated)
    return run.outcomes.select(
        "file_name", "line_no", "site_id", "code_before", F.col("location_id_before").alias("location_before"),
        "code", "status", "location_id",
    )


def split_unplaced_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The inbound job, then the lines it left on the dock spread over several locations each."""
    run, scratch = _receive(spark, tables_dir)
    after = run.write(f"{scratch.root}/inbound", base=f"tables:{tables_dir}")
    wh = read_snapshot(spark, after)
    parts = scratch(Split.split_lines(run.outcomes.filter(F.col("code") == 2), wh.storage_locations), "parts")
    stored = parts.filter(F.col("location_id").isNotNull())
    placements = stored.withColumnRenamed("units", "quantity").withColumn(
        "run_key", F.struct("receipt_id", "line_no", "location_id")
    )
    lines = stored.groupBy("receipt_id", "line_no", "site_id", "product_id").agg(F.sum("units").alias("quantity"))
    lines = dense_ids(lines, ["receipt_id", "line_no"], "receipt_line_id", start=next_id(wh.receipt_lines, "receipt_line_id"))
    events = E.split_line_events(stored, wh.products).withColumn("event_time", F.lit(AS_OF).cast("timestamp_ntz"))
    events = dense_ids(events, ["reference_id", "line_no", "location_id"], "event_id", start=next_id(wh.event_log, "event_id"))
    write_snapshot(
        wh.replace(
            stock_balances=S.stock_as_table(S.upsert_distinct(wh.stock_balances, placements)),
            storage_locations=S.apply_used_capacity(wh.storage_locations, placements),
        ),
        f"{scratch.root}/snapshot",
        ("stock_balances", "storage_locations"),
        base=after,
        appended={"receipt_lines": lines.select(*wh.receipt_lines.columns), "event_log": E.as_log(events)},
    )
    return parts.drop("receipt_id")


def skipped_line_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One RECEIPT_LINE_SKIPPED event per line the inbound run did not place."""
    run, _ = _receive(spark, tables_dir)
    return run.skip_events().select(
        "file_name", "line_no", "site_id", "event_type", "reference_type", "reference_id", "message"
    )


def receipt_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per receipt of the inbound run: start, stored lines, processed."""
    run, _ = _receive(spark, tables_dir)
    return run.receipt_events().select(
        "file_name", "seq", "site_id", "event_type", "reference_type", "reference_id", "line_no", "location_id",
        "message",
    )


def append_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The skipped-line events of the inbound run appended to the log."""
    run, scratch = _receive(spark, tables_dir)
    _, new = E.append_events(run.wh.event_log, run.skip_events(), run.as_of)
    new = scratch(E.as_log(new), "new_events")
    write_snapshot(run.wh, f"{scratch.root}/snapshot", (), base=f"tables:{tables_dir}", appended={"event_log": new})
    return new


def create_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One receipt header per delivery, or REJECTED for a bad header."""
    validated, wh = _validated(spark, tables_dir)
    scratch = Scratch(spark, "create-receipts")
    headers = scratch(R.receipt_headers(V.stage_lines(_lines(spark, tables_dir)), wh.receipts), "headers")
    n_lines = validated.groupBy("file_name").agg(F.count_if(F.col("code") == 0).alias("n_lines"))
    accepted = headers.filter(F.col("verdict") == R.RECEIVED)
    new_receipts = accepted.select(
        "receipt_id", "site_id", F.col("supplier").alias("supplier_name"),
        F.lit(AS_OF).cast("timestamp_ntz").alias("receipt_date"), F.lit(R.RECEIVED).alias("status"),
    )
    lines = validated.filter(F.col("code") == 0).join(
        accepted.select("file_name", "receipt_id"), "file_name"
    ).select(
        "receipt_id", "line_no", "site_id", F.col("product_id_num").alias("product_id"),
        F.col("quantity_num").alias("quantity"),
    )
    new_lines = dense_ids(lines, ["receipt_id", "line_no"], "receipt_line_id",
                          start=next_id(wh.receipt_lines, "receipt_line_id"))
    write_snapshot(wh, f"{scratch.root}/snapshot", (), base=f"tables:{tables_dir}", appended={
        "receipts": new_receipts,
        "receipt_lines": new_lines.select("receipt_line_id", "receipt_id", "site_id", "product_id", "quantity"),
    })
    headers.filter(F.col("verdict") == R.REJECTED).write.mode("overwrite").parquet(f"{scratch.root}/rejected")
    return headers.join(n_lines, "file_name", "left").select(
        "file_name",
        "site_id",
        "supplier",
        "verdict",
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
        "receipt_id",
        F.when(F.col("verdict") == R.RECEIVED, F.lit(AS_OF)).cast("timestamp_ntz").alias("receipt_date"),
    )


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New receipt ids for deliveries, following the existing ones."""
    dels = V.deliveries(V.stage_lines(_lines(spark, tables_dir)))
    receipts = read_table(spark, tables_dir, "receipts")
    return dense_ids(
        dels.select("file_name", "site_id", "received_at"),
        ["received_at", "file_name"],
        "receipt_id",
        start=next_id(receipts, "receipt_id"),
    ).select("file_name", "site_id", "receipt_id")


def compare_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PASS / FAIL of each line's outcome against what its sender expected."""
    run, _ = _receive(spark, tables_dir, carry=R.EXPECTED_COLUMNS)
    return R.compare_outcomes(run.outcomes)


def outcome_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passed and failed lines per delivery file."""
    run, _ = _receive(spark, tables_dir, carry=R.EXPECTED_COLUMNS)
    return R.outcome_summary(R.compare_outcomes(run.outcomes, keep_site=True))


def receive_single_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy inbound job: one receipt per placed line, on the line's flag."""
    wh = _wh(spark, tables_dir)
    scratch = Scratch(spark, "single")
    out = scratch(R.receive_single_lines(_lines(spark, tables_dir), wh), "outcomes")
    headers, lines, events = R.line_receipts(out, wh, AS_OF, (R.PROCESSED,))
    write_snapshot(
        wh.replace(stock_balances=R.stock_after(out, wh), storage_locations=R.locations_after(out, wh)),
        f"{scratch.root}/snapshot",
        ("stock_balances", "storage_locations"),
        base=f"tables:{tables_dir}",
        appended={"receipts": headers, "receipt_lines": lines, "event_log": events},
    )
    return out.withColumn("location_id", F.when(F.col("code") == 0, F.col("location_id"))).select(
        "file_name", "line_no", "site_id", "code", "status", "location_id"
    )


def receive_direct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Legacy database-only job: each line one receipt on the catalogue flag."""
    wh = _wh(spark, tables_dir)
    scratch = Scratch(spark, "direct")
    out = scratch(R.receive_direct(_lines(spark, tables_dir), wh), "outcomes")
    headers, lines, events = R.line_receipts(out, wh, AS_OF, (R.PROCESSED, R.FAILED))
    write_snapshot(
        wh.replace(stock_balances=R.stock_after(out, wh), storage_locations=R.locations_after(out, wh)),
        f"{scratch.root}/snapshot",
        ("stock_balances", "storage_locations"),
        base=f"tables:{tables_dir}",
        appended={"receipts": headers, "receipt_lines": lines, "event_log": events},
    )
    return out.select("file_name", "line_no", "site_id", "status", "location_id")


def _process(spark: SparkSession, wh: Warehouse, heads: DataFrame, lines: DataFrame,
             base: str | None) -> tuple[DataFrame, DataFrame, str | None]:
    """Put away lines of stored receipts; returns the line results, the events and the snapshot.

    Only with a ``base`` are the run's changes written, as a snapshot over it.
    """
    scratch, after = Scratch(spark, "receipts"), None
    placed = scratch(R.place_receipts(heads, lines, wh), "placed")
    results, outcomes = R.receipt_results(placed), R.receipt_outcomes(heads, placed)
    events = R.processing_events(outcomes, results, wh).withColumn("event_time", F.lit(AS_OF).cast("timestamp_ntz"))
    if base is not None:
        kept = results.filter(F.col("location_id").isNotNull()).select(
            "site_id", "product_id", "location_id", "quantity",
            F.struct("receipt_id", "receipt_line_id").alias("run_key"),
        )
        after = write_snapshot(
            wh.replace(
                receipts=R.receipts_after(wh.receipts, outcomes),
                stock_balances=S.stock_as_table(S.upsert_inventory(wh.stock_balances, kept)),
                storage_locations=S.apply_used_capacity(wh.storage_locations, kept),
            ),
            f"{scratch.root}/snapshot",
            ("receipts", "stock_balances", "storage_locations"),
            base=base,
            appended={"event_log": E.as_log(events)},
        )
    return results, events, after


RECEIPT_RESULT = ("receipt_line_id", "receipt_id", "site_id", "receipt_status", "location_id")


def process_receipts(spark: SparkSession, tables_dir: str, receipt_ids: list[int] | None = None) -> DataFrame:
    """Process stored RECEIVED receipts, or only those with the given ids; one row per receipt line."""
    wh = _wh(spark, tables_dir)
    heads = R.waiting_receipts(wh.receipts, receipt_ids)
    return _process(spark, wh, heads, wh.receipt_lines, f"tables:{tables_dir}")[0].select(*RECEIPT_RESULT)


def process_receipts_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The events of processing stored receipts, with their ids in the log."""
    wh = _wh(spark, tables_dir)
    _, events, _ = _process(spark, wh, R.waiting_receipts(wh.receipts), wh.receipt_lines, None)
    return events.select("event_id", "site_id", "event_type", "reference_type", "reference_id", "receipt_line_id",
                         "location_id", "message")


def resume_failed_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put away the lines that failed receipts left on the dock; one row per such line."""
    wh = _wh(spark, tables_dir)
    heads = wh.receipts.filter(F.col("status") == R.FAILED)
    lines = R.unstored_lines(heads, wh.receipt_lines, wh.event_log)
    return _process(spark, wh, heads, lines, f"tables:{tables_dir}")[0].select(*RECEIPT_RESULT)


def expedite_short_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put away first the receipts with goods that pending orders are short of, then fulfil the orders.

    Returns each pending order's outcome with and without those receipts.
    """
    wh = _wh(spark, tables_dir)
    gaps = O.open_demand_vs_stock(wh.customer_orders, wh.order_lines, wh.stock_balances).filter(F.col("gap") > 0)
    chosen = Scratch(spark, "expedite")(R.receipts_with(wh.receipts, wh.receipt_lines, gaps), "receipts")
    _, _, after = _process(spark, wh, chosen, wh.receipt_lines, f"tables:{tables_dir}")
    now, _ = _fulfil(spark, read_snapshot(spark, after), "picked", after)
    before = _fulfil(spark, wh, "picked", None)[0].select("order_id", F.col("outcome").alias("outcome_before"))
    return now.filter(F.col("outcome") != O.SKIPPED).join(before, "order_id").select(
        "order_id", "site_id", "outcome_before", "outcome"
    )


def relocate_misplaced_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move stock at the wrong temperature to where the putaway rule would place it."""
    wh = _wh(spark, tables_dir)
    scratch = Scratch(spark, "relocate")
    moves = scratch(Move.relocate(wh.stock_balances, wh.products, wh.storage_locations), "moves")
    write_snapshot(
        wh.replace(
            stock_balances=Move.stock_after_moves(wh.stock_balances, moves),
            storage_locations=Move.locations_after_moves(wh.storage_locations, moves),
        ),
        f"{scratch.root}/snapshot",
        ("stock_balances", "storage_locations"),
        base=f"tables:{tables_dir}",
    )
    return moves


def location_fill_after_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's use after every day on which its site received deliveries."""
    wh = _wh(spark, tables_dir)
    placed = Scratch(spark, "location-fill")(Replay.placed_by_day(_lines(spark, tables_dir), wh), "placed")
    return Replay.location_fill(placed, wh.storage_locations)


def replay_site_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole period day by day: deliveries first, then the day's orders."""
    wh = _wh(spark, tables_dir)
    scratch = Scratch(spark, "replay")
    placed = scratch(Replay.placed_by_day(_lines(spark, tables_dir), wh), "placed")
    demand = scratch(O.order_demand(wh.customer_orders, wh.order_lines), "demand")
    return Replay.site_days(placed, Replay.day_orders(placed, wh, demand), wh.stock_balances)


def compare_direct_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """PASS / FAIL of the direct job's status against what each line's sender expected."""
    placed = R.receive_direct(_lines(spark, tables_dir), _wh(spark, tables_dir), carry=("test_id", "expected_db_status"))
    expected = F.col("expected_db_status")
    result = F.when(F.col("status") == expected, "PASS").otherwise("FAIL")
    return placed.select("file_name", "line_no", "test_id", "status", expected.alias("expected_status"), result.alias("result"))


# ---------------------------------------------------------------------------
# Outbound.


def _fulfil(spark: SparkSession, wh: Warehouse, mode: str, base: str | None,
            order_ids: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Run pending orders, or only the given ones; returns their verdicts and the completed demand.

    With a ``base`` the run's changes are written as a snapshot over it.
    """
    scratch = Scratch(spark, f"fulfil-{mode}")
    demand = scratch(O.order_demand(wh.customer_orders, wh.order_lines), "demand")
    if order_ids is None:
        verdicts = O.order_verdicts(wh.customer_orders, wh.order_lines, wh.stock_balances, mode, demand)
    else:
        demand = demand.join(order_ids, "order_id", "left_semi")
        verdicts = O.chosen_verdicts(order_ids, wh.customer_orders, wh.order_lines, wh.stock_balances, demand)
    verdicts = scratch(verdicts, "verdicts")
    needs = O.completed_demand(verdicts, demand)
    if base is not None:
        events = O.order_events(verdicts).withColumn("event_time", F.lit(AS_OF).cast("timestamp_ntz"))
        events = dense_ids(events, ["order_id"], "event_id", start=next_id(wh.event_log, "event_id"))
        write_snapshot(
            wh.replace(
                customer_orders=O.orders_after(wh.customer_orders, verdicts),
                stock_balances=O.deduct_inventory(wh.stock_balances, needs, mode),
            ),
            f"{scratch.root}/snapshot",
            ("customer_orders", "stock_balances"),
            base=base,
            appended={"event_log": E.as_log(events)},
        )
    return verdicts, needs


def fulfil_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main outbound job: pending orders in id order, each all or nothing."""
    wh = _wh(spark, tables_dir)
    return _fulfil(spark, wh, "picked", f"tables:{tables_dir}")[0].select("order_id", "site_id", "outcome")


def fulfil_orders_every_row(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Outbound job under the per-line check and every-row deduction rule."""
    wh = _wh(spark, tables_dir)
    return _fulfil(spark, wh, "every_row", f"tables:{tables_dir}")[0].select("order_id", "site_id", "outcome")


def deduct_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows after the outbound run's completed orders."""
    wh = _wh(spark, tables_dir)
    _, needs = _fulfil(spark, wh, "picked", None)
    deducted = O.deduct_inventory(wh.stock_balances, needs)
    path = _persist(spark, "deduct-stock", wh.replace(stock_balances=deducted), ("stock_balances",), tables_dir)
    return spark.read.schema(wh.stock_balances.schema).parquet(f"{path}/stock_balances")


def order_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ORDER and ERROR events of the outbound run."""
    wh = _wh(spark, tables_dir)
    return O.order_events(_fulfil(spark, wh, "picked", None)[0])


def fulfil_orders_deductions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each completed order of the outbound run takes from each stock row."""
    wh = _wh(spark, tables_dir)
    _, needs = _fulfil(spark, wh, "picked", None)
    return O.stock_deductions(wh.stock_balances, needs)


def run_chosen_orders(spark: SparkSession, tables_dir: str, order_ids: list[int]) -> DataFrame:
    """Run the orders with the given ids alone; an unknown id gives ERROR and no site."""
    chosen = spark.createDataFrame([(i, None) for i in set(order_ids)], "order_id long, site_id long")
    verdicts, _ = _fulfil(spark, _wh(spark, tables_dir), "picked", f"tables:{tables_dir}", chosen)
    return verdicts.select("order_id", "site_id", "outcome")


def retry_errored_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run again the orders that the log names in an ERROR event; unknown ids give ERROR."""
    wh = _wh(spark, tables_dir)
    chosen = Scratch(spark, "errored-orders")(O.errored_order_ids(wh.event_log), "order_ids")
    return _fulfil(spark, wh, "picked", f"tables:{tables_dir}", chosen)[0].select("order_id", "site_id", "outcome")


def receive_then_fulfil(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One day's cycle: the inbound job, then orders against the stock it leaves."""
    run, scratch = _receive(spark, tables_dir)
    after = run.write(f"{scratch.root}/inbound", base=f"tables:{tables_dir}")
    wh = read_snapshot(spark, after)
    return _fulfil(spark, wh, "picked", after)[0].select("order_id", "site_id", "outcome")


def create_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """ACCEPTED or REJECTED per order under the order tables' constraints."""
    wh = _wh(spark, tables_dir)
    scratch = Scratch(spark, "create-orders")
    verdicts = scratch(O.create_orders(wh.customer_orders, wh.order_lines, wh.products), "verdicts")
    accepted = verdicts.filter(F.col("verdict") == "ACCEPTED").select("order_id")
    write_snapshot(
        wh.replace(
            customer_orders=wh.customer_orders.join(accepted, "order_id", "left_semi").withColumn(
                "status", F.lit("RECEIVED")
            ),
            order_lines=wh.order_lines.join(accepted, "order_id", "left_semi"),
        ),
        f"{scratch.root}/snapshot",
        ("customer_orders", "order_lines"),
        base=f"tables:{tables_dir}",
    )
    return verdicts


def has_sufficient_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Y / N per order line: does the site's total stock cover it."""
    wh = _wh(spark, tables_dir)
    return O.has_sufficient_stock(wh.order_lines, wh.stock_balances)


def order_availability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Needed against available per order and product, each order alone."""
    wh = _wh(spark, tables_dir)
    return O.order_availability(wh.customer_orders, wh.order_lines, wh.stock_balances)


def pick_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows to pick for each open order line, fullest first."""
    wh = _wh(spark, tables_dir)
    return O.pick_list(wh.customer_orders, wh.order_lines, wh.stock_balances)


def pick_shortfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether stock fills each open order line, and the units missing."""
    wh = _wh(spark, tables_dir)
    return O.pick_shortfall(wh.customer_orders, wh.order_lines, wh.stock_balances)


def open_demand_vs_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open order demand against stock on hand per site and product."""
    wh = _wh(spark, tables_dir)
    return O.open_demand_vs_stock(wh.customer_orders, wh.order_lines, wh.stock_balances)


def order_status_by_site_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orders, lines and units per site, month and normalised status."""
    wh = _wh(spark, tables_dir)
    return O.order_status_by_site_month(wh.customer_orders, wh.order_lines)


# ---------------------------------------------------------------------------
# Master data.


def load_master_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Full rebuild from product and location rows; all other tables empty."""
    wh = _wh(spark, tables_dir)
    products, locations, actions = M.load_master_data(wh.products, wh.storage_locations)
    rejected = M.master_rejections(wh.products, wh.storage_locations)
    from stockroom.plans.warehouse import empty_table

    empty = {t: empty_table(spark, t) for t in
             ("stock_balances", "receipts", "receipt_lines", "customer_orders", "order_lines", "event_log")}
    scratch = Scratch(spark, "load-master")
    write_snapshot(wh.replace(products=products, storage_locations=locations, **empty), f"{scratch.root}/snapshot")
    rejected.write.mode("overwrite").parquet(f"{scratch.root}/rejected")
    return scratch(actions, "actions")


def load_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all eight tables under their constraints; one row per refused row, with the reason."""
    scratch = Scratch(spark, "load-warehouse")
    loaded, refused = Load.judge_warehouse(_wh(spark, tables_dir), scratch)
    write_snapshot(loaded, f"{scratch.root}/snapshot")
    listed = []
    for table, rows in refused.items():
        rows = scratch(rows, f"quarantine/{table}")
        listed.append(rows.select(F.lit(table).alias("table_name"), F.col(rows.columns[0]).alias("row_id"), "reason"))
    return reduce(DataFrame.unionByName, listed)


def merge_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert-only merge of the product update feed."""
    wh = _wh(spark, tables_dir)
    merged, log = M.merge_products(wh.products, read_table(spark, tables_dir, "product_updates"))
    _persist(spark, "merge-products", wh.replace(products=merged), ("products",), tables_dir)
    return log


def merge_locations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Guarded upsert of the location update feed."""
    wh = _wh(spark, tables_dir)
    scratch = Scratch(spark, "merge-locations")
    actions = scratch(M.location_merge_actions(wh.storage_locations, read_table(spark, tables_dir, "location_updates")),
                      "actions")
    write_snapshot(wh.replace(storage_locations=M.apply_location_actions(wh.storage_locations, actions)),
                   f"{scratch.root}/snapshot", ("storage_locations",), base=f"tables:{tables_dir}")
    return M.action_log(actions)


def _update_master(spark: SparkSession, wh: Warehouse, tables_dir: str) -> tuple[str, DataFrame]:
    """Apply both master data feeds; returns the snapshot written and one action per feed row."""
    products, p_log = M.merge_products(wh.products, read_table(spark, tables_dir, "product_updates"))
    scratch = Scratch(spark, "update-master")
    l_actions = scratch(
        M.location_merge_actions(wh.storage_locations, read_table(spark, tables_dir, "location_updates")),
        "location_actions",
    )
    snapshot = write_snapshot(
        wh.replace(products=products, storage_locations=M.apply_location_actions(wh.storage_locations, l_actions)),
        f"{scratch.root}/snapshot",
        ("products", "storage_locations"),
        base=f"tables:{tables_dir}",
    )

    def logged(kind: str, log: DataFrame, id_col: str) -> DataFrame:
        parsed = F.when(F.col("action") != M.INVALID, F.col(id_col)).alias("id")
        return log.select(F.lit(kind).alias("kind"), "file_name", "row_no", parsed, "action")

    actions = logged("PRODUCT", p_log, "product_id").unionByName(logged("LOCATION", M.action_log(l_actions), "location_id"))
    return snapshot, scratch(actions, "actions")


def update_master_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the product feed, then the location feed; one action per row. Lists both tables afterwards."""
    snapshot, actions = _update_master(spark, _wh(spark, tables_dir), tables_dir)
    after = read_snapshot(spark, snapshot)
    Files.write_report(
        {"products": Rep.product_catalog(after.products), "locations": Rep.location_capacity(after.storage_locations)},
        f"{snapshot}-listing",
    )
    return actions


def load_opening_stock(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load opening balances onto empty locations and charge their use."""
    wh = _wh(spark, tables_dir)
    scratch = Scratch(spark, "opening-stock")
    verdicts = scratch(S.opening_stock_verdicts(wh.stock_balances, wh.products, wh.storage_locations), "verdicts")
    charged = S.charge_opening_stock(wh.storage_locations, verdicts)
    loaded = verdicts.filter(F.col("action") == "LOADED").select(*wh.stock_balances.columns)
    write_snapshot(
        wh.replace(stock_balances=loaded, storage_locations=charged.select(*wh.storage_locations.columns)),
        f"{scratch.root}/snapshot",
        ("stock_balances", "storage_locations"),
        base=f"tables:{tables_dir}",
    )
    verdicts.filter(F.col("action") == "REJECTED").write.mode("overwrite").parquet(f"{scratch.root}/rejected")
    return charged.select(
        "location_id", "site_id", "loaded_rows", "used_capacity",
        (F.col("used_capacity") > F.col("capacity")).alias("over_capacity"),
    )


def reset_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Empty the six transaction tables and zero used capacity; report counts."""
    from stockroom.plans.warehouse import TABLES, empty_table

    wh = _wh(spark, tables_dir)
    reset = wh.replace(
        storage_locations=wh.storage_locations.withColumn("used_capacity", F.lit(0).cast("long")),
        **{t: empty_table(spark, t) for t in TABLES if t not in ("products", "storage_locations")},
    )
    scratch = Scratch(spark, "reset")
    after = read_snapshot(spark, write_snapshot(reset, f"{scratch.root}/snapshot"))
    rows = []
    for t in TABLES:
        df = after.table(t)
        used = F.sum("used_capacity").cast("long") if t == "storage_locations" else F.lit(None).cast("long")
        rows.append(df.agg(F.count("*").alias("row_count"), used.alias("used_units"))
                    .select(F.lit(t).alias("table_name"), "row_count",
                            F.coalesce(F.col("used_units"), F.lit(0) if t == "storage_locations" else F.lit(None))
                            .cast("long").alias("used_units")))
    return reduce(DataFrame.unionByName, rows)


def read_master_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location master rows by position, typed, blank keys skipped."""
    return M.read_master_csv(read_table(spark, tables_dir, "location_updates"))


def read_product_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product master rows by position, typed, blank keys skipped."""
    return M.read_product_csv(read_table(spark, tables_dir, "product_updates"))


# ---------------------------------------------------------------------------
# Constraint checks.


def check_row_constraints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NOT NULL, length and CHECK violations in the eight tables."""
    return C.check_row_constraints(_wh(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeated primary keys, location codes in a site and stock pairs."""
    return C.check_unique_keys(_wh(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Orphan rows of the six foreign keys."""
    return C.check_foreign_keys(_wh(spark, tables_dir))


# ---------------------------------------------------------------------------
# Reports and audits.


def product_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with their storage type."""
    return Rep.product_catalog(read_table(spark, tables_dir, "products"))


def location_capacity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each location's capacity, use and free space."""
    return Rep.location_capacity(read_table(spark, tables_dir, "storage_locations"))


def location_contents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Location capacity plus the products each location holds."""
    wh = _wh(spark, tables_dir)
    return Rep.location_contents(wh.storage_locations, wh.stock_balances)


def inventory_by_location(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stock rows with product name, location code, zone and storage type."""
    wh = _wh(spark, tables_dir)
    return Rep.inventory_by_location(wh.stock_balances, wh.products, wh.storage_locations)


def receipt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts with supplier, date to the minute and status."""
    return Rep.receipt_summary(read_table(spark, tables_dir, "receipts"))


def receipt_line_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipt lines with product name and receipt status."""
    wh = _wh(spark, tables_dir)
    return Rep.receipt_line_details(wh.receipt_lines, wh.receipts, wh.products)


def latest_receipt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the lines of the newest receipt."""
    wh = _wh(spark, tables_dir)
    return Rep.latest_receipt_lines(wh.receipts, wh.receipt_lines, wh.products)


def stock_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total stock per product over all sites."""
    wh = _wh(spark, tables_dir)
    return Rep.stock_by_product(wh.products, wh.stock_balances)


def low_stock(spark: SparkSession, tables_dir: str, limit: int = 10) -> DataFrame:
    """Products whose total stock is below the limit."""
    wh = _wh(spark, tables_dir)
    return Rep.low_stock(wh.products, wh.stock_balances, limit)


def failed_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed orders, newest first, with their failure messages."""
    wh = _wh(spark, tables_dir)
    return Rep.failed_orders(wh.customer_orders, wh.event_log)


def completed_order_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of completed orders with customer, date, product and unit."""
    wh = _wh(spark, tables_dir)
    return Rep.completed_order_details(wh.customer_orders, wh.order_lines, wh.products)


def table_listing(spark: SparkSession, tables_dir: str, max_rows: int | None = 1000) -> DataFrame:
    """The first ``max_rows`` customer orders by id, for review."""
    return Rep.table_listing(read_table(spark, tables_dir, "customer_orders"), "order_id", max_rows)


def over_capacity_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, locations used beyond capacity."""
    return Rep.over_capacity_count(read_table(spark, tables_dir, "storage_locations"))


def wrong_temperature_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, stock rows at the wrong temperature."""
    wh = _wh(spark, tables_dir)
    return Rep.wrong_temperature_count(wh.stock_balances, wh.products, wh.storage_locations)


def failed_receipt_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, FAILED receipts."""
    return Rep.failed_receipt_count(read_table(spark, tables_dir, "receipts"))


def capacity_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded used capacity against the stock held, per location."""
    wh = _wh(spark, tables_dir)
    return Rep.capacity_reconciliation(wh.storage_locations, wh.stock_balances)


def site_utilisation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and storage type: capacity, use, free space and fill ratio."""
    return Rep.site_utilisation(read_table(spark, tables_dir, "storage_locations"))


def receipt_backlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, RECEIVED receipts waiting, with lines, units and oldest age."""
    wh = _wh(spark, tables_dir)
    return Rep.receipt_backlog(wh.receipts, wh.receipt_lines, AS_OF)


def hourly_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and hour, lines stored and skipped, receipts processed and failed, and order errors."""
    return Outcomes.hourly_outcomes(read_table(spark, tables_dir, "event_log"))


def trace_shipped_lots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The receipt lines that supplied each shipped order line, oldest goods first."""
    wh = _wh(spark, tables_dir)
    lots = Scratch(spark, "trace")(R.stored_lots(wh.receipts, wh.receipt_lines, wh.event_log), "lots")
    return Trace.trace_shipped_lots(lots, wh.customer_orders, wh.order_lines)


def stock_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    """When the stock on hand was received, if the oldest goods leave first."""
    wh = _wh(spark, tables_dir)
    return Rep.stock_age(wh.stock_balances, R.stored_lots(wh.receipts, wh.receipt_lines, wh.event_log))


def stock_movement_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Units received and shipped per site, product and month, with the running net change."""
    wh = _wh(spark, tables_dir)
    return Rep.stock_movement_by_month(wh.receipts, wh.receipt_lines, wh.customer_orders, wh.order_lines)


# ---------------------------------------------------------------------------
# Audit log.


def receipt_status_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Receipts whose status disagrees with their events, with the status the events call for."""
    return E.receipt_status_repair(read_table(spark, tables_dir, "receipts"), read_table(spark, tables_dir, "event_log"))


def search_events(spark: SparkSession, tables_dir: str, term: str | None = "stock") -> DataFrame:
    """Events matching a term, newest first."""
    return E.search_events(read_table(spark, tables_dir, "event_log"), term)


def latest_run_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the events of the most recent receiving run."""
    wh = _wh(spark, tables_dir)
    return E.latest_run_events(wh.event_log, wh.receipts)


def high_water_marks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the largest receipt and event ids."""
    wh = _wh(spark, tables_dir)
    return E.high_water_marks(wh.receipts, wh.event_log)


def changes_since(spark: SparkSession, tables_dir: str, mark: int | None = None) -> DataFrame:
    """Receipts above a mark with their lines.

    Without a mark, the mark is the middle of the receipt ids' range.
    """
    wh = _wh(spark, tables_dir)
    if mark is None:
        first, last = wh.receipts.agg(F.min("receipt_id"), F.max("receipt_id")).first()
        mark = ((first or 0) + (last or 0)) // 2
    return E.changes_since(wh.receipts, wh.receipt_lines, wh.products, mark)


def event_count(spark: SparkSession, tables_dir: str, reference_type: str = "ORDER") -> DataFrame:
    """Distinct events per site for one kind of document."""
    return E.event_count(read_table(spark, tables_dir, "event_log"), reference_type)


def dedupe_event_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log with one row per event id, its copy count and lateness."""
    scratch = Scratch(spark, "dedupe-log")
    return scratch(E.dedupe_event_log(read_table(spark, tables_dir, "event_log")), "event_log")


# ---------------------------------------------------------------------------
# Files.


def write_location_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the location state file and return its rows."""
    wh = _wh(spark, tables_dir)
    path = f"{Scratch(spark, 'state').root}/location_state"
    Files.write_location_state(wh.storage_locations, wh.stock_balances, path)
    return spark.read.schema("location_id bigint, location_code string, is_refrigerated string, capacity bigint, "
                             "used_capacity bigint, product_ids string").options(**Files.CSV_OPTIONS).csv(path)


def read_location_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Round trip: write the state file to a fresh folder and read it back."""
    wh = _wh(spark, tables_dir)
    path = f"{Scratch(spark, 'state').root}/location_state"
    Files.write_location_state(wh.storage_locations, wh.stock_balances, path)
    return Files.read_location_state(spark, path)


def status_snapshot_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the status report: catalogue, location contents, inventory."""
    wh = _wh(spark, tables_dir)
    sections = {
        "products": Rep.product_catalog(wh.products),
        "locations": Rep.location_contents(wh.storage_locations, wh.stock_balances),
        "inventory": Rep.inventory_by_location(wh.stock_balances, wh.products, wh.storage_locations),
    }
    return Files.report_index(spark, Files.write_report(sections, f"{Scratch(spark, 'status').root}/report"))


def validation_report_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the validation report with the three invariant counts."""
    wh = _wh(spark, tables_dir)
    invariants = (
        Rep.over_capacity_count(wh.storage_locations).select("site_id", F.lit("over_capacity").alias("check"),
                                                            F.col("n_over").alias("n"))
        .unionByName(Rep.wrong_temperature_count(wh.stock_balances, wh.products, wh.storage_locations)
                     .select("site_id", F.lit("wrong_temperature").alias("check"), F.col("n_wrong").alias("n")))
        .unionByName(Rep.failed_receipt_count(wh.receipts)
                     .select("site_id", F.lit("failed_receipts").alias("check"), F.col("n_failed").alias("n")))
    )
    sections = {
        "receipts": Rep.receipt_summary(wh.receipts),
        "latest_lines": Rep.latest_receipt_lines(wh.receipts, wh.receipt_lines, wh.products),
        "inventory": Rep.inventory_by_location(wh.stock_balances, wh.products, wh.storage_locations),
        "capacity": Rep.location_capacity(wh.storage_locations),
        "latest_events": E.latest_run_events(wh.event_log, wh.receipts),
        "invariants": invariants,
    }
    return Files.report_index(spark, Files.write_report(sections, f"{Scratch(spark, 'validation').root}/report"))


def run_delta_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After a delivery run, write what it changed."""
    wh = _wh(spark, tables_dir)
    receipt_mark = next_id(wh.receipts, "receipt_id")
    event_mark = next_id(wh.event_log, "event_id")
    run, scratch = _receive(spark, tables_dir)
    after = read_snapshot(spark, run.write(f"{scratch.root}/snapshot", base=f"tables:{tables_dir}"))
    sections = {
        "locations": Rep.location_contents(after.storage_locations, after.stock_balances),
        "new_receipts": E.changes_since(after.receipts, after.receipt_lines, after.products, receipt_mark),
        "new_events": after.event_log.filter(F.col("event_id") > event_mark),
        "inventory": Rep.inventory_by_location(after.stock_balances, after.products, after.storage_locations),
    }
    return Files.report_index(spark, Files.write_report(sections, f"{scratch.root}/report", compress_csv=True))


# ---------------------------------------------------------------------------
# Inbound analytics.


def top_delivered_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site, the ten products with the most valid delivered units."""
    validated, _ = _validated(spark, tables_dir)
    return A.top_delivered_products(validated)


def approx_distinct_products_per_site(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct products delivered per site."""
    return A.approx_distinct_products_per_site(_lines(spark, tables_dir))


def approx_delivery_quantity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of valid line quantity per site."""
    validated, _ = _validated(spark, tables_dir)
    return A.approx_delivery_quantity_quantiles(validated)


def approx_heavy_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Products with at least 1% of all valid delivered units."""
    validated, _ = _validated(spark, tables_dir)
    return A.approx_heavy_products(validated)


def daily_inbound_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per site and landing day: deliveries, lines, valid lines and units."""
    validated, _ = _validated(spark, tables_dir)
    return A.daily_inbound_volume(validated)


def late_delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries that landed more than a day late."""
    return A.late_delivery_files(_lines(spark, tables_dir))


def duplicate_delivery_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deliveries landed more than once."""
    return A.duplicate_delivery_files(_lines(spark, tables_dir))


def supplier_delivery_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per supplier, deliveries, lines and failing lines by reason."""
    validated, _ = _validated(spark, tables_dir)
    return A.supplier_delivery_quality(validated)
