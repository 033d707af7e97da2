"""Inbound receiving: deliveries become receipts, lines are placed and logged.

``receive`` is the main inbound job. It screens delivery lines, rejects a
delivery whose header breaks the receipt constraints before any space is
used, runs the putaway fold once for all sites, and derives everything the
run changes from that one fold output: new receipts and receipt lines,
stock, used capacity and the audit events.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from stockroom.functions import ascii_lower, whole_number
from stockroom.operators import events as E
from stockroom.operators.ids import dense_ids, next_id
from stockroom.operators.fold import KIND_HOLDING, KIND_LOCATION, KIND_WORK, columns, long_columns, run_fold
from stockroom.operators.putaway import (
    ACT_PASS,
    ACT_PLACE,
    ACT_PROBE,
    LINE_ORDER,
    Bins,
    allocate,
    allocate_lines,
    state_rows,
)
from stockroom.operators.stock import add_numbered, apply_used_capacity, stock_as_table, upsert_inventory
from stockroom.operators.validation import (
    FLAGS,
    deliveries,
    first_supplier,
    first_suppliers,
    supplier_missing_or_long,
    validate_lines,
    with_catalogue,
)
from stockroom.plans.warehouse import Warehouse, write_snapshot
from stockroom.session import shuffle_partitions

DEFAULT_AS_OF = dt.datetime(2026, 7, 1)

RECEIVED, PROCESSED, FAILED, REJECTED, SKIPPED, ERROR = (
    "RECEIVED",
    "PROCESSED",
    "FAILED",
    "REJECTED",
    "SKIPPED",
    "ERROR",
)


def run_key() -> F.Column:
    """Position of a delivery line in the inbound run."""
    return F.struct(*[F.col(c) for c in LINE_ORDER])


def header_verdict(supplier: F.Column) -> F.Column:
    """REJECTED when the delivery's supplier is missing or too long, else RECEIVED."""
    return F.when(supplier_missing_or_long(supplier), REJECTED).otherwise(RECEIVED)


def number_receipts(heads: DataFrame, receipts: DataFrame) -> DataFrame:
    """Give accepted deliveries new receipt ids after the largest existing one.

    ``heads`` has one row per delivery with file_name, received_at and
    verdict; ids follow (received_at, file_name) order across all sites.
    """
    accepted = dense_ids(
        heads.filter(F.col("verdict") == RECEIVED).select("file_name", "received_at"),
        ["received_at", "file_name"],
        "receipt_id",
        start=next_id(receipts, "receipt_id"),
    ).select("file_name", "receipt_id")
    return heads.join(accepted, "file_name", "left")


def receipt_headers(staged: DataFrame, receipts: DataFrame) -> DataFrame:
    """One row per delivery with its verdict and, if accepted, a new receipt id."""
    heads = deliveries(staged).withColumn("verdict", header_verdict(F.col("supplier")))
    return number_receipts(heads, receipts)


@dataclass(frozen=True)
class InboundRun:
    """The per-line outcome of one inbound run and what it changes."""

    lines: DataFrame  # the delivery lines as they came
    outcomes: DataFrame  # one row per distinct delivery line
    headers: DataFrame  # one row per delivery
    wh: Warehouse
    as_of: dt.datetime

    def new_receipts(self) -> DataFrame:
        return self.headers.filter(F.col("receipt_id").isNotNull()).select(
            "receipt_id",
            "site_id",
            F.col("supplier").alias("supplier_name"),
            F.lit(self.as_of).cast("timestamp_ntz").alias("receipt_date"),
            F.lit(PROCESSED).alias("status"),
        )

    @cached_property
    def numbered(self) -> DataFrame:
        """The run's events in order, with the new ids of receipt lines and stock rows (see ``number_run``)."""
        wh = self.wh
        return E.number_run(self.outcomes, self.headers, wh.event_log, wh.receipt_lines, wh.stock_balances)

    def _stored(self, *ids: str) -> DataFrame:
        return self.numbered.filter(F.col("phase") == E.PHASE_STORED).select(
            *ids, "site_id", F.col("product_id_num").alias("product_id"), F.col("quantity_num").alias("quantity")
        )

    def new_receipt_lines(self) -> DataFrame:
        return self._stored("receipt_line_id", "receipt_id")

    def stock(self) -> DataFrame:
        return add_numbered(self.wh.stock_balances, self._stored("inventory_id", "location_id"))

    def locations(self) -> DataFrame:
        placed = self.outcomes.filter(F.col("status") == PROCESSED)
        return apply_used_capacity(self.wh.storage_locations, placed.select("location_id", F.col("quantity_num").alias("quantity")))

    def skip_events(self) -> DataFrame:
        return E.skipped_line_events(self.outcomes, self.lines)

    def receipt_events(self) -> DataFrame:
        return E.receipt_events(self.outcomes, self.headers, self.wh.products)

    def new_events(self) -> DataFrame:
        """Skip and receipt events with ids after the log's largest id."""
        return E.run_events(self.numbered, self.lines, self.wh.products, self.as_of)

    def apply(self) -> Warehouse:
        """The warehouse after the run (lazy frames; persist with a snapshot)."""
        wh = self.wh
        return wh.replace(
            receipts=wh.receipts.unionByName(self.new_receipts()),
            receipt_lines=wh.receipt_lines.unionByName(self.new_receipt_lines()),
            stock_balances=stock_as_table(self.stock()),
            storage_locations=self.locations(),
            event_log=wh.event_log.unionByName(E.as_log(self.new_events())),
        )


    def write(self, path: str, base: str) -> str:
        """Persist the run as a snapshot over ``base``.

        Stock and locations (sized by the dimensions) are rewritten whole;
        receipts, receipt lines and events only gain the run's new rows.
        """
        wh = self.wh.replace(stock_balances=stock_as_table(self.stock()), storage_locations=self.locations())
        appended = {
            "receipts": self.new_receipts(),
            "receipt_lines": self.new_receipt_lines(),
            "event_log": E.as_log(self.new_events()),
        }
        return write_snapshot(wh, path, ("stock_balances", "storage_locations"), base=base, appended=appended)


# What placing a line needs; enough where only quantities and places matter.
PLACING_COLUMNS = (
    "file_name", "line_no", "site_id", "received_at", "_verdict", "code", "catalog_flag", "product_id_num", "quantity_num",
    "_block",
)

# Lines of a delivery that are handled together; a larger delivery is spread over several tasks.
BLOCK_LINES = 50_000


def narrow_lines(lines: DataFrame, per_file: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Distinct delivery lines with their numbers and flag, beside the columns of ``per_file``.

    Texts would only make a run's shuffles and sorts larger, so no others are kept
    than those in ``carry``. ``per_file`` has one row per file_name. The lines are
    clustered by file_name and ``_block``, in as many tasks as the session has
    shuffle partitions, since merged ones would sort more lines at once.
    """
    block = F.coalesce(F.floor(F.col("line_no") / BLOCK_LINES), F.lit(-1)).alias("_block")
    blocks = lines.select("file_name", block).distinct().join(per_file, "file_name")
    narrow = lines.select(
        "file_name", block, "line_no", "site_id", "received_at", whole_number("product_id").alias("product_id_num"),
        whole_number("quantity").alias("quantity_num"), F.col("requires_refrigeration").alias("flag"), *carry,
    )
    # Freed from repeats and joined by the same blocks of lines, which takes one shuffle and one sort.
    distinct = narrow.repartition(shuffle_partitions(lines.sparkSession), "file_name", "_block").dropDuplicates(["file_name", "_block", "line_no"])
    return distinct.join(blocks, ["file_name", "_block"])


def checked_lines(lines: DataFrame, products: DataFrame, headers: DataFrame | None = None, carry: Sequence[str] = ()) -> DataFrame:
    """Distinct delivery lines with what placing them needs, validated.

    Adds the verdict on the delivery's header (``_verdict``) and its receipt id,
    both from ``headers`` (see ``receive``); without it the verdict is worked out
    and there is no receipt id.
    """
    if headers is None:
        headers = first_suppliers(lines).select("file_name", header_verdict(F.col("supplier")).alias("verdict"))
    ids = [c for c in headers.columns if c == "receipt_id"]
    distinct = narrow_lines(lines, headers.select("file_name", F.col("verdict").alias("_verdict"), *ids), carry)
    known = [c for c in products.columns if c == "known_before"]
    return validate_lines(distinct, products.select("product_id", "requires_refrigeration", *known)).select(
        *PLACING_COLUMNS, "reason", *ids, *known, *carry
    )


def place_lines(checked: DataFrame, wh: Warehouse, prefer_same: bool = True, before: Warehouse | None = None) -> DataFrame:
    """Put away checked lines in run order; adds status and location.

    Valid lines of rejected deliveries are REJECTED and use no space; other
    lines are PROCESSED with a location, or SKIPPED. For ``before`` see ``receive``.
    """
    work = checked.withColumn("_verdict", F.col("_verdict") == RECEIVED).withColumnRenamed("_verdict", "_accepted")
    placed = allocate_lines(work, wh.storage_locations, wh.stock_balances, prefer_same, take_part="_accepted",
                            before=None if before is None else before.storage_locations)
    act = F.col("_act")
    status = F.when(F.col("code") != 0, SKIPPED).when(act == ACT_PLACE, PROCESSED).otherwise(REJECTED)
    if before is not None:
        did = F.col("_before")
        missed = (did == ACT_PLACE) & F.col("location_id_before").isNull()
        code = F.when(did < ACT_PASS, 1).when(missed, 2).otherwise(0).cast("int")
        placed = placed.withColumn("code_before", code).drop("tier_before", "_before")
    return placed.withColumn("status", status)


def receive(lines: DataFrame, wh: Warehouse, as_of: dt.datetime = DEFAULT_AS_OF, prefer_same: bool = True,
            materialize=None, carry: Sequence[str] = (), before: Warehouse | None = None,
            received: DataFrame | None = None) -> InboundRun:
    """The main inbound run over raw delivery lines.

    ``materialize`` (a function DataFrame -> DataFrame, e.g. write and read
    back) is applied to the receipt headers and to the fold output, which feed
    several tables. ``carry`` names further columns of the lines to keep in the outcomes.

    ``before`` is the warehouse before an update added products and locations and
    raised capacities. The same pass then places the lines there too, and the outcomes
    have their ``code_before`` and ``location_id_before``.

    Deliveries whose file_name is in ``received`` are left out.
    """
    heads = lines.groupBy("file_name").agg(
        F.first("site_id").alias("site_id"), F.min("received_at").alias("received_at"), first_supplier().alias("supplier")
    )
    if received is not None:
        heads = heads.join(received, "file_name", "left_anti")  # their lines find no header then
    headers = number_receipts(heads.withColumn("verdict", header_verdict(F.col("supplier"))), wh.receipts)
    if materialize is not None:
        headers = materialize(headers, "headers")
    products = wh.products
    if before is not None:
        old = before.products.select("product_id").distinct().withColumn("known_before", F.lit(True))
        products = products.join(old, "product_id", "left").fillna(False, ["known_before"])
    # Other sites' locations and stock would go through the putaway for nothing.
    near = wh.storage_locations.join(lines.select("site_id").distinct(), "site_id", "left_semi")
    outcomes = place_lines(checked_lines(lines, products, headers, carry), wh.replace(storage_locations=near), prefer_same, before)
    if materialize is not None:
        outcomes = materialize(outcomes, "outcomes")
    return InboundRun(lines=lines, outcomes=outcomes, headers=headers, wh=wh, as_of=as_of)


OUTCOME_COLUMNS = ("file_name", "line_no", "site_id", "code", "status", "location_id", "receipt_id")


def outcome_table(run: InboundRun) -> DataFrame:
    return run.outcomes.select(*OUTCOME_COLUMNS)


# ---------------------------------------------------------------------------
# Legacy inbound variants.


def _line_work(lines: DataFrame, products: DataFrame, flag: str, carry: Sequence[str] = ()) -> DataFrame:
    """Lines with their supplier and catalogue entry, to be placed on the column ``flag``."""
    staged = with_catalogue(narrow_lines(lines, first_suppliers(lines), carry), products.select("product_id", "requires_refrigeration"))
    return staged.withColumnsRenamed({flag: "_flag", "product_id_num": "_product", "quantity_num": "_qty"})


def _placed_lines(placed: DataFrame) -> DataFrame:
    return placed.withColumnsRenamed({"_product": "product_id_num", "_qty": "quantity_num"})


def receive_single_lines(lines: DataFrame, wh: Warehouse, prefer_same: bool = True) -> DataFrame:
    """Each placed line is its own receipt, placed on the line's own flag.

    There is no existence check first: a line whose product is unknown is
    still placed on its flag, but only as a probe -- REJECTED with the
    location it would take, using no space -- or SKIPPED (code 2) when
    nothing fits. Code 1 is for a quantity that is not a whole number above
    0, a flag that is not exactly Y or N, or (for a known product) a flag
    that differs from the catalogue.
    """
    staged = _line_work(lines, wh.products, "flag")
    flag = F.col("_flag")
    bad = (
        F.col("_qty").isNull()
        | (F.col("_qty") <= 0)
        | flag.isNull()
        | ~flag.isin(*FLAGS)
        | (F.col("known_product") & (flag != F.col("catalog_flag")))
    )
    act = F.when(bad, ACT_PASS).when(F.col("known_product"), ACT_PLACE).otherwise(ACT_PROBE)
    work = staged.withColumn("_act", act).drop("known_product", "catalog_flag")
    placed = allocate(work, wh.storage_locations, wh.stock_balances, LINE_ORDER, prefer_same)
    code = F.when(F.col("_act") == ACT_PASS, 1).when(F.col("location_id").isNull(), 2).otherwise(0).cast("int")
    status = (
        F.when(F.col("_act") == ACT_PASS, SKIPPED)
        .when(F.col("location_id").isNull(), SKIPPED)
        .when(F.col("_act") == ACT_PROBE, REJECTED)
        .otherwise(PROCESSED)
    )
    return _placed_lines(placed.withColumn("code", code).withColumn("status", status))


def receive_direct(lines: DataFrame, wh: Warehouse, prefer_same: bool = True, carry: Sequence[str] = ()) -> DataFrame:
    """Each line is one receipt, placed on the catalogue flag (the line's is ignored).

    REJECTED for an unknown product or a quantity that is not a whole number
    above 0 (nothing stored); otherwise PROCESSED with its location, or
    FAILED when no location fits. ``carry`` names further columns of the lines to keep.
    """
    staged = _line_work(lines, wh.products, "catalog_flag", carry)
    ok = F.col("known_product") & F.col("_qty").isNotNull() & (F.col("_qty") > 0)
    work = staged.withColumn("_act", F.when(ok, ACT_PLACE).otherwise(ACT_PASS)).drop("known_product", "flag")
    placed = allocate(work, wh.storage_locations, wh.stock_balances, LINE_ORDER, prefer_same)
    status = (
        F.when(F.col("_act") == ACT_PASS, REJECTED).when(F.col("location_id").isNull(), FAILED).otherwise(PROCESSED)
    )
    return _placed_lines(placed.withColumn("status", status))


def line_receipts(outcomes: DataFrame, wh: Warehouse, as_of: dt.datetime,
                  statuses: tuple[str, ...]) -> tuple[DataFrame, DataFrame, DataFrame]:
    """One receipt (header and line) per outcome row whose status is listed.

    Returns (headers, lines, events). Each receipt logs a start event, a
    PRODUCT_STORED event when its line was placed, and a closing event:
    RECEIPT_PROCESSED, or RECEIPT_FAILED for a line that fit nowhere.
    """
    kept = outcomes.filter(F.col("status").isin(*statuses)).select(
        *LINE_ORDER, "site_id", "supplier", "status", "location_id", "product_id_num", "quantity_num"
    )
    first, first_line = next_id(wh.receipts, "receipt_id"), next_id(wh.receipt_lines, "receipt_line_id")
    numbered = dense_ids(kept, LINE_ORDER, "receipt_id", start=first).drop("received_at", "file_name", "line_no")
    headers = numbered.select(
        "receipt_id",
        "site_id",
        F.col("supplier").alias("supplier_name"),
        F.lit(as_of).cast("timestamp_ntz").alias("receipt_date"),
        "status",
    )
    lines = numbered.select(
        (F.col("receipt_id") - first + first_line).alias("receipt_line_id"),
        "receipt_id",
        "site_id",
        F.col("product_id_num").alias("product_id"),
        F.col("quantity_num").alias("quantity"),
    )
    return headers, lines, _line_receipt_events(numbered, wh, as_of, first)


# Receipts whose events are numbered together.
EVENT_BLOCK = 100_000


def _line_receipt_events(numbered: DataFrame, wh: Warehouse, as_of: dt.datetime, first: int) -> DataFrame:
    """The log rows of one-line receipts, whose ids follow ``first`` without gaps.

    A receipt has three events, or two if its line was not placed. So an event's id
    follows from the receipt's id and the number of earlier lines that were not
    placed, which is counted in blocks of receipts.
    """
    place = F.col("receipt_id") - first - 1
    missed = F.col("location_id").isNull().cast("long")
    rows = numbered.select(
        "receipt_id", "site_id", "status", "location_id", "product_id_num", "quantity_num",
        F.floor(place / EVENT_BLOCK).alias("_block"), missed.alias("_missed"),
    )
    blocks = rows.groupBy("_block").agg(F.sum("_missed").alias("_n"))
    before = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_earlier"))
    upto = Window.partitionBy("_block").orderBy("receipt_id").rowsBetween(Window.unboundedPreceding, -1)
    missed_before = F.col("_earlier") + F.coalesce(F.sum("_missed").over(upto), F.lit(0))
    start = next_id(wh.event_log, "event_id")
    names = E.product_names(wh.products).withColumnRenamed("product_id", "product_id_num")
    rows = rows.join(F.broadcast(blocks), "_block").withColumn("_before", start + 3 * place - missed_before)
    ref, placed = F.col("receipt_id").cast("string"), F.col("location_id").isNotNull()

    def event(number: F.Column, kind: F.Column, *message: F.Column) -> F.Column:
        text = F.substring(F.concat_ws("", *message), 1, E.MESSAGE_MAX)
        return F.struct((F.col("_before") + number).alias("event_id"), kind.alias("event_type"), text.alias("message"))

    closing = F.when(F.col("status") == FAILED, E.RECEIPT_FAILED).otherwise(E.RECEIPT_PROCESSED)
    events = F.array(
        event(F.lit(1), F.lit(E.PROCESS_START), F.lit("start receipt "), ref),
        F.when(placed, event(F.lit(2), F.lit(E.PRODUCT_STORED), F.lit("stored "), F.col("quantity_num").cast("string"), F.lit(" of "),
                             F.col("product_name"), F.lit(" at location "), F.col("location_id").cast("string"))),
        event(F.when(placed, 3).otherwise(2), closing, F.lit("receipt "), ref, F.lit(" "), ascii_lower("status")),
    )
    return E.as_log(
        rows.join(names, "product_id_num", "left")
        .select("site_id", F.col("receipt_id").alias("reference_id"), F.inline(F.array_compact(events)))
        .withColumns({"reference_type": F.lit("RECEIPT"), "event_time": F.lit(as_of).cast("timestamp_ntz")})
    )


def _placements_of(outcomes: DataFrame) -> DataFrame:
    return outcomes.filter(F.col("status") == PROCESSED).select(
        "site_id",
        F.col("product_id_num").alias("product_id"),
        "location_id",
        F.col("quantity_num").alias("quantity"),
        run_key().alias("run_key"),
    )


def stock_after(outcomes: DataFrame, wh: Warehouse) -> DataFrame:
    """Stock balances with the PROCESSED lines of ``outcomes`` added."""
    return stock_as_table(upsert_inventory(wh.stock_balances, _placements_of(outcomes)))


def locations_after(outcomes: DataFrame, wh: Warehouse) -> DataFrame:
    """Locations charged with the PROCESSED lines of ``outcomes``."""
    return apply_used_capacity(wh.storage_locations, _placements_of(outcomes))


# What senders expected of their lines.
EXPECTED_COLUMNS = ("test_id", "expected_cpp_exit", "expected_db_status")


def compare_outcomes(outcomes: DataFrame, keep_site: bool = False) -> DataFrame:
    """PASS when both the code and the status equal what the sender expected."""
    expected_code = F.col("expected_cpp_exit")
    expected_status = F.col("expected_db_status")
    passed = F.coalesce((F.col("code") == expected_code) & (F.col("status") == expected_status), F.lit(False))
    cols = [
        "file_name",
        "line_no",
        "test_id",
        "code",
        "status",
        expected_code.alias("expected_code"),
        expected_status.alias("expected_status"),
        F.when(passed, "PASS").otherwise("FAIL").alias("result"),
    ]
    if keep_site:
        cols.append("site_id")
    return outcomes.select(*cols)


def outcome_summary(compared: DataFrame) -> DataFrame:
    """Total, passed and failed lines per delivery file."""
    return compared.groupBy("file_name").agg(
        F.first("site_id").alias("site_id"),
        F.count("*").alias("total"),
        F.count_if(F.col("result") == "PASS").alias("passed"),
        F.count_if(F.col("result") == "FAIL").alias("failed"),
    )


# ---------------------------------------------------------------------------
# Processing stored receipts.

PLACED_SCHEMA = long_columns(
    "receipt_line_id", "receipt_id", "site_id", "product_id", "quantity", "location_id"
).add("receipt_status", "string")


def _receipt_walker(prefer_same: bool):
    """Fold over one partition of site groups, one receipt at a time.

    A receipt's lines run in id order. A line of an unknown product or with
    a quantity not above 0 makes the receipt ERROR and undoes its
    placements; the first line that fits nowhere makes it FAILED and stops
    it, keeping earlier placements. Lines are given on as they are placed. A
    receipt's end adds a row with its status and, if it failed, the line that
    did not fit; elsewhere ``receipt_status`` is null.
    """
    names = ["_kind", "site_id", "_loc", "_free", "_lflag", "_flag", "_product", "_qty", "receipt_id",
             "receipt_line_id", "_bad"]
    types = to_arrow_schema(PLACED_SCHEMA).types

    def walk(batches):
        bins, site = Bins(), None
        receipt, status, stopped = None, PROCESSED, None
        placed: dict[tuple[int, int], list] = {}  # what an error would undo, per location and product
        out: list[tuple] = []

        def close():
            if receipt is not None:
                line, product, quantity = stopped or (None, None, None)
                out.append((line, receipt, site, product, quantity, None, status))

        def batch_of(rows):
            arrays = [pa.array(column, t) for column, t in zip(zip(*rows), types, strict=True)]
            return pa.RecordBatch.from_arrays(arrays, names=PLACED_SCHEMA.names)

        for batch in batches:
            for kind, at, loc, free, lflag, flag, product, qty, rid, lid, bad in zip(*columns(batch, names)):
                if at != site:
                    close()
                    receipt, bins, site = None, Bins(), at
                if kind == KIND_LOCATION:
                    bins.add_location(loc, lflag, free)
                    continue
                if kind == KIND_HOLDING:
                    bins.hold(loc, product)
                    continue
                if rid != receipt:
                    close()
                    receipt, status, stopped, placed = rid, PROCESSED, None, {}
                where = None
                if status == PROCESSED and bad:
                    status = ERROR
                    for (u_loc, u_product), (u_qty, held) in placed.items():
                        bins.unplace(u_loc, u_product, u_qty, held)
                elif status == PROCESSED:
                    choice = bins.choose(flag, product, qty, prefer_same)
                    if choice is None:
                        status, stopped = FAILED, (lid, product, qty)
                    else:
                        where = choice[0]
                        held = bins.place(where, product, qty)
                        placed.setdefault((where, product), [0, held])[0] += qty
                out.append((lid, rid, at, product, qty, where, None))
            if out:
                yield batch_of(out)
                out.clear()
        close()
        if out:
            yield batch_of(out)

    return walk


def place_receipts(heads: DataFrame, lines: DataFrame, wh: Warehouse, prefer_same: bool = True) -> DataFrame:
    """Put away the given lines of the receipts ``heads``, receipt by receipt.

    Runs per site in receipt_id order, then receipt_line_id order, on the
    product's catalogue flag. The fold is keyed by site alone, because a
    failing line stops the rest of its receipt whatever their storage type.
    The result feeds ``receipt_results`` and ``receipt_changes`` and should be
    written first.
    """
    catalogue = wh.products.select(F.col("product_id").alias("_p"), F.col("requires_refrigeration").alias("_cflag"))
    work = (
        lines.drop("site_id")
        .join(heads.select("receipt_id", "site_id"), "receipt_id")
        .join(catalogue, F.col("product_id") == F.col("_p"), "left")
        .select(
            "site_id",
            "receipt_id",
            "receipt_line_id",
            F.col("product_id").alias("_product"),
            F.col("quantity").alias("_qty"),
            F.col("_cflag").alias("_flag"),
            (F.col("_p").isNull() | (F.col("quantity") <= 0)).alias("_bad"),
            F.lit(KIND_WORK).alias("_kind"),
        )
    )
    stream = work.unionByName(state_rows(wh.storage_locations, wh.stock_balances), allowMissingColumns=True)
    return run_fold(stream, ["site_id"], ["_kind", "receipt_id", "receipt_line_id"], _receipt_walker(prefer_same), PLACED_SCHEMA)


def waiting_receipts(receipts: DataFrame, receipt_ids: list[int] | None = None) -> DataFrame:
    """Receipts whose status is exactly RECEIVED, all of them or those with the given ids."""
    waiting = receipts.filter(F.col("status") == RECEIVED)
    return waiting if receipt_ids is None else waiting.filter(F.col("receipt_id").isin(receipt_ids))


def receipts_with(receipts: DataFrame, receipt_lines: DataFrame, goods: DataFrame) -> DataFrame:
    """Waiting receipts that hold units of the given goods (site_id and product_id)."""
    waiting = waiting_receipts(receipts)
    lines = receipt_lines.filter(F.col("quantity") > 0).drop("site_id").join(waiting.select("receipt_id", "site_id"), "receipt_id")
    return waiting.join(lines.join(goods, ["site_id", "product_id"], "left_semi"), "receipt_id", "left_semi")


def _with_stored(lines: DataFrame, event_log: DataFrame) -> DataFrame:
    """Receipt lines with ``_is_stored``, as the log tells it for half-done receipts.

    A receipt stores its lines in id order, so its first lines are stored: as
    many as there are different PRODUCT_STORED events for it in the log.
    """
    stored = (
        event_log.filter((F.col("event_type") == E.PRODUCT_STORED) & (F.col("reference_type") == "RECEIPT"))
        .groupBy(F.col("reference_id").alias("receipt_id"))
        .agg(F.countDistinct("event_id").alias("_stored"))
    )
    place = F.row_number().over(Window.partitionBy("receipt_id").orderBy("receipt_line_id"))
    known = lines.withColumn("_place", place).join(stored, "receipt_id", "left")
    return known.withColumn("_is_stored", F.col("_place") <= F.coalesce("_stored", F.lit(0)))


def unstored_lines(heads: DataFrame, receipt_lines: DataFrame, event_log: DataFrame) -> DataFrame:
    """Lines of half-done receipts that were not put away yet."""
    lines = receipt_lines.join(heads.select("receipt_id"), "receipt_id", "left_semi")
    return _with_stored(lines, event_log).filter(~F.col("_is_stored")).select(*receipt_lines.columns)


def stored_lots(receipts: DataFrame, receipt_lines: DataFrame, event_log: DataFrame) -> DataFrame:
    """Receipt lines that were put away, with the site and date of their receipt.

    All lines of PROCESSED receipts, and those that FAILED receipts stored before
    they failed.
    """
    heads = receipts.select("receipt_id", "site_id", "receipt_date", "status", "supplier_name")
    lines = receipt_lines.drop("site_id")
    whole = lines.join(heads.filter(F.col("status") == PROCESSED), "receipt_id")
    half = _with_stored(lines.join(heads.filter(F.col("status") == FAILED), "receipt_id"), event_log).filter("_is_stored")
    return whole.unionByName(half.select(*whole.columns)).filter(F.col("quantity") > 0)


def receipt_results(placed: DataFrame) -> DataFrame:
    """One row per line with its location and its receipt's outcome.

    The location is null when the line was not placed, or undone with its
    receipt. The outcome is PROCESSED, FAILED or ERROR.
    """
    ends = placed.filter(F.col("receipt_status").isNotNull()).select("receipt_id", "receipt_status")
    lines = placed.filter(F.col("receipt_status").isNull()).drop("receipt_status")
    location = F.when(F.col("receipt_status") != ERROR, F.col("location_id"))
    return lines.join(ends, "receipt_id").withColumn("location_id", location)


def receipt_outcomes(heads: DataFrame, placed: DataFrame) -> DataFrame:
    """One row per processed receipt: its outcome and the line that stopped it.

    A receipt without lines to place is PROCESSED.
    """
    ends = placed.filter(F.col("receipt_status").isNotNull()).select(
        "receipt_id", F.col("receipt_status").alias("outcome"), F.col("receipt_line_id").alias("stopped_at"), "product_id"
    )
    return heads.select("receipt_id", "site_id").join(ends, "receipt_id", "left").fillna(PROCESSED, ["outcome"])


def receipts_after(receipts: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Receipt headers with the status their outcome gives; an error is stored as FAILED."""
    new = F.when(F.col("outcome") == ERROR, FAILED).otherwise(F.col("outcome"))
    return (
        receipts.join(outcomes.select("receipt_id", "outcome"), "receipt_id", "left")
        .withColumn("status", F.coalesce(new, F.col("status")))
        .select(*receipts.columns)
    )


def processing_events(outcomes: DataFrame, lines: DataFrame, wh: Warehouse) -> DataFrame:
    """The events of processed receipts, numbered after the log's largest id.

    Per receipt, in id order: start, one PRODUCT_STORED per placed line, then
    processed or failed. A receipt that ends in an error is undone together
    with its events and gives only RECEIPT_ERROR. ``lines`` comes from
    ``receipt_results``.
    """
    names = wh.products.select("product_id", "product_name")
    ref, outcome = F.col("receipt_id"), F.col("outcome")
    none = F.lit(None).cast("long")

    def event(rows: DataFrame, phase: int, kind, line, location, *message) -> DataFrame:
        return rows.select(
            "site_id", kind.alias("event_type"), F.lit("RECEIPT").alias("reference_type"), ref.alias("reference_id"),
            line.alias("receipt_line_id"), location.alias("location_id"),
            F.substring(F.concat_ws("", *message), 1, E.MESSAGE_MAX).alias("message"), F.lit(phase).alias("phase"),
        )

    ended = outcomes.join(names, "product_id", "left")
    start = event(outcomes.filter(outcome != ERROR), 0, F.lit(E.PROCESS_START), none, none, F.lit("start receipt "), ref)
    stored = event(
        lines.filter(F.col("location_id").isNotNull()).join(names, "product_id", "left"),
        1, F.lit(E.PRODUCT_STORED), F.col("receipt_line_id"), F.col("location_id"),
        F.lit("stored "), F.col("quantity"), F.lit(" of "), F.col("product_name"), F.lit(" at location "), F.col("location_id"),
    )
    kind = (
        F.when(outcome == PROCESSED, E.RECEIPT_PROCESSED).when(outcome == FAILED, E.RECEIPT_FAILED).otherwise(E.RECEIPT_ERROR)
    )
    why = (
        F.when(outcome == FAILED, F.concat(F.lit(" failed: no location for "), F.coalesce("product_name", F.lit("a product"))))
        .when(outcome == ERROR, " error: a line has an unknown product or a quantity not above 0")
        .otherwise(" processed")
    )
    end = event(ended, 2, kind, F.col("stopped_at"), none, F.lit("receipt "), ref, why)
    numbered = dense_ids(
        start.unionByName(stored).unionByName(end),
        ["reference_id", "phase", "receipt_line_id"],
        "event_id",
        start=next_id(wh.event_log, "event_id"),
    )
    return numbered.drop("phase")
