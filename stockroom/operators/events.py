"""The audit log: building run events, numbering them, and reading the log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions import ascii_upper
from stockroom.operators.ids import dense_ids, dense_ids_within, next_id
from stockroom.operators.marks import with_likely
from stockroom.operators.windows import running_max_before

MESSAGE_MAX = 400

LINE_SKIPPED = "RECEIPT_LINE_SKIPPED"
PROCESS_START = "RECEIPT_PROCESS_START"
PRODUCT_STORED = "PRODUCT_STORED"
RECEIPT_PROCESSED = "RECEIPT_PROCESSED"
RECEIPT_FAILED = "RECEIPT_FAILED"
RECEIPT_ERROR = "RECEIPT_ERROR"
NO_LOCATION = "NO_LOCATION"

# Phase of an event inside one delivery: skips come before the receipt's
# start, then the stored lines, then the closing event.
PHASE_SKIP, PHASE_START, PHASE_STORED, PHASE_END = 0, 1, 2, 3

LOG_COLUMNS = ("event_id", "site_id", "event_time", "event_type", "reference_type", "reference_id", "message")


def _message(*parts: F.Column) -> F.Column:
    """Concatenation where null acts as empty text, cut to the column limit."""
    return F.substring(F.concat_ws("", *parts), 1, MESSAGE_MAX)


def product_names(products: DataFrame) -> DataFrame:
    """One name per product id."""
    return products.groupBy("product_id").agg(F.first("product_name").alias("product_name"))


def _likely_skipped(lines: DataFrame, skipped: DataFrame) -> DataFrame:
    """All lines that are in ``skipped`` by file_name and ``_no``, and few others.

    So the texts of most other lines are dropped where they are read.
    """
    return with_likely(lines, skipped, ["file_name", "_no"], "_likely").filter("_likely").drop("_likely")


def with_skip_messages(skipped: DataFrame, lines: DataFrame) -> DataFrame:
    """Skipped lines (file_name, line_no, code, reason and others) with the message of their event.

    Its texts come from ``lines``, the delivery lines as they came, in which
    lines may be repeated.
    """
    number = F.coalesce("line_no", F.lit(-1)).alias("_no")
    skipped = skipped.select("*", number)
    texts = lines.select(
        "file_name", number, "test_id", "product_id", "quantity", F.substring("description", 1, MESSAGE_MAX).alias("description")
    )
    texts = _likely_skipped(texts, skipped).dropDuplicates(["file_name", "_no"])
    reason = F.when(F.col("code") == 2, F.lit(NO_LOCATION)).otherwise(F.col("reason"))
    message = _message(
        F.lit("line "),
        F.col("test_id"),
        F.lit(" product "),
        F.col("product_id"),
        F.lit(" quantity "),
        F.col("quantity"),
        F.lit(" skipped: "),
        reason,
        F.lit("; "),
        F.col("description"),
    )
    return skipped.join(texts, ["file_name", "_no"]).select(*[c for c in skipped.columns if c != "_no"], message.alias("message"))


def with_stored_messages(stored: DataFrame, products: DataFrame) -> DataFrame:
    """Placed lines with the message of their PRODUCT_STORED event."""
    names = product_names(products).toDF("product_id_num", "catalog_name")
    message = _message(
        F.lit("stored "),
        F.col("quantity_num").cast("string"),
        F.lit(" of "),
        F.col("catalog_name"),
        F.lit(" at location "),
        F.col("location_id").cast("string"),
        F.lit(" (same product: "),
        F.when(F.col("tier") == 0, "Y").otherwise("N"),
        F.lit(")"),
    )
    return stored.join(names, "product_id_num", "left").select(*stored.columns, message.alias("message"))


def _start_message(receipt: F.Column) -> F.Column:
    return _message(F.lit("start receipt "), receipt.cast("string"))


def _end_message(receipt: F.Column) -> F.Column:
    return _message(F.lit("receipt "), receipt.cast("string"), F.lit(" processed"))


def skipped_line_events(outcomes: DataFrame, lines: DataFrame) -> DataFrame:
    """One RECEIPT_LINE_SKIPPED event per line with code 1 or 2; ``lines`` are the delivery lines as they came."""
    skipped = outcomes.filter(F.col("code").isin(1, 2)).select("file_name", "line_no", "site_id", "received_at", "code", "reason")
    return with_skip_messages(skipped, lines).select(
        "file_name",
        "line_no",
        "site_id",
        F.lit(LINE_SKIPPED).alias("event_type"),
        F.lit("CSV_TEST").alias("reference_type"),
        F.lit(0).cast("long").alias("reference_id"),
        "message",
        "received_at",
        F.lit(PHASE_SKIP).alias("phase"),
    )


def receipt_events(outcomes: DataFrame, headers: DataFrame, products: DataFrame) -> DataFrame:
    """Start, one PRODUCT_STORED per placed line, then RECEIPT_PROCESSED.

    ``seq`` numbers a receipt's events 1, 2, ...; placed lines follow in
    line_no order.
    """
    stored = outcomes.filter(F.col("status") == "PROCESSED").select(
        "file_name", "line_no", "site_id", "received_at", "receipt_id", "location_id", "tier", "product_id_num", "quantity_num"
    )
    # Numbered by range partitions rather than a per-file window, so a
    # delivery with very many placed lines does not become one task.
    stored = dense_ids_within(stored, ["file_name"], ["line_no"], "_pos")
    n_stored = stored.groupBy("file_name").agg(F.count("*").alias("_n"))
    receipts = headers.filter(F.col("receipt_id").isNotNull()).join(n_stored, "file_name", "left")
    ref, none = F.col("receipt_id"), F.lit(None).cast("long")

    def event(rows: DataFrame, seq: F.Column, kind: str, phase: int, line: F.Column, location: F.Column, message: F.Column) -> DataFrame:
        return rows.select(
            "file_name",
            seq.cast("int").alias("seq"),
            "site_id",
            F.lit(kind).alias("event_type"),
            ref.alias("reference_id"),
            line.alias("line_no"),
            location.alias("location_id"),
            message.alias("message"),
            "received_at",
            F.lit(phase).alias("phase"),
        )

    last = F.coalesce(F.col("_n"), F.lit(0)) + 2
    start = event(receipts, F.lit(1), PROCESS_START, PHASE_START, none, none, _start_message(ref))
    stored = event(with_stored_messages(stored, products), F.col("_pos") + 1, PRODUCT_STORED, PHASE_STORED,
                   F.col("line_no"), F.col("location_id"), F.col("message"))
    end = event(receipts, last, RECEIPT_PROCESSED, PHASE_END, none, none, _end_message(ref))
    return start.unionByName(stored).unionByName(end).withColumn("reference_type", F.lit("RECEIPT"))


def number_run(outcomes: DataFrame, headers: DataFrame, event_log: DataFrame, receipt_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """The events of a whole inbound run in run order, with the new ids of all they stand for.

    Run order is that of ``number_events``. A stored line also gets its
    ``receipt_line_id`` and, if its location did not hold the product yet, the
    ``inventory_id`` of a new stock row. Events get their messages afterwards
    (see ``run_events``), so that no texts are sorted.
    """
    stored = F.col("status") == "PROCESSED"
    of_lines = outcomes.filter(F.col("code").isin(1, 2) | stored).select(
        "received_at", "file_name", F.when(stored, PHASE_STORED).otherwise(PHASE_SKIP).alias("phase"), "line_no", "site_id",
        "receipt_id", "location_id", "tier", "product_id_num", "quantity_num", "code", "reason",
    )
    of_receipts = headers.filter(F.col("receipt_id").isNotNull()).select(
        "received_at", "file_name", F.explode(F.array(F.lit(PHASE_START), F.lit(PHASE_END))).alias("phase"), "site_id", "receipt_id"
    )
    is_stored = F.col("phase") == PHASE_STORED
    return dense_ids(
        of_lines.unionByName(of_receipts, allowMissingColumns=True),
        ["received_at", "file_name", "phase", F.coalesce("line_no", F.lit(0))], "event_id", start=next_id(event_log, "event_id"),
        keep=[c for c in of_lines.columns if c != "received_at"],
        some={
            "receipt_line_id": (is_stored, next_id(receipt_lines, "receipt_line_id")),
            "inventory_id": (is_stored & (F.col("tier") == 1), next_id(stock, "inventory_id")),
        },
    )


def run_events(numbered: DataFrame, lines: DataFrame, products: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The log rows of a whole inbound run, from ``number_run``; ``lines`` are the delivery lines as they came."""
    phase, ref = F.col("phase"), F.col("receipt_id")

    def logged(rows: DataFrame, kind: F.Column, about: str, reference: F.Column) -> DataFrame:
        time = F.lit(as_of).cast("timestamp_ntz")
        return as_log(rows.withColumns({"event_time": time, "event_type": kind, "reference_type": F.lit(about), "reference_id": reference}))

    skips = with_skip_messages(numbered.filter(phase == PHASE_SKIP).select("event_id", "site_id", "file_name", "line_no", "code", "reason"), lines)
    stores = with_stored_messages(numbered.filter(phase == PHASE_STORED).select(
        "event_id", "site_id", "receipt_id", "location_id", "tier", "product_id_num", "quantity_num"), products)
    started = phase == PHASE_START
    ends = numbered.filter(phase.isin(PHASE_START, PHASE_END)).withColumn(
        "message", F.when(started, _start_message(ref)).otherwise(_end_message(ref))
    )
    return (
        logged(skips, F.lit(LINE_SKIPPED), "CSV_TEST", F.lit(0).cast("long"))
        .unionByName(logged(stores, F.lit(PRODUCT_STORED), "RECEIPT", ref))
        .unionByName(logged(ends, F.when(started, PROCESS_START).otherwise(RECEIPT_PROCESSED), "RECEIPT", ref))
    )


def split_line_events(parts: DataFrame, products: DataFrame) -> DataFrame:
    """One PRODUCT_STORED event per location that took units of a split line."""
    names = products.select("product_id", "product_name")
    message = _message(F.lit("stored "), F.col("units"), F.lit(" of "), F.col("product_name"), F.lit(" at location "),
                       F.col("location_id"), F.lit(" (split line)"))
    return parts.join(names, "product_id", "left").select(
        "site_id", "line_no", "location_id", F.lit(PRODUCT_STORED).alias("event_type"),
        F.lit("RECEIPT").alias("reference_type"), F.col("receipt_id").alias("reference_id"), message.alias("message"),
    )


def number_events(events: DataFrame, event_log: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Give run events ids after the log's largest id, in run order.

    Run order is (received_at, file_name, phase, line_no), so a delivery's
    skips precede its receipt's start event. Returns the columns of the log.
    """
    for name, dtype in (("seq", "int"), ("line_no", "long")):
        if name not in events.columns:
            events = events.withColumn(name, F.lit(None).cast(dtype))
    events = events.withColumn("seq", F.coalesce(F.col("seq"), F.lit(0))).withColumn(
        "_line", F.coalesce(F.col("line_no"), F.lit(0))
    )
    numbered = dense_ids(
        events, ["received_at", "file_name", "phase", "_line", "seq"], "event_id", start=next_id(event_log, "event_id"),
        keep=[c for c in LOG_COLUMNS if c not in ("event_id", "event_time")],
    )
    return numbered.withColumn("event_time", F.lit(as_of).cast("timestamp_ntz"))


def as_log(events: DataFrame) -> DataFrame:
    return events.select(*LOG_COLUMNS)


def append_events(event_log: DataFrame, events: DataFrame, as_of: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """The log with ``events`` appended; also returns the new rows."""
    new = number_events(events, event_log, as_of)
    return event_log.unionByName(as_log(new)), new


# ---------------------------------------------------------------------------
# Reading the log.


def dedupe_event_log(event_log: DataFrame) -> DataFrame:
    """One row per event id with its copy count, and whether it runs late.

    An event is late when its time is earlier than the latest time among
    its site's events with smaller ids. The running maximum is computed
    per range partition of (site, id), so a site with most of the log is
    split across many tasks (see ``stockroom.operators.windows``).
    """
    once = event_log.groupBy("event_id").agg(
        F.first("site_id").alias("site_id"),
        F.first("event_time").alias("event_time"),
        F.first("event_type").alias("event_type"),
        F.first("reference_type").alias("reference_type"),
        F.first("reference_id").alias("reference_id"),
        F.first("message").alias("message"),
        F.count("*").alias("copies"),
    )
    with_prev = running_max_before(once, ["site_id"], "event_id", "event_time", "_latest_before")
    late = F.coalesce(F.col("event_time") < F.col("_latest_before"), F.lit(False))
    return with_prev.select(*LOG_COLUMNS, "copies", late.alias("late"))


def search_events(event_log: DataFrame, term: str | None = None) -> DataFrame:
    """Events matching a term by type or message, newest first, ranked.

    The type must equal the term ignoring case; the message must contain
    it ignoring case, where ``%`` in the term stands for any run of
    characters and ``_`` for any one character.
    """
    once = event_log.dropDuplicates(["event_id"])
    if term is not None:
        pattern = "%" + term.replace("\\", "\\\\").upper() + "%"
        match = (F.upper(F.col("event_type")) == term.upper()) | F.upper(F.col("message")).like(pattern)
        once = once.filter(F.coalesce(match, F.lit(False)))
    ranked = dense_ids(once, [F.col("event_time").desc(), F.col("event_id").desc()], "rank")
    return ranked.select(
        "event_id",
        "rank",
        ascii_upper(F.date_format("event_time", "dd-MMM-yy HH:mm:ss")).alias("shown_time"),
        "event_type",
        "reference_type",
        "reference_id",
        "message",
    )


def high_water_marks(receipts: DataFrame, event_log: DataFrame) -> DataFrame:
    """Per site, the largest receipt id and event id (0 when none)."""
    r = receipts.groupBy("site_id").agg(F.max("receipt_id").alias("max_receipt_id"))
    e = event_log.groupBy("site_id").agg(F.max("event_id").alias("max_event_id"))
    return r.join(e, "site_id", "full").select(
        "site_id",
        F.coalesce(F.col("max_receipt_id"), F.lit(0)).cast("long").alias("max_receipt_id"),
        F.coalesce(F.col("max_event_id"), F.lit(0)).cast("long").alias("max_event_id"),
    )


def event_count(event_log: DataFrame, reference_type: str) -> DataFrame:
    """Distinct events per site for one kind of document."""
    return (
        event_log.filter(F.col("reference_type") == reference_type)
        .groupBy("site_id")
        .agg(F.countDistinct("event_id").alias("n_events"))
    )


def latest_run_events(event_log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per site, the events of the newest receipt's run.

    R is the site's largest receipt id, ``start`` the first event of R and
    ``prev`` the last receipt event before it (0 if none). Returned: the
    site's events after ``prev`` that are line skips or belong to R.
    """
    log = event_log.dropDuplicates(["event_id"])
    # The per-site tables hold one row per site; broadcast at run time, they keep a
    # busy site's events spread over the log's own partitions.
    latest = receipts.groupBy("site_id").agg(F.max("receipt_id").alias("_r"))
    rec = log.filter(F.col("reference_type") == "RECEIPT")
    start = (
        rec.join(latest, "site_id")
        .filter(F.col("reference_id") == F.col("_r"))
        .groupBy("site_id", "_r")
        .agg(F.min("event_id").alias("_start"))
    )
    prev = (
        rec.join(start, "site_id")
        .filter(F.col("event_id") < F.col("_start"))
        .groupBy("site_id")
        .agg(F.max("event_id").alias("_prev"))
    )
    bounds = start.join(prev, "site_id", "left").withColumn("_prev", F.coalesce(F.col("_prev"), F.lit(0)))
    picked = log.join(bounds, "site_id").filter(
        (F.col("event_id") > F.col("_prev"))
        & (
            (F.col("event_type") == LINE_SKIPPED)
            | ((F.col("reference_type") == "RECEIPT") & (F.col("reference_id") == F.col("_r")))
        )
    )
    return picked.select("site_id", "event_id", "event_type", "reference_id", "message")


def changes_since(receipts: DataFrame, receipt_lines: DataFrame, products: DataFrame, mark: int) -> DataFrame:
    """Receipts above a mark with their lines and product names."""
    new = receipts.filter(F.col("receipt_id") > mark)
    lines = receipt_lines.filter(F.col("receipt_id") > mark).select(
        "receipt_id", "receipt_line_id", "product_id", "quantity"
    )
    names = products.select("product_id", "product_name")
    return (
        new.join(lines, "receipt_id", "left")
        .join(names, "product_id", "left")
        .select(
            "receipt_id",
            "receipt_line_id",
            "site_id",
            "supplier_name",
            "status",
            F.date_format("receipt_date", "yyyy-MM-dd HH:mm:ss").alias("receipt_time"),
            "product_id",
            "product_name",
            "quantity",
        )
    )


CLOSING_STATUS = {RECEIPT_PROCESSED: "PROCESSED", RECEIPT_FAILED: "FAILED", RECEIPT_ERROR: "FAILED"}


def receipt_status_repair(receipts: DataFrame, event_log: DataFrame) -> DataFrame:
    """Receipts whose status disagrees with their last closing event.

    Receipts that started but never closed should still be RECEIVED; receipts
    without any event are left out. Repeated events change nothing.
    """
    closing = F.when(F.col("event_type").isin(*CLOSING_STATUS), F.struct("event_id", "event_type"))
    last = (
        event_log.filter((F.col("reference_type") == "RECEIPT") & F.col("reference_id").isNotNull())
        .groupBy(F.col("reference_id").alias("receipt_id"))
        .agg(F.max(closing).alias("_last"))
    )
    status_of = F.create_map(*[F.lit(x) for pair in CLOSING_STATUS.items() for x in pair])
    expected = F.coalesce(status_of[F.col("_last.event_type")], F.lit("RECEIVED"))
    judged = receipts.join(last, "receipt_id").withColumn("expected_status", expected)
    return judged.filter(~F.col("status").eqNullSafe(F.col("expected_status"))).select(
        "receipt_id", "site_id", "status", "expected_status",
        F.col("_last.event_type").alias("closing_event"), F.col("_last.event_id").alias("closing_event_id"),
    )
