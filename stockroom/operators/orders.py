"""Outbound: customer orders against stock, fulfilment, picks and checks.

Fulfilment is a fold per site: orders run in id order, each all or
nothing, and a failed order uses no stock, so a later smaller order can
still complete. Two measures keep the fold small:

* demand is summed per (order, product) in Spark before the fold;
* a product whose whole pending demand in the site fits its stock can never
  fail an order, so only orders touching an over-subscribed product, and
  only their over-subscribed products, enter the fold. Everything else
  completes without it.

Which stock rows the completed demand comes out of is a second, smaller
fold per (site, product): each order takes from the fullest rows first.
"""

from __future__ import annotations

import heapq

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from stockroom.operators.fold import KIND_LOCATION, KIND_WORK, columns, long_columns, run_fold

RECEIVED = "RECEIVED"
COMPLETED, FAILED, ERROR, SKIPPED = "COMPLETED", "FAILED", "ERROR", "SKIPPED"
ORDER_STATUSES = ("RECEIVED", "UNDER_PROCEDURE", "COMPLETED", "FAILED")

MSG_COMPLETED = "Order completed successfully"
MSG_FAILED = "Order failed due to insufficient stock"
MSG_BAD_QUANTITY = "Order error: a line has no quantity or a quantity not above 0"
MSG_UNKNOWN_ORDER = "Order error: there is no order with this id"
MSG_NEGATIVE_STOCK = "Order error: deduction would leave a stock row below 0"

VERDICT_SCHEMA = StructType(
    [
        StructField("order_id", LongType(), True),
        StructField("site_id", LongType(), True),
        StructField("outcome", StringType(), True),
        StructField("error", StringType(), True),
    ]
)


def order_lines_of(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Lines of known orders, with the order's site and status."""
    heads = orders.select("order_id", F.col("site_id").alias("_osite"), F.col("status").alias("_ostatus"))
    return (
        order_lines.join(heads, "order_id")
        .drop("site_id")
        .withColumnRenamed("_osite", "site_id")
        .withColumnRenamed("_ostatus", "order_status")
    )


def stock_totals(stock: DataFrame) -> DataFrame:
    """Per (site, product): summed quantity, row count and smallest row."""
    return stock.groupBy("site_id", "product_id").agg(
        F.sum("quantity").alias("available"),
        F.count("*").alias("n_rows"),
        F.min("quantity").alias("min_row"),
    )


def order_demand(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """What each pending order asks for, per product.

    ``sum_q`` and ``max_q`` are the summed and the largest quantity of the
    product's lines; ``bad`` marks a missing quantity or one not above 0. Every
    later step reads this table instead of the order lines, so a run should
    write it once.
    """
    quantity = F.col("quantity")
    lines = order_lines_of(orders.filter(F.col("status") == RECEIVED), order_lines)
    return lines.groupBy("site_id", "order_id", "product_id").agg(
        F.max(quantity).alias("max_q"),
        F.sum(quantity).alias("sum_q"),
        F.bool_or(quantity.isNull() | (quantity <= 0)).alias("bad"),
    )


def _screen(orders: DataFrame, demand: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Order verdicts that need no fold, and the demand of orders that run.

    SKIPPED: status not exactly RECEIVED. ERROR: a line with a null or
    non-positive quantity. The rest run.
    """
    bad = demand.filter("bad").select("order_id", F.lit(ERROR).alias("_bad")).distinct()
    screened = orders.join(bad, "order_id", "left").select(
        "order_id", "site_id", F.when(F.col("status") != RECEIVED, SKIPPED).otherwise(F.col("_bad")).alias("outcome")
    )
    return screened, demand.join(bad, "order_id", "left_anti").drop("bad")


def _order_walker(mode: str):
    """Fold over one partition of (site) groups, one order at a time.

    ``picked``: state is the available units per product, and a stock row adds
    to it; an order completes when every product's demand fits and then uses it.
    ``every_row``: state per product is (rows, total, smallest row); an
    order fails when a line's quantity exceeds the total, and errors when
    removing its quantities from every row would take one below 0.
    """
    names = ["_kind", "site_id", "order_id", "product_id", "available", "n_rows", "min_row", "max_q", "sum_q"]

    def decide(state, rows):
        if mode == "picked":
            for product, _, need in rows:
                if need > state.get(product, 0):
                    return FAILED, None
            for product, _, need in rows:
                state[product] = state.get(product, 0) - need
            return COMPLETED, None
        for product, max_q, _ in rows:
            if max_q > state.get(product, (0, 0, None))[1]:
                return FAILED, None
        for product, _, need in rows:
            n, total, low = state.get(product, (0, 0, None))
            if n and low - need < 0:
                return ERROR, MSG_NEGATIVE_STOCK
        for product, _, need in rows:
            n, total, low = state.get(product, (0, 0, None))
            if n:
                state[product] = (n, total - n * need, low - need)
        return COMPLETED, None

    def walk(batches):
        state, site = {}, None
        order, rows = None, []
        out = {"order_id": [], "site_id": [], "outcome": [], "error": []}

        def close():
            if order is not None:
                outcome, err = decide(state, rows)
                out["order_id"].append(order[1])
                out["site_id"].append(order[0])
                out["outcome"].append(outcome)
                out["error"].append(err)

        for batch in batches:
            kind, sites, oid, product, avail, n_rows, min_row, max_q, sum_q = columns(batch, names)
            for i in range(len(kind)):
                if sites[i] != site:
                    close()
                    order, rows = None, []
                    state, site = {}, sites[i]
                if kind[i] == KIND_LOCATION:
                    close()  # an order before this stock must not see it
                    order, rows = None, []
                    if mode == "picked":
                        state[product[i]] = state.get(product[i], 0) + avail[i]
                    else:
                        state[product[i]] = (n_rows[i], avail[i], min_row[i])
                    continue
                key = (sites[i], oid[i])
                if key != order:
                    close()
                    order, rows = key, []
                rows.append((product[i], max_q[i], sum_q[i]))
            if out["order_id"]:
                yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                    [("order_id", pa.int64()), ("site_id", pa.int64()), ("outcome", pa.string()), ("error", pa.string())]))
                out = {k: [] for k in out}
        close()
        if out["order_id"]:
            yield pa.RecordBatch.from_pydict(out, schema=pa.schema(
                [("order_id", pa.int64()), ("site_id", pa.int64()), ("outcome", pa.string()), ("error", pa.string())]))

    return walk


def fold_orders(demand: DataFrame, stock: DataFrame, mode: str = "picked", within: tuple[str, ...] = ()) -> DataFrame:
    """Verdicts of orders that run one after another against the given stock.

    ``stock`` has site_id, product_id and ``available`` (for ``every_row`` also
    n_rows and min_row). Orders run per site in the order of the ``within``
    columns, then by id; stock rows come in before the orders of the same
    ``within`` values.
    """
    stream = demand.withColumn("_kind", F.lit(KIND_WORK)).unionByName(
        stock.withColumn("_kind", F.lit(KIND_LOCATION)), allowMissingColumns=True
    )
    for name in ("n_rows", "min_row"):
        if name not in stream.columns:
            stream = stream.withColumn(name, F.lit(None).cast("long"))
    order_by = [*within, "_kind", "order_id", "product_id"]
    return run_fold(stream, ["site_id"], order_by, _order_walker(mode), VERDICT_SCHEMA)


def scarce_products(demand: DataFrame, stock: DataFrame, enough: str = "available") -> DataFrame:
    """Site and product pairs whose stock cannot serve all demand; no other can decide an order."""
    pending = demand.groupBy("site_id", "product_id").agg(F.sum("sum_q").alias("_pending"))
    return (
        pending.join(stock, ["site_id", "product_id"], "left")
        .filter(F.col("_pending") > F.coalesce(enough, F.lit(0)))
        .select("site_id", "product_id")
    )


def order_verdicts(
    orders: DataFrame, order_lines: DataFrame, stock: DataFrame, mode: str = "picked", demand: DataFrame | None = None
) -> DataFrame:
    """One row per customer order: outcome COMPLETED, FAILED, ERROR or SKIPPED.

    ``demand`` is the stored result of ``order_demand``, if there is one.
    """
    if mode not in ("picked", "every_row"):
        raise ValueError(f"unknown fulfilment mode {mode!r}")
    screened, demand = _screen(orders, order_demand(orders, order_lines) if demand is None else demand)
    totals = stock_totals(stock)
    # Stock only falls, so an order that asks for more than there is at the
    # start fails whatever the others do; it must not count as demand.
    asked, enough = ("sum_q", "available") if mode == "picked" else ("max_q", "min_row")
    hopeless = (
        demand.join(totals, ["site_id", "product_id"], "left")
        .filter(F.col(asked) > F.coalesce("available", F.lit(0)))
        .select("order_id", F.lit(FAILED).alias("_hopeless"))
        .distinct()
    )
    demand = demand.join(hopeless, "order_id", "left_anti")
    scarce = scarce_products(demand, totals, enough)
    folded = fold_orders(
        demand.join(scarce, ["site_id", "product_id"], "left_semi"),
        totals.join(scarce, ["site_id", "product_id"], "left_semi"),
        mode,
    )
    return (
        screened.join(hopeless, "order_id", "left")
        .join(folded.select("order_id", F.col("outcome").alias("_f"), "error"), "order_id", "left")
        .select(
            "order_id",
            "site_id",
            F.coalesce("outcome", "_hopeless", "_f", F.lit(COMPLETED)).alias("outcome"),
            F.when(F.col("outcome") == ERROR, F.lit(MSG_BAD_QUANTITY)).otherwise(F.col("error")).alias("error"),
        )
    )


def chosen_verdicts(
    order_ids: DataFrame, orders: DataFrame, order_lines: DataFrame, stock: DataFrame, demand: DataFrame | None = None
) -> DataFrame:
    """Run only the orders named in ``order_ids`` (order_id, and a site_id to report for unknown ids).

    The other orders use no stock. An id without an order gives ERROR. One row
    per id.
    """
    chosen = orders.join(order_ids, "order_id", "left_semi")
    unknown = order_ids.join(orders, "order_id", "left_anti").select(
        "order_id", "site_id", F.lit(ERROR).alias("outcome"), F.lit(MSG_UNKNOWN_ORDER).alias("error")
    )
    return order_verdicts(chosen, order_lines, stock, demand=demand).unionByName(unknown)


def errored_order_ids(event_log: DataFrame) -> DataFrame:
    """Orders that the log names in an ERROR event, with the smallest site of those events."""
    errors = event_log.filter((F.col("event_type") == ERROR) & (F.col("reference_type") == "ORDER"))
    named = errors.filter(F.col("reference_id").isNotNull())
    return named.groupBy(F.col("reference_id").alias("order_id")).agg(F.min("site_id").alias("site_id"))


def completed_demand(verdicts: DataFrame, demand: DataFrame) -> DataFrame:
    """Per completed order and product, the units it takes."""
    done = verdicts.filter(F.col("outcome") == COMPLETED).select("order_id")
    return demand.join(done, "order_id", "left_semi").select("site_id", "product_id", "order_id", F.col("sum_q").alias("need"))


DEDUCTION_SCHEMA = long_columns(
    "order_id", "inventory_id", "site_id", "product_id", "location_id", "taken", "quantity_after"
)


def _deduct_walker():
    """Per (site, product): each order in id order takes from the fullest rows.

    Emits what each order takes from each stock row.
    """
    names = ["_kind", "site_id", "product_id", "order_id", "inventory_id", "location_id", "quantity", "need"]

    def walk(batches):
        key, heap = None, []
        for batch in batches:
            out = []
            for kind, site, product, order, row, loc, quantity, left in zip(*columns(batch, names)):
                if (site, product) != key:
                    key, heap = (site, product), []
                if kind == KIND_LOCATION:
                    if quantity > 0:
                        heapq.heappush(heap, (-quantity, loc, row))
                    continue
                while left > 0 and heap:
                    held, loc, row = heap[0]
                    taken = min(-held, left)
                    left -= taken
                    if held + taken:
                        heapq.heapreplace(heap, (held + taken, loc, row))
                    else:
                        heapq.heappop(heap)
                    out.append((order, row, site, product, loc, taken, -held - taken))
            if out:
                arrays = [pa.array(column, pa.int64()) for column in zip(*out)]
                yield pa.RecordBatch.from_arrays(arrays, names=DEDUCTION_SCHEMA.names)

    return walk


def stock_deductions(stock: DataFrame, needs: DataFrame) -> DataFrame:
    """What each completed order takes from each stock row, in id order.

    The rows with the largest quantity give first (ties by location, then
    inventory id), each down to at least 0. ``needs`` comes from
    ``completed_demand``; only its (site, product) pairs go through the fold.
    """
    keys = needs.select("site_id", "product_id").distinct()
    touched = stock.join(keys, ["site_id", "product_id"], "left_semi")
    stream = needs.withColumn("_kind", F.lit(KIND_WORK)).unionByName(
        touched.withColumn("_kind", F.lit(KIND_LOCATION)), allowMissingColumns=True
    )
    return run_fold(stream, ["site_id", "product_id"], ["_kind", "order_id"], _deduct_walker(), DEDUCTION_SCHEMA)


def deduct_inventory(stock: DataFrame, needs: DataFrame, mode: str = "picked") -> DataFrame:
    """Stock rows after completed demand; rows at zero stay.

    ``picked``: orders take their units as in ``stock_deductions``.
    ``every_row``: every line's quantity is removed from every row of the
    product.
    """
    if mode == "every_row":
        keys, taken = ["site_id", "product_id"], needs.groupBy("site_id", "product_id").agg(F.sum("need").alias("_taken"))
    else:
        keys, taken = ["inventory_id"], stock_deductions(stock, needs).groupBy("inventory_id").agg(F.sum("taken").alias("_taken"))
    return (
        stock.join(taken, keys, "left")
        .withColumn("quantity", F.col("quantity") - F.coalesce(F.col("_taken"), F.lit(0)))
        .select(*stock.columns)
    )


def order_events(verdicts: DataFrame) -> DataFrame:
    """ORDER events for completed and failed orders, ERROR events for errors."""
    logged = verdicts.filter(F.col("outcome").isin(COMPLETED, FAILED, ERROR))
    return logged.select(
        "order_id",
        "site_id",
        F.when(F.col("outcome") == ERROR, "ERROR").otherwise("ORDER").alias("event_type"),
        F.lit("ORDER").alias("reference_type"),
        F.col("order_id").alias("reference_id"),
        F.when(F.col("outcome") == COMPLETED, MSG_COMPLETED)
        .when(F.col("outcome") == FAILED, MSG_FAILED)
        .otherwise(F.col("error"))
        .alias("message"),
    )


def orders_after(orders: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Order headers with COMPLETED or FAILED set on processed orders."""
    return (
        orders.join(verdicts.select("order_id", "outcome"), "order_id", "left")
        .withColumn("status", F.when(F.col("outcome").isin(COMPLETED, FAILED), F.col("outcome")).otherwise(F.col("status")))
        .select(*orders.columns)
    )


# ---------------------------------------------------------------------------
# Checks that judge each order or line alone.


def create_orders(orders: DataFrame, order_lines: DataFrame, products: DataFrame) -> DataFrame:
    """ACCEPTED or REJECTED per order under the order tables' constraints."""

    known = products.select(F.col("product_id").alias("_p")).distinct()
    lines = order_lines.join(orders.select("order_id"), "order_id", "left_semi")
    judged = lines.join(known, F.col("product_id") == F.col("_p"), "left").groupBy("order_id").agg(
        F.count("*").alias("n_lines"),
        F.bool_or(F.col("quantity").isNull() | (F.col("quantity") <= 0) | F.col("_p").isNull()).alias("_bad_line"),
    )
    name = F.col("customer_name")
    bad_head = (
        name.isNull() | (name == "") | (F.length(name) > 100) | ~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))
    )
    return orders.join(judged, "order_id", "left").select(
        "order_id",
        "site_id",
        F.when(bad_head | F.coalesce(F.col("_bad_line"), F.lit(False)), "REJECTED").otherwise("ACCEPTED").alias("verdict"),
        F.coalesce(F.col("n_lines"), F.lit(0)).cast("long").alias("n_lines"),
    )


def has_sufficient_stock(order_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Y when the site's total stock of the product covers the line."""
    totals = stock.groupBy("site_id", "product_id").agg(F.sum("quantity").alias("_avail"))
    avail = F.coalesce(F.col("_avail"), F.lit(0))
    return order_lines.join(totals, ["site_id", "product_id"], "left").select(
        "order_line_id",
        "site_id",
        "product_id",
        avail.alias("available"),
        F.when(F.col("quantity").isNotNull() & (avail >= F.col("quantity")), "Y").otherwise("N").alias("sufficient"),
    )


def order_availability(orders: DataFrame, order_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Needed against available per order and product; each order alone."""
    lines = order_lines_of(orders, order_lines)
    need = lines.groupBy("order_id", "product_id", "site_id").agg(
        F.coalesce(F.sum("quantity"), F.lit(0)).alias("needed")
    )
    totals = stock.groupBy("site_id", "product_id").agg(F.sum("quantity").alias("_avail"))
    judged = need.join(totals, ["site_id", "product_id"], "left").withColumn(
        "available", F.coalesce(F.col("_avail"), F.lit(0))
    ).withColumn("short", F.col("needed") > F.col("available"))
    return judged.withColumn("order_short", F.bool_or("short").over(Window.partitionBy("order_id"))).select(
        "order_id", "product_id", "site_id", "needed", "available", "short", "order_short"
    )


def open_requests(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Order lines with quantity above 0 of orders whose status is RECEIVED."""
    open_orders = orders.filter(F.col("status") == RECEIVED).select("order_id")
    return order_lines.filter(F.col("quantity") > 0).join(open_orders, "order_id", "left_semi")


def _sources(stock: DataFrame) -> DataFrame:
    """Per (site, product): positive stock rows fullest first, with the units before each."""
    positive = stock.filter(F.col("quantity") > 0)
    order = Window.partitionBy("site_id", "product_id").orderBy(
        F.col("quantity").desc(), F.col("location_id"), F.col("inventory_id")
    )
    ranked = positive.withColumn("seq", F.row_number().over(order)).withColumn(
        "before", F.coalesce(F.sum("quantity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    )
    return ranked.groupBy("site_id", "product_id").agg(
        F.array_sort(
            F.collect_list(F.struct("seq", "inventory_id", "location_id", "quantity", "before"))
        ).alias("_src"),
        F.sum("quantity").alias("_total"),
    )


def pick_list(orders: DataFrame, order_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """For each open order line alone, the stock rows to pick, fullest first.

    Each request meets one row per (site, product) holding its sorted
    sources, and keeps only the sources it actually draws from.
    """
    req = open_requests(orders, order_lines)
    joined = req.join(_sources(stock), ["site_id", "product_id"])
    taken = joined.select(
        "order_line_id",
        "site_id",
        "product_id",
        "quantity",
        F.explode(F.filter("_src", lambda s: s["before"] < F.col("quantity"))).alias("s"),
    )
    return taken.select(
        "order_line_id",
        F.col("s.inventory_id").alias("inventory_id"),
        "site_id",
        "product_id",
        F.col("s.location_id").alias("location_id"),
        F.col("s.seq").cast("int").alias("seq"),
        F.least(F.col("s.quantity"), F.col("quantity") - F.col("s.before")).alias("take"),
    )


def pick_shortfall(orders: DataFrame, order_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """For each open order line alone, whether stock fills it and what is missing."""
    req = open_requests(orders, order_lines)
    positive = stock.filter(F.col("quantity") > 0).groupBy("site_id", "product_id").agg(
        F.sum("quantity").alias("_avail")
    )
    avail = F.coalesce(F.col("_avail"), F.lit(0))
    return req.join(positive, ["site_id", "product_id"], "left").select(
        "order_line_id",
        "site_id",
        "product_id",
        F.col("quantity").alias("needed"),
        avail.alias("available"),
        (avail >= F.col("quantity")).alias("can_fill"),
        F.greatest(F.col("quantity") - avail, F.lit(0)).alias("missing"),
    )


def open_demand_vs_stock(orders: DataFrame, order_lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Per site and product, open demand against stock on hand, and the gap."""
    req = open_requests(orders, order_lines)
    demand = req.groupBy("site_id", "product_id").agg(
        F.sum("quantity").alias("open_demand"), F.countDistinct("order_id").alias("n_orders")
    )
    on_hand = stock.groupBy("site_id", "product_id").agg(F.sum("quantity").alias("_on_hand"))
    hand = F.coalesce(F.col("_on_hand"), F.lit(0))
    return demand.join(on_hand, ["site_id", "product_id"], "left").select(
        "site_id",
        "product_id",
        "open_demand",
        "n_orders",
        hand.alias("on_hand"),
        F.greatest(F.col("open_demand") - hand, F.lit(0)).alias("gap"),
    )


def order_status_by_site_month(orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Orders, lines and units per site, month and normalised status."""
    from stockroom.functions import ascii_upper, trim_ws

    per_order = order_lines.groupBy("order_id").agg(
        F.count("*").alias("_n_lines"), F.sum("quantity").alias("_units")
    )
    heads = orders.select(
        "order_id",
        "site_id",
        F.date_format("order_date", "yyyy-MM").alias("month"),
        ascii_upper(trim_ws("status")).alias("status"),
    )
    return (
        heads.join(per_order, "order_id", "left")
        .groupBy("site_id", "month", "status")
        .agg(
            F.count("*").alias("n_orders"),
            F.coalesce(F.sum("_n_lines"), F.lit(0)).cast("long").alias("n_lines"),
            F.coalesce(F.sum("_units"), F.lit(0)).cast("long").alias("units"),
        )
    )
