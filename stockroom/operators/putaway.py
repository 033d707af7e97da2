"""Putaway: choosing a storage location for each delivered line.

The placement rule: a location is a candidate for a line when its
refrigeration flag equals the product's exactly and its free space
(capacity - used_capacity) is at least the line's quantity; a line is never
split. Among candidates the smallest (tier, free, location_id) wins, where
tier is 0 for a location that already holds the product (when the
same-product preference is on) and 1 otherwise.

Two ways to apply it:

* dry runs (``best_fit_location``, ``find_putaway_location``) judge every
  line alone against the current state. One sorted pass finds the winner for
  each distinct quantity of a site and storage type, and lines get it by join.
* ``allocate`` is the real run: lines are placed one after another and
  each placement changes the free space and holdings later lines see. It is
  a fold (see ``stockroom.operators.fold``) keyed by site and storage type,
  which split the work exactly, since cold and dry goods never compete for
  the same location.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from stockroom.functions import pipe_join_sorted
from stockroom.operators.fold import KIND_HOLDING, KIND_LOCATION, KIND_WORK, columns, output_batch, run_fold
from stockroom.operators.validation import REASONS

# What the fold does with a work row.
ACT_PASS = 0  # carry the row through untouched, as with any number below
ACT_PLACE = 1  # place it: free space drops and the location holds the product
ACT_PROBE = 2  # find where it would go, but change nothing

# Locations that hold a product before they are kept sorted for it as well.
MANY_HOLDERS = 500


class Ranking:
    """Locations sorted by (free, location_id), in short blocks.

    A change moves the entries of one block only, so its cost hardly grows with
    the number of locations.
    """

    __slots__ = ("blocks", "lasts")
    BLOCK = 500

    def __init__(self, entries: Iterable[tuple[int, int]] = ()) -> None:
        ranked = sorted(entries)
        self.blocks = [ranked[i : i + self.BLOCK] for i in range(0, len(ranked), self.BLOCK)]
        self.lasts = [block[-1] for block in self.blocks]

    def add(self, entry: tuple[int, int]) -> None:
        if not self.blocks:
            self.blocks, self.lasts = [[entry]], [entry]
            return
        i = min(bisect_left(self.lasts, entry), len(self.blocks) - 1)
        block = self.blocks[i]
        insort(block, entry)
        if len(block) > 2 * self.BLOCK:
            self.blocks[i : i + 1] = block[: self.BLOCK], block[self.BLOCK :]
            self.lasts.insert(i, block[self.BLOCK - 1])
            i += 1
        self.lasts[i] = self.blocks[i][-1]

    def remove(self, entry: tuple[int, int]) -> None:
        i = bisect_left(self.lasts, entry)
        block = self.blocks[i]
        del block[bisect_left(block, entry)]
        if block:
            self.lasts[i] = block[-1]
        else:
            del self.blocks[i], self.lasts[i]

    def tightest(self, qty: int) -> int | None:
        """The location with the least free space that holds ``qty``."""
        i = bisect_left(self.lasts, (qty,))
        if i == len(self.lasts):
            return None
        block = self.blocks[i]
        return block[bisect_left(block, (qty,))][1]


class Bins:
    """Free space and holdings of the locations of one fold group.

    Locations are kept per flag sorted by (free, location_id), so the best fit
    for a quantity is found by bisection. For the same-product tier, the
    few locations that hold an ordinary product are looked through; those of a
    common product have a sorted list of their own, so that a big site does not
    search thousands of them for every line.
    """

    __slots__ = ("free", "flag", "ranked", "holders", "sorted_holders", "common")

    def __init__(self) -> None:
        self.free: dict[int, int] = {}
        self.flag: dict[int, str] = {}
        self.ranked: dict[str, Ranking] = {}
        self.holders: dict[tuple[str, int], set[int]] = {}
        self.sorted_holders: dict[tuple[str, int], Ranking] = {}
        self.common: dict[int, set[tuple[str, int]]] = {}  # per location, its goods with sorted holders

    def add_location(self, loc: int, flag: str, free: int) -> None:
        if loc in self.free:
            return
        self.free[loc] = free
        self.flag[loc] = flag
        self.ranked.setdefault(flag, Ranking()).add((free, loc))

    def hold(self, loc: int, product: int) -> bool:
        """Note that a location holds a product; returns whether it did already."""
        if loc not in self.free:
            return False
        goods = self.flag[loc], product
        held = self.holders.setdefault(goods, set())
        if loc in held:
            return True
        held.add(loc)
        if goods in self.sorted_holders:
            self.sorted_holders[goods].add((self.free[loc], loc))
            self.common.setdefault(loc, set()).add(goods)
        elif len(held) > MANY_HOLDERS:
            self.sorted_holders[goods] = Ranking((self.free[i], i) for i in held)
            for i in held:
                self.common.setdefault(i, set()).add(goods)
        return False

    def _same_product(self, goods: tuple[str, int], qty: int) -> int | None:
        if goods in self.sorted_holders:
            return self.sorted_holders[goods].tightest(qty)
        best = None
        for loc in self.holders.get(goods, ()):
            free = self.free[loc]
            if free >= qty and (best is None or (free, loc) < best):
                best = (free, loc)
        return None if best is None else best[1]

    def choose(self, flag: str, product: int, qty: int, prefer_same: bool) -> tuple[int, int] | None:
        """(location_id, tier) of the winning candidate, or None."""
        goods = flag, product
        if prefer_same:
            loc = self._same_product(goods, qty)
            if loc is not None:
                return loc, 0
        loc = self.ranked[flag].tightest(qty) if flag in self.ranked else None
        if loc is None:
            return None
        return loc, (0 if loc in self.holders.get(goods, ()) else 1)

    def _move(self, loc: int, delta: int) -> None:
        old = self.free[loc]
        new = self.free[loc] = old + delta
        for ranked in (self.ranked[self.flag[loc]], *[self.sorted_holders[goods] for goods in self.common.get(loc, ())]):
            ranked.remove((old, loc))
            ranked.add((new, loc))

    def release(self, loc: int, qty: int) -> None:
        """Free space of a location from which goods were taken."""
        self._move(loc, qty)

    def place(self, loc: int, product: int, qty: int) -> bool:
        """Use ``qty`` of the location; returns whether it already held the product."""
        self._move(loc, -qty)
        return self.hold(loc, product)

    def unplace(self, loc: int, product: int, qty: int, was_held: bool) -> None:
        self._move(loc, qty)
        if not was_held:
            goods = self.flag[loc], product
            self.holders[goods].discard(loc)
            if goods in self.sorted_holders:
                self.sorted_holders[goods].remove((self.free[loc], loc))
                self.common[loc].discard(goods)


def state_rows(locations: DataFrame, stock: DataFrame) -> DataFrame:
    """Location and holding rows that open each fold group.

    A location holds every product with a stock row there, at any quantity
    (zero included); stock rows of unknown locations are ignored.
    """
    locs = locations.select(
        "site_id",
        F.col("location_id").alias("_loc"),
        F.col("is_refrigerated").alias("_flag"),
        F.col("is_refrigerated").alias("_lflag"),
        (F.col("capacity") - F.col("used_capacity")).alias("_free"),
        F.lit(KIND_LOCATION).alias("_kind"),
    )
    loc_keys = locs.select("_loc", "site_id", "_flag", "_lflag")
    held = stock.select(F.col("location_id").alias("_loc"), F.col("product_id").alias("_product")).join(
        loc_keys, "_loc"
    ).withColumn("_kind", F.lit(KIND_HOLDING))
    return locs.unionByName(held, allowMissingColumns=True)


def _opening_rows(locations: DataFrame, stock: DataFrame, before: DataFrame | None) -> DataFrame:
    """``state_rows`` in the columns of the work rows, which would carry further ones through the sort for nothing.

    A location has its id in ``_product`` and its free space in ``_qty``; a
    holding has its location in ``_qty``. ``_before`` is the free space in ``before``.
    """
    is_location = F.col("_kind") == KIND_LOCATION
    rows = state_rows(locations, stock)
    old = []
    if before is not None:
        free = (F.col("capacity") - F.col("used_capacity")).alias("_before")
        rows = rows.join(before.select(F.col("location_id").alias("_loc"), free), "_loc", "left")
        old = ["_before"]
    return rows.select(
        "site_id", "_flag", "_kind", F.when(is_location, F.col("_loc")).otherwise(F.col("_product")).alias("_product"),
        F.when(is_location, F.col("_free")).otherwise(F.col("_loc")).alias("_qty"), *old,
    )


# What many lines of a delivery share, and how many line numbers are sorted as one row.
SHARED = ("site_id", "_flag", "received_at", "file_name", "receipt_id", "supplier")
PACK_LINES = 50


def _packed(work: DataFrame) -> DataFrame:
    """Work rows with the neighbouring lines of a delivery in one row, in ``_lines``.

    The putaway of a site sorts all its lines in one task, which then holds what
    lines share once for many of them. ``work`` is clustered by file_name and ``_block``.
    """
    shared = [c for c in work.columns if c in SHARED]
    line = F.struct("line_no", *[c for c in work.columns if c not in (*SHARED, "line_no", "_block")])
    pack = F.floor(F.col("line_no") / PACK_LINES).alias("_pack")
    return work.groupBy(*shared, "_block", pack).agg(F.sort_array(F.collect_list(line)).alias("_lines")).drop("_block")


def _line_batch(batch: pa.RecordBatch) -> dict[str, pa.Array]:
    """Columns of a batch of packed rows with one entry per line; a state row counts as a line."""
    lists = batch.column(batch.schema.get_field_index("_lines"))
    lines = lists.flatten()
    sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy()
    state = sizes == 0
    rows = np.repeat(np.arange(len(sizes)), np.maximum(sizes, 1))
    place = np.cumsum(~state[rows]) - 1
    places = pa.array(place, pa.int64(), mask=state[rows])
    found = {name: batch.column(i).take(pa.array(rows)) for i, name in enumerate(batch.schema.names) if name != "_lines"}
    for field, values in zip(lines.type, lines.flatten()):
        own = values.take(places)
        found[field.name] = pc.coalesce(own, found[field.name]) if field.name in found else own
    return found


def _walker(group_by: Sequence[str], passthrough: Sequence[str], settings: Sequence[bool], suffixes: Sequence[str],
            with_before: bool):
    """The fold over one partition; one set of bins per preference setting.

    With ``with_before``, the first set has its own free space and acts, in ``_before``.
    """
    names = ["_kind", *group_by, "_flag", "_product", "_qty", "_act", *(["_before"] if with_before else [])]
    n_keys = len(group_by)
    n_var = len(settings)

    def walk(batches):
        current = None
        bins = [Bins() for _ in settings]
        for batch in batches:
            if "_lines" in batch.schema.names:
                batch = pa.RecordBatch.from_pydict(_line_batch(batch))
            cols = columns(batch, names)
            kinds = cols[0]
            keys = list(zip(*cols[1 : 1 + n_keys]))
            flag, product, qty, act = cols[1 + n_keys : 5 + n_keys]
            acts, rooms = [act] * n_var, [qty] * n_var
            if with_before:
                acts[0] = rooms[0] = cols[-1]
            keep = []
            out_loc = [[] for _ in settings]
            out_tier = [[] for _ in settings]
            for i, kind in enumerate(kinds):
                if keys[i] != current:
                    bins = [Bins() for _ in settings]
                    current = keys[i]
                if kind == KIND_LOCATION:
                    for b, free in zip(bins, rooms):
                        if not with_before or free[i] is not None:
                            b.add_location(product[i], flag[i], free[i])
                elif kind == KIND_HOLDING:
                    for b in bins:
                        b.hold(qty[i], product[i])
                else:
                    keep.append(i)
                    for v in range(n_var):
                        choice = None
                        a = acts[v][i]
                        if a > ACT_PASS:
                            choice = bins[v].choose(flag[i], product[i], qty[i], settings[v])
                            if choice is not None and a == ACT_PLACE:
                                bins[v].place(choice[0], product[i], qty[i])
                        out_loc[v].append(None if choice is None else choice[0])
                        out_tier[v].append(None if choice is None else choice[1])
            if keep:
                extra = {}
                for v, sfx in enumerate(suffixes):
                    extra["location_id" + sfx] = pa.array(out_loc[v], pa.int64())
                    extra["tier" + sfx] = pa.array(out_tier[v], pa.int32())
                yield output_batch(batch, keep, passthrough, extra)

    return walk


def allocate(
    work: DataFrame,
    locations: DataFrame,
    stock: DataFrame,
    order_by: Sequence[str],
    prefer_same: bool | Sequence[bool] = True,
    by_flag: bool = True,
    before: DataFrame | None = None,
) -> DataFrame:
    """Run the putaway fold over ``work`` rows.

    ``work`` carries ``site_id``, ``_flag`` (the flag a line is placed on),
    ``_product``, ``_qty``, ``_act`` and the ``order_by`` columns, plus any
    columns to carry through. Delivery lines that have their ``_block`` (see
    ``receiving.narrow_lines``) are sorted many to a row. Returns the work rows with ``location_id``
    (null when nothing was chosen) and ``tier``. Given several preference
    settings, runs them side by side in the same pass and suffixes the
    columns ``_0``, ``_1``, ...

    Given ``before``, the locations as they were before an update, runs on them side
    by side too: ``_before`` is what to do with a row there, and the results are
    suffixed ``_before``.
    """
    settings = (prefer_same,) if isinstance(prefer_same, bool) else tuple(prefer_same)
    suffixes = [""] if isinstance(prefer_same, bool) else [f"_{i}" for i in range(len(settings))]
    if before is not None:
        settings, suffixes = (settings[0], *settings), ["_before", *suffixes]
    passthrough = [c for c in work.columns if c != "_block"]
    schema = work.schema
    if "_block" in work.columns:
        work, order_by = _packed(work), ["received_at", "file_name", "_pack"]
    stream = work.withColumn("_kind", F.lit(KIND_WORK)).unionByName(
        _opening_rows(locations, stock, before), allowMissingColumns=True
    )
    group_by = ["site_id", "_flag"] if by_flag else ["site_id"]
    extra = []
    for sfx in suffixes:
        extra += [StructField("location_id" + sfx, LongType(), True), StructField("tier" + sfx, IntegerType(), True)]
    schema = StructType([schema[c] for c in passthrough] + extra)
    walker = _walker(group_by, passthrough, settings, suffixes, before is not None)
    return run_fold(stream, group_by, ["_kind", *order_by], walker, schema)


LINE_ORDER = ("received_at", "file_name", "line_no")


def line_work(validated: DataFrame, take_part: str | None = None) -> DataFrame:
    """Validated lines as fold work rows, placed on their catalogue flag.

    A failing line's reason goes into ``_act``, as a number below 0, so that no
    texts are sorted for it. ``take_part`` names a column that is true for the lines to place.
    """
    joins = F.lit(True) if take_part is None else F.col(take_part)
    fault = F.lit(1)
    if "reason" in validated.columns:
        fault = F.array_position(F.array(*[F.lit(r) for r in REASONS]), F.col("reason"))
    act = F.when(F.col("code") != 0, -fault).when(joins, ACT_PLACE).otherwise(ACT_PASS).cast("int")
    work = validated.withColumn("_act", act)
    if "known_before" in validated.columns:
        work = work.withColumn("_before", F.when(F.col("known_before"), F.col("_act")).otherwise(-1).cast("long"))
    return work.drop("code", "reason", "known_before", *([take_part] if take_part else [])).withColumnsRenamed(WORK_NAMES)


# Line columns and their names as fold work; renamed, since copies would be shuffled and sorted too.
WORK_NAMES = {"catalog_flag": "_flag", "product_id_num": "_product", "quantity_num": "_qty"}


def _as_lines(placed: DataFrame) -> DataFrame:
    return placed.withColumnsRenamed({work: name for name, work in WORK_NAMES.items()})


def _line_code(location: F.Column) -> F.Column:
    return (
        F.when(F.col("_act") < ACT_PASS, F.lit(1))
        .when((F.col("_act") > ACT_PASS) & location.isNull(), F.lit(2))
        .otherwise(F.lit(0))
        .cast("int")
    )


def allocate_lines(validated: DataFrame, locations: DataFrame, stock: DataFrame, prefer_same: bool = True,
                   take_part: str | None = None, before: DataFrame | None = None) -> DataFrame:
    """Place validated delivery lines in run order; adds ``code`` 0/1/2.

    Lines run per site by (received_at, file_name, line_no). Code 1 lines
    (and lines whose ``take_part`` is false) change nothing; a valid line
    with no candidate gets code 2.

    With ``before``, the locations before a master data update, ``location_id_before`` is
    where a line would go without it; ``known_before`` tells which products there were.
    """
    work = line_work(validated, take_part)
    placed = _as_lines(allocate(work, locations, stock, LINE_ORDER, prefer_same, before=before))
    placed = placed.withColumn("code", _line_code(F.col("location_id")))
    if "reason" in validated.columns:
        reason = F.element_at(F.array(*[F.lit(r) for r in REASONS]), -F.col("_act"))
        placed = placed.withColumn("reason", F.when(F.col("_act") < ACT_PASS, reason))
    return placed


def allocate_lines_variants(validated: DataFrame, locations: DataFrame, stock: DataFrame,
                            settings: Sequence[bool]) -> DataFrame:
    """The putaway run under several preference settings in one pass.

    Adds ``location_id_<i>``, ``tier_<i>`` and ``code_<i>`` per setting.
    """
    placed = _as_lines(allocate(line_work(validated), locations, stock, LINE_ORDER, tuple(settings)))
    for i in range(len(settings)):
        placed = placed.withColumn(f"code_{i}", _line_code(F.col(f"location_id_{i}")))
    return placed


def location_state_trace(placements: DataFrame, locations: DataFrame, stock: DataFrame) -> DataFrame:
    """Use, free space and held products of a location after each placement.

    ``placements`` are code 0 lines with file_name, line_no, site_id,
    product_id, location_id, quantity and received_at. The running window is per
    location, and a location takes at most as many placements as it has
    units of capacity.
    """
    held = stock.groupBy("location_id").agg(F.collect_set("product_id").alias("_held"))
    locs = locations.select("location_id", "capacity", "used_capacity")
    upto = Window.partitionBy("location_id").orderBy(*LINE_ORDER).rowsBetween(Window.unboundedPreceding, 0)
    # What a location was like before joins its lines after they are sorted, so that they are not sorted with it.
    traced = (
        placements.select("file_name", "line_no", "site_id", "location_id", F.sum("quantity").over(upto).alias("_placed"),
                          F.collect_set("product_id").over(upto).alias("_new"))
        .join(locs, "location_id")
        .join(held, "location_id", "left")
        .withColumn("used_after", F.col("used_capacity") + F.col("_placed"))
        .withColumn("_ids", F.array_union(F.coalesce(F.col("_held"), F.array().cast("array<bigint>")), F.col("_new")))
    )
    return traced.select(
        "file_name",
        "line_no",
        "site_id",
        "location_id",
        "used_after",
        (F.col("capacity") - F.col("used_after")).alias("free_after"),
        pipe_join_sorted("_ids", empty=None).alias("product_ids"),
    )


# ---------------------------------------------------------------------------
# Dry runs: every request alone against the current state.


def _tightest_fit(asked: DataFrame, rooms: DataFrame, keys: Sequence[str]) -> DataFrame:
    """For each distinct (``keys``, ``_qty``), the location with the least room that fits.

    Locations and quantities are sorted together, most room first. The last
    location seen before a quantity is then the tightest one that holds it
    (smallest id among equals), so nothing is compared pair by pair.
    """
    place = F.struct("_id", "_code")
    sizes = asked.select(*keys, "_qty").where("_qty is not null").distinct()
    rows = rooms.where("_free is not null").select(
        *keys, F.col("_free").alias("_size"), F.lit(False).alias("_ask"), "_id", "_code"
    ).unionByName(
        sizes.select(*keys, F.col("_qty").alias("_size"), F.lit(True).alias("_ask")), allowMissingColumns=True
    )
    so_far = (
        Window.partitionBy(*keys)
        .orderBy(F.desc("_size"), "_ask", F.desc("_id"), F.desc("_code"))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    fits = rows.withColumn("_fit", F.last(F.when(~F.col("_ask"), place), ignorenulls=True).over(so_far))
    return fits.where("_ask").select(*keys, F.col("_size").alias("_qty"), "_fit")


def dry_run(requests: DataFrame, locations: DataFrame, stock: DataFrame | None, prefer_same: bool = True) -> DataFrame:
    """Where each request (site_id, _flag, _product, _qty) would go on its own.

    Adds ``location_id``, ``location_code`` and ``tier`` (0 same product,
    1 best fit); all null when no location fits. The answer is worked out once
    per distinct quantity and joined back by equality.
    """
    rooms = locations.select(
        "site_id",
        F.col("is_refrigerated").alias("_flag"),
        (F.col("capacity") - F.col("used_capacity")).alias("_free"),
        F.col("location_id").alias("_id"),
        F.col("location_code").alias("_code"),
    )
    keys = ["site_id", "_flag"]
    out = requests.join(_tightest_fit(requests, rooms, keys), [*keys, "_qty"], "left")
    fit, tier = F.col("_fit"), F.when(F.col("_fit").isNotNull(), 1)
    if prefer_same and stock is not None:
        held = stock.select(F.col("location_id").alias("_id"), F.col("product_id").alias("_product")).distinct()
        keys = [*keys, "_product"]
        same = _tightest_fit(requests, rooms.join(held, "_id"), keys).withColumnRenamed("_fit", "_same")
        out = out.join(same, [*keys, "_qty"], "left")
        fit, tier = F.coalesce("_same", "_fit"), F.when(F.col("_same").isNotNull(), 0).otherwise(tier)
    return (
        out.withColumn("location_id", fit["_id"])
        .withColumn("location_code", fit["_code"])
        .withColumn("tier", tier)
        .drop("_fit", "_same")
    )


def valid_requests(validated: DataFrame) -> DataFrame:
    """Code 0 lines as placement requests on their catalogue flag."""
    return (
        validated.filter(F.col("code") == 0)
        .withColumn("_flag", F.col("catalog_flag"))
        .withColumn("_product", F.col("product_id_num"))
        .withColumn("_qty", F.col("quantity_num"))
    )
