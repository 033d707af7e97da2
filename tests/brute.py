"""Plain-Python restatements of the order-dependent jobs, for comparison.

Each walks the rows one at a time with dictionaries and full scans, the
slowest and plainest way to state the rules; the Spark jobs must agree
with them exactly on small inputs.
"""

from __future__ import annotations

import re

import pandas as pd

INTEGER = re.compile(r"^[+-]?[0-9]+$")


def table(root: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{root}/{name}.parquet")


def whole(text):
    if text is None or (isinstance(text, float) and pd.isna(text)):
        return None
    t = str(text).strip()
    return int(t) if INTEGER.match(t) else None


def lines_in_order(root: str) -> list[dict]:
    lines = table(root, "delivery_lines").drop_duplicates(["file_name", "line_no"])
    lines = lines.sort_values(["received_at", "file_name", "line_no"])
    return lines.to_dict("records")


def validate(line: dict, catalogue: dict) -> str | None:
    pid, qty, flag = whole(line["product_id"]), whole(line["quantity"]), line["requires_refrigeration"]
    if pid is None or pid not in catalogue:
        return "UNKNOWN_PRODUCT"
    if flag is None or flag == "" or flag != catalogue[pid]:
        return "FLAG_MISMATCH"
    if flag not in ("Y", "N"):
        return "BAD_FLAG"
    if qty is None or qty <= 0:
        return "BAD_QUANTITY"
    return None


class Site:
    """All locations of the warehouse with free space and held products."""

    def __init__(self, root: str):
        locs = table(root, "storage_locations")
        self.site = dict(zip(locs.location_id, locs.site_id))
        self.flag = dict(zip(locs.location_id, locs.is_refrigerated))
        self.free = {r.location_id: r.capacity - r.used_capacity for r in locs.itertuples()}
        self.holds = {loc: set() for loc in self.free}
        stock = table(root, "stock_balances")
        for r in stock.itertuples():
            if r.location_id in self.holds:
                self.holds[r.location_id].add(r.product_id)

    def choose(self, site, flag, product, qty, prefer_same=True):
        best = None
        for loc in self.free:
            if self.site[loc] != site or self.flag[loc] != flag or self.free[loc] < qty:
                continue
            tier = 0 if prefer_same and product in self.holds[loc] else 1
            key = (tier, self.free[loc], loc)
            if best is None or key < best:
                best = key
        return None if best is None else best[2]

    def place(self, loc, product, qty):
        self.free[loc] -= qty
        self.holds[loc].add(product)


def allocate_putaway(root: str, prefer_same: bool = True, rejected_files: set | None = None, state: Site | None = None) -> dict:
    """(file_name, line_no) -> (code, location_id); a given ``state`` is left as the run leaves it."""
    products = table(root, "products")
    catalogue = dict(zip(products.product_id, products.requires_refrigeration))
    state = state or Site(root)
    out = {}
    for line in lines_in_order(root):
        key = (line["file_name"], line["line_no"])
        if validate(line, catalogue) is not None:
            out[key] = (1, None)
            continue
        if rejected_files and line["file_name"] in rejected_files:
            out[key] = (0, None)
            continue
        pid, qty = whole(line["product_id"]), whole(line["quantity"])
        loc = state.choose(line["site_id"], catalogue[pid], pid, qty, prefer_same)
        if loc is None:
            out[key] = (2, None)
        else:
            state.place(loc, pid, qty)
            out[key] = (0, loc)
    return out


def rejected_deliveries(root: str) -> set:
    lines = table(root, "delivery_lines").drop_duplicates(["file_name", "line_no"]).sort_values("line_no")
    out = set()
    for name, group in lines.groupby("file_name"):
        supplier = None
        for s in group.supplier_name:
            if s is not None and not pd.isna(s) and str(s).strip() != "":
                supplier = s
                break
        if supplier is None or len(supplier) > 100:
            out.add(name)
    return out


def split_unplaced(root: str) -> dict:
    """(file_name, line_no, location_id) -> units, for lines that the inbound run could not place."""
    products = table(root, "products")
    catalogue = dict(zip(products.product_id, products.requires_refrigeration))
    state, out = Site(root), {}
    codes = allocate_putaway(root, rejected_files=rejected_deliveries(root), state=state)
    for line in lines_in_order(root):
        key = (line["file_name"], line["line_no"])
        if codes[key][0] != 2:
            continue
        flag, left = catalogue[whole(line["product_id"])], whole(line["quantity"])
        rooms = [x for x in state.free if (state.site[x], state.flag[x]) == (line["site_id"], flag) and state.free[x] > 0]
        if sum(state.free[x] for x in rooms) < left:
            out[*key, None] = 0
            continue
        for room in sorted(rooms, key=lambda x: (-state.free[x], x)):
            units = min(left, state.free[room])
            if units:
                out[*key, room] = units
                state.free[room] -= units
                left -= units
    return out


def refused_rows(root: str, broken: set) -> dict:
    """(table, id) -> reason, loading row by row; ``broken`` holds the rows that break a row constraint."""
    parents = {
        "stock_balances": (("product_id", "products"), ("location_id", "storage_locations")),
        "receipt_lines": (("receipt_id", "receipts"), ("product_id", "products")),
        "order_lines": (("order_id", "customer_orders"), ("product_id", "products")),
    }
    unique = {"storage_locations": ("site_id", "location_code"), "stock_balances": ("product_id", "location_id")}
    loaded, out = {}, {}
    for name in ("products", "storage_locations", "stock_balances", "receipts", "receipt_lines", "customer_orders", "order_lines", "event_log"):
        rows = table(root, name).drop_duplicates()
        row_id = rows.columns[0]
        loaded[name], taken = set(), set()
        for row in rows.sort_values(row_id).to_dict("records"):
            key = tuple(row[c] for c in unique.get(name, (row_id,)))
            if (name, row[row_id]) in broken:
                out[name, row[row_id]] = "ROW"
            elif any(row[column] not in loaded[parent] for column, parent in parents.get(name, ())):
                out[name, row[row_id]] = "PARENT"
            elif key in taken:
                out[name, row[row_id]] = "KEY"
            else:
                loaded[name].add(row[row_id])
                taken.add(key)
    return out


def process_receipts(root: str) -> dict:
    """receipt_line_id -> (receipt_status, location_id)."""
    return run_receipts(root, "RECEIVED")[0]


def stored_counts(root: str) -> dict:
    """receipt_id -> lines that the log says were stored."""
    log = table(root, "event_log")
    stored = log[(log.event_type == "PRODUCT_STORED") & (log.reference_type == "RECEIPT")]
    return stored.groupby("reference_id").event_id.nunique().to_dict()


def run_receipts(root: str, run_status: str, stored: dict | None = None, only: set | None = None) -> tuple[dict, dict, list]:
    """Process receipts of one status, without the first ``stored`` lines of each, or ``only`` some.

    Returns receipt_line_id -> (receipt_status, location_id), receipt_id ->
    (status, line that stopped it), and (site, product, location, quantity) of
    what stays stored.
    """
    products = table(root, "products")
    catalogue = dict(zip(products.product_id, products.requires_refrigeration))
    state = Site(root)
    receipts = table(root, "receipts")
    receipts = receipts[receipts.status == run_status].sort_values("receipt_id")
    if only is not None:
        receipts = receipts[receipts.receipt_id.isin(only)]
    lines = table(root, "receipt_lines").sort_values("receipt_line_id")
    out, outcomes, kept = {}, {}, []
    for rec in receipts.itertuples():
        mine = lines[lines.receipt_id == rec.receipt_id].iloc[(stored or {}).get(rec.receipt_id, 0) :]
        status, placed, rows, stopped = "PROCESSED", [], [], None
        for ln in mine.itertuples():
            loc = None
            if status == "PROCESSED":
                if ln.product_id not in catalogue or ln.quantity <= 0:
                    status = "ERROR"
                    for p_loc, p_prod, p_qty, had in placed:
                        state.free[p_loc] += p_qty
                        if not had:
                            state.holds[p_loc].discard(p_prod)
                    rows, placed = [(r[0], None) for r in rows], []
                else:
                    loc = state.choose(rec.site_id, catalogue[ln.product_id], ln.product_id, ln.quantity)
                    if loc is None:
                        status, stopped = "FAILED", ln.receipt_line_id
                    else:
                        placed.append((loc, ln.product_id, ln.quantity, ln.product_id in state.holds[loc]))
                        state.place(loc, ln.product_id, ln.quantity)
            rows.append((ln.receipt_line_id, loc))
        outcomes[rec.receipt_id] = status, stopped
        kept += [(rec.site_id, product, loc, quantity) for loc, product, quantity, _ in placed]
        for lid, loc in rows:
            out[lid] = (status, loc)
    return out, outcomes, kept


def relocate(root: str) -> dict:
    """inventory_id -> (from, to) of stock at the wrong temperature."""
    products, state, out = table(root, "products"), Site(root), {}
    catalogue = dict(zip(products.product_id, products.requires_refrigeration))
    for r in table(root, "stock_balances").sort_values("inventory_id").itertuples():
        flags = catalogue.get(r.product_id), state.flag.get(r.location_id)
        if r.quantity <= 0 or set(flags) != {"Y", "N"}:
            continue
        to = state.choose(state.site[r.location_id], flags[0], r.product_id, r.quantity)
        if to is not None:
            state.free[r.location_id] += r.quantity
            state.place(to, r.product_id, r.quantity)
        out[r.inventory_id] = r.location_id, to
    return out


def replay_site_days(root: str) -> dict:
    """(site_id, day) -> placed, completed, failed, error, shipped, closing stock."""
    products, state = table(root, "products"), Site(root)
    catalogue = dict(zip(products.product_id, products.requires_refrigeration))
    rejected = rejected_deliveries(root)
    stock = table(root, "stock_balances").groupby(["site_id", "product_id"]).quantity.sum().to_dict()
    closing: dict = {}
    for (site, _), quantity in stock.items():
        closing[site] = closing.get(site, 0) + quantity
    orders = table(root, "customer_orders")
    orders = orders[orders.status == "RECEIVED"].sort_values("order_id")
    lines = dict(list(table(root, "order_lines").groupby("order_id")))
    work: dict = {}
    for line in lines_in_order(root):
        work.setdefault((line["received_at"].date(), line["site_id"]), ([], []))[0].append(line)
    for order in orders.itertuples():
        work.setdefault((order.order_date.date(), order.site_id), ([], []))[1].append(order.order_id)
    out = {}
    for (day, site), (delivered, ordered) in sorted(work.items()):
        placed, shipped, n = 0, 0, {"COMPLETED": 0, "FAILED": 0, "ERROR": 0}
        for line in delivered:
            if validate(line, catalogue) is not None or line["file_name"] in rejected:
                continue
            product, quantity = whole(line["product_id"]), whole(line["quantity"])
            location = state.choose(site, catalogue[product], product, quantity)
            if location is not None:
                state.place(location, product, quantity)
                stock[site, product] = stock.get((site, product), 0) + quantity
                placed += quantity
        for order in ordered:
            mine = lines.get(order)
            if mine is None:
                n["COMPLETED"] += 1
            elif mine.quantity.isna().any() or (mine.quantity <= 0).any():
                n["ERROR"] += 1
            else:
                need = mine.groupby("product_id").quantity.sum().to_dict()
                if any(q > stock.get((site, p), 0) for p, q in need.items()):
                    n["FAILED"] += 1
                    continue
                n["COMPLETED"] += 1
                for p, q in need.items():
                    stock[site, p] -= q
                    shipped += int(q)
        closing[site] = closing.get(site, 0) + placed - shipped
        out[site, day] = (placed, *n.values(), shipped, closing[site])
    return out


def fulfil_orders(root: str, mode: str = "picked", arrived: list | None = None) -> dict:
    """order_id -> outcome; ``arrived`` adds stock as (site, product, location, quantity)."""
    orders = table(root, "customer_orders").sort_values("order_id")
    lines = table(root, "order_lines")
    stock = table(root, "stock_balances")
    rows = {}
    for r in stock.itertuples():
        rows.setdefault((r.site_id, r.product_id), []).append(r.quantity)
    for site, product, _, quantity in arrived or ():
        rows.setdefault((site, product), []).append(quantity)
    out = {}
    for o in orders.itertuples():
        if o.status != "RECEIVED":
            out[o.order_id] = "SKIPPED"
            continue
        mine = lines[lines.order_id == o.order_id]
        if mine.quantity.isna().any() or (mine.quantity <= 0).any():
            out[o.order_id] = "ERROR"
            continue
        demand = mine.groupby("product_id").quantity.sum().to_dict()
        if mode == "picked":
            if any(q > sum(rows.get((o.site_id, p), [])) for p, q in demand.items()):
                out[o.order_id] = "FAILED"
                continue
            for p, q in demand.items():
                qs = rows[(o.site_id, p)]
                total_left = q
                order = sorted(range(len(qs)), key=lambda i: -qs[i])
                for i in order:
                    take = min(max(qs[i], 0), total_left)
                    qs[i] -= take
                    total_left -= take
            out[o.order_id] = "COMPLETED"
        else:
            pairs = set(zip(mine.product_id, mine.quantity))
            if any(q > sum(rows.get((o.site_id, p), [])) for p, q in pairs):
                out[o.order_id] = "FAILED"
                continue
            if any(min(rows[(o.site_id, p)]) - q < 0 for p, q in demand.items() if rows.get((o.site_id, p))):
                out[o.order_id] = "ERROR"
                continue
            for p, q in demand.items():
                if rows.get((o.site_id, p)):
                    rows[(o.site_id, p)] = [x - q for x in rows[(o.site_id, p)]]
            out[o.order_id] = "COMPLETED"
    return out


def merge_locations(root: str, with_state: bool = False):
    """(file_name, row_no) -> (action, capacity_after); with the final state if asked."""
    locs = table(root, "storage_locations")
    state = {r.location_id: [r.is_refrigerated, r.capacity] for r in locs.itertuples()}
    codes = set(zip(locs.site_id, locs.location_code))
    feed = table(root, "location_updates").sort_values(["file_name", "row_no"])
    out = {}
    for r in feed.itertuples():
        if r.location_id is None or str(r.location_id).strip() == "":
            continue
        lid, cap = whole(r.location_id), whole(r.capacity)
        key = (r.file_name, r.row_no)
        if lid is None or cap is None:
            out[key] = ("INVALID", state[lid][1] if lid in state else None)
        elif lid not in state:
            if r.is_refrigerated not in ("Y", "N") or cap < 0 or (r.site_id, r.location_code) in codes:
                out[key] = ("REJECTED_CONSTRAINT", None)
            else:
                state[lid] = [r.is_refrigerated, cap]
                codes.add((r.site_id, r.location_code))
                out[key] = ("ADDED", cap)
        else:
            cur = state[lid]
            if r.is_refrigerated != cur[0]:
                out[key] = ("REJECTED_TYPE", cur[1])
            elif cap < cur[1]:
                out[key] = ("REJECTED_DECREASE", cur[1])
            elif cap == cur[1]:
                out[key] = ("SKIPPED", cur[1])
            else:
                cur[1] = cap
                out[key] = ("UPDATED", cap)
    return (out, state) if with_state else out
