"""Approximate queries within their stated bounds; files that read back exactly."""

from __future__ import annotations

import math

import pytest

from stockroom.plans import jobs
from tests import brute
from tests.conftest import data_root


@pytest.fixture(scope="module")
def mid_dir() -> str:
    return f"{data_root()}/sf0.01"


def _valid_quantities(root):
    products = brute.table(root, "products")
    catalogue = dict(zip(products.product_id, products.requires_refrigeration))
    out = {}
    for line in brute.lines_in_order(root):
        if brute.validate(line, catalogue) is None:
            out.setdefault(line["site_id"], []).append((brute.whole(line["product_id"]), brute.whole(line["quantity"])))
    return out


def test_distinct_products_within_five_percent(spark, mid_dir):
    lines = brute.table(mid_dir, "delivery_lines")
    exact = {}
    for site, text in zip(lines.site_id, lines.product_id):
        pid = brute.whole(text)
        if pid is not None:
            exact.setdefault(site, set()).add(pid)
    got = {r.site_id: r.est_products for r in jobs.approx_distinct_products_per_site(spark, mid_dir).collect()}
    assert set(got) == set(exact)
    for site, ids in exact.items():
        assert abs(got[site] - len(ids)) <= 0.05 * len(ids)
        assert got[site] >= 1


def test_quantiles_within_rank_bound(spark, mid_dir):
    values = {site: sorted(q for _, q in rows) for site, rows in _valid_quantities(mid_dir).items()}
    for r in jobs.approx_delivery_quantity_quantiles(spark, mid_dir).collect():
        vals = values[r.site_id]
        n = len(vals)
        assert r.n == n
        slack = max(1, math.ceil(0.01 * n))
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == got]
            assert ranks, (r.site_id, q, got)
            assert min(abs(rank - target) for rank in ranks) <= slack


def test_heavy_products(spark, mid_dir):
    units = {}
    for rows in _valid_quantities(mid_dir).values():
        for pid, q in rows:
            units[pid] = units.get(pid, 0) + q
    total = sum(units.values())
    got = {r.product_id: r.est_units for r in jobs.approx_heavy_products(spark, mid_dir).collect()}
    for pid, u in units.items():
        if u >= 0.01 * total:
            assert pid in got
        if u < 0.009 * total:
            assert pid not in got
    for pid, est in got.items():
        assert abs(est - units[pid]) <= 0.001 * total
