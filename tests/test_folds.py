"""The order-dependent jobs against plain-Python restatements of the rules."""

from __future__ import annotations

import pytest

from stockroom.plans import jobs
from tests import brute

ROOTS = ["small_dir", "odd_dir"]


@pytest.mark.parametrize("root_fixture", ROOTS)
def test_allocate_putaway_matches_brute_force(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    got = {(r.file_name, r.line_no): (r.code, r.location_id) for r in jobs.allocate_putaway(spark, root).collect()}
    assert got == brute.allocate_putaway(root)


@pytest.mark.parametrize("root_fixture", ROOTS)
def test_preference_off_matches_brute_force(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    rows = jobs.putaway_preference_diff(spark, root).collect()
    on = brute.allocate_putaway(root, prefer_same=True)
    off = brute.allocate_putaway(root, prefer_same=False)
    for r in rows:
        assert r.location_on == on[(r.file_name, r.line_no)][1]
        assert r.location_off == off[(r.file_name, r.line_no)][1]
        assert r.changed == (r.location_on != r.location_off)
    placed_any = {k for k in on if on[k][0] == 0 or off[k][0] == 0}
    assert {(r.file_name, r.line_no) for r in rows} == placed_any


@pytest.mark.parametrize("root_fixture", ROOTS)
def test_receive_deliveries_matches_brute_force(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    rejected = brute.rejected_deliveries(root)
    expected = brute.allocate_putaway(root, rejected_files=rejected)
    rows = jobs.receive_deliveries(spark, root).collect()
    assert len(rows) == len(expected)
    for r in rows:
        code, loc = expected[(r.file_name, r.line_no)]
        assert (r.code, r.location_id) == (code, loc if r.status == "PROCESSED" else None)
        if r.file_name in rejected:
            assert r.receipt_id is None
            assert r.status == ("REJECTED" if code == 0 else "SKIPPED")
        else:
            assert r.receipt_id is not None
            assert r.status == ("PROCESSED" if code == 0 else "SKIPPED")


@pytest.mark.parametrize("root_fixture", ROOTS)
def test_process_receipts_matches_brute_force(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    got = {r.receipt_line_id: (r.receipt_status, r.location_id) for r in jobs.process_receipts(spark, root).collect()}
    assert got == brute.process_receipts(root)


@pytest.mark.parametrize("root_fixture", ROOTS)
@pytest.mark.parametrize("mode", ["picked", "every_row"])
def test_fulfil_orders_matches_brute_force(spark, request, root_fixture, mode):
    root = request.getfixturevalue(root_fixture)
    job = jobs.fulfil_orders if mode == "picked" else jobs.fulfil_orders_every_row
    got = {r.order_id: r.outcome for r in job(spark, root).collect()}
    assert got == brute.fulfil_orders(root, mode)


@pytest.mark.parametrize("root_fixture", ROOTS)
def test_merge_locations_matches_brute_force(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    got = {(r.file_name, r.row_no): (r.action, r.capacity_after) for r in jobs.merge_locations(spark, root).collect()}
    assert got == brute.merge_locations(root)
