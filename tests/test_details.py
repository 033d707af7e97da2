"""Contents of exports and listings, and cases that clean tables do not hold."""

from __future__ import annotations

import datetime as dt

import pytest

from stockroom import schemas
from stockroom.operators import analytics, reports
from stockroom.plans import jobs
from tests import brute


@pytest.mark.parametrize("root_fixture", ["small_dir", "odd_dir"])
def test_changes_since(spark, request, root_fixture):
    root = request.getfixturevalue(root_fixture)
    receipts, lines = brute.table(root, "receipts"), brute.table(root, "receipt_lines")
    mark = int(receipts.receipt_id.median())
    names = dict(brute.table(root, "products")[["product_id", "product_name"]].itertuples(index=False))
    expected = []
    for r in receipts[receipts.receipt_id > mark].itertuples():
        mine = lines[lines.receipt_id == r.receipt_id]
        when = r.receipt_date.strftime("%Y-%m-%d %H:%M:%S")
        expected += [
            (r.receipt_id, x.receipt_line_id, r.site_id, r.status, when, x.product_id, names.get(x.product_id), x.quantity)
            for x in mine.itertuples()
        ] or [(r.receipt_id, None, r.site_id, r.status, when, None, None, None)]
    found = jobs.changes_since(spark, root, mark).drop("supplier_name").collect()
    assert sorted(map(tuple, found), key=repr) == sorted(expected, key=repr)
    assert jobs.changes_since(spark, root).count() > 0


def test_times_are_subtracted_without_a_time_zone(spark):
    """Clocks went forward in Berlin on 29 March 2026; 24 hours there are 24 hours."""
    landed = [("a", dt.datetime(2026, 3, 28, 12), dt.datetime(2026, 3, 29, 12)), ("b", dt.datetime(2026, 3, 28, 12), dt.datetime(2026, 3, 29, 13, 30))]
    lines = spark.createDataFrame([(f, 1, 1, a, b) for f, a, b in landed], "file_name string, line_no long, site_id long, delivered_at timestamp_ntz, received_at timestamp_ntz")
    receipts = spark.createDataFrame([(1, 1, "S", dt.datetime(2026, 3, 28, 0), "RECEIVED")], schemas.RECEIPTS)
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
    try:
        assert [(r.file_name, r.delay_hours) for r in analytics.late_delivery_files(lines).collect()] == [("b", 25)]
        backlog = reports.receipt_backlog(receipts, spark.createDataFrame([], schemas.RECEIPT_LINES), dt.datetime(2026, 3, 30, 0))
        assert backlog.first().oldest_age_days == 2
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
