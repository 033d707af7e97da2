"""Receipts of single lines: their ids and events follow each other without gaps."""

from __future__ import annotations

import pytest

from stockroom.operators import receiving as R
from tests.test_scenarios import delivery, warehouse


@pytest.mark.parametrize("block", [2, 100])
def test_events_of_line_receipts(spark, monkeypatch, block):
    monkeypatch.setattr(R, "EVENT_BLOCK", block)
    # Made-up lines: 500 units fit nowhere, product 99 is unknown.
    lines = delivery(spark, [(13, "N", 500), (13, "N", 5), (99, "N", 1), (11, "Y", 500), (14, "N", 7), (12, "Y", 500), (11, "Y", 2)])
    wh = warehouse(spark)
    out = R.receive_direct(lines, wh)
    assert not {"description", "product_id", "quantity"} & set(out.columns)
    heads, rows, events = R.line_receipts(out, wh, R.DEFAULT_AS_OF, (R.PROCESSED, R.FAILED))
    assert [(r.receipt_id, r.status) for r in heads.orderBy("receipt_id").collect()] == [
        (1, "FAILED"), (2, "PROCESSED"), (3, "FAILED"), (4, "PROCESSED"), (5, "FAILED"), (6, "PROCESSED")
    ]
    assert [(r.receipt_line_id, r.quantity) for r in rows.orderBy("receipt_line_id").collect()] == [
        (1, 500), (2, 5), (3, 500), (4, 7), (5, 500), (6, 2)
    ]
    failed, stored = ["RECEIPT_PROCESS_START", "RECEIPT_FAILED"], ["RECEIPT_PROCESS_START", "PRODUCT_STORED", "RECEIPT_PROCESSED"]
    expected = [(i, kind) for i in range(1, 7) for kind in (failed if i % 2 else stored)]
    found = events.orderBy("event_id").collect()
    assert [(r.reference_id, r.event_type) for r in found] == expected
    assert [r.event_id for r in found] == list(range(1, len(expected) + 1))
