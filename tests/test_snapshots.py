"""Snapshots: written deltas read back as complete tables."""

from __future__ import annotations

from stockroom.operators import receiving as R
from stockroom.plans.warehouse import TABLES, read_snapshot, read_warehouse, write_snapshot


def _rows(df):
    return sorted(map(repr, df.collect()))


def test_inbound_snapshot_reads_back_complete(spark, small_dir, tmp_path):
    from stockroom.sources.tables import read_table

    wh = read_warehouse(spark, small_dir)
    run = R.receive(read_table(spark, small_dir, "delivery_lines"), wh)
    path = run.write(str(tmp_path / "snap"), base=f"tables:{small_dir}")
    after = read_snapshot(spark, path)
    expected = run.apply()
    for name in TABLES:
        assert _rows(after.table(name)) == _rows(expected.table(name)), name
    log = after.event_log
    assert log.select("event_id").distinct().count() == log.dropDuplicates().count()


def test_snapshot_chain_over_snapshot(spark, small_dir, tmp_path):
    wh = read_warehouse(spark, small_dir)
    first = write_snapshot(wh, str(tmp_path / "a"), ("products",), base=f"tables:{small_dir}",
                           appended={"event_log": wh.event_log.limit(0)})
    second = write_snapshot(read_snapshot(spark, first), str(tmp_path / "b"), ("storage_locations",), base=first)
    back = read_snapshot(spark, second)
    for name in TABLES:
        assert back.table(name).count() == wh.table(name).count(), name
