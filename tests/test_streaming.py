"""Streaming receive: resuming from the checkpoint and re-landed files."""

from __future__ import annotations

import glob
import os
from stockroom.plans import jobs
from stockroom.sources.tables import read_table
from stockroom.streaming import outcomes


def land(df, folder, stamp):
    df.coalesce(1).write.mode("overwrite").parquet(folder)
    for path in glob.glob(f"{folder}/*.parquet"):
        os.utime(path, (stamp, stamp))


def test_hourly_outcomes_resume(spark, odd_dir, tmp_path):
    """The log lands in halves that share events; the counts equal those of the whole table."""
    log = read_table(spark, odd_dir, "event_log")
    for part in (log.where("event_id % 3 > 0"), log.where("event_id % 3 < 2")):
        part.write.mode("append").parquet(str(tmp_path / "log"))
        outcomes.watch_outcomes(spark, str(tmp_path / "log"), str(tmp_path / "out"), str(tmp_path / "ckpt")).awaitTermination()
    found = sorted(map(tuple, outcomes.latest_outcomes(spark, str(tmp_path / "out")).collect()))
    assert found == sorted(map(tuple, jobs.hourly_outcomes(spark, odd_dir).collect()))
