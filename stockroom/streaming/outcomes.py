"""Watching the audit log as it grows: counts of outcomes per site and hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from stockroom import schemas
from stockroom.operators import events as E

# What each counter counts.
COUNTED = {
    "lines_stored": (E.PRODUCT_STORED,),
    "lines_skipped": (E.LINE_SKIPPED,),
    "receipts_processed": (E.RECEIPT_PROCESSED,),
    "receipts_failed": (E.RECEIPT_FAILED, E.RECEIPT_ERROR),
    "order_errors": ("ERROR",),
}


def hourly_outcomes(events: DataFrame) -> DataFrame:
    """Counts per site and hour of event time; rows with the same event id count once.

    Works on a table as on a stream. A stream remembers the event ids it has
    counted, since a repeat may arrive at any time.
    """
    counted = events.filter(F.col("event_type").isin(*[kind for kinds in COUNTED.values() for kind in kinds]))
    counts = [F.count_if(F.col("event_type").isin(*kinds)).alias(name) for name, kinds in COUNTED.items()]
    once = counted.dropDuplicates(["event_id"])
    return once.groupBy("site_id", F.date_trunc("hour", "event_time").cast("timestamp_ntz").alias("hour")).agg(*counts)


def watch_outcomes(
    spark: SparkSession, log_dir: str, out_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Count the log files in ``log_dir`` as they land and publish the counts after every batch.

    Each batch writes the whole table of counts to ``out_dir`` under its number, so
    a batch that runs again after a stop replaces its own result. Runs until all
    landed files are consumed; started again with the same ``checkpoint_dir``, it
    goes on where it stopped.
    """
    reader = spark.readStream.schema(schemas.EVENT_LOG)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)

    def publish(counts: DataFrame, batch_id: int) -> None:
        counts.write.mode("overwrite").parquet(f"{out_dir}/batch={batch_id}")

    return (
        hourly_outcomes(reader.parquet(log_dir))
        .writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def latest_outcomes(spark: SparkSession, out_dir: str) -> DataFrame:
    """The counts that the last batch published."""
    published = spark.read.parquet(out_dir)
    last = published.agg(F.max("batch")).first()[0]
    return published.filter(F.col("batch") == last).drop("batch")
