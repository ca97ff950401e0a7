"""Divert unusable change-feed rows to quarantine as files of the feed arrive.

The feed is read with Structured Streaming from its table, one file or a folder
of them, with as many files per micro-batch as fit its size. Each micro-batch is quarantined
against the employee keys with batch semantics inside ``foreachBatch`` and
written to ``<out>/epoch=<batch id>`` in overwrite mode, so a micro-batch that is
replayed after a failure replaces its own output instead of adding a copy. The
checkpoint records which files are done.

The distinct employee keys are written once when the stream starts and read
from there by every micro-batch, instead of recomputing them from the employee
table each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemend.plans.feed import FEED_COLUMNS, FEED_SCHEMA, employee_keys, unusable_updates
from tablemend.sources.sinks import new_work_dir, overwrite_table
from tablemend.sources.tables import read_stream, stream_path


def read_feed_stream(spark: SparkSession, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """The change feed at path ``table``, which may be a glob, as a stream; see :func:`read_stream`."""
    return read_stream(spark, table, FEED_SCHEMA, files_per_batch)


def quarantine_stream(
    spark: SparkSession,
    feed: DataFrame,
    keys_table: str,
    out: str,
    checkpoint: str,
) -> None:
    """Run the quarantine over every available micro-batch of ``feed`` and stop."""

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        keys = batch.sparkSession.read.parquet(keys_table)
        unusable_updates(batch, keys).write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    query = (
        feed.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def stream_quarantine_updates(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    checkpoint: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Quarantine the feed as a stream and return every quarantined row with its reason."""
    work = new_work_dir(spark, "stream_quarantine")
    out = out or f"{work}/quarantine"
    checkpoint = checkpoint or f"{work}/checkpoint"
    keys_table = f"{work}/employee_keys"
    overwrite_table(employee_keys(spark, data_dir), keys_table)
    feed = read_feed_stream(spark, stream_path(data_dir, "employee_update"), files_per_batch)
    quarantine_stream(spark, feed, keys_table, out, checkpoint)
    return spark.read.parquet(out).select(*FEED_COLUMNS, "reason")
