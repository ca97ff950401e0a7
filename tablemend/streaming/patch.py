"""Patch employees from a change feed that arrives as a stream.

The stream keeps, for each employee, the last value of every patched column and when
it was changed. A row that arrives late, after newer changes of the same employee, loses
against those, and one delivered twice changes nothing. Since a change may be late by
any time, no state expires: there is one small row of it for each employee that ever changed.

Every micro-batch writes what the employees it touches have come to, to
``<out>/epoch=<batch id>``. A replayed micro-batch replaces its own files, and the
checkpoint holds the state, so a stopped stream goes on where it was. The wide employee
table takes no part in the stream; :func:`patched_by` joins it with the newest values
whenever it is wanted.

Rows of one key are combined before the shuffle, so a key with a third of the feed costs
one row a task. The number of tasks that hold the state is
``spark.sql.shuffle.partitions`` at the first start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablemend.operators.latest import latest_per_key, latest_values
from tablemend.operators.update import apply_updates
from tablemend.plans.employee import CHANGE_ORDER, PATCHED_COLUMNS
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named, stream_path
from tablemend.streaming.quarantine import read_feed_stream


def fold_stream(spark: SparkSession, feed: DataFrame, out: str, checkpoint: str) -> None:
    """Fold every available micro-batch of ``feed`` into the newest values by employee, and stop."""
    newest = latest_values(feed, ["emp_id"], CHANGE_ORDER, PATCHED_COLUMNS)
    # so that a stream without any rows leaves a readable table too
    spark.createDataFrame([], newest.schema).write.mode("overwrite").parquet(f"{out}/epoch=-1")

    def write_batch(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/epoch={epoch_id}")

    query = (
        newest.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def patched_by(employee: DataFrame, out: str) -> DataFrame:
    """``employee`` patched with the newest values that a stream has written to ``out`` so far."""
    folds = employee.sparkSession.read.parquet(out)
    latest = latest_per_key(folds, ["emp_id"], ["epoch"], PATCHED_COLUMNS)
    return apply_updates(employee, latest, ["emp_id"], PATCHED_COLUMNS, "patch", on_duplicate="unchecked")


def stream_patch_employee(spark: SparkSession, data_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Read the whole change feed as a stream and return the patched employee table."""
    work = new_work_dir(spark, "stream_patch")
    feed = read_feed_stream(spark, stream_path(data_dir, "employee_update"), files_per_batch)
    fold_stream(spark, feed, f"{work}/newest", f"{work}/checkpoint")
    return patched_by(read_named(spark, data_dir, "employee"), f"{work}/newest")
