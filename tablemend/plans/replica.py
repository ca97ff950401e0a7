"""Keep a copy of a table equal to the original by sending only what differs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablemend.operators.compare import differing_rows
from tablemend.sources.sinks import new_work_dir, rewrite_table


def sync_replica(spark: SparkSession, primary: DataFrame, replica: str, keys: Sequence[str]) -> DataFrame:
    """Bring the Parquet table ``replica`` up to date with ``primary`` and return the rows in which they differed.

    All rows of the keys found in the differences are sent again. The tables are then
    compared once more, and any difference left fails the job. Keys must not be NULL.
    The result has each differing row once, with its copies in each table as
    ``n_primary`` and ``n_replica``; equal tables give none and are not rewritten.
    """
    counts = "n_primary", "n_replica"
    path = new_work_dir(spark, "differences")
    differing_rows(primary, spark.read.parquet(replica), keys, counts).write.parquet(path)
    found = spark.read.parquet(path)
    if found.isEmpty():
        return found
    stale = found.select(*keys).distinct()

    def resent(now: DataFrame) -> DataFrame:
        return now.join(stale, list(keys), "left_anti").unionByName(primary.join(stale, list(keys), "left_semi"))

    left = differing_rows(primary, rewrite_table(spark, replica, resent), keys, counts)
    if not left.isEmpty():
        raise RuntimeError(f"{replica} still differs after rows were sent again; the first differences are at {path}")
    return found
