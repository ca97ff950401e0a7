"""Patch or fill one named table from another."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tablemend.operators.latest import latest_values
from tablemend.operators.update import apply_updates
from tablemend.sources.buckets import buckets_of, rewrite_bucketed_table


def update_named_table(
    spark: SparkSession,
    table: str,
    changes: str,
    columns: Sequence[str],
    order_by: Sequence[str],
    mode: str = "patch",
) -> DataFrame:
    """Update ``columns`` of the named table ``table`` from the change rows in the named table ``changes``.

    The target must be stored in buckets of its key (``save_bucketed_table``), and its rows
    aren't shuffled. Per key and column the last value by ``order_by`` counts that isn't NULL.
    ``patch`` takes it over what is stored and ``fill`` only where nothing is. Rows are
    never added or removed, and running it again changes nothing. Returns the table as read back.
    """
    if mode not in ("patch", "fill"):
        raise ValueError(f"mode must be patch or fill, got {mode!r}")
    keys, _ = buckets_of(spark, table)
    latest = latest_values(spark.table(changes), keys, order_by, columns)

    def updated(current: DataFrame) -> DataFrame:
        return apply_updates(current, latest, keys, columns, mode, on_duplicate="unchecked")

    return rewrite_bucketed_table(spark, table, updated)
