"""Apply change feeds that arrive in parts, in any order, so that the newest change always stands.

A feed part that arrives late holds older changes than some already applied. A target row doesn't tell when its values
were changed, so a *change record* is kept beside the target: for each key and column, the order values and the value of
the last change applied. A new part is folded to one row a key, compared with the record, and only what is newer reaches
the target. Applying parts one after another thus gives what folding all of them at once would, and applying a part again
changes nothing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.names import fresh_names, qcol, resolve_all
from tablemend.operators.update import apply_updates
from tablemend.sources.sinks import folder_exists, new_work_dir, overwrite_table, rewrite_table


def fold_changes(feed: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """Per non-NULL key and column, a struct of ``order_by`` and the value of the last non-NULL change; NULL if none."""
    keys, order_by, columns = (resolve_all(feed, names) for names in (keys, order_by, columns))
    present = F.lit(True)
    for k in keys:
        present = present & qcol(k).isNotNull()
    changes = [
        F.max(F.when(qcol(c).isNotNull(), F.struct(*[qcol(o) for o in order_by], qcol(c).alias("value")))).alias(c)
        for c in columns
    ]
    return feed.filter(present).groupBy(*[qcol(k) for k in keys]).agg(*changes)


def newer_changes(folded: DataFrame, record: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The folded changes that come after the recorded ones; keys without any are left out."""
    columns = [c for c in folded.columns if c not in keys]
    names = dict(zip(columns, fresh_names(folded.columns, "__old", len(columns)), strict=True))
    old = record.select(*[qcol(k) for k in keys], *[qcol(c).alias(n) for c, n in names.items()])
    newer = [F.when(qcol(n).isNull() | (qcol(c) > qcol(n)), qcol(c)).alias(c) for c, n in names.items()]
    found = folded.join(old, list(keys), "left").select(*[qcol(k) for k in keys], *newer)
    any_newer = F.lit(False)
    for c in columns:
        any_newer = any_newer | qcol(c).isNotNull()
    return found.filter(any_newer)


def catch_up(
    spark: SparkSession,
    table: str,
    record: str,
    feed: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    order_by: Sequence[str],
) -> int:
    """Patch the Parquet table ``table`` with the changes of ``feed`` that are newer than those applied before.

    ``record`` is the folder of the change record, which is started if there is none. ``order_by`` must order the changes
    of a key; equal order values must mean the same change. The table is written before the record. So a run that was
    cut short can be repeated: it finds the same changes and applies them again, to the same effect. Returns the number of
    keys whose changes were applied.
    """
    folded = fold_changes(feed, keys, order_by, columns)
    if not folder_exists(spark, record):
        overwrite_table(folded.limit(0), record)
    path = new_work_dir(spark, "newer_changes")
    newer_changes(folded, spark.read.parquet(record), keys).write.parquet(path)
    newer = spark.read.parquet(path)
    count = newer.count()
    if not count:
        return 0
    values = newer.select(*[qcol(k) for k in keys], *[qcol(c)["value"].alias(c) for c in columns])
    rewrite_table(spark, table, lambda now: apply_updates(now, values, keys, columns, "patch", "unchecked"))

    def merged(now: DataFrame) -> DataFrame:
        rows = now.unionByName(newer).groupBy(*[qcol(k) for k in keys])
        return rows.agg(*[F.max(qcol(c)).alias(c) for c in columns])

    rewrite_table(spark, record, merged)
    return count
