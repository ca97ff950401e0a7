"""Named tables kept in sorted buckets of their key, so that an update moves only the update set.

A wide table that is patched often pays for a shuffle of all its rows each time. Stored
in hash buckets of the key, it is joined where it lies: Spark deals only the updates into
the same buckets. The result of such a join still lies in these buckets, so it is written
back without a shuffle too.

A rewrite goes to a new folder, and the table's definition is then pointed at that. So the
rows are written once, a failure before that leaves the table as it was, and the folder
before stays for readers that started earlier and for going back. One writer is assumed.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tablemend.functions.names import qcol, quote, resolve_all
from tablemend.sources.sinks import new_work_dir


def save_bucketed_table(df: DataFrame, name: str, keys: Sequence[str], n_buckets: int, folder: str | None = None) -> DataFrame:
    """Store ``df`` as the new catalog table ``name`` in ``n_buckets`` buckets of ``keys``, sorted by them.

    Choose ``n_buckets`` so that a bucket fits one task, and no fewer than the cluster has
    cores. ``folder`` is where the files go, by default a fresh one in the shared folder.
    Each bucket becomes one file. Returns the table.
    """
    keys = resolve_all(df, keys)
    # one task for each bucket; otherwise every task would write a file into every bucket
    _write(df.repartition(n_buckets, *[qcol(k) for k in keys]), name, keys, n_buckets, folder)
    return df.sparkSession.table(name)


def buckets_of(spark: SparkSession, name: str) -> tuple[list[str], int]:
    """The columns by which the catalog table ``name`` is divided into buckets, and how many there are."""
    found = json.loads(spark.sql(f"DESCRIBE TABLE EXTENDED {_quoted(name)} AS JSON").first()[0])
    if not found.get("bucket_columns"):
        raise ValueError(f"{name} has no buckets")
    return found["bucket_columns"], int(found["num_buckets"])


def rewrite_bucketed_table(
    spark: SparkSession, name: str, transform: Callable[[DataFrame], DataFrame], folder: str | None = None
) -> DataFrame:
    """Apply ``transform`` to the catalog table ``name`` and store the result in the same buckets.

    ``transform`` must keep the columns and their types. ``folder`` is where the new files
    go, by default a fresh one in the shared folder. Returns the table as read back.
    """
    keys, n_buckets = buckets_of(spark, name)
    current = spark.table(name)
    result = transform(current)
    if [(c.lower(), t) for c, t in result.dtypes] != [(c.lower(), t) for c, t in current.dtypes]:
        raise ValueError(f"the result has other columns than {name}")
    folder = folder or new_work_dir(spark, "buckets")
    # only a table can be written in buckets; this one lends its files to the real one and is then forgotten
    lender = f"tablemend_{uuid.uuid4().hex}"
    _write(result, lender, keys, n_buckets, folder)
    try:
        spark.sql(f"ALTER TABLE {_quoted(name)} SET LOCATION :folder", {"folder": folder})
    finally:
        spark.sql(f"DROP TABLE {lender}")
    spark.catalog.refreshTable(name)
    return spark.table(name)


def _write(df: DataFrame, name: str, keys: Sequence[str], n_buckets: int, folder: str | None) -> None:
    path = folder or new_work_dir(df.sparkSession, "buckets")
    writer = df.write.mode("errorifexists").format("parquet").option("path", path)
    writer.bucketBy(n_buckets, *keys).sortBy(*keys).saveAsTable(name)


def _quoted(name: str) -> str:
    return ".".join(quote(part) for part in name.split("."))
