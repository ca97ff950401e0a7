"""Writing results: overwrite, staged rewrite in place, named tables and previews.

Transforms in this library never write; these functions do, and only here.

Rewriting a table from a plan that reads the same table is unsafe if done
directly: Spark deletes the old files before the read finishes (a Parquet path
ends up empty) or refuses outright (a catalog table). :func:`rewrite_table`
therefore writes the full result to a fresh staging location first, and only then
overwrites the target from the staged copy. If that second step fails the staged
copy is kept and its path is in the error. This assumes a single writer.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.names import qcol
from tablemend.sources.tables import read_table

#: Formats whose partition columns show in folder names.
FILE_FORMATS = ("parquet", "orc", "json", "csv", "text")


class StagedRewriteError(RuntimeError):
    """The staged result was written but the target could not be overwritten from it."""

    def __init__(self, message: str, staging: str):
        super().__init__(message)
        self.staging = staging


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for lineage cuts and job outputs (``spark.checkpoint.dir``)."""
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, not yet existing folder under the shared folder, unique to this call."""
    return f"{shared_dir(spark)}/tablemend/{label}-{uuid.uuid4().hex}"


def overwrite_table(
    df: DataFrame,
    table: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the contents of ``table`` (a path, or a catalog name with ``format="table"``)."""
    writer = df.write.mode("overwrite").options(**dict(options or {}))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if format == "table":
        writer.saveAsTable(table)
    else:
        writer.format(format).save(table)


def append_table(df: DataFrame, table: str, format: str = "parquet", options: Mapping[str, str] | None = None) -> None:
    """Append the rows of ``df`` to ``table``."""
    writer = df.write.mode("append").options(**dict(options or {}))
    if format == "table":
        writer.saveAsTable(table)
    else:
        writer.format(format).save(table)


def partition_columns(spark: SparkSession, table: str, format: str = "parquet") -> list[str]:
    """The columns that ``table`` is partitioned by, outermost first.

    A catalog table knows them. For files they are read off the folder names above one data file.
    """
    if format == "table":
        return [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
    if format not in FILE_FORMATS:
        return []
    df = read_table(spark, table, format)
    file = df.select(F.col("_metadata.file_path")).first()
    found: list[str] = []
    for folder in reversed(file[0].split("/")[:-1] if file else []):
        name = unquote(unquote(folder.partition("=")[0]))
        if "=" not in folder or name not in df.columns:
            break
        found.insert(0, name)
    return found


def rewrite_table(
    spark: SparkSession,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    staging: str | None = None,
    partition_by: Sequence[str] | None = None,
) -> DataFrame:
    """Read ``table``, apply ``transform`` and write the result back over ``table``.

    The result goes to ``staging`` (a fresh folder under the shared folder by
    default) and the target is overwritten from that copy, never from a plan that
    still reads the target. The table keeps its partitioning, unless
    ``partition_by`` names another for a table of files. A catalog table also
    keeps its definition, so the result must have its columns. A staging folder
    made here is removed once the target is written. Returns the target as read
    back after the write.
    """
    if format == "table" and partition_by is not None:
        raise ValueError("a catalog table keeps its own partitioning")
    if partition_by is None:
        partition_by = partition_columns(spark, table, format)
    current = read_table(spark, table, format, options)
    result = transform(current)
    columns = current.columns if format == "table" else result.columns
    own_staging = staging is None
    staging = staging or new_work_dir(spark, "staging")
    result.select(*[qcol(c) for c in columns]).write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    if partition_by:
        # few files a partition, with large partitions spread over several tasks
        staged = staged.hint("rebalance", *[qcol(c) for c in partition_by])
    try:
        if format == "table":
            staged.write.option("partitionOverwriteMode", "static").insertInto(table, overwrite=True)
        else:
            overwrite_table(staged, table, format, options, partition_by)
    except Exception as exc:
        raise StagedRewriteError(
            f"overwriting {table} failed; the full result is kept at {staging}", staging
        ) from exc
    if own_staging:
        _remove_folder(spark, staging)
    return read_table(spark, table, format, options)


def rewrite_partitions(
    spark: SparkSession,
    table: str,
    changed: DataFrame,
    keys: Sequence[str],
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the partitions of a Parquet table that hold a key of ``changed``, and leave all others alone.

    The files with such keys are found first, from the key columns alone. Then their
    partitions are read whole, the result is staged, and it replaces just these partitions.
    Files of other partitions are neither read nor written. ``transform`` must keep each
    partition and may add none; otherwise, or if it fails, the table stays as it was. One
    writer is assumed. Returns the table as read back.
    """
    partition_by = partition_columns(spark, table)
    if not partition_by:
        raise ValueError(f"{table} has no partitions")
    whole = read_table(spark, table)
    wanted = changed.select(*[qcol(k) for k in keys]).distinct()
    folder = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("folder")
    # one row for each partition, which the table's file listing holds anyway
    touched = whole.select(*[qcol(k) for k in keys], folder).join(wanted, list(keys), "left_semi")
    folders = [unquote(r[0]) for r in touched.select("folder").distinct().collect()]
    if not folders:
        return whole
    current = spark.read.schema(whole.schema).option("basePath", table).parquet(*folders)
    staging = new_work_dir(spark, "partitions")
    transform(current).select(*[qcol(c) for c in whole.columns]).write.mode("errorifexists").parquet(staging)
    staged = spark.read.parquet(staging)
    before, after = (df.select(*[qcol(c) for c in partition_by]).distinct() for df in (current, staged))
    if not (before.exceptAll(after).isEmpty() and after.exceptAll(before).isEmpty()):
        raise ValueError(f"the result has other partitions than the {len(folders)} to be replaced; it is kept at {staging}")
    staged = staged.hint("rebalance", *[qcol(c) for c in partition_by])
    writer = staged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    try:
        writer.parquet(table)
    except Exception as exc:
        raise StagedRewriteError(f"replacing partitions of {table} failed; they are kept at {staging}", staging) from exc
    _remove_folder(spark, staging)
    return read_table(spark, table)


def folder_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, wherever the cluster stores it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder)


def _remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller made, wherever the cluster stores it."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def save_named_table(
    df: DataFrame, name: str, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite the catalog table ``name`` (stored at ``path`` if given) and return it as written."""
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(name)
    return df.sparkSession.table(name)


def preview(df: DataFrame, n: int = 20, order_by: Sequence[str] | None = None, show: bool = True) -> DataFrame:
    """The first ``n`` rows of ``df`` (in ``order_by`` order, if given), printed and returned.

    The rows are taken once (a top-n per task, then a merge) and the returned
    DataFrame holds those rows, so printing and returning do not run the plan twice.
    """
    top = df.orderBy(*[qcol(c).asc_nulls_first() for c in order_by]) if order_by else df
    top = top.limit(n)
    rows = top.collect()
    local = df.sparkSession.createDataFrame(rows, top.schema)
    if show:
        local.show(n, truncate=False)
    return local
