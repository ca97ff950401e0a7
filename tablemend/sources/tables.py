"""Reading tables and building relations from rows.

Tables are read by path (any Spark file format, Parquet by default) or by catalog
name. Options pass through unchanged, so a warehouse connector that is on the
classpath (with its own options such as a materialization dataset or view
support) reads the same way; only Parquet and catalog tables are exercised here.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tablemend.functions.names import qcol, resolve_all

#: Size of a stream's micro-batch, in bytes of its files.
BATCH_BYTES = 1 << 30


def read_table(
    spark: SparkSession,
    table: str,
    format: str = "parquet",
    options: Mapping[str, str] | None = None,
    columns: Sequence[str] | None = None,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read a whole table by path, or by catalog name when ``format`` is ``"table"``.

    ``columns`` selects after loading; Catalyst prunes the scan to those columns,
    so a Parquet read fetches nothing else from storage. ``schema`` declares the
    schema instead of taking it from the files.
    """
    if format == "table":
        df = spark.table(table)
    else:
        reader = spark.read.format(format).options(**dict(options or {}))
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.load(table)
    if columns is not None:
        df = df.select(*[qcol(c) for c in resolve_all(df, columns, table)])
    return df


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def stream_path(data_dir: str, name: str) -> str:
    """The same path as a glob, which a stream reads alike whether the table is one file or a folder."""
    return f"{data_dir.rstrip('/')}/{{{name}.parquet}}"


def read_stream(spark: SparkSession, table: str, schema: T.StructType, files_per_batch: int | None = None) -> DataFrame:
    """The Parquet files at path ``table``, which may be a glob, as a stream.

    A micro-batch takes ``files_per_batch`` files or, without that, files of ``BATCH_BYTES`` together. Each micro-batch
    also reads tables or state that grow with the data, so their number should not grow with that of small files.
    """
    most = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return spark.readStream.schema(schema).option(*most).parquet(table)


def read_named(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    return read_table(spark, table_path(data_dir, name), columns=columns)


def define_view(df: DataFrame, name: str) -> str:
    """Register ``df`` as a session view called ``name`` and return the name."""
    df.createOrReplaceTempView(name)
    return name


def rows_with_schema(spark: SparkSession, rows: Iterable[Any], schema: T.StructType | str) -> DataFrame:
    """A relation from plain rows (a local list or a distributed RDD) and a declared schema.

    Spark verifies every row against the schema, so a NULL in a NOT NULL field or
    a value of the wrong type fails the job.
    """
    return spark.createDataFrame(rows, schema, verifySchema=True)


def rows_inferred(spark: SparkSession, rows: Iterable[Any], names: Sequence[str]) -> DataFrame:
    """A relation from plain rows and column names, with types taken from the values.

    Python ints become BIGINT and strings STRING. An empty list or RDD has nothing
    to infer from and raises, so pass a schema for possibly-empty input.
    """
    if isinstance(rows, list) and not rows:
        raise ValueError("cannot infer a schema from no rows; give a schema instead")
    return spark.createDataFrame(rows, list(names))
