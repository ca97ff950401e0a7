"""Encrypting personal columns of ``employee`` under one named key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.crypto import decrypt_text, encrypt_text
from tablemend.functions.names import fresh_names, qcol
from tablemend.sources.tables import read_named

PII_COLUMNS = ["email", "phone"]
#: The key the registered job encrypts under unless told otherwise.
DEFAULT_PII_KEY = "key-000-000000"


def _named_key(keys: DataFrame, key_id: str, alias: str) -> DataFrame:
    """The one key row of ``key_id`` (ids are unique, so at most one row: safe to broadcast)."""
    return F.broadcast(keys.filter(F.col("key_id") == F.lit(key_id)).select(F.col("key_id").alias(alias), "key_material"))


def encrypt_columns(df: DataFrame, keys: DataFrame, key_id: str, columns: Sequence[str], suffix: str = "_enc") -> DataFrame:
    """Encrypt ``columns`` under the key ``key_id``; each becomes ``<column><suffix>``, others pass through.

    The key is joined in as a column, never written into the plan. A ``key_id``
    that is not in ``keys`` fails the job.
    """
    (tag,) = fresh_names(df.columns, "__key", 1)
    joined = df.withColumn(tag, F.lit(key_id)).join(_named_key(keys, key_id, tag), tag, "left")
    enc = {c: encrypt_text(qcol(c), F.col("key_material")).alias(c + suffix) for c in columns}
    return joined.select(*[enc.get(c, qcol(c)) for c in df.columns])


def decrypt_columns(df: DataFrame, keys: DataFrame, key_id: str, columns: Sequence[str], suffix: str = "_enc") -> DataFrame:
    """Undo :func:`encrypt_columns`: ``<column><suffix>`` becomes ``<column>`` again, in place."""
    (tag,) = fresh_names(df.columns, "__key", 1)
    joined = df.withColumn(tag, F.lit(key_id)).join(_named_key(keys, key_id, tag), tag, "left")
    dec = {c + suffix: decrypt_text(qcol(c + suffix), F.col("key_material")).alias(c) for c in columns}
    return joined.select(*[dec.get(c, qcol(c)) for c in df.columns])


def encrypt_pii_columns(spark: SparkSession, data_dir: str, key_id: str = DEFAULT_PII_KEY) -> DataFrame:
    """Employee ``email`` and ``phone`` encrypted under the named key, one row per employee row."""
    employee = read_named(spark, data_dir, "employee", ["emp_id", *PII_COLUMNS])
    keys = read_named(spark, data_dir, "crypto_key", ["key_id", "key_material"])
    return encrypt_columns(employee, keys, key_id, PII_COLUMNS)
