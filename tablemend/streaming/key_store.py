"""Store uploaded private keys as they arrive on a stream, each exactly once and never in clear text.

A key's uploads are numbered by ``(requested_at, private_key, keyring_name)`` after
the key's highest stored version, whatever order they arrive in. An upload that
arrives late but sorts earlier moves that key's later uploads up by one version.

1. Every micro-batch encrypts its uploads before anything is written, and logs them
   under ``<work>/uploads/bucket=<b>/epoch=<id>``, buckets being hashes of the key id.
2. The keys of the micro-batch are numbered anew from the log's touched buckets, and
   only their rows are written, to ``<work>/appended/epoch=<id>``.
3. Readers take each key's rows from its newest epoch (:func:`read_stored`). Rows of
   earlier epochs are superseded.

A replayed micro-batch replaces its own files, so no upload is stored twice across
stops and restarts. Uploads without a private key are quarantined. The history that
the stream started from is only read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemend.functions.crypto import decrypt_text, encrypt_text
from tablemend.plans.secrets import ENABLED, SECRET_COLUMNS, next_versions
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_stream, stream_path, table_path

UPLOAD_SCHEMA = T.StructType(
    [
        T.StructField("key_id", T.StringType()),
        T.StructField("keyring_name", T.StringType()),
        T.StructField("private_key", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
    ]
)
UPLOAD_COLUMNS = [f.name for f in UPLOAD_SCHEMA.fields]
#: Hash buckets of key ids; a micro-batch reads only the buckets it touches.
DEFAULT_BUCKETS = 64


def _bucket(buckets: int):
    return F.pmod(F.xxhash64("key_id"), F.lit(buckets)).cast("int")


def read_upload_stream(spark: SparkSession, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """The uploads at path ``table``, which may be a glob, as a stream; see :func:`read_stream`."""
    return read_stream(spark, table, UPLOAD_SCHEMA, files_per_batch)


def store_stream(
    spark: SparkSession,
    uploads: DataFrame,
    history_table: str,
    keys_table: str,
    work: str,
    buckets: int = DEFAULT_BUCKETS,
) -> str:
    """Run the store over every available micro-batch; returns the table for :func:`read_stored`."""
    log_dir, appended, quarantine, checkpoint = (f"{work}/{n}" for n in ("uploads", "appended", "quarantine", "checkpoint"))
    # so that a stream with nothing to store leaves a readable table too
    spark.read.parquet(history_table).select(*SECRET_COLUMNS).limit(0).write.mode("overwrite").parquet(
        f"{appended}/epoch=-1"
    )

    def store_batch(batch: DataFrame, epoch_id: int) -> None:
        session = batch.sparkSession
        keys = session.read.parquet(keys_table).select("key_id", F.col("keyring_name").alias("key_ring"), "key_material")
        batch.filter(F.col("private_key").isNull()).withColumn("reason", F.lit("null_private_key")).write.mode(
            "overwrite"
        ).parquet(f"{quarantine}/epoch={epoch_id}")
        sealed = batch.filter(F.col("private_key").isNotNull()).join(keys, "key_id", "left").select(
            "key_id",
            "keyring_name",
            "requested_at",
            encrypt_text(F.col("private_key"), F.col("key_material")).alias("payload"),
            _bucket(buckets).alias("bucket"),
            F.lit(epoch_id).cast("long").alias("epoch"),
        )
        sealed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "epoch").parquet(
            log_dir
        )
        # at most ``buckets`` values: the touched buckets become a literal filter that prunes the log
        touched = [r.bucket for r in batch.filter("private_key is not null").select(_bucket(buckets).alias("bucket")).distinct().collect()]
        if not touched:
            return
        log = session.read.parquet(log_dir).filter(F.col("bucket").isin(touched) & (F.col("epoch") <= epoch_id))
        own = log.filter(F.col("epoch") == epoch_id).select("key_id").distinct()
        seen = log.join(own, "key_id", "left_semi").join(keys, "key_id")
        opened = seen.withColumn("private_key", decrypt_text(F.col("payload"), F.col("key_material")))
        order = ["requested_at", "private_key", F.col("keyring_name").asc_nulls_first()]
        next_versions(session.read.parquet(history_table), opened, order).select(
            "key_id",
            "version",
            "payload",
            F.lit(ENABLED).alias("state"),
            F.col("key_ring").alias("keyring_name"),
            F.col("requested_at").alias("created_at"),
        ).write.mode("overwrite").parquet(f"{appended}/epoch={epoch_id}")

    query = (
        uploads.writeStream.foreachBatch(store_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return appended


def read_stored(spark: SparkSession, appended: str, history_table: str | None = None) -> DataFrame:
    """The versions that a stream has stored so far; with ``history_table``, the whole history including them."""
    rows = spark.read.parquet(appended)
    newest = rows.groupBy("key_id").agg(F.max("epoch").alias("epoch"))
    stored = rows.join(newest, ["key_id", "epoch"], "left_semi").select(*SECRET_COLUMNS)
    return spark.read.parquet(history_table).select(*SECRET_COLUMNS).union(stored) if history_table else stored


def stream_store_private_keys(
    spark: SparkSession, data_dir: str, buckets: int = DEFAULT_BUCKETS, files_per_batch: int | None = None
) -> DataFrame:
    """Store the uploads of ``key_upload`` as a stream; returns the appended versions."""
    work = new_work_dir(spark, "stream_key_store")
    history_table, keys_table = table_path(data_dir, "secret_version"), table_path(data_dir, "crypto_key")
    uploads = read_upload_stream(spark, stream_path(data_dir, "key_upload"), files_per_batch)
    return read_stored(spark, store_stream(spark, uploads, history_table, keys_table, work, buckets))
