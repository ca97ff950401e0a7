"""Envelope encryption: each secret under a data key of its own, and the data keys under one master key for each keyring.

A store is a folder with three tables. ``payloads`` holds the encrypted secrets and is never rewritten. ``data_keys``
holds the encrypted data key of each payload and says which master key encrypts it. ``master_keys`` holds the master keys
in use. Rotating a master key thus rewrites nothing but the small data keys of its keyring. Keys travel as columns, so
they don't appear in plans or logs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.crypto import decrypt_text, encrypt_text, new_key_material
from tablemend.sources.sinks import append_table, new_work_dir, overwrite_table, rewrite_partitions, rewrite_table

SECRET = ["key_id", "version"]


def _partition(keyring: Column) -> Column:
    """A folder name that no reader takes for a number; keyrings may share one."""
    return F.concat(F.lit("r"), F.substring(F.sha2(keyring, 256), 1, 12))


def seal_secrets(spark: SparkSession, secrets: DataFrame, store: str) -> None:
    """Encrypt ``secrets`` (key_id, version, keyring_name, private_key) into the new folder ``store``.

    Each keyring gets master key 1. A secret and its encrypted data key are made from one evaluation of random bytes
    and written together, so a task that runs again can't part them. NULL secrets stay NULL.
    """
    rings = secrets.select("keyring_name").distinct().withColumn("master_key", F.lit(1).cast("long"))
    overwrite_table(new_key_material(rings), f"{store}/master_keys")
    masters = spark.read.parquet(f"{store}/master_keys").withColumnRenamed("key_material", "__master")
    sealed = new_key_material(secrets.join(masters, "keyring_name"), "__data_key").select(
        *SECRET,
        "keyring_name",
        "master_key",
        encrypt_text(F.col("private_key"), F.col("__data_key")).alias("payload"),
        encrypt_text(F.base64("__data_key"), F.col("__master")).alias("data_key"),
    )
    path = new_work_dir(spark, "sealed")
    overwrite_table(sealed, path)
    sealed = spark.read.parquet(path)
    keys = sealed.select(*SECRET, "keyring_name", "master_key", "data_key", _partition(F.col("keyring_name")).alias("part"))
    overwrite_table(keys, f"{store}/data_keys", partition_by=["part"])
    overwrite_table(sealed.select(*SECRET, "payload"), f"{store}/payloads")


def rotate_master_key(spark: SparkSession, store: str, keyring_name: str, keyrings: DataFrame) -> None:
    """Encrypt the data keys of ``keyring_name`` under a new master key, and forget the one before.

    Fails if ``keyrings`` lacks the keyring. The new master key is stored first and the replaced one removed last, so
    every secret can be opened at any time, also after a rotation that was cut short.
    """
    is_ring = F.col("keyring_name") == keyring_name
    if keyrings.filter(is_ring).isEmpty():
        raise ValueError(f"no keyring is named {keyring_name!r}")
    folder = f"{store}/master_keys"
    number = (spark.read.parquet(folder).filter(is_ring).agg(F.max("master_key")).first()[0] or 0) + 1
    ring = keyrings.filter(is_ring).select("keyring_name").distinct().withColumn("master_key", F.lit(number).cast("long"))
    path = new_work_dir(spark, "master_key")
    overwrite_table(new_key_material(ring), path)
    append_table(spark.read.parquet(path), folder)

    masters = spark.read.parquet(folder).filter(is_ring)
    new = masters.filter(F.col("master_key") == number).select("keyring_name", F.col("key_material").alias("__new"))

    def sealed_again(keys: DataFrame) -> DataFrame:
        opened = keys.join(masters, ["keyring_name", "master_key"], "left").join(new, "keyring_name", "left")
        again = encrypt_text(decrypt_text(F.col("data_key"), F.col("key_material")), F.col("__new"))
        return opened.select(
            *SECRET,
            "keyring_name",
            F.when(is_ring, F.lit(number)).otherwise(F.col("master_key")).alias("master_key"),
            F.when(is_ring, again).otherwise(F.col("data_key")).alias("data_key"),
            "part",
        )

    rewrite_partitions(spark, f"{store}/data_keys", ring.select(_partition(F.col("keyring_name")).alias("part")), ["part"], sealed_again)
    rewrite_table(spark, folder, lambda now: now.filter(~is_ring | (F.col("master_key") == number)))


def open_secrets(spark: SparkSession, store: str) -> DataFrame:
    """(key_id, version, keyring_name, master_key, private_key) of every secret in ``store``, decrypted.

    A missing or wrong key or an altered payload fails the job.
    """
    payloads, keys, masters = (spark.read.parquet(f"{store}/{t}") for t in ("payloads", "data_keys", "master_keys"))
    found = payloads.join(keys, SECRET, "left").join(masters, ["keyring_name", "master_key"], "left")
    data_key = F.unbase64(decrypt_text(F.col("data_key"), F.col("key_material")))
    return found.select(*SECRET, "keyring_name", "master_key", decrypt_text(F.col("payload"), data_key).alias("private_key"))
