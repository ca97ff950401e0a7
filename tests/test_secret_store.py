"""Encrypted store of uploads: versions as a brute force computes them, payloads that decrypt exactly."""

from __future__ import annotations

import os
from collections import Counter
from datetime import datetime

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from oracle import assert_same_rows, duckdb_rows
from tablemend.functions.crypto import decrypt_text
from tablemend.plans import secrets
from tablemend.sources.sinks import append_table, new_work_dir, overwrite_table

EXPECTED_STORE_SQL = """
WITH m AS (SELECT key_id, max(version) AS m FROM secret_version GROUP BY key_id),
u AS (SELECT * FROM key_upload WHERE private_key IS NOT NULL)
SELECT u.key_id,
       coalesce(m.m, 0) + row_number() OVER (PARTITION BY u.key_id
           ORDER BY u.requested_at, u.private_key, u.keyring_name) AS version,
       u.private_key, 'ENABLED' AS state, k.keyring_name, u.requested_at AS created_at
FROM u LEFT JOIN m ON u.key_id = m.key_id JOIN crypto_key k ON u.key_id = k.key_id
"""


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def data_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_store_private_keys_versions_and_payloads(spark, data_dir):
    stored = secrets.store_private_keys(spark, data_dir)
    keys = spark.read.parquet(os.path.join(data_dir, "crypto_key.parquet")).select("key_id", "key_material")
    opened = stored.join(keys, "key_id").select(
        "key_id", "version", decrypt_text(F.col("payload"), F.col("key_material")).alias("private_key"),
        "state", "keyring_name", "created_at",
    )
    assert Counter(map(tuple, opened.collect())) == Counter(duckdb_rows(data_dir, EXPECTED_STORE_SQL)[1])
    assert all("\n" not in r.payload for r in stored.select("payload").collect())


def test_encrypted_upload_column_round_trips(spark, data_dir):
    sealed = secrets.encrypt_upload_keys(spark, data_dir)
    assert sealed.columns == ["key_id", "keyring_name", "private_key", "requested_at"]
    keys = spark.read.parquet(os.path.join(data_dir, "crypto_key.parquet"))
    opened = secrets.decrypt_uploads(sealed.select("key_id", "private_key"), keys)
    expected = duckdb_rows(data_dir, "SELECT key_id, private_key FROM key_upload")[1]
    assert Counter(map(tuple, opened.collect())) == Counter(expected)


@pytest.fixture
def one_key(spark):
    """A history with one version sealed elsewhere, one key and its record, and one stored secret (all made up)."""
    history, record = (new_work_dir(spark, name) for name in ("history", "record"))
    row = ("k", 1, "sealed elsewhere", "ENABLED", "ring", datetime(2026, 1, 1))
    columns = "key_id string, version long, payload string, state string, keyring_name string, created_at timestamp_ntz"
    overwrite_table(spark.createDataFrame([row], columns), history)
    keys = spark.createDataFrame([("k", "ring", b"0" * 32)], "key_id string, keyring_name string, key_material binary")
    secrets.start_key_record(spark.read.parquet(history), keys, record)
    upload = spark.createDataFrame(
        [("k", "ring", "made-up secret", datetime(2026, 1, 2))],
        "key_id string, keyring_name string, private_key string, requested_at timestamp_ntz",
    )
    secrets.store_uploads(spark, history, upload, keys, new_work_dir(spark, "refused"))
    return history, record, keys.select("key_id")


def test_a_rotation_that_was_cut_short_is_resumed_with_its_recorded_material(spark, one_key):
    history, record, key_ids = one_key
    pending = spark.createDataFrame(
        [("k", "ring", 3, b"1" * 32)], "key_id string, keyring_name string, from_version long, key_material binary"
    )
    append_table(pending, record)
    secrets.rotate_secrets(spark, history, record, key_ids)
    found = spark.read.parquet(record).orderBy("from_version").collect()
    assert [(r.from_version, bytes(r.key_material)) for r in found] == [(2, b"0" * 32), (3, b"1" * 32)]
    opened = secrets.read_versions(spark.read.parquet(history), spark.read.parquet(record), key_ids)
    assert sorted(map(tuple, opened.collect())) == [("k", 2, "made-up secret"), ("k", 3, "made-up secret")]


def test_missing_or_wrong_material_fails_the_read(spark, one_key):
    history, record, key_ids = one_key
    right = spark.read.parquet(record)
    for wrong in (right.limit(0), right.withColumn("key_material", F.lit(b"2" * 32))):
        with pytest.raises(PySparkException):
            secrets.read_versions(spark.read.parquet(history), wrong, key_ids).collect()


def test_uploads_without_a_private_key_are_quarantined(spark, data_dir):
    quarantine = new_work_dir(spark, "quarantine")
    secrets.store_private_keys(spark, data_dir, quarantine=quarantine)
    sql = "SELECT key_id, keyring_name, requested_at FROM key_upload WHERE private_key IS NULL"
    kept = spark.read.parquet(quarantine)
    assert_same_rows(kept.select("key_id", "keyring_name", "requested_at"), data_dir, sql)
