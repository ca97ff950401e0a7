"""Streaming jobs: per-micro-batch writes, any arrival order, exactly once across restarts."""

from __future__ import annotations

import os
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from oracle import assert_same_rows
from tablemend.functions.crypto import decrypt_text
from tablemend.plans import employee, feed, secrets
from tablemend.sources.tables import table_path
from tablemend.streaming import key_store, patch, quarantine
from tablemend.streaming.key_store import (
    UPLOAD_COLUMNS,
    read_stored,
    read_upload_stream,
    store_stream,
    stream_store_private_keys,
)
from tablemend.streaming.patch import fold_stream, patched_by, stream_patch_employee
from tablemend.streaming.quarantine import quarantine_stream, read_feed_stream, stream_quarantine_updates

COLS = ["key_id", "version", "state", "keyring_name", "created_at"]


def test_quarantine_stream_matches_batch(spark, odd_dir):
    assert_same_rows(stream_quarantine_updates(spark, odd_dir), odd_dir, feed.QUARANTINE_SQL)


def test_quarantine_stream_over_several_files_and_a_restart(spark, sf001):
    rows = spark.read.parquet(table_path(sf001, "employee_update"))
    folder = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="quarantine-")
    keys = os.path.join(work, "keys")
    feed.employee_keys(spark, sf001).write.parquet(keys)
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    _write_part(rows.filter("batch_id % 2 = 1"), folder, "employee_update_a")
    _write_part(rows.filter("batch_id % 4 = 0"), folder, "employee_update_b")
    quarantine_stream(spark, read_feed_stream(spark, f"{folder}/employee_update*.parquet"), keys, out, checkpoint)
    _write_part(rows.filter("batch_id % 4 = 2"), folder, "employee_update_c")
    quarantine_stream(spark, read_feed_stream(spark, f"{folder}/employee_update*.parquet"), keys, out, checkpoint)
    got = spark.read.parquet(out).select(*feed.FEED_COLUMNS, "reason")
    assert spark.read.parquet(out).select("epoch").distinct().count() == 3
    expected = feed.unusable_updates(rows, feed.employee_keys(spark, sf001))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def _write_part(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "staging", name))
    (part,) = [f for f in os.listdir(os.path.join(folder, "staging", name)) if f.endswith(".parquet")]
    os.rename(os.path.join(folder, "staging", name, part), os.path.join(folder, f"{name}.parquet"))


def test_key_store_stream_is_order_independent_and_exactly_once(spark, sf001):
    uploads = spark.read.parquet(table_path(sf001, "key_upload")).select(*UPLOAD_COLUMNS)
    # made-up uploads for the test: one with no private key, and one that sorts first but arrives last
    extra = spark.createDataFrame(
        [("key-000-000001", "kr-test", None, "2025-01-01 00:00:00")], "key_id string, keyring_name string, private_key string, requested_at string"
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    early = spark.createDataFrame(
        [("key-000-000001", "kr-test", "made-up early key text", "2024-01-01 00:00:00")],
        "key_id string, keyring_name string, private_key string, requested_at string",
    ).withColumn("requested_at", F.col("requested_at").cast("timestamp_ntz"))
    late_half = uploads.filter(F.col("requested_at") >= "2026-01-01")
    early_half = uploads.filter(F.col("requested_at") < "2026-01-01")

    folder = tempfile.mkdtemp(prefix="uploads-")
    work = tempfile.mkdtemp(prefix="store-")
    history, keys = table_path(sf001, "secret_version"), table_path(sf001, "crypto_key")
    _write_part(late_half, folder, "key_upload_a")
    _write_part(early_half.unionByName(extra), folder, "key_upload_b")
    store_stream(spark, read_upload_stream(spark, f"{folder}/key_upload*.parquet"), history, keys, work, buckets=4)
    # restart on the same checkpoint after one more file arrives
    _write_part(early, folder, "key_upload_c")
    appended = store_stream(spark, read_upload_stream(spark, f"{folder}/key_upload*.parquet"), history, keys, work, buckets=4)

    everything = uploads.unionByName(extra).unionByName(early)
    batch = secrets.encrypt_uploads(spark.read.parquet(history), everything, spark.read.parquet(keys))
    streamed = read_stored(spark, appended)
    assert read_stored(spark, appended, history).count() == spark.read.parquet(history).count() + streamed.count()
    assert sorted(map(tuple, streamed.select(COLS).collect())) == sorted(map(tuple, batch.select(COLS).collect()))

    key_table = spark.read.parquet(keys).select("key_id", "key_material")
    opened = streamed.join(key_table, "key_id").select(
        "key_id", "version", decrypt_text(F.col("payload"), F.col("key_material")).alias("text")
    )
    expected = secrets.next_versions(
        spark.read.parquet(history),
        everything.filter(F.col("private_key").isNotNull()),
        ["requested_at", F.col("private_key").asc_nulls_first(), F.col("keyring_name").asc_nulls_first()],
    ).select("key_id", "version", F.col("private_key").alias("text"))
    assert sorted(map(tuple, opened.collect())) == sorted(map(tuple, expected.collect()))
    quarantined = spark.read.parquet(os.path.join(work, "quarantine"))
    assert quarantined.count() == 1


def test_key_store_stream_equals_batch_store_on_odd_tables(spark, odd_dir):
    streamed = stream_store_private_keys(spark, odd_dir)
    batch = secrets.store_private_keys(spark, odd_dir)
    assert Counter(map(tuple, streamed.select(COLS).collect())) == Counter(map(tuple, batch.select(COLS).collect()))


def test_streams_read_tables_stored_as_folders(spark, odd_dir, tmp_path):
    for name in ("employee", "employee_update", "key_upload", "crypto_key", "secret_version"):
        spark.read.parquet(table_path(odd_dir, name)).repartition(3).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(stream_quarantine_updates(spark, str(tmp_path), files_per_batch=2), odd_dir, feed.QUARANTINE_SQL)
    streamed = stream_store_private_keys(spark, str(tmp_path), files_per_batch=2)
    batch = secrets.store_private_keys(spark, odd_dir)
    assert Counter(map(tuple, streamed.select(COLS).collect())) == Counter(map(tuple, batch.select(COLS).collect()))


def test_key_store_writes_no_clear_text_and_takes_uploads_without_keys(spark, odd_dir, tmp_path):
    history, keys = table_path(odd_dir, "secret_version"), table_path(odd_dir, "crypto_key")
    uploads = spark.read.parquet(table_path(odd_dir, "key_upload")).select(*UPLOAD_COLUMNS)
    uploads.write.parquet(str(tmp_path / "all"))
    store_stream(spark, read_upload_stream(spark, str(tmp_path / "all")), history, keys, str(tmp_path / "work"))
    for folder in ("uploads", "appended", "quarantine"):
        written = spark.read.parquet(str(tmp_path / "work" / folder))
        text = F.concat_ws(" ", *[F.col(c).cast("string") for c in written.columns])
        assert written.filter(text.contains("PRIVATE KEY")).count() == 0
    uploads.withColumn("private_key", F.lit(None).cast("string")).write.parquet(str(tmp_path / "none"))
    stored = store_stream(spark, read_upload_stream(spark, str(tmp_path / "none")), history, keys, str(tmp_path / "other"))
    assert read_stored(spark, stored).count() == 0


def test_patch_stream_matches_the_batch_in_any_order_and_after_a_restart(spark, sf001):
    rows = spark.read.parquet(table_path(sf001, "employee_update"))
    folder = tempfile.mkdtemp(prefix="feed-")
    work = tempfile.mkdtemp(prefix="patch-")
    out, checkpoint = os.path.join(work, "out"), os.path.join(work, "checkpoint")
    # the newest rows come first, and some rows come twice
    latest = rows.selectExpr("max(batch_id)").first()[0]
    parts = [f"batch_id > {latest // 2}", f"batch_id <= {latest // 2} and update_id % 2 = 0", "update_id % 2 = 1"]
    for i, part in enumerate(parts):
        _write_part(rows.filter(part), folder, f"employee_update_{i}")
        if i:
            fold_stream(spark, read_feed_stream(spark, f"{folder}/employee_update*.parquet"), out, checkpoint)
    assert spark.read.parquet(out).select("epoch").distinct().count() == 3
    patched = patched_by(spark.read.parquet(table_path(sf001, "employee")), out)
    assert_same_rows(patched, sf001, employee.LATEST_CHANGE_PATCH_SQL)


def test_patch_stream_of_odd_rows(spark, odd_dir):
    assert_same_rows(stream_patch_employee(spark, odd_dir), odd_dir, employee.LATEST_CHANGE_PATCH_SQL)


def test_quarantine_stream_takes_small_files_together(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(quarantine, "new_work_dir", lambda *_: str(tmp_path / "work"))
    for name in ("employee", "employee_update"):
        spark.read.parquet(table_path(odd_dir, name)).repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert stream_quarantine_updates(spark, str(tmp_path)).count()
    assert spark.read.parquet(str(tmp_path / "work" / "quarantine")).select("epoch").distinct().count() == 1


def test_patch_stream_takes_small_files_together(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(patch, "new_work_dir", lambda *_: str(tmp_path / "work"))
    for name in ("employee", "employee_update"):
        spark.read.parquet(table_path(odd_dir, name)).repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert_same_rows(stream_patch_employee(spark, str(tmp_path)), odd_dir, employee.LATEST_CHANGE_PATCH_SQL)
    assert spark.read.parquet(str(tmp_path / "work" / "newest")).select("epoch").distinct().count() == 1


def test_key_store_takes_small_files_together(spark, odd_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(key_store, "new_work_dir", lambda *_: str(tmp_path / "work"))
    for name in ("key_upload", "crypto_key", "secret_version"):
        spark.read.parquet(table_path(odd_dir, name)).repartition(4).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert stream_store_private_keys(spark, str(tmp_path)).count()
    assert spark.read.parquet(str(tmp_path / "work" / "uploads")).select("epoch").distinct().count() == 1
