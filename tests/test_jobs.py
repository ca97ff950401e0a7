"""Every job with a SQL statement returns the statement's rows in DuckDB, at sf0.01 and on the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same_rows
from tablemend.plans import employee, feed, secrets
from tablemend.sources.sinks import new_work_dir


def test_preview_is_the_first_rows_in_order(spark, sf001):
    assert_same_rows(employee.preview_result(spark, sf001), sf001, employee.PREVIEW_SQL, ordered=True)


def test_readback_check_agrees(spark, sf0001):
    (row,) = employee.readback_check(spark, sf0001).collect()
    assert row.same_schema and row.same_rows and row.n_written == row.n_expected > 0


def test_update_schema_check_verdicts(spark, sf0001):
    got = {r.column_name: r.verdict for r in feed.update_schema_check(spark, sf0001).collect()}
    assert got["salary"] == "narrow" and got["emp_id"] == "same" and got["update_id"] == "missing"


def test_late_arrival_conflicts_on_made_up_rows(spark, tmp_path):
    # made-up employees and change rows: E2's old salary change arrives in a later batch
    emp = spark.createDataFrame([("E1", "A", 1, "S"), ("E2", "B", 2, "S")], "emp_id string, name string, salary int, department string")
    rows = [
        (1, 0, "E1", None, 10, None, "2025-01-01 00:00:00", "2025-01-01 01:00:00"),
        (2, 0, "E2", None, 20, "Ops", "2025-02-01 00:00:00", "2025-02-01 01:00:00"),
        (3, 1, "E2", None, 15, None, "2025-01-15 00:00:00", "2025-03-01 01:00:00"),
        (4, 1, "E9", None, 99, None, "2025-01-15 00:00:00", "2025-03-01 01:00:00"),
    ]
    feed_rows = spark.createDataFrame(
        rows, "update_id long, batch_id long, emp_id string, name string, salary long, department string, c string, l string"
    ).selectExpr("update_id", "batch_id", "emp_id", "name", "salary", "department",
                 "cast(c as timestamp_ntz) as changed_at", "cast(l as timestamp_ntz) as loaded_at")
    emp.write.parquet(str(tmp_path / "employee.parquet"))
    feed_rows.write.parquet(str(tmp_path / "employee_update.parquet"))
    got = [tuple(r) for r in employee.late_arrival_conflicts(spark, str(tmp_path)).collect()]
    assert got == [("E2", "salary", "20", "15")]


def test_validate_key_uploads_on_made_up_rows(spark, tmp_path):
    # made-up uploads covering every problem, and one that has several (the first wins)
    keys = spark.createDataFrame([("k1", "ring-a", bytearray(32))], "key_id string, keyring_name string, key_material binary")
    uploads = spark.createDataFrame(
        [("k1", "ring-a", "text", "2025-01-01 00:00:00"), ("k1", "ring-b", "text", "2025-01-02 00:00:00"),
         ("k1", "ring-a", "", "2025-01-03 00:00:00"), ("k1", "ring-b", None, "2025-01-04 00:00:00"),
         ("k9", "ring-a", None, "2025-01-05 00:00:00"), ("k1", "ring-a", "text", "2025-01-01 00:00:00")],
        "key_id string, keyring_name string, private_key string, t string",
    ).selectExpr("key_id", "keyring_name", "private_key", "cast(t as timestamp_ntz) as requested_at")
    got = sorted((r.requested_at.day, r.problem) for r in secrets.check_uploads(uploads, keys).collect())
    assert got == [(1, "ok"), (1, "ok"), (2, "keyring_mismatch"), (3, "empty_key_text"), (4, "null_key_text"), (5, "no_key")]


def test_ingest_quarantines_what_no_employee_can_take(spark, odd_dir):
    clean, quarantine = new_work_dir(spark, "clean"), new_work_dir(spark, "quarantine")
    feed.load_update_feed(spark, odd_dir, clean, quarantine)
    assert_same_rows(spark.read.parquet(quarantine), odd_dir, feed.QUARANTINE_SQL)
    assert_same_rows(spark.read.parquet(clean), odd_dir, feed.CLEAN_FEED_SQL)
