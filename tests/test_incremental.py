"""Feeds applied part by part, and rewrites of single partitions."""

from __future__ import annotations

import glob
import itertools
import os

import pytest

from tablemend.operators.incremental import catch_up
from tablemend.operators.update import apply_updates, patch_sql
from tablemend.sources.sinks import new_work_dir, overwrite_table, rewrite_partitions

FEED = "k string, changed_at int, update_id long, v long, w string"
PARTS = [
    [("a", 5, 1, 50, None), ("a", 7, 2, None, "x"), ("b", 1, 3, 10, "b"), (None, 9, 4, 1, "n")],
    [("a", 6, 5, 60, "late"), ("b", 1, 2, 11, None), ("a", 6, 5, 60, "late")],
    [("a", 4, 6, 40, "older"), ("c", 1, 7, 1, "c"), ("b", 1, 9, None, "newer")],
]


@pytest.mark.parametrize("order", list(itertools.permutations(range(3))))
def test_parts_in_any_order_give_the_newest_values(spark, order):
    table, record = new_work_dir(spark, "target"), new_work_dir(spark, "record")
    overwrite_table(spark.createDataFrame([("a", 0, "0", 1), ("b", None, None, 2), ("b", 3, None, 3), (None, 4, "n", 4)], "k string, v int, w string, n int"), table)
    for i in order:
        part = spark.createDataFrame(PARTS[i], FEED)
        catch_up(spark, table, record, part, ["k"], ["v", "w"], ["changed_at", "update_id"])
        assert catch_up(spark, table, record, part, ["k"], ["v", "w"], ["changed_at", "update_id"]) == 0
    rows = {tuple(r) for r in spark.read.parquet(table).collect()}
    assert rows == {("a", 60, "x", 1), ("b", 10, "newer", 2), ("b", 10, "newer", 3), (None, 4, "n", 4)}


def files(table: str) -> dict[str, int]:
    return {f: os.stat(f).st_mtime_ns for f in glob.glob(f"{table}/*/*.parquet")}


@pytest.fixture
def by_group(spark) -> str:
    table = new_work_dir(spark, "by_group")
    rows = [(i, f"v{i}", g) for i, g in enumerate(["x y", "a%3A", None, "z", "z", "2024"])]
    overwrite_table(spark.createDataFrame(rows, "k int, v string, grp string"), table, partition_by=["grp"])
    return table


def test_only_touched_partitions_are_rewritten(spark, by_group):
    before = files(by_group)
    changes = spark.createDataFrame([(0, "new"), (1, "new"), (2, "new"), (99, "none")], "k int, v string")
    after = rewrite_partitions(spark, by_group, changes, ["k"], lambda now: apply_updates(now, changes, ["k"], ["v"]))
    assert {(r.k, r.v, r.grp) for r in after.collect()} == {
        (0, "new", "x y"), (1, "new", "a%3A"), (2, "new", None), (3, "v3", "z"), (4, "v4", "z"), (5, "v5", "2024")
    }
    kept = {f for f, time in files(by_group).items() if before.get(f) == time}
    assert {f.split("/")[-2] for f in kept} == {"grp=z", "grp=2024"}


def test_failed_partition_rewrites_change_nothing(spark, by_group):
    before = files(by_group)
    changes = spark.createDataFrame([(0, "new")], "k int, v string")
    with pytest.raises(ValueError, match="other partitions"):
        rewrite_partitions(spark, by_group, changes, ["k"], lambda now: now.limit(0))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        rewrite_partitions(spark, by_group, changes, ["k"], lambda now: now.selectExpr("k", "string(k / (k - k)) v", "grp"))
    assert files(by_group) == before
    unknown = changes.filter("k < 0")
    assert rewrite_partitions(spark, by_group, unknown, ["k"], lambda now: now.limit(0)).count() == 6


def test_sql_patch_splits_hot_keys(spark):
    target = spark.createDataFrame([(f"k{i}", i) for i in range(20)] + [(None, 7)], "k string, v int")
    updates = spark.createDataFrame([("k0" if i % 2 else f"k{i % 20}", i % 3, i) for i in range(2000)], "k string, v long, row long")
    plain = patch_sql(target, updates, ["k"], ["v"])
    salted = patch_sql(target, updates, ["k"], ["v"], split_rows=100)
    assert "__hot_s" in salted._jdf.queryExecution().toString() and "__hot_s" not in plain._jdf.queryExecution().toString()
    assert sorted(salted.collect(), key=str) == sorted(plain.collect(), key=str)
