"""Updates of named tables that are stored in buckets of their key."""

from __future__ import annotations

import uuid

import pytest

from tablemend.operators.update import apply_updates
from tablemend.plans import employee
from tablemend.plans.named import update_named_table
from tablemend.sources.buckets import buckets_of, rewrite_bucketed_table, save_bucketed_table
from tablemend.sources.sinks import save_named_table
from test_plans import _plan

ROWS = [("a", 1, "x", 1), ("a", None, None, 2), ("b", 5, None, 3), (None, 7, "n", 4), ("d", None, "w", 5)]
CHANGES = [("a", 1, 10, None), ("a", 3, None, "new"), ("a", 2, 20, "old"), ("b", 1, None, "b"), (None, 9, 99, "no"), ("z", 1, 1, "z")]


@pytest.fixture
def names(spark):
    target, changes = (f"{n}_{uuid.uuid4().hex}" for n in ("target", "changes"))
    save_bucketed_table(spark.createDataFrame(ROWS, "k string, v int, w string, n int"), target, ["k"], 4)
    save_named_table(spark.createDataFrame(CHANGES, "k string, at int, v long, w string"), changes)
    yield target, changes
    for name in (target, changes):
        spark.sql(f"DROP TABLE {name}")


@pytest.mark.parametrize(
    "mode, expected",
    [
        ("patch", {("a", 20, "new", 1), ("a", 20, "new", 2), ("b", 5, "b", 3), (None, 7, "n", 4), ("d", None, "w", 5)}),
        ("fill", {("a", 1, "x", 1), ("a", 20, "new", 2), ("b", 5, "b", 3), (None, 7, "n", 4), ("d", None, "w", 5)}),
    ],
)
def test_one_named_table_updates_another(spark, names, mode, expected):
    for _ in range(2):  # the second time changes nothing
        after = update_named_table(spark, *names, ["v", "w"], ["at"], mode)
        assert {tuple(r) for r in after.collect()} == expected and after.count() == len(ROWS)
        assert buckets_of(spark, names[0]) == (["k"], 4)


def test_only_the_updates_are_shuffled(spark, names, sf001):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        name = f"employee_{uuid.uuid4().hex}"
        save_bucketed_table(spark.read.parquet(f"{sf001}/employee.parquet"), name, ["emp_id"], 8)
        latest = employee.latest_changes(spark, sf001)
        plans = {}

        def updated(current):
            result = apply_updates(current, latest, ["emp_id"], mode="patch", on_duplicate="unchecked")
            plans["stored"] = _plan(result, "simple")
            return result

        for _ in range(2):  # the rewritten table is in buckets as well
            rewrite_bucketed_table(spark, name, updated)
            above_join, below_join = plans["stored"].split("SortMergeJoin")
            above_employee, employee_scan = below_join.split("FileScan")[:2]
            assert "Exchange" not in above_join + above_employee
            assert "Bucketed: true" in employee_scan
        plain = employee.patch_latest_update_per_key(spark, sf001).drop("skills", "address")
        stored = spark.table(name).select(plain.columns)
        assert stored.exceptAll(plain).isEmpty() and stored.count() == plain.count()
        spark.sql(f"DROP TABLE {name}")
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_failed_rewrite_leaves_the_table(spark, names):
    before = spark.table(names[0]).inputFiles()
    with pytest.raises(ValueError, match="other columns"):
        rewrite_bucketed_table(spark, names[0], lambda t: t.drop("n"))
    with pytest.raises(Exception, match="made to fail"):
        rewrite_bucketed_table(spark, names[0], lambda t: t.selectExpr("k", "cast(raise_error('made to fail') as int) v", "w", "n"))
    assert spark.table(names[0]).inputFiles() == before
    with pytest.raises(ValueError, match="no buckets"):
        buckets_of(spark, names[1])
