"""Plan shape: pruned scans, pushed filters, one join per update, no Python in the hot path."""

from __future__ import annotations

import contextlib
import io
import re

from tablemend.plans import employee, feed, secrets


def _plan(df, mode="formatted") -> str:
    buffer = io.StringIO()
    with contextlib.redirect_stdout(buffer):
        df.explain(mode)
    return buffer.getvalue()


def _read_schemas(plan: str) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^\n]*>)", plan)


def test_salary_patch_reads_only_key_and_value_of_the_feed(spark, sf001):
    plan = _plan(employee.update_salary_only(spark, sf001))
    assert "struct<emp_id:string,salary:bigint>" in _read_schemas(plan)
    assert "IsNotNull(emp_id)" in plan


def test_keyed_update_is_one_join_without_python(spark, sf001):
    for job in (employee.update_salary_only, employee.update_employee_data, employee.patch_latest_update_per_key):
        plan = _plan(job(spark, sf001))
        assert len(re.findall(r"^\(\d+\) \w*(HashJoin|MergeJoin|NestedLoopJoin)", plan, re.M)) == 1, job.__name__
        assert "Python" not in plan and "ArrowEval" not in plan


def test_latest_change_fold_is_a_partial_aggregation(spark, sf001):
    plan = _plan(employee.latest_changes(spark, sf001))
    assert "Window" not in plan
    assert "HashAggregate" in plan or "ObjectHashAggregate" in plan or "SortAggregate" in plan
    assert re.search(r"partial_max", plan)


def test_scan_columns_prunes_the_scan(spark, sf001):
    assert _read_schemas(_plan(feed.scan_columns(spark, sf001))) == ["struct<emp_id:string,salary:bigint>"]


def test_view_filter_reaches_the_scan(spark, sf001):
    plan = _plan(feed.scan_view(spark, sf001))
    assert "PushedFilters: [IsNotNull(salary)]" in plan
    assert _read_schemas(plan) == ["struct<emp_id:string,salary:bigint,changed_at:timestamp_ntz>"]


def test_state_filter_reaches_the_scan(spark, sf001):
    plan = _plan(secrets.latest_enabled_version(spark, sf001))
    assert "EqualTo(state,ENABLED)" in plan


def test_update_only_check_prunes_the_wide_patch(spark, sf001):
    plan = _plan(employee.update_only_check(spark, sf001))
    assert all("kpi_01" not in schema for schema in _read_schemas(plan))


def test_salted_join_shuffles_on_key_and_salt(spark):
    from pyspark.sql import functions as F

    from tablemend.operators.update import apply_updates

    target = spark.createDataFrame([(f"k{i}", i) for i in range(20)], "k string, v int")
    updates = spark.createDataFrame([("k0" if i % 2 else f"k{i % 20}", i) for i in range(2000)], "k string, v bigint")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = apply_updates(target, updates, ["k"], ["v"], on_duplicate="keep", split_rows=100)
        plan = _plan(out, "simple")
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
    partitionings = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert any("__hot_s" in p and "k#" in p for p in partitionings), partitionings
    assert any("__hot_s" in p and "__upd_k0" in p for p in partitionings), partitionings
    # k0 receives the 1,000 odd rows and the 100 even rows whose index is a multiple of 20
    assert out.filter(F.col("k") == "k0").count() == 1000 + 100
