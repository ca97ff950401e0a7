"""Writing: staged rewrites in place, failures that leave the target intact, previews."""

from __future__ import annotations

import glob
import tempfile

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablemend.operators.compare import compare_rows
from tablemend.operators.update import apply_updates
from tablemend.sources.sinks import overwrite_table, partition_columns, preview, rewrite_table, save_named_table, shared_dir


def _table(spark):
    path = tempfile.mkdtemp(prefix="tablemend-target-") + "/t"
    overwrite_table(spark.createDataFrame([("a", 1), ("b", 2), ("c", None)], "k string, v int"), path)
    return path


def test_rewrite_in_place_reads_back_the_result(spark):
    path = _table(spark)
    updates = spark.createDataFrame([("a", 10), ("c", 30)], "k string, v bigint")
    written = rewrite_table(spark, path, lambda t: apply_updates(t, updates, ["k"], ["v"]))
    assert sorted(map(tuple, written.collect())) == [("a", 10), ("b", 2), ("c", 30)]
    assert sorted(map(tuple, spark.read.parquet(path).collect())) == [("a", 10), ("b", 2), ("c", 30)]


def test_rewrite_that_fails_while_staging_leaves_the_target_unchanged(spark):
    path = _table(spark)

    def broken(t):
        return t.withColumn("v", F.when(F.col("k") == "b", F.raise_error(F.lit("boom"))).otherwise(F.col("v")))

    with pytest.raises(PySparkException):
        rewrite_table(spark, path, broken)
    assert sorted(map(tuple, spark.read.parquet(path).collect()), key=str) == sorted(
        [("a", 1), ("b", 2), ("c", None)], key=str
    )


def test_rewrites_keep_the_partitioning(spark):
    rows = spark.createDataFrame([("a", 1, "x y"), ("b", 2, "z=1"), ("c", None, "x y")], "k string, v int, p string")
    path = tempfile.mkdtemp(prefix="tablemend-target-") + "/t"
    overwrite_table(rows, path, partition_by=["p", "k"])
    save_named_table(rows, "partitioned_rows", path + "-named", ["p", "k"])
    staged = shared_dir(spark).removeprefix("file:") + "/tablemend/staging-*"
    before = set(glob.glob(staged))
    for table, format in ((path, "parquet"), ("partitioned_rows", "table")):
        written = rewrite_table(spark, table, lambda t: t.withColumn("v", F.coalesce("v", F.lit(0)) + 1), format)
        assert sorted(map(tuple, written.select("k", "v", "p").collect())) == [("a", 2, "x y"), ("b", 3, "z=1"), ("c", 1, "x y")]
        assert partition_columns(spark, table, format) == ["p", "k"]
    assert set(glob.glob(staged)) == before


def test_preview_prints_and_returns_the_first_rows(spark, capsys):
    df = spark.createDataFrame([(i, f"r{i}") for i in range(50)], "i int, s string")
    out = preview(df, 5, ["i"])
    assert [r.i for r in out.collect()] == [0, 1, 2, 3, 4]
    assert "r4" in capsys.readouterr().out


def test_compare_rows_counts_multiplicities(spark):
    a = spark.createDataFrame([("x", 1), ("x", 1), ("y", None)], "k string, v int")
    b = spark.createDataFrame([("x", 1), ("y", None), ("x", 1)], "k string, v int")
    c = spark.createDataFrame([("x", 1), ("y", None), ("y", None)], "k string, v int")
    assert compare_rows(a, b).first().same_rows
    row = compare_rows(a, c).first()
    assert not row.same_rows and row.n_written == 3 and row.n_expected == 3
    assert "Exchange" not in compare_rows(a, b)._jdf.queryExecution().executedPlan().toString()  # rows stay where they lie
    other = spark.createDataFrame([("x", 1)], "k string, v bigint")
    assert not compare_rows(a, other).first().same_schema
