"""The three update modes, their common rules and the edge cases, on small hand-built inputs."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import Row
from pyspark.sql import functions as F

from tablemend.operators.update import DuplicateUpdateKeyError, apply_updates, patch_sql

TARGET = "k string, old int, other string"
UPDATES = "k string, old bigint"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def _mode_inputs(spark):
    # one row per line of the mode table: unmatched, value/value, value/NULL, NULL/value, NULL/NULL
    target = spark.createDataFrame(
        [("none", 1, "a"), ("vv", 2, "b"), ("vn", 3, "c"), ("nv", None, "d"), ("nn", None, "e")], TARGET
    )
    updates = spark.createDataFrame([("vv", 20), ("vn", None), ("nv", 40), ("nn", None)], UPDATES)
    return target, updates


EXPECTED = {
    "patch": {"none": 1, "vv": 20, "vn": 3, "nv": 40, "nn": None},
    "fill": {"none": 1, "vv": 2, "vn": 3, "nv": 40, "nn": None},
    "replace": {"none": 1, "vv": 20, "vn": None, "nv": 40, "nn": None},
}


@pytest.mark.parametrize("mode", ["patch", "fill", "replace"])
def test_mode_table(spark, mode):
    target, updates = _mode_inputs(spark)
    out = apply_updates(target, updates, ["k"], ["old"], mode=mode)
    assert out.columns == ["k", "old", "other"]
    assert out.schema["old"].dataType.simpleString() == "int"
    got = {r.k: r.old for r in out.collect()}
    assert got == EXPECTED[mode]


@pytest.mark.parametrize("mode", ["patch", "fill", "replace"])
def test_sql_form_equals_dataframe_form(spark, mode):
    target, updates = _mode_inputs(spark)
    a = apply_updates(target, updates, ["k"], ["old"], mode=mode)
    b = patch_sql(target, updates, ["k"], ["old"], mode=mode)
    assert a.columns == b.columns
    assert _rows(a) == _rows(b)


def test_unmatched_rows_and_other_columns_survive(spark):
    stock = spark.createDataFrame(
        [(11, "bolt", 40), (12, "washer", 900), (13, "rivet", 0), (14, None, 7)], "part int not null, label string, pieces int"
    )
    counted = spark.createDataFrame([(13, 250), (14, 6), (99, 1)], "part int, pieces int")
    out = apply_updates(stock, counted, ["part"], ["pieces"])
    assert sorted(map(tuple, out.collect())) == [(11, "bolt", 40), (12, "washer", 900), (13, "rivet", 250), (14, None, 6)]


def test_empty_update_set_is_a_no_op(spark):
    target, _ = _mode_inputs(spark)
    empty = spark.createDataFrame([], UPDATES)
    for mode in ("patch", "fill", "replace"):
        assert _rows(apply_updates(target, empty, ["k"], ["old"], mode=mode)) == _rows(target)


def test_empty_target_keeps_schema(spark):
    target = spark.createDataFrame([], TARGET)
    _, updates = _mode_inputs(spark)
    out = apply_updates(target, updates, ["k"], ["old"])
    assert out.count() == 0
    assert out.schema.simpleString() == target.schema.simpleString()


def test_null_partly_null_and_unknown_keys_are_ignored(spark):
    target = spark.createDataFrame([("a", 1, 1), ("b", None, 2)], "k1 string, k2 int, v int")
    updates = spark.createDataFrame(
        [(None, 1, 10), ("a", None, 11), (None, None, 12), ("zz", 1, 13), ("b", None, 14)], "k1 string, k2 int, v int"
    )
    out = apply_updates(target, updates, ["k1", "k2"], ["v"], mode="replace")
    assert _rows(out) == Counter([("a", 1, 1), ("b", None, 2)])


def test_repeated_update_key_raises_or_multiplies(spark):
    target, _ = _mode_inputs(spark)
    updates = spark.createDataFrame([("vv", 20), ("vv", 21), ("unknown", 1), ("unknown", 2)], UPDATES)
    with pytest.raises(DuplicateUpdateKeyError):
        apply_updates(target, updates, ["k"], ["old"])
    kept = apply_updates(target, updates, ["k"], ["old"], on_duplicate="keep")
    assert sorted(r.old for r in kept.collect() if r.k == "vv") == [20, 21]
    assert kept.count() == 6


def test_repeated_unknown_keys_do_not_raise(spark):
    target, _ = _mode_inputs(spark)
    updates = spark.createDataFrame([("unknown", 1), ("unknown", 2), (None, 3), (None, 4)], UPDATES)
    assert apply_updates(target, updates, ["k"], ["old"]).count() == 5


def test_every_target_row_of_a_key_is_updated(spark):
    target = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y")], TARGET)
    updates = spark.createDataFrame([("a", 9)], UPDATES)
    assert [r.old for r in apply_updates(target, updates, ["k"], ["old"]).collect()] == [9, 9]


def test_zero_empty_and_nan_are_values(spark):
    target = spark.createDataFrame([("a", 1, "x", 1.0)], "k string, i int, s string, d double")
    updates = spark.createDataFrame([("a", 0, "", float("nan"))], "k string, i int, s string, d double")
    (row,) = apply_updates(target, updates, ["k"]).collect()
    assert row.i == 0 and row.s == "" and math.isnan(row.d)


def test_bigint_into_int_stays_int_and_overflow_raises(spark):
    target = spark.createDataFrame([("a", 1, "x")], TARGET)
    ok = spark.createDataFrame([("a", 5)], UPDATES)
    out = apply_updates(target, ok, ["k"], ["old"])
    assert out.schema["old"].dataType.simpleString() == "int"
    too_big = spark.createDataFrame([("a", 2**40)], UPDATES)
    with pytest.raises(PySparkException):
        apply_updates(target, too_big, ["k"], ["old"]).collect()


def test_fractional_into_whole_is_rejected(spark):
    target = spark.createDataFrame([("a", 1, "x")], TARGET)
    updates = spark.createDataFrame([("a", 1.9)], "k string, old double")
    with pytest.raises(TypeError):
        apply_updates(target, updates, ["k"], ["old"])


def test_number_into_text_is_rejected(spark):
    target = spark.createDataFrame([("a", 1, "x")], TARGET)
    updates = spark.createDataFrame([("a", 7)], "k string, other int")
    with pytest.raises(TypeError):
        apply_updates(target, updates, ["k"], ["other"])


def test_awkward_column_names(spark):
    target = spark.createDataFrame([("a", 1, 2, 3)], "`the key` string, `a.b` int, `c d` int, `e``f` int")
    updates = spark.createDataFrame([("a", 10, 20, 30)], "`the key` string, `a.b` int, `c d` int, `e``f` int")
    out = apply_updates(target, updates, ["the key"])
    assert out.columns == ["the key", "a.b", "c d", "e`f"]
    assert tuple(out.first()) == ("a", 10, 20, 30)
    assert tuple(patch_sql(target, updates, ["the key"], ["a.b", "c d", "e`f"]).first()) == ("a", 10, 20, 30)


def test_nested_and_exotic_types_pass_through_or_replace_whole(spark):
    schema = (
        "k string, s struct<x:int,y:string>, arr array<int>, m map<string,int>, dec decimal(10,2), ts timestamp_ntz"
    )
    ts = datetime(2025, 1, 2, 3, 4, 5)
    target = spark.createDataFrame([("a", Row(x=1, y="p"), [1, 2], {"q": 1}, Decimal("1.50"), ts)], schema)
    updates = spark.createDataFrame([("a", Row(x=2, y=None), [3], {"r": 2}, Decimal("2.25"), None)], schema)
    out = apply_updates(target, updates, ["k"], ["s", "arr", "m", "dec"])
    (row,) = out.collect()
    assert row.s == Row(x=2, y=None) and row.arr == [3] and row.m == {"r": 2} and row.dec == Decimal("2.25")
    assert row.ts == ts
    assert out.schema == target.schema or out.schema.simpleString() == target.schema.simpleString()


def test_target_order_and_columns_are_kept(spark):
    target = spark.createDataFrame([("x", 1, "a")], "other string, old int, k string")
    updates = spark.createDataFrame([("a", 5)], UPDATES)
    out = apply_updates(target, updates, ["k"])
    assert out.columns == ["other", "old", "k"]
    assert tuple(out.first()) == ("x", 5, "a")


def test_update_set_carrying_fewer_columns_keeps_the_rest(spark):
    target, updates = _mode_inputs(spark)
    out = apply_updates(target, updates, ["k"], columns=None)
    assert out.columns == ["k", "old", "other"]
    assert sorted(r.other for r in out.collect()) == ["a", "b", "c", "d", "e"]


def test_invalid_requests_fail_before_any_job(spark):
    target, updates = _mode_inputs(spark)
    with pytest.raises(ValueError):
        apply_updates(target, updates, [], ["old"])
    with pytest.raises(ValueError):
        apply_updates(target, updates, ["k"], ["k"])
    with pytest.raises(KeyError):
        apply_updates(target, updates, ["k"], ["missing"])
    with pytest.raises(KeyError):
        apply_updates(target, updates, ["nokey"], ["old"])
    with pytest.raises(ValueError):
        apply_updates(target, updates, ["k"], ["old"], mode="merge")


def test_names_match_case_insensitively(spark):
    target, _ = _mode_inputs(spark)
    updates = spark.createDataFrame([("vv", 99)], "K string, OLD bigint")
    out = apply_updates(target, updates, ["k"], ["old"])
    assert {r.k: r.old for r in out.collect()}["vv"] == 99


def test_updates_derived_from_the_target(spark):
    target, _ = _mode_inputs(spark)
    updates = target.select("k", (F.col("old") * 10).alias("old"))
    out = apply_updates(target, updates, ["k"], ["old"])
    assert {r.k: r.old for r in out.collect()}["vv"] == 20
