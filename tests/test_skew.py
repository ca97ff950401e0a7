"""Hot-key splitting: salted joins and bucketed numbering give exactly the plain results."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from tablemend.operators.latest import latest_per_key
from tablemend.operators.numbering import number_within_key
from tablemend.operators.skew import find_hot_keys, salted_left_join
from tablemend.operators.update import apply_updates


def _skewed(spark, seed=7):
    rnd = random.Random(seed)
    target = [(f"k{i}", i, f"t{i}") for i in range(40)] + [("k0", 1000, "dup")]
    updates = []
    for n in range(3000):
        key = "k0" if n % 3 == 0 else ("k1" if n % 5 == 0 else f"k{rnd.randrange(60)}")
        if n % 97 == 0:
            key = None
        updates.append((key, rnd.choice([None, rnd.randrange(10**6)]), n, n % 7))
    t = spark.createDataFrame(target, "k string, v int, w string")
    u = spark.createDataFrame(updates, "k string, v bigint, uid int, ts int")
    return t, u


def test_find_hot_keys_is_bounded_and_exact(spark):
    _, u = _skewed(spark)
    hot = find_hot_keys(u, ["k"], split_rows=300)
    got = {r.k: r.n_rows for r in hot.frame.collect()}
    exact = {r.k: r.n for r in u.filter("k is not null").groupBy("k").agg(F.count("*").alias("n")).collect()}
    assert got == {k: n for k, n in exact.items() if n >= 300}
    assert find_hot_keys(u, ["k"], split_rows=10**9).empty


def test_salted_left_join_equals_plain_left_join(spark):
    t, u = _skewed(spark)
    right = u.filter("k is not null").select(
        F.col("k").alias("rk"), F.col("v").alias("rv"), F.col("uid").alias("ru"), F.lit(True).alias("hit")
    )
    plain = t.join(right, F.col("k") == F.col("rk"), "left")
    salted = salted_left_join(t, right, ["k"], ["rk"], "hit", split_rows=50)
    assert salted.columns == plain.columns
    assert Counter(map(tuple, salted.collect())) == Counter(map(tuple, plain.collect()))


def test_keyed_update_with_hot_keys_matches_plain_path(spark):
    t, u = _skewed(spark)
    a = apply_updates(t, u.select("k", "v"), ["k"], ["v"], on_duplicate="keep", split_rows=40)
    b = apply_updates(t, u.select("k", "v"), ["k"], ["v"], on_duplicate="keep", split_rows=10**9)
    rows_a, rows_b = Counter(map(tuple, a.collect())), Counter(map(tuple, b.collect()))
    assert rows_a == rows_b
    # brute force: every target row meets every update row of its key
    update_rows = u.collect()
    per_key = Counter(r.k for r in update_rows if r.k is not None)
    expected = Counter()
    for row in t.collect():
        news = [x.v for x in update_rows if x.k == row.k]
        for new in news or [None]:
            expected[(row.k, new if new is not None else row.v, row.w)] += 1
    assert rows_a == expected
    assert sum(rows_a.values()) == sum(max(1, per_key[r.k]) for r in t.collect())


def test_bucketed_numbering_equals_row_number(spark):
    _, u = _skewed(spark)
    u = u.filter("k is not null")
    order = ["ts", "uid"]
    plain = u.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("bigint"))
    for split in (25, 10**9):
        got = number_within_key(u, ["k"], order, "n", split_rows=split)
        assert got.columns == plain.columns
        assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))


def test_numbering_with_timestamps_and_column_orders(spark):
    rows = [("a", f"2025-01-{1 + i % 28:02d} 10:00:00", i, None if i % 4 == 0 else f"p{i % 3}") for i in range(400)]
    df = spark.createDataFrame(rows, "k string, t string, i int, p string").withColumn(
        "t", F.col("t").cast("timestamp_ntz")
    )
    order = ["t", F.col("p").asc_nulls_first(), F.col("i")]
    plain = df.withColumn("n", F.row_number().over(Window.partitionBy("k").orderBy(*order)).cast("bigint"))
    got = number_within_key(df, ["k"], order, "n", split_rows=30)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, plain.collect()))


def test_adaptive_split_finds_keys_larger_than_a_partition_share(spark):
    # 400,000 rows, one key with 120,000 of them; 8 shuffle partitions give a share of 50,000,
    # raised to the 100,000-row floor
    u = spark.range(400_000).select(
        F.when(F.col("id") % 10 < 3, F.lit("hot")).otherwise(F.concat(F.lit("k"), (F.col("id") % 997).cast("string"))).alias("k"),
        F.col("id").alias("v"),
    )
    hot = find_hot_keys(u, ["k"])
    assert [(r.k, r.n_rows, r.n_salts) for r in hot.frame.collect()] == [("hot", 120_000, 2)]
    assert find_hot_keys(u.filter(F.col("k") != "hot"), ["k"]).empty
    t = spark.createDataFrame([("hot", 1, "a"), ("k5", 2, "b"), ("none", 3, "c")], "k string, v int, w string")
    right = u.select(F.col("k").alias("rk"), F.col("v").alias("rv"), F.lit(True).alias("hit"))
    salted = salted_left_join(t, right, ["k"], ["rk"], "hit")
    plain = t.join(right, F.col("k") == F.col("rk"), "left")
    # equal as multisets
    assert salted.exceptAll(plain).isEmpty() and plain.exceptAll(salted).isEmpty()
    assert salted.count() == 120_000 + u.filter(F.col("k") == "k5").count() + 1


def test_latest_per_key_carries_maps(spark):
    rows = [("a", 1, {"x": 1}), ("a", 2, {"x": 2}), ("b", 1, None), (None, 9, {"x": 9})]
    df = spark.createDataFrame(rows, "k string, ts int, m map<string,int>")
    got = {r.k: (r.ts, r.m) for r in latest_per_key(df, ["k"], ["ts"]).collect()}
    assert got == {"a": (2, {"x": 2}), "b": (1, None)}


def test_buckets_of_a_hot_key_are_dealt_anew_after_a_join(spark):
    _, u = _skewed(spark)
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        joined = u.join(spark.createDataFrame([("k0",), ("k1",)], "k string"), "k", "left_semi")
        numbered = number_within_key(joined, ["k"], ["ts", "uid"], "n", split_rows=100)
        plan = numbered._jdf.queryExecution().executedPlan().toString()
        got = sorted((r.k, r.n) for r in numbered.collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    assert re.search(r"hashpartitioning\(k#\d+, __nb\w*#\d+, \d+\), REPARTITION_BY_COL", plan)
    counts = Counter(k for k, _ in got)
    assert got == sorted((k, i + 1) for k, n in counts.items() for i in range(n))
