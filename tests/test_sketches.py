"""Small-memory summaries against exact counts."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

from tablemend.operators.sketches import distinct_estimate, frequent_keys


def test_frequent_keys_meet_their_bounds(spark):
    rnd = random.Random(3)
    values = []
    for i in range(60_000):
        r = rnd.random()
        if r < 0.3:
            values.append("hot")
        elif r < 0.32:
            values.append("warm")
        elif r < 0.3295:
            values.append("edge")
        elif r < 0.34:
            values.append(None)
        else:
            values.append(f"v{rnd.randrange(20_000)}")
    df = spark.createDataFrame([(v,) for v in values], "k string").repartition(7)
    n = len(values)
    exact = Counter(v for v in values if v is not None)
    got = {r.k: r.n_est for r in frequent_keys(df, "k", 0.01, capacity=3504).collect()}
    eps = 1 / 1001
    for key, count in exact.items():
        if count >= 0.01 * n:
            assert key in got
        if count < (0.01 - eps) * n:
            assert key not in got
    for key, est in got.items():
        assert exact[key] <= est <= exact[key] + eps * n


def test_distinct_estimate_is_exact_for_small_groups_and_close_for_large(spark):
    rows = [("small", f"s{i % 97}") for i in range(5000)] + [("large", f"l{i}") for i in range(50_000)]
    rows += [("small", None)]
    df = spark.createDataFrame(rows, "g string, v string")
    got = {r.g: r.n for r in df.groupBy("g").agg(distinct_estimate("v").alias("n")).collect()}
    assert got["small"] == 97
    assert abs(got["large"] - 50_000) <= 0.05 * 50_000
    assert isinstance(got["large"], float)


def test_frequent_keys_of_empty_input(spark):
    df = spark.createDataFrame([], "k string")
    assert frequent_keys(df.select(F.col("k")), "k", 0.01).count() == 0
