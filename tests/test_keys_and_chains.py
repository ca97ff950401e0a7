"""Chains of pointers, words one error apart, differences between copies and envelope encryption."""

from __future__ import annotations

import random

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tablemend.operators.chains import follow_chains
from tablemend.operators.compare import differing_rows
from tablemend.operators.typos import one_error_away
from tablemend.plans import envelope
from tablemend.plans.replica import sync_replica
from tablemend.sources.sinks import new_work_dir, overwrite_table


def followed(links: dict[str, str | None]) -> set[tuple]:
    found = set()
    for node in links:
        path = [node]
        while (after := links[path[-1]]) in links and after not in path:
            path.append(after)
        if after in links:
            found.add((node, None, None, min(path[path.index(after) :])))
        else:
            found.add((node, path[-1], len(path) - 1, None))
    return found


@pytest.mark.parametrize("kind", ["long", "random", "cycles", "none"])
def test_chains_equal_step_by_step_walks(spark, kind):
    rng = random.Random(3)
    names = [f"n{i:03}" for i in range(150)]
    if kind == "long":
        links = dict(zip(names, [*names[1:], None], strict=True))
    elif kind == "random":
        links = {n: rng.choice([*names, "unknown", None, None]) for n in names}
    elif kind == "cycles":  # a tail of 50 nodes into a cycle of 97, one node on its own, and a pair
        links = dict(zip(names, [*names[1:147], names[50], names[147], names[149], names[148]], strict=True))
    else:
        links = {}
    frame = spark.createDataFrame(list(links.items()), "node string, next string")
    assert {tuple(r) for r in follow_chains(frame).collect()} == followed(links)


def one_error(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def test_words_one_error_away_equal_brute_force(spark):
    rng = random.Random(1)
    words = {"".join(rng.choice("aé😀-:+") for _ in range(rng.randrange(5))) for _ in range(120)} | {""}
    given, known = ({w for w in words if rng.random() < 0.6} for _ in range(2))
    frames = [spark.createDataFrame([(w,) for w in [*ws, *ws, None]], "w string") for ws in (given, known)]
    got = one_error_away(*frames, "w").collect()
    assert len(got) == len(set(got))
    assert {tuple(r) for r in got} == {(a, b) for a in given for b in known if one_error(a, b)}


def test_the_index_of_words_is_not_broadcast(spark):
    words = spark.createDataFrame([("ab",), ("ac",)], "w string")
    plan = one_error_away(words, words, "w")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


COPY = "k string, a int, b int, tags array<string>, at struct<x:int,y:int>"


def test_differences_tell_where_nulls_are(spark):
    one = [("p", None, 1, ["x", None], (1, None)), ("q", 1, None, None, None), ("r", 0, 0, [], (0, 0)), ("r", 0, 0, [], (0, 0))]
    other = [("p", 1, None, ["x", None], (1, None)), ("q", 1, None, None, None), ("r", 0, 0, [], (0, 0))]
    frames = [spark.createDataFrame(rows, COPY) for rows in (one, other)]
    found = {(r.k, r.a, r.n_a, r.n_b) for r in differing_rows(*frames, ["k"]).collect()}
    assert found == {("p", None, 1, 0), ("p", 1, 0, 1), ("r", 0, 2, 1)}
    swapped = spark.createDataFrame([("p", None, 1, [None, "x"], (None, 1))], COPY)
    assert differing_rows(frames[0].filter("k = 'p'"), swapped, ["k"]).count() == 2
    assert differing_rows(frames[0], frames[0], ["k"]).isEmpty()


def test_replica_is_synced(spark):
    primary = spark.createDataFrame([("a", 1), ("a", 1), ("b", 2), ("d", 4)], "k string, v int")
    table = new_work_dir(spark, "replica")
    overwrite_table(spark.createDataFrame([("a", 1), ("b", 3), ("c", 5), ("d", 4)], "k string, v int"), table)
    found = {tuple(r) for r in sync_replica(spark, primary, table, ["k"]).collect()}
    assert found == {("a", 1, 2, 1), ("b", 2, 1, 0), ("b", 3, 0, 1), ("c", 5, 0, 1)}
    assert sorted(tuple(r) for r in spark.read.parquet(table).collect()) == [("a", 1), ("a", 1), ("b", 2), ("d", 4)]
    assert sync_replica(spark, primary, table, ["k"]).isEmpty()


@pytest.fixture
def store(spark) -> str:
    """Secrets made up for the test."""
    rows = [("k1", 1, "ring-a", "text é"), ("k1", 2, "ring-a", ""), ("k2", 1, "ring-b", "other"), ("k3", 1, "ring-b", None)]
    folder = new_work_dir(spark, "store")
    envelope.seal_secrets(spark, spark.createDataFrame(rows, "key_id string, version long, keyring_name string, private_key string"), folder)
    return folder


def test_master_keys_rotate_without_touching_payloads(spark, store):
    rings = spark.createDataFrame([("ring-a",), ("ring-b",), ("ring-c",)], "keyring_name string")
    tables = {t: spark.read.parquet(f"{store}/{t}").collect() for t in ("payloads", "data_keys", "master_keys")}
    for _ in range(2):
        envelope.rotate_master_key(spark, store, "ring-a", rings)
    opened = {tuple(r) for r in envelope.open_secrets(spark, store).collect()}
    assert opened == {("k1", 1, "ring-a", 3, "text é"), ("k1", 2, "ring-a", 3, ""), ("k2", 1, "ring-b", 1, "other"), ("k3", 1, "ring-b", 1, None)}
    assert sorted(spark.read.parquet(f"{store}/payloads").collect()) == sorted(tables["payloads"])
    kept = set(spark.read.parquet(f"{store}/data_keys").collect()) & set(tables["data_keys"])
    assert {r.keyring_name for r in kept} == {"ring-b"}
    masters = spark.read.parquet(f"{store}/master_keys")
    assert {(r.keyring_name, r.master_key) for r in masters.collect()} == {("ring-a", 3), ("ring-b", 1)}
    with pytest.raises(ValueError, match="ring-d"):
        envelope.rotate_master_key(spark, store, "ring-d", rings)


def test_a_replaced_master_key_opens_nothing(spark, store):
    folder = f"{store}/master_keys"
    old = spark.createDataFrame(spark.read.parquet(folder).collect())
    envelope.rotate_master_key(spark, store, "ring-a", old.select("keyring_name"))
    overwrite_table(old.withColumn("master_key", F.when(F.col("keyring_name") == "ring-a", 2).otherwise(1)), folder)
    with pytest.raises(PySparkException):
        envelope.open_secrets(spark, store).collect()
