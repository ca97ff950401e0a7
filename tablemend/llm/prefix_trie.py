"""The trie of conversation beginnings, with totals over each subtree.

Conversations that begin alike share a path from the root, so the trie shows how many tokens a prefix cache saves. A
node is known by a 128-bit key: the exclusive or of a hash of each of its turns with its place. Thus keys come from
ordinary windows, and a long conversation is cut into blocks. Two of n nodes share a key with a probability of about
n * n / 2**129.

Subtree totals use time-forward processing. The nodes of a shard are sorted deepest first. Each node passes its totals
to its parent, through a queue in which they wait for the parent's turn. A shard is a whole subtree with a bounded number
of conversations. The few nodes above the shards then get the totals of the shards' roots and are processed alike.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablemend.operators.numbering import number_within_key
from tablemend.operators.skew import find_hot_keys
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named

#: Turns of one conversation whose keys are summed in one task.
BLOCK = 1 << 16
#: A shard holds the conversations of one subtree: as many as this, or more if there would be over MOST_ABOVE nodes above.
SHARD_CONVERSATIONS = 100
MOST_ABOVE = 100_000
#: Range of conversation ids that are joined to one text before hashing.
ID_RANGE = 4096

KEY = ["depth", "key1", "key2"]
PARENT = ["parent1", "parent2"]
TOTALS = ["n_children", "n_leaves", "saved_tokens"]
NODE = "depth long, key1 long, key2 long, parent1 long, parent2 long, conv_id long, n_convs long, ends_sha256 string"
NODE += ", n_children long, n_leaves long, saved_tokens long, parent_conv_id long"


def numbered_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text, hash1, hash2): each conversation's turns, numbered from 1 in the order of ``turn``.

    Null turns come first. Equal ones are ordered by role, then by a hash of their text. A null role or text is empty.
    Rows without a conversation are left out.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    rows = turns.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        "turn",
        role.alias("role"),
        text.alias("text"),
        F.xxhash64(role, text).alias("hash1"),
        F.xxhash64(F.lit(1), role, text).alias("hash2"),
    )
    return number_within_key(rows, ["conv_id"], ["turn", "role", "hash1", "hash2"], "depth").drop("turn")


def _beginnings(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, key1, key2, parent1, parent2, n_bytes): for each turn, the node of all turns up to it."""
    turns = turns.select("conv_id", "depth", F.octet_length("text").cast("long").alias("n_bytes"), "hash1", "hash2")
    for i in (1, 2):
        turns = turns.withColumn(f"term{i}", F.xxhash64(F.lit(i), "depth", "hash1", "hash2"))
    turns = turns.withColumn("block", F.floor(F.col("depth") / BLOCK))
    so_far = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = turns.select("*", *[F.bit_xor(f"term{i}").over(so_far).alias(f"key{i}") for i in (1, 2)])
    long = find_hot_keys(turns, ["conv_id"], BLOCK)
    if not long.empty:
        blocks = turns.join(long.frame, "conv_id", "left_semi").groupBy("conv_id", "block")
        blocks = blocks.agg(*[F.bit_xor(f"term{i}").alias(f"term{i}") for i in (1, 2)])
        before = Window.partitionBy("conv_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
        carried = [F.bit_xor(f"term{i}").over(before).alias(f"carried{i}") for i in (1, 2)]
        keyed = keyed.join(blocks.select("conv_id", "block", *carried), ["conv_id", "block"], "left")
        for i in (1, 2):
            key = F.col(f"key{i}").bitwiseXOR(F.coalesce(f"carried{i}", F.lit(0)))
            keyed = keyed.withColumn(f"key{i}", key)
    parents = [F.col(f"key{i}").bitwiseXOR(F.col(f"term{i}")).alias(f"parent{i}") for i in (1, 2)]
    return keyed.select("conv_id", *KEY, *parents, "n_bytes")


def _written(df: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _hash_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One SHA-256 for each node, over its texts of ids in the given order, joined by commas."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*[c.to_pylist() for c in batch.columns], strict=True):
            if key != node:
                if node is not None:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, hashlib.sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield from _digest_rows(done)
    if node is not None:
        yield from _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> Iterator[pa.RecordBatch]:
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], [*KEY, "ends_sha256"])


def _ends(beginnings: DataFrame) -> DataFrame:
    """(depth, key1, key2, ends_sha256) of the nodes at which conversations end.

    Ids are joined range by range before they meet, so that the ids of many equal conversations reach a task as few rows.
    """
    last = beginnings.groupBy("conv_id").agg(F.max(F.struct(*KEY)).alias("last")).select("conv_id", "last.*")
    ranges = last.groupBy(*KEY, F.floor(F.col("conv_id") / ID_RANGE).alias("id_range"))
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ordered = ranges.agg(ids.alias("ids")).repartition(*KEY).sortWithinPartitions(*KEY, "id_range")
    return ordered.select(*KEY, "ids").mapInArrow(_hash_lists, "depth long, key1 long, key2 long, ends_sha256 string")


def _levels(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each depth, in the given order."""
    parts: list[pa.RecordBatch] = []
    for batch in batches:
        depths = batch.column("depth").to_numpy()
        for start, stop in pairwise([0, *(np.flatnonzero(np.diff(depths)) + 1), len(depths)]):
            if start == stop:
                continue
            if parts and parts[-1].column("depth")[0].as_py() != depths[start]:
                yield pa.Table.from_batches(parts)
                parts = []
            parts.append(batch.slice(start, stop - start))
    if parts:
        yield pa.Table.from_batches(parts)


def _joint_keys(rows: pa.Table, names: list[str]) -> np.ndarray:
    """Two 64-bit columns as one array of 16 bytes a row, which numpy can sort."""
    both = np.stack([rows[n].to_numpy() for n in names], axis=1)
    return np.ascontiguousarray(both).view("S16").ravel()


def _with_columns(rows: pa.Table, columns: dict[str, np.ndarray | pa.Array]) -> pa.Table:
    for name, values in columns.items():
        rows = rows.set_column(rows.column_names.index(name), name, pa.array(values))
    return rows


def _pass_totals_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Process nodes deepest first: each waits until its parent's level comes, then adds its totals to the parent's.

    The queue holds one level of the partition at a time. A node whose parent is elsewhere keeps a null parent_conv_id.
    """
    waiting: pa.Table | None = None
    for level in _levels(batches):
        totals = {c: level[c].to_numpy().copy() for c in TOTALS}
        if waiting is not None and waiting["depth"][0].as_py() == level["depth"][0].as_py() + 1:
            keys = _joint_keys(level, KEY[1:])
            order = np.argsort(keys)
            due = _joint_keys(waiting, PARENT)
            at = order[np.minimum(np.searchsorted(keys, due, sorter=order), len(keys) - 1)]
            here = keys[at] == due
            np.add.at(totals["n_children"], at[here], 1)
            for c in TOTALS[1:]:
                np.add.at(totals[c], at[here], waiting[c].to_numpy()[here])
            parents = pa.array(level["conv_id"].to_numpy()[at], mask=~here)
            waiting = _with_columns(waiting, {"parent_conv_id": parents})
        if waiting is not None:
            yield from waiting.to_batches()
        totals["n_leaves"] = np.where(totals["n_children"] == 0, 1, totals["n_leaves"])
        waiting = _with_columns(level, totals)
    if waiting is not None:
        yield from waiting.to_batches()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text) of conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text, and is read as :func:`numbered_turns` says; more columns are ignored.
    ``conversations`` (conv_id) may name more conversations, which have no turns. The columns are:

    * conv_id: the smallest conversation that begins so; depth: the number of turns; parent_conv_id: the same of the
      sequence without its last turn, null for the empty one
    * n_convs: conversations that begin so; n_children: distinct next turns; n_leaves: sequences in the subtree that
      nothing continues
    * saved_tokens: UTF-8 bytes of text that a prefix cache saves in the subtree, as each repeated turn is read once
    * ends_sha256: SHA-256 of the ids of conversations that end here, in ascending order, joined by commas

    Without conversations there are no rows.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    ids = ids.filter("conv_id IS NOT NULL").select(F.col("conv_id").cast("long")).distinct()
    roots = ids.select("conv_id", *[F.lit(0).cast("long").alias(c) for c in [*KEY, *PARENT, "n_bytes"]])
    beginnings = _written(_beginnings(numbered_turns(turns)).union(roots), "beginnings")

    nodes = beginnings.groupBy(*KEY).agg(
        *[F.min(p).alias(p) for p in PARENT],
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("n_convs"),
        ((F.count("*") - 1) * F.min("n_bytes")).alias("saved_tokens"),
    )
    nodes = nodes.join(_ends(beginnings), KEY, "left").select(
        *KEY,
        *PARENT,
        "conv_id",
        "n_convs",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
        *[F.lit(0).cast("long").alias(c) for c in TOTALS[:2]],
        "saved_tokens",
        F.lit(None).cast("long").alias("parent_conv_id"),
    )
    nodes = _written(nodes, "trie_nodes")

    # at most MOST_ABOVE nodes and the root can have so many conversations
    most = max(SHARD_CONVERSATIONS, beginnings.count() // MOST_ABOVE)
    is_above = (F.col("n_convs") > most) | (F.col("depth") == 0)
    above = nodes.filter(is_above)
    first_below = beginnings.join(F.broadcast(above.select(*KEY)), KEY, "left_anti").groupBy("conv_id")
    shards = first_below.agg(F.min(F.struct(*KEY)).alias("top")).select("conv_id", "top")
    sharded = nodes.filter(~is_above).join(shards, "conv_id").repartition("top").sortWithinPartitions(F.desc("depth"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    below = _written(sharded.select(*columns).mapInArrow(_pass_totals_up, NODE), "trie_shards")

    passed = below.filter("parent_conv_id IS NULL").groupBy((F.col("depth") - 1).alias("depth"), *PARENT)
    passed = passed.agg(F.count("*").alias("c"), F.sum("n_leaves").alias("l"), F.sum("saved_tokens").alias("s"))
    passed = passed.toDF(*KEY, "c", "l", "s")
    for total, part in zip(TOTALS, "cls", strict=True):
        above = above.withColumnRenamed(total, f"own_{part}")
    above = above.join(passed, KEY, "left")
    for total, part in zip(TOTALS, "cls", strict=True):
        above = above.withColumn(total, F.col(f"own_{part}") + F.coalesce(part, F.lit(0)))
    above = above.select(*columns).repartition(1).sortWithinPartitions(F.desc("depth"))
    above = _written(above.mapInArrow(_pass_totals_up, NODE), "trie_top")

    tops = above.select((F.col("depth") + 1).alias("depth"), "key1", "key2", F.col("conv_id").alias("top_conv_id"))
    tops = tops.toDF("depth", *PARENT, "top_conv_id")
    below = below.join(F.broadcast(tops), ["depth", *PARENT], "left")
    below = below.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "top_conv_id"))
    out = ["conv_id", "depth", "parent_conv_id", "n_convs", *TOTALS, "ends_sha256"]
    return above.select(*out).union(below.select(*out))


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trie of the ``conversations`` table."""
    return prefix_trie(read_named(spark, data_dir, "conversations", ["conv_id", "turn", "role", "text"]))
