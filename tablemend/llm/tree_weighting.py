"""Language-model scores by context-tree weighting.

A text's bytes are predicted from the bytes before them. Each byte is eight binary decisions, and each decision has a
Krichevsky-Trofimov estimate in the context of the last 0, 1, 2, ... ``DEPTH`` bytes. A node of the context tree weighs its own
estimate against those of the longer contexts below it by how well each would have coded the training text, so that
all depths are mixed.

Every context seen at least ``LEAST_COUNT`` times in training has a node of its own, so the tree grows with the corpus. All
rarer contexts below a node are counted together. The tree is a table: contexts that end in the same ``ROOT`` bytes lie in one
part, where their nodes are weighed, and only what stands above, which hardly grows, is weighed in one place. Each context and
next byte then has a log probability. Texts find the frequent ones in memory and the others in a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm.language_id import remainder
from tablemend.llm.words import hash_words, released, text_bytes
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named

DEPTH = 6
LEAST_COUNT = 4
#: Last bytes of a context that decide in which part of the tree it lies.
ROOT = 3
#: Stands before and after each text; UTF-8 has no such byte.
EDGE = 0xFF
#: Words with at least one in so many training tokens are looked up in the executors' memory, the others in a join.
FREQUENT_SHARE = 1 << 17
#: Entries of the tree, each a context and its next byte, that are looked up in the executors' memory: the most frequent ones.
FREQUENT_CONTEXTS = 1 << 23
#: Marks the rarer contexts below a node, which are counted together.
REST = np.uint64(1 << 55)
#: Distinct contexts that a task counts before it hands them on.
HELD = 1 << 22
#: Places in texts whose contexts are sorted and counted together.
PLACES = 1 << 23
SMALL = np.arange(256, dtype=np.uint8)
SMALL[ord("A") : ord("Z") + 1] += 0x20
#: Bytes of text handled at once.
BLOCK = 1 << 20


class Level(NamedTuple):
    """The nodes of one depth. Each entry is a context and next byte (sorted); ``parents`` are entries one depth higher."""

    entries: np.ndarray
    counts: np.ndarray
    parents: np.ndarray
    inner: np.ndarray
    members: np.ndarray
    places: np.ndarray


def contexts_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """In blocks: the last DEPTH bytes (the latest lowest), the next byte, and the text, for every byte and text end."""
    for keys, text in _keys_of(texts):
        yield keys >> np.uint64(8), keys & np.uint64(255), text


def _keys_of(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """In blocks of up to 256 texts: a key of the last DEPTH bytes and the next one, and the text, for every byte and text end."""
    data, bounds = text_bytes(texts)
    first = 0
    while first < len(texts):
        stop = min(first + 256, max(first + 1, int(np.searchsorted(bounds, bounds[first] + BLOCK, "right")) - 1), len(texts))
        own = bounds[first : stop + 1] - bounds[first]
        small = SMALL[data[bounds[first] : bounds[stop]]]
        # DEPTH edge bytes before each text, and after the last
        places = own + DEPTH * np.arange(1, len(own) + 1)
        padded = np.full(int(places[-1]), EDGE, np.uint8)
        for start, end, place in zip(own[:-1].tolist(), own[1:].tolist(), places.tolist(), strict=False):
            padded[place : place + end - start] = small[start:end]
        # every eight bytes as a number, whose highest seven are the context and the next byte
        keys = np.ndarray(len(padded) - 2 * DEPTH + 1, ">u8", padded, strides=(1,)).astype(np.uint64) >> np.uint64(8)
        is_place = np.ones(len(keys), bool)
        is_place[(places[1:-1] - 2 * DEPTH + 1)[:, None] + np.arange(DEPTH - 1)] = False
        yield keys[is_place], np.repeat(np.arange(first, stop), np.diff(own) + 1)
        first = stop


def _summed(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, and the sums of their counts. Each part's keys are sorted."""
    keys, counts = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
    order = np.argsort(keys, kind="stable")  # merges sorted runs
    keys = keys[order]
    starts = _starts(keys)
    return keys[starts], np.add.reduceat(counts[order].astype(float), starts) if len(starts) else np.zeros(0)


def _starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    is_new = np.ones(len(values), bool)
    is_new[1:] = values[1:] != values[:-1]
    return np.flatnonzero(is_new)


def _count_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each context and next byte occurs in training texts; 0 for those that only other texts have."""

    def count() -> None:
        # the lowest bit tells whether the text is for training
        packed = np.concatenate(places)
        places.clear()
        packed.sort()
        starts = _starts(packed >> np.uint64(1))
        keys = packed[starts] >> np.uint64(1)
        packed &= np.uint64(1)
        parts.append((keys, np.add.reduceat(packed, starts)))

    def counted() -> pa.RecordBatch:
        found, counts = parts[0]
        return pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts.astype(np.int64))], ["key", "n"])

    places, parts = [], []
    for batch in released(batches):
        training = batch.column(1).to_numpy(zero_copy_only=False).astype(np.uint64)
        for keys, text in _keys_of(batch.column(0)):
            places.append(keys << np.uint64(1) | training[text])
            if sum(map(len, places)) < PLACES:
                continue
            count()
            if sum(len(p[0]) for p in parts) > HELD:
                parts = [_summed(parts)]
                if len(parts[0][0]) > HELD // 2:
                    yield counted()
                    parts = []
    if places:
        count()
    if parts:
        parts = [_summed(parts)]
        yield counted()


def _log_factorial(x: np.ndarray) -> np.ndarray:
    """The logarithm of the gamma function at x + 1/2, from Stirling's series."""
    shifted = x + 8.5
    series = (shifted - 0.5) * np.log(shifted) - shifted + 0.9189385332046727 + 1 / (12 * shifted) - 1 / (360 * shifted**3)
    return series - sum(np.log(x + 0.5 + i) for i in range(8))


LOG_FACTORIALS = _log_factorial(np.arange(1 << 13) / 2)


def _log_estimate(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log probability that the Krichevsky-Trofimov estimator gives to all decisions counted."""

    def log_factorial(x: np.ndarray) -> np.ndarray:
        out = LOG_FACTORIALS[np.minimum(2 * x, len(LOG_FACTORIALS) - 1).astype(np.int64)]
        large = 2 * x >= len(LOG_FACTORIALS)
        out[large] = _log_factorial(x[large])
        return out

    return log_factorial(zeros) + log_factorial(ones) - log_factorial(zeros + ones + 0.5) - np.log(np.pi)


def _levels(keys: np.ndarray, counts: np.ndarray, first: int, last: int) -> list[Level]:
    """The nodes from depth ``first`` to ``last`` over distinct ``keys``, each a context and next byte."""
    levels: list[Level] = []
    members, place = np.arange(len(keys)), np.zeros(len(keys), np.int64)
    for depth in range(first, last + 1):
        if not len(members):
            break
        label = keys[members] >> np.uint64(8) & np.uint64((1 << 8 * depth) - 1)
        kept = np.ones(len(members), bool)
        if depth > first:
            _, inverse = np.unique(label, return_inverse=True)
            kept = np.bincount(inverse, counts[members])[inverse] >= LEAST_COUNT
            label = np.where(kept, label, REST | label & np.uint64((1 << 8 * (depth - 1)) - 1))
        entries, at = np.unique(label << np.uint64(8) | keys[members] & np.uint64(255), return_inverse=True)
        parents = np.zeros(len(entries), np.int64)
        parents[at] = place[members]
        if levels:  # a node is an inner one if a context below it has its own node
            above = levels[-1]
            _, node = np.unique(above.entries >> np.uint64(8), return_inverse=True)
            above.inner[:] = np.bincount(node[place[members[kept]]], minlength=len(node))[node] > 0
        levels.append(Level(entries, np.bincount(at, counts[members]), parents, np.zeros(len(entries), bool), members, at))
        place[members] = at
        members = members[kept]
    return levels


def weigh(
    keys: np.ndarray, counts: np.ndarray, first: int, last: int, below: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Mix the estimates of the depths from ``first`` to ``last`` for distinct ``keys``, each a context and next byte.

    For each of a byte's eight decisions: the probability that the depths give to the one taken, and the share left to
    longer contexts. Then the keys at depth ``first``, their counts, and the log probabilities of all training decisions
    there. ``below`` holds such log probabilities for depth ``last``, if longer contexts are weighed elsewhere.
    """
    levels = _levels(keys, counts, first, last)
    odds, rest = np.zeros((8, len(keys))), np.zeros((8, len(keys)))
    top = np.zeros((8, len(levels[0].entries)))
    for bit in range(8):
        groups, ups, shares, ones_odds = [], [], [], []
        for level in levels:
            node = level.entries >> np.uint64(8 - bit)
            new = np.concatenate(([True], node[1:] != node[:-1]))
            starts = np.flatnonzero(new)
            ups.append(groups[-1][0][level.parents[starts]] if groups else None)
            groups.append((np.cumsum(new) - 1, starts))
        weighted = None
        for d in range(len(levels) - 1, -1, -1):
            level, starts = levels[d], groups[d][1]
            taken = (level.entries >> np.uint64(7 - bit) & np.uint64(1)).astype(float)
            total, ones = np.add.reduceat(level.counts, starts), np.add.reduceat(level.counts * taken, starts)
            estimate, share = _log_estimate(total - ones, ones), np.ones(len(starts))
            if first + d == last and below is not None:
                member = np.zeros(len(level.entries), np.int64)
                member[level.places] = level.members
                own = level.entries[starts] >> np.uint64(8) < REST
                estimate = np.where(own, below[bit][member[starts]], estimate)
                share[own] = 0
            elif weighted is not None:
                both = np.logaddexp(estimate, np.bincount(ups[d + 1], weighted, len(starts))) - np.log(2)
                inner = level.inner[starts]
                share = np.where(inner, np.exp(estimate - np.log(2) - both), 1.0)
                estimate = np.where(inner, both, estimate)
            weighted = estimate
            shares.append(share)
            ones_odds.append((ones + 0.5) / (total + 1))
        top[bit] = weighted[groups[0][0]]
        mixed, left = 0.0, 1.0
        for d, level in enumerate(levels):
            share, own_odds = shares[-1 - d], ones_odds[-1 - d]
            if d:
                mixed, left = mixed[ups[d]], left[ups[d]]
            mixed, left = mixed + left * share * own_odds, left * (1 - share)
            at = groups[d][0][level.places]
            odds[bit, level.members], rest[bit, level.members] = mixed[at], left[at]
        zero = keys >> np.uint64(7 - bit) & np.uint64(1) == 0
        odds[bit, zero] = 1 - rest[bit, zero] - odds[bit, zero]
    return odds, rest, levels[0].entries, levels[0].counts, top


def _weigh_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Weigh all contexts with the same last bytes. Rows with ``weighted`` are their roots."""
    parts = [(b.column(0).to_numpy().view(np.uint64), b.column(1).to_numpy()) for b in batches if len(b)]
    if not parts:
        return
    keys, counts = _summed(parts)
    odds, _, roots, root_counts, weighted = weigh(keys, counts, ROOT, DEPTH)
    for k, n, values, is_root in ((keys, counts, odds, False), (roots, root_counts, weighted, True)):
        for start in range(0, len(k), 100_000):
            own = slice(start, start + 100_000)
            size = len(k[own])
            lists = pa.ListArray.from_arrays(
                np.arange(0, 8 * size + 1, 8, dtype=np.int32),
                pa.array(values[:, own].T.ravel().astype(np.float64 if is_root else np.float32)),
            )
            none = pa.nulls(size, pa.list_(pa.float32() if is_root else pa.float64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(k[own].view(np.int64)), pa.array(n[own].astype(np.int64)), *((none, lists) if is_root else (lists, none))],
                ["key", "n", "odds", "weighted"],
            )


def byte_scores(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(key, log_p): the log probability of every next byte in its context; first the most frequent ones, then the others.

    ``texts`` has the columns text and training. The key is the context's last DEPTH bytes, then the next byte. Up to
    FREQUENT_CONTEXTS rows are in the first table.
    """
    spark = texts.sparkSession
    path = new_work_dir(spark, "contexts")
    texts.select("text", "training").mapInArrow(_count_bytes, "key long, n long").repartition(
        F.shiftrightunsigned("key", 8).bitwiseAND((1 << 8 * ROOT) - 1)
    ).mapInArrow(_weigh_part, "key long, n long, odds array<float>, weighted array<double>").write.parquet(path)
    rows = spark.read.parquet(path)
    roots = rows.filter(F.col("weighted").isNotNull()).select("key", "n", "weighted").orderBy("key").toArrow()
    keys = roots["key"].to_numpy().view(np.uint64)
    odds = left = np.zeros((8, 0))
    if len(keys):
        weighted = roots["weighted"].combine_chunks().flatten().to_numpy().reshape(-1, 8).T
        odds, left, *_ = weigh(keys, roots["n"].to_numpy().astype(float), 0, ROOT, weighted)
    shared = spark.sparkContext.broadcast((keys, odds.T.astype(np.float32), left.T.astype(np.float32)))

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, odds, left = shared.value
        for batch in released(batches):
            own = batch.column(0).to_numpy().view(np.uint64)
            at = np.searchsorted(keys, own & np.uint64((1 << 8 * (ROOT + 1)) - 1))
            below = batch.column(1).flatten().to_numpy().reshape(-1, 8)
            log_p = np.log(np.clip(odds[at] + left[at] * below, 1e-12, 1)).sum(axis=1, dtype=np.float64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(log_p.astype(np.float32))], ["key", "log_p"])

    entries = rows.filter(F.col("odds").isNotNull()).withColumn("level", F.floor(4 * F.log2(F.col("n") + 1)))
    sizes = sorted(entries.groupBy("level").count().collect(), reverse=True)
    held = np.cumsum([r["count"] for r in sizes]) <= FREQUENT_CONTEXTS
    least = min((r["level"] for r, fits in zip(sizes, held, strict=True) if fits), default=1 << 10)
    frequent, others = (
        entries.filter(own).select("key", "odds").mapInArrow(finish, "key long, log_p float")
        for own in (F.col("level") >= least, F.col("level") < least)
    )
    return frequent, others


def known_log_probabilities(
    texts: pa.Array, keys: np.ndarray, log_p: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's sum of ``log_p`` over its bytes and its end; then the keys that are not in ``keys``, and their offsets by text."""
    out = np.zeros(len(texts))
    missing, owners = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for keys_here, text in _keys_of(texts):
        # a block has up to 256 texts, so a text's number fits beside the key, and a plain sort does
        packed = keys_here << np.uint64(8) | (text - text[0]).astype(np.uint64)
        packed.sort()
        own, text = packed >> np.uint64(8), text[0] + (packed & np.uint64(255)).astype(np.int64)
        starts = _starts(own)
        distinct = own[starts]
        at = np.minimum(np.searchsorted(keys, distinct), max(0, len(keys) - 1))
        hit = keys[at] == distinct if len(keys) else np.zeros(len(distinct), bool)
        values = np.zeros(len(distinct))
        values[hit] = log_p[at[hit]]
        times = np.diff(np.append(starts, len(own)))
        out += np.bincount(text, np.repeat(values, times), minlength=len(texts))
        rare = np.flatnonzero(np.repeat(~hit, times))
        rare = rare[np.argsort((text[rare] - text.min()).astype(np.uint8), kind="stable")]
        missing.append(own[rare])
        owners.append(text[rare])
    return out, np.concatenate(missing), np.searchsorted(np.concatenate(owners), np.arange(len(texts) + 1))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in released(batches):
        found, counts = np.unique(hash_words(batch.column(0)).hashes, return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["word", "n"])


SCORED = """row long, doc_id long, held_out boolean, n_tokens long, n_known long, base_score double, score double,
    n_bytes long, words array<long>, counts array<int>, contexts array<long>"""


def score(docs: DataFrame) -> DataFrame:
    """Score ``docs`` (doc_id, text, held_out) with models learned from the rows that are not held out.

    ``score`` is the log10 probability of the whole text by the context tree and ``bits_per_byte`` its code length.
    ``base_score`` is that of its words, each with its frequency among the training words; a text's end counts as a word.
    A-Z are lower-cased for both. A null text counts as empty.
    """
    spark = docs.sparkSession
    training = docs.filter(~F.col("held_out")).select("text")
    usual, unusual = byte_scores(docs.select("text", F.coalesce(~F.col("held_out"), F.lit(False)).alias("training")))
    path = new_work_dir(spark, "words")
    words = training.mapInArrow(_count_words, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words.write.parquet(path)
    words = spark.read.parquet(path)
    sums = words.agg(F.count("*").alias("distinct"), F.sum("n").alias("all")).first()
    texts = training.count()
    total = (sums["all"] or 0) + texts
    known_words = sums["distinct"] + (texts > 0)
    floor = total + 0.1 * (known_words + 1)
    frequent = words.filter(F.col("n") * FREQUENT_SHARE >= total).toPandas().sort_values("word")
    shared = spark.sparkContext.broadcast((frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.int64)))

    usual = usual.toArrow()
    order = np.argsort(usual["key"].to_numpy().view(np.uint64))
    tree = spark.sparkContext.broadcast((usual["key"].to_numpy().view(np.uint64)[order], usual["log_p"].to_numpy()[order]))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, counts = shared.value
        frequent, counts = np.append(frequent, 0), np.append(counts, 0)
        for whole in released(batches):
            for start in range(0, len(whole), 1000):
                batch = whole.slice(start, 1000)
                found = hash_words(batch.column(3))
                text = np.repeat(np.arange(len(batch)), np.diff(found.offsets))
                hashes = found.hashes.view(np.int64)
                at = np.searchsorted(frequent[:-1], hashes)
                hit = (frequent[at] == hashes) & (at < len(frequent) - 1)
                base = np.bincount(text[hit], np.log10((counts[at[hit]] + 0.1) / floor), minlength=len(batch))
                rare = np.unique(np.rec.fromarrays((text[~hit], hashes[~hit])), return_counts=True)
                offsets = np.searchsorted(rare[0].f0, np.arange(len(batch) + 1)).astype(np.int32)
                by_tree, missing, ends = known_log_probabilities(batch.column(3), *tree.value)
                yield pa.RecordBatch.from_arrays(
                    [
                        *batch.columns[:3],
                        pa.array(np.diff(found.offsets) + 1),
                        pa.array(np.bincount(text[hit], minlength=len(batch)) + int(texts > 0)),
                        pa.array(base + np.log10((texts + 0.1) / floor)),
                        pa.array(by_tree / np.log(10)),
                        pa.array(np.diff(text_bytes(batch.column(3))[1])),
                        pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(rare[0].f1))),
                        pa.ListArray.from_arrays(offsets, pa.array(rare[1].astype(np.int32))),
                        pa.ListArray.from_arrays(ends.astype(np.int32), pa.array(missing.view(np.int64))),
                    ],
                    [c.split()[0] for c in SCORED.split(",")],
                )

    path = new_work_dir(spark, "scores")
    docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long"), "held_out", "text").mapInArrow(
        describe, SCORED
    ).write.parquet(path)
    rows = spark.read.parquet(path)
    rare = (
        rows.select("row", F.explode(F.arrays_zip("words", "counts")).alias("w"))
        .select("row", F.col("w.words").alias("word"), F.col("w.counts").alias("times"))
        .join(words, "word", "left")
        .groupBy(F.col("row").alias("rare_row"))
        .agg(
            F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rare_known"),
            F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 0.1) / F.lit(float(floor)))).alias("rare_score"),
        )
    )
    rare_contexts = (
        rows.select("row", F.explode("contexts").alias("key"))
        .join(unusual, "key")
        .groupBy(F.col("row").alias("context_row"))
        .agg((F.sum("log_p") / float(np.log(10))).alias("context_score"))
    )
    rows = rows.join(rare_contexts, F.col("row") == F.col("context_row"), "left").withColumn(
        "score", F.col("score") + F.coalesce("context_score", F.lit(0.0))
    )
    return rows.join(rare, F.col("row") == F.col("rare_row"), "left").select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        (F.col("base_score") + F.coalesce("rare_score", F.lit(0.0))).alias("base_score"),
        "score",
        (-F.col("score") * float(np.log2(10)) / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with models learned from nine of ten folds."""
    docs = read_named(spark, data_dir, "documents", ["doc_id", "text"])
    return score(docs.withColumn("held_out", F.coalesce(remainder(10) == 0, F.lit(False))))
