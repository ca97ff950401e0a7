"""Near-duplicates by an exact join in the metric space of word shingles.

The Jaccard distance of two shingle sets obeys the triangle inequality, so distances to a few pivots tell which sets can
be close to each other. Texts that share nothing are all equally far apart, however, and pivots can't sort those. So the
space is first cut into families: sets are divided into parts, more of them than two linked sets can have differences,
and sets that agree in a whole part belong to one family. No link leaves its family.

Within a family, sets are compared where their distances to the pivots and their counts allow a link. A family too large
for one task is divided by the parts that its sets share. What is still too large is cut into the Voronoi regions of a
few pivots: each set belongs to its nearest pivot and also visits the regions within the window that the triangle
inequality gives. Regions are cut again until each fits. Sets linked to the same pivot are tied by it and needn't meet,
so a large cluster of near copies shrinks to its outliers.

Most sets meet in a group by chance. Short outlines of the sets show that, so only texts that may have a link in a group
are sent there.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablemend.functions.names import fresh_names
from tablemend.llm.components import connected_components
from tablemend.llm.words import BASE, hash_words, mixed, released, row_ranges, shingle_hashes
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named

#: Shingles that one task compares at once.
REGION_SHINGLES = 4_000_000
PIVOTS = 4
#: Pivots whose regions divide a group too large for one task.
REGION_PIVOTS = 8
#: A region with a larger share of its group's shingles isn't cut by pivots again, as they can't tell its sets apart.
MOST_LEFT = 0.7
#: Shingles are also counted in so many cells; the counts' differences are a lower bound of the sets'.
CELLS = 64
#: Bits of a set's outline. Sets with more shingles have two, four or more times as many, as full outlines tell nothing apart.
OUTLINE_BITS = 1024
#: Bytes of outlines that are compared at once.
OUTLINES_AT_ONCE = 1 << 22


def most_differences(size: float, percent: int) -> int:
    """How many shingles two linked sets of at most ``size`` can differ in."""
    return int(2 * size * (100 - percent) / (100 + percent) + 1e-9)


def part_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys of a set's parts; any two different linked sets have one in common.

    Linked sets lie in the same size class or in neighbouring ones, so each set has keys for its own class and the next.
    Shingles are dealt to parts by their hash. With more parts than differences, linked sets agree in at least
    1 + ``spare`` parts. Empty parts say nothing, so they count only in sets with more than ``spare`` of them, which are
    few: were all common parts of two sets empty, both would be such sets.
    """
    size = len(shingles)
    if not size:
        return np.zeros(0, np.uint64)
    ratio = 101 / percent
    size_class = int(np.log(size) / np.log(ratio) + 1e-9)
    keys = []
    for level in (size_class, size_class + 1):
        differences = most_differences(ratio ** (level + 1), percent)
        if not differences:
            continue  # only equal sets are linked
        spare = 2 + differences // 16
        parts = differences + 1 + spare
        edges = np.arange(parts, dtype=np.uint64) * np.uint64((1 << 64) // parts)
        at = np.append(np.searchsorted(shingles, edges), size)
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mixed(shingles + np.uint64(1)))))
        names = mixed(np.arange(parts, dtype=np.uint64) + np.uint64(BASE * (level + 1) % (1 << 64)))
        found = mixed((sums[at[1:]] - sums[at[:-1]]) ^ names)
        filled = at[1:] > at[:-1]
        keys.append(found if parts - filled.sum() > spare else found[filled])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def text_sets(texts: pa.Array, words: int) -> Iterator[np.ndarray]:
    for start, stop in row_ranges(texts):
        found = hash_words(texts[start:stop])
        for a, b in zip(found.offsets[:-1], found.offsets[1:], strict=True):
            yield shingle_hashes(found.hashes[a:b], words)


def digest(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=16).digest()


def outline(shingles: np.ndarray) -> bytes:
    """A bit for each of at least ``OUTLINE_BITS`` cells, and no fewer than shingles: whether it has an odd number of these.

    A shingle that only one of two sets has changes one bit, so outlines differ in no more bits than the sets in shingles.
    The halves of an outline, combined by exclusive or, are the outline with half as many cells.
    """
    bits = max(OUTLINE_BITS, 1 << (len(shingles) - 1).bit_length())
    cells = (shingles & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(cells, minlength=bits) & 1).astype(np.uint8)).tobytes()


def halved(outlines: np.ndarray, words: int) -> np.ndarray:
    """``outlines`` (rows of 64-bit words) with ``words`` words each."""
    while outlines.shape[1] > words:
        half = outlines.shape[1] // 2
        outlines = outlines[:, :half] ^ outlines[:, half:]
    return outlines


def may_be_linked(outlines: list[bytes], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Whether each set of a group may be linked to another one there, by outlines and sizes."""
    order = np.argsort(sizes, kind="stable")
    sizes = sizes[order]
    ends = np.searchsorted(sizes, sizes * 100 // percent, "right")
    found = np.zeros(len(sizes), bool)
    # larger sets have longer outlines, so those of one length are neighbours
    lengths = np.array([len(outlines[i]) for i in order])
    edges = [0, *(np.flatnonzero(np.diff(lengths)) + 1).tolist(), len(sizes)]
    for k, (first, last) in enumerate(pairwise(edges)):
        words = int(lengths[first]) // 8
        own = np.frombuffer(b"".join(outlines[i] for i in order[first:last]), np.uint64).reshape(-1, words)
        _compare(own, own, first, first, sizes, ends, found, percent)
        for start, stop in pairwise(edges[k + 1 :]):
            if start >= ends[last - 1]:
                break
            step = max(1, OUTLINES_AT_ONCE // int(lengths[start]))
            for a in range(start, min(stop, int(ends[last - 1])), step):
                larger = b"".join(outlines[i] for i in order[a : min(a + step, stop)])
                larger = halved(np.frombuffer(larger, np.uint64).reshape(-1, int(lengths[start]) // 8), words)
                _compare(own, larger, first, a, sizes, ends, found, percent)
    out = np.zeros(len(sizes), bool)
    out[order] = found
    return out


def _compare(
    own: np.ndarray, larger: np.ndarray, first: int, start: int, sizes: np.ndarray, ends: np.ndarray, found: np.ndarray, percent: int
) -> None:
    """Mark in ``found`` the sets from ``first`` on that may be linked to a later one among those from ``start`` on, and these."""
    step = max(1, OUTLINES_AT_ONCE // (8 * own.shape[1]))
    for i, outline_of_one in enumerate(own, first):
        end = min(int(ends[i]), start + len(larger))
        for a in range(max(start, i + 1), end, step):
            others = np.arange(a, min(end, a + step))
            if found[i]:
                others = others[~found[others]]
            differences = np.bitwise_count(larger[others - start] ^ outline_of_one).sum(axis=1, dtype=np.int64)
            near = others[differences * (100 + percent) <= (100 - percent) * (sizes[others] + sizes[i])]
            found[near] = True
            found[i] |= len(near) > 0


def _node(set_id: bytes) -> int:
    """A set's name in the graph: the first half of its digest, as a signed number."""
    return int.from_bytes(set_id[:8], "big", signed=True)


def is_linked(both: np.ndarray, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
    """Whether sets of sizes ``a`` and ``b`` with ``both`` common shingles are linked."""
    return 100 * both >= percent * (a + b - both)


def link_sets(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the index of the first set reachable by links."""
    sizes = np.array([len(s) for s in sets])
    flat = np.concatenate(sets)
    bounds = np.cumsum(sizes) - sizes
    cells = np.zeros((len(sets), CELLS), np.int32)
    np.add.at(cells, (np.repeat(np.arange(len(sets)), sizes), (flat >> np.uint64(58)).astype(np.int64)), 1)

    def common(own: np.ndarray) -> np.ndarray:
        at = np.minimum(np.searchsorted(own, flat), len(own) - 1)
        return np.add.reduceat((own[at] == flat).astype(np.int64), bounds)

    pivots = np.unique(np.linspace(0, len(sets) - 1, PIVOTS).astype(int)) if len(sets) > 2 * PIVOTS else []
    distances = np.zeros((len(pivots), len(sets)))
    for i, pivot in enumerate(pivots):
        both = common(sets[pivot])
        distances[i] = 1 - both / (sizes + sizes[pivot] - both)
    reach = (100 - percent) / 100 + 1e-9
    _, numbers = np.unique(flat, return_inverse=True)
    parts = np.split(numbers, bounds[1:])
    is_own = np.zeros(len(flat), bool)
    roots = np.full(len(sets), -1)
    rest = np.arange(len(sets))
    while len(rest):
        root = rest[0]
        roots[root], queue, rest = root, [root], rest[1:]
        while queue and len(rest):
            own = queue.pop()
            total = sizes[own] + sizes[rest]
            near = np.abs(cells[rest] - cells[own]).sum(axis=1) * (100 + percent) <= (100 - percent) * total
            for row in distances:
                near &= np.abs(row[rest] - row[own]) <= reach
            near = np.flatnonzero(near)
            is_own[parts[own]] = True
            both = np.array([np.count_nonzero(is_own[parts[i]]) for i in rest[near]], np.int64)
            is_own[parts[own]] = False
            linked = near[is_linked(both, sizes[own], sizes[rest[near]], percent)]
            roots[rest[linked]] = root
            queue.extend(rest[linked])
            rest = np.delete(rest, linked)
    return roots


def _saved(frame: DataFrame, label: str) -> DataFrame:
    path = new_work_dir(frame.sparkSession, label)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def _meant_sets(group: pd.DataFrame, words: int) -> tuple[pd.DataFrame, list[np.ndarray]]:
    """One row for each node of ``group`` (node, set_id, text), and its set.

    An id may stand for several texts, of which one has the set that is meant.
    """
    sets = list(text_sets(pa.array(group["text"], pa.string()), words))
    is_meant = np.array([digest(s) == d for s, d in zip(sets, group["set_id"], strict=True)], bool)
    kept = np.flatnonzero(is_meant & ~group["node"].where(is_meant).duplicated().to_numpy())
    return group.iloc[kept], [sets[i] for i in kept]


def _with_possible_links(groups: DataFrame, distinct: DataFrame, percent: int) -> DataFrame:
    """The rows of ``groups`` (node, group) whose sets may be linked to another one of their group."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []  # the last group may go on in the next batch
        for batch in batches:
            groups = batch.column(0).to_numpy()
            if not len(groups):
                continue
            last = int(np.searchsorted(groups, groups[-1]))
            if waiting and (last or waiting[-1].column(0)[-1] != batch.column(0)[0]):
                yield from compare([*waiting, batch.slice(0, last)])
                waiting = []
            elif last:
                yield from compare([batch.slice(0, last)])
            waiting.append(batch.slice(last))
        if waiting:
            yield from compare(waiting)

    def compare(batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks()
        groups, nodes, sizes = (rows.column(i).to_numpy() for i in range(3))
        outlines = rows.column(3).to_pylist()
        edges = np.flatnonzero(np.diff(groups)) + 1
        kept = np.zeros(len(groups), bool)
        for a, b in zip([0, *edges], [*edges, len(groups)], strict=True):
            if b - a > 1:
                kept[a:b] = may_be_linked(outlines[a:b], sizes[a:b], percent)
        yield pa.RecordBatch.from_arrays([pa.array(nodes[kept]), pa.array(groups[kept])], ["node", "group"])

    rows = groups.join(distinct, "node").select("group", "node", "n_shingles", "outline")
    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(find, "node long, group long")


def _links(members: DataFrame, words: int, percent: int) -> DataFrame:
    """Edges (a, b) within each group of ``members`` (group, node, set_id, text) from every set to its first relative."""

    def link(group: pd.DataFrame) -> pd.DataFrame:
        group, sets = _meant_sets(group.sort_values("node"), words)
        nodes = group["node"].to_numpy()
        roots = link_sets(sets, percent) if sets else []
        return pd.DataFrame({"a": nodes, "b": nodes[roots] if sets else nodes}).astype("int64")

    return members.groupBy("group").applyInPandas(link, "a long, b long")


def nearest_regions(shares: np.ndarray, is_home: np.ndarray, percent: int) -> np.ndarray:
    """Which regions (columns) each set (row) enters, given its distances to the pivots.

    A set at home enters the region of its nearest pivot. Two linked sets differ by at most the link's distance to any
    pivot, so one can only be at home where the other is within twice that distance of its own nearest pivot. Of two
    sets at home in different regions, the one of the later pivot visits. Visitors of earlier cuts have no home.
    """
    window = 2 * (100 - percent) / 100 + 1e-9
    home = shares.argmin(axis=1)
    order = np.arange(shares.shape[1])
    near = shares <= shares.min(axis=1, keepdims=True) + window
    return near & (~is_home[:, None] | (order <= home[:, None]))


def _place(members: DataFrame, texts: DataFrame, words: int, percent: int, most: int, level: int) -> DataFrame:
    """The regions that each of ``members`` enters, as new groups: (of, group, node, n_shingles, before, is_home, ties, step, pivots).

    ``ties`` has a bit for each pivot that the set is linked to, ``pivots`` names those, ``step`` is the distance to the
    region's own pivot in percent. Members are measured in shares of bounded size, each with all pivots of its group.
    """
    shares = F.ceil(F.col("total") / (most / 4)).cast("int")
    order = Window.partitionBy("group").orderBy(F.xxhash64("node", F.lit(level)), "node")
    pivots = members.filter("is_home and doc_id is not null").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= REGION_PIVOTS)
    pivots = pivots.withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1)))
    members = members.withColumn("share", F.pmod(F.xxhash64("node", F.lit("share")), shares).cast("int"))

    def measure(own: pd.DataFrame, pivots: pd.DataFrame) -> pd.DataFrame:
        own, sets = _meant_sets(own, words)
        pivots, pivot_sets = _meant_sets(pivots.sort_values("rank"), words)
        if not sets or not pivot_sets:
            return pd.DataFrame()
        sizes = np.array([len(s) for s in sets], np.int64)
        distances = np.ones((len(sets), len(pivot_sets)))
        is_tied = np.zeros(distances.shape, bool)
        for i, pivot in enumerate(pivot_sets):
            at = [np.minimum(np.searchsorted(pivot, s), len(pivot) - 1) for s in sets]
            both = np.array([np.count_nonzero(pivot[i] == s) for i, s in zip(at, sets, strict=True)], np.int64)
            distances[:, i] = 1 - both / (sizes + len(pivot) - both)
            is_tied[:, i] = is_linked(both, sizes, len(pivot), percent)
        is_home = own["is_home"].to_numpy(bool)
        home = distances.argmin(axis=1)
        row, region = np.nonzero(nearest_regions(distances, is_home, percent))
        names = pivots["node"].to_numpy()
        first = np.append(True, row[1:] != row[:-1])
        return pd.DataFrame(
            {
                "group": own["group"].to_numpy()[row],
                "region": region,
                "node": own["node"].to_numpy()[row],
                "n_shingles": sizes[row],
                "before": own["homes"].to_numpy()[row],
                "is_home": is_home[row] & (home[row] == region),
                "ties": (is_tied @ (1 << np.arange(len(pivot_sets))))[row],
                "step": (100 * distances[row, region]).astype(int),
                "pivots": [names[is_tied[i]].tolist() if f else [] for i, f in zip(row, first, strict=True)],
            }
        )

    own = members.join(texts, "doc_id").select("group", "share", "node", "homes", "is_home", "set_id", "text")
    pivots = pivots.join(texts, "doc_id").select("group", "share", "node", "rank", "set_id", "text")
    pivots = pivots.toDF("of_group", "of_share", "node", "rank", "set_id", "text")
    schema = "group long, region int, node long, n_shingles long, before long, is_home boolean, ties int, step int, pivots array<long>"
    placed = own.groupBy("group", "share").cogroup(pivots.groupBy("of_group", "of_share")).applyInPandas(measure, schema)
    return placed.withColumnRenamed("group", "of").withColumn("group", F.xxhash64("of", "region")).drop("region")


def _tied_by_pivots(placed: DataFrame) -> DataFrame:
    """``placed`` with ``tied``: all pivots of its group that a set is connected to by links between pivots and sets."""
    masks = placed.groupBy("of").agg(F.collect_set("ties").alias("masks"))  # at most 2 ** REGION_PIVOTS of them
    tied = F.col("ties")
    for _ in range(REGION_PIVOTS - 1):
        tied = F.aggregate(
            "masks", tied, lambda own, other: F.when(own.bitwiseAND(other) != 0, own.bitwiseOR(other)).otherwise(own)
        )
    masks = masks.select("of", "masks", F.explode("masks").alias("ties")).select("of", "ties", tied.alias("tied"))
    return placed.join(_saved(masks, "ties"), ["of", "ties"])


def fitting_groups(
    large: DataFrame, distinct: DataFrame, texts: DataFrame, words: int, percent: int, most: int
) -> tuple[DataFrame, DataFrame]:
    """Groups (node, group) of up to ``most`` shingles in which the links of ``large`` (group, node, total) lie, and edges (a, b).

    The edges tie sets to the pivots that they are linked to. Sets that pivots connect needn't meet, so a set leaves a
    region where all others are tied to it or too far away. Of those that stay, either the sets at home meet all others,
    or those outside the region's main cluster do, whichever are fewer. What pivots can't cut any further is dealt by
    hash, and the shares that need to do so meet: many sets that are close but not linked are copied most.
    """
    members = large.withColumn("is_home", F.lit(True)).withColumn("homes", F.col("total"))
    groups, edges = [], []
    while not edges or not members.isEmpty():
        placed = _saved(_place(members.join(distinct, "node"), texts, words, percent, most, len(edges)), "regions")
        edges.append(placed.select(F.col("node").alias("a"), F.explode("pivots").alias("b")).filter("a != b"))
        placed = _tied_by_pivots(placed)
        kind = F.struct("tied", "step")  # a region has at most 2 ** REGION_PIVOTS * 101 kinds
        kinds = placed.groupBy("group").agg(
            F.collect_set(kind).alias("all"),
            F.collect_set(F.when(F.col("is_home"), kind)).alias("at_home"),
            F.mode(F.when(F.col("tied") != 0, F.col("tied"))).alias("main"),
        )
        is_met = F.exists(
            F.when(F.col("is_home"), F.col("all")).otherwise(F.col("at_home")),
            lambda other: (other["tied"].bitwiseAND(F.col("tied")) == 0)
            & (F.abs(other["step"] - F.col("step")) <= 101 - percent),
        )
        kept = placed.join(_saved(kinds, "kinds"), "group").filter(is_met)
        is_outside = ~F.col("tied").eqNullSafe(F.col("main"))
        kept = _saved(kept.select("group", "node", "is_home", is_outside.alias("is_outside"), "n_shingles", "before"), "kept")
        homes, outside = (F.sum(F.when(F.col(c), F.col("n_shingles")).otherwise(0)) for c in ("is_home", "is_outside"))
        totals = kept.groupBy("group").agg(
            F.sum("n_shingles").alias("total"), F.least(homes, outside).alias("homes"), (outside < homes).alias("by_cluster")
        )
        kept = kept.join(_saved(totals.filter("homes > 0"), "totals"), "group")
        kept = kept.withColumn("is_home", F.when(F.col("by_cluster"), F.col("is_outside")).otherwise(F.col("is_home")))
        groups.append(kept.filter(F.col("total") <= most).select("node", "group"))
        is_cut = (F.col("homes") > most / 2) & (F.col("homes") <= MOST_LEFT * F.col("before"))
        rest = kept.filter(F.col("total") > most)
        members = rest.filter(is_cut).select("group", "node", "total", "homes", "is_home")
        groups.append(_dealt(rest.filter(~is_cut), most))
    return reduce(DataFrame.union, groups), reduce(DataFrame.union, edges)


def _dealt(rest: DataFrame, most: int) -> DataFrame:
    """(node, group): shares of each group, in pairs. Shares of sets at home meet all others, those of visitors only these."""
    homes = F.ceil(F.col("homes") / (most / 2)).cast("int")
    visitors = F.ceil((F.col("total") - F.col("homes")) / (most / 2)).cast("int")
    by_hash = F.xxhash64("node", F.lit("share"))
    own = F.when(F.col("is_home"), F.pmod(by_hash, homes)).otherwise(homes + F.pmod(by_hash, visitors)).cast("int")
    others = F.sequence(F.lit(0), F.when(F.col("is_home"), homes + visitors).otherwise(homes) - 1)
    dealt = rest.select("group", "node", own.alias("own"), F.explode(others).alias("other"))
    return dealt.select("node", F.xxhash64("group", F.least("own", "other"), F.greatest("own", "other")).alias("group"))


def near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 80, region_shingles: int = REGION_SHINGLES
) -> DataFrame:
    """(doc_id, n_shingles, component_id) for each row of ``docs`` (doc_id, text).

    Two documents are linked if their ``words``-word shingle sets have a Jaccard similarity of ``percent`` or more, and
    ``component_id`` is the smallest id reachable by links. A text with fewer words is one shingle. Without words or
    text a document is linked with nothing. Equal sets are compared once, however many documents have them.
    """
    spark = docs.sparkSession

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in released(batches):
            sets = list(text_sets(batch.column(1), words))
            ids = [digest(s) if len(s) else None for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            outlines = pa.array([outline(s) if len(s) else None for s in sets], pa.binary())
            columns = [batch.column(0), sizes, pa.array(ids, pa.binary()), outlines]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "set_id", "outline"])

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies within a task are dealt once
        for batch in released(batches):
            for own in text_sets(batch.column(0), words):
                if len(own) and (node := _node(digest(own))) not in seen:
                    seen.add(node)
                    keys = part_keys(own, percent).view(np.int64)
                    yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(np.full(len(keys), node))], ["key", "node"])

    path = new_work_dir(spark, "sets")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    texts.mapInArrow(describe, "doc_id long, n_shingles long, set_id binary, outline binary").write.parquet(path)
    rows = spark.read.parquet(path)
    path = new_work_dir(spark, "distinct")
    rows.filter("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("outline").alias("outline")
    ).withColumn("node", F.conv(F.hex(F.substring("set_id", 1, 8)), 16, -10).cast("long")).write.parquet(path)
    distinct = spark.read.parquet(path)
    by_key = Window.partitionBy("key").orderBy("node")
    path = new_work_dir(spark, "same_part")
    texts.select("text").mapInArrow(deal, "key long, node long").select(
        F.col("node").alias("a"), F.min("node").over(by_key).alias("b")
    ).filter("a != b").distinct().write.parquet(path)
    same_part = spark.read.parquet(path)

    def sized(groups: DataFrame) -> tuple[DataFrame, DataFrame]:
        """The groups that one task can take, and the others."""
        groups = groups.join(distinct.select("node", "n_shingles"), "node")
        total = groups.groupBy("group").agg(F.sum("n_shingles").alias("total")).filter(F.col("total") > region_shingles)
        return groups.join(total, "group", "left_anti").select("node", "group"), groups.join(total, "group")

    families = connected_components(same_part)
    families = families.union(families.select("root", "root").distinct()).toDF("node", "group")
    groups, large = sized(families)
    is_divided = not large.isEmpty()
    ties = None
    if is_divided:
        regions = same_part.union(same_part.select("b", "b").distinct()).toDF("node", "group")
        regions, large = sized(regions.join(large.select("node"), "node", "left_semi"))
        groups = groups.union(regions)
        large = _saved(large.select("group", "node", "total"), "large")
        if not large.isEmpty():
            fitting, ties = fitting_groups(large, distinct, texts, words, percent, region_shingles)
            groups = groups.union(fitting)
    groups = _saved(_with_possible_links(groups, distinct, percent), "possible_links")
    members = groups.join(distinct, "node").join(texts.filter("text is not null"), "doc_id")
    path = new_work_dir(spark, "links")
    _links(members.select("group", "node", "set_id", "text"), words, percent).write.parquet(path)
    links = spark.read.parquet(path)
    if is_divided:
        links = connected_components(links if ties is None else links.union(ties))
    roots = links.toDF("node", "root").filter("node != root")
    tied = distinct.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = tied.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    component = tied.join(smallest, "root").select("set_id", "component_id")
    return (
        rows.select("doc_id", "n_shingles", "set_id")
        .join(component, "set_id", "left")
        .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
    )


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group of near-duplicates, the one with the smallest id.

    Rows that repeat an id and its text count as one document. All columns stay, whatever their names.
    """
    (name,) = fresh_names(docs.columns, "_other_id", 1)
    is_same = F.col("doc_id").eqNullSafe(F.col(name))
    found = near_duplicates(docs, words, percent).filter("doc_id != component_id")
    kept = docs.join(found.select(F.col("doc_id").alias(name)).distinct(), is_same, "left_anti")
    repeated = docs.groupBy(F.col("doc_id").alias(name)).count().filter("count > 1").select(name)
    if repeated.isEmpty():
        return kept
    return kept.join(repeated, is_same, "left_anti").union(kept.join(repeated, is_same, "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose four-word shingles agree to 85 percent or more."""
    return near_duplicates(read_named(spark, data_dir, "documents", ["doc_id", "text"]), words=4, percent=85)
