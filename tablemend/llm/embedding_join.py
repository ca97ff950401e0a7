"""All pairs of embeddings within a cosine, by a pigeonhole over subspaces.

Unit vectors with a cosine of c are sqrt(2 - 2c) apart. Vectors are rotated to their principal axes, which are dealt to
blocks of few dimensions. Each block gets a budget: its share of the squared distance allowed. Two vectors that are close
enough keep within the budget of one block at least. So each block is joined by range on its own, and pairs found are
checked exactly. A pair counts in the first block whose budget it keeps, hence once.

The range join cuts a block's space into regions, always halving the longest axis. A vector also visits regions beyond a
cut that lies within its range. Regions that cuts can't make small enough are compared part by part in several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.llm.components import connected_components
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named

LEAST_COSINE = 0.95
#: Dimensions of a block.
BLOCK_SIZE = 8
#: Vectors that axes and cuts are fitted on; every vector is joined.
FITTED = 8192
#: Vectors that a region should have at home.
REGION = 16384
#: Rows and columns of distances held at once, and pairs checked at once.
TILE = 512, 2048
CHECKED_AT_ONCE = 1 << 15
#: Rounding allowed for when a budget is checked, and when distances are searched in single precision.
SLACK = 1e-9
SEARCH_SLACK = 1e-5

SENT = "block int, region int, part int, other int, own int, is_home boolean, class_id long, n_copies long"


class Cut(NamedTuple):
    """Vectors with less than ``at`` on ``axis`` belong to ``below``, others to ``above``."""

    axis: int
    at: float
    below: Cut | Region
    above: Cut | Region


class Region(NamedTuple):
    """``parts``: how many parts its vectors are dealt to."""

    number: int
    parts: int


class Subspaces(NamedTuple):
    axes: np.ndarray
    starts: np.ndarray
    budgets: np.ndarray
    cuts: list[Cut | Region]

    def rotated(self, vectors: np.ndarray) -> np.ndarray:
        return vectors @ self.axes


def to_matrix(vectors: pa.Array, size: int) -> np.ndarray:
    """Vectors as rows of a matrix; short ones end in zeros."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if (lengths == size).all():
        return values.reshape(-1, size)
    out = np.zeros((len(vectors), size))
    out[np.arange(size) < lengths[:, None]] = values
    return out


def to_unit(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)  # so that squares neither overflow nor vanish
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def fit_subspaces(sample: np.ndarray, total: int, least_cosine: float) -> Subspaces:
    """Axes, budgets and cuts for ``total`` vectors like those of ``sample``, which have length 1."""
    size = sample.shape[1]
    variances, axes = np.linalg.eigh(np.cov(sample.T, bias=True).reshape(size, size))
    n_blocks = -(-size // BLOCK_SIZE)
    order = np.argsort(-variances, kind="stable")
    dealt = [order[b::n_blocks] for b in range(n_blocks)]
    starts = np.cumsum([0, *[len(d) for d in dealt]])
    shares = np.array([max(variances[d].sum(), 1e-6) for d in dealt])
    budgets = (2 - 2 * least_cosine) * shares / shares.sum() + SLACK
    axes = axes[:, np.concatenate(dealt)]
    rotated = sample @ axes
    cuts = []
    for b in range(n_blocks):
        numbers = iter(range(1 << 31))
        cuts.append(_cut(rotated[:, starts[b] : starts[b + 1]], total / len(sample), np.sqrt(budgets[b]), numbers))
    return Subspaces(axes, starts, budgets, cuts)


def _cut(points: np.ndarray, weight: float, reach: float, numbers: Iterator[int]) -> Cut | Region:
    """Halve the longest axis until regions are small, hold few fitted points, or would mostly be visitors."""
    expected = len(points) * weight
    if expected > REGION and len(points) >= 32:
        axis = int(np.argmax(points.std(axis=0)))
        at = float(np.median(points[:, axis]))
        below = points[:, axis] < at
        near = np.abs(points[:, axis] - at) <= reach
        if below.any() and near.mean() < 0.8:
            halves = [_cut(points[side], weight, reach, numbers) for side in (below, ~below)]
            return Cut(axis, at, *halves)
    return Region(next(numbers), max(1, round(expected / REGION)))


def deal(
    node: Cut | Region, points: np.ndarray, reach: float, home: np.ndarray, visiting: np.ndarray
) -> Iterator[tuple[Region, np.ndarray, np.ndarray]]:
    """For each region: the points at home there, and those that visit it. Any two in reach meet once, one of them at home."""
    if not len(home) + len(visiting):
        return
    if isinstance(node, Region):
        yield node, home, visiting
        return
    values = points[:, node.axis]
    above = home[values[home] >= node.at]
    to_below = np.concatenate((visiting, above))
    to_below = to_below[values[to_below] <= node.at + reach]
    to_above = visiting[values[visiting] >= node.at - reach]
    yield from deal(node.below, points, reach, home[values[home] < node.at], to_below)
    yield from deal(node.above, points, reach, above, to_above)


def _join_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Give linked rows one label; a label is the number of a row that has it."""
    while True:
        a, b = labels[left], labels[right]
        if (a == b).all():
            return
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def _links(
    vectors: np.ndarray, spaces: Subspaces, block: int, least_cosine: float, left: np.ndarray, right: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Linked pairs of ``left`` and ``right`` rows that this block is the first to find. Equal arrays give each pair once."""
    norms = np.linalg.norm(vectors, axis=1)
    rotated = spaces.rotated(vectors / norms[:, None])
    points = rotated[:, spaces.starts[block] : spaces.starts[block + 1]]
    squares, ones = (points**2).sum(axis=1, keepdims=True), np.ones((len(points), 1))
    # the product of a row of one with a row of the other is the squared distance less the budget
    rows_of = np.hstack((-2 * points, squares - spaces.budgets[block] - SEARCH_SLACK, ones)).astype(np.float32)
    columns_of = np.hstack((points, ones, squares)).astype(np.float32)
    for i in range(0, len(left), TILE[0]):
        a = left[i : i + TILE[0]]
        for j in range(i if left is right else 0, len(right), TILE[1]):
            b = right[j : j + TILE[1]]
            rows, columns = np.divmod(np.flatnonzero(rows_of[a] @ columns_of[b].T <= 0), len(b))
            if left is right:
                once = rows + i < columns + j
                rows, columns = rows[once], columns[once]
            for k in range(0, len(rows), CHECKED_AT_ONCE):
                p, q = a[rows[k : k + CHECKED_AT_ONCE]], b[columns[k : k + CHECKED_AT_ONCE]]
                is_link = np.einsum("ij,ij->i", vectors[p], vectors[q]) / (norms[p] * norms[q]) >= least_cosine
                p, q = p[is_link], q[is_link]
                by_block = np.add.reduceat((rotated[p] - rotated[q]) ** 2, spaces.starts[:-1], axis=1)
                first = np.argmax(by_block <= spaces.budgets, axis=1) == block
                yield p[first], q[first]


def _valid(vector: str) -> F.Column:
    """Whether a vector has a direction."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def link_vectors(vectors: DataFrame, least_cosine: float = LEAST_COSINE) -> DataFrame:
    """Link all rows of ``vectors`` (vec_id, embedding) whose cosine is ``least_cosine`` or more, and group linked ones.

    Returns (vec_id, n_links, component_id, kept) for each row. ``n_links`` counts the rows linked directly,
    ``component_id`` is the smallest id reachable by links, and ``kept`` marks the row that has it. Rows with a null id
    and vectors that are null, zero, or hold null or non-finite components link with nothing. Missing components of
    short vectors count as 0. More columns are ignored.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding")
    usable = rows.filter(_valid("embedding"))
    hashes = [F.xxhash64("embedding").alias("hash1"), F.xxhash64(F.lit(1), "embedding").alias("hash2")]

    # equal vectors are joined as one
    classes = usable.groupBy(*hashes).agg(
        F.min("vec_id").alias("class_id"), F.count("*").alias("n_copies"), F.first("embedding").alias("embedding")
    )
    path = new_work_dir(spark, "vectors")
    classes.write.parquet(path)
    classes = spark.read.parquet(path)
    total, size = classes.agg(F.count("*"), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    if not total:
        return rows.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"), F.lit(True).alias("kept"))

    sample = classes.orderBy(F.xxhash64("class_id"), "class_id").limit(FITTED).select("embedding").toArrow()
    spaces = fit_subspaces(to_unit(to_matrix(sample["embedding"], size)), total, least_cosine)
    shared = spark.sparkContext.broadcast(spaces)

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spaces = shared.value
        for batch in batches:
            rotated = spaces.rotated(to_unit(to_matrix(batch.column("embedding"), size)))
            everyone, nobody = np.arange(len(batch)), np.zeros(0, np.int64)
            for block, cuts in enumerate(spaces.cuts):
                points = rotated[:, spaces.starts[block] : spaces.starts[block + 1]]
                reach = np.sqrt(spaces.budgets[block]) + SLACK
                for region, home, visiting in deal(cuts, points, reach, everyone, nobody):
                    who = np.concatenate((home, visiting))
                    own = batch.column("class_id").to_numpy()[who] % region.parts
                    for part in range(region.parts):
                        yield pa.RecordBatch.from_arrays(
                            [
                                *[pa.array(np.full(len(who), n, np.int32)) for n in (block, region.number)],
                                *[pa.array(f(own, part).astype(np.int32)) for f in (np.minimum, np.maximum)],
                                pa.array(own.astype(np.int32)),
                                pa.array(np.arange(len(who)) < len(home)),
                                *[batch.column(c).take(pa.array(who)) for c in ("class_id", "n_copies", "embedding")],
                            ],
                            [*[c.split()[0] for c in SENT.split(", ")], "embedding"],
                        )

    def compare(table: pa.Table) -> pa.Table:
        spaces = shared.value
        block, part, other = (table[c][0].as_py() for c in ("block", "part", "other"))
        vectors = to_matrix(table["embedding"], size)
        vectors /= np.abs(vectors).max(axis=1, keepdims=True)
        own, is_home = table["own"].to_numpy(), table["is_home"].to_numpy()
        home, visiting = np.flatnonzero(is_home & (own == part)), np.flatnonzero(~is_home & (own == part))
        if part == other:
            meetings = [(home, home), (home, visiting)]
        else:
            meetings = [(home, np.flatnonzero(own == other)), (visiting, np.flatnonzero(is_home & (own == other)))]
        n_links, labels = np.zeros(len(table), np.int64), np.arange(len(table))
        copies, ids = table["n_copies"].to_numpy(), table["class_id"].to_numpy()
        for left, right in meetings:
            for a, b in _links(vectors, spaces, block, least_cosine, left, right):
                np.add.at(n_links, a, copies[b])
                np.add.at(n_links, b, copies[a])
                _join_labels(labels, a, b)
        linked = np.flatnonzero(n_links)
        return pa.table({"class_id": ids[linked], "n_links": n_links[linked], "other_id": ids[labels[linked]]})

    kind = classes.schema["embedding"].dataType.simpleString()
    sent = classes.select("class_id", "n_copies", "embedding").mapInArrow(send, f"{SENT}, embedding {kind}")
    found = sent.groupBy("block", "region", "part", "other").applyInArrow(compare, "class_id long, n_links long, other_id long")
    path = new_work_dir(spark, "vector_links")
    found.write.parquet(path)
    found = spark.read.parquet(path)

    groups = connected_components(found.select(F.col("class_id").alias("a"), F.col("other_id").alias("b")).distinct())
    counts = found.groupBy("class_id").agg(F.sum("n_links").alias("n_links"))
    groups = classes.join(counts, "class_id", "left").join(groups.toDF("class_id", "root"), "class_id", "left")
    groups = groups.select("hash1", "hash2", "class_id", "n_copies", "n_links", "root")
    keys = [F.when(_valid("embedding"), h).alias(n) for h, n in zip(hashes, ("hash1", "hash2"), strict=True)]
    component = F.coalesce("root", "class_id", "vec_id")
    return rows.select("vec_id", *keys).join(groups, ["hash1", "hash2"], "left").select(
        "vec_id",
        F.coalesce(F.col("n_copies") - 1 + F.coalesce("n_links", F.lit(0)), F.lit(0)).alias("n_links"),
        component.alias("component_id"),
        component.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def near_duplicate_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicates among all rows of ``embeddings``, whatever their labels."""
    return link_vectors(read_named(spark, data_dir, "embeddings", ["vec_id", "embedding"]))
