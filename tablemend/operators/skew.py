"""Hot keys: find them with a bounded result, and salt joins so they split across tasks.

A change feed is rarely uniform: one employee, one source or one batch can hold a
large share of all rows. A left join shuffles every row of a key to one task, and
Spark's adaptive skew handling can only split the *preserved* (left) side of a left
outer join, so a hot key on the update side would stay in one task. The functions
here split such keys explicitly:

1. :func:`find_hot_keys` counts rows per key with a map-side-combined aggregation
   and keeps keys with at least ``split_rows`` rows. By default ``split_rows`` is
   one shuffle partition's share of all rows (``total / spark.sql.shuffle.partitions``,
   at least ``MIN_SPLIT_ROWS``): a key is hot when it alone would fill more than an
   average task. There can then be at most as many hot keys as shuffle partitions,
   and the result is collected only up to ``max_hot_keys + 1`` rows, so its size is
   bounded before anything is broadcast.
2. :func:`salted_left_join` gives each update row of a hot key a deterministic salt
   in ``[0, n_salts)`` (a hash of the whole row, so a retried task reproduces it),
   replicates the matching target rows once per salt, and joins on key and salt.
   Replicas that met no update in their salt bucket are dropped again, which is
   exact because every hot key has at least one update row.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablemend.functions.names import fresh_names, qcol

#: Rows per salt bucket when none is given: one shuffle partition's share of all rows.
DEFAULT_SPLIT_ROWS = None
#: Smallest adaptive split: keys below this many rows are never salted.
MIN_SPLIT_ROWS = 100_000
#: Most hot keys that are broadcast; beyond it the hot-key table is shuffled instead.
DEFAULT_MAX_HOT_KEYS = 100_000


@dataclass(frozen=True)
class HotKeys:
    """Hot keys of one input: a small DataFrame ``(keys..., n_rows, n_salts)``."""

    frame: DataFrame | None
    count: int
    broadcastable: bool

    @property
    def empty(self) -> bool:
        return self.count == 0


def find_hot_keys(
    df: DataFrame,
    keys: Sequence[str],
    split_rows: int | None = DEFAULT_SPLIT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> HotKeys:
    """Keys of ``df`` with at least ``split_rows`` rows, with the salt count each needs.

    Runs one aggregation over the key columns only (column pruning keeps the scan
    narrow); with the adaptive default the total row count is a scalar subquery
    over the same per-key counts. NULL keys are ignored: they never match in an
    equi-join.
    """
    if split_rows is not None and split_rows < 1:
        raise ValueError("split_rows must be positive")
    not_null = F.lit(True)
    for k in keys:
        not_null = not_null & qcol(k).isNotNull()
    per_key = df.filter(not_null).groupBy(*[qcol(k) for k in keys]).agg(F.count(F.lit(1)).alias("n_rows"))
    if split_rows is None:
        partitions = _shuffle_partitions(df.sparkSession)
        share = F.ceil(per_key.select(F.sum("n_rows")).scalar() / F.lit(partitions))
        threshold = F.greatest(F.lit(MIN_SPLIT_ROWS).cast("bigint"), share)
    else:
        threshold = F.lit(split_rows).cast("bigint")
    counts = per_key.filter(F.col("n_rows") >= threshold).withColumn(
        "n_salts", F.ceil(F.col("n_rows") / threshold).cast("int")
    )
    rows = counts.limit(max_hot_keys + 1).collect()
    if not rows:
        return HotKeys(None, 0, True)
    if len(rows) > max_hot_keys:
        # Too many to broadcast safely: keep the aggregated frame and let Spark shuffle it.
        return HotKeys(counts, len(rows), False)
    spark = SparkSession.getActiveSession() or df.sparkSession
    schema = counts.schema
    frame = spark.createDataFrame(rows, schema)
    return HotKeys(frame, len(rows), True)


def _shuffle_partitions(spark: SparkSession) -> int:
    """The configured number of shuffle partitions, or the default parallelism if it is not a number."""
    value = spark.conf.get("spark.sql.shuffle.partitions", None)
    try:
        return max(1, int(value))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def salt_column(hot_salts: Column, row_columns: Sequence[str]) -> Column:
    """Deterministic salt in ``[0, hot_salts)`` for hot rows, 0 for all others."""
    digest = F.xxhash64(*[qcol(c) for c in row_columns])
    return F.when(hot_salts.isNull(), F.lit(0)).otherwise(F.pmod(digest, hot_salts).cast("int"))


class SaltedSides(NamedTuple):
    """Both sides of a join on keys and salt. ``n_salts`` is NULL in left rows whose key isn't hot."""

    left: DataFrame
    right: DataFrame
    left_salt: str
    right_salt: str
    n_salts: str


def salt_sides(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    split_rows: int | None = DEFAULT_SPLIT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    spread_by: str | None = None,
) -> SaltedSides | None:
    """Deal right rows of hot keys to salts and repeat matching left rows for each; None if no key is hot.

    A hot key always has right rows, so a repeated left row that met none in its salt must be dropped after the join.
    """
    hot = find_hot_keys(right, right_keys, split_rows, max_hot_keys)
    if hot.empty:
        return None
    taken = list(left.columns) + list(right.columns)
    hk = fresh_names(taken, "__hot_k", len(right_keys))
    n_salts, l_salt, r_salt = fresh_names(taken + hk, "__hot_s", 3)
    hot_frame = hot.frame.select(
        *[qcol(k).alias(h) for k, h in zip(right_keys, hk)], F.col("n_salts").alias(n_salts)
    )
    if hot.broadcastable:
        hot_frame = F.broadcast(hot_frame)

    r = right.join(hot_frame, _equal_keys(right_keys, hk), "left")
    r = r.withColumn(r_salt, salt_column(qcol(n_salts), [spread_by] if spread_by else right.columns)).drop(n_salts, *hk)

    l_hot = left.join(hot_frame, _equal_keys(left_keys, hk), "left").drop(*hk)
    replicas = F.when(qcol(n_salts).isNull(), F.array(F.lit(0))).otherwise(
        F.sequence(F.lit(0), qcol(n_salts) - F.lit(1))
    )
    return SaltedSides(l_hot.withColumn(l_salt, F.explode(replicas)), r, l_salt, r_salt, n_salts)


def salted_left_join(
    left: DataFrame,
    right: DataFrame,
    left_keys: Sequence[str],
    right_keys: Sequence[str],
    right_marker: str,
    split_rows: int | None = DEFAULT_SPLIT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
    spread_by: str | None = None,
) -> DataFrame:
    """``left LEFT JOIN right ON left_keys = right_keys`` that splits keys hot on the right.

    ``right_marker`` must name a column of ``right`` that is never NULL (it tells a
    matched row from an unmatched one). Rows of a hot key are dealt out by the value of
    ``spread_by``, or of the whole row; equal values stay together. Column names of the two sides must not overlap.
    The output has the columns of ``left`` followed by those of ``right``; row
    multiplicities equal those of the plain left join.
    """
    cond = _equal_keys(left_keys, right_keys)
    sides = salt_sides(left, right, left_keys, right_keys, split_rows, max_hot_keys, spread_by)
    if sides is None:
        return left.join(right, cond, "left")
    joined = sides.left.join(sides.right, cond & (qcol(sides.left_salt) == qcol(sides.right_salt)), "left")
    keep = qcol(sides.n_salts).isNull() | qcol(right_marker).isNotNull()
    return joined.filter(keep).drop(sides.n_salts, sides.left_salt, sides.right_salt)


def _equal_keys(left_keys: Sequence[str], right_keys: Sequence[str]) -> Column:
    cond = None
    for lk, rk in zip(left_keys, right_keys, strict=True):
        term = qcol(lk) == qcol(rk)
        cond = term if cond is None else cond & term
    return cond

