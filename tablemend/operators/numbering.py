"""Number rows 1, 2, ... within each key, in a given order, without one task per hot key.

``row_number() OVER (PARTITION BY key ORDER BY ...)`` sends all rows of a key to
one task. For a key that holds a large share of the table that task does most of
the work. :func:`number_within_key` splits such keys:

1. Hot keys (at least ``split_rows`` rows) are found with one aggregation
   (:func:`tablemend.operators.skew.find_hot_keys`); their number is bounded.
2. Each hot key's rows are cut into ordered buckets by the first ordering column:
   equal-width ranges between the key's minimum and maximum, so bucket numbers
   never decrease as the ordering value grows and equal values share a bucket.
3. Rows are numbered within ``(key, bucket)`` by an ordinary window, and each
   bucket is shifted by the number of rows in the key's earlier buckets, taken
   from a small per-bucket count table.

Keys that are not hot form a single bucket, so for them this is exactly the
plain window. The ordering must be total (ties only between identical rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablemend.functions.names import fresh_names, qcol, resolve_all
from tablemend.operators.skew import DEFAULT_MAX_HOT_KEYS, DEFAULT_SPLIT_ROWS, find_hot_keys

#: Buckets per salt of a hot key; more buckets absorb uneven spreads of the ordering value.
BUCKETS_PER_SPLIT = 4


def _ordinal(c: Column, dtype: T.DataType) -> Column:
    """A numeric value that orders like ``c``; timestamps without time zone need no time zone."""
    if isinstance(dtype, T.TimestampNTZType):
        return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), c).cast("double")
    if isinstance(dtype, T.TimestampType):
        return F.unix_micros(c).cast("double")
    if isinstance(dtype, T.DateType):
        return F.unix_date(c).cast("double")
    if isinstance(dtype, T.NumericType):
        return c.cast("double")
    return F.lit(0.0)


def number_within_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    out: str,
    *,
    split_rows: int | None = DEFAULT_SPLIT_ROWS,
    max_hot_keys: int = DEFAULT_MAX_HOT_KEYS,
) -> DataFrame:
    """Add column ``out`` (BIGINT) numbering each key's rows 1..n in ``order_by`` order.

    The first ordering column is given by name, since hot keys are cut into ranges of it.
    """
    if not isinstance(order_by[0], str):
        raise ValueError("the first ordering column must be given by name")
    keys = resolve_all(df, keys)
    orders = [qcol(o) if isinstance(o, str) else o for o in order_by]
    window = Window.partitionBy(*[qcol(k) for k in keys])
    hot = find_hot_keys(df, keys, split_rows, max_hot_keys)
    if hot.empty:
        return df.withColumn(out, F.row_number().over(window.orderBy(*orders)).cast("bigint"))

    first_name = resolve_all(df, order_by[:1])[0]
    first_type = df.schema[first_name].dataType
    taken = list(df.columns) + [out]
    hk = fresh_names(taken, "__nk", len(keys))
    n_buckets, lo, hi, bucket, local, n_in, offset = fresh_names(taken + hk, "__nb", 7)

    hot_frame = hot.frame.select(
        *[qcol(k).alias(h) for k, h in zip(keys, hk)],
        (F.col("n_salts") * F.lit(BUCKETS_PER_SPLIT)).alias(n_buckets),
    )
    hot_frame = F.broadcast(hot_frame) if hot.broadcastable else hot_frame
    on = _equal(keys, hk)
    value = _ordinal(qcol(first_name), first_type)
    ranges = (
        df.join(hot_frame, on, "inner")
        .groupBy(*[qcol(h) for h in hk], qcol(n_buckets))
        .agg(F.min(value).alias(lo), F.max(value).alias(hi))
    )
    ranges = F.broadcast(ranges) if hot.broadcastable else ranges

    width = (qcol(hi) - qcol(lo)) / qcol(n_buckets)
    raw = F.when(width > 0, F.floor((value - qcol(lo)) / width)).otherwise(F.lit(0))
    in_range = F.least(F.greatest(raw, F.lit(0)), qcol(n_buckets) - F.lit(1)).cast("int")
    tagged = df.join(ranges, on, "left")
    tagged = tagged.withColumn(
        bucket, F.when(qcol(n_buckets).isNull(), F.lit(0)).otherwise(F.coalesce(in_range, F.lit(0)))
    ).drop(*hk, n_buckets, lo, hi)

    # a join before may have left the rows partitioned by key alone, which would keep all buckets in one task
    numbered = tagged.repartition(*[qcol(k) for k in keys], qcol(bucket)).withColumn(
        local,
        F.row_number().over(Window.partitionBy(*[qcol(k) for k in keys], qcol(bucket)).orderBy(*orders)),
    )
    counts = (
        tagged.join(hot_frame.select(*hk), on, "left_semi")
        .groupBy(*[qcol(k) for k in keys], qcol(bucket))
        .agg(F.count(F.lit(1)).alias(n_in))
    )
    before = Window.partitionBy(*[qcol(k) for k in keys]).orderBy(qcol(bucket)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.select(
        *[qcol(k) for k in keys], qcol(bucket), F.coalesce(F.sum(qcol(n_in)).over(before), F.lit(0)).alias(offset)
    )
    # one row per (hot key, bucket): bounded by rows / split_rows * BUCKETS_PER_SPLIT, which can
    # still be large, so the join strategy is left to Spark's size checks
    joined = numbered.join(offsets, [*keys, bucket], "left")
    return joined.withColumn(
        out, (qcol(local) + F.coalesce(qcol(offset), F.lit(0))).cast("bigint")
    ).select(*[qcol(c) for c in df.columns], qcol(out))


def _equal(left: Sequence[str], right: Sequence[str]) -> Column:
    cond = None
    for a, b in zip(left, right):
        term = qcol(a) == qcol(b)
        cond = term if cond is None else cond & term
    return cond
