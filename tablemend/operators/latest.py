"""Pick one row (or one value per column) per key by an ordering.

Both functions are plain ``groupBy`` aggregations of ``max(struct(order..., values...))``:
Spark combines them map-side, so a key holding a third of all rows costs one
partial aggregate per task instead of one giant task. Structs compare field by field and NULL sorts first, which gives the
tie-break order directly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.names import fresh_names, qcol, resolve_all


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """One row per non-NULL key: the row with the highest ``order_by`` values.

    Rows whose ``order_by`` values tie completely must be identical (repeated
    deliveries); among them any one serves. ``columns`` defaults to all non-key
    columns. Output columns: keys, then ``columns`` in that order.
    """
    keys = resolve_all(df, keys)
    order_by = resolve_all(df, order_by)
    if columns is None:
        columns = [c for c in df.columns if c not in keys]
    columns = resolve_all(df, columns)
    o_names = fresh_names(df.columns, "__ord", len(order_by))
    v_names = fresh_names(df.columns, "__val", len(columns))
    (best,) = fresh_names(df.columns, "__best", 1)
    # maps have no order, so they cannot be part of the struct that is compared
    maps = {c: n for c, n in zip(columns, v_names) if "map<" in df.schema[c].dataType.simpleString()}
    packed = F.struct(
        *[qcol(o).alias(n) for o, n in zip(order_by, o_names)],
        *[qcol(c).alias(n) for c, n in zip(columns, v_names) if c not in maps],
    )
    not_null = _all_not_null(keys)
    aggs = [F.max(packed).alias(best), *[F.max_by(qcol(c), packed).alias(n) for c, n in maps.items()]]
    return df.filter(not_null).groupBy(*[qcol(k) for k in keys]).agg(*aggs).select(
        *[qcol(k) for k in keys],
        *[F.col(n if c in maps else f"{best}.{n}").alias(c) for c, n in zip(columns, v_names)],
    )


def latest_values(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Per non-NULL key and per column, the column's value from the latest row where it is not NULL.

    This is how a change feed whose NULLs mean "no new value" is folded into one
    change per key: a later row that leaves ``salary`` NULL does not erase an
    earlier salary change. A column with no value in any row of the key is NULL.
    """
    keys = resolve_all(df, keys)
    order_by = resolve_all(df, order_by)
    columns = resolve_all(df, columns)
    o_names = fresh_names(df.columns, "__ord", len(order_by))
    (val,) = fresh_names(df.columns, "__v", 1)
    aggs: list[Column] = []
    for c in columns:
        packed = F.struct(*[qcol(o).alias(n) for o, n in zip(order_by, o_names)], qcol(c).alias(val))
        aggs.append(F.max(F.when(qcol(c).isNotNull(), packed)).getField(val).alias(c))
    return df.filter(_all_not_null(keys)).groupBy(*[qcol(k) for k in keys]).agg(*aggs)


def _all_not_null(keys: Sequence[str]) -> Column:
    cond = F.lit(True)
    for k in keys:
        cond = cond & qcol(k).isNotNull()
    return cond
