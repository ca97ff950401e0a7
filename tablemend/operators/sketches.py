"""Small-memory summaries: frequent keys and distinct counts, each one built-in aggregate over mergeable sketches.

Distinct counts use a HyperLogLog sketch (``hll_sketch_agg``), which is exact while a
group holds few distinct values and has a relative standard error of about
``1.04 / sqrt(2 ** lg_k)`` beyond that.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.names import fresh_names, qcol, quote

#: A sketch that tracks n items is off by at most this share of all rows, divided by n.
TOP_K_ERROR = 3.5


def frequent_keys(df: DataFrame, column: str, min_share: float, capacity: int | None = None) -> DataFrame:
    """Every non-NULL value of ``column`` holding at least ``min_share`` of all rows, with estimated counts.

    One pass over the data that tracks at most ``capacity`` values per task (default
    ``ceil(40 / min_share)``). With ``eps = 3.5 / capacity``, each estimate lies in
    ``[true, true + eps * N]`` for ``N`` rows in all, and a value is reported when its
    estimate reaches ``min_share * N``: every value at or above ``min_share`` is
    reported and none below ``min_share - eps``. Columns: ``(column, n_est DOUBLE)``.
    """
    if not 0 < min_share <= 1:
        raise ValueError("min_share must be in (0, 1]")
    capacity = capacity or math.ceil(40 / min_share)
    least = min_share - TOP_K_ERROR / capacity
    if least <= 0:
        raise ValueError(f"capacity must be over {TOP_K_ERROR / min_share:.0f} for a share of {min_share}")
    # no more values than this can reach min_share by their estimates
    most = min(capacity, math.ceil(1 / least))
    top, total = fresh_names([column], "__top", 1) + fresh_names([column], "__total", 1)
    name = quote(column)
    found = df.agg(
        F.expr(f"approx_top_k({name}, {most}, {capacity}) FILTER (WHERE {name} IS NOT NULL)").alias(top),
        F.count(F.lit(1)).alias(total),
    )
    rows = found.select(F.col(total), F.inline(top).alias(column, "n_est"))
    return rows.filter(F.col("n_est") >= F.lit(min_share) * F.col(total)).select(qcol(column), F.col("n_est").cast("double"))


def distinct_estimate(column: Column | str, lg_k: int = 14) -> Column:
    """Aggregate: estimated number of distinct non-NULL values, as DOUBLE.

    ``lg_k=14`` gives a relative standard error of about 0.8%; groups with only a
    few hundred distinct values are counted exactly. The empty string is a value.
    """
    c = qcol(column) if isinstance(column, str) else column
    # sketches skip empty strings
    return F.hll_sketch_estimate(F.hll_sketch_agg(F.concat(F.lit("="), c.cast("string")), lg_k)).cast("double")
