"""Compare two relations: schema (ignoring nullability) and rows as multisets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablemend.functions.names import fresh_names, qcol
from tablemend.functions.types import same_type_ignoring_nullability


def same_schema(a: DataFrame, b: DataFrame) -> bool:
    """Names, order and types equal; nullability ignored (Parquet reads every field as nullable)."""
    fa, fb = a.schema.fields, b.schema.fields
    return len(fa) == len(fb) and all(
        x.name == y.name and same_type_ignoring_nullability(x.dataType, y.dataType) for x, y in zip(fa, fb)
    )


def compare_rows(written: DataFrame, expected: DataFrame) -> DataFrame:
    """One row ``(n_written, n_expected, same_schema, same_rows)``.

    ``same_rows`` compares the two as multisets. Each side's rows are counted and
    summed up by two hashes where they lie, and only these sums are exchanged. If they
    agree, so do the rows. If not, the rows of key ranges that differ are compared
    themselves (:func:`differing_rows`), since equal values such as 0.0 and -0.0
    can have different hashes inside nested columns.
    """
    schema_ok = same_schema(written, expected)
    spark = written.sparkSession
    if not schema_ok:
        n_w = written.select(F.count(F.lit(1)).alias("n")).scalar()
        n_e = expected.select(F.count(F.lit(1)).alias("n")).scalar()
        return spark.range(1).select(
            n_w.cast("bigint").alias("n_written"),
            n_e.cast("bigint").alias("n_expected"),
            F.lit(False).alias("same_schema"),
            F.lit(False).alias("same_rows"),
        )
    cols = written.columns
    without_maps = [c for c, t in written.dtypes if "map<" not in t]  # maps can't be hashed
    totals = [
        df.select(*[qcol(c) for c in cols]).agg(F.count(F.lit(1)).alias("n"), *_hash_sums(df)).first()
        for df in (written, expected)
    ]
    same = totals[0] == totals[1] or (
        totals[0]["n"] == totals[1]["n"] and differing_rows(written, expected, without_maps).isEmpty()
    )
    return spark.range(1).select(
        F.lit(totals[0]["n"]).cast("bigint").alias("n_written"),
        F.lit(totals[1]["n"]).cast("bigint").alias("n_expected"),
        F.lit(True).alias("same_schema"),
        F.lit(same).alias("same_rows"),
    )


#: Key ranges whose summaries are compared before any rows are.
RANGES = 1 << 16
#: How times inside nested values are written as text; by default they would lose their microseconds.
MICROSECONDS = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _key_range(keys: Sequence[str], ranges: int) -> Column:
    return F.pmod(F.xxhash64(*[qcol(k) for k in keys]), F.lit(ranges))


def _row_hash(df: DataFrame, seed: int) -> Column:
    """A hash of the whole row. Spark's hash skips NULLs, so their places are hashed too, and nested values as text."""
    plain = [c for c, t in df.dtypes if not t.startswith(("array", "struct", "map"))]
    nested = [F.to_json(F.struct(qcol(c)), MICROSECONDS) for c in df.columns if c not in plain]
    places = F.concat(*[F.when(qcol(c).isNull(), "1").otherwise("0") for c in df.columns])
    return F.xxhash64(F.lit(seed), places, *[qcol(c) for c in plain], *nested)


def _hash_sums(df: DataFrame) -> list[Column]:
    return [F.sum(_row_hash(df, seed).cast("decimal(20,0)")).alias(f"sum{seed}") for seed in (1, 2)]


def _summaries(df: DataFrame, keys: Sequence[str], ranges: int) -> DataFrame:
    """One row for each range of key hashes: the sums of two hashes of its rows."""
    return df.groupBy(_key_range(keys, ranges).alias("key_range")).agg(*_hash_sums(df))


def differing_rows(
    a: DataFrame, b: DataFrame, keys: Sequence[str], counts: tuple[str, str] = ("n_a", "n_b"), ranges: int = RANGES
) -> DataFrame:
    """Each distinct row that ``a`` and ``b`` don't hold equally often, with its number of copies in each.

    Both have the same columns; NULL equals NULL. Rows are summed up by ranges of their keys' hashes where they lie, and
    only those sums are exchanged. Whole rows are shuffled just for ranges that differ, of which there are at most ``ranges``.
    """
    one, other = (_summaries(df, keys, ranges) for df in (a, b))
    other = other.toDF("key_range", "other1", "other2")
    differ = ~(F.col("sum1").eqNullSafe(F.col("other1")) & F.col("sum2").eqNullSafe(F.col("other2")))
    touched = F.broadcast(one.join(other, "key_range", "full").filter(differ).select("key_range"))
    (key_range, side) = fresh_names(a.columns, "__cmp", 2)
    touched = touched.withColumnRenamed("key_range", key_range)
    tagged = [
        df.select(*[qcol(c) for c in a.columns], F.lit(i).alias(side), _key_range(keys, ranges).alias(key_range))
        .join(touched, key_range, "left_semi")
        .drop(key_range)
        for i, df in enumerate((a, b))
    ]
    rows = tagged[0].union(tagged[1]).groupBy(*[qcol(c) for c in a.columns])
    copies = rows.agg(*[F.count_if(qcol(side) == i).alias(name) for i, name in enumerate(counts)])
    return copies.filter(qcol(counts[0]) != qcol(counts[1]))
