"""Mixing sources to target weights with weighted sampling without replacement.

Each document draws an exponential key whose rate is its quality weight; taking documents in key order is the
Efraimidis-Spirakis sample. A source whose target exceeds its size is first taken whole as often as it fits, and
the rest is sampled. Keys come from a hash of the document's id, so reruns agree.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tablemend.functions.names import fresh_names
from tablemend.sources.sinks import new_work_dir
from tablemend.sources.tables import read_named

WORD = r"[^\x20\x09-\x0D]+"
#: A source's documents are summed in this many slices of the key range, so that a large source is spread over tasks.
SLICES = 1024


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """(source, source_size, target) for each source of ``sizes`` (source, size).

    ``weights`` repeat over the sources in code-point order, null last. Together the targets are ``share`` times
    all sizes. No target exceeds ``most`` times its source's size: what is above goes to the others by weight.
    With sources ordered by the level at which they are full, the full ones come first, so running sums find the
    level that the others share. There is one row for each source here, not for each document.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    listed = F.array(*[F.lit(float(w)) for w in weights])
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.get(listed, (F.row_number().over(by_name) - 1) % len(weights)))
        .withColumn("cap", most * F.col("source_size"))
        .withColumn("full_at", F.col("cap") / F.col("weight"))
    )
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    earlier = by_level.rowsBetween(Window.unboundedPreceding, -1)
    later = by_level.rowsBetween(0, Window.unboundedFollowing)
    whole = Window.partitionBy(F.lit(1))
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", left / F.sum("weight").over(later))
    sources = sources.withColumn("rank", F.row_number().over(by_level))
    level = F.min(F.when(F.col("full_at") >= F.col("level"), F.struct("rank", "level"))).over(whole)["level"]
    return sources.select(
        "source",
        "source_size",
        F.least("cap", F.coalesce(level * F.col("weight"), F.col("cap"))).alias("target"),
    )


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """How many words to take of each document: (doc_id, size, source_size, target, taken).

    ``docs`` has doc_id, source, size (words) and quality, a positive sampling weight; null counts as 1.
    ``taken`` counts repeats. The last document that a target reaches is taken in part, so that a source's taken
    words equal its target, rounded down. Rows with equal ids are all kept, each with its own size.
    """
    row = F.xxhash64(F.lit(seed), F.col("doc_id").cast("string"))
    uniform = (F.shiftrightunsigned(row, 11) + 0.5) / F.lit(float(1 << 53))
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(F.lit(1.0))
    keyed = docs.select("doc_id", "source", "size", (-F.log(uniform) / quality).alias("key")).withColumn(
        "slice", F.floor((1 - F.exp(-F.col("key"))) * SLICES)
    )
    targets = source_targets(docs.select("source", "size"), weights, share, most)
    slices = keyed.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    lower = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("of_source"),
        F.col("slice").alias("of_slice"),
        F.coalesce(F.sum("slice_size").over(lower), F.lit(0)).alias("in_lower"),
    )
    targets = targets.select(F.col("source").alias("target_source"), "source_size", "target")
    offsets = slices.join(targets, F.col("of_source").eqNullSafe(F.col("target_source")))
    within = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size")
    before = F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    epochs = F.floor(F.col("target") / F.greatest("source_size", F.lit(1)))
    rest = F.floor("target") - epochs * F.col("source_size")
    part = F.greatest(F.lit(0), F.least(F.col("size"), rest - F.col("in_lower") - F.col("before")))
    return (
        keyed.withColumn("before", before)
        .join(offsets, F.col("source").eqNullSafe(F.col("of_source")) & (F.col("slice") == F.col("of_slice")))
        .select("doc_id", "size", "source_size", "target", (epochs * F.col("size") + part).cast("long").alias("taken"))
    )


def with_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``quality``: 2 for documents labelled good, 0.5 for those labelled bad, 1 for the others."""
    good = labels.filter(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").alias("labelled")).agg(
        F.when(F.max("quality") > 0, 2.0).otherwise(0.5).alias("quality")
    )
    return docs.drop("quality").join(good, F.col("doc_id") == F.col("labelled"), "left").drop("labelled")


def mix_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix all documents by source, better ones first: (doc_id, size, source_size, target, taken)."""
    docs = read_named(spark, data_dir, "documents", ["doc_id", "source", "text"])
    path = new_work_dir(spark, "sizes")  # texts are read once; the jobs below need only their sizes
    docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).write.parquet(path)
    sizes = spark.read.parquet(path)
    return mix(with_quality(sizes, read_named(spark, data_dir, "labels", ["doc_id", "quality"])))


def mixed_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` as often as the mixture takes them: a document taken in part counts as a whole one.

    Documents without words add nothing to a mixture and are left out. All columns stay, whatever their names.
    """
    mixed_id, n_times = fresh_names(docs.columns, "_mixed", 2)
    spark = docs.sparkSession
    path = new_work_dir(spark, "sizes")
    docs.select("doc_id", "source", count_words(F.col("text")).alias("size")).write.parquet(path)
    taken = mix(with_quality(spark.read.parquet(path), labels))
    times = taken.groupBy(F.col("doc_id").alias(mixed_id)).agg(
        F.max(F.ceil(F.col("taken") / F.greatest("size", F.lit(1)))).cast("int").alias(n_times)
    )
    return (
        docs.join(times, F.col("doc_id").eqNullSafe(F.col(mixed_id)))
        .withColumn(mixed_id, F.explode(F.array_repeat(F.lit(1), F.col(n_times))))
        .drop(mixed_id, n_times)
    )
