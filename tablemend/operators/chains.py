"""Follow pointers from row to row, such as from employees to their managers, in few rounds however long the chains are.

Each round lets every row jump as far as the row it points at had come, so distances double. Chains of n steps end after
about log2(n) rounds. Each round is written to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.sources.sinks import new_work_dir


def _written(df: DataFrame) -> DataFrame:
    path = new_work_dir(df.sparkSession, "chains")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def follow_chains(links: DataFrame) -> DataFrame:
    """(node, top, depth, cycle) for each node of ``links`` (node, next), whose nodes are distinct and not NULL.

    A chain ends at a node whose ``next`` is NULL or no node: ``top``, ``depth`` steps away. If it never ends, these are
    NULL and ``cycle`` is the smallest node of the cycle that it runs into; otherwise ``cycle`` is NULL.
    """
    links = _written(links.select("node", "next"))
    known = links.select(F.col("node").alias("next"), F.lit(True).alias("is_known"))
    steps = links.join(known, "next", "left").select(
        "node", F.when(F.col("is_known"), F.col("next")).alias("next"), F.lit(1).cast("long").alias("steps")
    )
    # a finished node has no next, and its top is steps away
    state = _written(
        steps.select(
            "node",
            "next",
            F.when(F.col("next").isNull(), F.col("node")).alias("top"),
            F.when(F.col("next").isNull(), 0).otherwise(F.col("steps")).alias("steps"),
        )
    )
    open_before, n_open = None, state.filter("next IS NOT NULL").count()
    # nodes of depth 2**k to 2**(k + 1) end in round k + 1, so a round that ends none leaves only cycles open
    while n_open and n_open != open_before:
        ahead = state.toDF("next", "after", "ahead_top", "ahead_steps")
        moved = state.filter("next IS NOT NULL").join(ahead, "next").select(
            "node", F.col("after").alias("next"), F.col("ahead_top").alias("top"), (F.col("steps") + F.col("ahead_steps")).alias("steps")
        )
        state = _written(state.filter("next IS NULL").union(moved))
        open_before, n_open = n_open, state.filter("next IS NOT NULL").count()
    ended = state.filter("next IS NULL").select("node", "top", F.col("steps").alias("depth"))
    if not n_open:
        return ended.withColumn("cycle", F.lit(None).cast(links.schema["node"].dataType))

    # after so many rounds each open node points into its cycle, and has seen as many nodes as there are
    path = links.join(state.filter("next IS NOT NULL").select("node"), "node", "left_semi")
    path = _written(path.select("node", "next", F.col("node").alias("least")))
    for _ in range(n_open.bit_length()):
        ahead = path.toDF("next", "after", "ahead_least")
        jumped = path.join(ahead, "next").select("node", "after", F.least("least", "ahead_least").alias("least"))
        path = _written(jumped.toDF("node", "next", "least"))
    cycles = path.join(path.select(F.col("node").alias("next"), F.col("least").alias("cycle")), "next")
    none = F.lit(None)
    endless = cycles.select("node", none.cast(links.schema["node"].dataType).alias("top"), none.cast("long").alias("depth"), "cycle")
    return ended.withColumn("cycle", none.cast(links.schema["node"].dataType)).unionByName(endless)
