"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablemend.sources.sinks import new_work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b) except the roots; a root is its component's smallest node.

    Each round ties a node's larger neighbours to its smallest one, then its smaller neighbours, which ends after about
    log(n) rounds with one edge from each node to its root. Rounds are written to the shared folder, so a lost executor
    costs one round at most. The smallest neighbours are written as well: Spark then sees the size of that side of the
    join, and can broadcast it if small or else split the rows of a node with very many neighbours. Loops and edges with
    null ends are ignored.
    """
    spark = edges.sparkSession
    pairs = edges.filter("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    path = new_work_dir(spark, "edges")
    pairs.write.parquet(path)
    pairs = spark.read.parquet(path)
    before = None
    while True:
        around = pairs.union(pairs.select("root", "node")).toDF("center", "other")
        path = new_work_dir(spark, "least")
        around.groupBy("center").agg(F.least(F.min("other"), F.col("center")).alias("least")).write.parquet(path)
        least = spark.read.parquet(path)
        larger = around.filter("other > center").join(least, "center").select("other", "least").distinct()
        larger = larger.toDF("node", "other")
        least = larger.groupBy("node").agg(F.min("other").alias("root"))
        smaller = larger.join(least, "node").filter("other != root").select("other", "root")
        path = new_work_dir(spark, "components")
        smaller.union(least).distinct().write.parquet(path)
        pairs = spark.read.parquet(path).toDF("node", "root")
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
        if state == before:
            return pairs
        before = state
