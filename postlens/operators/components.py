"""Connected components of a graph that only Spark tasks ever hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """The smallest reachable node for every node of ``edges`` (``a, b``) that isn't the smallest itself (``node, root``).

    Each pass links all larger neighbours of a node to its smallest neighbour,
    then all smaller ones, so that every component shrinks to a star in a number
    of passes that grows with the logarithm of its size.  Each pass is written
    below ``folder``.  Loops, repeated and null edges change nothing.
    """
    spark = edges.sparkSession
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    before, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/pass-{turn}")
        links = spark.read.parquet(f"{folder}/pass-{turn}")
        # The same links again: every component is a star.
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38, 0)"))).first()
        if state == before:
            return links
        before, turn = state, turn + 1
        both = links.union(links.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least")).select("node", F.least("node", "least").alias("least"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
        least = larger.groupBy("node").agg(F.min("root").alias("least"))
        smaller = larger.join(least, "node")
        moved = smaller.select(F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("least").alias("root"))
        links = moved.union(least.select("node", F.col("least").alias("root"))).distinct()
