"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newslens.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b): root is the component's smallest node.

    Each step links a node's neighbours to the smallest of them and itself, which halves
    distances, and ends when every node hangs on a root.  Steps are written out, so a lost
    executor repeats one step at most.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    while True:
        both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        hung = (both.join(lowest, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
                .unionByName(lowest.select("node", F.col("low").alias("root"))).where("node > root").distinct())
        links = materialize(hung, "component-links")
        # Done when every node has one link and no root is itself linked further.
        ends = links.select("node", F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
            links.select(F.col("root").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")))
        unsettled = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1")
        if not unsettled.agg(F.count("*")).first()[0]:
            return links.unionByName(links.select(F.col("root").alias("node"), "root").distinct())
