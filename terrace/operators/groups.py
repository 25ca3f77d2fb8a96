"""Groups of things that links connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrace.session import ensure_checkpoint_dir


def connected_groups(links: DataFrame) -> DataFrame:
    """(node, leader) for each node of links (a, b): the leader is the smallest node of its group.

    In each round a node first takes the smallest leader among its neighbours, then the
    leader of that leader, so chains shorten by half or more. A hot node costs one row per
    link, never a list. NULLs and links to oneself connect nothing.
    """
    ensure_checkpoint_dir(links.sparkSession)
    links = links.where("a <> b").select("a", "b")
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().checkpoint()
    leaders = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("leader")).checkpoint()
    while True:
        near = (both.join(leaders.withColumnRenamed("node", "b"), "b").groupBy(F.col("a").alias("node"))
                .agg(F.min("leader").alias("near")))
        closer = leaders.join(near, "node").select("node", "leader", F.least("leader", "near").alias("next"))
        ahead = leaders.select(F.col("node").alias("next"), F.col("leader").alias("ahead"))
        moved = closer.join(ahead, "next").select("node", F.least("next", "ahead").alias("new"), "leader").checkpoint()
        leaders = moved.select("node", F.col("new").alias("leader"))
        if moved.where("new <> leader").isEmpty():
            return leaders
