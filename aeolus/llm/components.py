"""Connected components of a link table, without collecting links or components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aeolus.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (src, dst): the smallest node reachable.

    Alternates two steps until nothing changes: every node's larger neighbours are
    linked to the smallest node it sees, then its smaller neighbours are. Each step
    keeps connectivity and at most the number of links, and the number of rounds
    grows with the logarithm of the longest path. Smallest neighbours come from
    aggregates with partial sums, so a node with very many links is no hot spot.
    """
    edges = cut_lineage(links.select("src", "dst").where("src <> dst").select(F.greatest("src", "dst").alias("hi"), F.least("src", "dst").alias("lo")).distinct())
    while True:
        both = edges.union(edges.select(F.col("lo"), F.col("hi"))).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
        large = both.where("other > node").join(least, "node").select(F.col("other").alias("hi"), F.col("root").alias("lo")).distinct()
        large = cut_lineage(large)
        least = large.groupBy("hi").agg(F.min("lo").alias("root"))
        small = large.join(least, "hi")
        small = small.select(F.col("lo").alias("hi"), F.col("root").alias("lo")).where("hi <> lo").union(least.select("hi", F.col("root").alias("lo"))).distinct()
        small = cut_lineage(small)
        # Settled once every node has one link and no link's end has a link of its own.
        chained = small.join(small.select(F.col("hi").alias("lo")).distinct(), "lo", "left_semi")
        repeated = small.groupBy("hi").count().where("count > 1")
        edges = small
        if chained.isEmpty() and repeated.isEmpty():
            break
    roots = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots.select("node", F.col("node").alias("component")))
