"""Connected components of a graph given as links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import shared_dir


def component_labels(links: DataFrame) -> DataFrame:
    """(node, label): for every node with a link, the smallest node it can reach.

    ``links`` has columns ``a`` and ``b``; direction, repeats and self-links do not matter.
    Every round replaces each node's neighbours by links to the smallest one seen from it
    (alternating large and small stars), which takes a number of rounds logarithmic in the
    longest path. Each round is written to the cluster's checkpoint folder.
    """
    shared_dir(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u > v").distinct()
    edges, before = edges.checkpoint(), None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        edges = small.unionByName(lowest.withColumnRenamed("low", "v")).where("u > v").distinct().checkpoint()
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            stars = edges.select(F.col("u").alias("node"), F.col("v").alias("label"))
            return stars.unionByName(stars.select(F.col("label").alias("node"), "label").distinct())
        before = now
