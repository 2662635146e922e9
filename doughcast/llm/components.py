"""Connected components of a graph given as links, by alternating star contraction.

Every round rewires links towards the smallest neighbour, first over larger
neighbours, then over smaller ones, until each node links straight to the
smallest node of its component. Rounds grow with the logarithm of the longest
path. Minima are taken by aggregation and joined back, so a node with very many
links is combined before the shuffle and split by the adaptive skew join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from doughcast.session import materialize


def _smallest(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the smallest of the node and its neighbours."""
    smallest = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(smallest, "node").withColumn("least", F.least("node", "least"))


def connected_components(links: DataFrame) -> DataFrame:
    """Return (node, root): the smallest node reachable from each linked node.

    ``links`` has the columns node and other (any orderable type, both filled);
    direction, repeats and self-links don't matter. Roots themselves have no row.
    """
    spark = links.sparkSession
    larger, smaller = F.greatest("node", "other"), F.least("node", "other")
    links = materialize(
        spark, links.where("node != other").select(larger.alias("node"), smaller.alias("other")).distinct(), "links"
    )
    before = None
    while True:
        seen = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if tuple(seen) == before or seen[0] == 0:
            return links.select("node", F.col("other").alias("root"))
        before = tuple(seen)
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _smallest(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct()
        small = _smallest(large)
        # A node and its smaller neighbours all move to the smallest of them.
        moved = small.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
        links = materialize(spark, moved.where("node != other").distinct(), "links")
