"""Connected components of a graph given as a DataFrame of links.

Alternates two steps until nothing changes.  In the first, every node sends
its larger neighbours to the smallest node it knows; in the second, its
smaller ones and itself.  Links turn into stars around the smallest node of
each component, in a number of rounds that grows with the logarithm of the
size.  Only minima per node are aggregated, so a node with many links is
combined before the shuffle, and links stay distributed throughout.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfscope.storage import materialize


def _stars(links: DataFrame) -> DataFrame:
    """One round; links go from a larger node ``a`` to a smaller node ``b``."""
    both = links.union(links.select("b", "a")).toDF("a", "b")
    low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    larger = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    kept = larger.distinct()
    low = kept.groupBy("a").agg(F.min("b").alias("m"))
    moved = kept.join(low, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(low).where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b) that is not its component's smallest.

    ``component`` is the smallest node reachable.  Repeated links, links in
    both directions and links of a node to itself are allowed; nulls are not.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b")
    state = None
    while True:
        links = materialize(_stars(links))
        # A star forest is reached when a round keeps the very same links.
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
