"""Connected components of a distributed list of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidtrail.sources.storage import cut_lineage


def _lowest_neighbours(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.min("b").alias("low")).select(F.col("a").alias("node"), F.least("a", "low").alias("low"))


def _signature(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every linked node that is not itself the smallest of its component.

    ``links`` has two columns of one sortable type, the nodes of each link in any
    order and with repeats; rows with a null and links of a node with itself are ignored.
    The component is its smallest node.  Alternating star contraction (large
    star, then small star) needs about log(n) rounds, keeps only links in
    storage, and gathers no node's neighbours in one place: each round takes
    minima by partial aggregation and joins them back.
    """
    a, b = (F.col(name) for name in links.columns)
    links = cut_lineage(links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where(
        a.isNotNull() & b.isNotNull() & (a != b)).distinct())
    seen = _signature(links)
    while seen[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = both.join(_lowest_neighbours(both), F.col("a") == F.col("node")).where("b > a").select(
            F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        small = large.join(_lowest_neighbours(large), F.col("a") == F.col("node"))
        links = cut_lineage(small.select("b", "low").union(small.select("a", "low")).toDF("a", "b")
                            .where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                            .distinct())
        now = _signature(links)
        if now == seen:
            break
        seen = now
    return links.toDF("node", "component")
