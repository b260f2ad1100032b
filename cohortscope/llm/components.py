"""Connected components of a graph given as links between numbered nodes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node: ``node, root``.

    ``links`` has two columns of nodes. Each round points all larger neighbours of a node at
    the smallest node of its neighbourhood, then all smaller ones, until every component is
    a star around its smallest node. The number of rounds grows with the logarithm of the
    longest chain. Rounds are written to the shared folder. A busy node costs one row for
    each of its links and is reduced before it is shuffled.
    """
    a, b = links.columns
    links = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root")).where("node <> root")
    links = stored(links.distinct(), "links")
    state = _fingerprint(links)
    while state[0]:
        both = links.union(links.select("root", "node")).toDF("node", "next")
        # Larger neighbours join the least node of the neighbourhood.
        least = both.groupBy("node").agg(F.min("next").alias("low"))
        least = least.select("node", F.least("node", "low").alias("low"))
        larger = both.where("next > node").join(least, "node").select(F.col("next").alias("node"), F.col("low").alias("root"))
        larger = larger.distinct()
        # Smaller neighbours, and the node itself, join the least of them.
        down = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(down, "node").where("root > low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        links = stored(smaller.union(down.toDF("node", "root")).distinct(), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            break
    return links


def _fingerprint(links: DataFrame) -> tuple:
    """Number of links and a sum over them that changes with any of them."""
    digest = F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))
    return tuple(links.agg(F.count("*"), digest).first())
