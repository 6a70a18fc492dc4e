"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.plans.common import Stages


def connected_components(links: DataFrame, stages: Stages) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b): two bigint nodes joined by each row.

    All nodes of a component share the same root, its smallest node, which is included.
    Rounds alternate between linking each node's larger neighbours, and then its smaller
    ones, to its smallest neighbour, until every node hangs on a root. The number of
    rounds grows with the logarithm of the component sizes. Each round reduces before it
    shuffles and is stored, so a node with very many neighbours is never gathered.
    """
    links = stages.store(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        stored = links
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        links = _moved(both.where("b > a"), _smallest(both)).distinct()
        smallest = _smallest(links)
        links = stages.store(_moved(links, smallest).unionByName(smallest.withColumnRenamed("smallest", "b")).where("a <> b").distinct())
        stages.remove(stored)
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("b").alias("node")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots.select("node", F.col("node").alias("root")))


def _smallest(links: DataFrame) -> DataFrame:
    """(a, smallest): each node a with the smallest of itself and its neighbours b."""
    return links.groupBy("a").agg(F.least("a", F.min("b")).alias("smallest"))


def _moved(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Each neighbour b of a node, linked to the node's smallest instead."""
    return links.join(smallest, "a").select(F.col("b").alias("a"), F.col("smallest").alias("b"))
