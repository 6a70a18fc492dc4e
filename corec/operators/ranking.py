"""Rank each item's neighbors: by pair count, highest first, then by neighbor.

Ties in count are broken by the neighbor's code-point order, so rankings are
deterministic and any engine can reproduce them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def ranked_neighbors(pair_counts: DataFrame, part_col: str | None = None) -> DataFrame:
    """Per item, all its neighbors best first: (item, neighbors, counts).

    The lists are not truncated, so one row holds as many neighbors as the item has; their
    length is bounded by the number of distinct items. The sort key is a struct of
    (-count, neighbor), sorted once per item after a map-side partial collect. With
    ``part_col``, items are told apart within each of its values; rows partitioned by that
    column are ranked where they are.
    """
    entries = F.struct((-F.col("pair_count")).alias("neg"), F.col("neighbor").alias("n"))
    ordered = F.array_sort(F.collect_list(entries))
    keys = [part_col, "item"] if part_col else ["item"]
    return (pair_counts.groupBy(*keys).agg(ordered.alias("_ranked"))
            .select("item",
                    F.transform("_ranked", lambda e: e["n"]).alias("neighbors"),
                    F.transform("_ranked", lambda e: -e["neg"]).alias("counts")))


def neighbor_weights(pair_counts: DataFrame) -> DataFrame:
    """Per item, a map from each neighbor to its pair count: (item, weights).

    Expects one row per (item, neighbor), as pair counting produces.
    """
    entries = F.collect_list(F.struct(F.col("neighbor"), F.col("pair_count")))
    return pair_counts.groupBy("item").agg(F.map_from_entries(entries).alias("weights"))


def rank_order():
    return [F.col("pair_count").desc(), F.col("neighbor").asc()]


def top_k_neighbors(pair_counts: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` neighbors of every item: (item, neighbor, pair_count, rank).

    ``row_number() <= k`` lets Spark insert a per-partition group limit before the
    shuffle, so only ``k`` rows per item and partition cross the network, however many
    neighbors a popular item has.
    """
    window = Window.partitionBy("item").orderBy(*rank_order())
    return (pair_counts.withColumn("rank", F.row_number().over(window))
            .filter(F.col("rank") <= k))


def top_k_lists(pair_counts: DataFrame, k: int = 3) -> DataFrame:
    """Per item, its first ``k`` neighbors as one ordered list: (item, recs)."""
    return neighbor_lists(top_k_neighbors(pair_counts, k))


def neighbor_lists(top: DataFrame) -> DataFrame:
    """Ranked neighbors (item, neighbor, rank) as one ordered list per item: (item, recs)."""
    ordered = F.array_sort(F.collect_list(F.struct(F.col("rank").alias("r"), F.col("neighbor").alias("n"))))
    return (top.groupBy("item").agg(ordered.alias("_top"))
            .select("item", F.transform("_top", lambda e: e["n"]).alias("recs")))


def first_line_per_item(parsed_model: DataFrame) -> DataFrame:
    """One neighbor list per item from a stored model: the line first in text order.

    Expects (item, neighbors, line_order); keeps the earliest line with ``min_by``, an
    aggregate that is combined map-side.
    """
    return (parsed_model.groupBy("item")
            .agg(F.min_by("neighbors", "line_order").alias("neighbors")))
