"""Frequent co-liked pairs without counting every pair.

``frequent_pairs`` finds the pairs liked together by at least a share ``phi`` of all
ordered pair occurrences T = sum n(n-1) over baskets. A pair's count never exceeds the
number of baskets holding either item, so only items in at least ``phi * T`` baskets can
form such a pair (the A-priori principle). Since every basket of n >= 2 items adds n to
the item supports and at least n to T, at most ``1 / phi`` items pass. Pairs of those items are then counted
exactly; pairs of other items are never generated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.operators.pairs import DEFAULT_BLOCK_SIZE, mirror_pairs, unordered_pair_counts


def basket_sizes(memberships: DataFrame) -> DataFrame:
    """(basket, n) for baskets with at least two distinct items."""
    return (memberships.select("basket", "item").distinct().groupBy("basket")
            .agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2))


def total_pair_occurrences(memberships: DataFrame) -> int:
    """T = sum of n(n-1) over baskets: the number of ordered pair occurrences."""
    row = basket_sizes(memberships).agg(F.sum(F.col("n") * (F.col("n") - 1)).alias("t")).first()
    return int(row["t"] or 0)


def frequent_pairs(memberships: DataFrame, phi: float = 1e-4, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(item, neighbor, est_count) for every ordered pair whose count is at least
    ``phi * T``; est_count is the pair's exact count."""
    distinct_items = memberships.select("basket", "item").distinct()
    threshold = phi * total_pair_occurrences(memberships)
    multi = distinct_items.join(basket_sizes(memberships).select("basket"), "basket", "left_semi")
    frequent_items = (multi.groupBy("item").agg(F.count(F.lit(1)).alias("support"))
                      .filter(F.col("support") >= threshold).select("item"))
    candidates = multi.join(frequent_items, "item", "left_semi")
    counts = unordered_pair_counts(candidates, "basket", block_size).filter(F.col("pair_count") >= threshold)
    return mirror_pairs(counts).select("item", "neighbor", F.col("pair_count").cast("bigint").alias("est_count"))
