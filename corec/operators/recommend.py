"""Turn seeds (a reader's positive review of an item) into top-k recommendation lists."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.operators.prepare import interactions


def seeds_from(interactions: DataFrame) -> DataFrame:
    """(user_id, seed_item) from positive (user_id, item) rows; repeats are kept."""
    return interactions.select("user_id", F.col("item").alias("seed_item"))


def first_k(model: DataFrame, k: int = 3) -> DataFrame:
    """The model cut to each item's first ``k`` neighbors: (item, neighbors).

    A cut model is one short row per item, far smaller than the full lists; stored on its
    own, the planner sees that size and can broadcast it to the seeds.
    """
    return model.select("item", F.slice("neighbors", 1, k).alias("neighbors"))


def recommend(seeds: DataFrame, model: DataFrame, k: int = 3) -> DataFrame:
    """One list per seed whose item has a neighbor: (user_id, seed_item, recs).

    ``model`` is (item, neighbors) in rank order; recs are its first ``k`` entries, or all
    of them when there are fewer. Repeated seeds give repeated lists, seeds of items
    outside the model give none, and items the reader already liked are not removed.

    The model has one row per item and the seeds are as many as the reviews. Given a
    stored cut model (``first_k``), the planner broadcasts it when its measured size is
    under the broadcast threshold; past that, the join stays sort-merge and adaptive
    execution splits skewed seed partitions (a very popular item) across tasks.
    """
    lists = (model.select(F.col("item").alias("seed_item"), F.slice("neighbors", 1, k).alias("recs"))
             .filter(F.size("recs") > 0))
    return seeds.join(lists, "seed_item").select("user_id", "seed_item", "recs")


def recommend_from_reviews(reviews: DataFrame, model: DataFrame, k: int = 3) -> DataFrame:
    """Lists for every positive review of any batch of reviews, from a model of
    (item, neighbors): the seeds are (user_id, title) of reviews by a named reader scored
    exactly '4.0' or '5.0'."""
    likes = interactions(reviews.select("user_id", "score", "title"))
    return recommend(seeds_from(likes), first_k(model, k), k)
