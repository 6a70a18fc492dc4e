"""From review rows to readers' liked items and baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

POSITIVE_SCORES = ("4.0", "5.0")


def drop_anonymous(reviews: DataFrame, user_col: str = "user_id") -> DataFrame:
    """Reviews with a non-null, non-empty user; one space counts as a user."""
    return reviews.filter(F.col(user_col).isNotNull() & (F.length(user_col) > 0))


def positive_reviews(reviews: DataFrame, scores: tuple[str, ...] = POSITIVE_SCORES,
                     score_col: str = "score") -> DataFrame:
    """Reviews whose score text is exactly one of ``scores``.

    Scores are compared as text, so '5', '4.5', '5.00' and ' 4.0' are not positive, and
    a header line left in the data never is. The filter is pushed down to the scan.
    """
    return reviews.filter(F.col(score_col).isin(*scores))


def interactions(reviews: DataFrame, item_col: str = "title", user_col: str = "user_id",
                 scores: tuple[str, ...] = POSITIVE_SCORES, keep: tuple[str, ...] = ()) -> DataFrame:
    """(user_id, item) for every positive review by a named user; a null item becomes ''.
    Repeats are kept, and so are the columns named in ``keep``."""
    return positive_reviews(drop_anonymous(reviews, user_col), scores).select(
        F.col(user_col).alias("user_id"), F.coalesce(F.col(item_col), F.lit("")).alias("item"), *keep)


def user_baskets(pairs: DataFrame, min_items: int = 2) -> DataFrame:
    """Per user, the distinct items sorted by code point; users with fewer than
    ``min_items`` distinct items have no basket.

    Item comparison is exact (case, spaces and Unicode as stored). (user, item) pairs
    are made distinct first, in a shuffle keyed by both, so a very active reader's
    repeats are removed across many tasks; the final per-user gather then sees each of
    their titles once, however many reviews they wrote.
    """
    distinct_likes = pairs.select("user_id", "item").distinct()
    gathered = distinct_likes.groupBy("user_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
    return min_basket_size(gathered, min_items)


def min_basket_size(baskets: DataFrame, min_items: int = 2) -> DataFrame:
    """Baskets holding at least ``min_items`` distinct items."""
    return baskets.filter(F.size("items") >= min_items)
