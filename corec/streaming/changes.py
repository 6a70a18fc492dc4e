"""Pair counts kept right while reviews are added, deleted and changed.

The input is a stream of changes: a review is inserted or deleted, and a changed one is
deleted as it was and inserted as it is now. A reader likes a title as long as one of their
positive reviews of it remains, so likes are kept as signed counts of reviews. These add up
to the same in any order, also when a deletion arrives before its review. When a reader
begins or ceases to like a title, only the pairs of that title within their basket change.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.pairs import DEFAULT_BLOCK_SIZE, mirror_pairs, unordered_pair_changes
from corec.operators.prepare import interactions
from corec.streaming.jobs import run_available
from corec.streaming.totals import Totals

CHANGES_SCHEMA = "change string, user_id string, title string, score string"
SIGNS = {"insert": 1, "delete": -1}


def signed_likes(changes: DataFrame) -> DataFrame:
    """(user_id, item, total): +1 for each positive review inserted, -1 for each deleted."""
    sign = F.when(F.col("change") == "insert", SIGNS["insert"]).otherwise(SIGNS["delete"])
    return interactions(changes.where(F.col("change").isin(*SIGNS)), keep=("change",)).select("user_id", "item", sign.cast("long").alias("total"))


def pair_count_changes(before: DataFrame, changes: DataFrame, block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(item_a, item_b, total), item_a < item_b: how the counts of pairs change when signed likes are added.

    ``before`` and ``changes`` are (user_id, item, total). A title counts as liked while its
    total is positive. Each title that a reader begins or ceases to like meets the reader's
    other titles.
    """
    readers = changes.select("user_id").distinct()
    both = (before.join(readers, "user_id", "left_semi").select("user_id", "item", "total", F.col("total").alias("old"))
            .unionByName(changes.select("user_id", "item", "total", F.lit(0).cast("long").alias("old"))))
    likes = (both.groupBy("user_id", "item").agg((F.sum("old") > 0).alias("was"), (F.sum("total") > 0).alias("now")).where("was or now"))
    return unordered_pair_changes(likes, "user_id", block_size)


def _tables(spark: SparkSession, out: str) -> tuple[Totals, Totals]:
    return Totals(spark, f"{out}/likes", "user_id string, item string"), Totals(spark, f"{out}/pair_counts", "item_a string, item_b string")


def change_stream(spark: SparkSession, changes: DataFrame, out: str) -> None:
    """Bring the pair counts under ``out`` up to date with all changes that have arrived.

    ``changes`` is a stream of ``CHANGES_SCHEMA``; rows whose ``change`` is neither 'insert'
    nor 'delete' are ignored. After a stop, the next call goes on with the first batch that
    the counts do not hold.
    """
    likes, pairs = _tables(spark, out)
    run_available(changes.writeStream.foreachBatch(lambda batch, n: likes.add(signed_likes(batch), n, n + 1)), f"{out}/_checkpoints/changes")
    done, arrived = pairs.covered(), likes.covered()
    if arrived > done:
        pairs.add(pair_count_changes(likes.read(0, done), likes.read(done, arrived)), done, arrived, summed=True)
        likes.compact()
        pairs.compact()


def counted_pairs(spark: SparkSession, out: str) -> DataFrame:
    """The current counts: (item, neighbor, pair_count), without pairs that nobody likes together."""
    return mirror_pairs(_tables(spark, out)[1].read().withColumnRenamed("total", "pair_count"))
