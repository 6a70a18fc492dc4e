"""Which titles readers like next after each title."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corec.functions.text import number_order
from corec.operators.prepare import interactions
from corec.sources.tables import read_reviews

#: Times are first compared by their leading digits: all but the last seven, which is some four months in seconds.
FINE_DIGITS = 7


def next_times(times: DataFrame) -> DataFrame:
    """(user_id, time, next_time) from distinct (user_id, time) rows; the last time of a reader drops out.

    Each reader's times are cut into spans, and a window orders the times of one span or
    the first times of the spans. So a reader with very many times is sorted in pieces.
    """
    # The first ten characters hold the length of the number, so spans sort like the times in them.
    span: Column = F.expr(f"substring(time, 1, greatest(10, length(time) - {FINE_DIGITS}))")
    spanned = times.withColumn("span", span)
    firsts = spanned.groupBy("user_id", "span").agg(F.min("time").alias("first"))
    later = F.lead("first").over(Window.partitionBy("user_id").orderBy("span"))
    inside = F.lead("time").over(Window.partitionBy("user_id", "span").orderBy("time"))
    found = spanned.withColumn("next_time", inside).join(firsts.withColumn("later", later), ["user_id", "span"])
    return found.select("user_id", "time", F.coalesce("next_time", "later").alias("next_time")).where("next_time is not null")


def next_liked(likes: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` titles most often liked next: (item, rank, next_item, n_readers, share).

    ``likes`` is (user_id, item, time) with times that sort as text. A reader likes a title
    at its earliest time, and all titles of their next later time follow it. ``share`` is the
    part of the readers who went on to any title. Ties go to the first title by code point.
    """
    first = likes.groupBy("user_id", "item").agg(F.min("time").alias("time"))
    left = first.join(next_times(first.select("user_id", "time").distinct()), ["user_id", "time"])
    right = first.select("user_id", F.col("item").alias("next_item"), F.col("time").alias("next_time"))
    counted = left.join(right, ["user_id", "next_time"]).groupBy("item", "next_item").agg(F.count("*").alias("n_readers"))
    order = Window.partitionBy("item").orderBy(F.desc("n_readers"), "next_item")
    top = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    readers = left.groupBy("item").agg(F.count("*").alias("readers"))
    return top.join(readers, "item").select("item", "rank", "next_item", "n_readers", (F.col("n_readers") / F.col("readers")).alias("share"))


def next_liked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three titles that readers most often liked next, for each title.

    Reviews whose time is not a whole number are left out.
    """
    reviews = read_reviews(spark, data_dir).select("user_id", "score", "title", number_order(F.col("review_time")).alias("time"))
    return next_liked(interactions(reviews.where("time is not null"), keep=("time",)))
