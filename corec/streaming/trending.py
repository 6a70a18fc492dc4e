"""Titles that gain the most new readers each month, kept current as reviews stream in.

A review counts in the month it was written, however late it arrives. The table of monthly
likes takes up late reviews like any others, so a month that was reported before is right
the next time it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corec.functions.text import number_text
from corec.operators.prepare import interactions
from corec.plans.common import run_dir
from corec.sources.tables import REVIEW_SCHEMA
from corec.streaming.jobs import run_available, table_stream
from corec.streaming.totals import Totals

#: The last second of the year 9999.
LAST_SECOND = 253_402_300_799


def month_number(seconds: Column) -> Column:
    """Months since year 0 for a text of seconds since 1970, in UTC; null if it is no such
    number or lies after the year 9999."""
    digits = number_text(seconds)
    second = F.when(F.length(digits) <= 12, digits).cast("long")
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.when(second <= LAST_SECOND, second) / 86_400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def month_name(number: Column) -> Column:
    """'YYYY-MM' of a month number."""
    return F.format_string("%04d-%02d", F.floor(number / 12), number % 12 + 1)


def _monthly_likes(spark: SparkSession, out: str) -> Totals:
    return Totals(spark, f"{out}/monthly_likes", "month int, item string")


def monthly_like_stream(spark: SparkSession, reviews: DataFrame, out: str) -> None:
    """Count each reader's first positive review of a title in a month, for all reviews that have arrived.

    The stream remembers (reader, title, month) in its state store, so repeated reviews count once.
    """
    table = _monthly_likes(spark, out)
    likes = interactions(reviews.withColumn("month", month_number(F.col("review_time"))), keep=("month",)).where("month is not null")

    def add(batch: DataFrame, n: int) -> None:
        table.add(batch.select("month", "item", F.lit(1).cast("long").alias("total")), n, n + 1)

    run_available(likes.dropDuplicates(["user_id", "item", "month"]).writeStream.foreachBatch(add), f"{out}/_checkpoints/monthly_likes")
    table.compact()


def rising_titles(monthly_likes: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` titles of each month that gained most on the month before:
    (month, rank, title, likes, rise).

    ``monthly_likes`` is (month, item, total). Each row adds its likes to its own month and
    takes them from the next one's rise, so one aggregate gives all rises.
    """
    move = lambda month, likes, rise: F.struct(month.alias("month"), likes.alias("likes"), rise.alias("rise"))
    month, total = F.col("month"), F.col("total")
    moves = monthly_likes.select("item", F.inline(F.array(move(month, total, total), move(month + 1, F.lit(0).cast("long"), -total))))
    rises = moves.groupBy("month", "item").agg(F.sum("likes").alias("likes"), F.sum("rise").alias("rise")).where("rise > 0")
    order = Window.partitionBy("month").orderBy(F.desc("rise"), "item")
    ranked = rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select(month_name(F.col("month")).alias("month"), "rank", F.col("item").alias("title"), "likes", "rise")


def trending_titles(spark: SparkSession, out: str, k: int = 10) -> DataFrame:
    """The rising titles of every month so far."""
    return rising_titles(_monthly_likes(spark, out).read(), k)


def stream_trending_titles(spark: SparkSession, data_dir: str, out_dir: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Ten rising titles for each month, from the reviews table read as a stream."""
    out = run_dir(spark, "stream_trending_titles", out_dir)
    monthly_like_stream(spark, table_stream(spark, data_dir, "book_reviews", REVIEW_SCHEMA, max_files_per_trigger), out)
    return trending_titles(spark, out)
