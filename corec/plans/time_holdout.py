"""Evaluate the model on the future: train on reviews up to a cutoff, test on later ones."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corec.operators.prepare import user_baskets
from corec.operators.scoring import score_lists, summarize, trimmed_user
from corec.plans.common import stage
from corec.plans.holdout import LazyHoldout, holdout_of, lazy_scores, truth_from
from corec.session import new_run_dir
from corec.sources.tables import read_reviews

DAY = 86_400


def time_cutoff(times: DataFrame, percent: int = 70) -> Decimal | None:
    """The smallest ``time`` with at least ``percent`` of the rows at or before it.

    The rows of each time are counted once and stored. The day is found first, then the
    second within it. So the running counts, which need one task, see one row for each day
    and at most 86,400 seconds.
    """
    spark = times.sparkSession
    times = stage(spark, times.groupBy("time").agg(F.count("*").alias("n")), f"{new_run_dir(spark, 'times')}/counts")
    needed = -(-(times.agg(F.sum("n")).first()[0] or 0) * percent // 100)
    if not needed:
        return None

    def reach(rows: DataFrame, unit, target: int):
        counts = rows.groupBy(unit.alias("unit")).agg(F.sum("n").alias("n"))
        running = counts.withColumn("upto", F.sum("n").over(Window.orderBy("unit")))
        return running.where(F.col("upto") >= target).orderBy("unit").first()

    day_of = F.col("time") - F.col("time") % DAY
    day = reach(times, day_of, needed)
    return reach(times.where(day_of == F.lit(day["unit"])), F.col("time"), needed - (day["upto"] - day["n"]))["unit"]


def time_holdout(reviews: DataFrame, cutoff: int | None = None, percent: int = 70) -> LazyHoldout:
    """Reviews up to ``cutoff`` as train, later ones as test, wherever they stand in the table.

    Without a cutoff, it is the first time that covers ``percent`` of the reviews. Reviews
    whose time is not a number of at most 38 digits are left out.
    """
    digits = F.when(F.col("review_time").rlike(r"\A[0-9]+\z"), F.col("review_time"))
    timed = reviews.select("user_id", "score", "title", digits.try_cast("decimal(38,0)").alias("time")).where("time is not null")
    if cutoff is None:
        cutoff = time_cutoff(timed.select("time"), percent)
    return holdout_of(timed.withColumn("side", F.when(F.col("time") <= F.lit(cutoff), "train").otherwise("test")))


def evaluate_time_holdout(spark: SparkSession, data_dir: str, cutoff: int | None = None) -> DataFrame:
    """How many recommended titles readers liked later: (n_lists, mean_hits, hit_rate)."""
    return summarize(lazy_scores(time_holdout(read_reviews(spark, data_dir), cutoff), truth="test"))


def best_sellers(likes: DataFrame, n: int) -> list[str]:
    """The ``n`` titles in the most baskets of at least two titles; ties by code point."""
    distinct = likes.distinct()
    readers = distinct.groupBy("user_id").count().where("count >= 2")
    held = distinct.join(readers, "user_id", "left_semi").groupBy("item").agg(F.count("*").alias("baskets"))
    return [row["item"] for row in held.orderBy(F.desc("baskets"), "item").limit(n).collect()]


def scored_with_bestsellers(reviews: DataFrame, cutoff: int | None = None, k: int = 3) -> DataFrame:
    """Weighted hits of the model's lists, and of lists of the most liked titles, for the same
    later reviews, by ``recommender`` and reader. A list leaves out its own seed."""
    run = time_holdout(reviews, cutoff)
    top = F.array(*[F.lit(title) for title in best_sellers(run.train_likes, k + 1)]).cast("array<string>")
    popular = F.slice(F.filter(top, lambda title: title != F.col("seed_item")), 1, k)
    lists = run.lists.select("user_id", "seed_item", F.inline(F.array(
        F.struct(F.lit("model").alias("recommender"), F.col("recs")),
        F.struct(F.lit("bestsellers").alias("recommender"), popular.alias("recs")))))
    return score_lists(lists.withColumn("user_key", trimmed_user()), truth_from(user_baskets(run.test_likes)),
                       ["recommender", "seed_item", "recs"], extra_hit_max_size=None)


def compare_with_bestsellers(spark: SparkSession, data_dir: str, cutoff: int | None = None, k: int = 3) -> DataFrame:
    """The model's score next to that of recommending the most liked titles to everyone:
    (recommender, n_lists, mean_hits, hit_rate)."""
    return summarize(scored_with_bestsellers(read_reviews(spark, data_dir), cutoff, k), ["recommender"])
