"""Predict how readers would score titles, from the scores they gave.

Alternating least squares gives every reader and every title a few numbers, whose product
tells how far a score lies from the mean. A reader or title that the model does not know
gets the mean score.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corec.plans.common import stage
from corec.session import new_run_dir


def numbered(values: DataFrame, path: str) -> DataFrame:
    """The rows with an ``id`` from 0 on without gaps, stored under ``path``.

    Spark's own ids hold the task in their upper bits. Each task's rows are counted, and only
    these counts are added up in one place.
    """
    stored = stage(values.sparkSession, values.withColumn("given", F.monotonically_increasing_id()), path)
    task, place = F.shiftright("given", 33), F.col("given").bitwiseAND((1 << 33) - 1)
    counts = stored.groupBy(task.alias("task")).agg(F.count("*").alias("n"))
    before = F.sum("n").over(Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("task", F.coalesce(before, F.lit(0)).alias("start"))
    return stored.withColumn("task", task).join(F.broadcast(starts), "task").withColumn("id", (F.col("start") + place).cast("int")).drop("task", "start", "given")


def predict_scores(known: DataFrame, asked: DataFrame, rank: int = 4, rounds: int = 15, penalty: float = 0.1, seed: int = 42) -> DataFrame:
    """``asked`` (user_id, title, ...) with a ``prediction``, learned from ``known`` (user_id, title, score).

    Predictions stay within the range of the known scores. Without any known score they are null.
    """
    spark = known.sparkSession
    out = new_run_dir(spark, "taste")
    known = stage(spark, known.select("user_id", "title", F.col("score").cast("double").alias("score")), f"{out}/known")
    mean, low, high = known.agg(F.avg("score"), F.min("score"), F.max("score")).first()
    if mean is None:
        return asked.withColumn("prediction", F.lit(None).cast("double"))
    readers = numbered(known.select("user_id").distinct(), f"{out}/readers").withColumnRenamed("id", "reader")
    titles = numbered(known.select("title").distinct(), f"{out}/titles").withColumnRenamed("id", "book")
    ratings = stage(spark, known.join(readers, "user_id").join(titles, "title").select("reader", "book", (F.col("score") - mean).alias("above")), f"{out}/ratings")
    als = ALS(rank=rank, maxIter=rounds, regParam=penalty, userCol="reader", itemCol="book", ratingCol="above", seed=seed)
    model = als.fit(ratings)
    tastes = readers.join(model.userFactors.withColumnRenamed("id", "reader"), "reader").select("user_id", F.col("features").alias("taste"))
    traits = titles.join(model.itemFactors.withColumnRenamed("id", "book"), "book").select("title", F.col("features").alias("traits"))
    above = F.aggregate(F.zip_with("taste", "traits", lambda a, b: (a * b).cast("double")), F.lit(0.0), lambda total, x: total + x)
    found = asked.join(tastes, "user_id", "left").join(traits, "title", "left")
    bounded = F.least(F.greatest(F.coalesce(above, F.lit(0.0)) + mean, F.lit(low)), F.lit(high))
    return found.select(*[found[c] for c in asked.columns], bounded.alias("prediction"))
