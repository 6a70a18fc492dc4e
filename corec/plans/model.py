"""Jobs that train the co-liked-titles model from the reviews table.

Each job reads ``book_reviews`` from a data folder, writes its stored stages under a run
folder, and returns its result read back from the stored copy.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corec.operators.pairs import PAIRS_PER_CELL, coliked_pair_counts, item_groups, item_hash
from corec.operators.prepare import interactions, user_baskets
from corec.operators.ranking import ranked_neighbors, top_k_neighbors
from corec.plans.common import Stages, run_dir, stage
from corec.sources.layouts import basket_lines, model_lines, pair_count_lines
from corec.sources.sinks import write_text
from corec.sources.tables import read_reviews


def liked_items(reviews: DataFrame, item_col: str = "title") -> DataFrame:
    """(user_id, item) of positive reviews; only the three columns needed are scanned."""
    return interactions(reviews.select("user_id", "score", item_col), item_col=item_col)


def pair_counts_from(likes: DataFrame) -> DataFrame:
    """Pair counts from (user_id, item) likes, each reader's distinct items a basket."""
    return coliked_pair_counts(likes.select(F.col("user_id").alias("basket"), "item"))


def top_coliked(likes: DataFrame, k: int = 3) -> DataFrame:
    """The first ``k`` neighbors of every item, from (user_id, item) likes:
    (item, neighbor, pair_count, rank).

    Items are numbered first, in code-point order, so that ties are ranked as by name. All
    steps up to the ranking send numbers, and only the ranked rows get their names back.
    """
    stages = Stages(likes.sparkSession, "top_coliked")
    names = stages.store(likes.select("item").distinct().orderBy("item").withColumn("number", F.monotonically_increasing_id()))
    numbered = likes.join(names, "item").select("user_id", F.col("number").alias("item")).distinct()
    top = top_k_neighbors(pair_counts_from(numbered), k)
    for column in ("item", "neighbor"):
        top = top.withColumnRenamed(column, "number").join(names.withColumnRenamed("item", column), "number").drop("number")
    return top.select("item", "neighbor", "pair_count", "rank")


def rank_coliked(likes: DataFrame, pairs_per_task: int = PAIRS_PER_CELL) -> DataFrame:
    """Per item, all its neighbors best first, from (user_id, item) likes: (item, neighbors, counts).

    All pairs of an item must meet in one task. Their names are not sent with every pair:
    items are dealt to tasks and numbered within each, and a task gets every neighbor's name
    in one row with the numbers of the items that it belongs to.
    """
    likes = likes.select(F.col("user_id").alias("basket"), "item").distinct()
    groups, tasks = item_groups(likes, pairs_per_cell=pairs_per_task)
    parts = groups * max(1, math.ceil(2 * tasks / groups))
    within = Window.partitionBy("part").orderBy("item")
    numbers = Stages(likes.sparkSession, "rank_coliked").store(
        likes.select("item").distinct().withColumn("part", item_hash("item", parts)).withColumn("number", F.row_number().over(within)))
    numbered = likes.join(numbers, "item").select("basket", F.struct(F.col("item").alias("name"), "part", "number").alias("item"))
    pairs = coliked_pair_counts(numbered, groups=groups, hashed="item.name", cell_col="cell")
    sent = (pairs.groupBy("cell", F.col("item.part").alias("part"), F.col("neighbor.name").alias("neighbor"), "pair_count")
            .agg(F.collect_list("item.number").alias("items")).drop("cell"))
    # An item's own name comes first in its list, and is taken off again.
    own = numbers.select("part", F.col("item").alias("neighbor"), F.lit((1 << 63) - 1).alias("pair_count"), F.array("number").alias("items"))
    gathered = sent.unionByName(own).repartition(parts, "part").withColumn("item", F.explode("items")).drop("items")
    rest = lambda column: F.slice(column, 2, F.size(column) - 1).alias(column)
    return ranked_neighbors(gathered, "part").where(F.size("neighbors") > 1).select(
        F.get("neighbors", F.lit(0)).alias("item"), rest("neighbors"), rest("counts"))


def fit(reviews: DataFrame, item_col: str = "title") -> DataFrame:
    """The ranked model of a reviews DataFrame: (item, neighbors, counts)."""
    return rank_coliked(liked_items(reviews, item_col))


def build_user_baskets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per reader, the distinct titles rated exactly '4.0' or '5.0', for readers with at
    least two; stored as a table and in the basket text layout."""
    out = run_dir(spark, "build_user_baskets", out_dir)
    baskets = stage(spark, user_baskets(liked_items(read_reviews(spark, data_dir))), f"{out}/baskets")
    write_text(basket_lines(baskets), f"{out}/baskets_text")
    return baskets


def baskets_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The readers' baskets written as basket-layout text lines; returns the lines."""
    out = run_dir(spark, "baskets_text_export", out_dir)
    write_text(basket_lines(user_baskets(liked_items(read_reviews(spark, data_dir)))), f"{out}/baskets_text")
    return spark.read.text(f"{out}/baskets_text")


def coliked_pair_counts_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """For every ordered pair of titles, how many readers liked both; stored as a table
    and in the pair-count text layout."""
    out = run_dir(spark, "coliked_pair_counts", out_dir)
    pairs = stage(spark, pair_counts_from(liked_items(read_reviews(spark, data_dir))), f"{out}/pair_counts")
    write_text(pair_count_lines(pairs), f"{out}/pair_counts_text", compression="gzip")
    return pairs


def fit_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranked model from all reviews: per title, every co-liked title by descending
    pair count, then by title; stored as a table and in the neighbor-list layout."""
    out = run_dir(spark, "fit_model", out_dir)
    model = stage(spark, rank_coliked(liked_items(read_reviews(spark, data_dir))),
                  f"{out}/model")
    write_text(model_lines(model), f"{out}/model_text", compression="gzip")
    return model


def model_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model trained on all reviews written as neighbor-list text lines; returns the lines."""
    out = run_dir(spark, "model_text_export", out_dir)
    model = rank_coliked(liked_items(read_reviews(spark, data_dir)))
    write_text(model_lines(model), f"{out}/model_text", compression="gzip")
    return spark.read.text(f"{out}/model_text")


def top3_coliked(spark: SparkSession, data_dir: str, item_col: str = "title", k: int = 3) -> DataFrame:
    """The ``k`` items most often liked by the same readers, per item:
    (item, neighbor, pair_count, rank)."""
    return top_coliked(liked_items(read_reviews(spark, data_dir), item_col), k).select("item", "neighbor", "pair_count", F.col("rank").cast("int"))


def top3_coliked_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each title, the three titles most often liked by the same readers."""
    return top3_coliked(spark, data_dir, "title")


def top3_coliked_editions(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each edition (book_id), the three editions most often liked by the same
    readers; editions sharing a title stay apart."""
    return top3_coliked(spark, data_dir, "book_id")
