"""Holdout evaluation on the reviews table.

Reviews are split 70/30 by the seeded md5 of the whole row. The train side gives the
baskets and the ranked model; each positive test review (a seed) gets the first k
neighbors of its title; lists are scored against the reader's train basket by default.
Scoring against train baskets measures agreement with the data the model was fitted
on; ``evaluate_against_test_baskets`` scores against held-out test baskets instead.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.prepare import interactions, user_baskets
from corec.operators.ranking import neighbor_lists
from corec.operators.recommend import first_k, recommend, seeds_from
from corec.operators.scoring import expand_weights, per_user, score_lists, summarize, trimmed_user
from corec.operators.split import split_by_key, split_random
from corec.plans.common import run_dir, stage
from corec.plans.model import pair_counts_from, rank_coliked, top_coliked
from corec.session import new_run_dir
from corec.sources.layouts import basket_lines, model_lines, rec_lines, score_lines
from corec.sources.sinks import write_summary, write_text
from corec.sources.tables import REVIEW_COLUMNS, read_reviews

LIST_COLUMNS = ["user_id", "seed_item", "recs"]


@dataclass
class Holdout:
    """The stored stages of one holdout run."""
    out: str
    train: DataFrame
    test: DataFrame
    train_baskets: DataFrame
    model: DataFrame


def split_book_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every review row with its side, by the seeded md5 of the ten fields joined by ','
    (null as ''); train and test are stored as the two partitions of one table."""
    out = run_dir(spark, "split_book_reviews", out_dir)
    return stage(spark, split_by_key(read_reviews(spark, data_dir), REVIEW_COLUMNS), f"{out}/split",
                 partition_by="side").select(*REVIEW_COLUMNS, "side")


def random_split_reviews(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every review row with a side drawn at random (train with probability 0.7, seed
    42); reproducible for the same input partitioning. Both sides are stored."""
    out = run_dir(spark, "random_split_reviews", out_dir)
    return stage(spark, split_random(read_reviews(spark, data_dir)), f"{out}/split",
                 partition_by="side").select(*REVIEW_COLUMNS, "side")


def train_holdout(spark: SparkSession, reviews: DataFrame, out: str) -> Holdout:
    """Split the reviews, then store the train baskets and the model fitted on train."""
    split = stage(spark, split_by_key(reviews, REVIEW_COLUMNS), f"{out}/split", partition_by="side")
    train = split.filter(F.col("side") == "train")
    test = split.filter(F.col("side") == "test")
    train_likes = interactions(train.select("user_id", "score", "title"))
    baskets = stage(spark, user_baskets(train_likes), f"{out}/train_baskets")
    write_text(basket_lines(baskets), f"{out}/train_baskets_text")
    model = stage(spark, rank_coliked(train_likes), f"{out}/model")
    write_text(model_lines(model), f"{out}/model_text", compression="gzip")
    return Holdout(out, train, test, baskets, model)


def holdout_lists(spark: SparkSession, run: Holdout, k: int = 3) -> DataFrame:
    """Lists of up to ``k`` recommendations for every positive test review, stored."""
    seeds = seeds_from(interactions(run.test.select("user_id", "score", "title")))
    top = stage(spark, first_k(run.model, k), f"{run.out}/model_first_{k}")
    recs = stage(spark, recommend(seeds, top, k), f"{run.out}/recommendations_k{k}")
    write_text(rec_lines(recs), f"{run.out}/recommendations_k{k}_text")
    return recs


def truth_from(baskets: DataFrame) -> DataFrame:
    """Baskets as scoring truth: (user_key, titles), the user trimmed."""
    return baskets.select(trimmed_user().alias("user_key"), F.col("items").alias("titles"))


def holdout_recommendations(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Up to three recommended titles for every positive test review, from the model
    trained on the train split: (user_id, seed_item, recs)."""
    out = run_dir(spark, "holdout_recommendations", out_dir)
    recs = stage(spark, lazy_holdout(read_reviews(spark, data_dir)).lists, f"{out}/recommendations")
    write_text(rec_lines(recs), f"{out}/recommendations_text")
    return recs


def holdout_list_scores(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per holdout list, how many recommended titles the reader liked in the train split
    (whitespace-free, case-kept multiset overlap, plus one for a basket of at most one
    title): (user_id, seed_item, recs, hits)."""
    out = run_dir(spark, "holdout_list_scores", out_dir)
    scored = stage(spark, lazy_scores(lazy_holdout(read_reviews(spark, data_dir))), f"{out}/scores")
    write_text(score_lines(expand_weights(scored)), f"{out}/scores_text")
    return expand_weights(scored).select(*LIST_COLUMNS, "hits")


def evaluate_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The holdout evaluation end to end: (n_lists, mean_hits, hit_rate) over scored
    lists; the mean is also written as a bare number."""
    run = train_holdout(spark, read_reviews(spark, data_dir), run_dir(spark, "evaluate_holdout", out_dir))
    recs = holdout_lists(spark, run)
    scored = stage(spark, score_lists(recs.withColumn("user_key", trimmed_user()), truth_from(run.train_baskets),
                                      LIST_COLUMNS), f"{run.out}/scores")
    write_text(score_lines(expand_weights(scored)), f"{run.out}/scores_text")
    summary = stage(spark, summarize(scored), f"{run.out}/summary")
    write_summary(summary, "mean_hits", f"{run.out}/mean_hits")
    return summary


def hits_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per reader of the holdout evaluation: lists received, total hits, and whether any
    list hit. One lazy plan; nothing is stored."""
    return per_user(lazy_scores(lazy_holdout(read_reviews(spark, data_dir))))


def evaluate_against_test_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout lists scored against each reader's test basket (distinct positive test
    titles, at least two) instead of the train basket; no extra hit. One lazy plan."""
    return summarize(lazy_scores(lazy_holdout(read_reviews(spark, data_dir)), truth="test"))


def evaluate_k_sweep(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """The holdout evaluation for every list length in ``ks``: (k, n_lists, mean_hits,
    hit_rate). Lists are made once at the largest length and scored per prefix, in one
    lazy plan."""
    run = lazy_holdout(read_reviews(spark, data_dir), max(ks))
    return summarize(lazy_scores(run, ks=list(ks)), ["k"]).select("k", "n_lists", "mean_hits", "hit_rate")


@dataclass
class LazyHoldout:
    """One holdout run as lazy plans, nothing stored: likes of each side, each title's
    first k neighbors and the lists."""
    train_likes: DataFrame
    test_likes: DataFrame
    model: DataFrame
    lists: DataFrame


def lazy_holdout(reviews: DataFrame, k: int = 3, weights: tuple[float, float] = (0.7, 0.3),
                 seed: int = 42) -> LazyHoldout:
    """Split reviews by the hash of the whole row, fit on train and recommend for test."""
    return holdout_of(split_by_key(reviews, REVIEW_COLUMNS, weights, seed), k)


def holdout_of(split: DataFrame, k: int = 3) -> LazyHoldout:
    """Fit on the train side and recommend for positive test reviews, storing nothing but
    the likes. ``split`` has user_id, score, title and ``side``.

    Every row is split once; only positive (user_id, item, side) rows are kept, stored in a
    folder for each side, so that each branch reads its own side of that small table.
    """
    likes = interactions(split.select("user_id", "score", "title", "side"), keep=("side",))
    spark = split.sparkSession
    likes = stage(spark, likes, f"{new_run_dir(spark, 'holdout')}/likes", partition_by="side")
    train_likes = likes.filter(F.col("side") == "train").drop("side")
    test_likes = likes.filter(F.col("side") == "test").drop("side")
    # Only k neighbors per title are needed: the top-k window keeps k rows per title
    # before its shuffle, so no popular title's full neighbor list is ever built.
    model = neighbor_lists(top_coliked(train_likes, k)).withColumnRenamed("recs", "neighbors")
    lists = recommend(seeds_from(test_likes), model, k)
    return LazyHoldout(train_likes, test_likes, model, lists)


def lazy_scores(run: LazyHoldout, truth: str = "train", ks: list[int] | None = None) -> DataFrame:
    """Weighted per-list scores of a lazy run against train baskets (with the one-title
    credit) or test baskets (without it)."""
    likes = run.train_likes if truth == "train" else run.test_likes
    extra = 1 if truth == "train" else None
    return score_lists(run.lists.withColumn("user_key", trimmed_user()), truth_from(user_baskets(likes)),
                       LIST_COLUMNS, extra_hit_max_size=extra, ks=ks)


def evaluate(reviews: DataFrame, k: int = 3, weights: tuple[float, float] = (0.7, 0.3), seed: int = 42) -> DataFrame:
    """The holdout evaluation of a reviews DataFrame as one lazy plan, storing nothing:
    (n_lists, mean_hits, hit_rate), with train baskets as truth."""
    return summarize(lazy_scores(lazy_holdout(reviews, k, weights, seed)))


def evaluate_holdout_by_user_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """The evaluation for readers the model has never seen: (n_lists, mean_hits, hit_rate).

    A seeded hash of the user id puts whole readers on one side. The model comes from the
    train readers; each test reader's lists are scored against their own basket.
    """
    run = holdout_of(split_by_key(read_reviews(spark, data_dir).select("user_id", "score", "title"), ["user_id"]))
    truth = user_baskets(run.test_likes).select(F.col("user_id").alias("user_key"), F.col("items").alias("titles"))
    return summarize(score_lists(run.lists.withColumn("user_key", F.col("user_id")), truth, LIST_COLUMNS, extra_hit_max_size=None))


def coverage_report(spark: SparkSession, data_dir: str, ks: tuple[int, ...] = tuple(range(1, 11))) -> DataFrame:
    """For each list length, the share of catalog titles and of test seeds whose list the
    model can fill: (k, n_titles, title_share, n_seeds, seed_share).

    The catalog is every distinct title of the reviews. A share of nothing is null.
    """
    reviews = read_reviews(spark, data_dir)
    run = lazy_holdout(reviews)
    titles = reviews.select(F.coalesce("title", F.lit("")).alias("item")).distinct()
    neighbors = pair_counts_from(run.train_likes).groupBy("item").agg(F.count("*").alias("n_neighbors"))
    seeds = run.test_likes.groupBy("item").agg(F.count("*").alias("n_seeds"))
    covered = titles.join(neighbors, "item", "left").join(seeds, "item", "left")
    filled = {k: F.col("n_neighbors") >= k for k in ks}
    totals = covered.agg(
        F.count("*").alias("n_titles"), F.coalesce(F.sum("n_seeds"), F.lit(0)).alias("n_seeds"),
        *[F.count(F.when(full, 1)).alias(f"titles_{k}") for k, full in filled.items()],
        *[F.coalesce(F.sum(F.when(full, F.col("n_seeds"))), F.lit(0)).alias(f"seeds_{k}") for k, full in filled.items()])
    return totals.select(F.inline(F.array(*[F.struct(
        F.lit(k).alias("k"), F.col("n_titles"), F.try_divide(f"titles_{k}", "n_titles").alias("title_share"),
        F.col("n_seeds"), F.try_divide(f"seeds_{k}", "n_seeds").alias("seed_share")) for k in ks])))
