"""Single-stage jobs: each operator of the flow run on its own over the stored tables.

They are the building blocks the end-to-end jobs chain, exposed one by one so a stage
can be inspected, tested or rerun alone. Sinks are checked by writing and reading back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.pairs import item_pairs
from corec.operators.prepare import drop_anonymous, interactions, min_basket_size, positive_reviews, user_baskets
from corec.operators.ranking import neighbor_lists
from corec.operators.recommend import recommend, seeds_from
from corec.operators.scoring import expand_weights, join_truth, mean_hits, normalize_titles, score_lists, summarize, trimmed_user
from corec.operators.split import split_by_key
from corec.plans.common import run_dir
from corec.plans.holdout import lazy_holdout, split_book_reviews, truth_from
from corec.plans.model import liked_items, pair_counts_from, rank_coliked, top_coliked
from corec.sources.layouts import (
    basket_lines, model_lines, pair_count_lines, parse_basket_lines, parse_model_lines, parse_pair_lines,
    parse_rec_lines, parse_score_lines, rec_lines, score_lines,
)
from corec.sources.reviews import drop_malformed, scan_reviews
from corec.sources.sinks import write_summary, write_text
from corec.sources.tables import REVIEW_COLUMNS, read_lines, read_reviews


# ---- scans and filters ---------------------------------------------------------------

def scan_lines_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw review line, unchanged."""
    return read_lines(spark, data_dir, "review_lines")


def scan_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every review line split into its ten fields, with its field count and whether its
    quotes balance."""
    return scan_reviews(read_lines(spark, data_dir, "review_lines"))


def drop_malformed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review lines with at least ten fields and balanced quotes, as review rows."""
    return drop_malformed(scan_reviews(read_lines(spark, data_dir, "review_lines")))


def drop_anonymous_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews by a named reader (non-empty user id)."""
    return drop_anonymous(read_reviews(spark, data_dir))


def positive_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews scored exactly '4.0' or '5.0'."""
    return positive_reviews(read_reviews(spark, data_dir))


def interactions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, item) of every positive review by a named reader, repeats kept."""
    return interactions(read_reviews(spark, data_dir).select("user_id", "score", "title"))


def user_baskets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every named reader's distinct liked titles, including readers with one title."""
    return user_baskets(liked_items(read_reviews(spark, data_dir)), min_items=1)


def min_basket_size_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Baskets of at least two distinct titles."""
    return min_basket_size(user_baskets(liked_items(read_reviews(spark, data_dir)), min_items=1), 2)


# ---- pairs, weights and rankings ------------------------------------------------------

def item_pairs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(user_id, item, neighbor): every ordered pair of distinct titles within a reader's
    basket."""
    likes = liked_items(read_reviews(spark, data_dir)).select(F.col("user_id").alias("basket"), "item")
    return item_pairs(likes).select(F.col("basket").alias("user_id"), "item", "neighbor")


def pair_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """(item, neighbor, pair_count) over all readers. Rows of a title stand together within a
    task, which makes them much smaller in a columnar file."""
    return pair_counts_from(liked_items(read_reviews(spark, data_dir))).sortWithinPartitions(F.xxhash64("item"))


def neighbor_weights_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each title's neighbors with their pair counts: (item, neighbor, weight).

    The rows come straight from the pair counts; ``operators.ranking.neighbor_weights``
    gathers them into one map for each title where a caller wants that."""
    return pair_counts_job(spark, data_dir).withColumnRenamed("pair_count", "weight")


def ranked_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per title, all neighbors best first, without their counts."""
    model = rank_coliked(liked_items(read_reviews(spark, data_dir)))
    return model.select("item", "neighbors")


def top_k_neighbors_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first three neighbors of every title with counts and ranks."""
    return top_coliked(liked_items(read_reviews(spark, data_dir)), 3).select(
        "item", "neighbor", "pair_count", F.col("rank").cast("bigint"))


def recommend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lists of up to three titles for every positive review, from the model fitted on
    all reviews."""
    likes = liked_items(read_reviews(spark, data_dir))
    model = neighbor_lists(top_coliked(likes, 3)).withColumnRenamed("recs", "neighbors")
    return recommend(seeds_from(likes), model, 3)


# ---- splits --------------------------------------------------------------------------

def split_reviews_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review rows with their hash side, in one pass: (the ten columns, side)."""
    return split_by_key(read_reviews(spark, data_dir), REVIEW_COLUMNS)


def write_splits_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the two sides of the hash split to their own folders, in one pass, and read
    them back."""
    return split_book_reviews(spark, data_dir, run_dir(spark, "write_splits", out_dir))


# ---- text round trips ----------------------------------------------------------------

def baskets_text_io(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Baskets written as basket lines and read back: (user_id, items)."""
    out = run_dir(spark, "baskets_text_io", out_dir)
    write_text(basket_lines(user_baskets(liked_items(read_reviews(spark, data_dir)))), f"{out}/baskets")
    return parse_basket_lines(spark.read.text(f"{out}/baskets")).withColumnRenamed("titles", "items")


def pair_counts_text_io(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair counts written as pair-count lines and read back."""
    out = run_dir(spark, "pair_counts_text_io", out_dir)
    write_text(pair_count_lines(pair_counts_from(liked_items(read_reviews(spark, data_dir)))), f"{out}/pairs", compression="gzip")
    return parse_pair_lines(spark.read.text(f"{out}/pairs"))


def neighbor_lists_text_io(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The model written as neighbor-list lines and read back: (item, neighbors)."""
    out = run_dir(spark, "neighbor_lists_text_io", out_dir)
    model = rank_coliked(liked_items(read_reviews(spark, data_dir)))
    write_text(model_lines(model), f"{out}/model", compression="gzip")
    return parse_model_lines(spark.read.text(f"{out}/model"))


def recommendations_text_io(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Holdout lists written as recommendation lines and read back: (user_id, recs)."""
    out = run_dir(spark, "recommendations_text_io", out_dir)
    write_text(rec_lines(lazy_holdout(read_reviews(spark, data_dir)).lists), f"{out}/recs_io")
    return parse_rec_lines(spark.read.text(f"{out}/recs_io"))


def scores_text_io(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Stored hit counts written as score lines and read back: (hits)."""
    out = run_dir(spark, "scores_text_io", out_dir)
    write_text(score_lines(parse_score_lines(read_lines(spark, data_dir, "score_lines"))), f"{out}/scores")
    return parse_score_lines(spark.read.text(f"{out}/scores"))


def write_summary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mean of stored hit counts written as one bare number and read back: (value)."""
    out = run_dir(spark, "write_summary", out_dir)
    write_summary(mean_hits(parse_score_lines(read_lines(spark, data_dir, "score_lines"))), "mean_hits",
                  f"{out}/mean_hits")
    return spark.read.text(f"{out}/mean_hits")


# ---- scoring steps -------------------------------------------------------------------

def join_truth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout lists next to their reader's train basket: (user_id, seed_item, recs, items)."""
    run = lazy_holdout(read_reviews(spark, data_dir))
    return join_truth(run.lists, user_baskets(run.train_likes))


def normalize_titles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The joined lists and baskets with all whitespace removed from every title. Each basket
    is normalized once, before it meets its reader's lists."""
    run = lazy_holdout(read_reviews(spark, data_dir))
    return join_truth(normalize_titles(run.lists, ["recs"]), normalize_titles(user_baskets(run.train_likes), ["items"]))


def _holdout_hits(spark: SparkSession, data_dir: str, min_items: int, extra_hit_max_size: int | None) -> DataFrame:
    """Weighted hits of the holdout lists, matched title by title with their readers' train baskets."""
    run = lazy_holdout(read_reviews(spark, data_dir))
    lists = run.lists.withColumn("user_key", trimmed_user())
    return score_lists(lists, truth_from(user_baskets(run.train_likes, min_items)), ["user_id", "seed_item", "recs"], extra_hit_max_size)


def _per_list(scored: DataFrame) -> DataFrame:
    return normalize_titles(expand_weights(scored), ["recs"]).select("user_id", "seed_item", "recs", "hits")


def count_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per list, the multiset overlap of its normalized titles and its reader's basket:
    (user_id, seed_item, recs, hits)."""
    return _per_list(_holdout_hits(spark, data_dir, 2, None))


def singleton_credit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hits with one extra for baskets of at most one title, against train baskets that
    keep one-title readers: (user_id, seed_item, recs, hits)."""
    return _per_list(_holdout_hits(spark, data_dir, 1, 1))


def mean_hits_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mean hits per holdout list, from weighted scores."""
    return summarize(_holdout_hits(spark, data_dir, 2, 1)).select("mean_hits")
