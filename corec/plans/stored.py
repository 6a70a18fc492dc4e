"""Jobs that continue from files an earlier stage stored in its text layout.

Each stage can be rerun on its own: count pairs from a basket file, rank a pair-count
file, recommend from a model file, score a recommendation file, average a score file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.pairs import coliked_pair_counts
from corec.operators.prepare import interactions, user_baskets
from corec.operators.ranking import ranked_neighbors
from corec.operators.recommend import first_k, recommend, seeds_from
from corec.operators.scoring import expand_weights, list_hit_rate, mean_hits, score_lists
from corec.operators.split import split_by_key
from corec.plans.common import run_dir, stage, stored_model
from corec.sources.layouts import (
    basket_lines, format_basket_line, model_lines, pair_count_lines, parse_basket_lines, parse_basket_lines_for_scoring,
    parse_rec_lines_for_scoring, parse_score_lines, rec_lines, score_lines, stored_pair_counts,
)
from corec.sources.sinks import read_store, write_store_version, write_summary, write_text
from corec.sources.tables import read_lines, read_reviews


def basket_file_memberships(basket_text: DataFrame) -> DataFrame:
    """(basket, item) from basket lines: every kept line is its own basket, even when a
    user has several lines or a line repeats.

    A line's basket id is its position in the scan, taken before any shuffle, so a
    re-run task over the same file split assigns the same ids.
    """
    baskets = parse_basket_lines(basket_text).withColumn("basket", F.monotonically_increasing_id())
    return baskets.select("basket", F.explode("titles").alias("item"))


def pair_counts_from_basket_file(basket_text: DataFrame) -> DataFrame:
    """Pair counts from basket lines: the number of lines holding both titles."""
    return coliked_pair_counts(basket_file_memberships(basket_text))


def count_title_pairs(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Pair counts from a stored basket file, stored in the pair-count text layout."""
    out = run_dir(spark, "count_title_pairs", out_dir)
    pairs = stage(spark, pair_counts_from_basket_file(read_lines(spark, data_dir, "basket_lines")),
                  f"{out}/pair_counts")
    write_text(pair_count_lines(pairs), f"{out}/pair_counts_text")
    return pairs


def rank_title_neighbors(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranked model from a stored pair-count file, stored in the neighbor-list layout."""
    out = run_dir(spark, "rank_title_neighbors", out_dir)
    model = stage(spark, ranked_neighbors(stored_pair_counts(read_lines(spark, data_dir, "pair_lines"))),
                  f"{out}/model")
    write_text(model_lines(model), f"{out}/model_text")
    return model


def model_from_basket_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """A stored basket file straight into the ranked model, pair counting and ranking
    chained in one plan."""
    out = run_dir(spark, "model_from_basket_file", out_dir)
    model = stage(spark, ranked_neighbors(pair_counts_from_basket_file(read_lines(spark, data_dir, "basket_lines"))),
                  f"{out}/model")
    write_text(model_lines(model), f"{out}/model_text")
    return model


def recommend_from_model_file(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """For every positive review, the first ``k`` neighbors of its title in a stored
    model file; written in the recommendation text layout."""
    out = run_dir(spark, "recommend_from_model_file", out_dir)
    reviews = read_reviews(spark, data_dir).select("user_id", "score", "title")
    top = stage(spark, first_k(stored_model(read_lines(spark, data_dir, "model_lines")), k), f"{out}/model_first_{k}")
    recs = stage(spark, recommend(seeds_from(interactions(reviews)), top, k), f"{out}/recommendations")
    write_text(rec_lines(recs), f"{out}/recommendations_text")
    return recs


def score_recommendation_file(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Score stored recommendation lines against stored basket lines of the same reader:
    one row per (list line, basket line) pair with its hits; hits written one per line."""
    out = run_dir(spark, "score_recommendation_file", out_dir)
    lists = parse_rec_lines_for_scoring(read_lines(spark, data_dir, "rec_lines"))
    truth = parse_basket_lines_for_scoring(read_lines(spark, data_dir, "basket_lines"))
    scored = stage(spark, score_lists(lists, truth, ["recs"]), f"{out}/scores")
    write_text(score_lines(expand_weights(scored)), f"{out}/scores_text")
    return expand_weights(scored).select(F.col("user_key").alias("user_id"), "recs", "hits")


def stored_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-list hit counts from the stored score lines; a bad line fails the job."""
    return parse_score_lines(read_lines(spark, data_dir, "score_lines"))


def average_accuracy(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The mean of stored per-list hit counts, written as one bare number. A line that is
    not a whole number fails the job; no lines give no row."""
    out = run_dir(spark, "average_accuracy", out_dir)
    summary = stage(spark, mean_hits(stored_scores(spark, data_dir)), f"{out}/summary")
    write_summary(summary, "mean_hits", f"{out}/mean_hits")
    return summary


def hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of stored lists with at least one hit, with the number of lists."""
    return list_hit_rate(stored_scores(spark, data_dir))


def split_baskets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Hold out whole readers: each basket line goes to train or test by the seeded md5
    of its user id; train and test baskets are written to separate folders."""
    out = run_dir(spark, "split_baskets", out_dir)
    baskets = parse_basket_lines(read_lines(spark, data_dir, "basket_lines")).select(
        "user_id", F.array_sort(F.array_distinct("titles")).alias("items"))
    split = stage(spark, split_by_key(baskets, ["user_id"]), f"{out}/split", partition_by="side")
    write_text(split.select(format_basket_line(F.col("user_id"), F.col("items")).alias("value"), "side"),
               f"{out}/baskets_text", partition_by="side")
    return split.select("user_id", "items", "side")


def merge_pair_counts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Add the pair counts of a new basket file onto a stored pair-count file; pairs
    present on one side only keep their count."""
    out = run_dir(spark, "merge_pair_counts", out_dir)
    old = stored_pair_counts(read_lines(spark, data_dir, "pair_lines"))
    new = pair_counts_from_basket_file(read_lines(spark, data_dir, "basket_lines"))
    merged = (old.unionByName(new).groupBy("item", "neighbor")
              .agg(F.sum("pair_count").cast("bigint").alias("pair_count")))
    merged = stage(spark, merged, f"{out}/pair_counts")
    write_text(pair_count_lines(merged), f"{out}/pair_counts_text")
    return merged


def merge_baskets(stored_lines: DataFrame, reviews: DataFrame, min_items: int = 2) -> DataFrame:
    """Union of each reader's stored titles (over all their lines) and new positive
    titles; readers with fewer than ``min_items`` titles are dropped."""
    stored = parse_basket_lines(stored_lines).select("user_id", F.explode("titles").alias("item"))
    new = interactions(reviews.select("user_id", "score", "title"))
    return user_baskets(stored.unionByName(new), min_items)


def upsert_user_baskets(spark: SparkSession, store: str, reviews: DataFrame) -> DataFrame:
    """Merge new positive reviews into a versioned basket store and write the merged
    baskets as its next version; returns the merged baskets.

    The new version becomes visible only once completely written, so a failed run leaves
    the previous version in force. Merging the same reviews again changes nothing. The
    result comes from a Parquet copy, so it holds what the text layout cannot.
    """
    merged = stage(spark, merge_baskets(read_store(spark, store), reviews), f"{run_dir(spark, 'upsert_user_baskets', None)}/merged")
    write_store_version(spark, basket_lines(merged), store)
    return merged


def upsert_stored_baskets(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Start a basket store from the stored basket file and merge all reviews into it."""
    store = f"{run_dir(spark, 'basket_store', out_dir)}/baskets"
    write_store_version(spark, read_lines(spark, data_dir, "basket_lines"), store)
    return upsert_user_baskets(spark, store, read_reviews(spark, data_dir))
