"""Each stage by itself, from text files to text files at paths of the caller's choice.

A stage reads only the files given to it, so any of them can be rerun, replaced or fed with
files from elsewhere. Every input is a text file or a folder of them. Every output is a new
text folder; a stage fails before it starts if one of its outputs exists. Each function
returns the number of lines it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corec.operators.prepare import user_baskets
from corec.operators.ranking import ranked_neighbors
from corec.operators.recommend import first_k, recommend, seeds_from
from corec.operators.scoring import expand_weights, mean_hits, score_lists
from corec.operators.split import split_reviews
from corec.plans.common import stored_model
from corec.plans.csv_lines import review_line_likes
from corec.plans.stored import pair_counts_from_basket_file
from corec.sources.layouts import (
    basket_lines, model_lines, pair_count_lines, parse_basket_lines_for_scoring, parse_rec_lines_for_scoring, parse_score_lines,
    rec_lines, score_lines, stored_pair_counts,
)
from corec.sources.sinks import path_exists, write_summary, write_text
from corec.sources.tables import read_text_lines


def _free(spark: SparkSession, *outputs: str) -> None:
    taken = [path for path in outputs if path_exists(spark, path)]
    if taken or len(set(outputs)) < len(outputs):
        raise FileExistsError(f"every output needs a new path of its own; these exist: {taken}")


def _write(spark: SparkSession, lines: DataFrame, output: str) -> int:
    write_text(lines, output)
    return read_text_lines(spark, output).count()


def split(spark: SparkSession, reviews: str, train: str, test: str) -> int:
    """Review lines into about 70 % train and 30 % test lines, by a hash of the line."""
    _free(spark, train, test)
    sides = split_reviews(read_text_lines(spark, reviews), ["value"])
    return sum(_write(spark, lines, output) for lines, output in zip(sides, (train, test), strict=True))


def baskets(spark: SparkSession, reviews: str, output: str) -> int:
    """Review lines into one basket line for each reader who liked two titles or more."""
    _free(spark, output)
    return _write(spark, basket_lines(user_baskets(review_line_likes(read_text_lines(spark, reviews)))), output)


def pair_counts(spark: SparkSession, basket_file: str, output: str) -> int:
    """Basket lines into the number of baskets that hold each ordered pair of titles."""
    _free(spark, output)
    return _write(spark, pair_count_lines(pair_counts_from_basket_file(read_text_lines(spark, basket_file))), output)


def model(spark: SparkSession, pair_file: str, output: str) -> int:
    """Pair-count lines into each title's neighbors, best first."""
    _free(spark, output)
    return _write(spark, model_lines(ranked_neighbors(stored_pair_counts(read_text_lines(spark, pair_file)))), output)


def recommendations(spark: SparkSession, reviews: str, model_file: str, output: str, k: int = 3) -> int:
    """A list of up to ``k`` titles for each positive review line, from model lines."""
    _free(spark, output)
    top = first_k(stored_model(read_text_lines(spark, model_file)), k)
    return _write(spark, rec_lines(recommend(seeds_from(review_line_likes(read_text_lines(spark, reviews))), top, k)), output)


def scores(spark: SparkSession, recommendation_file: str, basket_file: str, output: str) -> int:
    """The hits of each recommendation line in its reader's basket lines."""
    _free(spark, output)
    lists = parse_rec_lines_for_scoring(read_text_lines(spark, recommendation_file))
    truth = parse_basket_lines_for_scoring(read_text_lines(spark, basket_file))
    return _write(spark, score_lines(expand_weights(score_lists(lists, truth, ["recs"]))), output)


def average(spark: SparkSession, score_file: str, output: str) -> int:
    """Score lines into their mean, one bare number."""
    _free(spark, output)
    write_summary(mean_hits(parse_score_lines(read_text_lines(spark, score_file))), "mean_hits", output)
    return read_text_lines(spark, output).count()


#: Each takes its input paths, then its output paths.
SINGLE_STAGES = {"split": split, "baskets": baskets, "pair_counts": pair_counts, "model": model,
                 "recommendations": recommendations, "scores": scores, "average": average}
