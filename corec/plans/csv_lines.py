"""Jobs that start from raw review CSV lines (``review_lines``), as delivered.

A line is parsed once, by one projection, into its outcome and ten fields; accepted
positive lines then feed the same basket, pair and ranking operators as the reviews
table does.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.pairs import coliked_pair_counts
from corec.operators.prepare import interactions, user_baskets
from corec.operators.ranking import ranked_neighbors
from corec.operators.recommend import first_k, recommend, seeds_from
from corec.operators.scoring import expand_weights, score_lists, summarize, trimmed_user
from corec.operators.split import split_by_key
from corec.plans.common import run_dir, stage, stored_model
from corec.sources.layouts import basket_lines, model_lines, pair_count_lines, rec_lines, score_lines
from corec.sources.reviews import OUTCOMES, accepted_reviews, line_outcome, parse_review_lines
from corec.sources.sinks import write_summary, write_text
from corec.sources.tables import REVIEW_COLUMNS, read_lines


def review_line_likes(lines: DataFrame) -> DataFrame:
    """(user_id, item) of accepted lines with a non-empty user and a score of exactly
    '4.0' or '5.0'; an empty title is ''."""
    return interactions(accepted_reviews(parse_review_lines(lines)))


def ingest_review_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parse review lines into the ten fields and store them in one pass: accepted reviews
    under ``status=accepted``, and rejected lines with their reason, as a quarantine,
    under ``status=rejected``. Returns the accepted rows."""
    out = run_dir(spark, "ingest_review_lines", out_dir)
    parsed = parse_review_lines(read_lines(spark, data_dir, "review_lines"))
    accepted = F.col("reject_reason").isNull()
    ingested = stage(spark, parsed.select(F.when(~accepted, F.col("value")).alias("value"), "reject_reason", *REVIEW_COLUMNS,
                                          F.when(accepted, "accepted").otherwise("rejected").alias("status")),
                     f"{out}/ingested", partition_by="status")
    return ingested.filter(F.col("status") == "accepted").select(*REVIEW_COLUMNS)


def review_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines have each outcome: the four reject reasons, then 'anonymous',
    'not_positive' and 'positive'. All seven outcomes are always listed.

    One pass: a global aggregate of seven conditional counts, combined map-side, turned
    into seven rows.
    """
    parsed = parse_review_lines(read_lines(spark, data_dir, "review_lines"))
    outcome = line_outcome(parsed)
    counts = parsed.agg(*[F.count(F.when(outcome == name, 1)).alias(name) for name in OUTCOMES])
    rows = F.array(*[F.struct(F.lit(name).alias("outcome"), F.col(name).cast("bigint").alias("lines"))
                     for name in OUTCOMES])
    return counts.select(F.inline(rows))


def user_baskets_from_csv_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Per reader, the distinct liked titles of valid positive lines (at least two);
    written in the basket text layout."""
    out = run_dir(spark, "user_baskets_from_csv_lines", out_dir)
    baskets = stage(spark, user_baskets(review_line_likes(read_lines(spark, data_dir, "review_lines"))),
                    f"{out}/baskets")
    write_text(basket_lines(baskets), f"{out}/baskets_text")
    return baskets


def train_model(spark: SparkSession, likes: DataFrame, out: str, texts: dict[str, str] | None = None) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Baskets, pair counts and ranked model from (user_id, item) likes, each stored as a
    table under ``out`` and in its text layout.

    ``texts`` names the text folders of 'baskets', 'pair_counts' and 'model'; by default
    they lie under ``out`` too.
    """
    texts = texts or {name: f"{out}/{name}_text" for name in ("baskets", "pair_counts", "model")}
    baskets = stage(spark, user_baskets(likes), f"{out}/baskets")
    write_text(basket_lines(baskets), texts["baskets"])
    pairs = stage(spark, coliked_pair_counts(likes.select(F.col("user_id").alias("basket"), "item")), f"{out}/pair_counts")
    write_text(pair_count_lines(pairs), texts["pair_counts"])
    model = stage(spark, ranked_neighbors(pairs), f"{out}/model")
    write_text(model_lines(model), texts["model"])
    return baskets, pairs, model


def train_model_from_lines(spark: SparkSession, lines: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """(baskets, model) from review lines, with all stages stored under ``out``."""
    baskets, _, model = train_model(spark, stage(spark, review_line_likes(lines).distinct(), f"{out}/likes"), out)
    return baskets, model


def fit_model_from_csv_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The ranked co-liked-titles model straight from review lines: (item, neighbors, counts)."""
    out = run_dir(spark, "fit_model_from_csv_lines", out_dir)
    _, model = train_model_from_lines(spark, read_lines(spark, data_dir, "review_lines"), out)
    return model


def recommend_from_csv_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """For every valid positive review line, the first ``k`` neighbors of its title in a
    stored model; written in the recommendation text layout."""
    out = run_dir(spark, "recommend_from_csv_lines", out_dir)
    seeds = seeds_from(review_line_likes(read_lines(spark, data_dir, "review_lines")))
    top = stage(spark, first_k(stored_model(read_lines(spark, data_dir, "model_lines")), k), f"{out}/model_first_{k}")
    recs = stage(spark, recommend(seeds, top, k), f"{out}/recommendations")
    write_text(rec_lines(recs), f"{out}/recommendations_text")
    return recs


def split_lines(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Store lines with their side as a table partitioned by side, and write each side
    unchanged to a ``side=train`` or ``side=test`` text folder, never over old ones.

    The table is the lossless copy later stages read; a text folder cannot keep a
    carriage return inside a line.
    """
    split = stage(spark, split_by_key(lines, ["value"]), f"{out}/split", partition_by="side")
    write_text(split, f"{out}/lines", partition_by="side")
    return split


def split_review_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every review line with its side, train when the seeded md5 bucket of the line is
    below 70; identical lines always share a side."""
    out = run_dir(spark, "split_review_lines", out_dir)
    return split_lines(spark, read_lines(spark, data_dir, "review_lines"), out).select("value", "side")


def evaluate_csv_holdout(spark: SparkSession, data_dir: str, out_dir: str | None = None, k: int = 3) -> DataFrame:
    """The whole flow on a raw review file: split lines 70/30, train on train lines,
    recommend for positive test lines, score against train baskets, average.

    Every stage is stored in its text layout, as the stages hand their files on. Truth
    is the train baskets, the data the model was fitted on, so the figure measures
    agreement with the training data rather than predictive accuracy.
    """
    out = run_dir(spark, "evaluate_csv_holdout", out_dir)
    stored = split_lines(spark, read_lines(spark, data_dir, "review_lines"), out)
    train = stored.filter(F.col("side") == "train").select("value")
    test = stored.filter(F.col("side") == "test").select("value")

    baskets, model = train_model_from_lines(spark, train, out)
    top = stage(spark, first_k(model, k), f"{out}/model_first_{k}")
    recs = stage(spark, recommend(seeds_from(review_line_likes(test)), top, k), f"{out}/recommendations")
    write_text(rec_lines(recs), f"{out}/recommendations_text")

    scored = stage(spark, score_lists(
        recs.withColumn("user_key", trimmed_user()),
        baskets.select(trimmed_user().alias("user_key"), F.col("items").alias("titles")),
        ["user_id", "seed_item", "recs"]), f"{out}/scores")
    write_text(score_lines(expand_weights(scored)), f"{out}/scores_text")
    summary = stage(spark, summarize(scored), f"{out}/summary")
    write_summary(summary, "mean_hits", f"{out}/mean_hits")
    return summary
