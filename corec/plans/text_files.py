"""The whole flow from a plain review file, each stage written where the caller wants it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.recommend import first_k, recommend, seeds_from
from corec.plans.common import stage
from corec.plans.csv_lines import review_line_likes, train_model
from corec.session import new_run_dir
from corec.sources.layouts import rec_lines
from corec.sources.sinks import path_exists, write_text
from corec.sources.tables import read_text_lines


def run_stages(spark: SparkSession, reviews_path: str, baskets_path: str, pair_counts_path: str, model_path: str,
               recommendations_path: str, k: int = 3) -> DataFrame:
    """Train on a review CSV, a text file or a folder of them, and recommend for all its
    positive reviews. Returns the number of lines each stage wrote: (stage, lines).

    Each stage is written in its text layout to its own path. If any of these exists, the
    run fails before it starts. Between the stages, rows are kept in a Parquet copy under
    the shared folder, because text cannot tell a tab in a user id from a separator.
    """
    paths = {"baskets": baskets_path, "pair_counts": pair_counts_path, "model": model_path, "recommendations": recommendations_path}
    taken = [path for path in paths.values() if path_exists(spark, path)]
    if taken or len(set(paths.values())) < len(paths):
        raise FileExistsError(f"every stage needs a new path of its own; these exist: {taken}")

    out = new_run_dir(spark, "text_files")
    likes = stage(spark, review_line_likes(read_text_lines(spark, reviews_path)), f"{out}/likes")
    baskets, pairs, model = train_model(spark, likes, out, paths)
    top = stage(spark, first_k(model, k), f"{out}/model_first_{k}")
    recs = stage(spark, recommend(seeds_from(likes), top, k), f"{out}/recommendations")
    write_text(rec_lines(recs), recommendations_path)
    written = zip(paths, (baskets, pairs, model, recs), strict=True)
    return reduce(DataFrame.unionByName, [rows.agg(F.count("*").alias("lines")).select(F.lit(name).alias("stage"), "lines") for name, rows in written])
