"""Run one job from the command line.

    spark-submit --py-files corec.zip corec/__main__.py fit_model /data/books --out /shared/model
    python -m corec top3_coliked_titles /data/books --show 20
    python -m corec run_stages /data/Books_rating.csv --baskets /shared/baskets --pair-counts /shared/pairs \\
        --model /shared/model --recommendations /shared/recommendations
    python -m corec run_stage scores --from /shared/recommendations /shared/baskets --to /shared/scores

A job reads the tables in its input folder; ``run_stages`` reads a review CSV instead, and
writes each stage as text to the path given for it. ``run_stage`` runs one stage alone, from
text files to new text folders. With ``--out`` the result is written
there as Parquet, otherwise the first rows are shown. ``--stages`` names the folder for the
stages that a job stores on its way.
"""

from __future__ import annotations

import argparse
import inspect

from corec.plans import (
    approximate, csv_lines, error_bars, holdout, misspellings, model, next_reads, reading_order, similar_readers, stages, stored, text_files,
    time_holdout, title_graph, titles, triples,
)
from corec.plans.single_stages import SINGLE_STAGES
from corec.session import build_session
from corec.streaming import jobs as streaming
from corec.streaming.trending import stream_trending_titles

JOBS = {
    "top3_coliked_titles": model.top3_coliked_titles,
    "top3_coliked_editions": model.top3_coliked_editions,
    "build_user_baskets": model.build_user_baskets,
    "baskets_text_export": model.baskets_text_export,
    "coliked_pair_counts": model.coliked_pair_counts_job,
    "fit_model": model.fit_model,
    "model_text_export": model.model_text_export,
    "ingest_review_lines": csv_lines.ingest_review_lines,
    "review_validation_report": csv_lines.review_validation_report,
    "user_baskets_from_csv_lines": csv_lines.user_baskets_from_csv_lines,
    "fit_model_from_csv_lines": csv_lines.fit_model_from_csv_lines,
    "recommend_from_csv_lines": csv_lines.recommend_from_csv_lines,
    "split_review_lines": csv_lines.split_review_lines,
    "evaluate_csv_holdout": csv_lines.evaluate_csv_holdout,
    "split_book_reviews": holdout.split_book_reviews,
    "random_split_reviews": holdout.random_split_reviews,
    "holdout_recommendations": holdout.holdout_recommendations,
    "holdout_list_scores": holdout.holdout_list_scores,
    "evaluate_holdout": holdout.evaluate_holdout,
    "evaluate_against_test_baskets": holdout.evaluate_against_test_baskets,
    "evaluate_k_sweep": holdout.evaluate_k_sweep,
    "hits_per_user": holdout.hits_per_user,
    "evaluate_holdout_by_user_split": holdout.evaluate_holdout_by_user_split,
    "coverage_report": holdout.coverage_report,
    "evaluate_time_holdout": time_holdout.evaluate_time_holdout,
    "compare_with_bestsellers": time_holdout.compare_with_bestsellers,
    "next_reads_per_reader": next_reads.next_reads_per_reader,
    "merge_title_spellings": titles.merge_title_spellings,
    "evaluation_error_bars": error_bars.evaluation_error_bars,
    "next_liked_titles": reading_order.next_liked_titles,
    "liked_title_triples": triples.liked_title_triples,
    "readers_with_similar_taste": similar_readers.readers_with_similar_taste,
    "misspelled_titles": misspellings.misspelled_titles,
    "newcomer_picks": title_graph.newcomer_picks,
    "count_title_pairs": stored.count_title_pairs,
    "rank_title_neighbors": stored.rank_title_neighbors,
    "model_from_basket_file": stored.model_from_basket_file,
    "recommend_from_model_file": stored.recommend_from_model_file,
    "score_recommendation_file": stored.score_recommendation_file,
    "average_accuracy": stored.average_accuracy,
    "hit_rate": stored.hit_rate,
    "split_baskets": stored.split_baskets,
    "merge_pair_counts": stored.merge_pair_counts,
    "frequent_title_pairs_approx": approximate.frequent_title_pairs_approx,
    "upsert_user_baskets": stored.upsert_stored_baskets,
    "scan_reviews": stages.scan_reviews_job,
    "item_pairs": stages.item_pairs_job,
    "stream_ingest_review_lines": streaming.stream_ingest_review_lines,
    "stream_split_review_lines": streaming.stream_split_review_lines,
    "stream_user_baskets": streaming.stream_user_baskets,
    "stream_pair_counts": streaming.stream_pair_counts,
    "stream_recommendations": streaming.stream_recommendations,
    "stream_mean_hits": streaming.stream_mean_hits,
    "stream_trending_titles": stream_trending_titles,
}


#: The paths that each single stage takes, by name.
STAGE_ARGUMENTS = {name: [p.name for p in inspect.signature(fn).parameters.values() if p.name not in ("spark", "k")] for name, fn in SINGLE_STAGES.items()}
STAGE_PATHS = ("baskets", "pair_counts", "model", "recommendations")


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m corec", description="Run one corec job.")
    parser.add_argument("job", choices=sorted([*JOBS, "run_stages", "run_stage"]))
    parser.add_argument("input", help="folder holding the input tables; for run_stages, a review CSV or a folder of them; for run_stage, a stage: "
                                      + ", ".join(SINGLE_STAGES))
    parser.add_argument("--from", dest="sources", nargs="+", default=[], help="run_stage: the text files or folders that the stage reads")
    parser.add_argument("--to", dest="targets", nargs="+", default=[], help="run_stage: the new text folders that it writes")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--stages", help="keep the stages that the job stores in this folder")
    parser.add_argument("--show", type=int, default=20, help="rows to show when --out is not given")
    for name in STAGE_PATHS:
        parser.add_argument(f"--{name.replace('_', '-')}", help=f"run_stages: new text folder for the {name.replace('_', ' ')}")
    args = parser.parse_args(argv)
    paths = [getattr(args, name) for name in STAGE_PATHS]
    if args.job == "run_stages" and not all(paths):
        parser.error("run_stages needs a path for each stage")
    if args.stages and (args.job not in JOBS or "out_dir" not in inspect.signature(JOBS[args.job]).parameters):
        parser.error(f"{args.job} has no folder of stages")
    if args.job == "run_stage":
        paths = [*args.sources, *args.targets]
        if args.input not in SINGLE_STAGES or len(paths) != len(STAGE_ARGUMENTS[args.input]):
            parser.error(f"run_stage needs a stage and its paths: {STAGE_ARGUMENTS}")
        print(SINGLE_STAGES[args.input](build_session(), *paths), "lines written")
        return
    spark = build_session()
    if args.job == "run_stages":
        result = text_files.run_stages(spark, args.input, *paths)
    else:
        result = JOBS[args.job](spark, args.input, **({"out_dir": args.stages} if args.stages else {}))
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.show, truncate=80)


if __name__ == "__main__":
    main()
