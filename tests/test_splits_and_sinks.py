"""Random split bounds and reproducibility; sinks read back what they wrote."""

from __future__ import annotations

import math

from corec.operators.split import split_random
from corec.plans import holdout, stages, stored
from corec.plans.model import coliked_pair_counts_job, fit_model, model_text_export
from corec.sources.tables import REVIEW_COLUMNS, read_reviews
from tests.helpers import review, write_reviews


def test_random_split_share_and_reproducibility(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    df = holdout.random_split_reviews(spark, folder, str(tmp_path / "a"))
    n = df.count()
    train = df.filter("side = 'train'").count()
    assert abs(train / n - 0.7) <= 4 * math.sqrt(0.21 / n)
    reviews = read_reviews(spark, folder).repartition(5)
    first = sorted(map(repr, split_random(reviews).collect()))
    again = sorted(map(repr, split_random(reviews).collect()))
    assert first == again
    original = sorted(map(repr, read_reviews(spark, folder).collect()))
    assert sorted(map(repr, df.select(*REVIEW_COLUMNS).collect())) == original


def test_write_summary_reads_back_the_mean(spark, data_root, tmp_path):
    folder = f"{data_root}/odd"
    written = [r["value"] for r in stages.write_summary_job(spark, folder, str(tmp_path / "s")).collect()]
    mean = stored.average_accuracy(spark, folder, str(tmp_path / "m")).first()["mean_hits"]
    assert len(written) == 1 and float(written[0]) == mean


def test_large_text_outputs_are_compressed(spark, tmp_path):
    write_reviews(str(tmp_path), [review("b1", "Dune", "u1", "5.0"), review("b2", "Emma", "u1", "4.0")])
    for job, folder, lines in ((coliked_pair_counts_job, "pair_counts_text", {"Dune, Emma,\t1", "Emma, Dune,\t1"}),
                               (fit_model, "model_text", {"Dune\t,  Emma, ", "Emma\t,  Dune, "}),
                               (model_text_export, "model_text", {"Dune\t,  Emma, ", "Emma\t,  Dune, "})):
        out = tmp_path / job.__name__
        job(spark, str(tmp_path), str(out))
        files = list((out / folder).glob("part-*"))
        assert files and all(file.suffix == ".gz" for file in files)
        assert {r["value"] for r in spark.read.text(str(out / folder)).collect()} == lines
