"""Decided behavior on awkward input: quoting, whitespace, case, repeats and bad lines."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from corec.operators.scoring import score_lists, summarize
from corec.operators.split import split_by_key
from corec.plans import csv_lines, holdout, stored
from corec.plans.common import stored_model
from corec.sources.layouts import parse_pair_lines
from corec.sources.layouts import parse_basket_lines, parse_score_lines, stored_pair_counts
from corec.sources.reviews import parse_review_lines
from corec.sources.tables import REVIEW_COLUMNS
from tests.helpers import review, write_lines, write_reviews


def hits_of(spark, recs, items, extra=1):
    lists = spark.createDataFrame([("u", recs)], "user_key string, recs array<string>")
    truth = spark.createDataFrame([("u", items)], "user_key string, titles array<string>")
    return score_lists(lists, truth, ["recs"], extra_hit_max_size=extra).first()["hits"]


def test_whitespace_case_and_collisions(spark):
    assert hits_of(spark, ["The Hobbit"], ["TheHobbit", "Emma"]) == 1
    assert hits_of(spark, ["dune"], ["Dune", "Emma"]) == 0
    assert hits_of(spark, ["A B", "AB", "C"], ["A B", "AB", "D"]) == 2
    assert hits_of(spark, ["X", "X"], ["X", "Y"]) == 1


def test_one_title_truth_gets_an_extra_hit(spark):
    assert hits_of(spark, ["Dune"], ["Solo"]) == 1
    assert hits_of(spark, ["Solo"], ["Solo"]) == 2
    assert hits_of(spark, ["Solo"], ["Solo"], extra=None) == 1


def test_no_scores_give_no_row(spark):
    empty = spark.createDataFrame([], "user_key string, hits long, weight long")
    assert summarize(empty).count() == 0


def test_review_line_outcomes(spark):
    # Made-up lines for the test, one per rule.
    header = ("Id,Title,Price,User_id,profileName,review/helpfulness,review/score,review/time,"
              "review/summary,review/text")
    rows = [
        ("", "empty"), ("\r", "empty"), (header, "header"),
        ('b1,Dune,,u1,Ann,0/0,5.0,1,ok,a 5" disk', "unbalanced_quotes"),
        ("b1,Dune,,u1,Ann,0/0,5.0", "too_few_fields"),
        ("b1,Dune,,u1,Ann,0/0,5.0,1,ok,fine\r", None),
        ("b1,Dune,,u1,Ann,0/0,5.0,1,ok,eleven,fields", None),
    ]
    df = spark.createDataFrame([(v,) for v, _ in rows], "value string")
    got = [r["reject_reason"] for r in parse_review_lines(df).collect()]
    assert got == [reason for _, reason in rows]
    parsed = parse_review_lines(df).filter(F.col("reject_reason").isNull()).collect()
    assert parsed[0]["review_text"] == "fine"
    assert parsed[1]["review_text"] == "eleven"


def test_needless_quotes_blank_user_and_empty_title(spark, tmp_path):
    # Made-up review lines for the test.
    lines = [
        '"b1","Dune",,u1,Ann,0/0,5.0,1,ok,quoted',
        "b1,Dune,,u1,Ann,0/0,4.0,2,ok,plain",
        "b2,,,u1,Ann,0/0,4.0,3,ok,empty title",
        "b3,Emma,, ,Bo,0/0,5.0,4,ok,blank user",
        "b4,Dune,, ,Bo,0/0,5.0,5,ok,blank user",
    ]
    write_lines(str(tmp_path), "review_lines", lines)
    baskets = csv_lines.user_baskets_from_csv_lines(spark, str(tmp_path), out_dir=str(tmp_path / "o"))
    got = {r["user_id"]: r["items"] for r in baskets.collect()}
    assert got == {"u1": ["", "Dune"], " ": ["Dune", "Emma"]}


def test_repeated_pair_in_a_file_takes_the_largest_count(spark):
    lines = spark.createDataFrame([("A, B,\t2",), ("A, B,\t5",), ("A,\t",), ("A, B,\tx",)], "value string")
    assert [tuple(r) for r in stored_pair_counts(lines).collect()] == [("A", "B", 5)]


def test_blank_basket_lines_are_skipped_and_bad_scores_fail(spark):
    baskets = spark.createDataFrame([("",), ("u1",), ("u1\t",), ("u1\tA,B",)], "value string")
    assert [tuple(r) for r in parse_basket_lines(baskets).collect()] == [("u1", ["A", "B"])]
    scores = spark.createDataFrame([(" 2 ",), ("x",)], "value string")
    with pytest.raises(Exception):
        parse_score_lines(scores).collect()


def test_tag_like_users_keep_their_ids(spark, tmp_path):
    rows = [review("b1", "Dune", "u9", "5.0"), review("b2", "Emma", "u9", "5.0")]
    rows += [review("b1", "Dune", user, "5.0") for user in ("A1", "B1", "C1")]
    write_reviews(str(tmp_path), rows)
    write_lines(str(tmp_path), "model_lines", ["Dune\t,  Emma, "])
    recs = stored.recommend_from_model_file(spark, str(tmp_path), out_dir=str(tmp_path / "o"))
    got = sorted((r["user_id"], r["seed_item"], tuple(r["recs"])) for r in recs.collect())
    assert got == [(u, "Dune", ("Emma",)) for u in ("A1", "B1", "C1", "u9")]


def test_model_file_first_line_wins(spark, tmp_path):
    write_reviews(str(tmp_path), [review("b1", "Dune", "u1", "5.0")])
    write_lines(str(tmp_path), "model_lines", ["Dune\t,  Emma,  \"Salt, Ash\", ", "Dune\t,  Zorba, ", "Emma\t, "])
    recs = stored.recommend_from_model_file(spark, str(tmp_path), out_dir=str(tmp_path / "o"))
    assert [tuple(r["recs"]) for r in recs.collect()] == [("Emma", "Salt, Ash")]


def test_whole_user_holdout_scores_nothing(spark, tmp_path):
    # Baskets split by user never share a user between the two sides.
    write_lines(str(tmp_path), "basket_lines", [f"u{i}\tA,B,C" for i in range(40)])
    split = stored.split_baskets(spark, str(tmp_path), out_dir=str(tmp_path / "o"))
    train = split.filter("side = 'train'").select(F.col("user_id").alias("user_key"), F.col("items").alias("titles"))
    test = split.filter("side = 'test'").select(F.col("user_id").alias("user_key"), F.col("items").alias("recs"))
    assert test.count() > 0
    assert score_lists(test, train, ["recs"]).count() == 0


def test_split_does_not_depend_on_partitioning(spark, data_root, tmp_path):
    path = f"{data_root}/sf0.001"
    a = holdout.split_book_reviews(spark, path, out_dir=str(tmp_path / "a"))
    reviews = spark.read.parquet(f"{path}/book_reviews.parquet")
    one = split_by_key(reviews.repartition(1), REVIEW_COLUMNS)
    seven = split_by_key(reviews.repartition(7), REVIEW_COLUMNS)
    def rows(df):
        return sorted(map(repr, df.collect()))
    assert rows(one) == rows(seven) == rows(a.select(*REVIEW_COLUMNS, "side"))


def test_of_several_model_lines_the_first_by_text_is_used(spark, tmp_path):
    folder = tmp_path / "model"
    folder.mkdir()
    pq.write_table(pa.table({"value": ["X\t,  B, ", "Y\t,  C, ", "X\t,  Z, "]}), folder / "part-00000.parquet")
    pq.write_table(pa.table({"value": ["X\t,  A, ", "Y\t,  D, ", "W\t,  E, "]}), folder / "part-00001.parquet")
    got = {r["item"]: r["neighbors"] for r in stored_model(spark.read.parquet(str(folder))).collect()}
    assert got == {"X": ["A"], "Y": ["C"], "W": ["E"]}


def test_a_pair_count_loses_only_the_white_space_around_it(spark):
    lines = spark.createDataFrame([("A, B,\t 7 ",), ("A, C,\t1 2",), ("A, D,\tx",)], "value string")
    assert [tuple(r) for r in parse_pair_lines(lines).collect()] == [("A", "B", 7)]
