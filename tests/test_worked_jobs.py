"""Whole jobs on small made-up tables, with every expected value worked out by hand."""

from __future__ import annotations

import hashlib
import itertools

import pytest

from corec.plans import csv_lines, holdout, model, stored, time_holdout, titles
from tests.helpers import review, write_lines, write_reviews

# (user, title): train gives Dune-Emma twice, Dune-Hobbit and Emma-Hobbit once.
TRAIN = [("u1", "Dune"), ("u1", "Emma"), ("u1", "Hobbit"), ("u2", "Dune"), ("u2", "Emma")]
TEST = [("u1", "Dune"), ("u2", "Hobbit"), ("u2", "Emma"), ("u3", "Dune"), ("u3", "Hobbit"), ("u4", "Emma"), ("u4", "Solo")]


def on_side(user, title, train):
    """A review whose filler text puts it on the wanted side of the hash split."""
    for filler in itertools.count():
        row = review("b1", title, user, "5.0", f"text {filler}")
        key = "42:" + ",".join(field or "" for field in row)
        if (int(hashlib.md5(key.encode()).hexdigest()[:8], 16) % 100 < 70) == train:
            return row


@pytest.fixture
def folder(tmp_path):
    rows = [on_side(*like, True) for like in TRAIN] + [on_side(*like, False) for like in TEST]
    write_reviews(str(tmp_path), rows)
    write_lines(str(tmp_path), "review_lines", [",".join(field or "" for field in row) for row in rows])
    return str(tmp_path)


def test_lists_are_scored_against_train_baskets(spark, folder):
    # u1 is offered Emma and Hobbit, and liked both; u2 is offered Dune and Emma (both liked), then Dune and Hobbit.
    per_reader = {r["user_id"]: tuple(r)[1:] for r in holdout.hits_per_user(spark, folder).collect()}
    assert per_reader == {"u1": (1, 2, True), "u2": (2, 3, True)}
    assert tuple(csv_lines.evaluate_csv_holdout(spark, folder).first()) == (3, pytest.approx(5 / 3), 1.0)


def test_lists_are_scored_against_test_baskets(spark, folder):
    # u1 has one test title, so no basket; u2 and u3 get one hit for each of two lists; u4's list misses.
    assert tuple(holdout.evaluate_against_test_baskets(spark, folder).first()) == (5, pytest.approx(0.8), pytest.approx(0.8))


def test_coverage_counts_titles_and_seeds(spark, folder):
    rows = {r["k"]: tuple(r)[1:] for r in holdout.coverage_report(spark, folder).collect()}
    assert rows[1] == rows[2] == (4, 0.75, 7, pytest.approx(6 / 7))
    assert rows[3] == rows[10] == (4, 0.0, 7, 0.0)
    assert len(rows) == 10


def test_stored_lists_are_scored_by_reader(spark, tmp_path):
    write_lines(str(tmp_path), "rec_lines", ["u1,\tDune, Emma", " u2 ,\tSolo", "u3,\tDune"])
    write_lines(str(tmp_path), "basket_lines", ["u1\tDune,Ulysses", "u1\tEmma,Dune", "u2\tSolo"])
    got = sorted(map(tuple, stored.score_recommendation_file(spark, str(tmp_path)).collect()))
    # u2's basket has one title, which gives a hit of its own.
    assert got == [("u1", ["Dune", "Emma"], 1), ("u1", ["Dune", "Emma"], 2), ("u2", ["Solo"], 2)]


def test_new_baskets_add_to_stored_pair_counts(spark, tmp_path):
    write_lines(str(tmp_path), "pair_lines", ["Dune, Emma,\t3", "Dune, Solo,\t1 2", "Emma, Solo,\tx", "Solo, Emma,\t 7 "])
    write_lines(str(tmp_path), "basket_lines", ["u1\tDune,Emma", "u2\tEmma,Dune", ""])
    got = {tuple(r) for r in stored.merge_pair_counts(spark, str(tmp_path)).collect()}
    assert got == {("Dune", "Emma", 5), ("Emma", "Dune", 2), ("Solo", "Emma", 7)}


def test_editions_of_one_title_stay_apart(spark, tmp_path):
    write_reviews(str(tmp_path), [review("b1", "Dune", "u1", "5.0"), review("b2", "Dune", "u1", "4.0"), review("b3", "Emma", "u1", "5.0"),
                                  review("b1", "Dune", "u2", "5.0"), review("b3", "Emma", "u2", "5.0"), review("b2", "Dune", "u2", "3.0")])
    got = sorted(map(tuple, model.top3_coliked_editions(spark, str(tmp_path)).collect()))
    assert got == [("b1", "b2", 1, 2), ("b1", "b3", 2, 1), ("b2", "b1", 1, 1), ("b2", "b3", 1, 2), ("b3", "b1", 2, 1), ("b3", "b2", 1, 2)]


def test_every_line_has_one_outcome(spark, tmp_path):
    write_lines(str(tmp_path), "review_lines", [
        "", "b1,Dune,,u1", 'b1,5" disk,,u1,Ann,0/0,5.0,1,ok,fine',
        "Id,Title,Price,User_id,profileName,review/helpfulness,review/score,review/time,review/summary,review/text",
        "b1,Dune,,,Ann,0/0,5.0,1,ok,fine", "b1,Dune,,u1,Ann,0/0,3.0,1,ok,fine", "b1,Dune,,u1,Ann,0/0,5.0,1,ok,fine", "b2,Emma,,u1,Ann,0/0,4.0,1,ok,one,more"])
    got = {r["outcome"]: r["lines"] for r in csv_lines.review_validation_report(spark, str(tmp_path)).collect()}
    assert len(got) == 7 and sum(got.values()) == 8
    assert (got["anonymous"], got["not_positive"], got["positive"]) == (1, 1, 2)
    assert sorted(n for name, n in got.items() if name not in ("anonymous", "not_positive", "positive")) == [1, 1, 1, 1]


def timed(user, title, score, time):
    row = list(review("b1", title, user, score))
    row[7] = time
    return tuple(row)


def test_later_reviews_are_recommended_from_earlier_ones(spark, tmp_path):
    # Ten rows count, so the seventh smallest time, 90000, is the cutoff; as text, '200000' would come before it.
    write_reviews(str(tmp_path), [
        timed("u9", "Emma", "5.0", "200000"), timed("u9", "Walden", "5.0", "200001"), timed("u8", "Dune", "4.0", "100000"),
        timed("u1", "Dune", "5.0", "5"), timed("u1", "Emma", "5.0", "6"), timed("u2", "Dune", "5.0", "7"), timed("u2", "Walden", "5.0", "8"),
        timed("u3", "Emma", "5.0", "86399"), timed("u3", "Dune", "5.0", "86400"), timed("u4", "Dune", "1.0", "90000"),
        timed("u4", "Solo", "5.0", "soon"), timed("u4", "Dune", "5.0", "")])
    reviews = spark.read.parquet(f"{tmp_path}/book_reviews.parquet")
    times = reviews.selectExpr("try_cast(review_time as decimal(38,0)) as time").where("time is not null")
    assert int(time_holdout.time_cutoff(times)) == 90000
    # Both lists of u9 offer only Dune, which is not among their later titles. u8 has one later title, so no basket.
    assert tuple(time_holdout.evaluate_time_holdout(spark, str(tmp_path)).first()) == (2, 0.0, 0.0)
    # Dune is in three baskets, Emma in two, Walden in one. Each list leaves out its seed and so holds the other liked title.
    rows = {r["recommender"]: tuple(r)[1:] for r in time_holdout.compare_with_bestsellers(spark, str(tmp_path)).collect()}
    assert rows == {"model": (2, 0.0, 0.0), "bestsellers": (2, 1.0, 1.0)}


def test_spellings_of_a_book_share_the_most_frequent_one(spark):
    names = ["Dune", "dune", "dune", "D une", "Émile", "é mile", None, " ", "Emma"]
    got = {r["title"]: (r["main_title"], r["n_reviews"]) for r in titles.main_spellings(spark.createDataFrame([(n,) for n in names], "title string")).collect()}
    assert got == {"Dune": ("dune", 1), "dune": ("dune", 2), "D une": ("dune", 1), "Émile": ("Émile", 1), "é mile": ("Émile", 1),
                   "": ("", 1), " ": ("", 1), "Emma": ("Emma", 1)}
