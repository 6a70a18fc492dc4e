"""Laws the results obey whatever the data: symmetry, totals, repeats, round trips."""

from __future__ import annotations

from pyspark.sql import functions as F

from corec.operators.prepare import user_baskets
from corec.operators.ranking import ranked_neighbors, top_k_neighbors
from corec.operators.recommend import recommend_from_reviews
from corec.plans.holdout import evaluate, evaluate_holdout, evaluate_k_sweep
from corec.plans.model import fit, fit_model, liked_items, pair_counts_from
from corec.sources.layouts import (
    basket_lines, model_lines, pair_count_lines, parse_basket_lines, parse_model_lines, parse_pair_lines,
    parse_rec_lines_for_scoring, rec_lines,
)
from corec.sources.tables import read_reviews


def test_pair_counts_are_symmetric_and_sum_to_basket_pairs(spark, data_root):
    likes = liked_items(read_reviews(spark, f"{data_root}/odd"))
    pairs = pair_counts_from(likes)
    assert pairs.filter("item = neighbor").count() == 0
    mirrored = pairs.alias("a").join(pairs.alias("b"), (F.col("a.item") == F.col("b.neighbor"))
                                     & (F.col("a.neighbor") == F.col("b.item")), "left")
    assert mirrored.filter("b.pair_count IS NULL OR a.pair_count != b.pair_count").count() == 0
    sizes = user_baskets(likes).select(F.size("items").alias("n"))
    expected = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1))).first()[0]
    assert pairs.agg(F.sum("pair_count")).first()[0] == expected


def test_repeated_reviews_and_partitioning_change_nothing(spark, data_root):
    reviews = read_reviews(spark, f"{data_root}/sf0.001")
    base = sorted(map(tuple, pair_counts_from(liked_items(reviews)).collect()))
    doubled = reviews.unionByName(reviews).repartition(5)
    assert sorted(map(tuple, pair_counts_from(liked_items(doubled)).collect())) == base


def test_top_k_is_a_prefix_of_the_full_ranking(spark, data_root):
    pairs = pair_counts_from(liked_items(read_reviews(spark, f"{data_root}/sf0.001")))
    full = {r["item"]: r["neighbors"] for r in ranked_neighbors(pairs).collect()}
    top = {}
    for r in top_k_neighbors(pairs, 3).collect():
        top.setdefault(r["item"], {})[r["rank"]] = r["neighbor"]
    for item, ranks in top.items():
        assert [ranks[i] for i in sorted(ranks)] == full[item][:3]
        assert sorted(ranks) == list(range(1, len(ranks) + 1))


def test_text_layouts_round_trip(spark):
    # Made-up titles with commas, quotes and spaces.
    titles = ["Dune", "Salt, Ash", 'The "Velmor" Tales', " spaced ", "風花旅"]
    baskets = spark.createDataFrame([("u1", titles), (" ", ["a", "b"])], "user_id string, items array<string>")
    back = parse_basket_lines(basket_lines(baskets))
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, baskets.collect()))

    pairs = spark.createDataFrame([(a, b, 3) for a in titles for b in titles if a != b],
                                  "item string, neighbor string, pair_count bigint")
    assert sorted(map(tuple, parse_pair_lines(pair_count_lines(pairs)).collect())) == sorted(map(tuple, pairs.collect()))

    model = spark.createDataFrame([(t, [n for n in titles if n != t]) for t in titles], "item string, neighbors array<string>")
    assert sorted(map(tuple, parse_model_lines(model_lines(model)).collect())) == sorted(map(tuple, model.collect()))

    recs = spark.createDataFrame([("u1", ["Salt, Ash", "Dune"])], "user_id string, recs array<string>")
    assert [tuple(r) for r in parse_rec_lines_for_scoring(rec_lines(recs)).collect()] == [("u1", ["Salt,Ash", "Dune"])]


def test_k_sweep_laws(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    sweep = sorted(evaluate_k_sweep(spark, folder).collect(), key=lambda r: r["k"])
    assert [r["k"] for r in sweep] == list(range(1, 11))
    assert len({r["n_lists"] for r in sweep}) == 1
    assert all(a["mean_hits"] <= b["mean_hits"] and a["hit_rate"] <= b["hit_rate"] for a, b in zip(sweep, sweep[1:]))
    three = evaluate_holdout(spark, folder, str(tmp_path / "b")).first()
    assert (sweep[2]["n_lists"], sweep[2]["mean_hits"], sweep[2]["hit_rate"]) == tuple(three)


def test_lazy_chains_equal_the_stored_jobs(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.001"
    reviews = read_reviews(spark, folder)
    assert tuple(evaluate(reviews).first()) == tuple(evaluate_holdout(spark, folder, str(tmp_path / "e")).first())
    model = fit(reviews)
    assert sorted(map(repr, model.collect())) == sorted(map(repr, fit_model(spark, folder, str(tmp_path / "f")).collect()))
    recs = recommend_from_reviews(reviews, model)
    assert recs.count() == recs.join(model.withColumnRenamed("item", "seed_item"), "seed_item").count()
