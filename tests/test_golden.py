"""A hand-worked example, already split into train and test, with every stage's result."""

from __future__ import annotations

from pyspark.sql import functions as F

from corec.operators.pairs import coliked_pair_counts
from corec.operators.prepare import user_baskets
from corec.operators.ranking import ranked_neighbors, top_k_neighbors
from corec.operators.recommend import recommend, seeds_from
from corec.operators.scoring import score_lists, summarize, trimmed_user
from corec.plans.csv_lines import review_line_likes
from corec.sources.reviews import accepted_reviews, parse_review_lines

# Made-up reviews for the test; the last field explains each row.
TRAIN = [
    "b1,Dune,9.99,u1,Ann,1/1,5.0,1000,ok,fine",
    "b2,Emma,,u1,Ann,0/0,4.0,1001,ok,fine",
    'b3,The Hobbit,,u1,Ann,0/0,5.0,1002,ok,"long, but ""good"""',
    "b9,Dune,,u1,Ann,0/0,4.0,1003,ok,same title under another id",
    "b1,Dune,,u2,Bo,0/0,5.0,1004,ok,fine",
    "b2,Emma,,u2,Bo,0/0,5.0,1005,ok,fine",
    'b4,"Eats, Shoots",,u2,Bo,0/0,4.0,1006,ok,comma in title',
    "b1,Dune,,u3,Cy,0/0,4.0,1007,ok,fine",
    "b2,Emma,,u3,Cy,0/0,4.0,1008,ok,fine",
    "b3,The Hobbit,,u3,Cy,0/0,5.0,1009,empty last field,",
    "b5,Ulysses,,u3,Cy,0/0,5.0,1010,ok,eleven,fields",
    "b6,Solo,,u4,Di,0/0,5.0,1011,ok,fine",
    "b6,Solo,,u4,Di,0/0,4.0,1012,ok,still one distinct title",
    "b1,Dune,,u4,Di,0/0,3.0,1013,ok,not positive",
    "b2,Emma,,u4,Di,0/0,4.5,1014,ok,not positive",
    "b3,The Hobbit,,u4,Di,0/0,5,1015,ok,not positive",
    "b1,Dune,,,Anon,0/0,5.0,1016,ok,no user",
    "b5,Ulysses,,u1,Ann,0/0,5.0",
    "b7,Walden,,u6,Fay,0/0,5.0,1018,ok,fine",
    "b8,Zorba,,u6,Fay,0/0,4.0,1019,ok,fine",
]
TEST = [
    "b5,Ulysses,,u1,Ann,0/0,5.0,2000,ok,three hits",
    "b3,The Hobbit,,u2,Bo,0/0,4.0,2001,ok,two hits",
    "b3,The Hobbit,,u2,Bo,0/0,5.0,2002,ok,repeated seed",
    'b4,"Eats, Shoots",,u3,Cy,0/0,5.0,2003,ok,only two neighbors',
    "b1,Dune,,u6,Fay,0/0,5.0,2004,ok,no hits",
    "b1,Dune,,u5,Ed,0/0,5.0,2005,ok,user has no basket",
    "b6,Solo,,u1,Ann,0/0,5.0,2006,ok,title not in model",
    "b2,Emma,,u6,Fay,0/0,2.0,2007,ok,not positive",
]


def lines(spark, rows):
    return spark.createDataFrame([(r,) for r in rows], "value string")


def test_stage_row_counts(spark):
    parsed = parse_review_lines(lines(spark, TRAIN))
    assert parsed.count() == 20
    assert accepted_reviews(parsed).count() == 19
    named = accepted_reviews(parsed).filter(F.length("user_id") > 0)
    assert named.count() == 18
    assert review_line_likes(lines(spark, TRAIN)).count() == 15


def test_baskets_pairs_and_model(spark):
    likes = review_line_likes(lines(spark, TRAIN))
    baskets = {r["user_id"]: r["items"] for r in user_baskets(likes).collect()}
    assert baskets == {
        "u1": ["Dune", "Emma", "The Hobbit"],
        "u2": ["Dune", "Eats, Shoots", "Emma"],
        "u3": ["Dune", "Emma", "The Hobbit", "Ulysses"],
        "u6": ["Walden", "Zorba"],
    }
    pairs = coliked_pair_counts(likes.select(F.col("user_id").alias("basket"), "item"))
    assert pairs.count() == 18
    assert pairs.agg(F.sum("pair_count")).first()[0] == 26
    model = {r["item"]: list(zip(r["neighbors"], r["counts"])) for r in ranked_neighbors(pairs).collect()}
    assert model == {
        "Dune": [("Emma", 3), ("The Hobbit", 2), ("Eats, Shoots", 1), ("Ulysses", 1)],
        "Eats, Shoots": [("Dune", 1), ("Emma", 1)],
        "Emma": [("Dune", 3), ("The Hobbit", 2), ("Eats, Shoots", 1), ("Ulysses", 1)],
        "The Hobbit": [("Dune", 2), ("Emma", 2), ("Ulysses", 1)],
        "Ulysses": [("Dune", 1), ("Emma", 1), ("The Hobbit", 1)],
        "Walden": [("Zorba", 1)],
        "Zorba": [("Walden", 1)],
    }
    top = {(r["item"], r["rank"]): r["neighbor"] for r in top_k_neighbors(pairs, 3).collect()}
    assert top[("Dune", 3)] == "Eats, Shoots"
    assert ("Eats, Shoots", 3) not in top


def test_recommendations_scores_and_mean(spark):
    likes = review_line_likes(lines(spark, TRAIN))
    model = ranked_neighbors(coliked_pair_counts(likes.select(F.col("user_id").alias("basket"), "item")))
    recs = recommend(seeds_from(review_line_likes(lines(spark, TEST))), model, 3)
    got = sorted((r["user_id"], r["seed_item"], tuple(r["recs"])) for r in recs.collect())
    assert got == sorted([
        ("u1", "Ulysses", ("Dune", "Emma", "The Hobbit")),
        ("u2", "The Hobbit", ("Dune", "Emma", "Ulysses")),
        ("u2", "The Hobbit", ("Dune", "Emma", "Ulysses")),
        ("u3", "Eats, Shoots", ("Dune", "Emma")),
        ("u5", "Dune", ("Emma", "The Hobbit", "Eats, Shoots")),
        ("u6", "Dune", ("Emma", "The Hobbit", "Eats, Shoots")),
    ])
    truth = user_baskets(likes).select(trimmed_user().alias("user_key"), F.col("items").alias("titles"))
    scored = score_lists(recs.withColumn("user_key", trimmed_user()), truth, ["user_id", "seed_item", "recs"])
    hits = sorted((r["user_id"], r["seed_item"], r["hits"], r["weight"]) for r in scored.collect())
    assert hits == [("u1", "Ulysses", 3, 1), ("u2", "The Hobbit", 2, 2), ("u3", "Eats, Shoots", 2, 1),
                    ("u6", "Dune", 0, 1)]
    summary = summarize(scored).first()
    assert (summary["n_lists"], summary["mean_hits"], summary["hit_rate"]) == (5, 1.8, 0.8)
