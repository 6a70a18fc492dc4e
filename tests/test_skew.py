"""Hot keys: a very large basket and a very popular title are spread over tasks and still give exact results."""

from __future__ import annotations

import itertools
from collections import Counter

from pyspark.sql import functions as F

from corec.operators.pairs import coliked_pair_counts, unordered_pair_counts
from corec.operators.recommend import recommend
from corec.operators.scoring import score_lists
from corec.plans import model, reference_sql
from corec.plans.model import fit_model, pair_counts_from, rank_coliked
from corec.plans.stages import join_truth_job, neighbor_weights_job, ranked_neighbors_job
from corec.streaming.changes import pair_count_changes
from tests.conftest import duck_for, normalized
from tests.helpers import review, write_lines, write_reviews


def makes_pairs_last(pairs):
    """Whether the pairs are made after the last shuffle, so that none is sent."""
    return "explode(_others" in pairs._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]


def test_pairs_are_counted_where_they_are_made(spark):
    likes = spark.createDataFrame([("u1", "A"), ("u1", "B")], "basket string, item string")
    assert makes_pairs_last(coliked_pair_counts(likes))


def test_more_pairs_are_counted_in_more_tasks(spark):
    likes = spark.createDataFrame([("u1", f"t{i}") for i in range(40)] * 2, "basket string, item string")
    counted = unordered_pair_counts(likes, pairs_per_cell=20)
    assert counted.rdd.getNumPartitions() >= 780 / 20
    assert counted.where("pair_count = 1").count() == counted.count() == 780


def test_changes_of_pairs_are_counted_where_they_are_made(spark):
    rows = lambda *likes: spark.createDataFrame(list(likes), "user_id string, item string, total long")
    changes = pair_count_changes(rows(("u1", "A", 1), ("u1", "B", 1)), rows(("u1", "B", -1), ("u1", "C", 1)))
    assert makes_pairs_last(changes)
    assert sorted(map(tuple, changes.collect())) == [("A", "B", -1), ("A", "C", 1)]


def test_titles_are_numbered_before_their_first_neighbors_are_ranked(spark, tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(model, "pair_counts_from", lambda likes: sent.append(dict(likes.dtypes)["item"]) or pair_counts_from(likes))
    titles = ["b", "\U0001f600", "\uffee", "B", ""]
    write_reviews(str(tmp_path), [review(f"b{i}", title, "U1", "5.0") for i, title in enumerate(titles)] * 2 + [review("b0", "b", "U2", "4.0"), review("b2", "\uffee", "U2", "4.0")])
    got = sorted(map(tuple, model.top3_coliked_titles(spark, str(tmp_path)).where("item in ('b', 'B')").collect()))
    assert sent == ["bigint"]
    assert got == [("B", "", 1, 1), ("B", "b", 1, 2), ("B", "\uffee", 1, 3), ("b", "", 1, 2), ("b", "B", 1, 3), ("b", "\uffee", 2, 1)]


def test_evaluations_count_pairs_of_numbers(spark, tmp_path, monkeypatch):
    sent = []
    monkeypatch.setattr(model, "pair_counts_from", lambda likes: sent.append(dict(likes.dtypes)["item"]) or pair_counts_from(likes))
    write_reviews(str(tmp_path), [review(f"b{i}", f"t{i}", "U1", "5.0") for i in range(20)])
    assert join_truth_job(spark, str(tmp_path)).columns == ["user_id", "seed_item", "recs", "items"]
    assert sent == ["bigint"]


def test_pairs_of_a_title_stand_together(spark, tmp_path):
    write_reviews(str(tmp_path), [review(f"b{i}", f"t{i}", "U1", "5.0") for i in range(40)])
    rows = [tuple(row) for row in neighbor_weights_job(spark, str(tmp_path)).select(F.spark_partition_id(), "item").collect()]
    assert len(rows) == 40 * 39 and len(list(itertools.groupby(rows))) == len(set(rows))


def test_names_are_not_sent_with_every_pair_to_be_ranked(spark, tmp_path):
    write_reviews(str(tmp_path), [review(f"b{i}", f"t{i:02d}", "U1", "5.0") for i in range(30)])
    ranked = ranked_neighbors_job(spark, str(tmp_path))
    assert "explode(items" in ranked._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    titles = [f"t{i:02d}" for i in range(30)]
    assert sorted(map(tuple, ranked.collect())) == [(title, [other for other in titles if other != title]) for title in titles]


def test_names_are_not_sent_with_every_pair_to_be_exported(spark, tmp_path, monkeypatch):
    plans, write_text = [], model.write_text
    monkeypatch.setattr(model, "write_text", lambda lines, *args, **options: plans.append(lines._jdf.queryExecution().executedPlan().toString()) or write_text(lines, *args, **options))
    write_reviews(str(tmp_path), [review(f"b{i}", title, "U1", "5.0") for i, title in enumerate(["a", "b,c"])])
    lines = model.model_text_export(spark, str(tmp_path), out_dir=str(tmp_path / "out"))
    assert sorted(row["value"] for row in lines.collect()) == ['"b,c"\t,  a, ', 'a\t,  "b,c", ']
    assert "explode(items" in plans[0].split("Exchange")[0]


def test_items_ranked_in_many_tasks_keep_their_neighbors(spark):
    likes = [(f"u{u}", title) for u in range(12) for title in ["", "\U0001f600", "\uffee", "a,b", *(f"t{i}" for i in range(20))] if (u * 7 + len(title) + ord(title[-1:] or "x")) % 3]
    likes += [("alone", "never liked with another"), *likes[:5]]
    df = spark.createDataFrame(likes, "user_id string, item string")
    expected = {}
    for user in {user for user, _ in likes}:
        for a, b in itertools.permutations({title for reader, title in likes if reader == user}, 2):
            expected.setdefault(a, Counter())[b] += 1
    ranked = {a: sorted(found.items(), key=lambda pair: (-pair[1], pair[0])) for a, found in expected.items()}
    got = {row["item"]: list(zip(row["neighbors"], row["counts"])) for row in rank_coliked(df, pairs_per_task=10).collect()}
    assert got == ranked


def test_lists_are_not_sent_once_for_every_length(spark):
    lists = spark.createDataFrame([("u1", ["A", "B", "A"])], "user_key string, recs array<string>")
    baskets = spark.createDataFrame([("u1", ["A", "B"])], "user_key string, titles array<string>")
    scored = score_lists(lists, baskets, ["recs"], ks=[1, 2, 3])
    assert "Generate explode" in scored._jdf.queryExecution().executedPlan().toString().split("Exchange")[0]
    assert sorted((row["k"], row["hits"]) for row in scored.collect()) == [(1, 1), (2, 2), (3, 2)]


def test_blocked_pairs_match_brute_force(spark):
    # A made-up hot reader with 60 titles next to small baskets; blocks of 8 titles.
    rows = [("hot", f"t{i:02d}") for i in range(60)]
    rows += [("hot", "t00"), ("hot", "t01")]
    rows += [(f"u{j}", f"t{(j * 7 + k) % 70:02d}") for j in range(30) for k in range(4)]
    df = spark.createDataFrame(rows, "basket string, item string")
    got = {(r["item"], r["neighbor"]): r["pair_count"] for r in coliked_pair_counts(df, block_size=8).collect()}
    baskets = {}
    for b, i in rows:
        baskets.setdefault(b, set()).add(i)
    expected = Counter()
    for items in baskets.values():
        for a, c in itertools.permutations(sorted(items), 2):
            expected[(a, c)] += 1
    assert got == dict(expected)


def test_fit_model_with_a_reader_beyond_one_block(spark, tmp_path):
    # Made-up reviews: one reader likes 1,100 titles (more than one block), others few.
    rows = [review(f"b{i}", f"Title {i:04d}", "AHOT", "5.0") for i in range(1100)]
    rows += [review(f"b{i}", f"Title {i:04d}", f"U{i % 37}", "4.0") for i in range(0, 1100, 7)]
    rows += [review("bx", "Title 0001", "AHOT", "5.0"), review("by", None, "U1", "5.0")]
    folder = tmp_path / "data"
    folder.mkdir()
    write_reviews(str(folder), rows)
    for name in ["review_lines", "basket_lines", "pair_lines", "model_lines", "rec_lines", "score_lines"]:
        write_lines(str(folder), name, [])
    folder = str(folder)
    got = fit_model(spark, folder, out_dir=str(tmp_path / "out"))
    expected = duck_for(folder).execute(reference_sql.FIT_MODEL_SQL).fetchall()
    assert normalized(got.collect()) == normalized(expected)


def test_recommend_splits_a_hot_title_without_broadcast(spark):
    # Made-up seeds: one title holds a third of them; the model is not broadcast.
    ids = spark.range(30000)
    seeds = ids.select(F.concat(F.lit("u"), (F.col("id") % 5000).cast("string")).alias("user_id"),
                       F.when(F.col("id") % 3 == 0, F.lit("Hot"))
                       .otherwise(F.concat(F.lit("T"), (F.col("id") % 2000).cast("string"))).alias("seed_item"))
    model = (spark.range(2000).select(F.concat(F.lit("T"), F.col("id").cast("string")).alias("item"))
             .unionByName(spark.range(1).select(F.lit("Hot").alias("item")))
             .withColumn("neighbors", F.array(F.lit("A"), F.lit("B"), F.lit("C"), F.lit("D"))))
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1024",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1024",
    }
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        recs = recommend(seeds, model, 3)
        rows = recs.collect()
        plan = recs._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
    assert "SortMergeJoin(skew=true)" in plan
    assert len(rows) == 30000 and sum(1 for r in rows if r["seed_item"] == "Hot") == 10000
    assert all(len(r["recs"]) == 3 for r in rows)
