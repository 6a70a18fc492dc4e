"""Similar readers, triples, misspellings, reading order, error bars and predicted scores. All rows are made up."""

from __future__ import annotations

import itertools

import numpy as np
import pytest

from corec.plans.error_bars import intervals
from corec.plans.misspellings import LONG, close_texts, likely_misspellings
from corec.plans.reading_order import next_liked
from corec.plans.similar_readers import similar_readers
from corec.plans.taste import predict_scores
from corec.plans.triples import liked_triples


def baskets_of(rng, readers, titles):
    """Baskets of very different sizes, many of them close to an earlier one."""
    baskets = []
    for _ in range(readers):
        own = set(rng.choice(titles, min(titles, int(rng.pareto(1) * 3) + 1), replace=False, p=_popularity(titles)).tolist())
        if baskets and rng.random() < 0.5:
            own = set(baskets[rng.integers(len(baskets))]) ^ set(rng.integers(0, titles, rng.integers(0, 3)).tolist())
        baskets.append(own)
    return baskets


def _popularity(n):
    weights = 1 / np.arange(1, n + 1)
    return weights / weights.sum()


def likes(spark, baskets):
    return spark.createDataFrame([(f"u{i:03d}", f"t{t}") for i, own in enumerate(baskets) for t in own], "user_id string, item string")


def test_every_similar_pair_of_readers_is_found(spark):
    baskets = baskets_of(np.random.default_rng(3), 250, 60)
    expected = {(f"u{i:03d}", f"u{j:03d}"): len(a & b) / len(a | b) for (i, a), (j, b) in itertools.combinations(enumerate(baskets), 2)
                if len(a) > 1 and len(b) > 1 and 2 * len(a & b) >= len(a | b)}
    found = similar_readers(likes(spark, baskets)).collect()
    assert len(found) == len(expected) > 200 and {(r[0], r[1]): r[2] for r in found} == pytest.approx(expected)


def test_triples_equal_a_full_count(spark):
    baskets = baskets_of(np.random.default_rng(4), 120, 25) + [set(range(25))] * 3
    table = likes(spark, baskets)
    counts = {}
    for own in baskets:
        for triple in itertools.combinations(sorted(f"t{t}" for t in own), 3):
            counts[triple] = counts.get(triple, 0) + 1
    for least in (1, 4, 9):
        found = [tuple(r) for r in liked_triples(table, least).collect()]
        assert sorted(found) == sorted((*triple, n) for triple, n in counts.items() if n >= least)


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, last = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(row[-1] + 1, last[j] + 1, last[j - 1] + (x != y)))
    return row[-1]


def misspelled(rng, text, edits):
    for _ in range(edits):
        at, letter = rng.integers(len(text)), rng.choice(list("abé7"))
        text = [text[:at] + letter + text[at:], text[:at] + text[at + 1:], text[:at] + letter + text[at + 1:]][rng.integers(3)]
    return text


def test_every_close_pair_of_texts_is_found(spark):
    rng = np.random.default_rng(5)
    texts = set()
    for letters in [8, 11, 20, LONG - 3, LONG - 2, LONG - 1, LONG, LONG + 1, LONG + 2, 150]:
        text = "".join(rng.choice(list("abcé7"), letters))
        texts |= {text, *(misspelled(rng, text, e) for e in (1, 1, 2, 2, 3))}
    digits = lambda t: [c for c in t if c.isdigit()]
    expected = {(a, b, distance(a, b)) for a in texts for b in texts if a < b and abs(len(a) - len(b)) < 3 and digits(a) == digits(b) and distance(a, b) <= 2}
    found = {tuple(r) for r in close_texts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    assert found == expected and len(expected) > 20


def test_keys_of_texts_are_never_gathered_in_one_place(spark):
    # However small the texts, their keys are joined by sorting, not by sending them all to everyone.
    pairs = close_texts(spark.createDataFrame([("the salt orchard",), ("the slat orchard",)], "text string"))
    plan = pairs._jdf.queryExecution().sparkPlan().toString()
    assert "SortMergeJoin [key#" in plan
    assert [tuple(r) for r in pairs.collect()] == [("the salt orchard", "the slat orchard", 2)]


def test_the_rarer_spelling_is_the_misspelled_one(spark):
    names = ["The Salt Orchard"] * 3 + ["the salt  orchard", "The Slat Orchard", "the sall orchard", "Volume 1 of Tales", "Volume 2 of Tales", "Dune", "Done", None]
    found = {tuple(r) for r in likely_misspellings(spark.createDataFrame([(n,) for n in names], "title string")).collect()}
    assert found == {("The Slat Orchard", "The Salt Orchard", 2), ("the sall orchard", "The Salt Orchard", 1)}


def test_titles_of_one_time_do_not_follow_each_other(spark):
    rows = [("u1", "A", "1"), ("u1", "B", "1"), ("u1", "C", "2"), ("u1", "A", "3"), ("u2", "A", "5"), ("u2", "C", "30000000"), ("u2", "D", "30000001"), ("u3", "A", "9")]
    table = spark.createDataFrame([(u, t, f"{len(s):010d}{s}") for u, t, s in rows], "user_id string, item string, time string")
    found = sorted(map(tuple, next_liked(table).collect()))
    assert found == [("A", 1, "C", 2, 1.0), ("B", 1, "C", 1, 1.0), ("C", 1, "D", 1, 1.0)]


def scored(spark, readers):
    rows = [(name, f"u{i}", hits, weight) for i, (weight, model, best) in enumerate(readers) for name, hits in (("model", model), ("bestsellers", best))]
    return spark.createDataFrame(rows, "recommender string, user_key string, hits long, weight long")


@pytest.mark.parametrize("n", [12, 300])
def test_intervals_equal_redrawing_readers(spark, n):
    rng = np.random.default_rng(n)
    readers = [(int(rng.integers(1, 6)), int(rng.integers(0, 4)), int(rng.integers(0, 3))) for _ in range(n)]
    found = {r["measure"]: r for r in intervals(scored(spark, readers)).collect()}
    lists, model, best = np.array([(w, w * m, w * b) for w, m, b in readers]).T
    drawn = rng.multinomial(n, np.full(n, 1 / n), 40_000)
    values = {"model": drawn @ model / (drawn @ lists), "bestsellers": drawn @ best / (drawn @ lists)}
    values["difference"] = values["model"] - values["bestsellers"]
    for name, redrawn in values.items():
        low, high = np.percentile(redrawn, [2.5, 97.5])
        assert abs(found[name]["low"] - low) < 0.1 * (high - low) and abs(found[name]["high"] - high) < 0.1 * (high - low)
    assert found["difference"]["mean_hits"] == pytest.approx((model.sum() - best.sum()) / lists.sum())


def test_few_readers_have_no_interval(spark):
    rows = intervals(scored(spark, [(1, 2, 0)] * 9)).collect()
    assert {(r["measure"], r["mean_hits"], r["low"], r["high"]) for r in rows} == {("model", 2.0, None, None), ("bestsellers", 0.0, None, None), ("difference", 2.0, None, None)}
    assert intervals(scored(spark, [(1, 1, 1)]).where("false")).collect() == []


def test_unknown_readers_and_titles_get_the_mean(spark):
    known = spark.createDataFrame([(f"u{i}", f"t{j}", 5 if (i + j) % 2 else 1) for i in range(12) for j in range(12) if (i + 2 * j) % 5], "user_id string, title string, score int")
    asked = spark.createDataFrame([("u5", "t5", 1), ("u5", "t10", 5), ("new", "t5", 0), ("u5", "new", 0)], "user_id string, title string, score int")
    found = {(r["user_id"], r["title"]): r["prediction"] for r in predict_scores(known, asked).collect()}
    mean = known.agg({"score": "avg"}).first()[0]
    assert found["u5", "t5"] < 2 and found["u5", "t10"] > 4
    assert found["new", "t5"] == found["u5", "new"] == pytest.approx(mean)
