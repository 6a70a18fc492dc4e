"""The learned quality score: accuracy on held-out texts, and its handling of odd rows. All texts are made up."""

from __future__ import annotations

import numpy as np

from corec.llm.histogram_trees import HistogramTrees
from corec.llm.text_quality import measure, score_documents, statistics, train
from tests.llm.odd_rows import ODD, documents

WORDS = "the of river stone and walks under green light with morning paper toward a house where quiet people read".split()


def invented(rng, good):
    words = [str(rng.choice(WORDS)) for _ in range(rng.integers(5, 120))]
    if not good:
        kind = rng.integers(0, 3)
        words = [[w + "$$%" for w in words], [w.upper() + "!!" for w in words], words[:2] * len(words)][kind]
    return " ".join(words) + "."


def test_held_out_texts_are_told_apart(spark):
    rng = np.random.default_rng(1)
    truth = {i: int(rng.random() < 0.8) for i in range(900)}
    docs = documents(spark, [(i, invented(rng, good)) for i, good in truth.items()] + [(i and i + 1000, text) for i, text in ODD])
    labels = spark.createDataFrame([(i, good) for i, good in truth.items() if i < 600] + [(600, None), (601, 7), (None, 1), (5000, 0)], "doc_id long, label int")
    scores = {}
    for doc_id, score in score_documents(docs, labels).collect():
        scores.setdefault(doc_id, set()).add(score)
    unseen = [i for i in truth if i >= 600]
    assert np.mean([(next(iter(scores[i])) >= 0.5) == truth[i] for i in unseen]) > 0.97
    assert all(0 <= s <= 1 for found in scores.values() for s in found)
    assert scores[1001] == scores[1002]  # a null text scores like an empty one


def test_without_two_classes_the_share_decides(spark):
    docs = documents(spark, ODD)
    none = spark.createDataFrame([], "doc_id long, label int")
    assert {r["score"] for r in score_documents(docs, none).collect()} == {0.5}
    ones = spark.createDataFrame([(5, 1), (6, 1)], "doc_id long, label int")
    assert {round(r["score"], 3) for r in score_documents(docs, ones).collect()} == {0.833}
    assert score_documents(documents(spark, []), ones).collect() == []


def test_the_sample_of_labels_ignores_row_order(spark):
    rng = np.random.default_rng(2)
    rows = [(i, invented(rng, i % 3 > 0)) for i in range(200)]
    labels = [(i, int(i % 3 > 0)) for i in range(200)]
    x = np.array([statistics(text) for _, text in rows])
    models = [train(measure(documents(spark, r)), spark.createDataFrame(l, "doc_id long, label int"), most=100).score(x)
              for r, l in ((rows, labels), (rows[::-1], labels[::-1]))]
    assert (models[0] == models[1]).all()


def test_trees_follow_their_arrays_one_row_at_a_time():
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 6))
    y = ((x[:, 0] > 0) ^ (x[:, 3] > 0.5)).astype(float)
    model = HistogramTrees(trees=30, depth=3).fit(x, y)

    def plain(row):
        total = model.start
        for feature, threshold, value in zip(model.feature, model.threshold, model.value, strict=True):
            node = 0
            while node < len(feature):
                node = 2 * node + 1 + (row[feature[node]] > threshold[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))

    assert np.allclose(model.score(x), [plain(row) for row in x])
    assert ((model.score(x) > 0.5) == y).mean() > 0.95
