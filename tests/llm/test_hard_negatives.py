"""Hard negatives against plain comparison of all vectors. All vectors are drawn for the tests."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from corec.llm import hard_negatives
from corec.llm.hard_negatives import SEGMENTS, mine, summarize

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id string, score string, vector string"


def plain(rows, positives=5, negatives=5, least=80):
    """The same result by scoring every anchor against every row, without bounds or blocks."""
    usable = [(i, [math.floor(256 * float(np.float32(x))) for x in v], label) for i, v, label in rows
              if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    found = []
    for a, vector, label in {(i, tuple(v), label) for i, v, label in usable if i % 100 == 0}:
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, v, other in usable if i != a and len(v) == len(vector))
        for p_score, p, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(n, s) for s, n, other in scored if other != label and least * p_score >= 100 * s >= 100 * p_score]
            found += [(a, p, rank, n, -p_score, -s) for rank, (n, s) in enumerate(fits[:negatives], 1)]
    return sorted(found)


def mined(spark, rows, **options):
    table = spark.createDataFrame([(*row, "x", "x", "x") for row in rows], SCHEMA)
    return sorted(map(tuple, mine(table, F.col("vec_id") % 100 == 0, **options).collect()))


def clustered(rng, n, width, labels=4):
    """Vectors around a few centres, whose labels mostly follow the centre."""
    centres = rng.normal(size=(6, width))
    own = rng.integers(0, 6, n)
    vectors = centres[own] + 0.3 * rng.normal(size=(n, width))
    return [(i, v.tolist(), int((c + (rng.random() < 0.3)) % labels)) for i, (v, c) in enumerate(zip(vectors, own, strict=True))]


@pytest.mark.parametrize("width", [5, 48])
def test_equals_comparing_all_rows(spark, monkeypatch, width):
    monkeypatch.setattr(hard_negatives, "ROW_BLOCK", 64)
    monkeypatch.setattr(hard_negatives, "ANCHOR_BLOCK", 2)
    rows = clustered(np.random.default_rng(width), 600, width)
    expected = plain(rows)
    assert expected and mined(spark, rows) == expected
    assert mined(spark, rows, positives=2, negatives=3, least_percent=95) == plain(rows, 2, 3, 95)


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (0, [1.0, 0.5], 1), (0, [0.5, 1.0], 2), (1, [1.0, 0.5], 1), (2, [1.0, 0.5], 2), (3, [1.0, 0.5], 2), (3, [1.0, 0.5], 2),
            (4, [nan, 1.0], 2), (5, [inf, 1.0], 2), (6, [None, 1.0], 2), (7, None, 2), (8, [2.0, 2.0], None), (None, [1.0, 0.5], 2),
            (9, [1.0, 0.5, 3.0], 2), (100, [], 1), (101, [], 1), (102, [], 2), (200, [-1.0, -1.0], 7), (300, [0.9, 0.5], 3), (301, [0.9, 0.4], 3)]
    got = mined(spark, rows)
    assert got == plain(rows)
    assert (0, 1, 1, 2, 81920, 81920) in got and (100, 101, 1, 102, 0, 0) in got
    assert mined(spark, []) == []


def test_summaries_bound_every_score():
    rng = np.random.default_rng(3)
    a, b = np.floor(rng.normal(size=(2, 300, 32)) * 100)
    widths = []
    for segments in SEGMENTS:
        own, other = summarize(a, segments), summarize(b, segments)
        means, spread = own[:, :segments] @ other[:, :segments].T, own[:, segments:] @ other[:, segments:].T
        assert (np.abs(a @ b.T - means) <= spread + 1e-6).all()
        widths.append(spread.mean())
    assert widths == sorted(widths, reverse=True)  # more segments, closer bounds
