"""Frequent pairs against exact counts."""

from __future__ import annotations

from corec.operators.approx import frequent_pairs
from corec.operators.pairs import coliked_pair_counts
from corec.plans import approximate, model


def test_frequent_pairs_bounds(spark, data_root, tmp_path):
    folder = f"{data_root}/sf0.01"
    exact = {(r["item"], r["neighbor"]): r["pair_count"]
             for r in model.coliked_pair_counts_job(spark, folder, str(tmp_path / "e")).collect()}
    total = sum(exact.values())
    phi, eps = 1e-4, 1e-5
    got = {(r["item"], r["neighbor"]): r["est_count"] for r in approximate.frequent_title_pairs_approx(spark, folder).collect()}
    assert {p for p, c in exact.items() if c >= phi * total} <= set(got)
    assert all(exact[p] >= (phi - eps) * total for p in got)
    assert all(abs(got[p] - exact[p]) <= eps * total for p in got)


def test_without_a_threshold_every_pair_is_counted(spark):
    rows = [(f"u{j}", f"t{(j + k) % 9}") for j in range(20) for k in range(3)]
    df = spark.createDataFrame(rows, "basket string, item string")
    assert sorted(map(tuple, frequent_pairs(df, phi=0.0).collect())) == sorted(map(tuple, coliked_pair_counts(df).collect()))
