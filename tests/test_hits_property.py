"""Property: both hit counters equal a brute-force multiset intersection."""

from __future__ import annotations

from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corec.operators.scoring import count_hits, normalize_titles, score_lists

# Made-up titles that differ only by spaces or case, so whitespace removal collides some.
TITLES = st.sampled_from(["A B", "AB", "a b", "C", " C", "Dune", "Du ne", "dune"])


def brute_force(recs, items):
    strip = [t.replace(" ", "") for t in recs], [t.replace(" ", "") for t in items]
    return sum((Counter(strip[0]) & Counter(strip[1])).values())


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.lists(TITLES, min_size=1, max_size=4), st.lists(TITLES, min_size=2, max_size=6)),
                min_size=1, max_size=20))
def test_hit_counters_match_brute_force(spark, cases):
    rows = [(f"u{i}", recs, items) for i, (recs, items) in enumerate(cases)]
    df = spark.createDataFrame(rows, "user_key string, recs array<string>, items array<string>")
    direct = normalize_titles(df, ["recs", "items"]).select(
        "user_key", count_hits(F.col("recs"), F.col("items")).alias("hits")).collect()
    scored = score_lists(df.select("user_key", "recs"), df.select("user_key", F.col("items").alias("titles")),
                         ["recs"], extra_hit_max_size=None).collect()
    expected = {f"u{i}": brute_force(recs, items) for i, (recs, items) in enumerate(cases)}
    assert {r["user_key"]: r["hits"] for r in direct} == expected
    assert {r["user_key"]: r["hits"] for r in scored} == expected
