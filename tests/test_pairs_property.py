"""Property: blocked pair counting equals brute force for any baskets and block size."""

from __future__ import annotations

import itertools
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from corec.operators.pairs import coliked_pair_counts, item_pairs

ITEMS = st.sampled_from([f"t{i}" for i in range(12)] + ["", " t1", "T1"])


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), ITEMS), min_size=1, max_size=60), st.integers(1, 5))
def test_blocked_pairs_equal_brute_force(spark, memberships, block_size):
    df = spark.createDataFrame([(f"b{b}", i) for b, i in memberships], "basket string, item string")
    baskets = {}
    for b, i in memberships:
        baskets.setdefault(f"b{b}", set()).add(i)
    expected = Counter()
    expected_rows = Counter()
    for b, items in baskets.items():
        for pair in itertools.permutations(sorted(items), 2):
            expected[pair] += 1
            expected_rows[(b, *pair)] += 1
    counts = {(r["item"], r["neighbor"]): r["pair_count"]
              for r in coliked_pair_counts(df, block_size=block_size).collect()}
    assert counts == dict(expected)
    rows = Counter((r["basket"], r["item"], r["neighbor"]) for r in item_pairs(df, block_size=block_size).collect())
    assert rows == expected_rows
