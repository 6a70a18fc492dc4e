"""Periodic runs against a plain search over all periods. All texts are made up."""

from __future__ import annotations

import re

import numpy as np

from corec.llm import periodic_runs
from corec.llm.periodic_runs import SuffixArray, WaveletTree, collapse, find_in_texts, find_periodic_runs, summarize_runs
from tests.llm.odd_rows import ODD, documents


def plain(words):
    """Runs by comparing the text with itself at every distance."""
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            stop = start
            while stop + period < len(words) and words[stop] == words[stop + period]:
                stop += 1
            if stop > start and stop + period - start >= max(6, 4 * period):
                found.setdefault((start, stop + period), period)
            start = stop + 1
    return sorted([start, stop - start, period] for (start, stop), period in found.items())


def invented(rng):
    """Words from a small vocabulary, with phrases repeated at random places."""
    words = []
    while len(words) < rng.integers(0, 150):
        phrase = rng.choice(list("abcde"), rng.integers(1, 14)).tolist()
        words += (phrase * 9)[:rng.integers(1, 7 * len(phrase) + 1)]
    return words


def test_equals_a_search_over_all_periods():
    rng = np.random.default_rng(5)
    texts = [invented(rng) for _ in range(1500)] + [["a"] * n for n in range(14)] + [list("ab" * 40), list("aab" * 30)]
    found = [runs.tolist() for runs in find_in_texts(texts)]
    assert found == [plain(words) for words in texts]
    assert sum(map(len, found)) > 1000
    assert [runs.tolist() for runs in find_in_texts([[], []])] == [[], []]


def test_every_run_keeps_one_period():
    words = list("xabcabcabcabcaby") + ["z"] * 7
    runs = find_in_texts([words])[0]
    assert runs.tolist() == [[1, 14, 3], [16, 7, 1]]
    assert "".join(collapse(words, runs)) == "xabcyz"


def test_blocks_and_their_occurrences():
    rng = np.random.default_rng(6)
    words = rng.integers(0, 3, 400)
    found = SuffixArray(words, np.full(400, 400))
    assert [tuple(words[i:]) for i in found.order] == sorted(tuple(words[i:]) for i in found.order)
    for size, blocks, low, high in found.blocks:
        for block, first, last in zip(blocks, low, high, strict=True):
            same = [i for i in range(401 - size) if (words[i:i + size] == words[block:block + size]).all()]
            assert sorted(found.order[first:last]) == same and len(same) > 1


def test_order_questions():
    rng = np.random.default_rng(7)
    values = rng.permutation(300)
    low = rng.integers(0, 300, 500)
    high = low + 1 + (rng.random(500) * (300 - low)).astype(int)
    limit = rng.integers(0, 300, 500)
    tree = WaveletTree(values)
    assert tree.count_below(low, high, limit).tolist() == [(values[a:b] < x).sum() for a, b, x in zip(low, high, limit, strict=True)]
    place = (rng.random(500) * (high - low)).astype(int)
    assert tree.smallest(low, high, place).tolist() == [np.sort(values[a:b])[k] for a, b, k in zip(low, high, place, strict=True)]


def test_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(periodic_runs, "WORDS_AT_ONCE", 50)
    found = sorted(map(tuple, find_periodic_runs(documents(spark, ODD)).collect()), key=str)
    expected = []
    for doc_id, text in ODD:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, 60_000, 1)] if doc_id == 5 else []
        expected.append((doc_id, runs, "word" if doc_id == 5 else " ".join(words)))
    assert [(i, [tuple(r) for r in runs], text) for i, runs, text in found] == sorted(expected, key=str)
    assert find_periodic_runs(documents(spark, [])).collect() == []


def test_summary_names_the_longest_run(spark):
    docs = documents(spark, [(1, "a a a a a a x b c b c b c b c y d d d d d d d d"), (2, "plain words")])
    rows = {r["doc_id"]: tuple(r)[1:6] for r in summarize_runs(find_periodic_runs(docs)).collect()}
    assert rows == {1: (3, 7, 8, 2, 4000), 2: (0, None, None, None, None)}
