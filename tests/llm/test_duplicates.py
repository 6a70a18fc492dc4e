"""Near duplicates, repeated lines and benchmark copies against brute force. All texts are invented."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from corec.llm import decontamination, line_runs, simhash
from corec.llm.components import connected_components
from corec.plans.common import Stages
from tests.llm.odd_rows import ODD, documents


def roots_of(n, links):
    parent = list(range(n))
    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x
    for a, b in links:
        a, b = sorted((find(a), find(b)))
        parent[b] = a
    return [find(i) for i in range(n)]


def test_components_of_chains_stars_and_loops(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(40)] + [(50, i) for i in range(51, 90)] + [(95, 95)] + [(rng.randrange(100, 160), rng.randrange(100, 160)) for _ in range(40)]
    roots = roots_of(160, links)
    found = {r["node"]: r["root"] for r in connected_components(spark.createDataFrame(links, "a long, b long"), Stages(spark, "test")).collect()}
    assert found == {i: roots[i] for pair in links if pair[0] != pair[1] for i in pair}


@pytest.mark.parametrize("part", [64, 4096])
def test_index_links_all_near_fingerprints(spark, monkeypatch, part):
    monkeypatch.setattr(simhash, "NODE_PART", part)  # small parts: crowded nodes are cut and meet pairwise
    rng = np.random.default_rng(4)
    far = rng.integers(0, 2**63, 400, dtype=np.uint64)
    crowd = np.bitwise_xor.reduce(np.uint64(1) << rng.integers(0, 64, (600, 5), dtype=np.uint64), axis=1)
    values = np.unique(np.concatenate((far, far ^ np.uint64(0b1011), crowd)))
    near = [(i, j) for i in range(len(values)) for j in (i + 1 + np.flatnonzero(np.bitwise_count(values[i + 1:] ^ values[i]) <= 4)).tolist()]
    place = {int(v): i for i, v in enumerate(values.view(np.int64))}
    rows = spark.createDataFrame([(v,) for v in place], "fingerprint long")
    links = [(place[r["a"]], place[r["b"]]) for r in simhash.near_links(rows, 4, Stages(spark, "test")).collect()]
    assert set(map(tuple, map(sorted, links))) <= set(near)
    assert roots_of(len(values), links) == roots_of(len(values), near)
    assert len(links) < 20 * len(values)


def test_near_duplicates_of_odd_documents(spark):
    text = " ".join(f"w{i}" for i in range(400))
    rows = [*ODD, (8, text), (9, text + " tail"), (10, text.upper())]
    found = {(r["doc_id"], r["fingerprint"]): r["component_id"] for r in simhash.near_duplicates(documents(spark, rows)).collect()}
    by_id = {i: c for (i, _), c in found.items()}
    assert by_id[1] == by_id[2] == by_id[3] == 1 and by_id[8] == by_id[9] == by_id[10] == 8 and by_id[None] is None
    docs = documents(spark, rows)
    kept = simhash.keep_one_of_each(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.select("doc_id").distinct().collect()) == [0, 1, 4, 5, 6, 7, 8]
    assert simhash.near_duplicates(documents(spark, [])).count() == 0


def plain_copies(rows, least):
    """Lines to remove from each text: all of every run of at least ``least`` words that stands earlier too, however long."""
    removed, places = defaultdict(set), defaultdict(list)
    for i, text in sorted(set(rows), key=lambda r: (r[0] is None, r[0] or 0)):
        lines = (text or "").split("\n")
        for start, line in enumerate(lines):
            for other, at in places[line]:
                most = len(lines) if other is not lines else start - at  # a copy starts after its original has ended
                size = next((k for k, (x, y) in enumerate(zip(lines[start:], other[at:])) if x != y or k == most), min(len(lines) - start, len(other) - at, most))
                if sum(len(x.split()) for x in lines[start:start + size]) >= least:
                    removed[i, text] |= set(range(start, start + size))
            places[line].append((lines, start))
    return removed


def test_line_runs_equal_brute_force(spark):
    rng = random.Random(8)
    rows = [(i, "\n".join(rng.choices(["a b c", "d e", "f", "", "g h i j", "k l m n o p", f"own {i}"], k=rng.randint(0, 14)))) for i in range(150)]
    rows += [(i + 500, t) for i, t in rows[:40]]
    expected = plain_copies(rows, 6)
    for row in line_runs.remove_later_copies(documents(spark, rows), min_words=6).collect():
        text = dict(rows)[row["doc_id"]]
        assert row["removed_lines"] == sorted(expected[row["doc_id"], text])
        assert row["text"] == "\n".join(x for k, x in enumerate(text.split("\n")) if k not in row["removed_lines"])


def test_later_copies_lose_the_end_of_a_passage_too(spark):
    passage = "\n".join(" ".join(f"{name}{i}" for i in range(count)) for name, count in (("a", 5), ("b", 60), ("c", 45), ("d", 0), ("e", 3)))
    rows = [(1, f"one\n{passage}\ntwo"), (2, f"three\n{passage}\nfour")]
    assert {r["doc_id"]: r["text"] for r in line_runs.remove_later_copies(documents(spark, rows)).collect()} == {1: rows[0][1], 2: "three\nfour"}


def test_many_blank_lines_between_words(spark):
    # Made-up text in which a passage of fifty words spans 15,000 lines, and each of these starts such a passage.
    text = ("\n" * 300).join(f"w{i}" for i in range(400))
    found = {r["doc_id"]: r for r in line_runs.remove_later_copies(documents(spark, [(1, text), (2, text), (3, f"own\n{text}\nend")])).collect()}
    assert found[1]["text"] == text and found[2]["text"] == "" and found[3]["text"] == "own\nend"
    assert found[3]["removed_lines"] == list(range(1, text.count("\n") + 2))


def test_line_runs_of_odd_documents(spark):
    docs = documents(spark, [*ODD, (8, "word " * 60_000)])
    found = {(r["doc_id"]): r["text"] for r in line_runs.remove_later_copies(docs).collect()}
    assert found[8] == "" and found[5] == "word " * 60_000 and found[1] is None
    assert 8 not in {r["doc_id"] for r in line_runs.remove_later_copies(docs, keep_emptied=False).collect()}
    assert line_runs.remove_later_copies(documents(spark, [])).count() == 0


def test_benchmark_copies(spark):
    rng = random.Random(6)
    text = lambda n: " ".join(f"v{rng.randrange(10**6)}" for _ in range(n))
    items = [(i, text(rng.randint(30, 90))) for i in range(20)] + [(90, None), (91, "too short"), (92, "")]
    edited = items[3][1].split()[2:]
    rows = [(1, f"{text(50)}\n{items[0][1].upper()} {text(9)}"), (2, text(300)), (3, items[1][1]), (4, f"{items[1][1]} {text(5)} {items[2][1]}"),
            (5, " ".join(edited)), (6, " ".join(items[4][1].split()[:12]) + " " + text(60)), *[(i and i + 10, t) for i, t in ODD]]
    docs, benchmark = documents(spark, rows), spark.createDataFrame(items, "item_id long, text string")
    found = decontamination.find_passages(docs, benchmark).collect()
    assert {(r["key_id"], r["item_id"]) for r in found} == {(1, 0), (3, 1), (4, 1), (4, 2), (5, 3)}
    assert {r["start"] for r in found if r["key_id"] == 1} == {50}
    clean = decontamination.drop_contaminated(docs, benchmark)
    assert clean.columns == docs.columns and clean.count() == len(rows) - 4
    assert decontamination.find_passages(docs.limit(0), benchmark).count() == 0


def most_alike(text, item):
    """The highest similarity between an item and any window of its size, by counted shingles of five words."""
    def cut(t):
        words = t.lower().split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    doc, wanted = cut(text), cut(item)
    sides = [(Counter(doc[i:i + len(wanted)]), Counter(wanted)) for i in range(max(len(doc) - len(wanted), 0) + 1)]
    return max((a & b).total() / (a | b).total() for a, b in sides)


def test_benchmark_copies_equal_brute_force_over_all_windows(spark):
    rng = random.Random(12)
    text = lambda n: [f"v{rng.randrange(3000)}" for _ in range(n)]
    opening = text(12)  # all items begin alike
    items = [opening + text(rng.randint(10, 120)) for _ in range(25)]
    rows = []
    for i in range(300):
        copy = list(rng.choice(items))
        for _ in range(rng.randint(0, 5)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = text(rng.randint(0, 2))
        rows.append((i if i % 50 else None, " ".join(text(rng.randint(0, 40)) + copy + text(rng.randint(0, 40)))))
    rows += rows[:20]  # repeated rows
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    key = {r["key_text"]: r["text"] for r in documents(spark, rows).select("text", F.xxhash64("text").alias("key_text")).collect()}
    found = [(key[r["key_text"]], r["item_id"]) for r in decontamination.find_passages(documents(spark, rows), benchmark).collect()]
    expected = {(t, i) for _, t in rows for i, item in enumerate(items) if most_alike(t, " ".join(item)) >= 0.8}
    assert len(found) == len(set(found)) and set(found) <= expected
    assert len(expected) > 100 and len(found) >= 0.98 * len(expected)


def test_index_searches_many_nodes_at_once():
    rng = np.random.default_rng(9)
    sizes = [1, 2, 3, 5, 17, 64, 300, 1, 4]
    node = np.repeat(np.arange(len(sizes)), sizes)
    flips = np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, (len(node), 4), dtype=np.uint64), axis=1)
    values = rng.integers(0, 2**63, len(sizes), dtype=np.uint64)[node] ^ flips  # any two of a node differ in up to eight bits
    place = {int(v): i for i, v in enumerate(values)}
    assert len(place) == len(values)
    near = [(i, j) for i in range(len(node)) for j in range(i) if node[i] == node[j] and int(values[i] ^ values[j]).bit_count() <= 4]
    a, b = simhash.GrayIndex(node, values).links(4)
    links = [(place[int(x)], place[int(y)]) for x, y in zip(a, b, strict=True)]
    assert {tuple(sorted(x, reverse=True)) for x in links} <= set(near)
    assert roots_of(len(node), links) == roots_of(len(node), near)
    assert len(links) < len(node)
