"""Shards by bytes, and the main text of pages. All texts and pages are invented."""

from __future__ import annotations

import zlib

import numpy as np

from corec.llm.page_blocks import blocks
from corec.llm.page_model import PageMaker, examples, trained_labeller, vectors
from corec.llm.page_text import extract_main_text, main_texts
from corec.llm.shards import assign_shards, write_shards
from tests.llm.odd_rows import ODD, documents


def test_shards_are_even_and_numbered_without_gaps(spark):
    rows = [(i, "x" * (i * 37 % 900)) for i in range(3000)] + [(5000 + i, "one text that was copied often") for i in range(1500)]
    placed = assign_shards(documents(spark, rows), 6).toPandas()
    sizes = placed.groupby("shard")["size"].sum()
    assert len(placed) == len(rows) and len(sizes) == 6
    assert sizes.max() - sizes.min() <= 2 * 908 + 0.01 * sizes.mean()
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in placed.groupby("shard"))


def test_copies_of_a_text_stay_together(spark):
    rng = np.random.default_rng(9)
    texts = [f"{i} " + "y" * int(rng.integers(0, 400)) for i in range(700)] + ["z" * 6000]
    rows = [(i, text) for i, text in enumerate(texts + texts[:500] + texts[:300] + [None] * 900 + [""] * 900)]
    placed = assign_shards(documents(spark, rows), 8).toPandas()
    held = dict(rows)
    assert (placed.sort_values("doc_id")["size"] == [len(held[i] or "") + 8 for i in range(len(rows))]).all()
    assert (placed.sort_values("doc_id")["text_crc32"] == [zlib.crc32((held[i] or "").encode()) for i in range(len(rows))]).all()
    homes = placed.assign(text=placed["doc_id"].map(held)).dropna().groupby("text")["shard"].nunique()
    assert (homes.drop("") == 1).all()
    sizes = placed.groupby("shard")["size"].sum()
    assert sizes.max() - sizes.min() <= 2 * 6008
    assert all(sorted(part["slot"]) == list(range(len(part))) for _, part in placed.groupby("shard"))


def test_odd_documents_have_a_shard_and_files_keep_every_row(spark, out_dir):
    docs = documents(spark, ODD)
    placed = assign_shards(docs, 4).collect()
    assert len(placed) == len(ODD) and {r["shard"] for r in placed} <= set(range(4))
    assert sorted(r["size"] for r in placed) == sorted(len((t or "").encode()) + 8 for _, t in ODD)
    write_shards(docs, out_dir, 4)
    assert spark.read.parquet(out_dir).select("doc_id", "text").exceptAll(docs.select("doc_id", "text")).count() == 0
    assert assign_shards(documents(spark, []), 4).count() == 0


def test_blocks_of_broken_markup():
    found = [b.text for b in blocks("<title>no</title><p>a < b &amp c&#33;<br>d<p><b>e <i>f</i><script>'</p>'</script><li>g<!-- h --><td>i <a href='>'>j</a>")]
    assert found == ["a < b & c! d", "e f", "g", "i j"]
    assert blocks(None) == blocks("<div class='") == []


def test_hidden_elements_end_with_the_element_around_them():
    texts = lambda html: [b.text for b in blocks(html)]
    assert texts("<div><p>a <svg width='1'/> b</p><p>c</p></div>") == ["a", "b", "c"]
    for name in ("button", "select", "object", "svg"):
        assert texts(f"<div><p>a <{name}>no</p><p>b</p></div>c") == ["a", "b", "c"]
        assert texts(f"<ul><li>a <{name}>no<li>b</ul>c") == ["a", "b", "c"]
        assert texts(f"<p>a <{name}><div>no</div> no</{name}> b</p>") == ["a", "b"]
    assert texts("<p>a <button>no<p>b") == ["a", "b"]


def test_labels_of_unseen_layouts():
    pages, truth = examples(200, seed=77)
    right = np.concatenate([(s > 0.5) == t for s, t in zip(trained_labeller().score(pages), truth, strict=True)])
    assert right.mean() > 0.98


def test_main_text_of_pages(spark):
    page = ("<html><head><title>t</title></head><body><nav><ul><li><a href='/a'>Home</a></li></ul></nav><article><h1>Title of it</h1>"
            "<p>First  part\nof text.</p><p>Second part.</p></article><footer>&copy; someone &middot; all rights</footer></body></html>")
    rows = [(1, "u", page, "x"), (1, "u", page, "x"), (2, None, None, "x"), (None, "v", "", "x"), (3, "w", "<nav><a href='/'>Home</a></nav>", "x")]
    found = extract_main_text(spark.createDataFrame(rows, "page_id long, url string, html string, text string"))
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, [
        *[(1, "u", "Title of it\nFirst part of text.\nSecond part.")] * 2, (2, None, ""), (None, "v", ""), (3, "w", "")]))


def test_plain_text_is_its_own_main_text():
    assert main_texts(["just  words\n&amp; more", "<p></p>", None, ""], trained_labeller()) == ["just words & more", "", "", ""]


def test_long_pages_are_read_in_stretches():
    maker, labeller = PageMaker(5), trained_labeller()
    for page in (blocks(maker.page()) for _ in range(6)):
        assert np.allclose(labeller.score_long(page, 7), labeller.score([vectors(page)])[0], atol=1e-5)
