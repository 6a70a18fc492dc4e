"""The corpus pipeline on a small table with one document for each stage to act on. All texts are made up."""

from __future__ import annotations

import hashlib
import random

import corpus_pipeline
from corec.llm.rows import read_table


def test_each_stage_does_its_part(spark, tmp_path):
    rng = random.Random(12)
    text = lambda n: "\n".join(" ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(10**5)}" for _ in range(20)) for _ in range(n // 20))
    clean = {i: text(200) for i in range(1, 13)}
    passage, item = text(80), text(60).replace("\n", " ")
    rows = [*clean.items(), (20, "too short"), (21, "again and again " * 60), (22, None), (23, ""),
            (30, f"{text(100)}\n{passage}\n{text(100)}"), (31, f"{text(100)}\n{passage}\n{text(100)}"),
            (40, clean[1]), (41, clean[2].replace("\n", " ").upper()), (50, f"{text(100)}\n{item}\n{text(40)}"), (None, text(200))]
    table = spark.createDataFrame([(i, t, "en", f"host{(i or 0) % 3}", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    table.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item), (2, text(60))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    docs, kept = read_table(spark, str(tmp_path), "documents"), {}
    for step, (name, stage) in enumerate(corpus_pipeline.STAGES):
        docs = stage(spark, docs, str(tmp_path))
        if name != "encoding":
            assert docs.columns == table.columns
        docs.write.parquet(f"{tmp_path}/step{step}")
        docs = spark.read.parquet(f"{tmp_path}/step{step}")
        kept[name] = {r["doc_id"] for r in docs.select("doc_id").collect()}
    everything = {i for i, _ in rows}
    assert everything - kept["quality rules"] == {20, 21, 22, 23}
    assert kept["quality rules"] - kept["line deduplication"] == {40}
    assert kept["line deduplication"] - kept["near-duplicate removal"] == {41}
    assert kept["near-duplicate removal"] - kept["benchmark decontamination"] == {50}
    assert kept["encoding"] == {*clean, 30, 31, None}

    encoded = {r["doc_id"]: r for r in docs.collect()}
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    assert all(encoded[i]["decoded_sha256"] == digest(t) and encoded[i]["n_tokens"] == len(encoded[i]["ids"]) for i, t in clean.items())
    assert encoded[30]["decoded_sha256"] == digest(dict(rows)[30])
    assert encoded[31]["decoded_sha256"] == digest(dict(rows)[31].replace(f"{passage}\n", ""))


def test_an_empty_table_gives_an_empty_result(spark, tmp_path):
    spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
