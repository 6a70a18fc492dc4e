"""Turn raw documents into encoded training data, in five stages.

Each stage works on all documents that the one before it kept. Between stages the
documents are stored as Parquet, so a lost executor repeats part of one stage only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.llm import decontamination, line_runs, quality, simhash, tokens
from corec.llm.jobs import tokenizer_file
from corec.llm.rows import read_table
from corec.plans.common import Stages


def _counted(docs: DataFrame) -> DataFrame:
    """Documents with ``n_chars``, where they have it, brought up to date with their texts."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def filter_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, and their hosts' boilerplate lines from the others.

    Null and empty texts are rejected. Rows that repeat both id and text are judged alike.
    """
    return _counted(quality.apply_rules(docs))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Delete later copies of passages, and documents of which nothing else is left.

    The copy in the document with the smallest id stays; documents without an id come last.
    Rows that repeat both id and text count as one document. Null texts stay as they are.
    """
    return _counted(line_runs.remove_later_copies(docs, keep_emptied=False).drop("removed_lines"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates, the one with the smallest id.

    Rows that repeat both id and text stay together. Texts without words are near duplicates of each other.
    """
    return simhash.keep_one_of_each(docs, shingle_words=4, distance=4)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark.

    Null texts, and texts or benchmark items of fewer than five words, never match.
    """
    return decontamination.drop_contaminated(docs, read_table(spark, data_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document, with the digest of the text that they decode to.

    A null text counts as empty and has no ids. Each row gives one row. The ids are stored
    before they are decoded, so that each core runs one Python worker at a time, not two.
    """
    tokenizer = tokens.read_tokenizer(tokenizer_file())
    decoded = tokens.decode(Stages(spark, "encoding").store(tokens.encode(docs, tokenizer)), tokenizer)
    return decoded.select("doc_id", "ids", F.size("ids").cast("long").alias("n_tokens"), F.sha2("text", 256).alias("decoded_sha256"))


STAGES = [
    ("quality rules", filter_quality),
    ("line deduplication", remove_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The table ``documents`` after all stages. Of the stored stages only the last one stays."""
    stages = Stages(spark, "corpus")
    (_, first), *others = STAGES
    docs = stages.store(first(spark, read_table(spark, data_dir, "documents"), data_dir))
    for _, stage in others:
        kept = stages.store(stage(spark, docs, data_dir))
        stages.remove(docs)
        docs = kept
    return docs
