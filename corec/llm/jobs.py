"""Jobs over stored tables: each takes (spark, data_dir) and returns its result.

The operators return texts, spans and decisions; the jobs add counts and digests, by which
two runs over large tables can be compared without moving the texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.llm import (
    chat_format, decontamination, line_runs, page_text, personal_data, quality, secret_scan, shards, simhash, spans, text_quality, tokens,
)
from corec.llm.rows import read_table


def tokenizer_file() -> str:
    """The default tokenizer: byte-level BPE in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def summarize_conversations(turns: DataFrame) -> DataFrame:
    """Format conversations and return what can be read back: turns, and the learned text."""
    read = chat_format.read_turns(chat_format.format_conversations(turns))
    every_turn = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(every_turn, 256).alias("turns_sha256"),
                       F.length("learned_text").cast("long").alias("loss_chars"), F.sha2("learned_text", 256).alias("loss_sha256"),
                       F.length("formatted").cast("long").alias("formatted_chars"))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the fixed formats, and all spans."""
    return _span_report(personal_data.find_personal_data(read_table(spark, data_dir, "documents")), personal_data.KINDS[:4])


def secrets_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document: counts of the fixed formats, and all spans."""
    return _span_report(secret_scan.find_secrets(read_table(spark, data_dir, "documents")), secret_scan.KINDS[:3])


def _span_report(found: DataFrame, kinds: tuple[str, ...]) -> DataFrame:
    return found.select("doc_id", *[spans.count_given(F.col("spans"), kind).alias(f"n_{kind}") for kind in kinds],
                        spans.given_digest(F.col("spans")).alias("base_sha256"), spans.span_text(F.col("spans")).alias("spans"))


def encode_documents(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every text, decode it again, and return the token count and digests of both."""
    tokenizer = tokens.read_tokenizer(tokenizer_path or tokenizer_file())
    decoded = tokens.decode(tokens.encode(docs, tokenizer), tokenizer)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def encoding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts of all documents, and digests of their ids and of the decoded texts."""
    return encode_documents(read_table(spark, data_dir, "documents"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality counts of every document, and whether it is kept."""
    judged = quality.judge(read_table(spark, data_dir, "documents"))
    return judged.select(F.col("key_id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicates_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fingerprint of every document, and the smallest id of its group of near duplicates."""
    found = simhash.near_duplicates(read_table(spark, data_dir, "documents"), shingle_words=4, distance=4)
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def sharding_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard of every document, out of 24 with nearly equal bytes, and its place there."""
    placed = shards.assign_shards(read_table(spark, data_dir, "documents"), 24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document that holds a copy of a benchmark item, with the item and how alike they are."""
    found = decontamination.find_passages(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
    return found.select(F.col("key_id").alias("doc_id"), "item_id", "start", "differing_bits", "similarity")


def line_deduplication(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of passages of fifty words or more."""
    cleaned = line_runs.remove_later_copies(read_table(spark, data_dir, "documents"))
    return cleaned.select("doc_id", "text", "removed_lines")


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page, and its length."""
    found = page_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def text_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The learned quality score of every document.

    A fifth of the ids, by their checksum, is held out from learning, so that the scores of
    those documents show how well the model does on texts it has not seen.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))
    labels = read_table(spark, data_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    scored = text_quality.score_documents(read_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))
