"""Find passages of a benchmark in documents by SimHash windows, then check them exactly.

Texts are compared by their shingles of five words. A similar text holds at least one of an
item's rarest shingles, so only documents with one of these are searched, and only for that
item. A document's windows have the size of the item and start where a shingle of both lines
up. Each window gets a SimHash fingerprint. Fingerprints of items are indexed by blocks of
bits: one more block than the allowed differing bits, so that two fingerprints within the
limit agree in a whole block. Candidates within the limit are verified by the exact
similarity of their shingles, each weighted by its count.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corec.llm.rows import keyed, own_columns, with_decisions
from corec.plans.common import Stages

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Texts with similarity 0.8 differ in ten bits on average, and in more than this many about once in a million.
RADIUS = 23
#: A benchmark index of at most so many rows is copied to every executor; a larger one is joined by shuffling.
INDEX_ROWS = 2_000_000


def shingles(text: Column) -> Column:
    """Hashes of a text's five-word shingles in order. Case and the kind of white space don't count."""
    words = F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[ \t-\r]+"), "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def joined(h: Column) -> Column:
        return F.transform(F.slice(h, 1, F.greatest(F.size(h) - (SHINGLE_WORDS - 1), F.lit(0))),
                           lambda first, i: F.xxhash64(first, *[F.get(h, i + k) for k in range(1, SHINGLE_WORDS)]))

    return F.get(F.transform(F.array(hashes), joined), F.lit(0))  # binds the hashes to a name, so they are computed once


def simhash() -> Column:
    """Aggregates a group's rows of ``hash`` and ``times`` to their SimHash.

    Each sum counts two bits at once, one in each half of a 64-bit number.
    """
    both = (1 << 32) + 1
    sums = [F.sum(F.shiftrightunsigned("hash", k).bitwiseAND(F.lit(both)) * F.col("times")) for k in range(32)]
    half = F.sum("times")
    low = [F.when(2 * s.bitwiseAND(F.lit((1 << 32) - 1)) > half, F.lit(1 << k)).otherwise(F.lit(0).cast("long")) for k, s in enumerate(sums)]
    high = [F.when(2 * F.shiftrightunsigned(s, 32) > half, F.lit((1 << (k + 32)) - ((1 << 64) if k == 31 else 0))).otherwise(F.lit(0).cast("long"))
            for k, s in enumerate(sums)]
    return reduce(Column.bitwiseOR, low + high)


def blocks(fingerprint: str) -> Column:
    """RADIUS + 1 blocks of two or three bits, as an array of (number, bits)."""
    edges = [round(64 * i / (RADIUS + 1)) for i in range(RADIUS + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(F.lit((1 << (b - a)) - 1)).alias("bits"))
                     for i, (a, b) in enumerate(zip(edges, edges[1:], strict=False))])


def rare_shingles(places: DataFrame, similarity: float) -> DataFrame:
    """(hash, item): of each item so many of its rarest shingles that every similar text holds one of them.

    A text with the given similarity lacks at most ``1 - similarity`` of an item's
    shingles, so one more than these are enough. Rare means in few items of the benchmark.
    """
    spread = places.groupBy("hash").agg(F.count_distinct("item").alias("items"))
    rank = F.row_number().over(Window.partitionBy("item").orderBy("items", "hash"))
    lacking = F.floor(F.col("n") * (1 - similarity) + 1e-6)  # the small term makes up for rounding
    return places.join(spread, "hash").withColumn("rank", rank).where(F.col("rank") <= lacking + 1).select("hash", "item").distinct()


def find_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row for each document and benchmark item of which it holds a copy.

    Columns: ``key_id`` and ``key_text`` of the document, ``item_id``, ``start``, the word
    at which the most similar window starts, from 0, ``differing_bits`` and ``similarity``.

    Texts of fewer than five words have no shingles and never match; null texts count as
    empty. Rows that agree in id and text give one result. Items with the same id count as
    one item with several texts, of which the most similar is reported.
    """
    stages = Stages(docs.sparkSession, "decontamination")
    items = stages.store(benchmark.select("item_id", shingles(benchmark["text"]).alias("hashes"))
                         .where(F.size("hashes") > 0).select("item_id", F.monotonically_increasing_id().alias("item"), F.size("hashes").alias("n"), "hashes"))
    places = stages.store(items.select("item", "n", F.posexplode("hashes").alias("item_place", "hash")))
    rare = stages.store(rare_shingles(places, similarity))
    small = F.broadcast if places.count() <= INDEX_ROWS else lambda index: index

    cut = docs.select(*keyed(docs, id_col, text_col), F.explode(shingles(docs[text_col])).alias("hash"))
    pairs = stages.store(cut.join(small(rare), "hash").select("key_id", "key_text", "item").distinct())
    wanted = pairs.groupBy("key_id", "key_text").agg(F.collect_list("item").alias("items"))
    text = F.col("doc")[text_col]
    held = stages.store(with_decisions(docs, wanted, id_col, text_col).where("decision is not null")
                        .select(F.col("doc")[id_col].alias("key_id"), F.xxhash64(text).alias("key_text"), "decision.items", shingles(text).alias("hashes"))
                        .dropDuplicates(["key_id", "key_text"]).withColumn("doc", F.monotonically_increasing_id()))

    start = F.greatest(F.lit(0), F.least(F.col("place") - F.col("item_place"), F.col("doc_n") - F.col("n")))
    starts = stages.store(held.select("doc", "items", F.size("hashes").alias("doc_n"), F.posexplode("hashes").alias("place", "hash"))
                          .join(small(places), "hash").where(F.array_contains("items", F.col("item")))
                          .select("doc", start.alias("start"), "n", "item").distinct())
    window = ["doc", "start", "n"]
    cuts = starts.groupBy("doc").agg(F.collect_set(F.struct("start", "n")).alias("windows"))
    inside = stages.store(held.join(cuts, "doc").select("doc", "hashes", F.explode("windows").alias("w"))
                          .select("doc", "w.start", "w.n", F.explode(F.slice("hashes", F.col("w.start") + 1, F.col("w.n"))).alias("hash"))
                          .groupBy(*window, "hash").agg(F.count("*").alias("times")))
    of_items = stages.store(places.groupBy("item", "hash").agg(F.count("*").alias("times")))

    windows = inside.groupBy(*window).agg(simhash().alias("fingerprint"), F.sum("times").alias("window_n"))
    marked = of_items.groupBy("item").agg(simhash().alias("item_fingerprint"))
    differing = F.bit_count(F.col("fingerprint").bitwiseXOR(F.col("item_fingerprint")))
    near = (starts.join(windows, window).withColumn("at", F.explode(blocks("fingerprint")))
            .join(marked.withColumn("at", F.explode(blocks("item_fingerprint"))), ["item", "at"])
            .where(differing <= RADIUS).select(*window, "item", "window_n", differing.alias("differing_bits")).distinct())

    common = (near.join(inside.withColumnRenamed("times", "window_times"), window).join(of_items, ["item", "hash"])
              .groupBy(*near.columns).agg(F.sum(F.least("times", "window_times")).alias("common")))
    close = F.col("common") / (F.col("n") + F.col("window_n") - F.col("common"))
    verified = common.withColumn("similarity", close).where(F.col("similarity") >= similarity)
    best = F.max_by(F.struct("start", "differing_bits", "similarity"), F.struct("similarity", -F.col("start")))
    return (verified.join(items.select("item", "item_id"), "item").groupBy("doc", "item_id").agg(best.alias("best"))
            .join(held.select("doc", "key_id", "key_text"), "doc").select("key_id", "key_text", "item_id", "best.*"))


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, text_col: str = "text") -> DataFrame:
    """Documents that hold no copy of a benchmark item."""
    found = find_passages(docs, benchmark, text_col=text_col).select("key_id", "key_text", F.lit(True).alias("found")).distinct()
    return with_decisions(docs, found, text_col=text_col).where("decision is null").select(*own_columns(docs))
