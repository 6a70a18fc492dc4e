"""Delete repeated runs of lines, keeping the first copy of each.

Each document is a sequence of line ids. A suffix array over all these sequences puts equal
runs side by side. It is built by prefix doubling: suffixes are ranked by their first
line, and each round ranks them by twice as many lines, from the rank of a suffix and the
rank of the one that starts where its first half ends. Spark sorts the distinct pairs of
ranks, and their order gives the new ranks. A suffix whose rank is unique repeats nothing
and leaves the array.

Suffixes with a longest common prefix of at least ``min_words`` words form an interval of
the array. The interval's first suffix in document order is the original, and the common
lines at every other one are a later copy. It is enough to compare the runs that just reach
``min_words``, counted forward from their first line or backward from their last. Every line
of a longer repeated run lies in one of these that is repeated with it.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from corec.llm.quality import without_lines
from corec.llm.rows import keyed, map_rows, own_columns, with_decisions
from corec.plans.common import Stages

MIN_WORDS = 50


def line_ids(text: str | None, min_words: int) -> list[tuple[int, int, int]]:
    """(hash, reach, far) of each line. ``reach`` is the number of lines from this one on that
    hold ``min_words`` words together, and up to ``far`` lines they would not without this
    one. Both are 0 where the rest of the text has fewer words."""
    lines = (text or "").encode().split(b"\n")
    words = np.cumsum([0, *(len(line.split()) for line in lines)])
    ends = np.searchsorted(words, words[:-1] + max(min_words, 1))
    furthest = np.maximum(ends, np.append(ends[1:], len(lines) + 1) - 1)
    reach, far = (np.where(ends <= len(lines), x - np.arange(len(lines)), 0).tolist() for x in (ends, furthest))
    return [(xxhash.xxh64_intdigest(line) - (1 << 63), r, f) for line, r, f in zip(lines, reach, far, strict=True)]


def _ranked(pairs: DataFrame, stages: Stages) -> DataFrame:
    """(doc, line, reach, far, rank) of the suffixes whose (first, second) is not unique.

    Ranks follow the order of the pairs, with gaps.
    """
    repeated = pairs.groupBy("first", "second").agg(F.count("*").alias("times")).where("times > 1")
    ranks = stages.store(repeated.orderBy("first", "second").select("first", "second", F.monotonically_increasing_id().alias("rank")))
    ranked = stages.store(pairs.join(ranks, ["first", "second"]).select("doc", "line", "reach", "far", "rank"))
    stages.remove(ranks)
    return ranked


def later_copies(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key_id, key_text, removed): for documents with later copies, the numbers of their lines, from 0."""
    stages = Stages(docs.sparkSession, "line-runs")
    texts = stages.store(map_rows(docs.select(*keyed(docs, id_col, text_col), docs[text_col].alias("whole")),
                                  lambda: lambda key_id, key_text, text: (key_id, key_text, line_ids(text, min_words)),
                                  "key_id long, key_text long, lines array<struct<hash:long,reach:int,far:int>>")
                         .dropDuplicates(["key_id", "key_text"]).orderBy(F.col("key_id").asc_nulls_last(), "key_text")
                         .select(F.monotonically_increasing_id().alias("doc"), "key_id", "key_text", "lines"))
    first_lines = texts.select("doc", F.posexplode("lines").alias("line", "x")).select(
        "doc", "line", "x.reach", "x.far", F.col("x.hash").alias("first"), F.lit(0).cast("long").alias("second"))
    suffixes = _ranked(first_lines, stages)
    length, runs, array = 1, None, [suffixes]
    while True:
        # A run of up to twice the ranked length is named by the ranks of its two overlapping ends.
        reaches = F.sequence(F.greatest("reach", F.lit(length)), F.least("far", F.lit(2 * length - 1)))
        ending = (suffixes.where((F.col("far") >= length) & (F.col("reach") < 2 * length))
                  .select("doc", "line", "rank", F.explode(reaches).alias("reach")))
        last = suffixes.select("doc", F.col("line").alias("at"), F.col("rank").alias("last"))
        named = (ending.withColumn("at", F.col("line") + F.col("reach") - length).join(last, ["doc", "at"])
                 .select("doc", "line", "reach", "rank", "last", F.lit(length).alias("length")))
        runs = named if runs is None else runs.unionByName(named)
        if suffixes.where(F.col("far") >= 2 * length).isEmpty():
            break
        second = suffixes.select("doc", (F.col("line") - length).alias("line"), F.col("rank").alias("second"))
        suffixes = _ranked(suffixes.withColumnRenamed("rank", "first").join(second, ["doc", "line"]), stages)
        array.append(suffixes)
        length *= 2
    runs = stages.store(runs)
    stages.remove(*array)
    name = ["length", "reach", "rank", "last"]
    # Stored, so that the join can split the rows of a run that very many documents share.
    originals = stages.store(runs.groupBy(*name).agg(F.min(F.struct("doc", "line")).alias("original"), F.count("*").alias("times")).where("times > 1"))
    # Within one document, a copy starts after its original has ended.
    apart = (F.col("doc") != F.col("original.doc")) | (F.col("line") >= F.col("original.line") + F.col("reach"))
    copies = runs.join(originals, name).where(apart).select("doc", "line", (F.col("line") + F.col("reach")).alias("end"))
    # Copies overlap, so each one lists its lines only up to where the next one starts.
    order = Window.partitionBy("doc").orderBy("line")
    covered, following = F.max("end").over(order), F.lead("line").over(order)
    pieces = copies.select("doc", "line", F.least(covered, following).alias("end")).where("end > line")
    removed = pieces.groupBy("doc").agg(F.flatten(F.collect_list(F.sequence("line", F.col("end") - 1))).alias("removed"))
    return removed.join(texts.select("doc", "key_id", "key_text"), "doc").select("key_id", "key_text", "removed")


def remove_later_copies(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text", keep_emptied: bool = True) -> DataFrame:
    """Documents in their own columns and the array ``removed_lines``; texts lack these lines.

    Lines are equal if all their characters are. Documents go by id, those without one
    last, and a run of lines stays where it comes first. Rows that agree in id and text
    count as one document and lose the same lines. Null texts stay null. Of documents that
    lose all lines an empty text is left, or nothing without ``keep_emptied``.
    """
    found = with_decisions(docs, later_copies(docs, min_words, id_col, text_col), id_col, text_col)
    removed = F.coalesce("decision.removed", F.array().cast("array<int>"))
    text = F.col("doc")[text_col]
    cleaned = F.when(F.size(removed) == 0, text).otherwise(without_lines(text, removed))
    if not keep_emptied:
        found = found.where((F.size(removed) == 0) | (F.size(removed) < F.size(F.split(text, "\n", -1))))
    return found.select(*own_columns(docs, **{text_col: cleaned}), F.array_sort(removed).alias("removed_lines"))
