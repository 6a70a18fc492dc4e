"""Quality rules for documents, and lines that too many documents of one host share.

Two fixed rules fail a document: fewer than fifty words, or more than half of its words in
three-word sequences that it repeats. Beyond them, boilerplate is found across documents:
each line is normalised and hashed, the distinct documents of a host that hold it are
counted, lines above the limit are removed, and documents that lose most of their words
this way are rejected. A long line may be a passage worth reading, so one text keeps it.
"""

from __future__ import annotations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.llm.rows import keyed, map_rows, own_columns, with_decisions
from corec.plans.common import Stages

MIN_WORDS = 50
#: A host's boilerplate line stands in over this share of its distinct documents, and in over this many.
LINE_SHARE, LINE_DOCS = 0.1, 20
#: Longer lines are passages; they stay in the first text of the host that passes without them being judged.
LINE_WORDS = 40
#: A document is depleted when boilerplate held over this share of its words.
DEPLETED = 0.7

SPACES = "\t\n\v\f\r "
SYMBOLS = "#*$%&|<>"
#: Capitals of ASCII become small letters and digits become 0, so that counters and dates do not tell lines apart.
NORMAL = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ123456789", b"abcdefghijklmnopqrstuvwxyz000000000"))

STATISTICS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list) -> int:
    """How many words stand in a three-word window that occurs at least twice."""
    if len(words) < 4:
        return 0
    numbers: dict = {}
    ids = np.fromiter((numbers.setdefault(w, len(numbers)) for w in words), np.int64, len(words))
    pairs = ids[:-1] * len(numbers) + ids[1:]
    if len(numbers) >= 2_000_000:  # three numbers would not fit into 64 bits
        pairs = np.unique(pairs, return_inverse=True)[1]
    windows = pairs[:-1] * len(numbers) + ids[2:]
    order = np.argsort(windows, kind="stable")
    same = windows[order[1:]] == windows[order[:-1]]
    if not same.any():
        return 0
    covered = np.zeros(len(words), dtype=bool)
    for hit in (order[1:][same], order[:-1][same]):
        for step in range(3):
            covered[hit + step] = True
    return int(covered.sum())


def text_statistics(text: str | None) -> tuple:
    """The five counts of ``STATISTICS`` and, for each line, its normalised hash and its words."""
    if not text:
        return 0, 0, 0, 0, 0, []
    words, lines, seen, repeats = [], [], set(), 0
    for line in text.encode().split(b"\n"):
        own = line.split()
        if own:
            repeats += line in seen
            seen.add(line)
            words += own
        lines.append((xxhash.xxh64_intdigest(b" ".join(own).translate(NORMAL)) - 2**63, len(own)))
    return (len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), repeats,
            repeated_words(words), lines)


def judge(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """One row per document: ``key_id``, ``key_text``, the five counts, ``base_failed``,
    ``kept`` and ``removed``, the numbers of its boilerplate lines from 0.

    A null text has no words and fails. Documents without a host form one host. Copies of
    a text count as one document of the host, so a text that was copied often is no
    boilerplate. A passage of the host's boilerplate stays in one text, which is not rejected
    for its passages. Repeated rows give repeated results; other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "quality")
    measured = stages.store(map_rows(
        docs.select(*keyed(docs, id_col, text_col), F.coalesce(F.xxhash64(docs[host_col].cast("string")), F.lit(0)).alias("host"), docs[text_col].alias("whole")),
        lambda: lambda key_id, key_text, host, text: (key_id, key_text, host, *text_statistics(text)),
        f"key_id long, key_text long, host long, {STATISTICS}, lines array<struct<hash:long,words:int>>"))
    own = F.transform(F.filter("lines", lambda x: x["words"] > 0), lambda x: x["hash"])
    held = (measured.select("host", "key_text", F.explode(F.array_distinct(own)).alias("hash"))
            .distinct().groupBy("host", "hash").agg(F.count("*").alias("docs")).where(F.col("docs") > LINE_DOCS))
    sizes = measured.select("host", "key_text").distinct().groupBy("host").agg(F.count("*").alias("all_docs"))
    # At most 1 / LINE_SHARE times the mean lines of a document pass for each host.
    boilerplate = stages.store(held.join(sizes, "host").where(F.col("docs") > F.col("all_docs") * LINE_SHARE)
                               .groupBy("host").agg(F.collect_set("hash").alias("common")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    shared = F.filter("lines", lambda x: (x["words"] > 0) & F.array_contains("common", x["hash"]))
    passages = F.transform(F.filter("shared", lambda x: x["words"] > LINE_WORDS), lambda x: x["hash"])
    lost = F.aggregate("shared", F.lit(0), lambda total, x: total + F.when(x["words"] > LINE_WORDS, 0).otherwise(x["words"]))
    first = F.min(F.struct(F.col("key_id").isNull(), "key_id", "key_text"))["key_text"]
    homes = (measured.join(boilerplate, "host").withColumn("shared", shared).where(~failed & (lost <= DEPLETED * F.col("n_words")))
             .select("host", "key_id", "key_text", F.explode(passages).alias("hash")).groupBy("host", "hash").agg(first.alias("home"))
             .groupBy("host").agg(F.collect_list(F.struct("hash", "home")).alias("homes")))
    hosts = stages.store(boilerplate.join(homes, "host", "left"))
    stays = F.transform(F.filter("homes", lambda x: x["home"] == F.col("key_text")), lambda x: x["hash"])
    judged = (measured.join(hosts, "host", "left").withColumn("stays", F.coalesce(stays, F.array().cast("array<long>")))
              .withColumn("common", F.array_except(F.coalesce("common", F.array().cast("array<long>")), "stays"))
              .withColumn("removed", F.filter(F.transform("lines", lambda x, i: F.when((x["words"] > 0) & F.array_contains("common", x["hash"]), i)),
                                              lambda i: i.isNotNull())))
    counted = lambda words: F.when((F.size("stays") > 0) & (words > LINE_WORDS), 0).otherwise(words)
    lost = F.aggregate("removed", F.lit(0), lambda total, i: total + counted(F.get("lines", i)["words"]))
    return judged.select("key_id", "key_text", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         failed.alias("base_failed"), (~failed & (lost <= DEPLETED * F.col("n_words"))).alias("kept"), "removed")


def without_lines(text, numbers):
    """A text without the lines of the given numbers."""
    # The outer array holds all lines as its one element, so the text is split once and each number finds its line at once.
    kept = lambda lines: F.transform(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), numbers), lambda i: F.get(lines, i))
    return F.transform(F.array(F.split(text, "\n", -1)), lambda lines: F.array_join(kept(lines), "\n"))[0]


def apply_rules(docs: DataFrame, text_col: str = "text", **columns: str) -> DataFrame:
    """Documents that pass, without their boilerplate lines, in their own columns.

    Rows that agree in id and text are judged alike, and each of them stays or goes.
    """
    verdicts = judge(docs, text_col=text_col, **columns).where(~F.col("kept") | (F.size("removed") > 0))
    verdicts = verdicts.select("key_id", "key_text", "kept", "removed").dropDuplicates(["key_id", "key_text"])
    found = with_decisions(docs, verdicts, columns.get("id_col", "doc_id"), text_col).where("decision is null or decision.kept")
    text = F.col("doc")[text_col]
    cleaned = F.when(F.col("decision").isNull(), text).otherwise(without_lines(text, F.col("decision.removed")))
    return found.select(*own_columns(docs, **{text_col: cleaned}))
