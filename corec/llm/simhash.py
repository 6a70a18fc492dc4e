"""Find near-duplicate documents by SimHash and a hierarchical index in Gray order.

A document's fingerprint has 64 bits. Equal fingerprints are merged first. The index then
finds all pairs of different fingerprints within a few differing bits:

* Its top level are masked patterns. The 64 bits form six blocks. Two fingerprints with at
  most four differing bits agree in at least two whole blocks, so each fingerprint hangs
  below fifteen nodes, one for each pair of blocks, and meets all its partners there.
  Spark spreads these nodes over the cluster.
* Below a node, fingerprints are sorted by Gray rank, which puts similar ones together.
  Neighbours form groups, and these form larger groups, level by level. The bits that all
  members share are factored out into the highest group that shares them. A search adds up
  the differences from the top down, and drops a whole group once they exceed the limit.
* A search goes through the fingerprints not reached yet, and each one it reaches leaves
  them. So a large cluster costs one link for each member, not one for each pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.llm.components import connected_components
from corec.llm.rows import keyed, map_rows, own_columns, with_decisions
from corec.plans.common import Stages

ASCII_LOWER = bytes(range(256)).translate(bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz"))
SEED = 42
BLOCKS = (11, 11, 11, 11, 10, 10)
#: Fingerprints below one node that are searched together; larger nodes are cut into parts that meet pairwise.
NODE_PART = 4096
#: Groups that form one group of the next level.
GROUP = 4
#: Bounds the memory of a search: seekers times the fingerprints below their nodes.
COMPARED_AT_ONCE = 2_000_000


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number.

    Capitals of ASCII count as small letters. Words are what white space of ASCII
    separates. A bit is set if it is set in over half of the shingles' hashes, repeats
    included. A shorter text is one shingle; a text without words has fingerprint zero.
    """
    words = (text or "").encode().translate(ASCII_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[shingle_words - 1:].tolist() or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = np.frombuffer(b"".join([digest(joined[a:b], SEED) for a, b in zip(starts, stops)]), np.uint8).reshape(-1, 8)
    set_bits = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(axis=0, dtype=np.int64) for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(2 * set_bits > len(hashes)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(key_id, key_text, fingerprint) of every document."""
    return map_rows(docs.select(*keyed(docs, id_col, text_col), docs[text_col].alias("whole")),
                    lambda: lambda key_id, key_text, text: (key_id, key_text, fingerprint(text, shingle_words)),
                    "key_id long, key_text long, fingerprint long")


# ---- the index -----------------------------------------------------------------------

def gray_rank(values: np.ndarray) -> np.ndarray:
    """The place of each unsigned value in the sequence of Gray codes."""
    rank = values.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class Level:
    """One level of the index: groups of up to ``width`` neighbours in Gray order, none across two nodes.

    ``pattern`` has the bits that a group's members share. ``own`` marks those of them that
    the group above does not share, so each difference is counted at one level only.
    """

    def __init__(self, values: np.ndarray, place: np.ndarray, width: int, above: np.ndarray):
        new = place % width == 0
        self.first, self.group_of = np.flatnonzero(new), np.cumsum(new) - 1
        self.pattern = np.bitwise_and.reduceat(values, self.first)
        shared = ~(self.pattern ^ np.bitwise_or.reduceat(values, self.first))
        self.own = shared & ~above[self.first]
        self.shared = shared[self.group_of]
        self.waiting = np.bincount(self.group_of)


class GrayIndex:
    """The fingerprints below many nodes, in Gray order, under levels of ever larger groups."""

    def __init__(self, node: np.ndarray, values: np.ndarray):
        order = np.lexsort((gray_rank(values), node))
        self.values, node = values[order], node[order]
        new = np.concatenate(([True], node[1:] != node[:-1]))
        first = np.flatnonzero(new)
        self.sizes, self.node = np.diff(np.append(first, len(node))), np.cumsum(new) - 1
        place = np.arange(len(node)) - first[self.node]
        width = 1
        while width < self.sizes.max():
            width *= GROUP
        self.levels, above = [], np.zeros_like(self.values)
        while width:
            self.levels.append(Level(self.values, place, width, above))
            above, width = self.levels[-1].shared, width // GROUP

    def take(self, places: np.ndarray) -> None:
        """These fingerprints stop waiting to be reached."""
        for level in self.levels:
            np.subtract.at(level.waiting, level.group_of[places], 1)

    def take_near(self, seekers: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Waiting fingerprints within ``distance`` bits of a seeker of their node, each with one such seeker."""
        group = self.levels[0].group_of[seekers]
        differing = np.zeros(len(seekers), np.int64)
        for level, below in zip(self.levels, [*self.levels[1:], None], strict=True):
            differing = differing + np.bitwise_count((self.values[seekers] ^ level.pattern[group]) & level.own[group])
            near = np.flatnonzero((differing <= distance) & (level.waiting[group] > 0))
            seekers, group, differing = seekers[near], group[near], differing[near]
            if below:
                start, stop = below.group_of[level.first[group]], np.append(below.group_of[level.first], len(below.first))[group + 1]
                parts = stop - start
                group = np.repeat(start - np.cumsum(parts) + parts, parts) + np.arange(parts.sum())
                seekers, differing = np.repeat(seekers, parts), np.repeat(differing, parts)
        reached, one = np.unique(group, return_index=True)
        self.take(reached)
        return seekers[one], reached

    def links(self, distance: int) -> tuple[np.ndarray, np.ndarray]:
        """Links that join exactly the fingerprints of a node which a chain of near ones connects.

        All nodes are searched at once. In each, one fingerprint starts; those it reaches go
        on from there; when none is left to go on, the next waiting one starts.
        """
        a, b = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
        seekers, waiting = np.empty(0, np.int64), np.arange(len(self.values))
        while True:
            waiting = waiting[self.levels[-1].waiting[waiting] > 0]
            busy = np.zeros(len(self.sizes), dtype=bool)
            busy[self.node[seekers]] = True
            idle = waiting[~busy[self.node[waiting]]]
            starts = idle[np.diff(self.node[idle], prepend=-1) > 0]
            self.take(starts)
            seekers = np.concatenate((seekers, starts))
            if not len(seekers):
                return self.values[np.concatenate(a)], self.values[np.concatenate(b)]
            slices = np.cumsum(self.sizes[self.node[seekers]]) // COMPARED_AT_ONCE
            found = [self.take_near(part, distance) for part in np.split(seekers, np.flatnonzero(np.diff(slices)) + 1)]
            a += [seeker for seeker, _ in found]
            b += [reached for _, reached in found]
            seekers = np.concatenate([reached for _, reached in found])


def near_links(distinct: DataFrame, distance: int, stages: Stages) -> DataFrame:
    """(a, b) pairs of fingerprints that connect all those within ``distance`` bits.

    ``distinct`` has one column, ``fingerprint``, without repeats.
    """
    agree = len(BLOCKS) - distance
    if not 0 < agree <= len(BLOCKS):
        raise ValueError(f"distance must be from 0 to {len(BLOCKS) - 1}")
    masks, low = [], 0
    for width in BLOCKS:
        masks.append(((1 << width) - 1) << low)
        low += width
    chosen = [sum(part) for part in combinations(masks, agree)]
    signed = [m - (1 << 64) if m >> 63 else m for m in chosen]
    node = F.xxhash64(F.lit(0).cast("int"), F.col("fingerprint"))
    hung = distinct.select("fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])).alias("node"))
    large = stages.store(hung.groupBy("node").agg(F.count("*").alias("size")).where(F.col("size") > NODE_PART))
    # A large node is cut into parts by hash. Each part meets each other part, and itself, in a node of their own.
    parts = F.ceil(F.col("size") / (NODE_PART // 2)).cast("int")
    own = F.pmod(node, parts).cast("int")
    meetings = F.transform(F.sequence(F.lit(0), parts - 1), lambda other: F.xxhash64("node", F.least(own, other), F.greatest(own, other)))
    spread = (hung.join(large, "node", "left")
              .select("fingerprint", F.explode(F.when(F.col("size").isNull(), F.array("node")).otherwise(meetings)).alias("node")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.uint64)

        def found(node, values):
            a, b = GrayIndex(node, values).links(distance)
            return pa.RecordBatch.from_arrays([pa.array(a.view(np.int64)), pa.array(b.view(np.int64))], ["a", "b"])

        for batch in batches:
            node = np.concatenate((held[0], batch.column(0).to_numpy()))
            values = np.concatenate((held[1], batch.column(1).to_numpy().view(np.uint64)))
            whole = np.searchsorted(node, node[-1]) if len(node) else 0  # the last node may go on in the next batch
            if whole:
                yield found(node[:whole], values[:whole])
            held = node[whole:], values[whole:]
        if len(held[0]):
            yield found(*held)

    return spread.select("node", "fingerprint").repartition("node").sortWithinPartitions("node").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, distance: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, key_text, fingerprint, component_id) of every document.

    ``component_id`` is the smallest doc_id that links of at most ``distance`` differing
    bits reach, the document's own included; it is null only if no document reached has an
    id. Null texts, empty texts and texts without words have fingerprint zero and are
    linked like any others. Repeated rows give repeated results; other columns are ignored.
    """
    stages = Stages(docs.sparkSession, "near-duplicates")
    marked = stages.store(fingerprints(docs, shingle_words, id_col, text_col))
    merged = stages.store(marked.groupBy("fingerprint").agg(F.min("key_id").alias("first_id")))
    roots = connected_components(near_links(merged.select("fingerprint"), distance, stages), stages)
    named = merged.join(roots, merged["fingerprint"] == roots["node"], "left").select("fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_id").alias("component_id"))
    labels = stages.store(named.join(smallest, "root").select("fingerprint", "component_id"))
    return marked.join(labels, "fingerprint").select(F.col("key_id").alias("doc_id"), "key_text", "fingerprint", "component_id")


def keep_one_of_each(docs: DataFrame, shingle_words: int, distance: int, text_col: str = "text") -> DataFrame:
    """Documents without near duplicates: of each group the one with the smallest doc_id stays.

    Of several texts with that id, the one with the smallest hash stays. Rows that agree in
    id and text count as one document and stay together. In a group without any ids, one
    text of each fingerprint stays.
    """
    found = near_duplicates(docs, shingle_words, distance, text_col=text_col)
    first = found.groupBy("component_id", F.when(F.col("component_id").isNull(), F.col("fingerprint")).alias("alone")).agg(
        F.min(F.when(F.col("doc_id").eqNullSafe(F.col("component_id")), F.col("key_text"))).alias("key_text"))
    kept = first.select(F.col("component_id").alias("key_id"), "key_text", F.lit(True).alias("stays"))
    return with_decisions(docs, kept, text_col=text_col).where("decision.stays").select(*own_columns(docs))
