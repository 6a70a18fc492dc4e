"""Stretches of text that repeat one phrase over and over, and texts with a single copy of each.

A run is a stretch of consecutive words with a smallest period q: words q apart are the same,
and no neighbouring word continues it. Runs hold at least four periods.

All words of a slice of documents form one array. A block of B >= q words inside a run, at a
multiple of B, occurs again exactly q words before or after itself, and not nearer: its
occurrences form a progression with difference q. So for B = 2, 4, 8, ... every aligned block
asks for its nearest occurrences in the windows of B words on both sides. The suffix array
holds all occurrences of a block as one interval, and a wavelet tree over the array finds the
nearest position within an interval. Each distance found is a candidate period, and
comparing the document with itself at that distance gives the whole runs.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.llm.rows import ROWS_AT_ONCE

WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: Least words and least periods of a run. Fewer periods would need a denser search.
LEAST_WORDS, LEAST_PERIODS = 6, 4
#: Documents are handled together until they hold this many words.
WORDS_AT_ONCE = 300_000

RUNS_SCHEMA = "array<struct<start:long,length:long,period:long>>"


class SuffixArray:
    """The repeated suffixes of an array of word numbers, sorted by prefix doubling.

    ``words`` are numbered so that equal numbers are equal words of one document. A suffix
    drops out once its prefix is unique, so text without repeats costs one round. ``order``
    holds the suffixes that share their first two words with another. ``blocks`` holds, for
    each length B = 2, 4, 8, ..., the aligned blocks that occur more than once, and
    the interval of ``order`` with all suffixes that start with the block.
    """

    def __init__(self, words: np.ndarray, ends: np.ndarray):
        """``ends`` is, for each word, the position after its document's last word."""
        n = len(words)
        counts = np.bincount(words, minlength=1)
        rank = (np.cumsum(counts) - counts)[words]  # the first place of the suffix's group
        active = np.flatnonzero(counts[words] > 1)
        size, found = 1, []
        self.order = np.zeros(0, dtype=np.int64)
        while len(active):
            # A suffix that ends within the next ``size`` words comes before all that go on.
            follower = active + size
            inside = follower < ends[active]
            follower = np.where(inside, rank[np.where(inside, follower, 0)] + 1, 0)
            by = np.argsort(rank[active] * (n + 1) + follower)
            active, follower = active[by], follower[by]
            old = rank[active]
            first_old = _group_starts(old[1:] != old[:-1])
            first_new = _group_starts((old[1:] != old[:-1]) | (follower[1:] != follower[:-1]))
            rank[active] = old + first_new - first_old
            repeated = np.bincount(first_new, minlength=len(active))[first_new] > 1
            active = active[repeated]
            size *= 2
            aligned = active[active % size == 0]
            group = np.bincount(rank[active] if len(active) else [0], minlength=n)
            found.append((size, aligned, rank[aligned], rank[aligned] + group[rank[aligned]]))
            if size == 2:
                pairs = active
        if found:
            # Ranks count all suffixes; the array keeps only those that repeat two words.
            kept = np.zeros(n + 1, dtype=np.int64)
            self.order = pairs[np.argsort(rank[pairs])]
            kept[1:][rank[self.order]] = 1
            kept = np.cumsum(kept)
            found = [(size, blocks, kept[low], kept[high]) for size, blocks, low, high in found]
        self.blocks = found


def _group_starts(changes: np.ndarray) -> np.ndarray:
    """For each entry, where its group begins, from the places at which a new one starts."""
    starts = np.r_[True, changes]
    return np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))


class WaveletTree:
    """Answers order questions about intervals of an array, for many intervals at once.

    Level by level, from the highest bit down, values are divided stably into those without
    and those with the bit; ``zeros`` counts the former up to each place.
    """

    def __init__(self, values: np.ndarray):
        self.bits = max(int(values.max(initial=0)).bit_length(), 1)
        self.zeros = []
        for bit in range(self.bits - 1, -1, -1):
            has = values >> bit & 1 == 1
            self.zeros.append(np.r_[0, np.cumsum(~has)])
            values = np.concatenate([values[~has], values[has]])

    def count_below(self, low: np.ndarray, high: np.ndarray, value: np.ndarray) -> np.ndarray:
        """How many entries of [low, high) are smaller than ``value``."""
        total = np.zeros(len(low), dtype=np.int64)
        for level, zeros in enumerate(self.zeros):
            has = value >> (self.bits - 1 - level) & 1 == 1
            zero_low, zero_high = zeros[low], zeros[high]
            total += np.where(has, zero_high - zero_low, 0)
            low = np.where(has, zeros[-1] + low - zero_low, zero_low)
            high = np.where(has, zeros[-1] + high - zero_high, zero_high)
        return total

    def smallest(self, low: np.ndarray, high: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The entry of [low, high) with ``place`` smaller ones in the interval."""
        value = np.zeros(len(low), dtype=np.int64)
        for zeros in self.zeros:
            zero_low, zero_high = zeros[low], zeros[high]
            has = place >= zero_high - zero_low
            value = 2 * value + has
            place = np.where(has, place - (zero_high - zero_low), place)
            low = np.where(has, zeros[-1] + low - zero_low, zero_low)
            high = np.where(has, zeros[-1] + high - zero_high, zero_high)
        return value


def candidate_periods(words: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, distance) pairs: aligned blocks, and how far away each occurs next."""
    suffixes = SuffixArray(words, ends)
    if not len(suffixes.order):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    tree = WaveletTree(suffixes.order)
    sizes = np.concatenate([np.full(len(blocks), size) for size, blocks, _, _ in suffixes.blocks])
    blocks, low, high = (np.concatenate([found[i] for found in suffixes.blocks]) for i in (1, 2, 3))
    place = tree.count_below(low, high, blocks)
    positions, distances = [], []
    for step in (-1, 1):
        near = (place + step >= 0) & (place + step < high - low)
        distance = np.abs(tree.smallest(low[near], high[near], place[near] + step) - blocks[near])
        # Shorter distances belong to shorter blocks.
        fits = (distance <= sizes[near]) & ((distance > sizes[near] // 2) | (sizes[near] == 2))
        positions.append(blocks[near][fits])
        distances.append(distance[fits])
    return np.concatenate(positions), np.concatenate(distances)


def runs_of(words: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """All runs of one document that have one of the periods: rows of (start, length, period)."""
    found: dict = {}
    for period in np.unique(periods).tolist():
        same = np.r_[False, words[period:] == words[:-period], False]
        starts, stops = np.flatnonzero(same[1:] != same[:-1]).reshape(-1, 2).T
        for start, stop in zip(starts.tolist(), (stops + period).tolist(), strict=True):
            if stop - start >= max(LEAST_WORDS, LEAST_PERIODS * period):
                found.setdefault((start, stop), period)  # a multiple of the period gives the same stretch again
    return np.array(sorted((start, stop - start, period) for (start, stop), period in found.items()), dtype=np.int64).reshape(-1, 3)


def find_in_texts(texts: list[list[str]]) -> list[np.ndarray]:
    """The runs of each list of words."""
    numbers, first = [], 0
    for words in texts:
        own: dict = {}
        numbers.append(np.fromiter((own.setdefault(w, len(own)) for w in words), np.int64, len(words)) + first)
        first += len(own)
    lengths = np.array([len(words) for words in texts], dtype=np.int64)
    ends = np.cumsum(lengths)
    positions, distances = candidate_periods(np.concatenate(numbers), np.repeat(ends, lengths))
    owner = np.searchsorted(ends, positions, side="right")
    runs = [np.zeros((0, 3), dtype=np.int64)] * len(texts)
    for text in np.unique(owner).tolist():
        runs[text] = runs_of(numbers[text], distances[owner == text])
    return runs


def collapse(words: list[str], runs: np.ndarray) -> list[str]:
    """The words without those that a run holds after its first period."""
    if not len(runs):
        return words
    start, length, period = runs.T
    change = np.zeros(len(words) + 1, dtype=np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, start + length, -1)
    return [word for word, covered in zip(words, np.cumsum(change[:-1]).tolist(), strict=True) if not covered]


def find_periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, runs, collapsed) of every row: its runs by start, then period, and its words
    without the repeats, joined by single spaces.

    Words are what stands between ASCII white space, and compare exactly. A null, empty or
    blank text has no runs and an empty ``collapsed``. Repeated rows give repeated results;
    other columns are ignored.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                ids, texts, held = [], [], 0
                for doc_id, text in zip(*(column.to_pylist() for column in batch.slice(start, ROWS_AT_ONCE).columns), strict=True):
                    ids.append(doc_id)
                    texts.append(WORD.findall(text or ""))
                    held += len(texts[-1])
                    if held >= WORDS_AT_ONCE:
                        yield _found(ids, texts)
                        ids, texts, held = [], [], 0
                if ids:
                    yield _found(ids, texts)

    return docs.select(docs[id_col].cast("long"), docs[text_col]).mapInArrow(run, f"doc_id long, runs {RUNS_SCHEMA}, collapsed string")


def _found(ids: list, texts: list[list[str]]) -> pa.RecordBatch:
    runs = find_in_texts(texts)
    columns = np.concatenate(runs).T
    offsets = np.r_[0, np.cumsum([len(own) for own in runs])].astype(np.int32)
    entries = pa.StructArray.from_arrays([pa.array(column) for column in columns], ["start", "length", "period"])
    collapsed = [" ".join(collapse(words, own)) for words, own in zip(texts, runs, strict=True)]
    return pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.ListArray.from_arrays(pa.array(offsets), entries), pa.array(collapsed, pa.string())],
                                      ["doc_id", "runs", "collapsed"])


def summarize_runs(found: DataFrame) -> DataFrame:
    """For each document its number of runs, its longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first one counts, then the one with the shorter period. A
    document without runs has nulls in their place. ``exponent_milli`` is the number of periods, in thousandths.
    """
    longest = F.array_min(F.transform("runs", lambda r: F.struct((-r["length"]).alias("by"), r["start"].alias("start"), r["period"].alias("period"), r["length"].alias("length"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n"))), "")
    return found.withColumn("top", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(lines, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
