"""Hard negatives for contrastive training: rows of another label that score almost as high as a positive.

Anchors are compared with all rows in blocks. Each vector is cut into segments, and each
segment's mean and deviation are stored. For a segment of n components, the inner product
lies within n * mean * mean' plus or minus deviation * deviation'. Their sums bound a whole
score, first over a few long segments, then over more, shorter ones. Only rows and anchors
whose bounds leave a chance of a better result are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corec.plans.common import Stages

#: Numbers of segments, coarse to fine. Vectors are filled up with zeros to a multiple of the last.
SEGMENTS = (4, 16)
ROW_BLOCK, ANCHOR_BLOCK = 4096, 512
BLOCK_SCHEMA = ("size int, width int, ids binary, copies binary, labels binary, vectors binary, lows binary, highs binary, "
                + ", ".join(f"summary_{n} binary" for n in SEGMENTS))
FOUND_SCHEMA = "anchor_id long, anchor_copy long, slot int, score double, other_id long"


def summarize(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Mean and deviation of each segment, scaled so that the inner product of two summaries
    is the upper bound of their vectors' inner product."""
    parts = vectors.reshape(len(vectors), segments, -1)
    mean = parts.mean(axis=2)
    deviation = np.sqrt(((parts - mean[:, :, None]) ** 2).sum(axis=2))
    return np.concatenate([mean * np.sqrt(parts.shape[2]), deviation], axis=1)


def pack(rows: DataFrame, block: int) -> DataFrame:
    """Gather rows into blocks of arrays, with their summaries. A block holds vectors of one width.

    ``rows`` has id, copy, label, vector, and lows and highs, which are empty but for anchors.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch["vector"].value_lengths().to_numpy()
            for width in np.unique(widths):
                own = batch.filter(pa.array(widths == width))
                for start in range(0, own.num_rows, block):
                    yield _pack(own.slice(start, block), int(width))

    return rows.select("id", "copy", "label", "vector", "lows", "highs").mapInArrow(run, BLOCK_SCHEMA)


def _pack(rows: pa.RecordBatch, width: int) -> pa.RecordBatch:
    n = rows.num_rows
    vectors = np.zeros((n, max(1, -(-width // SEGMENTS[-1])) * SEGMENTS[-1]))
    vectors[:, :width] = rows["vector"].flatten().to_numpy().reshape(n, width)
    arrays = [*(rows[c].to_numpy() for c in ("id", "copy", "label")), vectors, *(rows[c].flatten().to_numpy() for c in ("lows", "highs")),
              *(summarize(vectors, s) for s in SEGMENTS)]
    columns = [pa.array([n], pa.int32()), pa.array([width], pa.int32()), *(pa.array([a.tobytes()], pa.binary()) for a in arrays)]
    return pa.RecordBatch.from_arrays(columns, [field.split()[0] for field in BLOCK_SCHEMA.split(", ")])


class Block:
    """A packed block, read back into arrays."""

    def __init__(self, row: dict, prefix: str):
        read = lambda name, kind=np.float64: np.frombuffer(row[f"{prefix}_{name}"], kind)
        self.size, self.width = row[f"{prefix}_size"], row[f"{prefix}_width"]
        self.ids, self.copies, self.labels = read("ids", np.int64), read("copies", np.int64), read("labels", np.int64)
        self.vectors = read("vectors").reshape(self.size, -1)
        self.lows, self.highs = read("lows").reshape(self.size, -1), read("highs").reshape(self.size, -1)
        self.summaries = [read(f"summary_{s}").reshape(self.size, -1) for s in SEGMENTS]


def first_of_each(groups: np.ndarray, k: int) -> np.ndarray:
    """Marks the first ``k`` entries of each group; equal groups stand together."""
    starts = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, dtype=int)
    return np.arange(len(groups)) - np.repeat(starts, np.diff(np.r_[starts, len(groups)])) < k


class BestRows:
    """The best ``k`` rows for each anchor of a block and each of its ranges of scores."""

    def __init__(self, anchors: Block, same_label: bool, k: int):
        self.anchors, self.same_label, self.k = anchors, same_label, k
        self.slots = anchors.lows.shape[1]
        self.found = np.zeros(0, dtype=[("key", int), ("score", float), ("id", int)])  # key: anchor * slots + slot
        self.floors = anchors.lows.copy()  # a row below its floor cannot be among the best any more

    def add(self, rows: Block) -> None:
        a, r = np.arange(self.anchors.size), np.arange(rows.size)
        low, high = self.floors.min(axis=1), self.anchors.highs.max(axis=1)
        for own, other in zip(self.anchors.summaries, rows.summaries, strict=True):
            half = own.shape[1] // 2
            means, spread = own[a, :half] @ other[r, :half].T, own[a, half:] @ other[r, half:].T
            # Scores are whole numbers, so half a unit covers the rounding of the bounds.
            open_ = (means + spread >= low[a, None] - 0.5) & (means - spread <= high[a, None] + 0.5)
            a, r = a[open_.any(axis=1)], r[open_.any(axis=0)]
            if not len(a) or not len(r):
                return
        scores = self.anchors.vectors[a] @ rows.vectors[r].T
        fits = ((self.anchors.labels[a, None] == rows.labels[r]) == self.same_label) & (self.anchors.ids[a, None] != rows.ids[r])
        i, j = np.nonzero(fits & (scores >= low[a, None]) & (scores <= high[a, None]))
        score, anchor, row = scores[i, j], a[i], r[j]
        new = [self.found]
        for slot in range(self.slots):
            inside = (score >= self.floors[anchor, slot]) & (score <= self.anchors.highs[anchor, slot])
            more = np.zeros(inside.sum(), dtype=self.found.dtype)
            more["key"], more["score"], more["id"] = anchor[inside] * self.slots + slot, score[inside], rows.ids[row[inside]]
            new.append(more)
        every = np.concatenate(new)
        every = every[np.lexsort((every["id"], -every["score"], every["key"]))]
        self.found = every[first_of_each(every["key"], self.k)]
        keys, starts, counts = np.unique(self.found["key"], return_index=True, return_counts=True)
        full = counts == self.k
        self.floors.ravel()[keys[full]] = self.found["score"][starts[full] + self.k - 1]

    def rows(self) -> pa.RecordBatch:
        anchor, slot = np.divmod(self.found["key"], self.slots)
        columns = [self.anchors.ids[anchor], self.anchors.copies[anchor], slot.astype(np.int32), self.found["score"], self.found["id"]]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor_id", "anchor_copy", "slot", "score", "other_id"])


def best_rows(anchors: DataFrame, rows: DataFrame, same_label: bool, k: int) -> DataFrame:
    """For each anchor and each of its score ranges, the best ``k`` rows of the same label, or
    of other labels: (anchor_id, anchor_copy, slot, score, other_id, rank).

    Both sides are packed. Each pair of blocks is one row of the join, and a task meets all its
    row blocks with one block of anchors before the next, keeping the best so far.
    """
    sides = [side.select(*[F.col(c).alias(f"{name}_{c}") for c in side.columns]) for side, name in ((anchors, "a"), (rows, "r"))]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, key = None, None
        for batch in batches:
            for n in range(batch.num_rows):
                row = batch.slice(n, 1).to_pylist()[0]
                own = row["a_width"], row["a_ids"], row["a_copies"]
                if own != key:
                    if best:
                        yield best.rows()
                    best, key = BestRows(Block(row, "a"), same_label, k), own
                if row["r_width"] == row["a_width"]:
                    best.add(Block(row, "r"))
        if best:
            yield best.rows()

    found = sides[0].crossJoin(sides[1].hint("shuffle_replicate_nl")).mapInArrow(run, FOUND_SCHEMA)
    order = Window.partitionBy("anchor_id", "anchor_copy", "slot").orderBy(F.desc("score"), "other_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def whole_numbers(vector: Column, scale: int) -> Column:
    """Components times ``scale``, rounded down, as doubles."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("double"))


def mine(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = 256,
         id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Hard negatives for each anchor and each of its positives: (anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score).

    Components are scaled and rounded down, so scores are whole numbers (exact below 2**46). An
    anchor's positives are its ``positives`` best rows of the same label. A positive's
    negatives are the ``negatives`` best rows of other labels that score at least
    ``least_percent`` of the positive and at most as much. Ties go to the smaller id.

    Rows take no part if their id, label or vector is null, or if a component is null or not
    finite. Vectors are only compared with those of their own length. Rows with the anchor's
    id are never among its results; otherwise each of several rows with one id counts. An
    anchor that is stored twice is mined once.
    """
    stages = Stages(rows.sparkSession, "hard_negatives")
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    none = F.array().cast("array<double>")
    usable = rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & vector.isNotNull() & finite).select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(label_col, vector_col).alias("copy"), F.col(label_col).cast("long").alias("label"),
        whole_numbers(vector, scale).alias("vector"), none.alias("lows"), none.alias("highs"), F.coalesce(is_anchor, F.lit(False)).alias("is_anchor"))
    every = stages.store(pack(usable, ROW_BLOCK))
    infinite = lambda sign: F.array(F.lit(sign * float("inf")))
    anchors = stages.store(usable.where("is_anchor").dropDuplicates(["id", "copy"]).drop("is_anchor"))

    searched = stages.store(pack(anchors.withColumns({"lows": infinite(-1), "highs": infinite(1)}), ANCHOR_BLOCK))
    near = stages.store(best_rows(searched, every, True, positives))
    ordered = F.array_sort(F.collect_list(F.struct("rank", "score")))
    ranges = near.groupBy(F.col("anchor_id").alias("id"), F.col("anchor_copy").alias("copy")).agg(ordered.alias("near"))
    # Every anchor has as many ranges; one without a positive holds no score.
    of_near = lambda percent, missing: F.transform(F.sequence(F.lit(0), F.lit(positives - 1)), lambda i: F.coalesce(
        F.ceil(F.get("near", i)["score"] * percent / 100).cast("double"), F.lit(missing)))
    limited = anchors.drop("lows", "highs").join(ranges, ["id", "copy"]).withColumns(
        {"lows": of_near(least_percent, float("inf")), "highs": of_near(100, float("-inf"))})
    far = best_rows(stages.store(pack(limited, ANCHOR_BLOCK)), every, False, negatives)

    negative = far.select("anchor_id", "anchor_copy", "slot", "rank", F.col("other_id").alias("negative_id"), F.col("score").cast("long").alias("negative_score"))
    positive = near.select("anchor_id", "anchor_copy", (F.col("rank") - 1).alias("slot"), F.col("other_id").alias("positive_id"), F.col("score").cast("long").alias("positive_score"))
    return negative.join(positive, ["anchor_id", "anchor_copy", "slot"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
