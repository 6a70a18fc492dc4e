"""Cut documents into shards of nearly equal bytes by histogram sort.

Documents are ordered by the hash of their text, then by the hash of their id, so equal
texts stand together. Boundaries between shards are found without sorting: a round counts
the exact bytes below evenly spaced candidate keys, all over the data at once. A boundary
is settled once a candidate comes close enough to its target; the next round looks only
between the two candidates around each boundary that is still open. Then every document
knows its shard, and one exchange moves it there.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corec.plans.common import Stages

#: A round splits each open range of keys into 2**ROUND_BITS parts.
ROUND_BITS = 10
#: Shards are numbered in stretches, so that no task numbers a whole shard. Stretches have equal bytes, so one of
#: empty texts holds very many rows; each is numbered in as many pieces as this, whatever the rows are.
STRETCHES, PIECES = 8, 16
#: Allowed error of a shard's boundary, as a share of a shard.
TOLERANCE = 0.002
#: Copies of a text stay in one shard if they are no heavier than the largest document and than this share of a shard.
TOGETHER = 0.25
LOWEST = -(1 << 63)


@dataclass(frozen=True)
class Range:
    """An open range of keys. ``path`` holds the leading bits of the text hash and, once
    all 64 are known, of the id hash; ``below`` is the bytes before the range."""
    path: tuple[int, ...]
    below: int


def light_rows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """What sharding needs of each document: id, bytes, checksum and the two sort keys.

    The size is the text's UTF-8 bytes plus eight for the id; a null text has none.
    """
    text = docs[text_col]
    return docs.select(docs[id_col].alias("doc_id"), (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("long").alias("size"),
                       F.coalesce(F.crc32(text.cast("binary")), F.lit(0)).cast("long").alias("text_crc32"), *sort_keys(docs, id_col, text_col))


def sort_keys(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    return [F.xxhash64(docs[text_col]).alias("text_key"), F.xxhash64(docs[id_col]).alias("id_key")]


def boundaries(rows: DataFrame, parts: int, strict_every: int, tolerance: float) -> list[tuple[int, int]]:
    """The parts - 1 keys (text_key, id_key) at which a new part starts, in order.

    Every ``strict_every``-th boundary comes within ``tolerance`` of a shard of its target,
    unless one document, or a group of equal texts no heavier than the largest document, is
    larger than that; the others within half a part.
    """
    total, largest = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.coalesce(F.max("size"), F.lit(0))).first()
    together = min(largest, TOGETHER * total * strict_every / parts)
    targets = {i: total * i / parts for i in range(1, parts)}
    allowed = {i: tolerance * total * strict_every / parts if i % strict_every == 0 else total / parts / 2 for i in targets}
    found: dict[int, tuple[int, int]] = {}
    ranges = {i: Range((), 0) for i in targets}
    used = 0
    while ranges:
        bits = min(ROUND_BITS, 64 - used % 64)
        counted = _histogram(rows, {r.path for r in ranges.values()}, used, bits)
        used += bits
        still_open = {}
        for i, here in ranges.items():
            below = here.below
            for key, size, documents in counted.get(here.path, []):
                if below + size >= targets[i]:
                    break
                below += size
            else:  # no row is left at or after the target
                found[i] = ((1 << 63) - 1, (1 << 63) - 1)
                continue
            low, high = targets[i] - below, below + size - targets[i]
            whole = used == 64 and size <= together  # the range is one text with all its copies
            if min(low, high) <= allowed[i] or documents == 1 or whole or used == 128:
                found[i] = _edge(key, used, after=high < low)
            else:
                still_open[i] = Range(_path(key, used), below)
        ranges = still_open
    return [found[i] for i in sorted(found)]


def _path(key: int, used: int) -> tuple[int, ...]:
    """Leading bits of a range: all of the text hash first, then those of the id hash."""
    return (key,) if used <= 64 else (key >> (used - 64), key & ((1 << (used - 64)) - 1))


def _edge(key: int, used: int, after: bool) -> tuple[int, int]:
    """The first key of a range of leading bits, or the first one after it, as signed numbers."""
    whole = (key + after) << (128 - used)
    if whole >> 128:
        return (1 << 63) - 1, (1 << 63) - 1
    return (whole >> 64) + LOWEST, (whole & ((1 << 64) - 1)) + LOWEST


def _histogram(rows: DataFrame, paths: set[tuple[int, ...]], used: int, bits: int) -> dict[tuple[int, ...], list[tuple[int, int, int]]]:
    """For each open range, (leading bits, bytes, documents) of its parts that hold any, in order."""
    def leading(column: str, count: int) -> Column:
        # The sign bit is flipped, so that the leading bits of signed keys sort as the keys do.
        flipped = F.col(column).bitwiseXOR(F.lit(LOWEST))
        return F.shiftrightunsigned(flipped, 64 - count) if count else F.lit(0).cast("long")

    def signed(number: int) -> int:
        return number - (1 << 64) if number >> 63 else number

    new = used + bits
    first, second = leading("text_key", min(new, 64)), leading("id_key", max(0, new - 64))
    inside = F.lit(True)
    if used:
        old = [leading("text_key", min(used, 64)), leading("id_key", max(0, used - 64))]
        inside = reduce(Column.__or__, [reduce(Column.__and__, [c == F.lit(signed(v)) for c, v in zip(old, path)]) for path in sorted(paths)])
    counted = rows.where(inside).groupBy(first.alias("a"), second.alias("b")).agg(F.sum("size").alias("size"), F.count("*").alias("documents"))
    found: dict[tuple[int, ...], list[tuple[int, int, int]]] = {}
    for a, b, size, documents in counted.collect():  # at most 2**ROUND_BITS rows for each open boundary
        key = (a % (1 << 64)) << max(0, new - 64) | b % (1 << 64)
        found.setdefault(_path(key >> bits, used) if used else (), []).append((key, size, documents))
    return {path: sorted(parts) for path, parts in found.items()}


def part_of(points: list[tuple[int, int]]) -> Column:
    """The part that a row's keys fall into, by binary search."""
    def search(low: int, high: int) -> Column:
        if low == high:
            return F.lit(low)
        middle = (low + high) // 2
        text_key, id_key = points[middle]
        before = (F.col("text_key") < text_key) | ((F.col("text_key") == text_key) & (F.col("id_key") < id_key))
        return F.when(before, search(low, middle)).otherwise(search(middle + 1, high))
    return search(0, len(points))


def assign_shards(docs: DataFrame, shards: int, tolerance: float = TOLERANCE, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) of every document.

    Shards have nearly equal bytes, and slots number the documents of a shard from 0 in
    any order. Equal texts share a shard unless they are too heavy for equal bytes. Rows
    without an id or a text are placed like others; repeated rows have a slot each.
    """
    piece = F.pmod(F.monotonically_increasing_id(), F.lit(PIECES)).cast("int")
    rows = Stages(docs.sparkSession, "shards").store(light_rows(docs, id_col, text_col).withColumn("piece", piece))
    placed = rows.withColumn("part", part_of(boundaries(rows, shards * STRETCHES, STRETCHES, tolerance)))
    placed = placed.withColumn("shard", F.floor(F.col("part") / STRETCHES).cast("int"))
    before = Window.partitionBy("shard").orderBy("part", "piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "part", "piece").agg(F.count("*").alias("n")).select("part", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("part", "piece").orderBy("text_key", "id_key")) - 1
    # At most STRETCHES * PIECES rows for each shard are broadcast.
    return placed.withColumn("place", place).join(F.broadcast(starts), ["part", "piece"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, tolerance: float = TOLERANCE, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Write documents as Parquet folders ``shard=<n>``, moving each document once."""
    rows = Stages(docs.sparkSession, "shards").store(light_rows(docs, id_col, text_col))
    points = boundaries(rows, shards * STRETCHES, STRETCHES, tolerance)
    keyed = docs.withColumns(dict(zip(("text_key", "id_key"), sort_keys(docs, id_col, text_col), strict=True))).withColumn("part", part_of(points))
    (keyed.repartition(shards * STRETCHES, "part").withColumn("shard", F.floor(F.col("part") / STRETCHES).cast("int"))
     .drop("text_key", "id_key", "part").write.partitionBy("shard").parquet(path))
