"""Spans found in a text, and the columns that summarise them."""

from __future__ import annotations

from bisect import bisect_left
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ``given`` is true for spans of the fixed formats, false for those that the model or the entropy scan adds.
SPANS_SCHEMA = "array<struct<kind:string,start:int,end:int,given:boolean>>"


def in_order(spans: list[tuple], kinds: tuple[str, ...]) -> list[tuple]:
    """Spans by start, then in the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


class Taken:
    """Answers whether a stretch of text is free of the given spans, which may overlap."""

    def __init__(self, spans: list[tuple]):
        ranges = sorted((start, end) for _, start, end, _ in spans)
        self.starts = [start for start, _ in ranges]
        self.furthest = list(accumulate((end for _, end in ranges), max))

    def free(self, start: int, end: int) -> bool:
        before = bisect_left(self.starts, end)
        return not before or self.furthest[before - 1] <= start


def count_given(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["given"] & (s["kind"] == kind))).cast("long")


def span_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def given_digest(spans: Column) -> Column:
    """SHA-256 of the text form of the fixed-format spans."""
    return F.sha2(span_text(F.filter(spans, lambda s: s["given"])), 256)
