"""Running totals that streams keep current by writing only what changed.

A table of totals is a folder of parts. Each part holds the summed changes of a range of
batches, and the current totals are the sum over parts that follow each other from batch 0
on. A part counts once Spark has committed it. A batch that is retried writes its part
again under another name, and only one part of a range is read, so nothing counts twice.
When many small parts have gathered, one part that covers them all is written beside them.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.sources.sinks import finished_folders, write_table

PART = re.compile(r"batches-(\d+)-(\d+)-\w+")
#: Parts that a table may gather before they are summed into one.
MOST_PARTS = 8


class Totals:
    """A table of (keys, total), with one row for each key whose total is not 0."""

    def __init__(self, spark: SparkSession, root: str, keys: str):
        """``keys`` are the key columns with their types."""
        self.spark, self.root, self.schema = spark, root, f"{keys}, total long"
        self.keys = [column.split()[0] for column in keys.split(", ")]

    def _chain(self, start: int, stop: int | None) -> tuple[int, list[str]]:
        """Parts that cover the batches from ``start`` without a gap, up to ``stop``, and where they end."""
        found: dict[int, tuple[int, str]] = {}
        for path in sorted(finished_folders(self.spark, self.root)):
            if match := PART.fullmatch(path.rsplit("/", 1)[1]):
                first, last = int(match[1]), int(match[2])
                if (stop is None or last <= stop) and last > found.get(first, (first, ""))[0]:
                    found[first] = last, path
        paths = []
        while start in found:
            start, path = found[start]
            paths.append(path)
        return start, paths

    def covered(self) -> int:
        """The number of batches that the totals hold."""
        return self._chain(0, None)[0]

    def add(self, changes: DataFrame, first: int, last: int, summed: bool = False) -> None:
        """Add (keys, total) rows as the changes of the batches from ``first`` to before ``last``.
        ``summed`` tells that each key has one row already."""
        write_table(changes if summed else self._sum(changes), f"{self.root}/batches-{first}-{last}-{uuid.uuid4().hex[:8]}")

    def read(self, start: int = 0, stop: int | None = None) -> DataFrame:
        """The totals of the batches from ``start`` to before ``stop``, by default of all."""
        _, paths = self._chain(start, stop)
        return self._sum(self.spark.read.schema(self.schema).parquet(*paths)) if paths else self.spark.createDataFrame([], self.schema)

    def compact(self) -> None:
        """Write one part for all batches if many parts have gathered."""
        last, paths = self._chain(0, None)
        if len(paths) > MOST_PARTS:
            self.add(self.read(0, last), 0, last, summed=True)

    def _sum(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(F.sum("total").alias("total")).where("total != 0")
