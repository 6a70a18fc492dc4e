"""Helpers that the text operators share: one Python call per row, and keys of documents."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from corec.sources.tables import table_path

ROWS_AT_ONCE = 512


def map_rows(df: DataFrame, make: Callable[[], Callable], schema: str) -> DataFrame:
    """Turn each row into one row of ``schema``.

    ``make`` runs once in each task and returns the function that takes a row's values and
    returns the new values. Rows travel as Arrow batches and are handled a slice at a
    time, so memory stays bounded by a few hundred texts.
    """
    out = StructType.fromDDL(schema)
    names = out.fieldNames()
    types = [to_arrow_type(field.dataType) for field in out.fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        convert = make()
        for batch in batches:
            for start in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(start, ROWS_AT_ONCE)
                rows = [convert(*values) for values in zip(*(c.to_pylist() for c in part.columns), strict=True)]
                columns = zip(*rows, strict=True)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return df.mapInArrow(run, out)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table stored as ``<data_dir>/<name>.parquet``, a file or a folder of files."""
    return spark.read.parquet(table_path(data_dir, name))


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> list[Column]:
    """Two columns, ``key_id`` and ``key_text``, that say which document a decision is about.

    Rows that agree in both id and text count as one document. The pair works for rows
    without an id and for ids that occur twice.
    """
    return [docs[id_col].alias("key_id"), F.xxhash64(docs[text_col]).alias("key_text")]


def with_decisions(docs: DataFrame, decisions: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc, decision): each document next to its row of ``decisions``, or null.

    Both are structs, so a document may have columns of any name. ``decisions`` has at
    most one row for each (``key_id``, ``key_text``).
    """
    left = docs.select(*keyed(docs, id_col, text_col), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    fields = [c for c in decisions.columns if c not in ("key_id", "key_text")]
    right = decisions.select(F.col("key_id").alias("other_id"), F.col("key_text").alias("other_text"), F.struct(*fields).alias("decision"))
    same = F.col("key_id").eqNullSafe(F.col("other_id")) & (F.col("key_text") == F.col("other_text"))
    return left.join(right, same, "left").select("doc", "decision")


def own_columns(docs: DataFrame, **changed: Column) -> list[Column]:
    """The columns of ``docs`` taken out of the struct ``doc``, some of them changed."""
    return [changed[c].alias(c) if c in changed else F.col("doc")[c].alias(c) for c in docs.columns]
