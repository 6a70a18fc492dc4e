"""Readers for the stored tables: reviews, and the line files each stage hands to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corec.sources.sinks import path_exists

# The ten fields of a review, in file order.
REVIEW_COLUMNS = [
    "book_id", "title", "price", "user_id", "profile_name",
    "helpfulness", "score", "review_time", "summary", "review_text",
]
REVIEW_SCHEMA = ", ".join(f"{c} string" for c in REVIEW_COLUMNS)
LINE_SCHEMA = "value string"


def table_path(data_dir: str, name: str) -> str:
    """Path of a table stored as ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parsed reviews table, ten text columns."""
    return spark.read.schema(REVIEW_SCHEMA).parquet(table_path(data_dir, "book_reviews"))


def read_lines(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Raw text lines with one column, ``value``: the table ``<name>.parquet``, or where
    there is none, the text file or folder ``<name>.txt``."""
    path, text = table_path(data_dir, name), f"{data_dir.rstrip('/')}/{name}.txt"
    if not path_exists(spark, path) and path_exists(spark, text):
        return read_text_lines(spark, text)
    return spark.read.schema(LINE_SCHEMA).parquet(path)


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text file or folder, one column ``value``."""
    return spark.read.text(path)
