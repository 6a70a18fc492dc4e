"""One spelling for each book."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from corec.functions.text import strip_whitespace
from corec.sources.tables import read_reviews


def main_spellings(titles: DataFrame) -> DataFrame:
    """Map every distinct ``title`` to the most frequent spelling of its book:
    (title, main_title, n_reviews).

    Titles that differ only in case or white space are one book. Ties go to the first
    title by code point; a null title counts as ''. Rows are counted per title first, so
    a popular title reaches the comparison of spellings as one row.
    """
    counted = titles.groupBy(F.coalesce("title", F.lit("")).alias("title")).agg(F.count("*").alias("n_reviews"))
    book = Window.partitionBy(F.lower(strip_whitespace(F.col("title")))).orderBy(F.desc("n_reviews"), "title")
    return counted.select("title", F.first("title").over(book).alias("main_title"), "n_reviews")


def merge_title_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main spelling of every title in the reviews, to join before counting pairs."""
    return main_spellings(read_reviews(spark, data_dir).select("title"))
