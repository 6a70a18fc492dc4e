"""Books whose titles differ by a letter or two.

Two texts are at most two edits apart only if deleting up to two letters from each can make
them equal. So each short title is filed under everything that such deletions leave of it,
and only titles that meet there are compared. Long titles would leave too much. They are cut
into three pieces instead, one of which two edits cannot touch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.functions.text import strip_whitespace
from corec.plans.common import stage
from corec.plans.titles import main_spellings
from corec.session import new_run_dir
from corec.sources.tables import read_reviews

EDITS = 2
LEAST_LETTERS = 10
#: Titles with more letters are found by their pieces.
LONG = 64


def shortened(text: Column) -> Column:
    """The text, and what is left of it after deleting any one letter."""
    places = F.sequence(F.lit(1), F.length(text))
    return F.concat(F.array(text), F.transform(places, lambda i: F.concat(F.substr(text, F.lit(1), i - 1), F.substr(text, i + 1))))


def deletion_keys(text: Column) -> Column:
    """Hashes of all texts that up to two deletions leave."""
    once = F.array_distinct(shortened(text))
    return F.array_distinct(F.flatten(F.transform(once, lambda t: F.transform(shortened(t), lambda s: F.xxhash64(s)))))


def _piece(letters: Column, number: Column) -> tuple[Column, Column]:
    """Start and length of one of the three pieces of a text with so many letters."""
    start = F.floor(letters * number / (EDITS + 1)).cast("int")
    return start, F.floor(letters * (number + 1) / (EDITS + 1)).cast("int") - start


def piece_keys(text: Column) -> Column:
    """Hashes of the pieces that the text has, and of those that an equally long or longer text
    two edits away can share with it."""
    own = F.length(text)
    numbers = F.sequence(F.lit(0), F.lit(EDITS))

    def shared(letters: Column, number: Column) -> Column:
        start, length = _piece(letters, number)
        moved = F.sequence(F.greatest(start - EDITS, F.lit(0)), F.least(start + EDITS, own - length))
        return F.transform(moved, lambda at: F.xxhash64(letters, number, F.substr(text, at + 1, length)))

    lengths = F.sequence(own - EDITS, own + EDITS)
    return F.array_distinct(F.flatten(F.transform(lengths, lambda letters: F.flatten(F.transform(numbers, lambda n: shared(letters, n))))))


def close_texts(texts: DataFrame) -> DataFrame:
    """(a, b, edits) for all pairs of distinct texts one or two edits apart that hold the same
    digits in the same order, a < b. ``texts`` has the column ``text``.

    A text has hundreds of keys, so only numbers stand next to them. The planner takes the keys
    for as small as the texts and would send them to every executor; the hint has both sides
    sorted and merged instead.
    """
    spark = texts.sparkSession
    numbered = stage(spark, texts.select("text").distinct().withColumn("id", F.monotonically_increasing_id()), f"{new_run_dir(spark, 'close_texts')}/texts")
    letters = F.length("text")
    keys = F.array_distinct(F.concat(F.when(letters <= LONG, deletion_keys(F.col("text"))).otherwise(F.array().cast("array<long>")),
                                     F.when(letters > LONG - EDITS, piece_keys(F.col("text"))).otherwise(F.array().cast("array<long>"))))
    digits = F.regexp_replace("text", "[^0-9]", "")
    filed = numbered.select("id", digits.alias("digits"), F.explode(keys).alias("key")).select("id", F.xxhash64("digits", "key").alias("key"))
    met = (filed.withColumnRenamed("id", "a_id").join(filed.withColumnRenamed("id", "b_id").hint("merge"), "key")
           .where("a_id < b_id").select("a_id", "b_id").distinct())
    of = lambda name: numbered.select(F.col("id").alias(f"{name}_id"), F.col("text").alias(name), digits.alias(f"{name}_digits"))
    pairs = met.join(of("a"), "a_id").join(of("b"), "b_id").where("a_digits = b_digits")
    return (pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
            .withColumn("edits", F.levenshtein("a", "b", EDITS)).where(F.col("edits") > 0))


def likely_misspellings(titles: DataFrame) -> DataFrame:
    """(title, likely_title, edits): pairs of books whose texts have at least ten letters and are
    one or two edits apart; the book with fewer rows in ``titles`` comes first.

    A book's text is its title in small letters without white space. Books with equally many
    rows are ordered so that ``likely_title`` is the first by code point. Titles with different numbers are
    volumes of a series, not misspellings.
    """
    spark = titles.sparkSession
    books = main_spellings(titles).groupBy("main_title").agg(F.sum("n_reviews").alias("n"))
    books = books.withColumn("text", F.lower(strip_whitespace(F.col("main_title")))).where(F.length("text") >= LEAST_LETTERS)
    books = stage(spark, books, f"{new_run_dir(spark, 'misspellings')}/books")
    of = lambda name: books.select(F.col("text").alias(name), F.struct((-F.col("n")).alias("by"), F.col("main_title").alias("title")).alias(f"{name}_book"))
    pairs = close_texts(books.select("text")).join(of("a"), "a").join(of("b"), "b")
    return pairs.select(F.greatest("a_book", "b_book")["title"].alias("title"), F.least("a_book", "b_book")["title"].alias("likely_title"), "edits")


def misspelled_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of books in the reviews whose titles differ by a letter or two."""
    return likely_misspellings(read_reviews(spark, data_dir).select("title"))
