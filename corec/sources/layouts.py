"""The text layouts the stages store, with a formatter and a reader for each.

``⇥`` is a tab and ``·`` a space.

=================  ===========================  ==========================================
layout             one line                     example
=================  ===========================  ==========================================
basket             user⇥T1,T2,T3                ``u2⇥Dune,"Eats, Shoots",Emma``
pair count         A,·B,⇥N                      ``Dune,·Emma,⇥3``
neighbor list      TITLE⇥,··N1,··N2,·           ``Kelfen⇥,··Velmor,··"Salt, Ash",·``
recommendation     user,⇥R1,·R2,·R3             ``u2,⇥Dune,·Emma,·Ulysses``
score              hits                         ``2``
=================  ===========================  ==========================================

Titles holding a comma or a double quote are CSV-quoted. Line breaks cannot be stored in
these layouts, nor tabs in a user or in a neighbor-list key; Parquet is the lossless format.
Formatters and readers are plain projections, so they run in the scan's stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corec.functions.text import (
    csv_quote, java_trim, split_once, split_outside_quotes, split_titles, strip_whitespace, unquote,
)

_WHOLE_NUMBER = r"^[+-]?[0-9]+$"


# ---- baskets -------------------------------------------------------------------------

def format_basket_line(user: Column, items: Column) -> Column:
    """user, a tab, then the titles joined by ',' (quoted when needed)."""
    return F.concat(user, F.lit("\t"), F.array_join(F.transform(items, csv_quote), ","))


def basket_lines(baskets: DataFrame) -> DataFrame:
    """Baskets (user_id, items) as text lines in the basket layout."""
    return baskets.select(format_basket_line(F.col("user_id"), F.col("items")).alias("value"))


def parse_basket_lines(lines: DataFrame) -> DataFrame:
    """Read basket lines into (user_id, titles).

    The line splits at its first tab; lines without one, or with nothing after it, are
    skipped. titles keeps the stored order and any repeats; the user is not trimmed.
    """
    user, rest = split_once(F.col("value"), "\t")
    return (lines.select(user.alias("user_id"), rest.alias("_rest"))
            .filter(F.length("_rest") > 0)
            .select("user_id", split_titles(F.col("_rest")).alias("titles")))


def parse_basket_lines_for_scoring(lines: DataFrame) -> DataFrame:
    """Read basket lines as scoring truth: (user_key, titles).

    The user is trimmed of surrounding whitespace and control characters; all whitespace
    is removed from the title part before it is split. A line with a tab and nothing after
    it is one basket holding the empty title.
    """
    user, rest = split_once(F.col("value"), "\t")
    return (lines.select(user.alias("_user"), rest.alias("_rest"))
            .filter(F.col("_rest").isNotNull())
            .select(java_trim(F.col("_user")).alias("user_key"),
                    split_titles(strip_whitespace(F.col("_rest"))).alias("titles")))


# ---- pair counts ---------------------------------------------------------------------

def format_pair_line(item: Column, neighbor: Column, count: Column) -> Column:
    """item, ', ', neighbor, ',', a tab, then the count."""
    return F.concat(csv_quote(item), F.lit(", "), csv_quote(neighbor), F.lit(",\t"), count.cast("string"))


def pair_count_lines(pairs: DataFrame) -> DataFrame:
    """Pair counts (item, neighbor, pair_count) as text lines."""
    return pairs.select(format_pair_line(F.col("item"), F.col("neighbor"), F.col("pair_count")).alias("value"))


def parse_pair_lines(lines: DataFrame) -> DataFrame:
    """Read pair-count lines into (item, neighbor, pair_count), one row per line.

    Lines with fewer than three fields, or whose third field is not a whole number, are
    skipped. The neighbor loses the one space after the comma; both titles are unquoted.
    Repeated pairs are kept here; see ``stored_pair_counts``.
    """
    tokens = split_outside_quotes(F.col("value"))
    count_text = F.regexp_replace(F.get(F.col("_tokens"), 2), r"^\s+|\s+\z", "")
    return (lines.select(tokens.alias("_tokens"))
            .filter(F.size("_tokens") >= 3)
            .select(unquote(F.get(F.col("_tokens"), 0)).alias("item"),
                    unquote(F.regexp_replace(F.get(F.col("_tokens"), 1), "^ ", "")).alias("neighbor"),
                    F.when(count_text.rlike(_WHOLE_NUMBER), count_text.try_cast("bigint")).alias("pair_count"))
            .filter(F.col("pair_count").isNotNull()))


def stored_pair_counts(lines: DataFrame) -> DataFrame:
    """Pair counts from a stored file; a pair on several lines takes its largest count."""
    return (parse_pair_lines(lines).groupBy("item", "neighbor")
            .agg(F.max("pair_count").alias("pair_count")))


# ---- neighbor lists (the model) ------------------------------------------------------

def format_model_line(item: Column, neighbors: Column) -> Column:
    """item, a tab, ',', then two spaces, the neighbor and ',' per neighbor, then one space."""
    entries = F.transform(neighbors, lambda n: F.concat(F.lit("  "), csv_quote(n), F.lit(",")))
    return F.concat(csv_quote(item), F.lit("\t,"), F.array_join(entries, ""), F.lit(" "))


def model_lines(model: DataFrame) -> DataFrame:
    """Neighbor lists (item, neighbors) as text lines in the model layout."""
    return model.select(format_model_line(F.col("item"), F.col("neighbors")).alias("value"))


def parse_model_lines(lines: DataFrame) -> DataFrame:
    """Read model lines into (item, neighbors), neighbors in stored rank order.

    The line splits at its first tab. The rest loses its first comma and is split at
    commas outside quotes; the last token (the closing space) is dropped and each other
    token loses its two leading spaces. Lines without a tab are skipped. Other columns of
    the input, such as a line position, are kept.
    """
    title, rest = split_once(F.col("value"), "\t")
    rest_tokens = split_outside_quotes(F.regexp_replace(F.col("_rest"), "^([^,]*),", "$1"))
    neighbors = F.transform(
        F.slice(F.col("_tokens"), 1, F.greatest(F.size("_tokens") - 1, F.lit(0))),
        lambda t: unquote(F.regexp_replace(t, "^  ", "")))
    others = [c for c in lines.columns if c != "value"]
    return (lines.select(*others, unquote(title).alias("item"), rest.alias("_rest"))
            .filter(F.col("_rest").isNotNull())
            .withColumn("_tokens", rest_tokens)
            .select(*others, "item", neighbors.alias("neighbors")))


# ---- recommendation lists ------------------------------------------------------------

def format_rec_line(user: Column, recs: Column) -> Column:
    """user, ',', a tab, then the titles joined by ', ' (quoted when needed)."""
    return F.concat(user, F.lit(",\t"), F.array_join(F.transform(recs, csv_quote), ", "))


def rec_lines(recommendations: DataFrame) -> DataFrame:
    """Recommendation lists (user_id, recs) as text lines."""
    return recommendations.select(format_rec_line(F.col("user_id"), F.col("recs")).alias("value"))


def parse_rec_lines(lines: DataFrame) -> DataFrame:
    """Read recommendation lines into (user_id, recs) as written.

    The line splits at its first ',' followed by a tab; lines without it are skipped. The
    user is trimmed; titles after the first lose the one space after their comma.
    """
    user, rest = split_once(F.col("value"), ",\t")
    tokens = split_outside_quotes(F.col("_rest"))
    recs = F.transform(tokens, lambda t, i: unquote(F.when(i > 0, F.regexp_replace(t, "^ ", "")).otherwise(t)))
    return (lines.select(user.alias("_user"), rest.alias("_rest"))
            .filter(F.col("_rest").isNotNull())
            .select(java_trim(F.col("_user")).alias("user_id"), recs.alias("recs")))


def parse_rec_lines_for_scoring(lines: DataFrame) -> DataFrame:
    """Read recommendation lines as (user_key, recs) for scoring.

    The line splits at its first ',' followed by a tab; lines without it are skipped. The
    user is trimmed; all whitespace is removed from the titles before they are split.
    """
    user, rest = split_once(F.col("value"), ",\t")
    return (lines.select(user.alias("_user"), rest.alias("_rest"))
            .filter(F.col("_rest").isNotNull())
            .select(java_trim(F.col("_user")).alias("user_key"),
                    split_titles(strip_whitespace(F.col("_rest"))).alias("recs")))


# ---- scores --------------------------------------------------------------------------

def score_lines(scores: DataFrame) -> DataFrame:
    """Per-list hit counts as text lines, one bare number each."""
    return scores.select(F.col("hits").cast("string").alias("value"))


def parse_score_lines(lines: DataFrame) -> DataFrame:
    """Read score lines into ``hits``; a line that is not a whole number fails the job."""
    text = F.regexp_replace(F.col("value"), r"^\s+|\s+\z", "")
    hits = F.when(text.rlike(_WHOLE_NUMBER), text.cast("bigint")).otherwise(
        F.raise_error(F.concat(F.lit("score line is not a whole number: "), F.col("value"))))
    return lines.select(hits.cast("bigint").alias("hits"))
