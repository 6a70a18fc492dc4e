"""Parse and validate raw review CSV lines.

A line is the ten review fields separated by commas; a field holding a comma or quote is
wrapped in double quotes with inner quotes doubled. Lines are never joined, so a record
cannot span lines. Parsing is one projection over the scan: no shuffle, no Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corec.functions.text import count_char, drop_trailing_cr, split_outside_quotes, unquote
from corec.sources.tables import REVIEW_COLUMNS

# The header line of the review CSV.
HEADER_LINE = ("Id,Title,Price,User_id,profileName,review/helpfulness,review/score,"
               "review/time,review/summary,review/text")

# Outcomes of a line, in the order they are tested; the first that applies wins.
REJECT_REASONS = ["empty", "header", "unbalanced_quotes", "too_few_fields"]
OUTCOMES = REJECT_REASONS + ["anonymous", "not_positive", "positive"]

POSITIVE_SCORES = ("4.0", "5.0")


def parse_review_lines(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``line``, ``reject_reason`` (null when accepted) and the ten unquoted fields.

    Fields after the tenth are dropped. Empty fields, quoted or not, are null.
    """
    line = F.col("line")
    tokens = F.col("_tokens")
    reason = (
        F.when(line == "", F.lit("empty"))
        .when(line == HEADER_LINE, F.lit("header"))
        .when(count_char(line, '"') % 2 == 1, F.lit("unbalanced_quotes"))
        .when(F.size(tokens) < 10, F.lit("too_few_fields"))
    )
    parsed = (
        lines.withColumn("line", drop_trailing_cr(F.col(value_col)))
        .withColumn("_tokens", F.when(count_char(F.col("line"), '"') % 2 == 0, split_outside_quotes(F.col("line"))))
        .withColumn("reject_reason", reason)
    )
    # The first ten tokens are unquoted as one array; each field is then a cheap lookup,
    # which keeps generated code small however many filters later read the fields.
    parsed = parsed.withColumn("_fields", F.when(F.col("reject_reason").isNull(),
                                                 F.transform(F.slice(F.col("_tokens"), 1, 10), unquote)))
    fields = [F.when(F.get(F.col("_fields"), i) != "", F.get(F.col("_fields"), i)).alias(name)
              for i, name in enumerate(REVIEW_COLUMNS)]
    kept = [c for c in parsed.columns if c not in ("_tokens", "_fields") and c not in REVIEW_COLUMNS]
    return parsed.select(*kept, *fields)


def scan_reviews(lines: DataFrame, value_col: str = "value") -> DataFrame:
    """The ten review fields of every line, with ``n_fields`` and ``quotes_balanced``.

    ``n_fields`` counts the commas left after quoted runs are removed, plus one;
    ``quotes_balanced`` is true when no quote is left over. Fields are unquoted; empty
    fields, fields past the end of a short line and all fields of a line whose quotes do
    not balance are null. A trailing carriage return is not part of the line.
    """
    scanned = (lines.select(drop_trailing_cr(F.col(value_col)).alias("_line"))
               .withColumn("_tokens", split_outside_quotes(F.col("_line")))
               .withColumn("_rest", F.regexp_replace(F.col("_line"), r'"[^"]*"', "")))
    balanced = ~F.col("_rest").contains('"')
    fields = [F.when(balanced & (unquote(F.get(F.col("_tokens"), i)) != ""), unquote(F.get(F.col("_tokens"), i)))
              .alias(name) for i, name in enumerate(REVIEW_COLUMNS)]
    return scanned.select(*fields, (count_char(F.col("_rest"), ",") + 1).cast("int").alias("n_fields"),
                          balanced.alias("quotes_balanced"))


def drop_malformed(scanned: DataFrame) -> DataFrame:
    """Scanned reviews with at least ten fields and balanced quotes; extra fields were
    already dropped by the scan."""
    return (scanned.filter((F.col("n_fields") >= 10) & F.col("quotes_balanced"))
            .drop("n_fields", "quotes_balanced"))


def accepted_reviews(parsed: DataFrame) -> DataFrame:
    """Accepted lines as review rows with the ten text columns."""
    return parsed.filter(F.col("reject_reason").isNull()).select(*REVIEW_COLUMNS)


def rejected_lines(parsed: DataFrame, value_col: str = "value") -> DataFrame:
    """Rejected lines, unchanged, with their reason."""
    return parsed.filter(F.col("reject_reason").isNotNull()).select(
        F.col(value_col).alias("value"), F.col("reject_reason").alias("reason"))


def line_outcome(parsed: DataFrame, scores: tuple[str, ...] = POSITIVE_SCORES) -> Column:
    """The one outcome of every parsed line: a reject reason, 'anonymous',
    'not_positive' or 'positive'."""
    return (
        F.when(F.col("reject_reason").isNotNull(), F.col("reject_reason"))
        .when(F.coalesce(F.length("user_id"), F.lit(0)) == 0, F.lit("anonymous"))
        .when(~F.coalesce(F.col("score").isin(*scores), F.lit(False)), F.lit("not_positive"))
        .otherwise(F.lit("positive"))
    )
