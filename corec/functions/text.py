"""Column expressions for the comma-separated text that every stage reads and writes.

All of them are built from Spark's own SQL functions, so they run inside whole-stage
codegen on the executors and never call back into Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One field followed by its comma: runs of plain characters, quoted runs ("..."), and
# an unclosed quote that runs to the end of the text. The text gets a trailing comma
# before matching, so every field, the last one included, ends in a comma. Every
# quantifier is possessive and every position starts a match, so the scan is linear in
# the length of the line, however long the review text is.
FIELD_PATTERN = r'((?:[^,"]++|"[^"]*+"|"(?:[^",]++|,(?!\z))*+)*+),'

# Characters that Java's String.trim removes: every code point up to and including space.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def split_outside_quotes(text: Column) -> Column:
    """Split text at the commas that are not inside double quotes.

    Returns the raw tokens, quotes still on. An empty text gives one empty token,
    like Java's ``String.split(regex, -1)``.
    """
    return F.regexp_extract_all(F.concat(text, F.lit(",")), F.lit(FIELD_PATTERN), 1)


def unquote(token: Column) -> Column:
    """Remove wrapping double quotes and turn doubled quotes inside into single ones.

    A token that is not wrapped in quotes is returned unchanged.
    """
    wrapped = (F.length(token) >= 2) & token.startswith('"') & token.endswith('"')
    inner = F.substr(token, F.lit(2), F.length(token) - 2)
    return F.when(wrapped, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(token)


def split_titles(text: Column) -> Column:
    """Split a comma-separated title list and unquote every title."""
    return F.transform(split_outside_quotes(text), unquote)


def csv_quote(title: Column) -> Column:
    """Quote a title for a comma-separated list when it holds a comma or a double quote."""
    needs_quotes = title.contains(",") | title.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(title, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(needs_quotes, quoted).otherwise(title)


def count_char(text: Column, char: str) -> Column:
    """Number of occurrences of one character in the text."""
    return F.length(text) - F.length(F.replace(text, F.lit(char), F.lit("")))


def java_trim(text: Column) -> Column:
    """Trim leading and trailing spaces, tabs and control characters (code points <= 32).

    Spark's ``trim`` removes only spaces, so this is spelled as a regular expression.
    """
    return F.regexp_replace(text, _EDGE_CONTROL, "")


def strip_whitespace(text: Column) -> Column:
    """Remove every ASCII whitespace character (space, tab, line breaks, form feed)."""
    return F.regexp_replace(text, r"\s+", "")


def drop_trailing_cr(text: Column) -> Column:
    """Drop one carriage return at the very end of a line."""
    return F.regexp_replace(text, r"\r\z", "")


def split_once(text: Column, separator: str) -> tuple[Column, Column]:
    """Split at the first occurrence of a literal separator.

    Returns (before, after); after is null when the separator is absent.
    """
    position = F.instr(text, separator)
    found = position > 0
    before = F.when(found, F.substr(text, F.lit(1), position - 1))
    after = F.when(found, F.substr(text, position + len(separator), F.lit(1 << 30)))
    return before, after


def number_text(text: Column) -> Column:
    """The digits of a whole number without leading zeros; null for any other text."""
    return F.nullif(F.regexp_extract(text, r"\A0*([0-9]+)\z", 1), F.lit(""))


def number_order(text: Column) -> Column:
    """A text that sorts as the whole number does, however many digits it has."""
    digits = number_text(text)
    return F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits)
