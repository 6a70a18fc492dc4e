"""Small document tables with nulls, empty and long texts, repeated rows and clashing column names. All texts are invented."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, source string, key_id string, n_words string, fingerprint string, spans string, _decision string, removed string"


def documents(spark, rows):
    """(id, text) rows as documents with extra columns named like the operators' own."""
    return spark.createDataFrame([(i, t, "host", "x", "x", "x", "x", "x", "x") for i, t in rows], SCHEMA)


ODD = [(1, None), (2, ""), (3, " \t\n"), (None, "a b c d e f"), (4, "same text here"), (4, "same text here"), (4, "other text"),
       (5, "word " * 60_000), (6, "x" * 200_000), (7, "é ß 漢字 🙂\n\n")]
