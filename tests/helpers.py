"""Small tables built by the tests themselves, written as single Parquet files."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq

from corec.sources.tables import REVIEW_COLUMNS


def write_lines(folder: str, name: str, lines: list[str]) -> None:
    pq.write_table(pa.table({"value": pa.array(lines, pa.string())}), f"{folder}/{name}.parquet")


def write_reviews(folder: str, rows: list[tuple]) -> None:
    columns = {c: pa.array([r[i] for r in rows], pa.string()) for i, c in enumerate(REVIEW_COLUMNS)}
    pq.write_table(pa.table(columns), f"{folder}/book_reviews.parquet")


def review(book_id, title, user, score, text="ok"):
    """A review row with filler in the fields no job reads."""
    return (book_id, title, None, user, "Reader", "0/0", score, "1000", "fine", text)
