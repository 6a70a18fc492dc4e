"""Seeded, portable hash buckets for reproducible splits.

A row's side depends only on its key text, never on partitioning or row order, and the
same rule can be written in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def md5_bucket(key: Column, seed: int = 42, buckets: int = 100) -> Column:
    """Bucket in [0, buckets) of a key: the first 8 hex digits of md5('<seed>:<key>')
    read as an unsigned integer, modulo ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % F.lit(buckets)


def train_share_percent(weights: tuple[float, float]) -> int:
    """Whole percent of rows that go to train for a (train, test) weight pair."""
    train, test = weights
    if train < 0 or test < 0 or train + test <= 0:
        raise ValueError(f"weights must be non-negative and not both zero: {weights}")
    return int(round(100 * train / (train + test)))


def side_by_hash(key: Column, weights: tuple[float, float] = (0.7, 0.3), seed: int = 42) -> Column:
    """'train' or 'test' for a key, by its seeded md5 bucket."""
    cut = train_share_percent(weights)
    return F.when(md5_bucket(key, seed) < cut, F.lit("train")).otherwise(F.lit("test"))


def row_key(columns: list[str]) -> Column:
    """The columns joined by ',' with null written as '': the key a whole row hashes by."""
    return F.concat_ws(",", *[F.coalesce(F.col(c), F.lit("")) for c in columns])
