"""Train/test splits.

The hash split decides a row's side from a seeded md5 of its key text alone, so it is
the same under any partitioning, row order or engine, and identical rows (or all rows of
one key) land on the same side. The random split draws a seeded uniform number per row,
as ``DataFrame.randomSplit`` does; it is reproducible only for the same partitioning.
Both add a ``side`` column in one pass instead of scanning the input once per side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corec.functions.hashing import row_key, side_by_hash

DEFAULT_WEIGHTS = (0.7, 0.3)
DEFAULT_SEED = 42


def split_by_key(df: DataFrame, key_cols: list[str], weights: tuple[float, float] = DEFAULT_WEIGHTS,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``side`` ('train' or 'test') from the md5 bucket of the key columns joined
    by ',' (null as '')."""
    key = F.col(key_cols[0]) if len(key_cols) == 1 else row_key(key_cols)
    if len(key_cols) == 1:
        key = F.coalesce(key, F.lit(""))
    return df.withColumn("side", side_by_hash(key, weights, seed))


def split_random(df: DataFrame, weights: tuple[float, float] = DEFAULT_WEIGHTS,
                 seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``side`` drawn at random: train with probability weights[0] / sum(weights)."""
    train, test = weights
    share = train / (train + test)
    return df.withColumn("side", F.when(F.rand(seed) < share, F.lit("train")).otherwise(F.lit("test")))


def split_reviews(df: DataFrame, key_cols: list[str] | None = None,
                  weights: tuple[float, float] = DEFAULT_WEIGHTS, seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test): by the hash of ``key_cols``, or at random when no key is given."""
    sided = split_by_key(df, key_cols, weights, seed) if key_cols else split_random(df, weights, seed)
    return side(sided, "train"), side(sided, "test")


def split_baskets(baskets: DataFrame, weights: tuple[float, float] = DEFAULT_WEIGHTS,
                  seed: int = DEFAULT_SEED) -> tuple[DataFrame, DataFrame]:
    """(train, test) baskets split by user, so whole readers are held out."""
    return split_reviews(baskets, ["user_id"], weights, seed)


def side(df: DataFrame, name: str) -> DataFrame:
    """The rows of one side, without the ``side`` column."""
    return df.filter(F.col("side") == name).drop("side")
