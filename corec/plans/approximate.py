"""The most frequent co-liked pairs, for catalogs where exact pair counting costs too much."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.approx import frequent_pairs
from corec.plans.model import liked_items
from corec.sources.tables import read_reviews


def _memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return liked_items(read_reviews(spark, data_dir)).select(F.col("user_id").alias("basket"), "item")


def frequent_title_pairs_approx(spark: SparkSession, data_dir: str, phi: float = 1e-4) -> DataFrame:
    """Ordered title pairs liked together by at least a share ``phi`` of all pair
    occurrences: (item, neighbor, est_count). Only pairs of titles frequent enough to
    qualify are counted; their estimates are exact."""
    return frequent_pairs(_memberships(spark, data_dir), phi)
