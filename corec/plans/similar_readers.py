"""Pairs of readers who liked largely the same titles, without comparing all readers.

Two baskets can only be half alike if they share a title early in a common order that puts
rare titles first. How early depends on the sizes of both. So each basket is filed under its
rarest titles, once for each size that a partner can have, and only baskets filed together
are compared. Popular titles stand last and bring readers together only if these
liked little else. The search finds every pair. Equal baskets are compared once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.pairs import item_pairs
from corec.plans.common import stage
from corec.plans.model import liked_items
from corec.session import new_run_dir
from corec.sources.tables import read_reviews


def size_classes(largest: int = 2**31) -> list[int]:
    """The smallest size of each class: single sizes at first, then each class a fifth wider."""
    starts = [2]
    while starts[-1] < largest:
        starts.append(max(starts[-1] + 1, starts[-1] * 6 // 5))
    return starts


def filed(baskets: DataFrame) -> DataFrame:
    """(title, own, partner, basket, size): where each basket is looked up and looked for.

    Two sets of m and n titles are half alike if they share (m + n) / 3 titles or more. Such
    sets have a common title among the first m - (m + n) / 3 + 1 of either.
    """
    starts = F.array(*[F.lit(s) for s in size_classes()])
    class_of = lambda size: F.size(F.filter(starts, lambda s: s <= size)) - 1
    size = F.col("size")
    sized = baskets.withColumn("size", F.size("titles")).withColumn("own", class_of(size))
    partner = F.explode(F.sequence(class_of(F.ceil(size / 2)), class_of(size * 2))).alias("partner")
    least_partner = F.greatest(F.get(starts, F.col("partner")), F.ceil(size / 2))
    prefix = (size - F.ceil((size + least_partner) / 3) + 1).cast("int")
    spread = sized.select("basket", "titles", "size", "own", partner).withColumn("prefix", prefix)
    return spread.select(F.explode(F.slice("titles", F.lit(1), F.col("prefix"))).alias("title"), "own", "partner", "basket", "size")


def half_alike(baskets: DataFrame) -> DataFrame:
    """(a, b, similarity) for all pairs of different baskets that share at least half of their
    distinct titles, a < b. ``baskets`` is (basket, titles), rare titles first, at least two."""
    places = filed(baskets)
    other = places.select("title", F.col("own").alias("partner"), F.col("partner").alias("own"), F.col("basket").alias("b"), F.col("size").alias("b_size"))
    sizes_fit = (F.col("size") <= 2 * F.col("b_size")) & (F.col("b_size") <= 2 * F.col("size"))
    candidates = places.join(other, ["title", "own", "partner"]).where((F.col("basket") < F.col("b")) & sizes_fit).select(F.col("basket").alias("a"), "b").distinct()
    of = lambda name: baskets.select(F.col("basket").alias(name), F.col("titles").alias(f"{name}_titles"))
    shared = F.size(F.array_intersect("a_titles", "b_titles"))
    compared = candidates.join(of("a"), "a").join(of("b"), "b").withColumn("shared", shared)
    similarity = F.col("shared") / (F.size("a_titles") + F.size("b_titles") - F.col("shared"))
    return compared.select("a", "b", similarity.alias("similarity")).where("similarity >= 0.5")


def similar_readers(likes: DataFrame) -> DataFrame:
    """(user_a, user_b, similarity) for all pairs of readers whose liked titles are at least half
    alike, user_a first by code point. ``likes`` is (user_id, item); readers with one title are left out."""
    spark = likes.sparkSession
    out = new_run_dir(spark, "similar_readers")
    likes = stage(spark, likes.distinct(), f"{out}/likes")
    # Numbers stand for titles. They are stored, because another run could give others.
    titles = stage(spark, likes.groupBy("item").agg(F.count("*").alias("n")).withColumn("id", F.monotonically_increasing_id()), f"{out}/titles")
    ordered: Column = F.array_sort(F.collect_list(F.struct("n", "id")))
    readers = (likes.join(titles, "item").groupBy("user_id").agg(F.transform(ordered, lambda t: t["id"]).alias("titles")).where(F.size("titles") >= 2))
    readers = stage(spark, readers, f"{out}/readers")
    baskets = stage(spark, readers.groupBy("titles").agg(F.min("user_id").alias("basket")), f"{out}/baskets")
    members = stage(spark, readers.join(baskets, "titles").select("basket", F.col("user_id").alias("item")), f"{out}/members")

    equal = item_pairs(members).where("item < neighbor").select(F.col("item").alias("user_a"), F.col("neighbor").alias("user_b"), F.lit(1.0).alias("similarity"))
    of = lambda name: members.select(F.col("basket").alias(name), F.col("item").alias(f"{name}_user"))
    alike = half_alike(baskets).join(of("a"), "a").join(of("b"), "b")
    return equal.unionByName(alike.select(F.least("a_user", "b_user").alias("user_a"), F.greatest("a_user", "b_user").alias("user_b"), "similarity"))


def readers_with_similar_taste(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pairs of readers who share at least half of the titles that either of them liked."""
    return similar_readers(liked_items(read_reviews(spark, data_dir)))
