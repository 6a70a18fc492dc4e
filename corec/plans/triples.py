"""Sets of three titles that many readers liked together.

Candidates grow level by level: a set of three can only be frequent if its titles and all
its pairs are. Very large baskets would hold most candidates. But a set that ``least``
readers liked lies in at least one basket besides the ``least - 1`` largest, so those few are
never searched for sets. Each title carries one bit for each of them instead, and the bits
that all three titles share add up to the readers among them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.operators.pairs import item_pairs, unordered_pair_counts
from corec.plans.common import stage
from corec.plans.model import liked_items
from corec.session import new_run_dir
from corec.sources.tables import read_reviews


def liked_triples(likes: DataFrame, least: int = 5) -> DataFrame:
    """(title_a, title_b, title_c, n_readers) for all sets of three items in at least ``least``
    baskets, each set once and in code point order. ``likes`` is (user_id, item).

    ``least`` is at most 64, the number of bits that a title can carry.
    """
    if not 1 <= least <= 64:
        raise ValueError(f"least must be from 1 to 64: {least}")
    spark = likes.sparkSession
    out = new_run_dir(spark, "triples")
    likes = stage(spark, likes.distinct(), f"{out}/likes")
    frequent = likes.groupBy("item").agg(F.count("*").alias("n")).where(F.col("n") >= least)
    # Titles can be long, so they are numbered. The numbers are stored, because another run could give others.
    numbered = stage(spark, frequent.select("item", F.monotonically_increasing_id().alias("id")), f"{out}/titles")
    held = stage(spark, likes.join(numbered, "item").select(F.col("user_id").alias("basket"), F.col("id").alias("item")), f"{out}/held")

    largest = [row["basket"] for row in held.groupBy("basket").count().orderBy(F.desc("count"), "basket").limit(least - 1).collect()]
    bit = F.lit(0).cast("long")
    for place, basket in enumerate(largest):
        bit = F.when(F.col("basket") == basket, 1 << place).otherwise(bit)
    bits = held.withColumn("bit", bit).groupBy("item").agg(F.bit_or("bit").alias("bits"))

    pairs = stage(spark, unordered_pair_counts(held).where(F.col("pair_count") >= least).select("item_a", "item_b"), f"{out}/pairs")
    searched = held.where(~F.col("basket").isin(largest)) if largest else held
    own = item_pairs(searched).where("item < neighbor").join(pairs, (F.col("item") == F.col("item_a")) & (F.col("neighbor") == F.col("item_b")), "left_semi")
    own = stage(spark, own, f"{out}/basket_pairs")
    longer = own.select("basket", "item", F.col("neighbor").alias("third"))
    sets = own.join(longer, ["basket", "item"]).where("neighbor < third")
    sets = sets.join(pairs, (F.col("neighbor") == F.col("item_a")) & (F.col("third") == F.col("item_b")), "left_semi")
    counted = sets.groupBy("item", "neighbor", "third").agg(F.count("*").alias("n_readers"))

    for column in ("item", "neighbor", "third"):
        named = numbered.join(bits.withColumnRenamed("item", "id"), "id")
        counted = counted.join(named.select(F.col("id").alias(column), F.struct("item", "bits").alias(f"{column}_title")), column)
    titles = [F.col(f"{column}_title") for column in ("item", "neighbor", "third")]
    shared = F.bit_count(titles[0]["bits"].bitwiseAND(titles[1]["bits"]).bitwiseAND(titles[2]["bits"]))
    ordered = F.array_sort(F.array(*[title["item"] for title in titles]))
    return counted.select(*[ordered[i].alias(name) for i, name in enumerate(("title_a", "title_b", "title_c"))],
                          (F.col("n_readers") + shared).alias("n_readers")).where(F.col("n_readers") >= least)


def liked_title_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sets of three titles that at least five readers liked together."""
    return liked_triples(liked_items(read_reviews(spark, data_dir)))
