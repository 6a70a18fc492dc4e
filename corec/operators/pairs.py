"""Co-liked pair counts: for every ordered pair of items, how many baskets hold both.

A basket with n items yields n(n-1) ordered pairs, far more than it has items. So baskets are
sent to where pairs are counted, and not the pairs:

* all items are hashed into groups, and every two groups make a cell of the table of pairs;
* a basket sends its items of both groups to each cell that it has pairs in, and all baskets'
  pairs of a cell are made and counted in one task;
* there are at least about as many cells as shuffle partitions, so the pairs of a very large basket
  spread over all tasks, and more where there are many pairs, so that a task can count its own in memory;
* only the unordered pair (smaller, larger) is counted, and the mirrored direction is added
  afterwards by a narrow projection.

Where the pairs themselves are asked for, a blocked self-join makes them: each basket is hashed
into ``ceil(n / block_size)`` blocks, and every block pair of a basket is a join key of its own.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_BLOCK_SIZE = 1024
#: About how many pairs of items, summed over all baskets, are counted in one task.
PAIRS_PER_CELL = 1 << 21


def basket_memberships(baskets: DataFrame, basket_col: str = "user_id", items_col: str = "items") -> DataFrame:
    """(basket, item) rows from a table of basket arrays."""
    return baskets.select(F.col(basket_col).alias("basket"), F.explode(items_col).alias("item"))


def _block_pairs(memberships: DataFrame, basket_col: str, block_size: int) -> DataFrame:
    """(_basket, item_a, item_b) for every unordered pair of distinct items of a basket,
    generated block pair by block pair."""
    distinct_items = memberships.select(F.col(basket_col).alias("_basket"), "item").distinct()
    sizes = (distinct_items.groupBy("_basket").agg(F.count(F.lit(1)).alias("_n"))
             .filter(F.col("_n") >= 2))
    n_blocks = F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(block_size))).cast("int")
    sized = (distinct_items.join(sizes, "_basket")
             .withColumn("_blocks", n_blocks)
             .withColumn("_blk", F.pmod(F.xxhash64("item"), F.col("_blocks")).cast("int")))
    left = sized.select(
        "_basket", "item", F.col("_blk").alias("_bi"),
        F.explode(F.sequence(F.col("_blk"), F.col("_blocks") - 1)).alias("_bj"))
    right = sized.select(
        "_basket", F.col("item").alias("_other"), F.col("_blk").alias("_bj"),
        F.explode(F.sequence(F.lit(0), F.col("_blk"))).alias("_bi"))
    pairs = (left.join(right, ["_basket", "_bi", "_bj"])
             .filter((F.col("_bi") < F.col("_bj")) | (F.col("item") < F.col("_other"))))
    return pairs.select("_basket", F.least("item", "_other").alias("item_a"),
                        F.greatest("item", "_other").alias("item_b"))


def item_pairs(memberships: DataFrame, basket_col: str = "basket",
               block_size: int = DEFAULT_BLOCK_SIZE) -> DataFrame:
    """(basket, item, neighbor): every ordered pair of distinct items within a basket,
    n(n-1) rows for a basket of n distinct items, both directions, no self-pairs."""
    both = F.array(F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("neighbor")),
                   F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("neighbor")))
    return (_block_pairs(memberships, basket_col, block_size)
            .select(F.col("_basket").alias(basket_col), F.inline(both)))


def item_groups(likes: DataFrame, basket_col: str = "basket", pairs_per_cell: int = PAIRS_PER_CELL) -> tuple[int, int]:
    """Into how many groups to hash the items so that pairs are counted in tasks of about
    ``pairs_per_cell``, and how many tasks of that size all pairs would fill."""
    sizes = likes.select(basket_col, "item").where(F.col(basket_col).isNotNull()).distinct().groupBy(basket_col).agg(F.count("*").cast("double").alias("n"))
    pairs = sizes.agg(F.sum(F.col("n") * (F.col("n") - 1) / 2)).first()[0] or 0
    partitions = int(likes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return math.ceil(math.sqrt(2 * max(partitions, pairs / pairs_per_cell))), math.ceil(pairs / pairs_per_cell)


def item_hash(item: str, groups: int) -> Column:
    """The group of an item. Where ``groups`` is a multiple of another number, its groups lie
    within those of that number."""
    return F.pmod(F.xxhash64(item), F.lit(groups)).cast("int")


def unordered_pair_changes(likes: DataFrame, basket_col: str = "basket",
                           block_size: int = DEFAULT_BLOCK_SIZE, weight_col: str | None = None,
                           pairs_per_cell: int = PAIRS_PER_CELL, groups: int | None = None,
                           hashed: str = "item", cell_col: str | None = None) -> DataFrame:
    """(item_a, item_b, total) with item_a < item_b: in how many more baskets both items are
    now than before.

    ``likes`` has a basket, an ``item``, and whether the basket held it before (``was``) and
    holds it ``now``, the same in repeated rows. Only pairs with an item that has come or gone
    are made. At most ``block_size`` items of a basket stand in one row. The pairs are
    estimated first, in a small job of its own, to choose how many tasks count them, unless
    the number of item ``groups`` is given. An item may be a struct, grouped by its field
    ``hashed``. With ``cell_col``, that column tells pairs apart by the task that counted them.
    """
    weight = [weight_col] if weight_col else []
    groups = groups or item_groups(likes, basket_col, pairs_per_cell)[0]
    # Both sides of the join cut the same lists into blocks, so their order must be fixed.
    gathered = (likes.where(F.col(basket_col).isNotNull())
                .groupBy(F.col(basket_col).alias("_basket"), *weight, "was", "now", item_hash(hashed, groups).alias("_group"))
                .agg(F.array_sort(F.collect_set("item")).alias("_all")).where(F.size("_all") > 0))
    starts = F.sequence(F.lit(1), F.size("_all"), F.lit(block_size))
    blocks = (gathered.withColumn("_start", F.explode(starts))
              .select("_basket", *weight, F.struct("_group", "was", "now", "_start").alias("_block"), F.slice("_all", F.col("_start"), block_size).alias("_items")))
    others = blocks.select("_basket", F.col("_block").alias("_other_block"), F.col("_items").alias("_others"))
    same = F.col("_block") == F.col("_other_block")
    both = lambda when: (F.col(f"_block.{when}") & F.col(f"_other_block.{when}")).cast("long")
    low, high = F.col("_block._group"), F.col("_other_block._group")
    cells = (blocks.join(others, "_basket").where((F.col("_block") < F.col("_other_block")) | (same & (F.size("_items") > 1)))
             .select((F.shiftright(high * (high + 1), 1) + low).alias("_cell"), same.alias("_same"), (both("now") - both("was")).alias("_change"), "_items", "_others", *weight)
             .where("_change != 0").repartitionById(groups * (groups + 1) // 2, "_cell"))
    pairs = (cells.withColumn("_item", F.explode("_items")).drop("_items").withColumn("_other", F.explode("_others")).drop("_others")
             .where(~F.col("_same") | (F.col("_item") < F.col("_other"))))
    change = F.col("_change") * F.col(weight_col) if weight_col else F.col("_change")
    counted = (pairs.groupBy("_cell", F.least("_item", "_other").alias("item_a"), F.greatest("_item", "_other").alias("item_b"))
               .agg(F.sum(change).alias("total")).where("total != 0"))
    return counted.withColumnRenamed("_cell", cell_col) if cell_col else counted.drop("_cell")


def unordered_pair_counts(memberships: DataFrame, basket_col: str = "basket",
                          block_size: int = DEFAULT_BLOCK_SIZE, weight_col: str | None = None,
                          pairs_per_cell: int = PAIRS_PER_CELL, **cells) -> DataFrame:
    """(item_a, item_b, pair_count) with item_a < item_b, from (basket, item) rows.

    Repeated (basket, item) rows count once. With ``weight_col``, a per-basket weight
    column, each pair adds its basket's weight instead of one. ``cells`` are further options
    of ``unordered_pair_changes``.
    """
    new = memberships.withColumns({"was": F.lit(False), "now": F.lit(True)})
    return unordered_pair_changes(new, basket_col, block_size, weight_col, pairs_per_cell, **cells).withColumnRenamed("total", "pair_count")


def mirror_pairs(unordered: DataFrame) -> DataFrame:
    """Both directions of every unordered pair: (item, neighbor, pair_count), after any other columns."""
    both = F.array(
        F.struct(F.col("item_a").alias("item"), F.col("item_b").alias("neighbor"), F.col("pair_count")),
        F.struct(F.col("item_b").alias("item"), F.col("item_a").alias("neighbor"), F.col("pair_count")),
    )
    others = [c for c in unordered.columns if c not in ("item_a", "item_b", "pair_count")]
    return unordered.select(*others, F.inline(both))


def coliked_pair_counts(memberships: DataFrame, basket_col: str = "basket",
                        block_size: int = DEFAULT_BLOCK_SIZE, **cells) -> DataFrame:
    """(item, neighbor, pair_count) for every ordered pair of distinct items that share a
    basket; pair_count is the number of baskets holding both.

    Counts are symmetric, there are no self-pairs, and they sum to n(n-1) over the
    baskets' distinct sizes n. ``cells`` are further options of ``unordered_pair_changes``.
    """
    return mirror_pairs(unordered_pair_counts(memberships, basket_col, block_size, **cells))
