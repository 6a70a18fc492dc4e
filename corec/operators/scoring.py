"""Offline scoring: how many recommended titles a reader already liked.

A list meets every basket of its reader (readers compared by a trimmed key). Its hits
are the size of the multiset intersection of the list and the basket after all
whitespace is removed from titles (case kept): a title counts as often as the smaller of
its two multiplicities. Optionally one extra hit is given when the basket holds at most
one title.

Rather than carrying a whole basket array next to every list, lists and baskets are
exploded into (reader, title) elements and matched by an equi-join on (reader, title).
Work is then proportional to the list entries, and a very active reader's elements
spread over many tasks by title. Identical lists and identical baskets are merged first
and carried as a weight, so repeats cost nothing extra and stay exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from corec.functions.text import java_trim, strip_whitespace


def trimmed_user(col: str = "user_id") -> Column:
    """The reader key for scoring: the user with surrounding whitespace removed."""
    return java_trim(F.col(col))


def _digest(col: str) -> Column:
    """A short key that stands for a whole list or basket where rows are matched."""
    return F.unhex(F.sha2(F.to_json(col), 256))


def _title_counts(df: DataFrame, keys: list[str], titles: str, with_position: bool) -> DataFrame:
    if with_position:
        exploded = df.select(*keys, F.posexplode(titles).alias("_pos", "_t"))
        return exploded.select(*keys, (F.col("_pos") + 1).alias("_pos"), strip_whitespace(F.col("_t")).alias("_t"))
    exploded = df.select(*keys, F.explode(titles).alias("_t"))
    return (exploded.select(*keys, strip_whitespace(F.col("_t")).alias("_t"))
            .groupBy(*keys, "_t").agg(F.count(F.lit(1)).alias("_rc")))


def score_lists(lists: DataFrame, baskets: DataFrame, list_cols: list[str],
                extra_hit_max_size: int | None = 1, ks: list[int] | None = None) -> DataFrame:
    """Score every (list, basket) pair of the same reader.

    ``lists`` has ``user_key``, ``recs`` and the ``list_cols`` to keep (``recs`` may be
    among them); ``baskets`` has ``user_key`` and ``titles``. Returns ``user_key``, the
    list columns, ``hits`` and ``weight``, the number of identical (list, basket) pairs
    the row stands for. With ``ks``, lists are cut to their first k entries for every k
    given, and a ``k`` column is added.
    """
    list_key = F.struct(*[F.col(c) for c in ["recs", *[c for c in list_cols if c != "recs"]]])
    merged_lists = (lists.groupBy("user_key", list_key.alias("_lkey")).agg(F.count(F.lit(1)).alias("_lw"))
                    .withColumn("_lid", _digest("_lkey")))
    merged_baskets = (baskets.groupBy("user_key", "titles").agg(F.count(F.lit(1)).alias("_bw"))
                      .withColumn("_bid", _digest("titles"))
                      .withColumn("_bsize", F.size("titles")))

    # Both uses of each merged side keep its weight, so Spark computes it once and
    # reuses the shuffle.
    basket_elems = (merged_baskets.select("user_key", "_bid", "_bw", "_bsize", F.explode("titles").alias("_t"))
                    .select("user_key", "_bid", "_bw", "_bsize", strip_whitespace(F.col("_t")).alias("_t"))
                    .groupBy("user_key", "_bid", "_bw", "_bsize", "_t").agg(F.count(F.lit(1)).alias("_bc"))
                    .drop("_bw", "_bsize"))

    keys = ["user_key", "_lid", "_bid"]
    list_elems = _title_counts(merged_lists.withColumn("_recs", F.col("_lkey.recs")),
                               ["user_key", "_lid", "_lw"], "_recs", with_position=ks is not None).drop("_lw")
    matched = list_elems.join(basket_elems, ["user_key", "_t"])
    if ks is None:
        hits = matched.groupBy(*keys).agg(F.sum(F.least("_rc", "_bc")).alias("_hits"))
    else:
        within = [F.count(F.when(F.col("_pos") <= k, 1)).alias(f"_rc{k}") for k in ks]
        per_title = matched.groupBy(*keys, "_t").agg(F.first("_bc").alias("_bc"), *within)
        hits = per_title.groupBy(*keys).agg(F.array(*[F.sum(F.least(f"_rc{k}", "_bc")) for k in ks]).alias("_hits"))

    scored = (merged_lists.join(merged_baskets.select("user_key", "_bid", "_bw", "_bsize"), "user_key")
              .join(hits, keys, "left"))
    if ks is not None:
        # One row per length only now, so that no list is sent once for every length.
        scored = scored.withColumn("_at", F.explode(F.array(*[
            F.struct(F.lit(k).alias("k"), F.get("_hits", F.lit(i)).alias("hits")) for i, k in enumerate(ks)])))
        scored = scored.withColumns({"k": F.col("_at.k"), "_hits": F.col("_at.hits")})
    extra = F.lit(0) if extra_hit_max_size is None else F.when(F.col("_bsize") <= extra_hit_max_size, 1).otherwise(0)
    out_cols = [F.col("user_key")] + [F.col(f"_lkey.{c}").alias(c) for c in list_cols]
    if ks is not None:
        out_cols.append(F.col("k").cast("int").alias("k"))
    return scored.select(
        *out_cols,
        (F.coalesce(F.col("_hits"), F.lit(0)) + extra).cast("bigint").alias("hits"),
        (F.col("_lw") * F.col("_bw")).alias("weight"))


def normalize_titles(df: DataFrame, array_cols: list[str]) -> DataFrame:
    """Remove all whitespace from every title of the given array columns; case is kept."""
    return df.withColumns({c: F.transform(c, strip_whitespace) for c in array_cols})


def count_hits(recs: Column, items: Column) -> Column:
    """Size of the multiset intersection of two title arrays: each common title counts
    as often as the smaller of its two multiplicities; order is ignored.

    An array expression, linear in the basket per list entry: the direct form for one
    list next to one basket. ``score_lists`` scores whole tables without pairing lists
    with basket arrays.
    """
    def both(acc, x):
        return acc + F.least(F.size(F.filter(recs, lambda y: y == x)), F.size(F.filter(items, lambda y: y == x)))
    return F.aggregate(F.array_intersect(recs, items), F.lit(0).cast("bigint"), both)


def singleton_credit(hits: Column, items: Column, max_size: int = 1) -> Column:
    """One extra hit when the basket holds at most ``max_size`` titles."""
    return hits + F.when(F.size(items) <= max_size, 1).otherwise(0)


def join_truth(lists: DataFrame, baskets: DataFrame) -> DataFrame:
    """Each list next to every basket of its reader, readers compared after trimming:
    (user_id, seed_item, recs, items). Readers on one side only drop out."""
    keyed_lists = lists.withColumn("_key", trimmed_user())
    keyed_baskets = baskets.select(trimmed_user().alias("_key"), "items")
    return keyed_lists.join(keyed_baskets, "_key").select("user_id", "seed_item", "recs", "items")


def mean_hits(scores: DataFrame) -> DataFrame:
    """The mean of ``hits`` over all rows, one row; no row for an empty input."""
    return (scores.groupBy().agg(F.count(F.lit(1)).alias("_n"), F.avg("hits").cast("double").alias("mean_hits"))
            .filter(F.col("_n") > 0).select("mean_hits"))


def list_hit_rate(scores: DataFrame) -> DataFrame:
    """n_lists and the share of rows whose ``hits`` is at least one; no row for an empty
    input. The one-or-zero view of accuracy: it never exceeds the mean of the hits."""
    return (scores.groupBy()
            .agg(F.count(F.lit(1)).cast("bigint").alias("n_lists"),
                 F.avg(F.when(F.col("hits") >= 1, 1.0).otherwise(0.0)).alias("hit_rate"))
            .filter(F.col("n_lists") > 0))


def expand_weights(scored: DataFrame) -> DataFrame:
    """One row per scored list: repeat each row ``weight`` times and drop the weight."""
    return scored.withColumn("_rep", F.explode(F.array_repeat(F.lit(1), F.col("weight").cast("int")))).drop("_rep", "weight")


def summarize(scored: DataFrame, group_cols: list[str] | None = None) -> DataFrame:
    """n_lists, mean_hits (mean hits per list) and hit_rate (share of lists with a hit).

    Weighted sums, so partial aggregation does all the work before the one small
    shuffle. Without grouping, an empty input gives no row rather than one null row.
    """
    w = F.col("weight")
    n = F.sum(w)
    agg = [n.cast("bigint").alias("n_lists"),
           (F.sum(F.col("hits") * w) / n).cast("double").alias("mean_hits"),
           (F.sum(F.when(F.col("hits") > 0, w).otherwise(0)) / n).cast("double").alias("hit_rate")]
    grouped = scored.groupBy(*group_cols) if group_cols else scored.groupBy()
    return grouped.agg(*agg).filter(F.col("n_lists") > 0)


def per_user(scored: DataFrame) -> DataFrame:
    """Per reader: n_lists, total_hits and whether any list hit."""
    w = F.col("weight")
    return (scored.groupBy(F.col("user_key").alias("user_id"))
            .agg(F.sum(w).cast("bigint").alias("n_lists"),
                 F.sum(F.col("hits") * w).cast("bigint").alias("total_hits"),
                 F.max(F.col("hits") > 0).alias("any_hit")))
