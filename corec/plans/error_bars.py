"""How sure the evaluation is: intervals for the model's score, for bestsellers, and for the gap.

Readers are what could have turned out otherwise, so readers are redrawn, each with all of
their lists. In one redraw a reader comes up a Poisson number of times, with mean one. So each
reader's share in all redraws is drawn where their row lies, in one pass over the data, and
only the sums of each redraw are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corec.plans.time_holdout import scored_with_bestsellers
from corec.sources.tables import read_reviews

REDRAWS = 4000
LEAST_READERS = 10
MEASURES = ("model", "bestsellers", "difference")
SUMS = ("lists", "model_hits", "bestseller_hits")


def redraw(readers: DataFrame, redraws: int = REDRAWS, seed: int = 42) -> DataFrame:
    """(redraw, lists, model_hits, bestseller_hits): the sums of each redraw.

    ``readers`` is (readers, lists, model_hits, bestseller_hits), where ``readers`` is the
    number of readers with these three values. Their draws depend on the seed and the values
    alone, not on where the rows lie.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((redraws, len(SUMS)), dtype=np.int64)
        for batch in batches:
            for count, *values in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                times = np.random.default_rng([seed, *values]).poisson(count, redraws)
                sums += times[:, None] * np.array(values)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(redraws)), *(pa.array(column) for column in sums.T.copy())], ["redraw", *SUMS])

    drawn = readers.select("readers", *SUMS).mapInArrow(run, ", ".join(f"{c} long" for c in ("redraw", *SUMS)))
    return drawn.groupBy("redraw").agg(*[F.sum(c).alias(c) for c in SUMS])


def intervals(scored: DataFrame, redraws: int = REDRAWS, percent: float = 95) -> DataFrame:
    """(measure, mean_hits, low, high) from weighted hits by ``recommender`` and ``user_key``.

    With fewer than ten readers the bounds are null; without any list there are no rows.
    """
    of = lambda name, value: F.sum(F.when(F.col("recommender") == name, value).otherwise(0))
    hits = F.col("hits") * F.col("weight")
    readers = scored.groupBy("user_key").agg(of("model", F.col("weight")).alias("lists"), of("model", hits).alias("model_hits"), of("bestsellers", hits).alias("bestseller_hits"))
    # Most readers have one of a few small values, so readers with equal values are drawn together.
    alike = readers.groupBy(*SUMS).agg(F.count("*").alias("readers"))
    model, best = F.col("model_hits") / F.col("lists"), F.col("bestseller_hits") / F.col("lists")
    means = [mean.alias(name) for name, mean in zip(MEASURES, (model, best, model - best), strict=True)]
    total = alike.agg(F.sum("readers").alias("n"), *[F.sum(F.col("readers") * F.col(c)).alias(c) for c in SUMS]).where("n > 0").select("n", *means)
    tail = (100 - percent) / 200
    bounds = redraw(alike, redraws).where("lists > 0").select(*means).agg(
        *[F.percentile(name, F.array(F.lit(tail), F.lit(1 - tail))).alias(f"{name}_bounds") for name in MEASURES])
    bound = lambda name, i: F.when(F.col("n") >= LEAST_READERS, F.col(f"{name}_bounds")[i])
    return total.crossJoin(bounds).select(F.inline(F.array(*[F.struct(  # one row on each side
        F.lit(name).alias("measure"), F.col(name).alias("mean_hits"), bound(name, 0).alias("low"), bound(name, 1).alias("high")) for name in MEASURES])))


def evaluation_error_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """95 % intervals for the model, for bestsellers and for their difference, on later reviews."""
    return intervals(scored_with_bestsellers(read_reviews(spark, data_dir)))
