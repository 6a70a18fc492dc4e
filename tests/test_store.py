"""What runs store: versions of the basket store, and steps that are removed once they are replaced."""

from __future__ import annotations

import pytest

from corec.plans.common import Stages
from corec.plans.stored import upsert_user_baskets
from corec.sources.sinks import path_exists, read_store, store_versions, write_store_version
from tests.helpers import review


def test_upsert_adds_versions_and_is_idempotent(spark, tmp_path):
    store = str(tmp_path / "baskets")
    # Made-up stored basket lines: a reader on two lines, a one-title reader, a blank line.
    stored = spark.createDataFrame([("u1\tDune,Emma",), ("u1\tUlysses",), ("u2\tSolo",), ("",)], "value string")
    write_store_version(spark, stored, store)
    reviews = spark.createDataFrame(
        [review("b1", "Walden", "u2", "5.0"), review("b2", "Dune", "u3", "4.0"), review("b3", "Emma", "u3", "5.0"),
         review("b4", "Zorba", "u4", "3.0")],
        "book_id string, title string, price string, user_id string, profile_name string, helpfulness string, "
        "score string, review_time string, summary string, review_text string")
    first = {r["user_id"]: r["items"] for r in upsert_user_baskets(spark, store, reviews).collect()}
    assert first == {"u1": ["Dune", "Emma", "Ulysses"], "u2": ["Solo", "Walden"], "u3": ["Dune", "Emma"]}
    assert store_versions(spark, store) == [1, 2]
    second = {r["user_id"]: r["items"] for r in upsert_user_baskets(spark, store, reviews).collect()}
    assert second == first
    assert store_versions(spark, store) == [1, 2, 3]
    assert read_store(spark, store).count() == 3


def test_a_run_removes_only_steps_that_it_stored(spark, tmp_path):
    given = f"{tmp_path}/given"
    spark.range(5).write.parquet(given)
    stages = Stages(spark, "steps")
    first = stages.store(spark.read.parquet(given))
    second = stages.store(first.where("id > 2"))
    stages.remove(first)
    assert not path_exists(spark, f"{stages.root}/001")
    assert sorted(r.id for r in second.collect()) == [3, 4]
    for other in (spark.read.parquet(given), first, Stages(spark, "steps").store(second)):
        with pytest.raises(KeyError):
            stages.remove(other)
    assert spark.read.parquet(given).count() == 5
