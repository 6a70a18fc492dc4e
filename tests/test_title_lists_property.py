"""Properties: quoted title lists, layout lines and CSV-encoded review lines read back unchanged."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from corec.functions.text import csv_quote, split_titles
from corec.sources.layouts import (
    basket_lines, model_lines, pair_count_lines, parse_basket_lines, parse_model_lines, parse_pair_lines,
)
from corec.sources.reviews import parse_review_lines
from corec.sources.tables import REVIEW_COLUMNS

TITLE = st.text(alphabet=st.sampled_from(list('ab ,"\'\t\n:éü風')), max_size=8)


@settings(max_examples=15, deadline=None)
@given(st.lists(st.lists(TITLE, min_size=1, max_size=6), min_size=1, max_size=25))
def test_quoted_lists_split_back(spark, lists):
    df = spark.createDataFrame([(i, titles) for i, titles in enumerate(lists)], "i int, titles array<string>")
    joined = df.select("i", "titles", F.array_join(F.transform("titles", csv_quote), ",").alias("line"))
    back = joined.select("i", "titles", split_titles(F.col("line")).alias("back")).collect()
    assert all(r["back"] == r["titles"] for r in back)


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"x5.0é')), max_size=6)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.lists(FIELD, min_size=10, max_size=10), min_size=1, max_size=25))
def test_encoded_review_lines_parse_back(spark, records):
    # Made-up review records: ten arbitrary fields each, CSV-encoded as a line.
    def encode(field):
        return '"' + field.replace('"', '""') + '"' if ("," in field or '"' in field) else field

    lines = [",".join(encode(f) for f in record) for record in records]
    parsed = parse_review_lines(spark.createDataFrame([(v,) for v in lines], "value string")).collect()
    header = ",".join(["Id", "Title", "Price", "User_id", "profileName", "review/helpfulness", "review/score",
                       "review/time", "review/summary", "review/text"])
    for record, line, row in zip(records, lines, parsed):
        if line == "" or line == header:
            continue
        assert row["reject_reason"] is None
        assert [row[c] for c in REVIEW_COLUMNS] == [f if f != "" else None for f in record]


LAYOUT_TITLE = st.text(alphabet=st.sampled_from(list('ab ,"\n:é')), min_size=1, max_size=6)


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(LAYOUT_TITLE, st.lists(LAYOUT_TITLE, min_size=1, max_size=5)), min_size=1, max_size=15))
def test_layouts_round_trip_any_titles(spark, entries):
    model = spark.createDataFrame(entries, "item string, neighbors array<string>")
    assert sorted(map(tuple, parse_model_lines(model_lines(model)).collect())) == sorted(map(tuple, model.collect()))
    baskets = model.select(F.col("item").alias("user_id"), F.col("neighbors").alias("items"))
    assert (sorted(map(tuple, parse_basket_lines(basket_lines(baskets)).collect()))
            == sorted(map(tuple, baskets.collect())))
    pairs = spark.createDataFrame([(a, b, 2) for a, ns in entries for b in ns], "item string, neighbor string, pair_count bigint")
    assert sorted(map(tuple, parse_pair_lines(pair_count_lines(pairs)).collect())) == sorted(map(tuple, pairs.collect()))
