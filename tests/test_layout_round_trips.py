"""Stored layout tables read, written and read again give the same rows."""

from __future__ import annotations

from corec.sources.layouts import (
    basket_lines, model_lines, pair_count_lines, parse_basket_lines, parse_model_lines, parse_pair_lines,
    parse_rec_lines, rec_lines,
)
from corec.sources.tables import read_lines


def rows(df):
    return sorted(map(repr, df.collect()))


def test_stored_layouts_round_trip(spark, data_root):
    folder = f"{data_root}/odd"
    baskets = parse_basket_lines(read_lines(spark, folder, "basket_lines")).withColumnRenamed("titles", "items")
    assert rows(parse_basket_lines(basket_lines(baskets)).withColumnRenamed("titles", "items")) == rows(baskets)
    pairs = parse_pair_lines(read_lines(spark, folder, "pair_lines"))
    assert rows(parse_pair_lines(pair_count_lines(pairs))) == rows(pairs)
    model = parse_model_lines(read_lines(spark, folder, "model_lines"))
    assert rows(parse_model_lines(model_lines(model))) == rows(model)
    recs = parse_rec_lines(read_lines(spark, folder, "rec_lines"))
    assert rows(parse_rec_lines(rec_lines(recs))) == rows(recs)
