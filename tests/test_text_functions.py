"""Column expressions for comma-separated titles, trimming and hash buckets."""

from __future__ import annotations

import hashlib

from pyspark.sql import functions as F

from corec.functions.hashing import md5_bucket
from corec.functions.text import csv_quote, java_trim, split_once, split_titles, strip_whitespace


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


def test_split_titles_respects_quotes(spark):
    assert one(spark, split_titles, 'Dune,"Eats, Shoots",Emma') == ["Dune", "Eats, Shoots", "Emma"]
    assert one(spark, split_titles, '"The ""Velmor"" Tales",x') == ['The "Velmor" Tales', "x"]
    assert one(spark, split_titles, "a,,b") == ["a", "", "b"]
    assert one(spark, split_titles, "") == [""]
    assert one(spark, split_titles, " lead, trail ") == [" lead", " trail "]


def test_quote_then_split_round_trips(spark):
    titles = ["plain", "Salt, Ash", 'He said "hi"', '"', ",", " spaced ", "", "Déjà 風花"]
    df = spark.createDataFrame([(titles,)], "t array<string>")
    joined = df.select(F.array_join(F.transform("t", csv_quote), ",").alias("line"))
    assert joined.select(split_titles(F.col("line")).alias("r")).first()["r"] == titles


def test_java_trim_removes_control_characters_only_at_edges(spark):
    assert one(spark, java_trim, "\t  A1 \x01\r") == "A1"
    assert one(spark, java_trim, " a b ") == "a b"
    assert one(spark, java_trim, " ") == ""


def test_strip_whitespace(spark):
    assert one(spark, strip_whitespace, " The  Hobbit\t\n") == "TheHobbit"


def test_split_once(spark):
    df = spark.createDataFrame([("u1\tA\tB",), ("none",)], "v string")
    before, after = split_once(F.col("v"), "\t")
    rows = df.select(before.alias("b"), after.alias("a")).collect()
    assert (rows[0]["b"], rows[0]["a"]) == ("u1", "A\tB")
    assert (rows[1]["b"], rows[1]["a"]) == (None, None)


def test_md5_bucket_matches_python(spark):
    keys = ["", "abc", "A00006HKW0OY4S", "Déjà vu, \"q\""]
    df = spark.createDataFrame([(k,) for k in keys], "k string")
    got = {r["k"]: r["b"] for r in df.select("k", md5_bucket(F.col("k")).alias("b")).collect()}
    for k in keys:
        expected = int(hashlib.md5(f"42:{k}".encode()).hexdigest()[:8], 16) % 100
        assert got[k] == expected
