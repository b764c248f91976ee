"""Tokenising, counting and sequence helpers on small inputs with odd characters."""

from pyspark.sql import functions as F

from sparkworks.operators.text import NON_WHITESPACE_CHAR, body_of, code_points, kmers, neighbour_pairs, tokens


def test_body_starts_after_first_blank_line(spark):
    df = spark.createDataFrame([("H: a\n\nbody\n\nmore",), ("headers only",)], "text string")
    assert [r[0] for r in df.select(body_of("text")).collect()] == ["body\n\nmore", ""]


def test_tokens_split_on_ascii_white_space_only(spark):
    df = spark.createDataFrame([("  a\tb,\n\x0bc d  ",)], "t string")
    assert df.select(tokens(F.col("t"))).first()[0] == ["a", "b,", "c d"]


def test_non_white_space_characters_are_code_points(spark):
    df = spark.createDataFrame([("a b  c\U0001F600",)], "t string")
    chars = df.select(F.regexp_extract_all("t", F.lit(NON_WHITESPACE_CHAR), 1)).first()[0]
    assert chars == ["a", "b", "c", "\U0001F600"]


def test_code_points_keep_surrogate_pairs_whole(spark):
    df = spark.createDataFrame([("x\U0001F600y",)], "t string")
    assert df.select(code_points(F.col("t"))).first()[0] == ["x", "\U0001F600", "y"]


def test_kmers_of_short_and_long_sequences(spark):
    df = spark.createDataFrame([("ACGTA",), ("AC",), ("",)], "s string")
    assert [r[0] for r in df.select(kmers(F.col("s"), 3)).collect()] == [["ACG", "CGT", "GTA"], [], []]


def test_neighbour_pairs_window(spark):
    df = spark.createDataFrame([(["a", "b", "c"],)], "w array<string>")
    got = sorted((p["word"], p["neighbour"]) for p in df.select(neighbour_pairs(F.col("w"), 1)).first()[0])
    assert got == [("a", "b"), ("b", "a"), ("b", "c"), ("c", "b")]
