"""Ordering, indexing, pairing and set-like operators on small hand-built frames."""

import math

from pyspark.sql import functions as F

from sparkworks.operators.relational import (adjacent_pairs, cogroup_lists, intersect_by_key, remove_outliers,
                                             top_n_per_group, trailing_mean, with_row_index)


def test_row_index_is_gap_free_and_follows_order(spark):
    rows = [(i % 7, f"k{i:03d}") for i in range(200)]
    df = spark.createDataFrame(rows, "g int, k string").repartition(5)
    out = with_row_index(df, ["g", "k"], name="idx", partitions=6).collect()
    idx = sorted(r["idx"] for r in out)
    assert idx == list(range(200))
    ordered = [(r["g"], r["k"]) for r in sorted(out, key=lambda r: r["idx"])]
    assert ordered == sorted(rows)


def test_row_index_of_empty_frame(spark):
    df = spark.createDataFrame([], "a int")
    assert with_row_index(df, ["a"]).count() == 0


def test_trailing_mean_matches_definition(spark):
    df = spark.createDataFrame([("A", 1, 10.0), ("A", 2, 18.0), ("A", 3, 20.0), ("A", 4, 30.0), ("B", 1, 5.0)],
                               "s string, t int, p double")
    got = {(r["s"], r["t"]): r["moving_avg"] for r in trailing_mean(df, "s", ["t"], "p", 3).collect()}
    assert got[("A", 1)] == 10.0 and got[("A", 2)] == 14.0 and got[("A", 3)] == 16.0
    assert math.isclose(got[("A", 4)], 68.0 / 3)
    assert got[("B", 1)] == 5.0


def test_trailing_mean_rejects_empty_window(spark):
    df = spark.createDataFrame([("A", 1, 1.0)], "s string, t int, p double")
    try:
        trailing_mean(df, "s", ["t"], "p", 0)
    except ValueError:
        return
    raise AssertionError("n < 1 must be rejected")


def test_adjacent_pairs_stay_inside_keys(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (1, 3, "a"), (2, 1, "c"), (3, 1, "d"), (3, 2, "d")],
                               "u int, t int, s string")
    got = sorted((r["u"], r["from_value"], r["to_value"]) for r in adjacent_pairs(df, "u", ["t"], "s").collect())
    assert got == [(1, "a", "b"), (1, "b", "a"), (3, "d", "d")]


def test_top_n_per_group_ranks_from_one(spark):
    df = spark.createDataFrame([(1, 5), (1, 7), (1, 6), (2, 1)], "g int, v int")
    got = sorted((r["g"], r["rank"], r["v"]) for r in top_n_per_group(df, ["g"], [F.col("v").desc()], 2).collect())
    assert got == [(1, 1, 7), (1, 2, 6), (2, 1, 1)]


def test_cogroup_gives_empty_lists_for_missing_side(spark):
    left = spark.createDataFrame([(1, 10), (1, 9), (2, 5)], "k int, v int")
    right = spark.createDataFrame([(1, 3), (3, 4)], "k int, v int")
    got = {r["k"]: (r["l"], r["r"]) for r in cogroup_lists(left, right, "k", "v", "v", "l", "r").collect()}
    assert got == {1: ([9, 10], [3]), 2: ([5], []), 3: ([], [4])}


def test_intersect_by_key_keeps_all_rows_of_both_sides(spark):
    left = spark.createDataFrame([(1, "a"), (1, "b"), (2, "c")], "k int, v string")
    right = spark.createDataFrame([(1, "x"), (3, "y")], "k int, v string")
    got = sorted((r["k"], r["v"]) for r in intersect_by_key(left, right, "k").collect())
    assert got == [(1, "a"), (1, "b"), (1, "x")]


def test_outliers_constant_column_keeps_nothing(spark):
    df = spark.createDataFrame([(1.0,), (1.0,), (1.0,)], "x double")
    assert remove_outliers(df, "x").count() == 0


def test_outliers_strict_population_bound(spark):
    values = [0.0] * 20 + [100.0]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    kept = [r["x"] for r in remove_outliers(df, "x", 3.0).collect()]
    mean = sum(values) / len(values)
    sd = math.sqrt(sum((v - mean) ** 2 for v in values) / len(values))
    assert sorted(kept) == sorted(v for v in values if abs(v - mean) < 3 * sd)


def test_sorted_within_keys_orders_each_partition(spark):
    from sparkworks.operators.relational import sorted_within_keys
    rows = [(k % 3, (k * 7) % 11) for k in range(60)]
    df = spark.createDataFrame(rows, "k int, v int")
    parts = sorted_within_keys(df, ["k"], ["v"], partitions=4).rdd.glom().collect()
    flat = [(r["k"], r["v"]) for p in parts for r in p]
    assert flat == sorted(rows)
