"""Scalar functions, random tables, QR and keyed upserts on small built inputs."""

import numpy as np
from pyspark.sql import functions as F

from sparkworks.functions.geodesy import geodesic_distance, vincenty_metres
from sparkworks.functions.scalar import json_map_columns, log_time_columns, vector_columns
from sparkworks.operators.relational import upsert_by_key
from sparkworks.operators.sampling import random_table


def test_vincenty_known_distance():
    # Flinders Peak to Buninyong, the classic check value of the inverse formula.
    d = vincenty_metres([-37.95103341666667], [144.42486788888888], [-37.65282113888889], [143.92649552777777])
    assert abs(d[0] - 54972.271) < 0.01


def test_geodesic_udf_nulls_and_zero(spark):
    df = spark.createDataFrame([(0.0, 0.0, 0.0, 0.0), (None, 1.0, 2.0, 3.0), (0.0, 0.0, 0.0, 1.0)],
                               "a double, b double, c double, d double")
    got = [r[0] for r in df.select(geodesic_distance("a", "b", "c", "d")).collect()]
    assert got[0] == 0.0 and got[1] is None and abs(got[2] - 111319.491) < 0.01


def test_log_time_round_trip(spark):
    # A made-up log line.
    df = spark.createDataFrame([('1.2.3.4 - - [09/Feb/2025:04:09:48 +0100] "GET / HTTP/1.1" 200 1',), ("no time",)],
                               "line string")
    rows = df.select(*log_time_columns(F.col("line"))).collect()
    assert rows[0]["raw"] == "09/Feb/2025:04:09:48 +0100"
    assert rows[0]["stamp"] == "20250209030948"
    assert rows[0]["back"] == rows[0]["ts"] and rows[0]["epoch_ms"] == 1739070588000
    assert rows[1]["raw"] is None and rows[1]["ts"] is None


def test_vector_columns_null_and_sparse(spark):
    df = spark.createDataFrame([([0.0, 2.0, 0.0, -1.0],), (None,)], "f array<double>")
    rows = df.select(*vector_columns(F.col("f"), [1.0, 1.0, 1.0, 1.0])).collect()
    assert (rows[0]["first"], rows[0]["size"], rows[0]["nonzeros"], rows[0]["dot"]) == (0.0, 4, 2, 1.0)
    assert rows[0]["sparse_indices"] == [1, 3] and rows[0]["sparse_values"] == [2.0, -1.0]
    assert all(v is None for v in rows[1])


def test_json_map_columns(spark):
    df = spark.createDataFrame([('{"b": "2", "a": "1"}',), ("not json",)], "doc string")
    rows = df.select(*json_map_columns(F.col("doc"), "a")).collect()
    assert rows[0]["has_key"] is True and [tuple(e) for e in rows[0]["entries"]] == [("a", "1"), ("b", "2")]
    assert rows[1]["attributes"] is None and rows[1]["has_key"] is None


def test_random_table_moments(spark):
    for dist, mean, var in [("normal", 0.0, 1.0), ("uniform", 0.5, 1 / 12), ("exponential", 1.0, 1.0),
                            ("poisson", 1.0, 1.0), ("gamma", 1.0, 1.0)]:
        df = random_table(spark, 20000, dist, seed=3, partitions=4)
        r = df.agg(F.count("value").alias("n"), F.avg("value").alias("m"), F.var_samp("value").alias("v")).first()
        assert r["n"] == 20000
        assert abs(r["m"] - mean) < 0.05 and abs(r["v"] - var) < 0.1, dist
    a = random_table(spark, 100, "normal", seed=5, partitions=2).collect()
    b = random_table(spark, 100, "normal", seed=5, partitions=2).collect()
    assert a == b


def test_upsert_replaces_and_adds(spark):
    base = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    updates = spark.createDataFrame([(2, "B"), (3, "C")], "k int, v string")
    got = sorted(tuple(r) for r in upsert_by_key(base, updates, ["k"]).collect())
    assert got == [(1, "a"), (2, "B"), (3, "C")]
