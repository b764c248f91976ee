"""Statistics operators against hand-computed values."""

import math

from pyspark.sql import functions as F

from sparkworks.functions.distributions import chi_square_upper_p, student_t_two_sided_p
from sparkworks.operators.stats import average_ranks, chi_square_fit, chi_square_independence, correlation_pair, welch_t_test


def test_chi_square_fit_example(spark):
    rows = [(c,) for c, n in zip("abcde", [1, 2, 3, 4, 5]) for _ in range(n)]
    r = chi_square_fit(spark.createDataFrame(rows, "c string"), "c").first()
    assert math.isclose(r["statistic"], 10 / 3, rel_tol=1e-9)
    assert r["degrees"] == 4
    assert math.isclose(r["p_value"], 0.503668, abs_tol=1e-6)


def test_chi_square_independence_counts_empty_cells(spark):
    # 2 x 2 table [[10, 0], [0, 10]]: statistic 20, one degree of freedom.
    rows = [("a", "x")] * 10 + [("b", "y")] * 10
    r = chi_square_independence(spark.createDataFrame(rows, "a string, b string"), "a", "b").first()
    assert math.isclose(r["statistic"], 20.0)
    assert r["degrees"] == 1
    assert r["p_value"] < 1e-4


def test_student_t_tail(spark):
    r = spark.range(1).select(student_t_two_sided_p(F.lit(2.0), F.lit(10.0)).alias("p")).first()
    assert math.isclose(r["p"], 0.07338803477074, rel_tol=1e-6)


def test_chi_square_tail(spark):
    r = spark.range(1).select(chi_square_upper_p(F.lit(3.84145882), F.lit(1)).alias("p")).first()
    assert math.isclose(r["p"], 0.05, rel_tol=1e-6)


def test_average_ranks_with_ties(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 20.0), (1, 20.0), (1, 30.0), (2, 5.0)], "g int, x double")
    got = sorted((r["g"], r["x"], r["rank"]) for r in average_ranks(df, ["g"], "x").collect())
    assert got == [(1, 10.0, 1.0), (1, 20.0, 2.5), (1, 20.0, 2.5), (1, 30.0, 4.0), (2, 5.0, 1.0)]


def test_spearman_of_monotone_relation_is_one(spark):
    df = spark.createDataFrame([(float(i), float(i ** 3)) for i in range(1, 30)], "x double, y double")
    got = {r["method"]: r["correlation"] for r in correlation_pair(df, "x", "y").collect()}
    assert math.isclose(got["spearman"], 1.0)
    assert got["pearson"] < 1.0


def test_correlation_of_constant_column_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0), (1.0, 4.0)], "x double, y double")
    got = {r["method"]: r["correlation"] for r in correlation_pair(df, "x", "y").collect()}
    assert got["pearson"] is None and got["spearman"] is None


def test_welch_t_test(spark):
    a = [1.0, 2.0, 3.0, 4.0]
    b = [2.0, 4.0, 6.0, 8.0, 10.0]
    df = spark.createDataFrame([(1, True, v) for v in a] + [(1, False, v) for v in b], "k int, is_a boolean, v double")
    r = welch_t_test(df, "k", "is_a", "v").first()
    va, vb = 5 / 3, 10.0
    se2 = va / 4 + vb / 5
    assert math.isclose(r["t"], (2.5 - 6.0) / math.sqrt(se2))
    assert math.isclose(r["df"], se2 ** 2 / ((va / 4) ** 2 / 3 + (vb / 5) ** 2 / 4))
    assert 0 < r["p_value"] < 1
