"""Statistics: correlation, rank correlation, hypothesis tests and column summaries.

Everything is an aggregate over the data (partial aggregation on every
executor, then a small merge).  Rank-based statistics rank values through a
range-partitioned sort with per-file offsets rather than a global window.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce
from operator import and_

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.functions.distributions import chi_square_upper_p, student_t_two_sided_p
from sparkworks.operators.relational import attach_one_row, file_order, write_sorted
from sparkworks.session import work_path, written

SERIES = 1000           # series that a task compares with as many others


def pearson(x: str | Column, y: str | Column) -> Column:
    """Sample Pearson correlation, within [-1, 1]; null for fewer than two rows or a constant side."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    r = F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))
    return F.when(F.abs(r).between(1.0, 1.01), F.signum(r)).otherwise(r)  # rounding can pass 1


def cumulative_counts(df: DataFrame, order: list[str], count_col: str, name: str = "cum") -> DataFrame:
    """Running sum of ``count_col`` in ``order`` (inclusive), without a global window.

    Rows are range-partitioned and written sorted; the running sum is the
    file's offset (total of earlier files) plus a window sum inside the file.
    """
    spark = df.sparkSession
    path = work_path(spark, "cumulative")
    write_sorted(df, order, path)
    stored = spark.read.parquet(path)
    cols = stored.columns
    located = stored.select("*", F.col("_metadata.file_name").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    per_file = located.groupBy("_file").agg(F.sum(count_col).alias("_t"))
    offsets = per_file.select(
        "_file", F.coalesce(F.sum("_t").over(Window.orderBy(*file_order("_file"))
                                          .rowsBetween(Window.unboundedPreceding, -1)),
                            F.lit(0)).alias("_offset"))
    inside = F.sum(count_col).over(Window.partitionBy("_file").orderBy("_row")
                                   .rowsBetween(Window.unboundedPreceding, 0))
    return (located.join(F.broadcast(offsets), "_file")
            .select(*cols, (F.col("_offset") + inside).alias(name)))


def average_ranks(df: DataFrame, group: list[str], value: str, name: str = "rank") -> DataFrame:
    """Attach the 1-based rank of ``value`` within ``group``, ties taking their average rank.

    Ranks come from the count of each distinct (group, value) and the running
    total of those counts; rows are joined back to their value's rank.
    """
    counts = df.groupBy(*group, value).agg(F.count(F.lit(1)).alias("_c"))
    cum = cumulative_counts(counts, [*group, value], "_c", "_cum")
    if group:
        starts = cum.groupBy(*group).agg(F.min(F.col("_cum") - F.col("_c")).alias("_start"))
        cum = cum.join(starts, group)
    else:
        cum = cum.withColumn("_start", F.lit(0))
    ranks = cum.select(*group, value,
                       (F.col("_cum") - F.col("_c") - F.col("_start") + (F.col("_c") + 1) / 2.0).alias(name))
    return df.join(ranks, [*group, value])


def correlation_pair(df: DataFrame, x: str, y: str) -> DataFrame:
    """Pearson and Spearman correlation of two columns, with the row count."""
    rows = df.select(F.col(x).alias("_x"), F.col(y).alias("_y"))
    rx = average_ranks(rows, [], "_x", "_rx")
    ranked = average_ranks(rx, [], "_y", "_ry")
    pear = rows.agg(F.lit("pearson").alias("method"), F.count(F.lit(1)).alias("n"),
                    pearson("_x", "_y").alias("correlation"))
    spear = ranked.agg(F.lit("spearman").alias("method"), F.count(F.lit(1)).alias("n"),
                       pearson("_rx", "_ry").alias("correlation"))
    return pear.unionByName(spear)


def correlation_p_value(r: Column, n: Column) -> Column:
    """Two-sided p-value of a correlation over ``n`` pairs: 0 for perfect ones, null for null."""
    t = F.when(F.abs(r) < 1, F.abs(r) * F.sqrt((n - 2) / (1 - r * r)))
    return F.when(F.abs(r) == 1, F.lit(0.0)).otherwise(student_t_two_sided_p(t, n - 2))


def _ranks(values: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Twice the rank of each held value in its row, ties at their average; whole numbers, so sums stay exact."""
    order = np.argsort(np.where(held, values, np.iinfo(np.int64).max), axis=1, kind="stable")
    ordered, place = np.take_along_axis(values, order, axis=1), np.arange(values.shape[1])
    new = np.ones((values.shape[0], values.shape[1] + 1), bool)
    new[:, 1:-1] = (ordered[:, 1:] != ordered[:, :-1]) | ~np.take_along_axis(held, order, axis=1)[:, 1:]
    first = np.maximum.accumulate(np.where(new[:, :-1], place, 0), axis=1)
    last = np.minimum.accumulate(np.where(new[:, 1:], place, values.shape[1])[:, ::-1], axis=1)[:, ::-1]
    ranks = np.empty(values.shape)
    np.put_along_axis(ranks, order, (first + last + 2).astype(float), axis=1)
    return ranks


def _row_correlation(x: np.ndarray, y: np.ndarray, held: np.ndarray) -> np.ndarray:
    """Correlation of the held values of two tables, row by row; null (masked) where a side is constant."""
    n = held.sum(axis=1, keepdims=True)
    constant = np.zeros(len(x), bool)
    sides = []
    with np.errstate(all="ignore"):
        for side in (x, y):
            low, high = np.where(held, side, np.inf).min(axis=1), np.where(held, side, -np.inf).max(axis=1)
            constant |= np.isfinite(low) & (low == high)
            centred = np.where(held, side - np.where(held, side, 0.0).sum(axis=1, keepdims=True) / n, 0.0)
            sides.append(centred / np.sqrt((centred * centred).sum(axis=1, keepdims=True)))
        r = (sides[0] * sides[1]).sum(axis=1)
        return np.ma.array(np.where(np.abs(r) > 1 - 1e-15, np.sign(r), r), mask=constant)


def _rank_correlations(a: np.ndarray, held_a: np.ndarray, b: np.ndarray, held_b: np.ndarray) -> np.ma.MaskedArray:
    """Rank correlation of every row of ``a`` with every row of ``b`` over the columns both hold."""
    found = np.ma.zeros((len(a), len(b)))
    places = np.unique(np.concatenate([a, b]), return_inverse=True)[1].reshape(len(a) + len(b), -1)
    a, b = places[:len(a)], places[len(a):]
    for i in range(len(a)):
        own = held_a[i]
        held = held_b[:, own]
        x = np.broadcast_to(a[i, own], held.shape)
        found[i] = _row_correlation(_ranks(x, held), _ranks(b[:, own], held), held)
    return found


def _value_correlations(a: np.ndarray, held_a: np.ndarray, b: np.ndarray, held_b: np.ndarray) -> np.ma.MaskedArray:
    """Pearson correlation of every row of ``a`` with every row of ``b`` over the columns both hold.

    Sums come from matrix products; pairs whose sums nearly cancel are computed again from their values."""
    def scaled(side: np.ndarray, held: np.ndarray) -> np.ndarray:
        centred = np.where(held, side - np.where(held, side, 0.0).sum(axis=1, keepdims=True) / held.sum(axis=1, keepdims=True), 0.0)
        return centred / np.maximum(np.abs(centred).max(axis=1, keepdims=True), np.finfo(float).tiny)

    with np.errstate(all="ignore"):
        x, y, in_a, in_b = scaled(a, held_a), scaled(b, held_b), held_a.astype(float), held_b.astype(float)
        n, sum_x, sum_y, square_x, square_y = in_a @ in_b.T, x @ in_b.T, in_a @ y.T, (x * x) @ in_b.T, in_a @ (y * y).T
        spread_x, spread_y = square_x - sum_x * sum_x / n, square_y - sum_y * sum_y / n
        r = (x @ y.T - sum_x * sum_y / n) / np.sqrt(spread_x * spread_y)
        sure = (spread_x > 1e-4 * square_x) & (spread_y > 1e-4 * square_y) & (np.abs(r) < 1 - 1e-6)
    found = np.ma.array(r, mask=np.zeros(r.shape, bool))
    row, column = np.nonzero(~sure & (n >= 3))
    for at in range(0, len(row), SERIES):
        i, j = row[at:at + SERIES], column[at:at + SERIES]
        found[i, j] = _row_correlation(a[i], b[j], held_a[i] & held_b[j])
    return found


def _every_two_series(values: DataFrame, series: str, at: list[str], value: str, correlations: Callable) -> DataFrame:
    """Rows (series_a, series_b, n, r) for every two series that share a point; r is null below three shared points.

    The series are dealt into lots and each task compares two lots, so only the series are sent to the
    tasks, once per lot, and never a row per pair and point."""
    point = F.col(at[0]) if len(at) == 1 else F.concat_ws(" ", *at)
    known = reduce(and_, (F.col(c).isNotNull() for c in [series, *at, value]))
    whole = written(values.where(known).groupBy(F.col(series).alias("name")).agg(
        F.collect_list(F.struct(point.cast("string").alias("point"), F.col(value).cast("double").alias("value"))).alias("all"))
        .select("name", "all.point", "all.value"), "series")
    count = whole.count()
    lots = max(1, math.ceil(count / SERIES), min(8, count // 25))
    lot = F.pmod(F.xxhash64("name"), F.lit(lots)).cast("int")
    sent = whole.withColumn("lot", lot).withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(lots - 1)))).select(
        "name", "point", "value", "lot", F.least("lot", "other").alias("low"), F.greatest("lot", "other").alias("high"))

    def compare(lots: pa.Table) -> pa.Table:
        names, lot = lots["name"].combine_chunks(), lots["lot"].to_numpy()
        lengths = pc.list_value_length(lots["point"]).to_numpy()
        column, points = pd.factorize(pc.list_flatten(lots["point"]).to_pandas())
        table, held = np.zeros((len(lot), len(points))), np.zeros((len(lot), len(points)), bool)
        row = np.repeat(np.arange(len(lot)), lengths)
        table[row, column], held[row, column] = pc.list_flatten(lots["value"]).to_numpy(), True
        first, second = np.nonzero(lot == lots["low"][0].as_py())[0], np.nonzero(lot == lots["high"][0].as_py())[0]
        shared = held[first].astype(float) @ held[second].astype(float).T
        r = correlations(table[first], held[first], table[second], held[second]) if len(first) and len(second) else np.ma.zeros(shared.shape)
        order = np.argsort(np.argsort(np.array(names.to_pylist(), dtype=object)))
        ahead = order[first][:, None] < order[second]
        i, j = np.nonzero((shared > 0) & (ahead | (lots["low"][0] != lots["high"][0])))
        one, two, ahead, n = first[i], second[j], ahead[i, j], shared[i, j].astype(np.int64)
        return pa.table({
            "series_a": names.take(pa.array(np.where(ahead, one, two))), "series_b": names.take(pa.array(np.where(ahead, two, one))),
            "n": n, "r": pa.array(np.ma.getdata(r)[i, j], mask=np.ma.getmaskarray(r)[i, j] | (n < 3))})

    # A few megabytes hold much work here, so tasks are not merged by size.
    tasks = int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return sent.repartition(tasks, "low", "high").groupBy("low", "high").applyInArrow(
        compare, "series_a string, series_b string, n long, r double")


def pairwise_correlation(values: DataFrame, series: str, at: list[str], value: str) -> DataFrame:
    """Pearson correlation of every two series over the points that both have, as (series_a, series_b, n, r).

    ``values`` has one row per series and point; r is null for fewer than three points or a constant side."""
    return _every_two_series(values, series, at, value, _value_correlations)


def pairwise_rank_correlation(values: DataFrame, series: str, at: list[str], value: str) -> DataFrame:
    """Spearman correlation of every two series over the points that both have, as (series_a, series_b, n, rho, p_value).

    ``values`` has one row per series and point.  Ranks are taken anew within the shared points of each
    pair, ties at their average; rho is null for fewer than three points or a constant side."""
    found = _every_two_series(values, series, at, value, _rank_correlations).withColumnRenamed("r", "rho")
    return found.withColumn("p_value", correlation_p_value(F.col("rho"), F.col("n")))


def welch_t_test(df: DataFrame, key: str, is_a: str, value: str) -> DataFrame:
    """Welch's two-sample t-test per key; groups need two values each.

    Conditional aggregates compute both samples' size, mean and sample
    variance in one grouped pass.
    """
    a = F.when(F.col(is_a), F.col(value))
    b = F.when(~F.col(is_a), F.col(value))
    stats = df.groupBy(key).agg(
        F.count(a).alias("n_a"), F.count(b).alias("n_b"), F.avg(a).alias("mean_a"), F.avg(b).alias("mean_b"),
        F.var_samp(a).alias("_va"), F.var_samp(b).alias("_vb"))
    stats = stats.where((F.col("n_a") >= 2) & (F.col("n_b") >= 2))
    sa = F.col("_va") / F.col("n_a")
    sb = F.col("_vb") / F.col("n_b")
    se2 = sa + sb
    t = F.when(se2 > 0, (F.col("mean_a") - F.col("mean_b")) / F.sqrt(se2))
    dof = F.when(se2 > 0, se2 * se2 / (sa * sa / (F.col("n_a") - 1) + sb * sb / (F.col("n_b") - 1)))
    out = stats.select(key, "n_a", "n_b", "mean_a", "mean_b", t.alias("t"), dof.alias("df"))
    return out.withColumn("p_value", student_t_two_sided_p(F.col("t"), F.col("df")))


def chi_square_fit(df: DataFrame, category: str) -> DataFrame:
    """Goodness of fit of category counts against a uniform distribution (one row)."""
    observed = df.groupBy(category).agg(F.count(F.lit(1)).alias("_o"))
    totals = observed.agg(F.sum("_o").alias("_total"), F.count(F.lit(1)).alias("_k"))
    with_e = attach_one_row(observed, totals).withColumn("_e", F.col("_total") / F.col("_k"))
    result = with_e.agg(
        F.sum((F.col("_o") - F.col("_e")) ** 2 / F.col("_e")).alias("statistic"),
        (F.first("_k") - 1).cast("int").alias("degrees"))
    return result.select("statistic", "degrees",
                         chi_square_upper_p(F.col("statistic"), F.col("degrees")).alias("p_value"))


def chi_square_independence(df: DataFrame, a: str, b: str) -> DataFrame:
    """Pearson's chi-square test of independence of two categorical columns (one row).

    The statistic is computed from observed cells and margins without
    enumerating empty cells: sum (o - e)^2 / e over all cells equals
    sum over non-empty cells of (o^2 / e) minus the grand total.
    """
    cells = df.groupBy(a, b).agg(F.count(F.lit(1)).alias("_o"))
    rows = cells.groupBy(a).agg(F.sum("_o").alias("_ra"))
    cols = cells.groupBy(b).agg(F.sum("_o").alias("_cb"))
    margins = cells.agg(F.sum("_o").alias("_n"))
    dims = attach_one_row(rows.agg(F.count(F.lit(1)).alias("_ka")), cols.agg(F.count(F.lit(1)).alias("_kb")))
    joined = attach_one_row(cells.join(rows, a).join(cols, b), margins)
    e = F.col("_ra").cast("double") * F.col("_cb") / F.col("_n")
    partial = joined.agg(F.sum(F.col("_o").cast("double") * F.col("_o") / e).alias("_s"), F.first("_n").alias("_n"))
    result = attach_one_row(partial, dims).select(
        (F.col("_s") - F.col("_n")).alias("statistic"),
        ((F.col("_ka") - 1) * (F.col("_kb") - 1)).cast("int").alias("degrees"))
    return result.select("statistic", "degrees",
                         chi_square_upper_p(F.col("statistic"), F.col("degrees")).alias("p_value"))
