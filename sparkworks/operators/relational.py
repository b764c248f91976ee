"""Relational building blocks: ordering, indexing, top-n, pairing and set-like joins.

All operators take and return DataFrames and name their columns explicitly.
Global orderings never use a window without a partition key: rows are
range-partitioned, materialised once, and numbered from per-file offsets, so
that one hot key cannot pull a whole table into a single task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.session import work_path


def _as_columns(order) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def write_sorted(df: DataFrame, order, path: str, partitions: int | None = None) -> None:
    """Write ``df`` as files that, read in name order, are globally sorted.

    ``repartitionByRange`` samples the sort keys and splits the key space into
    ranges, so a hot key is spread over several ranges when the order has
    further columns; each range is sorted and written as one file.
    """
    cols = _as_columns(order)
    # Without an explicit count, adaptive execution sizes the ranges from the
    # data (merging only adjacent ranges, so the order holds).
    ranged = df.repartitionByRange(partitions, *cols) if partitions else df.repartitionByRange(*cols)
    ranged.sortWithinPartitions(*cols).write.mode("error").parquet(path)


def file_order(col: str) -> list[Column]:
    """Sort keys for Spark's output file names 'part-<partition>-<id>-c<part>.<ext>'."""
    return [F.regexp_extract(F.col(col), r"^part-(\d+)", 1).try_cast("long"),
            F.regexp_extract(F.col(col), r"-c(\d+)\.", 1).try_cast("long"), F.col(col)]


def read_sorted_with_index(spark, path: str, name: str = "idx") -> DataFrame:
    """Read files written by :func:`write_sorted` with a gap-free 0-based index.

    Each row's index is the offset of its file (rows in all earlier files, in
    file-name order) plus its position inside the file.  Offsets come from a
    per-file count, a table with one row per file.
    """
    stored = spark.read.parquet(path)
    data_cols = stored.columns
    located = stored.select("*", F.col("_metadata.file_name").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    per_file = located.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
    # One row per file: a window over this small table is cheap.  Files are
    # ordered by their numeric partition and part numbers, which keeps the
    # order right past 99999 partitions, where the names stop sorting as text.
    offsets = per_file.select(
        "_file",
        (F.sum("_n").over(Window.orderBy(*file_order("_file")).rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_offset")).fillna(0, ["_offset"])
    return (located.join(F.broadcast(offsets), "_file")
            .select((F.col("_offset") + F.col("_row")).cast("bigint").alias(name), *data_cols))


def with_row_index(df: DataFrame, order, name: str = "idx", partitions: int | None = None) -> DataFrame:
    """Consecutive index from 0 following ``order`` (which should be total)."""
    spark = df.sparkSession
    path = work_path(spark, "row-index")
    write_sorted(df, order, path, partitions)
    return read_sorted_with_index(spark, path, name)


def adjacent_pairs(df: DataFrame, key: str, order, value: str,
                   from_name: str = "from_value", to_name: str = "to_value") -> DataFrame:
    """Consecutive (from, to) values within each key under ``order``.

    Rows are globally indexed by (key, order...), then row i is joined to row
    i + 1 on the index; pairs that cross a key boundary are dropped.  The
    join key is the index, which is uniform, so a key with a large share of
    all rows is spread across tasks instead of landing in one window task.
    """
    indexed = with_row_index(df.select(key, value, *[c for c in order if isinstance(c, str) and c not in (key, value)]),
                             [key, *order], name="_i").select("_i", key, value)
    nxt = indexed.select((F.col("_i") - 1).alias("_i"), F.col(key).alias("_k2"), F.col(value).alias(to_name))
    return (indexed.join(nxt, "_i")
            .where(F.col(key) == F.col("_k2"))
            .select(key, F.col(value).alias(from_name), to_name))


def top_n_per_group(df: DataFrame, keys: list[str], order, n: int, rank_name: str = "rank") -> DataFrame:
    """The best ``n`` rows of each group under ``order``, ranked from 1.

    ``row_number() <= n`` lets Spark apply a partial per-group limit before
    the shuffle, so a large group ships at most ``n`` rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*_as_columns(order))
    return df.withColumn(rank_name, F.row_number().over(w)).where(F.col(rank_name) <= n)


def trailing_mean(df: DataFrame, key: str, order, value: str, n: int, name: str = "moving_avg") -> DataFrame:
    """Mean of ``value`` over each row and up to ``n - 1`` preceding rows of its key.

    Rows are globally indexed by (key, order...).  Each row is joined to the
    ``n - 1`` rows before it by index (an equi-join on a uniform key), and
    rows of another key are ignored, so no single task holds a whole key.
    """
    if n < 1:
        raise ValueError("window length n must be at least 1")
    indexed = with_row_index(df, [key, *order], name="_i")
    cols = [c for c in indexed.columns if c != "_i"]
    lookback = indexed.select(
        F.explode(F.sequence(F.col("_i"), F.col("_i") + (n - 1))).alias("_i"),
        F.col(key).alias("_k2"), F.col(value).alias("_v2"))
    means = (indexed.select("_i", key).join(lookback, "_i")
             .where(F.col(key) == F.col("_k2"))
             .groupBy("_i").agg(F.avg("_v2").alias(name)))
    return indexed.join(means, "_i").select(*cols, name)


def cogroup_lists(left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str,
                  left_name: str, right_name: str) -> DataFrame:
    """For every key on either side, the ascending lists of both sides' values.

    Each side is aggregated to one row per key before the full outer join, so
    the join moves one row per key and side.  A missing side is an empty list.
    """
    lhs = left.groupBy(key).agg(F.array_sort(F.collect_list(left_value)).alias(left_name))
    rhs = right.groupBy(key).agg(F.array_sort(F.collect_list(right_value)).alias(right_name))
    empty_l = F.array().cast(lhs.schema[left_name].dataType)
    empty_r = F.array().cast(rhs.schema[right_name].dataType)
    return (lhs.join(rhs, key, "full")
            .select(key, F.coalesce(left_name, empty_l).alias(left_name),
                    F.coalesce(right_name, empty_r).alias(right_name)))


def intersect_by_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """All rows of both sides whose key occurs on both sides (bag union)."""
    return (left.join(right.select(key).distinct(), key, "left_semi")
            .unionByName(right.join(left.select(key).distinct(), key, "left_semi"), allowMissingColumns=True))


def remove_outliers(df: DataFrame, col: str, k: float = 3.0) -> DataFrame:
    """Rows with ``abs(x - mean) < k * population sd``; strict, so sd = 0 keeps none.

    The one-row statistics are attached with a broadcast equi-join on a
    constant key (the statistics side is exactly one row).
    """
    stats = df.agg(F.avg(col).alias("_mean"), F.stddev_pop(col).alias("_sd")).withColumn("_one", F.lit(1))
    return (df.withColumn("_one", F.lit(1)).join(F.broadcast(stats), "_one")
            .where(F.abs(F.col(col) - F.col("_mean")) < F.lit(k) * F.col("_sd"))
            .drop("_one", "_mean", "_sd"))


def attach_one_row(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach the columns of a one-row frame to every row (broadcast equi-join)."""
    return (df.withColumn("_one", F.lit(1))
            .join(F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one", "left")
            .drop("_one"))


def upsert_by_key(base: DataFrame, updates: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``updates`` replace base rows with the same key; other base rows stay.

    ``updates`` must be unique by key (reduce it to one row per key first).
    """
    return base.join(updates.select(*keys), keys, "left_anti").unionByName(updates)


def sorted_within_keys(df: DataFrame, keys: list[str], order, partitions: int | None = None) -> DataFrame:
    """Long-form secondary sort: rows range-partitioned by (keys, order) and sorted in each partition.

    Each key's values come out contiguous and in order without gathering a
    key into one array, so a key with billions of values streams through
    several tasks; read the partitions in order (or write them) to consume.
    """
    cols = [*(F.col(k) for k in keys), *_as_columns(order)]
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *cols).sortWithinPartitions(*cols)
