"""Isotonic regression: the non-decreasing step function closest to the data by squares."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.operators.stats import cumulative_counts
from sparkworks.session import written


def _pool(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Join neighbouring blocks, in order of x, as long as a mean is below that of the block before."""
    held: list[tuple[float, float, float]] = []  # first x, weight, sum
    for frame in frames:
        for x, weight, total in frame.itertuples(index=False):
            while held and held[-1][2] * weight >= total * held[-1][1]:
                x, before, part = held.pop()
                weight, total = weight + before, total + part
            held.append((x, weight, total))
    yield pd.DataFrame(held, columns=["x", "weight", "total"])


def isotonic_fit(data: DataFrame, x: str, y: str, name: str = "fitted", ranges: int | None = None) -> DataFrame:
    """Add ``name``, the non-decreasing least-squares fit of ``y`` by ``x``; equal x share one value.

    Neighbours are pooled within ranges of x.  Only where two ranges meet can a mean still fall, so the
    blocks, by then far fewer than rows, are dealt to half as many ranges and pooled again until none
    does.  Rows without x or y have no part in the fit and no value."""
    spark = data.sparkSession
    ranges = ranges or int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks = data.where(F.col(x).isNotNull() & F.col(y).isNotNull()).groupBy(F.col(x).cast("double").alias("x")).agg(
        F.count("*").cast("double").alias("weight"), F.sum(F.col(y).cast("double")).alias("total"))
    while True:
        blocks = written(blocks.repartitionByRange(ranges, "x").sortWithinPartitions("x")
                         .mapInPandas(_pool, "x double, weight double, total double"), "blocks")
        mean = F.col("total") / F.col("weight")
        ends = blocks.groupBy(F.col("_metadata.file_name").alias("file")).agg(
            F.min("x").alias("x"), F.min_by(mean, "x").alias("first"), F.max_by(mean, "x").alias("last"))
        falls = ends.select((F.lag("last").over(Window.orderBy("x")) >= F.col("first")).alias("falls")).where("falls")  # a row per range
        if ranges == 1 or falls.isEmpty():
            break
        ranges = (ranges + 1) // 2

    # A row's block is the last one that starts at or before its x.
    starts = blocks.select("x", F.lit(0).alias("kind"), F.lit(1).alias("one"), mean.alias(name))
    asked = data.where(F.col(x).isNotNull()).select(F.col(x).cast("double").alias("x")).distinct().select(
        "x", F.lit(1).alias("kind"), F.lit(0).alias("one"), F.lit(None).cast("double").alias(name))
    numbered = cumulative_counts(starts.unionByName(asked), ["x", "kind"], "one", "block")
    values = numbered.where("kind = 1").select(F.col("x").alias("_x"), "block").join(
        numbered.where("kind = 0").select("block", name), "block").drop("block")
    found = data.join(values, F.col(x).cast("double") == F.col("_x"), "left").drop("_x")
    return found.withColumn(name, F.when(F.col(y).isNotNull(), F.col(name)))
