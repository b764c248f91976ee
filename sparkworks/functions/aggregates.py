"""User-defined aggregates with mergeable state.

A mergeable aggregate has three parts: a partial step that folds the rows of
one partition into a small state per key, a merge that combines states by
adding them, and a finish that turns the merged state into the result.  The
partial step runs in Python over Arrow batches (``mapInPandas``); the merge is
a built-in ``sum`` after a shuffle of the (already reduced) states, so a hot
key contributes one state per partition, not one row per input row.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _partial_sum_count(key: str, value: str):
    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        states = []
        for batch in batches:
            grouped = batch.groupby(key, dropna=False)[value].agg(["sum", "count"])
            states.append(grouped)
        if states:
            merged = pd.concat(states).groupby(level=0, dropna=False).sum()
            yield pd.DataFrame({key: merged.index, "_sum": merged["sum"].astype("float64"),
                                "_count": merged["count"].astype("int64")})
    return fold


def mergeable_mean(df: DataFrame, key: str, value: str) -> DataFrame:
    """Per key: count of non-null values and their mean, from (sum, count) states."""
    key_type = df.schema[key].dataType.simpleString()
    partial = df.select(key, value).mapInPandas(
        _partial_sum_count(key, value), f"{key} {key_type}, _sum double, _count bigint")
    merged = partial.groupBy(key).agg(F.sum("_sum").alias("_sum"), F.sum("_count").alias("count"))
    return merged.select(key, F.col("count").cast("bigint").alias("count"),
                         F.when(F.col("count") > 0, F.col("_sum") / F.col("count")).alias("mean"))
