"""Random tables: distributed columns drawn from standard distributions, repeatably by seed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def random_table(spark: SparkSession, n: int, distribution: str = "normal", seed: int = 42,
                 partitions: int | None = None, mean: float = 1.0, shape: float = 1.0, scale: float = 1.0) -> DataFrame:
    """``n`` rows ``(id, value)`` drawn from normal, uniform, exponential, Poisson or gamma.

    Normal, uniform and exponential values are column expressions over
    ``spark.range`` (exponential by inversion, ``-mean * ln(1 - u)``);
    Poisson and gamma use MLlib's distributed random generators.  With the
    same seed and partition count the table is the same.
    """
    parts = partitions or spark.sparkContext.defaultParallelism
    if distribution in ("normal", "uniform", "exponential"):
        ids = spark.range(0, n, numPartitions=parts)
        if distribution == "normal":
            value = F.randn(seed)
        elif distribution == "uniform":
            value = F.rand(seed)
        else:
            value = -F.lit(mean) * F.log(1 - F.rand(seed))
        return ids.select("id", value.alias("value"))
    from pyspark.mllib.random import RandomRDDs
    if distribution == "poisson":
        rdd = RandomRDDs.poissonRDD(spark.sparkContext, mean, n, parts, seed)
    elif distribution == "gamma":
        rdd = RandomRDDs.gammaRDD(spark.sparkContext, shape, scale, n, parts, seed)
    else:
        raise ValueError(f"unknown distribution {distribution!r}")
    return rdd.zipWithIndex().map(lambda t: (t[1], float(t[0]))).toDF("id long, value double")
