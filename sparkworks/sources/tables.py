"""Readers for the raw input tables.

Each table is one Parquet dataset below a data folder.  Readers select only
the columns a job needs, so that Parquet column pruning applies, and leave
filters to the caller so that they are pushed into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def pin_utc(spark: SparkSession) -> None:
    """Jobs define days, months and hours in UTC; pin the session time zone accordingly."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def read_table(spark: SparkSession, data_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan ``<data_dir>/<name>.parquet``, optionally pruned to ``columns``."""
    pin_utc(spark)
    df = spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


TRANSACTION_COLUMNS = ["transaction_id", "user_id", "product_id", "quantity", "amount", "ts", "ingested_at"]


def latest_per_key(df: DataFrame, keys: list[str], order: list) -> DataFrame:
    """Keep, per key, the first row under ``order`` (the current version).

    A window with a ``row_number() == 1`` filter lets Spark insert a partial
    group limit before the shuffle, so each key ships at most one row per
    map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def current_transactions(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The purchase feed reduced to its current version per transaction id.

    Redeliveries are exact copies and corrections arrive with a later
    ``ingested_at``; the row with the greatest ``ingested_at`` wins.
    """
    cols = list(columns or TRANSACTION_COLUMNS)
    needed = cols + [c for c in ("transaction_id", "ingested_at") if c not in cols]
    raw = read_table(spark, data_dir, "transactions", needed)
    current = latest_per_key(raw, ["transaction_id"], [F.col("ingested_at").desc()])
    return current.select(*cols)


def current_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (user, product) the latest rating, ties to the larger; null ratings dropped."""
    raw = read_table(spark, data_dir, "ratings", ["user_id", "product_id", "rating", "rated_at"])
    current = latest_per_key(raw, ["user_id", "product_id"],
                             [F.col("rated_at").desc(), F.col("rating").desc_nulls_last()])
    return current.where(F.col("rating").isNotNull())


def clean_category(col="category"):
    """Category normalised for grouping: trimmed and lower-cased."""
    return F.lower(F.trim(F.col(col) if isinstance(col, str) else col))


def products_dim(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """The product catalogue with a normalised ``category``.

    The catalogue is a small dimension; joins to it are broadcast by the
    optimizer's size check rather than by an unconditional hint.
    """
    cols = columns or ["product_id", "category"]
    df = read_table(spark, data_dir, "products", cols)
    if "category" in cols:
        df = df.withColumn("category", clean_category())
    return df


def clean_location(col="location_id"):
    """Location code without surrounding white space and upper-cased; blank becomes null."""
    c = F.upper(F.regexp_replace(F.col(col) if isinstance(col, str) else col, r"^\s+|\s+$", ""))
    return F.when(c == "", None).otherwise(c)
