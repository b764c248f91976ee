"""Jobs on where shoppers live and where the shops are."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from sparkworks.operators.spatial import located, nearest_places
from sparkworks.sources.tables import read_table


def nearest_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every address the nearest store and its distance in metres over the earth's surface.

    Both are null where the address has no valid position, and everywhere if no store has one."""
    homes = read_table(spark, data_dir, "addresses", ["user_id", "latitude", "longitude"])
    stores = read_table(spark, data_dir, "stores", ["store_id", "latitude", "longitude"])
    valid = located(homes)
    found = nearest_places(valid, located(stores), "store_id")
    return homes.select("user_id").join(
        valid.join(found, ["latitude", "longitude"]).select("user_id", "store_id", "distance_m"), "user_id", "left")
