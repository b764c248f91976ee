"""Nearest places on the earth's surface.

The ellipsoid is a stretched unit sphere, so the distance of two points lies between the polar and the
equatorial radius times the angle between their positions on that sphere.  Cells of a cube around it
give such bounds for all places inside at once: the search goes down from large to small cells and
keeps, for each point, only cells that may hold its nearest place.  Neither poles nor the 180th
meridian are special there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from sparkworks.functions.geodesy import SEMI_MAJOR, SEMI_MINOR, geodesic_distance
from sparkworks.session import written

FEW = 32                    # places left for a point that are compared one by one
LEVELS = 20                 # halvings down to the smallest cells, of about 12 metres
COARSE = 6                  # up to this level, the surface touches at most about 20,000 cells
TIE = 0.001                 # metres; places no farther than this beyond the nearest count as equally near

AXES = ["x", "y", "z"]


def located(table: DataFrame) -> DataFrame:
    """Rows with valid latitude and longitude in degrees; each spot has one way to be written."""
    valid = F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180)
    return (table.where(valid & ~F.isnan("latitude") & ~F.isnan("longitude"))
            .withColumn("longitude", F.when(F.abs("latitude") == 90, 0.0).when(F.col("longitude") == -180, 180.0).otherwise(F.col("longitude"))))


def _with_position(spots: DataFrame) -> DataFrame:
    beta = F.atan(F.tan(F.radians("latitude")) * (SEMI_MINOR / SEMI_MAJOR))
    lam = F.radians("longitude")
    return spots.withColumns({"x": F.cos(beta) * F.cos(lam), "y": F.cos(beta) * F.sin(lam), "z": F.sin(beta)})


def _cell(axis: str, level: int) -> Column:
    return F.least(F.floor((F.col(axis) + 1) * 2.0 ** (level - 1)), F.lit(2 ** level - 1)).cast("int")


def _angle(chord: Column) -> Column:
    return 2 * F.asin(F.least(chord / 2, F.lit(1.0)))


def _chord(others: list[Column]) -> Column:
    return F.sqrt(reduce(lambda a, b: a + b, [(F.col(a) - o) * (F.col(a) - o) for a, o in zip(AXES, others)]))


def _may_win(nearest: Column, surely: Column) -> Column:
    """Whether what is at least ``nearest`` away can tie with what is at most ``surely`` away (chords)."""
    return _angle(nearest) * SEMI_MINOR <= _angle(surely) * SEMI_MAJOR + 2 * TIE


def nearest_places(points: DataFrame, places: DataFrame, place_id: str) -> DataFrame:
    """One row (latitude, longitude, ``place_id``, distance_m) per different valid spot of ``points``.

    Both tables have latitude and longitude in degrees, as :func:`located` gives them.  Of places at
    most a millimetre farther than the nearest, the one with the smallest id is taken.  No spot is
    compared with all places, nor is any table held in one task: each round joins the spots that still
    have many places left with the next smaller cells.  Spots are dealt to tasks before they are joined, so
    the many rows that a join makes of a spot are in one task already.  Without places there are no rows."""
    spot = ["latitude", "longitude"]
    known = written(_with_position(places.groupBy(*spot).agg(F.min(place_id).alias(place_id))), "places")
    whole = [f"c{a}" for a in AXES]
    # Numbers tell spots apart in the joins below; rows dealt by them need not move again to be compared.
    left = (written(points.select(*spot).distinct().withColumn("point", F.monotonically_increasing_id()), "points")
            .withColumns({c: F.lit(0) for c in whole}))
    own = Window.partitionBy("point")
    tasks = int(known.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    candidates, there = [], []
    for level in range(2, LEVELS + 1, 2):
        inside = known.select(F.struct(*AXES).alias("one"), *[_cell(a, level).alias(f"n{a}") for a in AXES])
        cells = (inside.groupBy(*[f"n{a}" for a in AXES]).agg(F.min("one").alias("one"), F.count("*").alias("held"))
                 .withColumns({f"c{a}": F.shiftright(f"n{a}", 2) for a in AXES}))
        cells = F.broadcast(cells) if level <= COARSE else cells
        side = 2.0 ** (1 - level)
        edge = [F.least(F.greatest(F.col(a), F.col(f"n{a}") * side - 1), (F.col(f"n{a}") + 1) * side - 1) for a in AXES]
        seen = (_with_position(left.repartition(tasks, "point")).join(cells, whole).withColumn("nearest", _chord(edge))
                .withColumn("surely", F.min(_chord([F.col("one")[a] for a in AXES])).over(own))
                .where(_may_win(F.greatest(F.col("nearest") - 1e-12, F.lit(0.0)), F.col("surely")))
                .withColumn("places", F.sum("held").over(own)))
        seen = written(seen.select("point", *spot, *[F.col(f"n{a}").alias(f"c{a}") for a in AXES], "places"), "cells-left")
        done = F.lit(True) if level == LEVELS else F.col("places") <= FEW
        candidates.append(seen.where(done).select("point", *spot, F.lit(level).alias("level"), *whole))
        there.append(known.select(place_id, F.col("latitude").alias("lat"), F.col("longitude").alias("lon"), F.lit(level).alias("level"),
                                  *[F.col(a).alias(f"p{a}") for a in AXES], *[_cell(a, level).alias(f"c{a}") for a in AXES]))
        left = seen.where(~done).drop("places")
        if left.isEmpty():
            break
    near = (_with_position(reduce(DataFrame.unionByName, candidates).repartition(tasks, "point"))
            .join(reduce(DataFrame.unionByName, there), ["level", *whole])
            .select("point", *spot, place_id, "lat", "lon", _chord([F.col(f"p{a}") for a in AXES]).alias("chord"))
            .withColumn("surely", F.min("chord").over(own))
            .where(_may_win(F.greatest(F.col("chord") - 1e-12, F.lit(0.0)), F.col("surely")))
            .withColumn("distance_m", geodesic_distance("latitude", "longitude", "lat", "lon")))
    return (near.withColumn("least", F.min("distance_m").over(own)).where(F.col("distance_m") <= F.col("least") + TIE)
            .groupBy("point").agg(F.min(F.struct(place_id, "distance_m", *spot)).alias("best"))
            .select(*[f"best.{c}" for c in [*spot, place_id, "distance_m"]]))
