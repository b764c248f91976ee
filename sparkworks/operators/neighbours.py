"""The nearest other points of every point, exact, without comparing all pairs.

Points are split into cells of bounded size, each along its widest dimension.  The nearest points
inside a point's own cell tell how far a nearer one can be; other cells are compared only where their
box lies within that reach.  Boxes are first compared cell by cell, down the tree of splits.

Cells are large, so that few lie within reach of a point.  The task that compares a cell splits it again,
into small blocks, and compares each visiting point only with the blocks within its reach.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sparkworks.operators.relational import top_n_per_group
from sparkworks.session import written

CELL = 50_000           # points that a cell may hold
VISITORS = 25_000       # points, about, that are compared with a cell in one task
BLOCK = 256             # points of a cell that are compared together
ROWS = 5000             # visitors compared with a cell in one step
HELD = 300_000          # candidates held before all but the nearest are dropped
SLACK = 1 + 1e-9        # keeps rounding from excluding a cell


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda total, x: total + x)


def _gap(low: str, high: str, other_low: str, other_high: str) -> Column:
    """Least squared distance between two boxes."""
    apart = F.zip_with(F.zip_with(low, other_high, lambda a, b: a - b), F.zip_with(other_low, high, lambda a, b: a - b),
                       lambda a, b: F.greatest(a, b, F.lit(0.0)))
    return _total(F.transform(apart, lambda d: d * d))


def _split(points: DataFrame, dimensions: int) -> tuple[DataFrame, DataFrame]:
    """Points with the name of their cell, and all nodes of the tree (node, held, low, high)."""
    axis = [F.get("features", F.lit(i)) for i in range(dimensions)]
    open_points, cells, nodes = points.withColumn("node", F.lit("r")), [], []
    while True:
        found = written(open_points.groupBy("node").agg(
            F.count("*").alias("held"), F.array(*map(F.min, axis)).alias("low"), F.array(*map(F.max, axis)).alias("high"),
            F.array(*(F.percentile_approx(a, 0.5) for a in axis)).alias("middle")), "nodes")
        nodes.append(found.drop("middle"))
        width = F.zip_with("high", "low", lambda a, b: a - b)
        widest = (F.array_position(width, F.array_max(width)) - 1).cast("int")
        low, high, middle = (F.get(c, F.col("widest")) for c in ("low", "high", "middle"))
        # Both sides get points: the smallest value lies below or at the border, the largest above it.
        borders = found.where(F.col("held") > CELL).withColumn("widest", widest).select(
            "node", "widest", F.when(middle < high, middle).otherwise(low).alias("border"))
        placed = open_points.join(borders, "node", "left")
        cells.append(placed.where("widest is null").select(*points.columns, "node"))
        if borders.isEmpty():
            return written(reduce(DataFrame.unionByName, cells), "cells"), reduce(DataFrame.unionByName, nodes)
        side = F.when(F.get("features", F.col("widest")) > F.col("border"), "1").otherwise("0")
        open_points = written(placed.where("widest is not null").withColumn("node", F.concat("node", side))
                              .select(*points.columns, "node"), "points-left")


def _blocks(places: np.ndarray) -> list[np.ndarray]:
    """Row numbers of ``places`` in blocks of near ones, halved along the widest dimension."""
    left, blocks = [np.arange(len(places))], []
    while left:
        rows = left.pop()
        if len(rows) <= BLOCK:
            blocks.append(rows)
            continue
        values = places[rows]
        halves = np.argpartition(values[:, np.argmax(np.ptp(values, axis=0))], len(rows) // 2)
        left += [rows[halves[:len(rows) // 2]], rows[halves[len(rows) // 2:]]]
    return blocks


def _gaps(low: np.ndarray, high: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Squared distance of each box (row) from each place (column)."""
    gap = np.zeros((len(low), len(places)))
    for d in range(places.shape[1]):
        gap += np.maximum(np.maximum(low[:, [d]] - places[:, d], places[:, d] - high[:, [d]]), 0) ** 2
    return gap


def _nearest_members(ids: np.ndarray, places: np.ndarray, reach: np.ndarray, other_ids: np.ndarray, others: np.ndarray,
                     blocks: list[np.ndarray], k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` nearest ``others`` within ``reach`` of each place: (row of the place, row of the other, squared distance).

    A matrix product gives distances that are right but for rounding; the few that may be near enough are
    computed again from the differences."""
    low, high = (np.array([side(others[b], axis=0) for b in blocks]) for side in (np.min, np.max))
    centre = others.mean(axis=0)
    moved = others - centre
    length = (moved * moved).sum(axis=1)
    factors = [np.vstack([moved[b].T, np.ones(len(b)), length[b]]) for b in blocks]
    limit = reach.copy()
    gap = _gaps(low, high, places)
    closest = gap.argmin(axis=0)
    own = places - centre
    own_length = (own * own).sum(axis=1)
    own_factors = np.column_stack([-2 * own, own_length, np.ones(len(own))])
    found, held = [(np.empty(0, int), np.empty(0, int), np.empty(0))], 0

    def nearest_found() -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        row, other, distance = map(np.concatenate, zip(*found))
        order = np.lexsort((other_ids[other], distance, row))       # equal distances go to the smaller id
        rank = np.arange(len(row)) - np.searchsorted(row[order], row[order])
        row, other, distance = (x[order[rank < k]] for x in (row, other, distance))
        last = rank[rank < k] == k - 1
        limit[row[last]] = np.minimum(limit[row[last]], distance[last])
        return [(row, other, distance)]

    # The closest block comes first: it leaves few others within reach.
    for first in (True, False):
        for b, members in enumerate(blocks):
            rows = np.flatnonzero(((closest == b) == first) & (gap[b] <= limit))
            if not len(rows):
                continue
            about = own_factors[rows] @ factors[b]
            rounding = 1e-13 * (own_length[rows] + length[members].max())
            if first and len(members) > k:                          # one of these may be the point itself
                limit[rows] = np.fmin(limit[rows], np.partition(about, k, axis=1)[:, k] + rounding)
            # Distances too large for a number are not "greater", so they stay.
            row, column = np.divmod(np.flatnonzero(~(about > (limit[rows] + rounding)[:, None])), len(members))
            row, other = rows[row], members[column]
            distance = sum((places[row, d] - others[other, d]) ** 2 for d in range(places.shape[1]))
            near = (other_ids[other] != ids[row]) & (distance <= limit[row])
            found.append((row[near], other[near], distance[near]))
            held += np.count_nonzero(near)
            if held > HELD:
                found, held = nearest_found(), 0
        found, held = nearest_found(), 0
    return found[0]


def _compare(visits: DataFrame, members: DataFrame, point_id: str, k: int) -> DataFrame:
    """The ``k`` nearest members of a cell within ``reach`` of each point that visits it: (point_id, other, distance), squared."""
    lots = visits.groupBy("node").agg(F.ceil(F.count("*") / VISITORS).cast("int").alias("lots"))
    sent = visits.join(lots, "node").select(
        F.col(point_id).alias("visitor"), F.col("features").alias("place"), "reach", F.col("node").alias("cell"),
        F.pmod(F.xxhash64(point_id), "lots").cast("int").alias("part"))
    held = members.join(lots, "node").select(point_id, "features", "node", F.explode(F.sequence(F.lit(0), F.col("lots") - 1)).alias("lot"))

    def nearest(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame({point_id: [], "other": [], "distance": []})
        ids, there = others[point_id].to_numpy(), np.stack(others["features"])
        blocks, found = _blocks(there), []
        for at in range(0, len(own), ROWS):
            some = own[at:at + ROWS]
            visitors = some["visitor"].to_numpy()
            with np.errstate(over="ignore", invalid="ignore"):
                row, other, distance = _nearest_members(visitors, np.stack(some["place"]), some["reach"].to_numpy(), ids, there, blocks, k)
            found.append(pd.DataFrame({point_id: visitors[row], "other": ids[other], "distance": distance}))
        return pd.concat(found)

    # A few megabytes hold much work here, so tasks are not merged by size.
    tasks = int(visits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (sent.repartition(tasks, "cell", "part").groupBy("cell", "part")
            .cogroup(held.repartition(tasks, "node", "lot").groupBy("node", "lot"))
            .applyInPandas(nearest, f"{point_id} long, other long, distance double"))


def _visits(reaching: DataFrame, boxes: DataFrame, point_id: str) -> DataFrame:
    """Each point of a cell once for every box, of those listed for its cell, that lies within its reach."""
    columns = [point_id, "features", "reach", "node"]

    def reached(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        if own.empty or others.empty:
            return pd.DataFrame(columns=columns)
        low, high, names = np.stack(others["their_low"]), np.stack(others["their_high"]), others["there"].to_numpy()
        found = []
        for at in range(0, len(own), ROWS):
            some = own[at:at + ROWS]
            with np.errstate(over="ignore"):
                box, row = np.nonzero(_gaps(low, high, np.stack(some["features"])) <= some["reach"].to_numpy())
            found.append(some.iloc[row].assign(node=names[box])[columns])
        return pd.concat(found)

    tasks = int(reaching.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    listed = boxes.select(F.col("node").alias("cell"), "there", "their_low", "their_high")
    return (reaching.repartition(tasks, "node").groupBy("node").cogroup(listed.repartition(tasks, "cell").groupBy("cell"))
            .applyInPandas(reached, f"{point_id} long, features array<double>, reach double, node string"))


def nearest_points(points: DataFrame, point_id: str, k: int, dimensions: int) -> DataFrame:
    """The ``k`` nearest other points of each point, as rows (``point_id``, other, rank).

    ``points`` has a unique ``point_id`` and an array ``features`` of ``dimensions`` finite numbers.
    Distances are Euclidean, ties go to the smaller id; with fewer than ``k`` others, all are listed.
    Of points at one spot only the first k + 1 can be near to any; the rest share the neighbours of the last of these."""
    spots = points.select(point_id, F.transform("features", lambda x: x + F.lit(0.0)).alias("features"))
    first = written(top_n_per_group(spots, ["features"], [point_id], k + 1, "copy"), "spots")
    cells, nodes = _split(first.drop("copy"), dimensions)
    nodes = written(nodes, "tree")
    own = written(_compare(cells.withColumn("reach", F.lit(float("inf"))), cells, point_id, k), "near-in-cell")

    # No nearest point is farther than the smallest box around the point that holds more than k points is wide.
    wide = nodes.where(F.col("held") > k).select(F.col("node").alias("around"), _total(F.transform(
        F.zip_with("high", "low", lambda a, b: a - b), lambda d: d * d)).alias("width"))
    leaves = cells.select("node").distinct()
    around = leaves.withColumn("around", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("node")), lambda n: F.substring(F.col("node"), F.lit(1), n))))
    width = around.join(wide, "around", "left").groupBy("node").agg(F.coalesce(F.min("width"), F.lit(float("inf"))).alias("width"))
    farthest = own.groupBy(point_id).agg(F.when(F.count("*") == k, F.max("distance")).alias("farthest"))
    reaching = written(cells.join(width, "node").join(farthest, point_id, "left").select(
        point_id, "features", "node", (F.least("farthest", "width") * SLACK).alias("reach")), "reach")

    boxes = nodes.select(F.col("node").alias("there"), F.col("low").alias("their_low"), F.col("high").alias("their_high"))
    children = boxes.withColumn("parent", F.expr("left(there, length(there) - 1)"))
    pairs = (reaching.groupBy("node").agg(F.max("reach").alias("reach")).join(nodes, "node")
             .select("node", "low", "high", "reach", F.lit("r").alias("there")))
    met = []
    while True:
        met.append(pairs.join(leaves.select(F.col("node").alias("there")), "there", "left_semi").where("node != there").select("node", "there"))
        pairs = written(pairs.withColumnRenamed("there", "parent").join(children, "parent")
                        .where(_gap("low", "high", "their_low", "their_high") <= F.col("reach"))
                        .select("node", "low", "high", "reach", "there"), "cells-in-reach")
        if pairs.isEmpty():
            break
    visits = _visits(reaching, reduce(DataFrame.unionByName, met).join(boxes, "there"), point_id)
    near = own.unionByName(_compare(written(visits, "visits"), cells, point_id, k))
    best = written(top_n_per_group(near, [point_id], ["distance", "other"], k).select(point_id, "other", "rank"), "nearest")
    last = first.where(F.col("copy") == k + 1).select("features", F.col(point_id).alias("like"))
    more = (spots.join(first.select(point_id), point_id, "left_anti").join(last, "features").select(F.col(point_id).alias("copied"), "like")
            .join(best.withColumnRenamed(point_id, "like"), "like").select(F.col("copied").alias(point_id), "other", "rank"))
    return best.unionByName(more)
