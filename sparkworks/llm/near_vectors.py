"""Near-duplicate vectors by cosine, searched within the cells of a spherical k-means.

Equal vectors are folded first.  Every vector belongs to the cell of its nearest centre, and also
looks into the cells whose centres are nearly as close, so that neighbours across a border are found.
Cells are compared in blocks of bounded size by matrix products; a block returns counts and a few
edges that connect the same vectors, never all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkworks.operators.components import connected_components
from sparkworks.session import written

LEAST_COSINE = 0.93
SAMPLE = 20_000             # vectors that the centres are fitted on; every vector is assigned
CELL = 1000                 # vectors of one label that a cell should hold
MOST_CENTRES = 1024         # beyond it, cells are divided by a second set of centres, for what the first leaves over
SLACK = 0.1                 # a cell whose centre is this much less similar than the best is searched too
BLOCK = 1500                # vectors on one side of a matrix product


def unit_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors of length one as bytes; null for those that can't be compared."""
    for batch in batches:
        units = []
        for label, value in zip(batch.column(1), batch.column(2).to_pylist()):
            unit = None
            if label.is_valid and value and None not in value:
                vector = np.array(value, np.float64)
                largest = np.abs(vector).max()
                if np.isfinite(largest) and largest > 0:
                    vector /= largest
                    unit = (vector / np.linalg.norm(vector)).tobytes()
            units.append(unit)
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(units, pa.binary())], ["vec_id", "label", "unit"])


def _matrix(column: pd.Series) -> np.ndarray:
    return np.frombuffer(b"".join(column), np.float64).reshape(len(column), -1)


def _nearness(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return vectors @ centres.T - (centres * centres).sum(axis=1) / 2


def fit_centres(vectors: np.ndarray, count: int, spherical: bool = True, rounds: int = 12) -> np.ndarray:
    """K-means, by direction if spherical; empty cells keep their centre."""
    centres = vectors[np.random.default_rng(0).permutation(len(vectors))[:count]]
    for _ in range(rounds):
        home = _nearness(vectors, centres).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, vectors)
        size = np.linalg.norm(sums, axis=1) if spherical else np.bincount(home, minlength=len(centres)).astype(float)
        centres = np.where(size[:, None] > 0, sums / np.maximum(size, 1e-300)[:, None], centres)
    return centres


class Cells:
    """Cells for vectors of one length, from centres fitted on a sample."""

    def __init__(self, sample: np.ndarray, count: int):
        self.first = fit_centres(sample, min(count, MOST_CENTRES, len(sample)))
        rest = sample - self.first[_nearness(sample, self.first).argmax(axis=1)]
        self.second = fit_centres(rest, min(-(-count // MOST_CENTRES), MOST_CENTRES, len(sample)), spherical=False)

    def of(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Which cells each vector looks into: rows of the vectors, cells, and whether the vector is at home there."""
        near = _nearness(vectors, self.first)
        rows, first = np.nonzero(near >= near.max(axis=1, keepdims=True) - SLACK)
        home = first == near.argmax(axis=1)[rows]
        near = _nearness(vectors[rows] - self.first[first], self.second)
        again, second = np.nonzero(near >= near.max(axis=1, keepdims=True) - SLACK)
        return rows[again], first[again] * len(self.second) + second, home[again] & (second == near.argmax(axis=1)[again])


def _compare(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Links of one block: per vector, the number of vectors at home here that it links with, and the
    smallest vector of the block that links lead to."""
    rows = rows.sort_values("vec_id", ignore_index=True)
    vectors = _matrix(rows["unit"])
    linked = vectors @ vectors.T >= least
    np.fill_diagonal(linked, False)
    side, one = rows["side"].to_numpy(), rows["pieces_differ"].to_numpy()
    if one.any():
        linked &= side[:, None] != side[None, :]
    # A pair from two cells may meet in both: it counts in the lower one then, and for both vectors.
    here, homes = rows["cell"].iloc[0], rows["home"].to_numpy()
    home = homes == here
    others, number = np.unique(homes, return_inverse=True)
    looks = np.zeros((len(rows), len(others)), bool)
    for i, cells in enumerate(rows["cells"]):
        looks[i] = np.isin(others, cells)
    linked &= home[:, None] | home[None, :]
    elsewhere = home[:, None] & looks[:, number] & (homes < here)[None, :]
    links = (linked & ~elsewhere & ~elsewhere.T) @ rows["copies"].to_numpy()
    low = np.arange(len(rows))
    partners = [np.flatnonzero(x) for x in linked]
    changed = True
    while changed:
        new = np.array([min(low[i], low[p].min()) if len(p) else low[i] for i, p in enumerate(partners)])
        new = new[new]
        changed = bool((new != low).any())
        low = new
    ids = rows["vec_id"].to_numpy()
    keep = linked.any(axis=1)
    return pd.DataFrame({"vec_id": ids[keep], "links": links[keep], "low": ids[low[keep]]})


def near_vector_groups(vectors: DataFrame, least: float = LEAST_COSINE) -> DataFrame:
    """One row (vec_id, n_links, component_id, kept) per row of ``vectors`` (vec_id, label, embedding).

    Vectors are compared only when their labels are equal and not null.  Null, empty and zero vectors
    and those with null or non-finite components link with nothing, nor do vectors of different
    lengths.  ``kept`` marks the smallest vec_id of each group.  Every vector is indexed; centres are
    fitted on about ``SAMPLE`` vectors of each length.  Other columns are ignored; an empty table gives no rows."""
    spark = vectors.sparkSession
    units = written(vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"), F.col("embedding").cast("array<double>"))
                    .mapInArrow(unit_vectors, "vec_id long, label string, unit binary")
                    .withColumn("digest", F.when(F.col("unit").isNotNull(), F.sha2("unit", 256))), "unit-vectors")
    leaders = (units.where("digest is not null").groupBy("label", "digest")
               .agg(F.min("vec_id").alias("leader"), F.count("*").alias("copies")))
    first = units.join(leaders.select(F.col("leader").alias("vec_id"), "copies"), "vec_id")

    size = F.octet_length("unit")
    cells = {}
    held = first.groupBy(size.alias("length"), "label").count().groupBy("length").agg(F.sum("count").alias("all"), F.max("count").alias("most"))
    for length, count, most in held.orderBy(F.desc("all"), "length").limit(16).collect():
        share = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, 1.2 * SAMPLE / count) * (1 << 30))
        sample = _matrix(first.where((size == length) & share).select("vec_id", "unit").toPandas().sort_values("vec_id")["unit"])
        cells[length] = Cells(sample, max(1, most // CELL)) if len(sample) else None
    known = spark.sparkContext.broadcast(cells)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            units = batch.column("unit").to_pylist()
            lengths = np.array([len(u) for u in units])
            for length in np.unique(lengths):
                at = np.flatnonzero(lengths == length)
                vectors = np.frombuffer(b"".join(units[i] for i in at), np.float64).reshape(len(at), -1)
                if known.value.get(length):
                    rows, cell, home = known.value[length].of(vectors)
                else:
                    rows, cell, home = np.arange(len(at)), np.zeros(len(at), np.int64), np.ones(len(at), bool)
                looks = np.split(cell, np.flatnonzero(np.diff(rows)) + 1)
                taken = batch.take(pa.array(at[rows]))
                yield pa.RecordBatch.from_arrays(
                    [*taken.columns, pa.array(cell), pa.array(cell[home][rows]), pa.array([looks[i] for i in rows], pa.list_(pa.int64()))],
                    [*taken.schema.names, "cell", "home", "cells"])

    key = ["label", "length", "cell"]
    placed = written(first.select("vec_id", "label", "copies", "unit").mapInArrow(
        assign, "vec_id long, label string, copies long, unit binary, cell long, home long, cells array<long>").withColumn("length", size), "vector-cells")
    sizes = placed.groupBy(*key).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("pieces"))
    piece = F.pmod(F.xxhash64("vec_id"), F.col("pieces")).cast("int")
    blocks = (placed.join(sizes, key).withColumn("side", piece)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
              .withColumn("one", F.least("side", "other")).withColumn("two", F.greatest("side", "other"))
              .withColumn("pieces_differ", F.col("one") < F.col("two")))
    found = written(blocks.groupBy(*key, "one", "two").applyInPandas(lambda rows: _compare(rows, least), "vec_id long, links long, low long"), "vector-links")
    groups = connected_components(found, "vec_id", "low").select(F.col("node").alias("leader"), "component")
    links = found.groupBy(F.col("vec_id").alias("leader")).agg(F.sum("links").alias("links"))
    group = F.coalesce("component", "leader", "vec_id")
    return (units.select("vec_id", "label", "digest").join(leaders, ["label", "digest"], "left").join(links, "leader", "left").join(groups, "leader", "left")
            .select("vec_id", (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
                    group.alias("component_id"), (F.col("vec_id") == group).alias("kept")))


def embeddings_by_similarity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-equal vectors over the whole ``embeddings`` table."""
    return near_vector_groups(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
