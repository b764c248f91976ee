"""Nearest points against a comparison of all pairs, with cells small enough for many of them."""

import numpy as np
import pytest

from sparkworks.operators import neighbours


def _all_pairs(points, k):
    ids, x = np.array([i for i, _ in points]), np.array([f for _, f in points])
    found = {}
    for i, own in points:
        apart = ((x - np.array(own)) ** 2).sum(axis=1)
        order = [j for j in np.lexsort((ids, apart)) if ids[j] != i][:k]
        if order:
            found[i] = [int(ids[j]) for j in order]
    return found


@pytest.mark.parametrize("count,k", [(400, 5), (3, 5), (1, 2)])
def test_nearest_points_equal_all_pairs(spark, monkeypatch, count, k):
    monkeypatch.setattr(neighbours, "CELL", 40)
    monkeypatch.setattr(neighbours, "VISITORS", 30)
    rng = np.random.default_rng(3)
    # Two clusters, many points at one spot, a line of whole numbers with ties, and two far away.
    x = np.concatenate([rng.normal(0, 1, (150, 3)), rng.normal(9, 1, (100, 3)), np.full((90, 3), 2.0),
                        np.arange(58)[:, None] * [1.0, 0.0, 0.0], [[1e6, 0, 0], [-1e6, -0.0, 5]]])
    points = [(int(i), [float(v) for v in row]) for i, row in zip(rng.permutation(count), x[:count])]
    rows = neighbours.nearest_points(spark.createDataFrame(points, "point_id long, features array<double>"), "point_id", k, 3).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["point_id"], r["rank"])):
        got.setdefault(r["point_id"], []).append(r["other"])
    assert got == _all_pairs(points, k)


def test_a_point_visits_few_cells(spark, monkeypatch):
    visits, write = [], neighbours.written

    def counted(frame, name):
        table = write(frame, name)
        if name == "visits":
            visits.append(table.count())
        return table

    monkeypatch.setattr(neighbours, "written", counted)
    x = np.random.default_rng(5).normal(0, 1, (60_000, 8))
    points = spark.createDataFrame(list(enumerate(x.tolist())), "point_id long, features array<double>")
    assert neighbours.nearest_points(points, "point_id", 5, 8).count() == 5 * len(x)
    assert visits[0] < 2 * len(x)


@pytest.mark.parametrize("scale", [1.0, 1e-3, 1e200])
def test_blocks_give_the_same_as_all_members(monkeypatch, scale):
    monkeypatch.setattr(neighbours, "BLOCK", 16)
    monkeypatch.setattr(neighbours, "HELD", 200)
    rng = np.random.default_rng(7)
    # Whole numbers, so that many distances are equal, far from the origin, and one point far from all others.
    x = np.concatenate([rng.integers(0, 6, (400, 3)) + 1e6, [[0.0, 0.0, 0.0]]]) * scale
    ids = rng.permutation(len(x))
    with np.errstate(over="ignore", invalid="ignore"):
        row, other, _ = neighbours._nearest_members(ids, x, np.full(len(x), np.inf), ids, x, neighbours._blocks(x), 4)
        wanted = _all_pairs([(int(i), list(p)) for i, p in zip(ids, x)], 4)
    got = {}
    for r, o in zip(row, other):
        got.setdefault(int(ids[r]), []).append(int(ids[o]))
    assert got == wanted
