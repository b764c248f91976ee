"""Correlation of every two series, with lots small enough for several of them."""

import numpy as np
import pytest

from sparkworks.operators import stats


def test_pearson_of_every_two_series_over_their_shared_points(spark, monkeypatch):
    monkeypatch.setattr(stats, "SERIES", 4)
    rng = np.random.default_rng(8)
    series = {f"s{i}": {int(k): float(rng.normal(1e6, 1)) for k in rng.permutation(30)[:rng.integers(2, 30)]} for i in range(9)}
    series["step"] = {k: 5.1 if k < 25 else 9.0 for k in range(30)}           # constant beside a series that ends early
    series["early"] = {k: float(k * k) for k in range(20)}
    series["line"] = {k: 3.0 * k for k in range(30)}
    series["down"] = {k: -0.1 * k for k in range(30)}
    frame = spark.createDataFrame([(s, k, v) for s, held in series.items() for k, v in held.items()], "s string, k int, v double")
    found = stats.pairwise_correlation(frame, "s", ["k"], "v")
    assert "Join" not in found._jdf.queryExecution().toString()               # no row per pair and point
    got = {(r.series_a, r.series_b): (r.n, r.r) for r in found.collect()}
    names = sorted(series)
    shared = {(a, b): sorted(series[a].keys() & series[b].keys()) for a in names for b in names if a < b}
    assert got.keys() == {pair for pair, points in shared.items() if points}
    for (a, b), (n, r) in got.items():
        x, y = (np.array([series[s][k] for k in shared[a, b]]) for s in (a, b))
        assert n == len(x)
        if n < 3 or np.ptp(x) == 0 or np.ptp(y) == 0:
            assert r is None
        else:
            assert r == pytest.approx(np.corrcoef(x, y)[0, 1], abs=1e-9)
    assert got["early", "step"] == (20, None) and got["down", "line"] == (30, -1.0)


def test_ranks_of_every_two_series_with_several_lots(spark, monkeypatch):
    monkeypatch.setattr(stats, "SERIES", 3)
    rng = np.random.default_rng(2)
    values = rng.integers(0, 5, (8, 12)).astype(float)
    frame = spark.createDataFrame([(f"s{i}", k // 4, k % 4, float(v)) for i, row in enumerate(values) for k, v in enumerate(row)],
                                  "s string, year int, month int, v double")
    found = stats.pairwise_rank_correlation(frame, "s", ["year", "month"], "v")
    plan = found._jdf.queryExecution().toString()
    assert "Join" not in plan and "Window" not in plan                        # no row per pair and point
    places = np.array([[(row < v).sum() + (row == v).sum() / 2 for v in row] for row in values])
    wanted = np.corrcoef(places)
    got = {(r.series_a, r.series_b): r.rho for r in found.collect()}
    assert got == {(f"s{i}", f"s{j}"): pytest.approx(wanted[i, j], abs=1e-12) for i in range(8) for j in range(i + 1, 8)}
