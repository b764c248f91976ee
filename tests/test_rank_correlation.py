import math

import numpy as np
import pytest

from sparkworks.operators.stats import pairwise_rank_correlation


def ranks(x):
    x = np.array(x)
    return np.array([(x < v).sum() + ((x == v).sum() + 1) / 2 for v in x])


def two_sided_p(t, df, steps=200_000):
    """The tails of Student's t beyond |t|, by the midpoint rule over the angle atan(x / sqrt(df))."""
    angle = math.atan(abs(t) / math.sqrt(df))
    at = angle + (np.arange(steps) + 0.5) * (math.pi / 2 - angle) / steps
    density = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(math.pi)
    return 2 * density * (np.cos(at) ** (df - 1)).sum() * (math.pi / 2 - angle) / steps


def test_ranks_are_taken_within_the_shared_points_of_each_pair(spark):
    rng = np.random.default_rng(4)
    series = {name: {int(k): float(rng.integers(0, top)) for k in rng.permutation(14)[:size]}
              for name, size, top in [("a", 14, 6), ("b", 9, 50), ("c", 12, 4), ("flat", 10, 1), ("few", 2, 9), ("d", 10, 99)]}
    series["twice"] = {k: 2 * v + 1 for k, v in series["d"].items()}
    series["down"] = {k: -v for k, v in series["d"].items()}
    frame = spark.createDataFrame([(s, k, v) for s, values in series.items() for k, v in values.items()], "s string, k int, v double")
    got = {(r.series_a, r.series_b): r for r in pairwise_rank_correlation(frame, "s", ["k"], "v").collect()}
    names = sorted(series)
    wanted = {(a, b): sorted(series[a].keys() & series[b].keys()) for a in names for b in names if a < b}
    assert got.keys() == {pair for pair, shared in wanted.items() if shared}
    for (a, b), row in got.items():
        shared = wanted[a, b]
        x, y = ranks([series[a][k] for k in shared]), ranks([series[b][k] for k in shared])
        assert row.n == len(shared)
        if row.n < 3 or x.std() == 0 or y.std() == 0:
            assert row.rho is None and row.p_value is None
            continue
        rho = np.corrcoef(x, y)[0, 1]
        assert row.rho == pytest.approx(rho, abs=1e-12)
        expected = 0 if abs(rho) > 1 - 1e-12 else two_sided_p(rho * math.sqrt((row.n - 2) / (1 - rho * rho)), row.n - 2)
        assert row.p_value == pytest.approx(expected, abs=1e-6)
