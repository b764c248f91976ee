import numpy as np
import pytest

from sparkworks.functions.geodesy import geodesic_metres
from sparkworks.operators import spatial
from sparkworks.plans.places import nearest_store


@pytest.mark.parametrize("points,metres", [
    ((0, 0, 0, 180), 20003931.4586), ((0, 0, 0.5, 179.5), 19936288.579), ((0, 0, 0.5, 179.7), 19944127.421),
    ((90, 0, -90, 50), 20003931.4586), ((10, 179.9, 10, -179.9), 21927.8), ((0, 0, 0, 90), 10018754.1714), ((5, 5, 5, 5), 0)])
def test_known_distances(points, metres):
    got = geodesic_metres(*[np.array([float(x)]) for x in points])[0]
    assert got == pytest.approx(metres, abs=1 if points[0] == 10 else 0.002)


def plain(points, places):
    """The nearest place of each point by trying all."""
    ids, lat, lon = (np.array(x) for x in zip(*places))
    for key, a, o in points:
        d = geodesic_metres(np.full(len(lat), a), np.full(len(lat), o), lat, lon)
        yield key, ids[d <= d.min() + 0.001].min(), d


@pytest.mark.parametrize("few", [1, 32])
def test_nearest_equals_trying_all(spark, monkeypatch, few):
    monkeypatch.setattr(spatial, "FEW", few)
    rng = np.random.default_rng(few)
    towns = [(52.5, 13.4), (-17.0, 179.99), (89.99, 40.0), (0.0, 0.0)]

    def spots(n):
        rows = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(n)]
        rows += [(np.clip(a + rng.normal() * w, -90, 90), (o + rng.normal() * w + 180) % 360 - 180) for a, o in towns for w in (0.02, 1e-5) for _ in range(n)]
        return [(float(a), float(o)) for a, o in rows]
    places = spots(25)
    places += places[:5] + [(90.0, 7.0), (-90.0, 0.0), (10.0, 180.0), (10.0, -180.0)]
    points = spots(12) + places[:3] + [(90.0, -100.0), (10.0, -180.0), (-0.0, 180.0), (-52.5, -166.6)]
    places = [(i, *p) for i, p in zip(rng.permutation(len(places)).tolist(), places)]
    points = [(i, *p) for i, p in enumerate(points)]
    frame = spatial.located(spark.createDataFrame(points, "k int, latitude double, longitude double"))
    found = spatial.nearest_places(frame, spatial.located(spark.createDataFrame(places, "place long, latitude double, longitude double")), "place")
    got = {r.k: r for r in frame.join(found, ["latitude", "longitude"]).collect()}
    assert len(got) == len(points)
    for key, best, distances in plain(points, places):
        assert got[key].place == best
        assert abs(got[key].distance_m - distances[[p[0] for p in places].index(best)]) < 1e-5


def test_no_shuffle_between_joining_and_comparing(spark, monkeypatch):
    plans, write = {}, spatial.written
    monkeypatch.setattr(spatial, "written", lambda frame, name: plans.setdefault(name, []).append(
        frame._jdf.queryExecution().executedPlan().toString()) or write(frame, name))
    spots = [(i, (i * 37 % 180) - 90.0, (i * 101 % 360) - 180.0) for i in range(300)]
    frame = spatial.located(spark.createDataFrame(spots + [(300 + i, a, o) for i, a, o in spots], "place long, latitude double, longitude double"))
    found = spatial.nearest_places(frame, frame, "place").collect()
    assert len(found) == frame.select("latitude", "longitude").distinct().count()       # a spot that comes twice is found once
    assert all(r.place < 300 and r.distance_m == 0 for r in found)
    for plan in plans["cells-left"]:
        compared, _, _ = plan.partition("Join")                                         # the plan's last step comes first
        assert "Window" in compared and "Exchange" not in compared


def test_store_of_every_address(spark, sf001, odd):
    for folder in (sf001, odd):
        rows = nearest_store(spark, folder).collect()
        homes = {r.user_id: r for r in spark.read.parquet(f"{folder}/addresses.parquet").collect()}
        ok = lambda r: r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90 and abs(r.longitude) <= 180
        stores = [(r.store_id, r.latitude, r.longitude) for r in spark.read.parquet(f"{folder}/stores.parquet").collect() if ok(r)]
        assert len(rows) == len(homes)
        valid = {u: best for u, best, _ in plain([(u, r.latitude, r.longitude) for u, r in homes.items() if ok(r)], stores)}
        assert {r.user_id: r.store_id for r in rows} == {u: valid.get(u) for u in homes}
