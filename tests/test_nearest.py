"""The nearest-neighbour join against a comparison of all points."""

import math
import random

from tessera.operators.nearest import EARTH_RADIUS_KM, nearest_mean


def km(a, b):
    """Great-circle distance by the haversine formula."""
    (x0, y0), (x1, y1) = (map(math.radians, p) for p in (a, b))
    h = math.sin((y1 - y0) / 2) ** 2 + math.cos(y0) * math.cos(y1) * math.sin((x1 - x0) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def brute(point, sites, most):
    far = [(km(point, s[:2]), s[2]) for s in sites if s[2] is not None]
    least = min((d for d, _ in far), default=math.inf)
    near = [v for d, v in far if d <= least + 0.001]
    return sum(near) / len(near) if least <= most else None


def test_everywhere_on_the_globe(spark):
    rnd = random.Random(2)
    places = [(0, 0), (179.98, 10), (-179.97, 10), (-74, 42), (15, 89.95), (-160, 89.9), (100, -89.99)]
    around = lambda p, d: (((p[0] + rnd.gauss(0, d) + 180) % 360) - 180, max(-90.0, min(90.0, p[1] + rnd.gauss(0, d))))
    sites = [(*around(rnd.choice(places), 0.6), rnd.choice([1.0, 2.5, 7.0, None])) for _ in range(250)]
    sites += [(*s[:2], 9.0) for s in sites[:20]]  # two values in one place
    points = [around(rnd.choice(places), 0.8) for _ in range(300)] + [s[:2] for s in sites[:5]] + [(30.0, 30.0)]
    asked = spark.createDataFrame([(i, 1, float(x), float(y)) for i, (x, y) in enumerate(points)], "id int, band int, lon double, lat double")
    there = spark.createDataFrame([(1, *s) for s in sites] + [(2, x, y, 99.0) for x, y in points], "band int, lon double, lat double, value double")
    for most in (50.0, 5.0, 400.0):
        got = {r.id: r["mean"] for r in nearest_mean(asked, there, ["id", "band"], ["band"], most, first_km=4.0).collect()}
        want = {i: v for i, p in enumerate(points) if (v := brute(p, sites, most)) is not None}
        assert got.keys() == want.keys() and all(abs(got[i] - v) < 1e-9 for i, v in want.items()), most
    assert nearest_mean(asked, there.limit(0), ["id", "band"], ["band"], 50.0).count() == 0
